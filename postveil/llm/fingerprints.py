"""Weighted MinHash document fingerprints (consistent weighted sampling) using only native Spark expressions.

Each document is a bag of words weighted by term frequency. The probability that two documents match on a
sample equals their generalised Jaccard similarity: the sum of the per-term minimum weights divided by the sum
of the maximum weights. See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.sql import let_expr, identifier
from postveil.llm.documents import attach, document_key_columns, text_or_empty, words
from postveil.operators.frames import repartition_if_small

_DIGITS = 4
# The minimum score, scaled by the document's total weight, is exponentially distributed with mean 1. It exceeds
# this cutoff in fewer than one in eight million samples, so skip the logarithms for terms guaranteed to score higher.
_HOPELESS = 16


def with_fingerprint(docs: DataFrame, n_samples: int = 64) -> DataFrame:
    """Add a ``fingerprint`` column with four hexadecimal digits per sample.

    The fingerprint depends only on the text. A text with no words is treated as a single word, and null as empty.
    Texts are never truncated, other columns are preserved, and empty input returns an empty DataFrame.
    """
    return attach(
        docs,
        fingerprints(
            repartition_if_small(docs.select(*document_key_columns(), "text")),
            n_samples,
        ),
        *document_key_columns(),
    )


def fingerprints(texts: DataFrame, n_samples: int = 64) -> DataFrame:
    """Replace ``text`` with ``fingerprint``. The remaining columns form the key, and rows are deduplicated.

    No shuffle is needed if the input is already partitioned by one of the key columns.
    """
    if n_samples < 1:
        raise ValueError(f"n_samples must be at least 1, not {n_samples}")
    key_names = texts.drop("text").columns
    keys = [f"key{i}" for i in range(len(key_names))]
    keyed = texts.select(*map(identifier, key_names), "text").toDF(*keys, "text")
    min_scores = [
        F.min(_minhash_score(sample)).alias(f"sample{sample}")
        for sample in range(n_samples)
    ]
    signatures = _weighted_terms(keyed, keys).groupBy(*keys).agg(*min_scores)

    # A score is determined by its term and quantised weight, so it can be hashed in place of that pair.
    scores = F.array(*signatures.columns[len(keys) :])
    digits = F.transform(
        scores,
        lambda score: F.lpad(
            F.hex(F.pmod(F.xxhash64(score), 16**_DIGITS)), _DIGITS, "0"
        ),
    )
    return signatures.select(*keys, F.lower(F.array_join(digits, ""))).toDF(
        *key_names, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate document similarity as the fraction of matching samples in two fingerprints.

    Return null if either fingerprint is null or their sample counts differ.
    """
    return let_expr(
        a=left,
        b=right,
        starts=f"sequence(1, length(a), {_DIGITS})",
        agreeing=f"filter(starts, at -> substring(a, at, {_DIGITS}) = substring(b, at, {_DIGITS}))",
        result="if(length(a) = length(b), size(agreeing) / size(starts), NULL)",
    )


def _weighted_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per distinct word in each text. Term frequencies are computed per row by sorting word hashes."""
    word_hashes = F.transform(words(text_or_empty()), lambda word: F.xxhash64(word))
    sorted_hashes = F.when(F.size("found") > 0, F.sort_array("found")).otherwise(
        F.array(F.xxhash64(text_or_empty()))
    )
    run_ends = F.expr(
        "filter(sequence(1, size(hashes)), end -> NOT get(hashes, end) <=> hashes[end - 1])"
    )
    return (
        texts.withColumn("found", word_hashes)
        .select(*keys, sorted_hashes.alias("hashes"))
        .withColumn("ends", run_ends)
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .withColumn("weight", F.expr("coalesce(end - get(ends, run - 1), end, 1)"))
        .selectExpr(
            *keys,
            "coalesce(hashes[end - 1], 0) AS term",
            "ln(weight) AS log_weight",
            f"coalesce({_HOPELESS}D * weight / size(hashes), 0) AS hopeless",
        )
    )


def _minhash_score(sample_index: int) -> Column:
    """Return the term's score for one sample. The term with the lowest score is selected.

    For each term, draw a uniform offset, and draw r and c from Gamma(2, 1) as the negative log of a product of two
    uniform variates. The log weight is quantised in steps of r, and the score is c over the weight at the next step.
    """

    def uniform(draw_index: int) -> str:
        hash64 = f"xxhash64({3 * sample_index + draw_index // 2}, term)"
        hash32 = (
            f"shiftrightunsigned({hash64}, 32)"
            if draw_index % 2
            else f"({hash64} & 4294967295)"
        )
        return f"(({hash32} + 0.5D) * {2.0**-32}D)"

    exp_minus_r = f"({uniform(0)} * {uniform(1)})"
    exp_minus_c = f"({uniform(2)} * {uniform(3)})"
    offset = uniform(4)
    step = f"if(log_weight = 0, 0, floor({offset} - log_weight / ln({exp_minus_r})))"
    score = f"-ln({exp_minus_c}) * exp(ln({exp_minus_r}) * ({step} - {offset} + 1))"
    return F.expr(f"if((1 - {exp_minus_c}) * {exp_minus_r} < hopeless, {score}, NULL)")
