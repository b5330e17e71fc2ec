"""Benchmark contamination detection using only native Spark expressions.

1. Split documents into sliding word windows, sized to the benchmark items, and compute a SimHash for each window.
2. Probe a multi-index of the item windows to find every fingerprint within a Hamming radius.
3. Use each hit to locate a candidate match. Verify every passage around that position, of any length that can reach
   the threshold, by computing the exact weighted Jaccard similarity between its word shingles and the item's.

Document and item windows use a stride of one word. A passage that reaches the threshold can contain only a bounded
number of edits, so it must include an unchanged run of the item's words. An item's window width never exceeds the
lower bound on that run's length, so every match, verbatim or edited, has a window at Hamming distance 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.sql import let_expr
from postveil.llm.documents import (
    attach,
    document_key_columns,
    checkpoint_and_release,
    text_or_empty,
    words,
)
from postveil.llm.ordering import with_offsets
from postveil.llm.simhash import (
    BLOCKS,
    flip_masks,
    window_fingerprints,
    with_block_keys,
)
from postveil.operators.frames import filter_computed, repartition_if_small
from postveil.operators.joins import lookup_join

_WIDEST_WINDOW = 63
_OPENING_WORDS = 3
_ENDS = "xxhash64(get(words, at), get(words, at + width - 1))"
# Maximum rows per index chunk. Chunks are broadcast one at a time, and each requires a scan of the documents.
_INDEX_ROWS = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    radius: int = 7,
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, an array of (item_id, similarity, start) for each matched benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case, punctuation and whitespace. A match is
    the most similar passage that reaches ``threshold``. ``start`` is a zero-based word offset, and ties go to the
    earliest passage. Item shingles are weighted by 1 / (number of distinct items containing them), which
    down-weights shared prompts. All other shingles have weight 1, and repeated occurrences are counted.

    Items shorter than one shingle must match in full. Documents and items with null text or no words never
    match. Duplicate rows and items are allowed, as are duplicate or null ids.
    Texts are never truncated, other columns are preserved, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or shingle_words < 1 or not 0 <= radius < 4 * BLOCKS:
        raise ValueError(
            "threshold must lie in (0, 1], shingle_words be at least 1 and radius lie in [0, 15]"
        )
    items = _weighted_items(benchmark, threshold, shingle_words)
    item_shingles = items.selectExpr(
        "item",
        "item_ids",
        "shingles",
        "total",
        f"least(size(words), {shingle_words}) AS span",
    )
    candidates = lookup_join(
        _find_candidates(docs, items, radius), item_shingles, "item"
    )
    best_match = _best_match(
        _shingles("passage", F.col("span")), F.col("shingles"), F.col("total")
    )
    scored = candidates.withColumn("quote", best_match)
    verified = filter_computed(
        scored, F.col("quote.similarity") >= threshold
    ).selectExpr(
        "doc_id",
        "text_key",
        "inline(item_ids)",
        "quote.similarity",
        "start + quote.offset AS start",
    )
    best_per_item = verified.groupBy("doc_id", "text_key", "item_id").agg(
        F.max("similarity").alias("similarity"),
        F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"),
    )
    matches = F.sort_array(F.collect_list(F.struct("item_id", "similarity", "start")))
    annotated = attach(
        docs,
        best_per_item.groupBy("doc_id", "text_key").agg(matches.alias("matches")),
        *document_key_columns(),
    )
    return annotated.withColumns(
        {
            "matches": F.coalesce("matches", F.array()),
            "contaminated": F.isnotnull("matches"),
        }
    )


def _weighted_items(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each distinct item with a surrogate key ``item``, its ids, words, window width and weighted shingles."""
    tokenised = benchmark.select(
        "item_id", words(text_or_empty()).alias("words")
    ).filter("size(words) > 0")
    items = tokenised.groupBy("words").agg(
        F.collect_set(F.struct("item_id")).alias("item_ids")
    )
    items = checkpoint_and_release(
        items.withColumn("item", F.monotonically_increasing_id())
    )

    occurrences = items.select(
        "item", F.posexplode(_shingles("words", shingle_words)).alias("at", "shingle")
    )
    positions = occurrences.groupBy("item", "shingle").agg(
        F.collect_list("at").alias("places")
    )
    weighted = lookup_join(
        positions,
        positions.groupBy("shingle").agg((1 / F.count("*")).alias("weight")),
        "shingle",
    )
    exploded = weighted.selectExpr(
        "item", "explode(places) AS at", "shingle", "size(places) AS n", "weight"
    )
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("at", "shingle", "n", "weight"))
    )
    items = items.join(
        exploded.groupBy("item").agg(sorted_shingles.alias("shingles")), "item"
    )
    items = items.selectExpr(
        "*", "aggregate(shingles.weight, 0D, (sum, weight) -> sum + weight) AS total"
    )
    # Slack is the maximum weight a match can have beyond the item's own shingles, which bounds its word count.
    items = items.withColumn("slack", F.col("total") * (1 / threshold - 1 + 1e-9))
    items = items.selectExpr(
        "*", "size(words) + floor(slack / array_min(shingles.weight)) AS longest_match"
    )

    items = items.withColumn("needed", _min_unchanged_weight(threshold, shingle_words))
    min_run_length = _min_run_length(F.col("shingles.weight"), F.col("needed"))
    items = items.withColumn(
        "intact", F.least(min_run_length + shingle_words - 1, F.size("words"))
    )
    max_width = f"least(intact, {_WIDEST_WINDOW})"
    # Use odd widths to avoid ties in SimHash bits, mostly in steps of four so that many items share a width.
    step = f"if({max_width} < 11, 2, 4)"
    return checkpoint_and_release(
        items.selectExpr("*", f"{max_width} - ({max_width} + 1) % {step} AS width")
    )


def _min_unchanged_weight(threshold: float, shingle_words: int) -> Column:
    """Return a lower bound on the weight of the heaviest unchanged run of item shingles in any match.

    Shingles that span a boundary between two runs are not in the item and have weight 1. Each boundary adds at
    least ``shingle_words - 1`` of them, minus any words by which the runs overlap, which must occur twice in the item.
    """
    ngram_arrays = (_shingles("words", n_words) for n_words in range(1, shingle_words))
    boundary_cost = sum(
        (
            (F.size(F.array_distinct(ngrams)) == F.size(ngrams)).cast("int")
            for ngrams in ngram_arrays
        ),
        F.lit(0),
    )
    total = F.col("total")
    n_boundaries = F.floor(F.try_divide("slack", boundary_cost))
    return threshold * F.when(
        boundary_cost > 0,
        F.least(total, (total + boundary_cost * n_boundaries) / (n_boundaries + 1)),
    ).otherwise(0)


def _min_run_length(weights: Column, needed: Column) -> Column:
    """Return the length of the shortest non-empty subarray of ``weights`` that sums to at least ``needed``."""
    return let_expr(
        weights=weights,
        needed=needed,
        result="""aggregate(
            sequence(1, 2 * size(weights)),
            struct(0 AS tail, 0 AS head, 0D AS held, size(weights) AS fewest),
            (run, step) -> CASE
                WHEN run.tail < run.head AND run.held >= needed * (1 - 1e-9) THEN struct(
                    run.tail + 1 AS tail, run.head AS head, run.held - weights[run.tail] AS held,
                    least(run.fewest, run.head - run.tail) AS fewest)
                WHEN run.head < size(weights) THEN struct(
                    run.tail AS tail, run.head + 1 AS head, run.held + weights[run.head] AS held, run.fewest AS fewest)
                ELSE run END,
            run -> run.fewest)""",
    )


def _find_candidates(docs: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Return (doc_id, text_key, item, passage, start) for document windows within ``radius`` of an item window."""
    texts = repartition_if_small(docs.select("doc_id", "text")).select(
        *document_key_columns(), words(text_or_empty()).alias("words")
    )
    item_windows = _item_windows(
        items, _INDEX_ROWS // (BLOCKS * len(flip_masks(radius)))
    )
    chunks = item_windows.groupBy("part").agg(F.collect_set("width")).collect() or [
        (0, [1])
    ]
    candidate_dfs = []
    for chunk_id, widths in chunks:
        chunk_windows = item_windows.filter(F.col("part") == chunk_id)
        index = with_block_keys(chunk_windows, radius).selectExpr(
            "block_key",
            "fingerprint AS wanted",
            "item",
            "at AS offset",
            "n_words",
            "reach",
            "ends",
        )
        # SimHash ignores word order, and frequent words cause false positives. An unchanged window must also match on
        # its prefix and its first and last words. Spark checks the prefix before computing a fingerprint.
        prefix_hash = F.xxhash64(
            *(
                F.expr(f"get(words, at + {n})")
                for n in range(min(*widths, _OPENING_WORDS))
            )
        )
        item_prefixes = lookup_join(
            chunk_windows, items.select("item", "words"), "item"
        ).select(prefix_hash.alias("opening"))
        windows = window_fingerprints(texts, widths, 1).join(
            F.broadcast(item_prefixes), prefix_hash == F.col("opening"), "semi"
        )
        probes = with_block_keys(windows.withColumn("ends", F.expr(_ENDS)))
        hits = probes.join(F.broadcast(index), ["block_key", "ends"])
        hits = hits.filter(f"bit_count(fingerprint ^ wanted) <= {radius}")
        hits = hits.withColumn("start", F.expr("int(greatest(at - offset - reach, 0))"))
        passage = "slice(words, start + 1, int(least(at - offset + n_words + reach, size(words))) - start) AS passage"
        hits_by_passage = hits.groupBy("doc_id", "text_key", "item", F.expr(passage))
        candidate_dfs.append(
            checkpoint_and_release(hits_by_passage.agg(F.min("start").alias("start")))
        )
    return reduce(DataFrame.union, candidate_dfs)


def _item_windows(items: DataFrame, chunk_size: int) -> DataFrame:
    """Return each item's windows at its own width, assigned to chunks (``part``) of at most ``chunk_size`` rows.

    A run with the required weight contains a shingle with at least an equal share of that weight, and a window that
    covers it. Windows without such a shingle, e.g. inside a widely shared prompt, add no matches and are dropped.
    """
    widths = [width for (width,) in items.select("width").distinct().collect()] or [1]
    # A match may reorder parts of the item, so the rest of the match can fall entirely on either side of a window.
    context_length = "longest_match - width AS reach"
    high_weight_mask = "transform(shingles.weight, weight -> weight * size(shingles) >= needed * (1 - 1e-9)) AS heavy"
    sized_items = items.selectExpr(
        "item",
        "width AS item_width",
        "size(words) AS n_words",
        context_length,
        high_weight_mask,
        "words",
    )
    windows = window_fingerprints(sized_items, widths, 1).filter(
        "width = item_width AND at + width <= n_words"
    )
    windows = windows.filter(
        "array_contains(slice(heavy, at + 1, greatest(width + size(heavy) - n_words, 1)), true)"
    )
    windows = windows.withColumn("ends", F.expr(_ENDS)).drop("words", "heavy")
    numbered, _ = with_offsets(
        checkpoint_and_release(windows), ["width", "item", "at"], "part"
    )
    return numbered.withColumn("part", F.expr(f"part DIV {chunk_size}"))


def _shingles(words_column: str, width: int | Column) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words_column) - width + 1, F.lit(1))
    )
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_column, start, width), " ")
    )


def _best_match(
    passage_shingles: Column, item_shingles: Column, total: Column
) -> Column:
    """Return (similarity, offset) for the run of passage shingles most similar to an item's (shingle, n, weight) array.

    Each candidate start is scored, skipping those directly after a shingle that is guaranteed to improve the score.
    A shingle occurrence exceeds the item's count if the run starts at or before its ``spent`` position.
    """
    return let_expr(
        found=passage_shingles,
        wanted=item_shingles,
        total=total,
        known="wanted.shingle",
        kinds="transform(found, shingle -> int(array_position(known, shingle)) - 1)",
        places="filter(sequence(0, size(found) - 1), at -> kinds[at] >= 0)",
        n_kinds="size(array_distinct(array_remove(kinds, -1)))",
        common="""transform(places, at -> struct(
            at AS at,
            wanted[kinds[at]].weight AS weight,
            wanted[kinds[at]].n AS n,
            if(n_kinds = size(places), array(at), filter(places, other -> kinds[other] = kinds[at])) AS twins))""",
        marked="""transform(common, one -> struct(
            one.at AS at,
            one.weight AS weight,
            nvl(get(one.twins, int(array_position(one.twins, one.at)) - 1 - one.n), -1) AS spent))""",
        starts="""filter(places, (at, i) ->
            if(i = 0, true, places[i - 1] < at - 1 OR size(common[i - 1].twins) > common[i - 1].n))""",
        scores="""transform(starts, origin -> aggregate(
            filter(marked, one -> one.at >= origin),
            struct(origin - 1 AS at, 0D AS lesser, total AS greater, 0D AS best),
            (run, one) -> struct(
                one.at AS at,
                run.lesser + if(one.spent < origin, one.weight, 0D) AS lesser,
                run.greater + if(one.spent < origin, 0D, one.weight) + (one.at - run.at - 1) AS greater,
                greatest(run.best, run.lesser / run.greater) AS best),
            run -> greatest(run.best, run.lesser / run.greater)))""",
        best="array_max(scores)",
        result="struct(best AS similarity, get(starts, int(array_position(scores, best)) - 1) AS offset)",
    )
