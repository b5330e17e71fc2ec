"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2011).

Each category has a linear model whose inputs are the text features and the probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later models weight earlier predictions by how
well they generalize to unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.functions.sql import identifier
from postveil.llm.documents import (
    document_key_columns,
    checkpoint_and_release,
    temp_column_name,
    text_or_empty,
)
from postveil.llm.linear import N_FEATURES, LinearModel, SparseRows, fit_logistic
from postveil.llm.sampling import sample_rows
from postveil.llm.vectors import parent_indices, slice_by_budget
from postveil.operators.frames import repartition_if_small
from postveil.operators.joins import lookup_join

_WORD_CHARACTERS = r"\pL\pM\pN"
_STEM_LENGTH = 5
# Counts are normalized by the square root of the text length. The scale factor is 1 at this word count.
_USUAL_WORDS = 100
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return probabilities with shape (n_texts, n_categories)."""
        probabilities = np.empty((features.n_rows, len(self.models)))
        for step, model in enumerate(self.models):
            probabilities[:, step] = model.predict(features, probabilities[:, :step])
        return probabilities


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ClassifierChain:
    """Fit a classifier chain to ``labels``, which has ``doc_id`` and a 0/1 column for each of the ``categories``.

    Trains on a sample of up to ``max_rows`` distinct, untruncated labelled texts totalling at most ``max_bytes``.
    A null label excludes a text from that category only. Conflicting labels for the same text resolve
    to 1. Labels without a matching document and documents with a null id are ignored.
    """
    if not categories:
        raise ValueError("give at least one category")
    targets = [f"label{step}" for step in range(len(categories))]
    is_positive = [
        (F.col(identifier(name)).cast("double") > 0).cast("double")
        for name in categories
    ]
    any_positive = [F.max(target).alias(target) for target in targets]
    doc_labels = (
        labels.select("doc_id", *is_positive)
        .toDF("doc_id", *targets)
        .dropna("all", subset=targets)
    )
    doc_sizes = docs.select(
        *document_key_columns(), F.octet_length(text_or_empty()).alias("n_bytes")
    )
    labelled = lookup_join(
        doc_sizes, doc_labels.groupBy("doc_id").agg(*any_positive), "doc_id", "inner"
    )
    text_labels = checkpoint_and_release(
        labelled.groupBy("text_key", "n_bytes")
        .agg(*any_positive)
        .filter(F.col("n_bytes") <= max_bytes)
    )

    sample = sample_rows(text_labels, F.lit(0), max_rows).toArrow().sort_by("text_key")
    sample = sample.filter(
        pc.less_equal(pc.cumulative_sum(sample["n_bytes"].cast(pa.int64())), max_bytes)
    )
    texts = docs.select(
        *document_key_columns(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    texts = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample)), "text_key"
    )
    train_data = texts.dropDuplicates(["text_key"]).toArrow().sort_by("text_key")
    label_matrix = np.column_stack(
        [train_data[target].to_numpy() for target in targets]
    )
    return ClassifierChain(
        tuple(categories),
        fit_chain(text_features(train_data["text"].combine_chunks()), label_matrix),
    )


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``p_<category>`` for each category, without a shuffle.

    Null and whitespace-only texts score 0. For other texts, a category with no training labels
    scores 0.5. Identical texts get identical scores regardless of id.
    Texts are never truncated, other columns are preserved, and empty input gives empty output.
    """

    @F.arrow_udf("array<double>")
    def predict(texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), len(chain.models)))
        for batch_slice in slice_by_budget(
            np.asarray(pc.binary_length(texts), np.int64), _BATCH_BYTES
        ):
            features = text_features(texts[batch_slice])
            has_words = np.bincount(features.rows, minlength=features.n_rows) > 0
            probabilities[batch_slice] = chain.predict(features) * has_words[:, None]
        return pa.array(probabilities.tolist(), pa.list_(pa.float64()))

    scores_col = temp_column_name()
    scored = repartition_if_small(docs).withColumn(
        scores_col, predict(F.make_valid_utf8(text_or_empty()))
    )
    category_scores = {
        f"p_{category}": F.col(scores_col)[step]
        for step, category in enumerate(chain.categories)
    }
    return scored.withColumns(category_scores).drop(scores_col)


def fit_chain(
    features: SparseRows,
    labels: np.ndarray,
    n_folds: int = 4,
    n_features: int = 512,
    penalty: float = 1.0,
) -> tuple[LinearModel, ...]:
    """Fit one model per column of ``labels``, using out-of-fold probabilities of the preceding columns."""
    folds = np.arange(features.n_rows) % n_folds
    oof_probs = np.empty(labels.shape)
    models = []
    for step, target in enumerate(labels.T):
        previous_probs = oof_probs[:, :step]
        models.append(
            fit_logistic(features, previous_probs, target, n_features, penalty)
        )
        for fold in range(n_folds if step + 1 < labels.shape[1] else 0):
            fold_model = fit_logistic(
                features,
                previous_probs,
                np.where(folds == fold, np.nan, target),
                n_features,
                penalty,
            )
            oof_probs[folds == fold, step] = fold_model.predict(
                features, previous_probs
            )[folds == fold]
    return tuple(models)


def text_features(texts: pa.Array) -> SparseRows:
    """Return hashed counts of three features per token: its alphanumerics, their prefix, and its other characters."""
    parts = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
    for batch_slice in slice_by_budget(
        np.asarray(pc.binary_length(texts), np.int64), _BATCH_BYTES
    ):
        token_lists = pc.utf8_split_whitespace(texts[batch_slice])
        is_token = np.asarray(pc.not_equal(token_lists.flatten(), ""))
        rows = parent_indices(np.asarray(token_lists.value_lengths()))[is_token]
        tokens = token_lists.flatten().dictionary_encode()
        entries = (
            rows * N_FEATURES
            + _hash_token_features(tokens.dictionary)[
                :, tokens.indices.to_numpy()[is_token]
            ]
        )
        entries, counts = np.unique(entries, return_counts=True)
        entry_rows, features = np.divmod(entries, N_FEATURES)
        values = counts * np.sqrt(_USUAL_WORDS / np.bincount(rows)[entry_rows])
        parts.append(
            (
                (entry_rows + batch_slice.start).astype(np.int32),
                features.astype(np.int32),
                values.astype(np.float32),
            )
        )
    return SparseRows(len(texts), *map(np.concatenate, zip(*parts)))


def _hash_token_features(tokens: pa.Array) -> np.ndarray:
    word = pc.replace_substring_regex(
        pc.utf8_lower(tokens), f"[^{_WORD_CHARACTERS}]+", ""
    )
    symbols = pc.replace_substring_regex(tokens, f"[{_WORD_CHARACTERS}]+", "")
    stem = pc.utf8_slice_codeunits(word, 0, _STEM_LENGTH)
    features = (
        feature.to_numpy(zero_copy_only=False) for feature in (word, stem, symbols)
    )
    hashes = [
        [xxhash.xxh3_64_intdigest(value, seed) for value in feature]
        for seed, feature in enumerate(features)
    ]
    return (np.array(hashes, np.uint64) % N_FEATURES).astype(np.int64)
