"""Tests that fingerprints estimate generalised Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postveil.llm import fingerprints as module
from postveil.llm.fingerprints import (
    fingerprints,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.builders import physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    make_docs_df,
    conflicting_columns_preserved,
    make_edge_case_corpus,
    random_text,
    with_conflicting_columns,
)

# Term frequencies for pairs of texts over a shared vocabulary.
WEIGHTS = [
    ([1, 1, 1, 0], [0, 1, 1, 1]),
    ([1], [4]),
    ([9, 1], [1, 9]),
    ([30, 2, 5, 1], [24, 3, 5, 0]),
    ([3, 0], [0, 3]),
    ([1] * 150 + [40], [2] * 100 + [0] * 50 + [25]),
]


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    rows = [
        (
            case,
            trial,
            side,
            " ".join(
                f"w{trial}x{word}" for word, n in enumerate(counts) for _ in range(n)
            ),
        )
        for case, pair in enumerate(WEIGHTS)
        for side, counts in enumerate(pair)
        for trial in range(200)
    ]
    fingerprints_df = fingerprints(
        spark.createDataFrame(rows, "case int, trial int, side int, text string")
    )
    pairs_df = fingerprints_df.groupBy("case", "trial").agg(
        F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    )
    collision_rates = dict(
        pairs_df.groupBy("case")
        .agg(F.avg(fingerprint_similarity(F.col("a"), F.col("b"))))
        .collect()
    )
    for case, pair in enumerate(WEIGHTS):
        expected = brute_force.generalised_jaccard(
            *(Counter(dict(enumerate(counts))) for counts in pair)
        )
        assert collision_rates[case] == pytest.approx(expected, abs=0.015)


def test_term_pruning_does_not_change_fingerprints(spark, monkeypatch):
    rng = random.Random(0)
    docs_df = make_docs_df(
        spark, [(n, random_text(rng, 10 * n, list("abcd"))) for n in range(200)]
    )
    rows_with_pruning = fingerprints(docs_df, 16).collect()
    monkeypatch.setattr(module, "_HOPELESS", 10**9)
    assert bag(rows_with_pruning) == bag(fingerprints(docs_df, 16).collect())


def test_fingerprint_depends_only_on_words_for_edge_cases(spark, capsys):
    docs = [*make_edge_case_corpus(), (5, "?!"), (6, "two, WORDS"), (6, "words two")]
    rows = with_fingerprint(
        with_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    assert bag(rows, "doc_id", "text") == bag(docs) and conflicting_columns_preserved(
        rows
    )
    by_text = {row.text: row.fingerprint for row in rows}
    assert all(
        len(row.fingerprint) == 256 and row.fingerprint == by_text[row.text]
        for row in rows
    )
    assert (
        by_text["two words"]
        == by_text["two, WORDS"]
        == by_text["words two"]
        != by_text["one"]
    )
    assert by_text[None] == by_text[""] != by_text["?!"]
    assert "Python" not in physical_plan(
        fingerprints(spark.sql("SELECT 1 AS id, 'a' AS text"), 2), capsys
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprint(make_docs_df(spark, []), 2).collect() == []
