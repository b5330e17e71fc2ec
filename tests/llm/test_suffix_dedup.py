"""Tests for suffix array construction and passage deduplication against a brute-force search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postveil.llm import queries, suffix_dedup
from postveil.llm.spans import kept_bytes
from postveil.llm.suffix_array import suffix_arrays
from postveil.llm.suffix_dedup import find_repeated_passages, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    edited,
    make_docs_df,
    conflicting_columns_preserved,
    make_edge_case_corpus,
    random_text,
    with_conflicting_columns,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"b", b"ab", b"aab", b"\xff"]), max_size=40
).map(b"".join)


def expected_spans(docs, width=50):
    return bag(
        (*doc, spans)
        for doc, spans in zip(docs, brute_force.repeated_passages(docs, width))
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=30), max_size=5))
def test_suffix_arrays_match_naive_sort(texts):
    offsets = np.cumsum([0, *map(len, texts)])
    expected = [
        offset + pos
        for text, offset in zip(texts, offsets)
        for pos in sorted(range(len(text)), key=lambda i: text[i:])
    ]
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("width", "slice_bytes"), [(50, 1 << 18), (50, 97), (17, 1000)]
)
def test_spans_match_brute_force_on_edge_cases(
    spark, monkeypatch, as_if_large, width, slice_bytes
):
    monkeypatch.setattr(suffix_dedup, "_SLICE_BYTES", slice_bytes)
    docs = make_edge_case_corpus(width)
    spans_df = find_repeated_passages(
        with_conflicting_columns(make_docs_df(spark, docs)), width
    )
    rows = spans_df.withColumn("kept", kept_bytes()).collect()
    assert bag(rows, "doc_id", "text", "spans") == expected_spans(docs, width)
    assert all(
        row.kept == brute_force.remove_spans(brute_force.utf8(row.text), row.spans)
        for row in rows
    )
    assert conflicting_columns_preserved(rows)


def test_finer_partitioning_of_frequent_anchors_does_not_change_result(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "_RARE_ANCHOR", 3)
    monkeypatch.setattr(suffix_dedup, "_PLACES_BY_COUNT", {10: 4, 40: 1})
    monkeypatch.setattr(suffix_dedup, "_SORT_BYTES", 20_000)
    rng = random.Random(1)
    passages = [
        passage
        for n_copies in (3, 8, 30, 120)
        for passage in [random_text(rng, 30)] * n_copies
    ]
    texts = [
        f"{random_text(rng, 3)} {edited(rng, passage, 1)} {random_text(rng, 3)}"
        for passage in passages
    ]
    texts += ["".join(rng.choices(["a" * 13, "ab" * 5, "b"], k=30)) for _ in range(40)]
    docs = list(enumerate(rng.sample(texts, len(texts))))
    assert bag(
        find_repeated_passages(make_docs_df(spark, docs)).collect()
    ) == expected_spans(docs)


def test_match_requires_50_bytes_within_one_document(spark):
    text = random_text(random.Random(2), 40, list("abcdefgh"))
    docs = [
        (1, text[:30]),
        (2, text[30:60]),
        (3, text[:60]),
        (4, f"({text[:49]})"),
        (5, f"[{text[:50]}]"),
    ]
    matched_df = find_repeated_passages(make_docs_df(spark, docs).coalesce(1)).filter(
        "size(spans) > 0"
    )
    assert bag(matched_df.collect(), "doc_id", "spans") == bag([(5, [(1, 51)])])


def test_removal_preserves_multibyte_characters_and_nulls(spark):
    shared = "x" * 25 + "y" * 25
    docs = [(1, f"ä{shared}é"), (2, f"Ĥ{shared}è"), (3, shared), (4, None)]
    cleaned = remove_repeated_passages(make_docs_df(spark, docs)).collect()
    assert bag(cleaned, "doc_id", "text") == bag(
        [docs[0], (2, "Ĥè"), (3, ""), (4, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, table_rows):
    docs = [(row["doc_id"], row["text"]) for row in table_rows("documents")]
    expected = []
    for (doc_id, text), spans in zip(docs, brute_force.repeated_passages(docs)):
        data = brute_force.utf8(text)
        cleaned = brute_force.remove_spans(data, spans)
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert bag(queries.suffix_array_dedup(spark, data_dir).collect()) == bag(expected)
