"""Tests for content-defined chunking and chunk-level deduplication."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

from postveil.llm import chunk_dedup, queries
from postveil.llm.chunk_dedup import (
    content_chunks,
    find_repeated_chunks,
    remove_repeated_chunks,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    make_docs_df,
    conflicting_columns_preserved,
    make_edge_case_corpus,
    random_text,
    with_conflicting_columns,
)


def brute_force_chunks(data: bytes, radius: int = 20) -> list[tuple[int, int]]:
    rolling_hash, scores = 0, {}
    for pos, byte in enumerate(data[:-1], 1):
        rolling_hash = (2 * rolling_hash + int(chunk_dedup._GEAR_TABLE[byte])) % 2**16
        scores[pos] = (2, 0) if data[pos] >> 6 == 2 else (byte > 32, rolling_hash)
    minima = [
        pos
        for pos in range(16 + radius, len(data) - radius)
        if all(
            scores[pos] < scores[other]
            for other in range(pos - radius, pos + radius + 1)
            if other != pos
        )
    ]
    boundaries = []
    for start, end in pairwise([0, *minima, len(data)] if data else []):
        boundaries.append(start)
        for pos in range(start + 8 * radius, end, 8 * radius):
            word_start = next(
                (i for i in range(pos, pos - radius, -1) if data[i - 1] <= 32), pos
            )
            boundaries.append(
                next(i for i in range(word_start, -1, -1) if data[i] >> 6 != 2)
            )
    return list(pairwise([*boundaries, len(data)]))


def test_spans_match_brute_force_on_edge_cases(spark, as_if_large):
    docs = make_edge_case_corpus()
    chunks = {text: brute_force_chunks(brute_force.utf8(text)) for _, text in docs}
    doc_ids_by_chunk, expected = defaultdict(set), []
    for doc_id, text in docs:
        data = brute_force.utf8(text)
        for start, end in chunks[text] if doc_id is not None else []:
            doc_ids_by_chunk[data[start:end]].add(doc_id)
    for doc_id, text in docs:
        data = brute_force.utf8(text)
        duplicate_mask = bytearray(len(data))
        for start, end in chunks[text]:
            if doc_id is not None and min(doc_ids_by_chunk[data[start:end]]) < doc_id:
                duplicate_mask[start:end] = b"\x01" * (end - start)
        spans = [
            (start, end)
            for start, end in brute_force.marked_runs(duplicate_mask)
            if end - start >= 64
        ]
        expected.append(
            (doc_id, text and brute_force.remove_spans(data, spans).decode(), spans)
        )
    rows = remove_repeated_chunks(
        with_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    assert bag(rows, "doc_id", "text", "spans") == bag(expected)
    assert conflicting_columns_preserved(rows)


def test_insertion_changes_only_nearby_chunks(spark):
    text = random_text(random.Random(1), 1500)
    digests = defaultdict(set)
    for row in content_chunks(
        make_docs_df(spark, [(1, text), (2, f"x{text[:4000]} inserted {text[4000:]}")])
    ).collect():
        digests[row.doc_id].add(row.digest_high)
    assert len(digests[1]) > 200 and len(digests[1] - digests[2]) <= 4


def test_flags_only_shared_passages(spark):
    rng = random.Random(2)
    passages = [random_text(rng, 51) for _ in range(100)]
    texts = [
        f"{random_text(rng, rng.randint(0, 80))} {passage} {random_text(rng, 30)}"
        for passage in passages * 2
    ]
    for row in find_repeated_chunks(make_docs_df(spark, enumerate(texts))).collect():
        assert len(row.spans) == (row.doc_id >= 100)
        passage = f" {passages[row.doc_id % 100]} ".encode()
        assert all(row.text.encode()[start:end] in passage for start, end in row.spans)


def test_deduplicates_repeated_word_runs_at_any_offset(spark):
    docs = [(length, f"{'x' * length} {'echoes ' * 300}") for length in range(1, 8)]
    rows = remove_repeated_chunks(make_docs_df(spark, docs)).collect()
    assert all((len(row.text) < 400) == (row.doc_id > 1) for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_docs_df(spark, [])).collect() == []


def test_query_removes_reported_spans_and_empties_exact_duplicates(
    spark, data_dir, table_rows
):
    texts = {
        row["doc_id"]: brute_force.utf8(row["text"]) for row in table_rows("documents")
    }
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    rows = queries.chunk_dedup(spark, data_dir).collect()
    duplicates = [
        row
        for row in rows
        if min_id_by_text[texts[row.doc_id]] < row.doc_id and row.n_bytes >= 64
    ]
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        brute_force.utf8(row.text)
        == brute_force.remove_spans(texts[row.doc_id], row.spans)
        for row in rows
    )
    assert duplicates and all(row.n_removed == row.n_bytes for row in duplicates)
