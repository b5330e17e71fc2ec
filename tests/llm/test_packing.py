"""Tests for sequence packing: comparison with a naive best-fit and a round trip of the packed tokens."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postveil.llm import queries
from postveil.llm.packing import (
    DEFAULT_COSTS,
    best_fit,
    pack_documents,
    pack_lengths,
    packed_sequences,
)
from tests.llm.corpora import (
    bag,
    make_docs_df,
    make_edge_case_corpus,
    with_conflicting_columns,
)

COSTS = {4: 6, 8: 9, 16: 20}
END_OF_TEXT = 50256


@pytest.fixture(scope="module")
def encode():
    """Return a reference encoder that uses the same vocabulary with a different library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_OF_TEXT,
    ]


def fill_rate(plan, costs):
    """Return the fraction of capacity used; assert each sequence has no gaps and the smallest capacity that fits."""
    token_counts, capacities = Counter(), {}
    for chunk in sorted(plan, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        assert (
            capacities.setdefault(chunk.sequence_id, chunk.capacity) == chunk.capacity
        )
        token_counts[chunk.sequence_id] += chunk.n_tokens
    assert capacities == {
        sequence_id: min(n for n in costs if n >= size)
        for sequence_id, size in token_counts.items()
    }
    return token_counts.total() / sum(capacities.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=30))
def test_best_fit_matches_brute_force(sizes):
    capacities, token_counts, placements = [], [], {}
    for chunk in sorted(range(len(sizes)), key=lambda chunk: -sizes[chunk]):
        size, remaining_tokens = sizes[chunk], sum(sizes) - sum(token_counts)
        if not any(
            capacity - used >= size for capacity, used in zip(capacities, token_counts)
        ):
            capacities.append(
                min(
                    (n for n in COSTS if n >= size),
                    key=lambda n: COSTS[n] / min(n, remaining_tokens),
                )
            )
            token_counts.append(0)
        candidates = (
            i for i in range(len(capacities)) if capacities[i] - token_counts[i] >= size
        )
        best = min(candidates, key=lambda i: capacities[i] - token_counts[i])
        placements[chunk] = best, token_counts[best]
        token_counts[best] += size
    min_capacities = [min(n for n in COSTS if n >= used) for used in token_counts]
    assert best_fit(sizes, COSTS) == [
        (*placements[chunk], min_capacities[placements[chunk][0]])
        for chunk in range(len(sizes))
    ]


def test_packs_short_chunks_into_long_sequences_and_shrinks_last_sequence():
    assert best_fit([10, 6, 5, 3, 2], COSTS) == [
        (0, 0, 16),
        (0, 10, 16),
        (1, 0, 8),
        (1, 5, 8),
        (2, 0, 4),
    ]


def test_packed_tokens_round_trip_on_edge_cases(spark, encode):
    docs = [*make_edge_case_corpus(), (7, "<|endoftext|> is ordinary text")]
    input_df = with_conflicting_columns(make_docs_df(spark, docs))
    plan_df = pack_documents(input_df)
    plan = plan_df.collect()
    sequences = {
        row.sequence_id: row.tokens
        for row in packed_sequences(input_df, plan_df).collect()
    }
    expected = [
        (doc_id, start, tokens[start : start + 8192])
        for doc_id, tokens in ((doc_id, encode(text)) for doc_id, text in docs)
        for start in range(0, len(tokens), 8192)
    ]
    unpacked = [
        (
            row.doc_id,
            row.token_start,
            sequences[row.sequence_id][row.offset : row.offset + row.n_tokens],
        )
        for row in plan
    ]
    assert bag(unpacked) == bag(expected)
    assert fill_rate(plan, DEFAULT_COSTS) > 0.95


def test_parallel_packing_handles_duplicates_and_is_independent_of_partitioning(
    spark, as_if_large
):
    rows = (
        [(doc_id, 0, doc_id % 40) for doc_id in range(200)]
        + [(1, 0, 3)] * 100
        + [(None, 0, None)]
    )
    lengths_df = spark.createDataFrame(
        rows, "doc_id bigint, text_key bigint, n_tokens int"
    )
    plan = pack_lengths(lengths_df, COSTS, lane_pieces=30).collect()
    assert bag(plan) == bag(
        pack_lengths(lengths_df.repartition(3), COSTS, lane_pieces=30).collect()
    )
    assert sum(chunk.n_tokens for chunk in plan) == sum(n or 0 for _, _, n in rows)
    assert fill_rate(plan, COSTS) > 0.9


def test_packs_very_long_word_and_whitespace_run(spark):
    totals_df = (
        pack_documents(
            make_docs_df(spark, [(1, "a" * (1 << 17)), (2, " " * (1 << 21))])
        )
        .groupBy("doc_id")
        .sum("n_tokens")
    )
    assert bag(totals_df.collect()) == bag([(1, (1 << 15) + 1), (2, (1 << 21) + 1)])


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_docs_df(spark, [])).collect() == []


def test_query_packs_all_tokens_with_little_padding(
    spark, data_dir, table_rows, encode
):
    plan = queries.best_fit_packing(spark, data_dir).collect()
    token_counts = defaultdict(int)
    for chunk in plan:
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert token_counts == {
        row["doc_id"]: len(encode(row["text"])) for row in table_rows("documents")
    }
    assert fill_rate(plan, DEFAULT_COSTS) > 0.98
