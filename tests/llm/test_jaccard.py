"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postveil.llm import jaccard, queries
from postveil.llm.jaccard import deduplicate_similar, similarity_groups
from postveil.llm.overlap_join import choose_size_boundary, candidate_pair_mask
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

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def build_postings(sets):
    entries = [(row, token) for row, tokens in enumerate(sets) for token in tokens]
    return np.array(entries, np.int64).reshape(-1, 2).T


def make_near_duplicate_corpus():
    """Build near-duplicates around the threshold, a chain of edits, templated texts and small-vocabulary texts."""
    rng = random.Random(3)
    base = random_text(rng, 90)
    chain = [random_text(rng, 70)]
    for _ in range(25):
        chain.append(edited(rng, chain[-1], 1))
    texts = [*(edited(rng, base, rng.randint(1, 3)) for _ in range(90)), *chain]
    for template, n_suffix_words in [
        (base, 1),
        (base, 20),
        (random_text(rng, 40), 6),
        (random_text(rng, 40), 7),
    ]:
        texts += [
            f"{template} {i} {random_text(rng, n_suffix_words - 1)}" for i in range(8)
        ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(4, 60))) for _ in range(70)]
    return list(enumerate(rng.sample(texts, len(texts))))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sets(st.integers(0, 9)), min_size=1, max_size=8), st.integers(0, 11))
def test_candidate_pairs_are_independent_of_size_boundary(sets, boundary):
    mask = candidate_pair_mask(*build_postings(sets), len(sets), boundary)
    assert mask.tolist() == [
        [len(left & right) >= 2 for right in sets] for left in sets
    ]


def test_cost_model_puts_small_sets_with_frequent_tokens_below_boundary():
    small_sets = [{0, 100 + i, 400 + i} for i in range(200)]
    large_sets = [set(range(1000 * i, 1000 * i + 300)) for i in range(1, 5)]
    assert (
        3 < choose_size_boundary(*build_postings(small_sets + large_sets), 204) <= 300
    )


@pytest.mark.parametrize(("threshold", "width"), [("0.75", 5), ("0.3", 1)])
def test_groups_and_links_match_brute_force_on_edge_cases(spark, threshold, width):
    docs = [
        *make_edge_case_corpus(),
        (2000, "a b"),
        (2001, "b c"),
        (2002, "A\x0bb"),
        (2003, "a b"),
    ]
    rows = similarity_groups(
        with_conflicting_columns(make_docs_df(spark, docs)), float(threshold), width
    ).collect()
    assert bag(rows, *RESULT_COLUMNS) == bag(
        brute_force.similarity_groups(docs, threshold, width)
    )
    assert conflicting_columns_preserved(rows)


@pytest.mark.parametrize("count_links", [True, False])
def test_small_block_size_preserves_all_links(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 6)
    monkeypatch.setattr(jaccard, "_PIVOT_BLOCK_SETS", 6)
    docs = make_near_duplicate_corpus()
    columns = RESULT_COLUMNS[: 3 + count_links]
    rows = similarity_groups(
        make_docs_df(spark, docs), count_links=count_links
    ).collect()
    assert bag(rows, *columns) == bag(
        row[: len(columns)] for row in brute_force.similarity_groups(docs)
    )


def test_avoids_pairwise_join_of_copies_below_threshold(spark, monkeypatch):
    rng = random.Random(5)
    original_in_blocks = jaccard._in_blocks
    partner_counts = []

    def spy_in_blocks(*args):
        blocks_df = original_in_blocks(*args)
        partner_counts.extend(row.n_partners for row in blocks_df.collect())
        return blocks_df

    monkeypatch.setattr(jaccard, "_PIVOT_BLOCK_SETS", 8)
    monkeypatch.setattr(jaccard, "_in_blocks", spy_in_blocks)
    base = random_text(rng, 204)
    truncated = " ".join(base.split()[:160])
    docs = list(
        enumerate(
            [
                base,
                truncated,
                *(edited(rng, base, n_edits) for n_edits in [2] * 40 + [9] * 300),
            ]
        )
    )
    rows = similarity_groups(make_docs_df(spark, docs), count_links=False).collect()
    assert bag(rows, *RESULT_COLUMNS[:3]) == bag(
        row[:3] for row in brute_force.similarity_groups(docs)
    )
    assert sum(partner_counts) < 10 * len(docs)


def test_deduplication_keeps_one_row_per_group(spark):
    at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = ["p q r s t u", "p q r s t u v"]
    docs = [
        *enumerate([*at_threshold, *below_threshold, None, None]),
        (0, at_threshold[0]),
        (None, below_threshold[0]),
        (None, "lone"),
    ]
    input_df = with_conflicting_columns(make_docs_df(spark, docs)).selectExpr(
        "*", "'mine' AS component_id"
    )
    deduplicated_df = deduplicate_similar(input_df)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == input_df.columns
    assert bag(rows, "doc_id", "text") == bag([docs[0], *docs[2:6], docs[-1]])
    assert conflicting_columns_preserved(rows) and {
        row.component_id for row in rows
    } == {"mine"}


def test_empty_input_returns_no_rows(spark):
    assert similarity_groups(make_docs_df(spark, [])).collect() == []
    assert deduplicate_similar(make_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, table_rows):
    docs = [(row["doc_id"], row["text"]) for row in table_rows("documents")]
    assert bag(queries.jaccard_join(spark, data_dir).collect()) == bag(
        brute_force.similarity_groups(docs)
    )
