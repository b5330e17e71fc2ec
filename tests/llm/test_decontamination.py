"""Tests for SimHash window fingerprints, their index and contamination detection against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations_with_replacement, product

import pytest
from pyspark.sql import functions as F

from postveil.llm import decontamination, queries
from postveil.llm.decontamination import find_contamination
from postveil.llm.simhash import window_fingerprints, with_block_keys
from tests.llm import brute_force
from tests.llm.corpora import (
    bag,
    edited,
    make_docs_df,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def passage_similarities(text, item):
    """Yield (similarity, start) for each passage long enough to match, assuming no other item shares its shingles."""
    text_shingles = brute_force.shingles(brute_force.words(text))
    item_shingles = Counter(brute_force.shingles(brute_force.words(item)))
    positions = [
        pos for pos, shingle in enumerate(text_shingles) if shingle in item_shingles
    ]
    for first, last in combinations_with_replacement(positions, 2):
        if last - first + 1 >= 0.75 * item_shingles.total():
            yield brute_force.generalised_jaccard(
                Counter(text_shingles[first : last + 1]), item_shingles
            ), first


def count_exact_matches(spark, docs, items):
    """Assert that each document reports only its best match with the same-ID item; return the contaminated count."""
    rows = find_contamination(
        make_docs_df(spark, docs), benchmark(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        candidates = passage_similarities(row.text, " ".join(items[row.doc_id]))
        best = max(candidates, key=lambda candidate: candidate[0], default=(0, 0))
        assert row.matches == [(row.doc_id, *best)] * (best[0] >= 0.75)
    return sum(row.contaminated for row in rows)


def test_window_fingerprints_match_bitwise_majority(spark):
    words = random_text(random.Random(0), 90, ["a", "b"]).split()
    words_df = spark.createDataFrame([(words,)], "words array<string>")
    hashes = words_df.select(
        F.transform("words", lambda word: F.xxhash64(word))
    ).first()[0]
    widths = [1, 3, 5, 11, 33, 63]
    expected = [
        (
            pos,
            width,
            sum(
                (2 * sum(h >> bit & 1 for h in hashes[pos : pos + width]) > width)
                << bit
                for bit in range(64)
            ),
        )
        for pos in range(0, 90, 4)
        for width in widths
    ]
    rows = window_fingerprints(words_df, widths, 4).collect()
    assert bag((row.at, row.width, row.fingerprint % 2**64) for row in rows) == bag(
        expected
    )


@pytest.mark.parametrize("radius", [3, 7, 8])
def test_index_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    stored = [rng.getrandbits(64) for _ in range(500)]
    perturbed = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius))
        for value in stored
    ]
    index_df, probes_df = (
        spark.createDataFrame(
            [(n, 11, v - 2**63) for n, v in enumerate(values)],
            "n int, width int, fingerprint long",
        )
        for values in (stored, perturbed)
    )
    matched_df = with_block_keys(probes_df).join(
        with_block_keys(index_df, radius), ["n", "block_key"]
    )
    assert matched_df.select("n").distinct().count() == 500


def test_finds_exact_copies_at_any_offset_and_edited_copies_with_high_recall(spark):
    rng = random.Random(1)
    items = [random_text(rng, n_words) for n_words in [*range(5, 70), 200]]
    docs = [
        (
            item_id,
            f"{random_text(rng, offset)} {edited(rng, item, n_edits)} {random_text(rng, rng.randint(0, 3))}",
        )
        for item_id, item in enumerate(items)
        for offset in range(4)
        for n_edits in (0, 1)
    ]
    rows = find_contamination(
        make_docs_df(spark, docs), benchmark(spark, enumerate(items))
    ).collect()
    detected = []
    for row in rows:
        valid_matches = [
            match
            for match in passage_similarities(row.text, items[row.doc_id])
            if match[0] >= 0.75
        ]
        assert all(
            match.item_id == row.doc_id
            and (match.similarity, match.start) in valid_matches
            for match in row.matches
        )
        if valid_matches and max(valid_matches)[0] == 1:
            assert [match.similarity for match in row.matches] == [1]
        elif valid_matches:
            detected.append(row.contaminated)
    assert len(detected) > 100 and sum(detected) >= 0.95 * len(detected)


def test_partial_quote_requires_75_percent_of_shingles(spark):
    rng = random.Random(3)
    items = [random_text(rng, n_words).split() for n_words in range(8, 64, 4)]
    docs = []
    for item, offset, meets_threshold in product(items, range(4), (0, 1)):
        quote = item[: (len(item) - 4) * 3 // 4 + 3 + meets_threshold]
        docs.append(
            (
                meets_threshold,
                f"{random_text(rng, offset)} {' '.join(quote)} {random_text(rng, 20)}",
            )
        )
    rows = find_contamination(
        make_docs_df(spark, docs), benchmark(spark, enumerate(map(" ".join, items)))
    ).collect()
    assert all(
        [match.similarity for match in row.matches] == [0.75] * row.doc_id
        for row in rows
    )


def test_finds_question_without_shared_prompt(spark):
    rng = random.Random(4)
    prompt = random_text(rng, 30)
    questions = [f"{i} {random_text(rng, 24)}" for i in range(100)]
    items = [(i, f"{prompt} {question}") for i, question in enumerate(questions)]
    docs = [
        (i, f"{random_text(rng, i % 8)} {text} {random_text(rng, 20)}")
        for i, text in enumerate(questions)
    ]
    rows = find_contamination(
        make_docs_df(spark, docs), benchmark(spark, items)
    ).collect()
    similarity = pytest.approx(21 / (25 + 26 / 100))
    actual = {row.doc_id: list(map(tuple, row.matches)) for row in rows}
    assert actual == {i: [(i, similarity, i % 8)] for i in range(100)}


def test_copy_with_insertions_is_scored_as_one_passage(spark):
    rng = random.Random(5)
    items = [random_text(rng, 40).split() for _ in range(4)]
    docs = []
    # The edits are synthetic. A nearby fragment of the item must not lower the copy's score.
    for (item_id, item), n_inserted, n_fragment_words in product(
        enumerate(items), (1, 2), (0, 6)
    ):
        copy = [*item[:20], random_text(rng, n_inserted), *item[20:]]
        docs.append(
            (
                item_id,
                " ".join(
                    [
                        random_text(rng, item_id),
                        *copy,
                        random_text(rng, 3),
                        *item[:n_fragment_words],
                    ]
                ),
            )
        )
    assert count_exact_matches(spark, docs, items) == len(docs)


def test_finds_all_edited_copies_that_meet_threshold(spark):
    rng = random.Random(6)
    items = [random_text(rng, n_words).split() for n_words in range(36, 64)]
    docs = []
    for item, n_repeated in zip(items[::4], range(1, 8)):
        item[25 : 25 + n_repeated] = item[5 : 5 + n_repeated]
    # Synthetic edits: replace, delete, insert or duplicate words, or swap the two halves.
    for item_id, item in enumerate(items):
        mid = len(item) // 2
        edits = [(3, 3), (5, 0), (0, 2), (0, 5), (-4, 0), (-8, 0)]
        copies = [
            [*item[:mid], random_text(rng, n_inserted), *item[mid + n_deleted :]]
            for n_deleted, n_inserted in edits
        ]
        for copy in (*copies, item[mid:] + item[:mid]):
            docs.append(
                (
                    item_id,
                    " ".join(
                        [
                            random_text(rng, rng.randint(0, 7)),
                            *copy,
                            random_text(rng, 5),
                        ]
                    ),
                )
            )
    assert count_exact_matches(spark, docs, items) > 100


def test_handles_edge_cases_in_both_inputs_with_split_index(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(decontamination, "_INDEX_ROWS", 1500)
    rng = random.Random(2)
    item = random_text(rng, 20)
    prompt = random_text(rng, 30)
    items = [(1, item), (1, item), (2, item.upper().replace("SS", "ß"))]
    items += [(3, "short one"), (None, "no id"), (4, None), (5, "?")]
    items += [(10 + i, f"{prompt} {random_text(rng, 4)}") for i in range(6)]
    expected = {
        None: [],
        "": [],
        "?": [],
        "short of one": [],
        f"{prompt} {random_text(rng, 4)}": [],
        items[-1][1]: [(15, 1.0, 0)],
        "a Short, one; no id": [(None, 1.0, 3), (3, 1.0, 1)],
        f"{random_text(rng, 30_000)} {item.replace(' ', '!\n')} {item}": [
            (1, 1.0, 30_000),
            (2, 1.0, 30_000),
        ],
    }
    docs_df = make_docs_df(
        spark, [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    )
    rows = find_contamination(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(benchmark(spark, items)),
    ).collect()
    assert bag(rows, "text", "matches", "contaminated") == bag(
        [(t, m, bool(m)) for t, m in expected.items()] * 3
    )
    assert conflicting_columns_preserved(rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_docs_df(spark, []), benchmark(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        find_contamination(make_docs_df(spark, [(1, "a b")]), benchmark(spark, []))
        .first()
        .matches
        == []
    )


def test_query_finds_documents_containing_benchmark_items(spark, data_dir, table_rows):
    def normalise_and_pad(row):
        return f" {' '.join(brute_force.words(row['text']))} "

    items = [
        (row["item_id"], normalise_and_pad(row))
        for row in table_rows("benchmark")
        if row["text"]
    ]
    texts = [(row["doc_id"], normalise_and_pad(row)) for row in table_rows("documents")]
    expected = {
        doc_id: {item_id for item_id, item in items if item in text}
        for doc_id, text in texts
    }
    actual = {
        row.doc_id: set(row.item_ids)
        for row in queries.benchmark_decontamination(spark, data_dir).collect()
    }
    assert actual == expected and any(expected.values())
