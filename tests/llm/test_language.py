"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

import random
import zlib

import pytest

from postveil.llm import queries
from postveil.llm.language import identify_language, train_dictionaries
from tests.llm.corpora import (
    make_docs_df,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": "ka lo mi ne su ta ri vo".split(),
    "bb": "sch ung ber ei ö tz ach en".split(),
    "cc": "да ны ко ст ли во ре жи".split(),
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, 200, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for doc_id in range(40)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "no language", None),
        (2, "123", "digits"),
        rows[0],
    ]
    return spark.createDataFrame(rows + edge_cases, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return train_dictionaries(with_conflicting_columns(labelled))


def test_dictionaries_are_size_limited_and_independent_of_partitioning(labelled):
    small_dicts = train_dictionaries(
        labelled, sample_documents=5, dictionary_bytes=2000
    )
    assert small_dicts.keys() == LANGUAGES.keys() and all(
        1900 < len(content) <= 2000 for content in small_dicts.values()
    )
    assert small_dicts == train_dictionaries(
        labelled.repartition(3), sample_documents=5, dictionary_bytes=2000
    )


def test_returns_expected_predictions_on_edge_cases(spark, dictionaries):
    rng = random.Random(1)
    short_text = random_text(rng, 6, LANGUAGES["cc"])
    mostly_bb_text = f"{random_text(rng, 3000, LANGUAGES['aa'])} {random_text(rng, 60_000, LANGUAGES['bb'])}"
    expected = {
        None: ("und", True),
        "": ("und", True),
        "12 + 3 😀": ("und", True),
        "語": ("aa", True),
        short_text: ("cc", False),
        short_text.upper(): ("cc", False),
        mostly_bb_text: ("bb", False),
    }
    docs_df = make_docs_df(
        spark, [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    )
    rows = identify_language(with_conflicting_columns(docs_df), dictionaries).collect()
    assert len(rows) == 3 * len(expected) and conflicting_columns_preserved(rows)
    assert all(
        (row.lang_pred, row.rejected) == expected[row.text] and 0 <= row.score <= 1
        for row in rows
    )


def test_rejects_low_margin_prediction(spark, dictionaries):
    docs_df = make_docs_df(
        spark, [(1, random_text(random.Random(2), 300, LANGUAGES["bb"]))]
    )
    tied = identify_language(
        docs_df, {**dictionaries, "zz": dictionaries["bb"]}
    ).first()
    assert (tied.lang_pred, tied.score, tied.rejected) == ("bb", 0, True)
    assert not identify_language(docs_df, {"bb": dictionaries["bb"]}).first().rejected


def test_handles_empty_input_and_empty_dictionaries(spark, dictionaries):
    assert train_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA)) == {}
    assert identify_language(make_docs_df(spark, [(1, "word")]), {}).first()[2:] == (
        "und",
        0,
        False,
    )
    assert identify_language(make_docs_df(spark, []), dictionaries).collect() == []


def test_identifies_language_of_held_out_documents(spark, data_dir, table_rows):
    docs = {row["doc_id"]: row for row in table_rows("documents")}
    rows = queries.language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if row.held_out and docs[row.doc_id]["lang"] and docs[row.doc_id]["text"]
    ]
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] and not row.rejected
        for row in eval_rows
    ) > 0.97 * len(eval_rows)
