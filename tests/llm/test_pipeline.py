"""Tests that each corpus pipeline stage applies its filter and leaves other data unchanged."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.corpora import (
    make_docs_df,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    first_text, second_text, unique_text, benchmark_item = (
        random_text(rng, n_words) for n_words in (200, 200, 100, 30)
    )
    texts = {
        1: first_text,
        2: second_text,
        3: random_text(rng, 20_000),
        None: random_text(rng, 50),
        10: None,
        11: "",
        12: "404",
        20: first_text,
        21: f"{second_text} kalo",
        30: f"{unique_text}|{first_text[:600]}",
        31: second_text[:500],
        40: f"{random_text(rng, 50)} {benchmark_item}",
    }
    rows = [
        (doc_id, text, None if doc_id == 2 else "aa", None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    docs_df = docs_df.selectExpr(
        "*", "true AS rejected", "true AS contaminated", "7 AS spans"
    )
    make_docs_df(spark, [(1, benchmark_item)]).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    expected_ids, schema = [*texts, 1], docs_df.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12], [1, 20, 21], [31], [40]]
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        result = docs_df.collect()
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in result), key=str) == sorted(
            expected_ids, key=str
        )
        assert docs_df.dtypes == schema and conflicting_columns_preserved(result)

    expected_texts = {
        doc_id: f"{unique_text}|" if doc_id == 30 else texts[doc_id]
        for doc_id in expected_ids
    }
    assert {row.doc_id: row.text for row in result} == expected_texts
    assert all(
        (row.n_chars, row.rejected, row.spans) == (len(row.text), True, 7)
        for row in result
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, str(tmp_path)
        ).collect()
    } == set(expected_ids)


def test_empty_input_returns_empty_plan(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
