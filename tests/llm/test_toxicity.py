"""Tests for the classifier chain on synthetic categories and held-out labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from postveil.llm import queries, toxicity
from postveil.llm.toxicity import (
    ClassifierChain,
    fit_chain,
    score_categories,
    text_features,
    train_chain,
)
from postveil.sources.tables import load_table
from tests.llm.corpora import (
    make_docs_df,
    conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, insult int, toxic boolean"


def test_chaining_improves_sparsely_labelled_category():
    rng = random.Random(0)
    insults = [random_text(rng, 1, list("qwxz")) for _ in range(20)]
    texts = [
        f"{random_text(rng, 20)} {rng.choice(insults) if i % 3 == 0 else ''}"
        for i in range(1200)
    ]
    labels = np.column_stack([np.arange(1200) % 3 == 0] * 2).astype(float)
    labels[40:, 1] = np.nan
    train_features = text_features(pa.array(texts[:900]))
    test_features = text_features(pa.array(texts[900:]))

    def measure_separation(columns):
        scores = ClassifierChain(
            (), fit_chain(train_features, labels[:900, columns], n_features=40)
        ).predict(test_features)[:, -1]
        return scores[::3].mean() - scores[1::3].mean()

    assert measure_separation([0, 1]) > measure_separation([1]) + 0.1


def test_downstream_model_gives_low_weight_to_overfitted_upstream_model():
    rng = random.Random(1)
    features = text_features(pa.array([random_text(rng, 60) for _ in range(300)]))
    random_labels = np.column_stack(
        [[rng.random() < 0.5 for _ in range(300)]] * 2
    ).astype(float)
    upstream, downstream = fit_chain(features, random_labels)
    assert (
        (upstream.predict(features, np.empty((300, 0))) > 0.5) == random_labels[:, 0]
    ).mean() > 0.95
    assert abs(downstream.weights[-2]) < 0.7


def test_scores_edge_cases_and_limits_training_sample(spark, monkeypatch, as_if_large):
    rng, sampled_labels = random.Random(2), []
    docs = [
        (doc_id, f"{random_text(rng, 30)} {'Grumph!' * (doc_id % 2)}")
        for doc_id in range(400)
    ]
    docs += [docs[1], (None, "grumph"), (400, None), (401, random_text(rng, 20_000))]
    labels = [
        (doc_id, doc_id % 2, bool(doc_id % 2) if doc_id % 5 else None)
        for doc_id in range(402)
    ]
    labels += [(1, 0, False), (None, 1, True), (999, 1, True), (3, None, None)]
    monkeypatch.setattr(
        toxicity,
        "fit_chain",
        lambda *args: sampled_labels.append(args[1]) or fit_chain(*args),
    )
    input_dfs = with_conflicting_columns(
        make_docs_df(spark, docs)
    ), with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA))
    train_chain(*input_dfs, ["insult", "toxic"], max_bytes=5000)
    chain = train_chain(*input_dfs, ["insult", "toxic"], max_rows=150)
    assert 10 < len(sampled_labels[0]) < 25 and len(sampled_labels[1]) == 150

    toxic_suffix_text = f"{random_text(rng, 20_000)} {'grumph ' * 300}"
    expected = {
        None: False,
        "": False,
        " \n": False,
        random_text(rng, 30): False,
        "GRUMPH!": True,
        toxic_suffix_text: True,
    }
    test_df = make_docs_df(
        spark, [(doc_id, text) for text in expected for doc_id in (1, 1, None)]
    )
    rows = score_categories(with_conflicting_columns(test_df), chain).collect()
    assert len(rows) == 3 * len(expected) and conflicting_columns_preserved(rows)
    assert all(
        (row.p_insult > 0.5) == (row.p_toxic > 0.5) == expected[row.text]
        for row in rows
    )


def test_empty_training_data_gives_neutral_scores(spark):
    chain = train_chain(
        make_docs_df(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        ["insult", "toxic"],
    )
    assert (
        score_categories(make_docs_df(spark, [(1, "word")]), chain).first().p_toxic
        == 0.5
    )
    assert score_categories(make_docs_df(spark, []), chain).collect() == []


def test_predicts_held_out_labels(spark, data_dir):
    docs_df = load_table(spark, data_dir, "documents")
    labels_df = load_table(spark, data_dir, "labels")
    held_out = F.col("doc_id") % 4 == 0
    chain = train_chain(docs_df, labels_df.filter(~held_out), ["quality", "toxic"])
    rows = (
        score_categories(docs_df.filter("text IS NOT NULL"), chain)
        .join(labels_df.filter(held_out), "doc_id")
        .collect()
    )
    toxic_scores, clean_scores = (
        [row.p_toxic for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert (
        np.mean(
            [
                toxic_score > clean_score
                for toxic_score in toxic_scores
                for clean_score in clean_scores
            ]
        )
        > 0.9
    )
    assert np.mean(np.array(clean_scores) > 0.5) < 0.02


def test_query_flags_documents_labelled_toxic(spark, data_dir, table_rows):
    flags = {
        row.doc_id: row.toxic for row in queries.toxicity(spark, data_dir).collect()
    }
    labels = [
        row
        for row in table_rows("labels")
        if row["toxic"] is not None and row["doc_id"] in flags
    ]
    assert sorted(flags) == sorted(row["doc_id"] for row in table_rows("documents"))
    assert np.mean([flags[row["doc_id"]] == row["toxic"] for row in labels]) > 0.97
