"""Tests that results are unchanged after losing all shuffle files, as on executor loss."""

from __future__ import annotations

import pytest

from postveil.llm import documents
from postveil.llm.jaccard import similarity_groups
from postveil.llm.packing import pack_documents
from postveil.llm.suffix_dedup import find_repeated_passages
from postveil.session import cut_lineage
from tests.llm.corpora import bag, make_docs_df, make_edge_case_corpus


@pytest.mark.parametrize(
    "operator", [find_repeated_passages, similarity_groups, pack_documents]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, monkeypatch, as_if_large, operator
):
    def simulate_shuffle_loss(df):
        # With adaptive query execution, this runs all stages except the last.
        df._jdf.queryExecution().toRdd()
        spark.sparkContext._jsc.env().mapOutputTracker().removeOutputsOnHost(host)
        return df

    host = spark.sparkContext._jsc.env().blockManager().blockManagerId().host()
    docs_df = make_docs_df(spark, make_edge_case_corpus())
    expected = operator(docs_df).collect()
    monkeypatch.setattr(
        documents, "cut_lineage", lambda df: cut_lineage(simulate_shuffle_loss(df))
    )
    assert bag(simulate_shuffle_loss(operator(docs_df)).collect()) == bag(expected)
