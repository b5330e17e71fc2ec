"""Scalability tests: efficient query plans, balanced partitions and exact results on the large-input code paths."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from postveil.functions import recognizers
from postveil.operators import graph, ordering
from postveil.operators.deidentify import deidentify
from postveil.operators.identities import list_identities, with_pseudonyms
from postveil.operators.joins import attach_lookup, covering_ranges, lookup_join
from postveil.queries import audits, jobs, text
from postveil.queries.common import load_current_entries
from postveil.sources.tables import load_table
from tests import plain
from tests.builders import (
    KEY,
    row_multiset,
    collect_by_seq,
    make_df,
    lambda_depths,
    physical_plan,
)

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0, and a lookup table of the even keys."""
    join_key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 != 0, F.col("id") % 4999
    )
    lookup_df = spark.range(0, 4999, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    return spark.range(0, N_ROWS, 1, 16).select("id", join_key.alias("key")), lookup_df


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, how):
    df, lookup_df = skewed
    assert row_multiset(lookup_join(df, lookup_df, "key", how)) == row_multiset(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_is_split_across_partitions(as_if_large, skewed):
    partition_sizes_df = (
        lookup_join(*skewed, "key")
        .groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("value"))
    )
    assert max(row[1] for row in partition_sizes_df.collect()) < N_ROWS / 4


@pytest.mark.parametrize(("threshold", "is_shuffled"), [("1MB", False), ("10k", True)])
def test_lookup_table_is_broadcast_only_within_threshold(
    configure, skewed, capsys, threshold, is_shuffled
):
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", threshold)
    assert (
        "SortMergeJoin" in physical_plan(lookup_join(*skewed, "key"), capsys)
    ) == is_shuffled


@pytest.mark.parametrize("threshold", ["-1", "1MB"])
def test_nested_key_lookup_does_not_drop_or_duplicate_records(
    spark, configure, threshold
):
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", threshold)
    df = make_df(
        spark,
        "seq int, keys array<string>",
        enumerate([["a", "a", None, "x"], [], None, ["b", "a"]]),
    )
    lookup_df = make_df(spark, "key string, value int", [("a", 1), ("b", None)])
    result_df = attach_lookup(df, F.col("keys"), lookup_df, "found")
    assert collect_by_seq(result_df, "found") == [
        {"a": 1},
        None,
        None,
        {"a": 1, "b": None},
    ]


def test_lookup_on_computed_keys_does_not_copy_table_into_every_row(spark, capsys):
    df = make_df(spark, "seq int, text string", [(1, "a b")]).withColumn(
        "keys", F.split("text", " ")
    )
    result_df = attach_lookup(
        df, F.col("keys"), make_df(spark, "key string, value int", [("a", 1)]), "found"
    )
    assert not re.search(r"\[id=#\d+\] AS found", physical_plan(result_df, capsys))
    assert collect_by_seq(result_df, "found") == [{"a": 1}]


def test_consecutive_runs_are_merged_across_chunks_of_skewed_group(spark, as_if_large):
    rng = random.Random(5)
    rows = [
        (rng.choice([0, 0, 0, 1, 2]), rng.randrange(40), seq, None)
        for seq in range(600)
    ]
    rows = [
        (group, time, seq, "a" if time < 25 else rng.choice(["a", "b", None]))
        for group, time, seq, _ in rows
    ]
    expected = []
    for group, group_rows in itertools.groupby(sorted(rows), key=lambda row: row[0]):
        runs = [
            (value, list(run))
            for value, run in itertools.groupby(group_rows, key=lambda row: row[3])
        ]
        starts = [run[0][1] for _, run in runs] + [None]
        expected += [
            (group, n, value, *starts[n - 1 : n + 1], len(run))
            for n, (value, run) in enumerate(runs, 1)
        ]
    df = make_df(spark, "account int, time int, seq int, name string", rows)
    assert row_multiset(
        ordering.group_consecutive_runs(df, "account", "time", "name")
    ) == row_multiset(expected)


def test_resolve_pointers_handles_long_chains_and_cycles(spark, as_if_large):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    resolved_df = graph.resolve_pointers(
        make_df(spark, "source int, target int", chain + cycles)
    )
    assert row_multiset(resolved_df) == row_multiset(
        [(node, 0, node) for node, _ in chain]
        + [(node, None, None) for node, _ in cycles]
    )


def test_connected_components_handles_shuffled_path_star_and_self_loop(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *itertools.pairwise(path),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 150), 199)
    ]
    assert row_multiset(
        graph.connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == row_multiset(expected)


@pytest.mark.parametrize("has_vault", [False, True])
def test_deidentify_avoids_shuffle_without_vault_overrides(
    spark, data_dir, policy, capsys, has_vault
):
    vault_df = (
        make_df(
            spark, "name string, pseudonym string", [("Ann", plain.pseudonym("Ann"))]
        )
        if has_vault
        else None
    )
    plan = physical_plan(
        deidentify(load_table(spark, data_dir, "posts"), policy, KEY, vault_df), capsys
    )
    assert "Exchange" not in plan and "EvalPython" not in plan
    assert plan.count("isLuhnNumber") == 1


def test_small_vault_overrides_are_applied_without_shuffling_records(
    spark, data_dir, policy, configure, capsys
):
    posts_df = load_table(spark, data_dir, "posts")
    vault_df = load_current_entries(spark, data_dir)
    deidentified_df = deidentify(posts_df, policy, KEY, vault_df)
    main_plan = physical_plan(deidentified_df, capsys).partition("===== Subqueries")[0]
    assert "Exchange" not in main_plan and "EvalPython" not in main_plan
    assert not re.search(
        r"\[id=#\d+\] AS _pseudonyms", main_plan
    ), "the table is copied into every row"
    map_side_result = row_multiset(list_identities(deidentified_df))
    configure("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    assert map_side_result == row_multiset(
        list_identities(deidentify(posts_df, policy, KEY, vault_df))
    )


def test_vault_lookup_runs_once_per_record_not_per_name(spark, capsys):
    df = make_df(
        spark,
        "seq int, names array<string>",
        enumerate([["Ann", None, "Bob", "Ann"], [], None]),
    )
    vault_df = make_df(spark, "name string, pseudonym string", [("Ann", "7")])
    result_df = with_pseudonyms(df, F.col("names"), KEY, vault_df, "found")
    assert lambda_depths(
        physical_plan(result_df, capsys).partition("===== Subqueries")[0],
        "Subquery subquery#",
    ) == [0]
    assert result_df.columns == ["seq", "names", "found"]
    assert collect_by_seq(result_df, "found") == [
        {"Ann": "7", "Bob": plain.pseudonym("Bob")},
        {},
        None,
    ]


def test_outlier_does_not_widen_covering_ranges(spark):
    keys_df = make_df(spark, "id bigint", [(3,), (9990,), (9993,), (None,)])
    filtered_df = spark.range(10_000).filter(covering_ranges(keys_df, "id"))
    assert [row.id for row in filtered_df.collect()] == [3, *range(9990, 9994)]


def test_explain_output_does_not_leak_hmac_key(
    spark, data_dir, policy, configure, capsys
):
    padded_key = bytes(byte ^ 0x36 for byte in KEY.encode()).hex().upper()
    result_df = deidentify(
        load_table(spark, data_dir, "posts"),
        policy,
        KEY,
        load_current_entries(spark, data_dir),
    )
    result_df.explain("extended")
    assert padded_key not in capsys.readouterr().out
    # Spark writes parts of the physical plan to its event log without redacting them.
    configure("spark.sql.redaction.string.regex", "(?!)")
    assert padded_key not in physical_plan(result_df, capsys)


def test_list_identities_prunes_unused_fields(spark, data_dir, capsys):
    plan = physical_plan(list_identities(load_table(spark, data_dir, "posts")), capsys)
    [read_schema] = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert "screen_name" in read_schema
    assert not any(
        field in read_schema for field in ("text", "description", "urls", "created_at")
    )


@pytest.mark.parametrize(
    "query",
    [
        text.detect_pii,
        text.filter_findings,
        audits.redaction_mode_diff,
        audits.residual_identity_leaks,
    ],
)
def test_recognizers_run_once_per_text(spark, data_dir, capsys, query):
    plan = physical_plan(query(spark, data_dir), capsys)
    assert (
        plan.count(recognizers.EMAIL_ADDRESS.hint)
        == plan.count(recognizers.DATE_TIME.hint)
        == 1
    )


def test_limit_records_pushes_down_seq_predicate(spark, data_dir, capsys):
    assert "LessThanOrEqual(seq" in physical_plan(
        jobs.limit_records(spark, data_dir), capsys
    )


def test_review_sample_applies_partial_limit_before_shuffle(spark, data_dir, capsys):
    assert "50, Partial" in physical_plan(audits.review_sample(spark, data_dir), capsys)
