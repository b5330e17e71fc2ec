"""Tests for the jobs on typed tables and releases, including failure recovery. All identities are synthetic."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from postveil.operators.ordering import with_position_in_files
from postveil.operators.releases import reconcile
from postveil.operators.vault import find_conflicts
from postveil.plans import release_jobs, table_jobs
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import WRITE_ID, VersionedTable, publish, read_published
from tests import plain
from tests.builders import (
    ENTRIES_SCHEMA,
    IDENTITY_TYPE,
    KEY,
    row_multiset,
    track_passes,
    make_df,
    make_mentions,
    person,
    read_published_json,
    records,
)
from tests.faults import Stopped, fail_before_publish


@pytest.fixture
def settings(tmp_path, policy):
    return {
        "vault": f"{tmp_path}/vault",
        "output": f"{tmp_path}/output",
        "key": KEY,
        "policy": policy,
    }


def test_deidentify_rejects_empty_key_before_writing(spark, tmp_path, settings):
    with pytest.raises(ValueError, match="key"):
        table_jobs.deidentify_table(records(spark, {}), **{**settings, "key": ""})
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("n_records", [0, 3])
def test_deidentify_returns_record_count_and_stores_all_pseudonyms_in_vault(
    spark, settings, n_records
):
    posts_df = records(
        spark,
        *({"quoted_status": {"user": person(f"User {n}")}} for n in range(n_records)),
    )
    assert table_jobs.deidentify_table(posts_df, **settings) == n_records
    output_df = read_published(spark, settings["output"])
    assert output_df.dtypes == posts_df.dtypes
    assert row_multiset(output_df.select("quoted_status.user.name")) == row_multiset(
        Vault(spark, settings["vault"]).entries().select("pseudonym")
    )


def test_deidentify_scans_input_names_only_twice(spark, settings, as_if_large):
    Vault.create(
        settings["vault"], make_df(spark, ENTRIES_SCHEMA, [(1, "7", "Ann", None)])
    )
    input_df, n_read = track_passes(
        records(spark, *[{"user": person("Ann")}] * 5, depth=0)
    )
    table_jobs.deidentify_table(input_df, **settings)
    assert row_multiset(
        read_published(spark, settings["output"]).select("user.name")
    ) == {("7",): 5}
    assert n_read.value == 2 * 5


@pytest.mark.parametrize("shared_seq", [1, None])
def test_deidentify_with_large_vault_preserves_nulls_and_duplicates(
    spark, settings, as_if_large, shared_seq
):
    Vault.create(
        settings["vault"],
        make_df(spark, ENTRIES_SCHEMA, [(1, "7", "Ann", None), (2, "8", "Bob", None)]),
    )
    input_df = records(
        spark,
        {
            "seq": shared_seq,
            "id": 1,
            "user": person("Ann"),
            "entities": make_mentions(*map(person, ["Bob", None, "Cy"])),
        },
        *[{"seq": shared_seq, "id": 2, "user": person("Bob")}] * 2,
        {"id": 3},
        depth=0,
    )
    assert table_jobs.deidentify_table(input_df, **settings) == 4
    output_df = read_published(spark, settings["output"])
    assert output_df.dtypes == input_df.dtypes
    assert sorted(
        output_df.select("id", "user.name", "entities.user_mentions.name").collect()
    ) == [
        (1, "7", ["8", None, plain.pseudonym("Cy")]),
        *[(2, "8", None)] * 2,
        (3, None, None),
    ]


def test_backfill_resumes_without_skipping_or_duplicating_days(spark, settings):
    posts = [
        {"received_at": f"2024-03-0{day}T23:59:59", "user": person(f"User {day}")}
        for day in (1, 2, 2, 3)
    ]
    archive_df = records(spark, *posts, depth=0)
    pending_days = table_jobs.backfill(archive_df, **settings, max_steps=1)
    assert pending_days == [datetime.date(2024, 3, 2), datetime.date(2024, 3, 3)]
    with pytest.raises(Stopped), fail_before_publish(settings["output"]):
        table_jobs.backfill(archive_df, **settings)
    assert [row.seq for row in read_published(spark, settings["output"]).collect()] == [
        1
    ]

    for _ in range(2):
        assert table_jobs.backfill(archive_df, **settings, days_per_step=2) == []
        table = VersionedTable(spark, settings["output"])
        assert (table.version.number, len(table.unused_folders())) == (2, 1)
    assert row_multiset(
        table.read().select("seq", F.day("day"), "user.name")
    ) == row_multiset(
        (seq, day, plain.pseudonym(f"User {day}"))
        for seq, day in enumerate((1, 2, 2, 3), start=1)
    )


def test_deidentify_balances_skewed_input_across_all_cores(spark, tmp_path, settings):
    n_cores = spark.sparkContext.defaultParallelism
    post_df = records(spark, {"text": "@a"}, depth=0).drop("seq")
    spark.range(0, 200 * n_cores, 1, 2 * n_cores).toDF("seq").crossJoin(
        F.broadcast(post_df)
    ).write.parquet(f"{tmp_path}/in")
    assert (
        table_jobs.deidentify_table(
            spark.read.parquet(f"{tmp_path}/in").filter("seq < 100"), **settings
        )
        == 100
    )
    rows_per_file = row_multiset(
        read_published(spark, settings["output"]).select(F.input_file_name())
    )
    assert max(rows_per_file.values()) <= 100 // n_cores + 1


def test_upsert_handles_late_and_replayed_batches_without_rewriting_unaffected_data(
    spark, tmp_path, settings
):
    def upsert(*posts):
        table_jobs.upsert_release(
            records(spark, *posts, depth=0), **settings, quarantine=f"{tmp_path}/bad"
        )
        return VersionedTable(spark, settings["output"])

    [unaffected_folder] = upsert({"seq": 9, "id": 3, "text": "@a"}).folders()
    upsert({"seq": 5, "id": 1, "text": "edited"}, {"seq": 6, "id": 1})
    for _ in range(2):
        table = upsert(
            {"seq": 1, "id": 1, "text": "first"},
            {"seq": 2, "id": 2, "text": "b"},
            {"seq": 3},
        )
    assert row_multiset(
        table.read().select("id", "seq", "text", "first_seq")
    ) == row_multiset([(1, 6, None, 1), (2, 2, "b", 2), (3, 9, "<MENTION>", 9)])
    assert unaffected_folder in table.folders()
    assert [row.seq for row in read_published(spark, f"{tmp_path}/bad").collect()] == [
        3
    ]


def test_upsert_of_existing_id_rewrites_one_range_and_keeps_ranges_disjoint(
    spark, tmp_path, settings
):
    def upsert(first_seq, ids):
        batch_df = records(
            spark,
            *(
                {"seq": seq, "id": post_id}
                for seq, post_id in enumerate(ids, first_seq)
            ),
            depth=0,
        )
        table_jobs.upsert_release(
            batch_df, **settings, quarantine=f"{tmp_path}/bad", range_bytes=2600
        )
        output_df = VersionedTable(spark, settings["output"]).read(with_write_id=True)
        return dict(output_df.groupBy(WRITE_ID).count().collect())

    counts_before = upsert(0, range(50))
    assert list(counts_before.values()) == [10] * 5
    for step in (1, 2):
        counts_after = upsert(100 * step, [7, *range(100 * step, 100 * step + 4)])
        assert sorted(
            counts_after[write_id]
            for write_id in counts_after.keys() - counts_before.keys()
        ) == [4, 10]
        assert len(counts_before.keys() - counts_after.keys()) == 1
        counts_before = counts_after
    assert upsert(0, range(50)) == counts_before


def test_upsert_writes_single_range_with_multiple_tasks(
    spark, tmp_path, settings, as_if_large
):
    batch_df = records(spark, *({"id": post_id} for post_id in range(400)), depth=0)
    table_jobs.upsert_release(batch_df, **settings, quarantine=f"{tmp_path}/bad")
    table = VersionedTable(spark, settings["output"])
    rows_per_file = row_multiset(table.read().select(F.input_file_name()))
    assert len(table.folders()) == 1 and rows_per_file.total() == 400
    assert max(rows_per_file.values()) < 400 / 3


def test_upsert_scans_input_names_only_twice(spark, tmp_path, settings, as_if_large):
    Vault.create(
        settings["vault"], make_df(spark, ENTRIES_SCHEMA, [(1, "7", "Ann", None)])
    )
    batch_df, n_read = track_passes(
        records(spark, *({"id": n, "user": person("Ann")} for n in range(5)), depth=0)
    )
    table_jobs.upsert_release(batch_df, **settings, quarantine=f"{tmp_path}/bad")
    assert row_multiset(
        read_published(spark, settings["output"]).select("user.name")
    ) == {("7",): 5}
    assert n_read.value == 2 * 5


def test_upsert_with_large_vault_handles_nulls_and_duplicates(
    spark, tmp_path, settings, as_if_large
):
    Vault.create(
        settings["vault"],
        make_df(spark, ENTRIES_SCHEMA, [(1, "7", "Ann", None), (2, "8", "Bob", None)]),
    )
    batch_df = records(
        spark,
        {"seq": 1, "id": 1, "user": person("Lost")},
        {
            "seq": 2,
            "id": 1,
            "user": person("Ann"),
            "entities": make_mentions(*map(person, ["Bob", None, "Ann", "Cy"])),
        },
        *[{"seq": 3, "id": 2, "user": person("Bob")}] * 2,
        {"seq": 4, "id": 3},
        {"seq": 5, "user": person("Ann")},
        {"seq": None, "id": 4, "user": person("Ann")},
        depth=0,
    )
    for input_df in (batch_df, batch_df.limit(0)):
        table_jobs.upsert_release(input_df, **settings, quarantine=f"{tmp_path}/bad")
    output_df = read_published(spark, settings["output"])
    assert output_df.columns == [*batch_df.columns, "first_seq"]
    assert sorted(
        output_df.select(
            "seq", "first_seq", "user.name", "entities.user_mentions.name"
        ).collect()
    ) == [
        (2, 1, "7", ["8", None, "7", plain.pseudonym("Cy")]),
        *[(3, 3, "8", None)] * 2,
        (4, 4, None, None),
    ]
    assert {
        row.name for row in Vault(spark, settings["vault"]).entries().collect()
    } == {"Ann", "Bob", "Cy", "Lost"}


def test_rescan_publishes_full_release_with_patches_applied(spark, tmp_path, policy):
    rows = [
        (1, "@a in Paris, https://x.example", "en"),
        (2, "<MENTION>", "de"),
        (3, None, None),
    ]
    release_df = make_df(spark, "release_no bigint, text string, lang string", rows)
    patches_df = release_jobs.rescan_release(
        release_df, policy.finders, output=f"{tmp_path}/new", patches=f"{tmp_path}/p"
    )
    patched_text = "<MENTION> in <LOCATION>, https://x.example"
    assert patches_df.collect() == [(1, patched_text, 2, "LOCATION,MENTION")]
    assert row_multiset(read_published(spark, f"{tmp_path}/new")) == row_multiset(
        [(1, patched_text, "en"), *rows[1:]]
    )


def test_reconcile_finds_missing_and_unused_pseudonyms(spark, release, entries):
    entries_with_unused_df = entries.union(
        make_df(spark, ENTRIES_SCHEMA, [(20, "8", None, None), (21, "8", "Dee", None)])
    )
    assert row_multiset(reconcile(release, entries_with_unused_df)) == row_multiset(
        [("9", "missing", 1, 0, 1), ("8", "unused", 0, 2, None)]
    )


def test_find_conflicts_reports_split_names_and_pseudonym_collisions(entries):
    assert row_multiset(find_conflicts(entries)) == row_multiset(
        [("split", "Ann", 3, 4, "3"), ("collision", "3", 2, 2, "Bob")]
    )


def test_export_preserves_sort_order_across_files(
    spark, tmp_path, configure, as_if_large
):
    input_df = spark.range(500).select(
        (F.col("id") * 7919 % 500).alias("seq"), F.lit('"\\\n\r\u2028😀').alias("text")
    )
    export = table_jobs.export_ndjson(input_df, str(tmp_path), ["seq"])
    assert len(list(tmp_path.rglob("part-*"))) > 1
    assert read_published_json(spark, tmp_path) == [
        {"seq": seq, "text": '"\\\n\r\u2028😀'} for seq in range(500)
    ]
    configure("spark.sql.files.maxPartitionBytes", "1000")
    numbered_df = with_position_in_files(export.read()).select("position", "seq")
    assert row_multiset(numbered_df) == row_multiset(enumerate(range(500), start=1))


@pytest.fixture
def entries(spark):
    pseudonym_name_pairs = [
        ("1", "Ann"),
        ("2", "Ann"),
        ("2", "Ann"),
        ("3", "Ann"),
        ("3", "Bob"),
        ("4", "Cy"),
        ("5", None),
    ]
    return make_df(
        spark,
        ENTRIES_SCHEMA,
        [(i, *pair, None) for i, pair in enumerate(pseudonym_name_pairs)],
    )


@pytest.fixture
def release(spark):
    def make_identity(pseudonym):
        return pseudonym and person(pseudonym, pseudonym)

    posts = [("1", []), ("4", ["2", None, "2", "9"]), ("3", None), (None, ["5"])]
    rows = [
        (
            release_no,
            "text",
            make_identity(author),
            mentions and list(map(make_identity, mentions)),
        )
        for release_no, (author, mentions) in enumerate(posts)
    ]
    return make_df(
        spark,
        f"release_no bigint, text string, user {IDENTITY_TYPE}, user_mentions array<{IDENTITY_TYPE}>",
        rows,
    )


def requests(spark, kind, *rows):
    df = make_df(spark, "request_id bigint, name string", rows)
    return df.withColumns(
        {"kind": F.lit(kind), "requested_at": F.lit("2024-03-01").cast("timestamp_ntz")}
    )


def test_access_results_can_be_fetched_by_request_id(spark, tmp_path, release, entries):
    requests_df = requests(
        spark,
        "access",
        (1, "Ann"),
        (1, "Ann"),
        (2, "Ann"),
        (3, "Bob"),
        (4, "ann"),
        (5, None),
    )
    release_jobs.answer_access_requests(
        requests_df,
        release,
        entries,
        output=f"{tmp_path}/out",
        unmatched=f"{tmp_path}/none",
    )
    result_df = release_jobs.fetch_answer(spark, f"{tmp_path}/out", 1)
    assert row_multiset(result_df) == row_multiset(
        [(1, 0, True, 0, "text"), (1, 1, False, 2, "text")]
    )
    assert sorted(
        row.request_id for row in read_published(spark, f"{tmp_path}/none").collect()
    ) == [3, 4]


def test_erasure_completes_after_restart_and_is_idempotent(
    spark, tmp_path, release, entries
):
    paths = {"vault": f"{tmp_path}/vault", "release": f"{tmp_path}/release"}
    publish(release, paths["release"])
    requests_df = requests(spark, "erase", (1, "Ann"), (2, None))
    with pytest.raises(FileNotFoundError, match="no vault"):
        release_jobs.erase_subjects(requests_df, **paths)
    Vault.create(paths["vault"], entries)
    with pytest.raises(Stopped), fail_before_publish(paths["vault"]):
        release_jobs.erase_subjects(requests_df, **paths)
    assert Vault(spark, paths["vault"]).entries().count() == 7

    for _ in range(2):
        release_jobs.erase_subjects(requests_df, **paths)
    remaining_df = read_published(spark, paths["release"]).select(
        "release_no", "user_mentions.name"
    )
    assert sorted(remaining_df.collect()) == [(1, [None, "9"]), (3, ["5"])]
    assert row_multiset(
        Vault(spark, paths["vault"]).entries().select("name")
    ) == row_multiset([("Bob",), ("Cy",), (None,)])


def test_rekey_merges_pseudonyms_per_name_and_leaves_ambiguous_owners_unresolved(
    spark, tmp_path, release, entries
):
    paths = {name: f"{tmp_path}/{name}" for name in ("vault", "mapping", "output")}
    release_jobs.rekey_release(release, entries, new_key="next", **paths)
    rekeyed_rows = (
        read_published(spark, paths["output"]).orderBy("release_no").collect()
    )
    ann_pseudonym = plain.pseudonym("Ann", "next")
    assert (
        rekeyed_rows[0].user
        == rekeyed_rows[1].user_mentions[0]
        == (1, ann_pseudonym, ann_pseudonym)
    )
    assert (rekeyed_rows[1].user_mentions[1], rekeyed_rows[3].user) == (None, None)
    assert rekeyed_rows[2].user.name == plain.pseudonym("old:3", "next")
    assert row_multiset(
        Vault(spark, paths["vault"]).entries().select("name", "pseudonym")
    ) == row_multiset(
        (name, plain.pseudonym(name, "next")) for name in ("Ann", "Bob", "Cy")
    )
