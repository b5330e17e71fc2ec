"""Tests for the streaming jobs, including recovery from mid-batch failures. All posts are synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from postveil.operators.vault import resolve_owners
from postveil.plans.release_jobs import erase_subjects
from postveil.plans.table_jobs import backfill, deidentify_table, upsert_release
from postveil.sources import versioned
from postveil.sources.ndjson import summarize_line_counts, write_schema
from postveil.sources.vault_store import OBSERVATIONS, Vault
from postveil.sources.versioned import VersionedTable, publish, read_published
from postveil.streaming.batches import Schedule
from postveil.streaming.erasure import match_erase_requests
from postveil.streaming.feed import (
    HOUR_MS,
    monitor_hourly,
    publish_first_deliveries,
    records_without_event_time,
)
from postveil.streaming.files import deidentify_arriving_files, ingest_files
from postveil.streaming.live_vault import keep_vault_current, read_live_vault
from tests import plain
from tests.builders import (
    ENTRIES_SCHEMA,
    KEY,
    row_multiset,
    make_df,
    make_mentions,
    person,
    physical_plan,
    post_fields,
    read_published_json,
    records,
    write_tree,
)
from tests.faults import fail_before_publish


@pytest.fixture
def schedule(tmp_path):
    return Schedule(f"{tmp_path}/progress")


@pytest.fixture
def schema_file(spark, tmp_path):
    write_schema(
        spark,
        StructType.fromDDL(f"struct<{post_fields(0)}>"),
        f"{tmp_path}/schema.json",
    )
    return f"{tmp_path}/schema.json"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends posts to the feed directory and returns the feed as a stream."""
    return lambda *posts: stage_as_stream(
        records(spark, *posts, depth=0), f"{tmp_path}/feed"
    )


def stage_as_stream(df, path):
    df.write.mode("append").parquet(path)
    return df.sparkSession.readStream.schema(df.schema).parquet(path)


def stop_and_restart_query(start_query, path):
    with pytest.raises(StreamingQueryException, match="Stopped"), fail_before_publish(
        path
    ):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_arriving_files_are_published_exactly_once(
    spark, tmp_path, schedule, schema_file, policy
):
    paths = {name: f"{tmp_path}/{name}" for name in ("vault", "output", "quarantine")}

    def start_query():
        return deidentify_arriving_files(
            spark,
            source,
            schedule,
            schema_file=schema_file,
            key=KEY,
            policy=policy,
            **paths,
        )

    source = write_tree(
        tmp_path / "in", {"1/a.ndjson": [{"text": "@a"}, {"text": "@a"}]}
    )
    start_query().awaitTermination()
    write_tree(tmp_path / "in", {"2/a.ndjson": [{"user": {"name": "Ann"}}, "{cut"]})
    stop_and_restart_query(start_query, paths["output"])
    ann_pseudonym = plain.pseudonym("Ann")
    assert read_published_json(spark, paths["output"]) == [
        *[{"text": "<MENTION>", "file_name": "1/a.ndjson"}] * 2,
        {
            "user": {"name": ann_pseudonym, "screen_name": ann_pseudonym},
            "file_name": "2/a.ndjson",
        },
    ]
    assert (
        Vault(spark, paths["vault"]).entries().count()
        == read_published(spark, paths["quarantine"]).count()
        == 1
    )


def test_ingest_loads_files_once_and_accounts_for_every_line(
    spark, tmp_path, schedule, schema_file
):
    paths = {name: f"{tmp_path}/{name}" for name in ("table", "ledger", "quarantine")}
    source = write_tree(
        tmp_path / "in", {"a.tmp": [{"id": "1", "text": "x"}, "{'id': 2}", " ", "[]"]}
    )

    def start_query():
        return ingest_files(spark, source, schedule, schema_file=schema_file, **paths)

    stop_and_restart_query(start_query, paths["ledger"])
    start_query().awaitTermination()
    ingested_df = read_published(spark, paths["table"])
    assert row_multiset(ingested_df.select("file_name", "id", "text")) == row_multiset(
        [("a.tmp", None, "x"), ("a.tmp", 2, None)]
    )
    assert summarize_line_counts(read_published(spark, paths["ledger"])).collect() == [
        ("a.tmp", 4, 1, 1, 1, 2)
    ]
    assert read_published(spark, paths["quarantine"]).collect() == [("a.tmp", "[]")]


def test_ingest_drains_backlog_in_small_batches_including_hidden_files(
    spark, tmp_path, schema_file
):
    paths = {name: f"{tmp_path}/{name}" for name in ("table", "ledger", "quarantine")}
    schedule = Schedule(f"{tmp_path}/progress", batch_bytes=10)
    file_names = ["a", "b", "c", "_late/d", ".e"]
    for available_files in (file_names[:-1], file_names):
        source = write_tree(
            tmp_path / "in", dict.fromkeys(available_files, [{"id": 1}])
        )
        ingest_files(
            spark, source, schedule, schema_file=schema_file, **paths
        ).awaitTermination()
    table = VersionedTable(spark, paths["table"])
    assert sorted(row.file_name for row in table.read().collect()) == sorted(file_names)
    assert list(table.version.batches.values()) == [3]


def test_deduplicates_posts_keeping_first_delivery(
    spark, tmp_path, schedule, deliver, policy
):
    vault = f"{tmp_path}/vault"
    output = f"{tmp_path}/output"

    def start_query():
        return publish_first_deliveries(
            feed_df, schedule, vault=vault, output=output, key=KEY, policy=policy
        )

    feed_df = deliver(
        {"seq": 2, "id": 1, "text": "again"},
        {"seq": 1, "id": 1, "text": "@a"},
        {"seq": 3},
        {"seq": 4},
    )
    start_query().awaitTermination()
    deliver({"seq": 5, "id": 1, "text": "edited"}, {"seq": 6, "id": 2}, {"seq": 7})
    stop_and_restart_query(start_query, output)
    assert row_multiset(
        read_published(spark, output).select("seq", "text")
    ) == row_multiset([(1, "<MENTION>"), (3, None), (4, None), (6, None), (7, None)])


def test_large_vault_join_scans_batch_once_and_handles_nulls_and_duplicates(
    spark, tmp_path, schedule, deliver, policy, as_if_large, capsys
):
    vault = f"{tmp_path}/vault"
    output = f"{tmp_path}/output"
    Vault.create(
        vault,
        make_df(spark, ENTRIES_SCHEMA, [(1, "7", "Ann", None), (2, "8", "Bob", None)]),
    )
    feed_df = deliver(
        {
            "seq": 1,
            "id": 1,
            "user": person("Ann"),
            "entities": make_mentions(*map(person, ["Bob", None, "Ann", "Cy"])),
        },
        {"seq": 2, "id": 1, "user": person("Dropped")},
        *[{"seq": 3, "id": 2, "user": person("Bob")}] * 2,
        {"seq": 4, "id": 3},
        {"seq": 5, "user": person("Ann")},
        {"seq": None, "user": person("Dropped")},
    )
    plans, original_append = {}, VersionedTable.append

    def capture_plan_and_append(table, df, **options):
        plans[table.path] = physical_plan(df, capsys)
        return original_append(table, df, **options)

    with mock.patch.object(VersionedTable, "append", capture_plan_and_append):
        publish_first_deliveries(
            feed_df, schedule, vault=vault, output=output, key=KEY, policy=policy
        ).awaitTermination()
    output_df = read_published(spark, output).select(
        "seq", "user.name", "entities.user_mentions.name"
    )
    assert sorted(output_df.collect()) == [
        (1, "7", ["8", None, "7", plain.pseudonym("Cy")]),
        *[(3, "8", None)] * 2,
        (4, None, None),
        (5, "7", None),
    ]
    assert {row.name for row in Vault(spark, vault).entries().collect()} == {
        "Ann",
        "Bob",
        "Cy",
    }
    assert plans[output].count(") InMemoryTableScan") == 1


def test_incremental_jobs_mask_only_configured_fields(
    spark, tmp_path, deliver, schema_file, policy
):
    post = {"id": 1, "text": "@kept", "timestamp_ms": "@masked"}
    posts_df = records(spark, post, depth=0)
    source = write_tree(tmp_path / "in", {"a": [post]})
    feed_schedule, file_schedule = (
        Schedule(f"{tmp_path}/progress-{i}") for i in range(2)
    )
    file_options = {"schema_file": schema_file, "quarantine": f"{tmp_path}/bad-lines"}
    jobs = [
        lambda **settings: backfill(posts_df, **settings),
        lambda **settings: upsert_release(
            posts_df, quarantine=f"{tmp_path}/bad", **settings
        ),
        lambda **settings: publish_first_deliveries(
            deliver(post), feed_schedule, **settings
        ).awaitTermination(),
        lambda **settings: deidentify_arriving_files(
            spark, source, file_schedule, **file_options, **settings
        ).awaitTermination(),
    ]
    for i, job in enumerate(jobs):
        output = f"{tmp_path}/output-{i}"
        job(
            vault=f"{tmp_path}/vault",
            output=output,
            key=KEY,
            policy=policy,
            fields=["timestamp_ms"],
        )
        assert read_published(spark, output).select(
            "text", "timestamp_ms"
        ).collect() == [("@kept", "<MENTION>")]


def test_live_vault_handles_out_of_order_batches_and_compaction(
    spark, tmp_path, schedule, deliver, monkeypatch
):
    monkeypatch.setattr(versioned, "WRITES_PER_MERGE", 2)
    vault = f"{tmp_path}/vault"
    Vault.create(
        vault,
        make_df(
            spark,
            ENTRIES_SCHEMA,
            [(1, "6", "Ann", "old"), (2, "7", "Ann", None), (3, "8", "Cy", "cy")],
        ),
    )

    def start_query():
        return keep_vault_current(feed_df, schedule, vault=vault, key=KEY)

    feed_df = deliver(
        {
            "seq": 9,
            "user": person("Bob", "newer"),
            "entities": make_mentions(person("Ann")),
        }
    )
    start_query().awaitTermination()
    deliver({"seq": 1, "user": person("Bob", "older")})
    stop_and_restart_query(start_query, f"{vault}/{OBSERVATIONS}")
    assert row_multiset(read_live_vault(spark, vault)) == row_multiset(
        [
            ("Ann", "7", None, 9, 1),
            ("Bob", plain.pseudonym("Bob"), "newer", 9, 2),
            ("Cy", "8", "cy", None, 0),
        ]
    )
    assert len(Vault(spark, vault).sightings().folders()) == 1


def test_interleaved_streaming_batch_and_erasure_jobs_share_one_vault(
    spark, tmp_path, schedule, deliver, policy
):
    vault = f"{tmp_path}/vault"
    release = f"{tmp_path}/release"

    def run_stream(*posts):
        keep_vault_current(
            deliver(*posts), schedule, vault=vault, key=KEY
        ).awaitTermination()

    run_stream({"user": person("Ann")}, {"user": person("Bob", "first")})
    posts_df = records(spark, {"user": person("Ann")}, {"user": person("Cy")}, depth=0)
    deidentify_table(posts_df, vault=vault, output=release, key=KEY, policy=policy)
    names = ("Ann", "Bob", "Cy")
    owners_df = resolve_owners(Vault(spark, vault).entries()).select(
        "pseudonym", "name"
    )
    assert row_multiset(owners_df) == row_multiset(
        zip(map(plain.pseudonym, names), names)
    )

    publish(
        read_published(spark, release).select("user", "entities.user_mentions"), release
    )
    request_schema = (
        "request_id bigint, requested_at timestamp_ntz, kind string, name string"
    )
    erase_subjects(
        make_df(spark, request_schema, [(1, None, "erase", "Ann")]),
        release=release,
        vault=vault,
    )
    run_stream({"seq": 3, "user": person("Bob", "second")})
    assert row_multiset(
        read_live_vault(spark, vault).drop("pseudonym")
    ) == row_multiset([("Bob", "second", 3, 2), ("Cy", "handle", None, 0)])
    assert {row.name for row in Vault(spark, vault).sightings().read().collect()} == {
        "Bob"
    }


def test_hourly_counts_include_late_records_regardless_of_time_zone(
    spark, tmp_path, schedule, deliver, policy, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    output = f"{tmp_path}/counts"
    arrival_ms = 1_709_294_400_000

    def start_query():
        return monitor_hourly(feed_df, schedule, output=output, finders=policy.finders)

    def make_post(age_ms, text="@a"):
        return {"timestamp_ms": str(arrival_ms - age_ms), "text": text}

    feed_df = deliver(
        make_post(HOUR_MS, "@a @b"),
        make_post(HOUR_MS + 1),
        {"timestamp_ms": "12\n", "text": "@a"},
    )
    start_query().awaitTermination()
    deliver(make_post(1), make_post(arrival_ms), make_post(1, "nothing"), {})
    stop_and_restart_query(start_query, output)
    assert row_multiset(
        read_published(spark, output).drop("entity_type")
    ) == row_multiset(
        [
            (arrival_ms - HOUR_MS, 3, 2, 0),
            (arrival_ms - 2 * HOUR_MS, 1, 1, 1),
            (0, 1, 1, 1),
        ]
    )
    assert records_without_event_time(spark, output) == 2


def test_erase_requests_match_posts_regardless_of_arrival_order(
    spark, tmp_path, schedule, deliver
):
    output = f"{tmp_path}/matches"
    state_dir = f"{tmp_path}/memory"

    def stage_requests(*rows):
        schema = (
            "request_id bigint, requested_at timestamp_ntz, kind string, name string"
        )
        return stage_as_stream(make_df(spark, schema, rows), f"{tmp_path}/requests")

    def start_query():
        return match_erase_requests(
            feed_df, requests_df, schedule, output=output, memory=state_dir, key=KEY
        )

    early_request = (1, "2024-03-01T12:00:00", "erase", "Ann")
    feed_df = deliver(
        {
            "seq": 1,
            "user": person("Bob"),
            "entities": make_mentions(person("Bob"), person("Ann")),
        }
    )
    requests_df = stage_requests(
        early_request,
        early_request,
        (5, "2024-03-01T00:00:00", "access", "Ann"),
        (6, "2024-03-01T00:00:00", "erase", None),
    )
    start_query().awaitTermination()
    deliver(
        {"seq": 2, "received_at": "2025-01-01T00:00:00", "user": person("Ann")},
        {"seq": 3},
    )
    stage_requests(
        early_request,
        (2, "2024-03-08T12:00:00", "erase", "Bob"),
        (3, "2024-03-08T12:00:01", "erase", "Bob"),
    )
    stop_and_restart_query(start_query, f"{state_dir}/requests")
    assert row_multiset(read_published(spark, output)) == row_multiset(
        [(1, 1, "withhold"), (1, 2, "withhold"), (2, 1, "recall")]
    )
    assert sorted(
        row.request_id
        for row in read_published(spark, f"{state_dir}/requests").collect()
    ) == [1, 2, 3]
