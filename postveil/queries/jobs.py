"""End-to-end de-identification of the ``posts`` table in each execution mode."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.functions.posts import PostSlot
from postveil.layout import SEQ, TEXT
from postveil.operators.deidentify import deidentify, strict_release
from postveil.operators.frames import repartition_if_small
from postveil.operators.identities import list_identities
from postveil.operators.ordering import first_records
from postveil.operators.shape import flatten_posts
from postveil.operators.vault import get_stored_pseudonyms
from postveil.plans import table_jobs
from postveil.queries.common import (
    EXAMPLE_KEY,
    load_policy,
    init_vault,
    text_and_names,
    top_post_view,
    split_deliveries,
)
from postveil.session import cut_lineage, new_scratch_dir
from postveil.sources.tables import load_table
from postveil.sources.vault_store import Vault
from postveil.sources.versioned import VersionedTable, publish, read_published

PREVIEW_RECORDS = 10


def deidentify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the vault, publish the de-identified records and return every post in them."""
    scratch_dir = new_scratch_dir(spark, "deidentify")
    table_jobs.deidentify_table(
        load_table(spark, data_dir, "posts"),
        vault=init_vault(spark, data_dir, scratch_dir),
        output=f"{scratch_dir}/records",
        key=EXAMPLE_KEY,
        policy=load_policy(spark, data_dir),
    )
    return _all_posts_view(read_published(spark, f"{scratch_dir}/records"))


def apply_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify all nesting levels in a single projection, without a vault, and return every post."""
    posts = repartition_if_small(load_table(spark, data_dir, "posts"))
    return _all_posts_view(deidentify(posts, load_policy(spark, data_dir), EXAMPLE_KEY))


def limit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ``PREVIEW_RECORDS`` records exactly as a full run would produce them."""
    preview = first_records(load_table(spark, data_dir, "posts"), PREVIEW_RECORDS)
    stored_pseudonyms = cut_lineage(
        get_stored_pseudonyms(
            list_identities(preview), load_table(spark, data_dir, "vault_entries")
        )
    )
    return top_post_view(
        deidentify(
            preview, load_policy(spark, data_dir), EXAMPLE_KEY, stored_pseudonyms
        ),
        SEQ,
    )


def deidentify_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process two batches against one vault, and return each name's entry and the run that added it."""
    scratch_dir = new_scratch_dir(spark, "runs")
    vault = init_vault(spark, data_dir, scratch_dir)
    policy = load_policy(spark, data_dir)
    for run, batch in enumerate(
        split_deliveries(load_table(spark, data_dir, "posts")), start=1
    ):
        table_jobs.deidentify_table(
            batch,
            vault=vault,
            output=f"{scratch_dir}/run-{run}",
            key=EXAMPLE_KEY,
            policy=policy,
            run=run,
        )
    return Vault(spark, vault).current().drop("entry_no")


def deidentify_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after its first day, resume it and return the records published by day."""
    posts = load_table(spark, data_dir, "posts")
    scratch_dir = new_scratch_dir(spark, "backfill")
    run_backfill = functools.partial(
        table_jobs.backfill,
        posts,
        vault=init_vault(spark, data_dir, scratch_dir),
        output=f"{scratch_dir}/days",
        key=EXAMPLE_KEY,
        policy=load_policy(spark, data_dir),
    )
    run_backfill(max_steps=1)
    run_backfill(days_per_step=31)
    published = VersionedTable(spark, f"{scratch_dir}/days").read_or(
        posts.withColumn("day", F.to_date("received_at"))
    )
    return top_post_view(published, SEQ, "day")


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into a de-identified table, keeping the latest row for each post."""
    scratch_dir = new_scratch_dir(spark, "upsert")
    vault = init_vault(spark, data_dir, scratch_dir)
    policy = load_policy(spark, data_dir)
    for batch in split_deliveries(load_table(spark, data_dir, "posts")):
        table_jobs.upsert_release(
            batch,
            vault=vault,
            output=f"{scratch_dir}/release",
            quarantine=f"{scratch_dir}/quarantine",
            key=EXAMPLE_KEY,
            policy=policy,
        )
    return read_published(spark, f"{scratch_dir}/release").select(
        "id",
        SEQ,
        TEXT,
        F.col("user.name").alias("author"),
        "favorite_count",
        "first_seq",
    )


def deidentify_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a release containing only keyed ID hashes, masked full text and language."""
    release = strict_release(
        load_table(spark, data_dir, "posts"), load_policy(spark, data_dir), EXAMPLE_KEY
    )
    return publish(release, new_scratch_dir(spark, "strict")).read()


def _all_posts_view(records: DataFrame) -> DataFrame:
    def select_fields(post: PostSlot) -> dict[str, Column]:
        handle = post.get("user.screen_name")
        return {
            "id": post.get("id"),
            "author_screen_name": handle,
            **text_and_names(post),
        }

    return flatten_posts(records, select_fields).select(
        SEQ, "path", "id", TEXT, "author", "author_screen_name", "mentions"
    )
