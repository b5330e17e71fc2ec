"""Queries for reshaping and exporting nested records."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.functions.posts import PostSlot
from postveil.layout import MERGED_ENTITY_CONTAINER, SEQ, TEXT
from postveil.operators import shape
from postveil.operators.ordering import with_position_in_files
from postveil.plans.table_jobs import export_ndjson
from postveil.queries.common import text_and_names
from postveil.session import new_scratch_dir
from postveil.sources.tables import load_table
from postveil.sources.versioned import publish

PROJECTIONS = {
    "core": ["core"],
    "core_reply": ["core", "reply"],
    "core_repost": ["core", "repost"],
}


def merge_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's merged entity lists, preferring ``extended_entities`` for each list."""
    field_paths = {
        "hashtags": "hashtags.text",
        "urls": "urls.url",
        "mentions": "user_mentions.screen_name",
        "media": "media.media_url",
    }
    entity_cols = [
        F.array_join(f"{MERGED_ENTITY_CONTAINER}.{field}", ",").alias(name)
        for name, field in field_paths.items()
    ]
    return shape.merge_entity_structs(load_table(spark, data_dir, "posts")).select(
        SEQ, *entity_cols
    )


def fill_nulls_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in top-level string, numeric and array columns, and return example columns of each type."""
    return shape.fill_nulls(load_table(spark, data_dir, "posts")).select(
        SEQ,
        "id",
        TEXT,
        "lang",
        "in_reply_to_screen_name",
        "reply_count",
        "possibly_sensitive",
        F.size("withheld_in_countries").alias("n_withheld"),
        F.col("user.location").alias("user_location"),
    )


def project_field_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``PROJECTIONS`` of the records, and count non-null values by projection, path and field."""
    posts = load_table(spark, data_dir, "posts")
    scratch_dir = new_scratch_dir(spark, "projections")

    def publish_and_count(name: str) -> DataFrame:
        table = publish(
            shape.project_groups(posts, PROJECTIONS[name]), f"{scratch_dir}/{name}"
        )
        return shape.count_non_null_fields(table.read()).select(
            F.lit(name).alias("projection"), "*"
        )

    return functools.reduce(DataFrame.union, map(publish_and_count, PROJECTIONS))


def flatten_embedded_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and deduplicate posts, returning each post's occurrence counts and latest content."""
    return shape.deduplicate_posts(load_table(spark, data_dir, "posts"))


def ordered_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as NDJSON in arrival order, and return each line with its position."""
    export = export_ndjson(
        load_table(spark, data_dir, "posts"), new_scratch_dir(spark, "ordered"), [SEQ]
    )
    repost_text = F.col("retweeted_status.text").alias("repost_text")
    return with_position_in_files(export.read().select(SEQ, "id", TEXT, repost_text))


def sink_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as NDJSON without a shuffle, and return every post in the exported files."""

    def select_fields(post: PostSlot) -> dict[str, Column]:
        return {"id": post.get("id"), **text_and_names(post)}

    export = export_ndjson(
        load_table(spark, data_dir, "posts"), new_scratch_dir(spark, "export")
    )
    return shape.flatten_posts(export.read(), select_fields)
