"""Queries for parsing, validating and profiling the raw lines in ``post_lines``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postveil.functions.json_posts import embedding_depth
from postveil.functions.json_values import as_integer, as_string
from postveil.functions.posts import PostSlot
from postveil.functions.recognizers import ALL_TYPES
from postveil.operators import raw_records
from postveil.operators.frames import repartition_if_small
from postveil.operators.shape import flatten_posts
from postveil.queries.common import (
    write_declared_schema,
    declared_schema,
    load_finders,
    text_and_names,
)
from postveil.session import cut_lineage, new_scratch_dir
from postveil.sources import ndjson
from postveil.sources.tables import load_table
from postveil.sources.versioned import publish

LINE_KEY = "line_id"


def scan_ndjson_recover(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Return each line's status, ID and text, recovering Python literals and quarantining rejected lines."""
    parsed = ndjson.parse_lines(_load_lines(spark, data_dir))
    return _with_quarantine(
        parsed,
        quarantine_path,
        F.when(F.col("status") == ndjson.REJECTED, F.col("status")),
        F.col("status"),
        as_integer(F.variant_get("record", "$.id", "variant")).alias("id"),
        as_string(F.variant_get("record", "$.text", "variant")).alias("text"),
    )


def validate_records(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Report whether each record's structure is safe to de-identify, and quarantine invalid records."""
    is_valid = F.isnull("bad_field")
    return _with_quarantine(
        raw_records.validate(ndjson.parse_records(_load_lines(spark, data_dir))),
        quarantine_path,
        F.col("bad_field"),
        is_valid.alias("valid"),
        F.col("bad_field"),
        F.when(is_valid, embedding_depth(F.col("posts"))).alias("depth"),
    )


def scan_ndjson_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each record's posts using a schema file. Type mismatches become null; deeper nesting is dropped."""

    def select_fields(post: PostSlot) -> dict[str, Column]:
        return {
            "id": post.get("id"),
            "retweet_count": post.get("retweet_count"),
            **text_and_names(post),
        }

    schema = ndjson.read_schema(
        spark, write_declared_schema(spark, data_dir, new_scratch_dir(spark, "schema"))
    )
    records = ndjson.apply_schema(
        ndjson.parse_records(_load_lines(spark, data_dir)), schema, LINE_KEY
    )
    return flatten_posts(records, select_fields, keep=[LINE_KEY])


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and the blank, rejected and recovered lines in each file."""
    return ndjson.summarize_line_counts(
        ndjson.count_lines(ndjson.parse_lines(_load_lines(spark, data_dir)))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undeclared fields, which one file job would drop and the other would pass through unmasked."""
    return raw_records.schema_drift(
        ndjson.parse_records(_load_lines(spark, data_dir)),
        declared_schema(spark, data_dir),
    )


def pii_field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII types in each field of the raw records to identify fields that need masking."""
    records = ndjson.parse_records(_load_lines(spark, data_dir))
    return raw_records.personal_data_by_field(
        records, load_finders(spark, data_dir, ALL_TYPES)
    )


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(load_table(spark, data_dir, "post_lines"))


def _with_quarantine(
    lines: DataFrame, quarantine_path: str | None, reason: Column, *output_cols: Column
) -> DataFrame:
    """Quarantine lines with a non-null ``reason`` and return ``output_cols`` for all lines, parsing only once.

    ``quarantine_path`` defaults to a new directory under the shared scratch directory.
    """
    rejection = F.when(
        F.isnotnull(reason), F.struct("file_name", "line", reason.alias("reason"))
    )
    classified = cut_lineage(
        lines.select(LINE_KEY, *output_cols, rejection.alias("refused"))
    )
    quarantine_path = quarantine_path or new_scratch_dir(
        lines.sparkSession, "quarantine"
    )
    publish(
        classified.filter(F.isnotnull("refused")).select(LINE_KEY, "refused.*"),
        quarantine_path,
    )
    return classified.drop("refused")
