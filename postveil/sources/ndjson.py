"""Newline-delimited JSON reader that tracks the status of every line and tolerates malformed records."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postveil.functions.json_values import OBJECT, conform_to_schema, parse_object
from postveil.functions.verbatim import may_have_lossy_number
from postveil.layout import SEQ
from postveil.operators.frames import filter_computed, unnest
from postveil.sources.filesystem import HadoopFileSystem
from postveil.sources.literals import reparse_column
from postveil.sources.text_files import read_text

BLANK = "blank"
JSON = "json"
RECOVERED = "recovered"
REJECTED = "rejected"

DEFAULT_FILE_PATTERNS = ("*.ndjson", "*.jsonl")


def read_lines(
    spark: SparkSession, source: str, patterns: Sequence[str] = ()
) -> DataFrame:
    """Read a file, directory tree or glob as (seq, file_name, line).

    ``file_name`` is relative to the directory. ``seq`` is unique and sorts by file, then by line. If
    ``patterns`` is given, such as ``*.ndjson``, only files with a matching name are read.
    """
    return number_lines(read_text(spark, source, patterns))


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Convert (file_name, block, line) rows, in read order, to (seq, file_name, line).

    Sequence values depend on the input splits. They are stable across task retries, but cache the result
    before a self-join.
    """
    seq = F.struct("file_name", "block", F.monotonically_increasing_id().alias("row"))
    return lines_df.select(seq.alias(SEQ), "file_name", "line")


def parse_lines(lines_df: DataFrame, verbatim: bool = False) -> DataFrame:
    """Parse ``line`` into a nullable variant column ``record`` and add its parse ``status``.

    The status is ``blank``, ``json`` (one strict JSON object), ``recovered`` (a Python dict literal) or
    ``rejected``. Only lines not parsed in the JVM are sent to Python. With ``verbatim``, values that a variant
    would alter are replaced with placeholders, which ``functions.verbatim.restore_literals`` reverses.
    """
    line = F.col("line")
    df = lines_df.withColumn(
        "_strict",
        parse_object(F.when(~may_have_lossy_number(line), line) if verbatim else line),
    )
    retried_df = df.withColumn(
        "_retry", reparse_column(F.when(F.isnull("_strict"), line), verbatim)
    )
    parsed_df = retried_df.withColumn(
        "record", F.coalesce("_strict", F.try_parse_json("_retry.json"))
    )
    status = (
        F.when(F.isnotnull("record"), F.coalesce("_retry.status", F.lit(JSON)))
        .when(F.btrim(line, F.lit(string.whitespace)) == "", BLANK)
        .otherwise(REJECTED)
    )
    return parsed_df.withColumn("status", status).drop("_strict", "_retry")


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` and drop blank and rejected lines."""
    return filter_computed(parse_lines(lines_df), F.isnotnull("record"))


def count_lines(parsed_df: DataFrame) -> DataFrame:
    """Count parsed lines by file and status, returning (file_name, status, n_lines)."""
    return parsed_df.groupBy("file_name", "status").agg(F.count("*").alias("n_lines"))


def summarize_line_counts(counts_df: DataFrame) -> DataFrame:
    """Pivot ``count_lines`` output to one row per file. Blank, rejected and record counts sum to ``n_lines``."""

    def count_with_status(*statuses: str) -> Column:
        return F.sum(
            F.when(F.col("status").isin(*statuses), F.col("n_lines")).otherwise(0)
        )

    return counts_df.groupBy("file_name").agg(
        F.sum("n_lines").alias("n_lines"),
        count_with_status(BLANK).alias("n_blank"),
        count_with_status(REJECTED).alias("n_rejected"),
        count_with_status(RECOVERED).alias("n_recovered"),
        count_with_status(JSON, RECOVERED).alias("n_records"),
    )


def apply_schema(
    records_df: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Project parsed records onto ``schema``, retaining ``passthrough_cols``.

    Undeclared fields are dropped, and values that do not match their declared type become null.
    """
    return unnest(
        records_df,
        F.array(conform_to_schema(F.col("record"), schema)),
        *passthrough_cols,
    )


def to_variant_columns(records_df: DataFrame) -> DataFrame:
    """Expand parsed records into one variant column per distinct top-level key.

    The conversion is lossless: a missing key becomes a SQL null, and a JSON null becomes a variant null.
    """
    members_df = records_df.select(F.col("record").cast(OBJECT).alias("members"))
    keys = sorted(
        key
        for (key,) in members_df.select(F.explode(F.map_keys("members")))
        .distinct()
        .collect()
    )
    return members_df.select(*[F.col("members")[key].alias(key) for key in keys])


def read_schema(spark: SparkSession, path: str) -> StructType:
    """Load a schema from a file containing a JSON-serialized ``StructType``."""
    return StructType.fromJson(json.loads(HadoopFileSystem(spark).read_text(path)))


def write_schema(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write a schema to a new JSON file that ``read_schema`` can load."""
    HadoopFileSystem(spark).create_text(path, json.dumps(schema.jsonValue()))
