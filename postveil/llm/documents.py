"""Shared helpers for building document keys, checkpointing and joining results back to the input."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.sql import identifier
from postveil.operators.joins import lookup_join
from postveil.session import cut_lineage

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key_columns() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_key``), which distinguishes documents with duplicate ids."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_key"),
    ]


def words(text: Column) -> Column:
    """Tokenise ``text`` into lowercase runs of Unicode letters, marks and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files.

    Those files are never read again, but Spark would otherwise keep them until its next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_DROP_SHUFFLE_FILES)
    conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        return cut_lineage(df.select("*"))
    finally:
        conf.set(_DROP_SHUFFLE_FILES, previous_value)


def attach(df: DataFrame, findings: DataFrame, *key: Column) -> DataFrame:
    """Left join the non-key columns of ``findings`` onto ``df``, replacing columns with the same name.

    ``findings`` must be unique on its leading columns, which are matched to ``key`` with null-safe equality.
    """
    join_key = temp_column_name()
    value_columns = findings.columns[len(key) :]
    key_struct = F.struct(*findings.columns[: len(key)])
    lookup = checkpoint_and_release(
        findings.select(key_struct.alias(join_key), *value_columns)
    )
    keyed = df.withColumn(
        join_key, F.struct(*map(Column.alias, key, findings.columns))
    ).drop(*value_columns)
    return lookup_join(keyed, lookup, join_key).drop(join_key)


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step``, which may filter rows or modify ``text``, and return exactly the columns of ``docs``.

    The step receives ``doc_id``, ``text`` and an ``others`` struct, so it cannot overwrite any other column.
    """
    passthrough = F.struct(
        *map(identifier, docs.drop("doc_id", "text").columns),
        F.lit(0).alias(temp_column_name()),
    )
    transformed = step(docs.select("doc_id", "text", passthrough.alias("others")))
    return transformed.select("doc_id", "text", "others.*").select(
        *map(identifier, docs.columns)
    )
