"""DataFrame helpers that avoid recomputing expensive expressions and improve parallelism."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.sources.filesystem import HadoopFileSystem

# Typical size of a Parquet row group, the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20
# Above this ratio of largest partition to average rows per core, the straggler costs more than a shuffle.
_MAX_SKEW_RATIO = 1.5


def unnest(
    df: DataFrame, structs: Column, *keep_cols: str | Column, index: str | None = None
) -> DataFrame:
    """Explode an array of structs into one row per element, with ``keep_cols`` and the struct's fields.

    The array is computed in a separate projection so the scan can prune unused nested fields.
    The outer explode prevents Spark from recomputing it in an inferred filter.
    """
    pos_col = index or "_index"
    projected = df.select(*keep_cols, structs.alias("_structs"))
    exploded = projected.select(
        "*", F.posexplode_outer("_structs").alias(pos_col, "_struct")
    )
    output_cols = [*projected.columns[:-1], *([index] if index else [])]
    return exploded.filter(F.isnotnull(pos_col)).select(*output_cols, "_struct.*")


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive columns without computing them twice.

    Predicate pushdown moves an ordinary filter below its input projection by duplicating the
    projection's expressions. Generators are not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is a few small files. Larger inputs are returned unchanged."""
    fs = HadoopFileSystem(df.sparkSession)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < fs.count_inputs(df) < n_cores
        and fs.input_bytes(df) < n_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if is_small else df


def repartition_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition file-based input across all cores if a partition far exceeds the average rows per core.

    Unlike ``repartition_if_small``, this counts rows, so it detects filters that leave most partitions empty.
    """
    if not HadoopFileSystem(df.sparkSession).count_inputs(df):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    [max_fraction] = partition_counts.agg(F.max("count") / F.sum("count")).first()
    return (
        df.repartition(n_cores)
        if (max_fraction or 0) * n_cores > _MAX_SKEW_RATIO
        else df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
