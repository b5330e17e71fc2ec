"""Order-dependent operations that avoid shuffling an entire group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postveil.layout import SEQ
from postveil.session import cut_lineage, get_shuffle_partitions

# Spark pads part file numbers to five digits, so more files than this would not sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def sort_for_write(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range partition and sort ``df`` so its output files, read in name order, are sorted by ``sort_cols``."""
    if get_shuffle_partitions(df.sparkSession) > _MAX_ORDERED_FILES:
        return df.repartitionByRange(
            _MAX_ORDERED_FILES, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def first_records(records: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` records by ``seq``.

    Only ``seq`` is read to find the cutoff. The full records are then fetched with a filter, which lets
    the scan skip nearly all of a large table.
    """
    max_seq = records.select(SEQ).orderBy(SEQ).limit(n).agg(F.max(SEQ)).first()[0]
    return records.filter(F.col(SEQ) <= F.lit(max_seq))


def unique_row_ids(spark: SparkSession, *key: str) -> Column:
    """Generate small, positive, unique row IDs that are stable across retries. ``key`` must be unique.

    Rows are hashed into buckets, and IDs within each bucket increase by the number of buckets.
    """
    n_buckets = 16 * get_shuffle_partitions(spark)
    bucket = F.pmod(F.xxhash64(*key), F.lit(n_buckets))
    return (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint")
        * n_buckets
        + bucket
    )


def with_position_in_files(
    source_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``: the 1-based row number when the source files are read in name order.

    ``source_df`` must come directly from a file source. Rows are numbered within each file block, so only
    the block row counts need a cumulative sum. With ``group_cols``, numbering restarts for each group.
    """
    block_id = F.struct("_metadata.file_name", "_metadata.file_block_start")
    df = source_df.withColumn("_block", block_id)
    block_cols = [*group_cols, "_block"]
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = (
        df.groupBy(*block_cols)
        .count()
        .select(
            *block_cols,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset"),
        )
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_cols).orderBy("_row")
    )
    numbered = df.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_row", block_row_number
    )
    position = (F.col("_offset") + F.col("_row")).alias("position")
    return numbered.join(offsets, block_cols).select(position, *source_df.columns)


def group_consecutive_runs(
    df: DataFrame, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each group's rows, ordered by ``time_col`` and ``seq``, into runs of equal ``value_col``.

    Returns (group_col, run, value_col, start, end, n_rows). ``run`` is 1-based, and ``end`` is the start
    of the next run. Rows are range partitioned into evenly sized chunks regardless of group size. Runs
    are detected within each chunk, and only the chunk boundaries are compared across the group.
    """
    partitioned = df.select(group_col, time_col, SEQ, value_col).repartitionByRange(
        group_col, time_col, SEQ
    )
    # Range boundaries are sampled, so materialize the chunks before they are used twice.
    chunked = cut_lineage(partitioned.withColumn("chunk", F.spark_partition_id()))

    chunk_window = Window.partitionBy(group_col, "chunk")
    by_time = chunk_window.orderBy(time_col, SEQ)
    is_run_start = (F.row_number().over(by_time) == 1) | ~F.lag(value_col).over(
        by_time
    ).eqNullSafe(F.col(value_col))
    partial_runs = (
        chunked.withColumn("changes", is_run_start)
        .withColumn("piece", F.count_if("changes").over(by_time))
        .groupBy(group_col, "chunk", "piece", value_col)
        .agg(F.min(time_col).alias("start"), F.count("*").alias("n_rows"))
    )

    boundaries = partial_runs.groupBy(group_col, "chunk").agg(
        F.count("*").alias("n_pieces"),
        F.min("start").alias("chunk_start"),
        F.min_by(value_col, "piece").alias("first"),
        F.max_by(value_col, "piece").alias("last"),
    )
    by_chunk = Window.partitionBy(group_col).orderBy("chunk")
    continues_run = (F.row_number().over(by_chunk) > 1) & F.lag("last").over(
        by_chunk
    ).eqNullSafe(F.col("first"))
    offsets = boundaries.withColumn(
        "n_new", F.col("n_pieces") - continues_run.cast("int")
    ).select(
        group_col,
        "chunk",
        (F.sum("n_new").over(by_chunk) - F.col("n_pieces")).alias("offset"),
        F.lead("chunk_start").over(by_chunk).alias("next_chunk_start"),
    )

    return (
        partial_runs.withColumn(
            "next_start", F.lead("start").over(chunk_window.orderBy("piece"))
        )
        .join(offsets, [group_col, "chunk"])
        .groupBy(group_col, (F.col("offset") + F.col("piece")).alias("run"), value_col)
        .agg(
            F.min("start").alias("start"),
            F.max_by(F.coalesce("next_start", "next_chunk_start"), "chunk").alias(
                "end"
            ),
            F.sum("n_rows").alias("n_rows"),
        )
    )
