"""Operations over globally ordered rows. Rows are range-partitioned evenly, so hot keys do not cause skew."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postveil.llm.documents import checkpoint_and_release, temp_column_name
from postveil.operators.joins import lookup_join

# monotonically_increasing_id stores the row number in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


def with_offsets(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output: str,
    weight: Column | None = None,
) -> tuple[DataFrame, int]:
    """Add ``output``, the count or summed ``weight`` of all preceding rows. Also return the overall total."""
    sorted_df, row_id_col = _sort_into_chunks(df, order_by)
    partition_id = F.shiftright(row_id_col, _ROW_BITS).cast("int")
    if weight is None:
        weight = F.lit(1)
        local_offset = F.col(row_id_col) % (1 << _ROW_BITS)
    else:
        local_offset = (
            F.sum(weight).over(Window.partitionBy(partition_id).orderBy(row_id_col))
            - weight
        )
    # Collects only one row per shuffle partition.
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(weight)).collect())
    starts = list(
        accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0) + 1)), initial=0
        )
    )
    partition_offset = F.from_json(F.lit(json.dumps(starts)), "array<bigint>")[
        partition_id
    ]
    return (
        sorted_df.withColumn(output, partition_offset + local_offset).drop(row_id_col),
        starts[-1],
    )


def carry_forward(
    df: DataFrame, order_by: Sequence[str | Column], column: str
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the last preceding non-null value."""
    sorted_df, row_id_col = _sort_into_chunks(df, order_by)
    partition_col = temp_column_name()
    carry_col = temp_column_name()
    sorted_df = sorted_df.withColumn(partition_col, F.shiftright(row_id_col, _ROW_BITS))
    last_non_null = F.max_by(column, F.when(F.isnotnull(column), F.col(row_id_col)))
    preceding = Window.orderBy(partition_col).rowsBetween(Window.unboundedPreceding, -1)
    carry_df = sorted_df.groupBy(partition_col).agg(last_non_null.alias(column))
    carry_df = carry_df.select(
        partition_col, F.last(column, ignorenulls=True).over(preceding).alias(carry_col)
    )
    local_fill = F.last(column, ignorenulls=True).over(
        Window.partitionBy(partition_col).orderBy(row_id_col)
    )
    filled_df = lookup_join(sorted_df, carry_df, partition_col).withColumn(
        column, F.coalesce(local_fill, carry_col)
    )
    return filled_df.drop(row_id_col, partition_col, carry_col)


def equi_depth_bins(df: DataFrame, value: Column, n_bins: int) -> dict[int, object]:
    """Split the non-null values into bins of roughly equal row count and return the maximum value of each bin.

    A frequent value that would span several bins is assigned to the middle one, and the others are omitted.
    """
    counts = df.groupBy(value.alias("value")).count().filter(F.isnotnull("value"))
    counts, total = with_offsets(counts, ["value"], "before", F.col("count"))
    bin_id = F.expr(f"(2 * before + count) * {n_bins} DIV {2 * max(total, 1)}")
    return dict(sorted(counts.groupBy(bin_id).agg(F.max("value")).collect()))


def count_below(bounds: Sequence[object], value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search. Return 0 for null."""
    if not bounds:
        return F.lit(0)

    def advance(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get(F.lit(list(bounds)), n_below + step - 1) < value, n_below + step
        ).otherwise(n_below)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        F.lit(0),
        advance,
    )


def _sort_into_chunks(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, str]:
    """Return ``df`` sorted, and the name of a new increasing row ID column that encodes the partition ID.

    The input partition ID breaks ties, which spreads a hot key across partitions. Range boundaries are
    sampled, so the result is checkpointed to fix them before anything depends on them.
    """
    row_id_col = temp_column_name()
    ranged_df = df.withColumn(row_id_col, F.spark_partition_id()).repartitionByRange(
        *order_by, row_id_col
    )
    return (
        checkpoint_and_release(
            ranged_df.sortWithinPartitions(*order_by).withColumn(
                row_id_col, F.monotonically_increasing_id()
            )
        ),
        row_id_col,
    )
