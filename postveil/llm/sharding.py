"""Hilbert curve sharding over multiple metadata columns.

A lexicographic sort gives files tight min/max bounds on the first column only. A Hilbert curve clusters
rows that are close in all columns, so a filter on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postveil.functions.sql import identifier
from postveil.llm.documents import temp_column_name
from postveil.llm.ordering import count_below, equi_depth_bins, with_offsets


def assign_shards(
    df: DataFrame, dimensions: Sequence[str], n_shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index`` and the zero-based ``shard`` and ``slot`` (the row's position within its shard).

    Each of the ``dimensions`` is quantised into ``2 ** bits`` order-preserving bins of roughly equal row
    count, with nulls in the first. Rows are sorted by the Hilbert index of their bins and split into
    contiguous shards whose row counts differ by at most one, so a heavily skewed value simply spans
    several shards. Ties are broken by the exact values and then by ``doc_id``, nulls first; rows that
    still tie get adjacent slots. No ``text`` column is required, and other columns pass through. If the
    input is empty or has fewer rows than shards, some shards stay empty.
    """
    if n_shards < 1 or not 1 <= bits <= 12 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "give at least one shard and one dimension, of up to 12 bits each and 63 bits in all"
        )

    @F.pandas_udf("bigint")
    def curve_index(bins: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(bins.to_numpy().T, bits))

    values = [F.col(identifier(name)) for name in dimensions]
    idx_col = temp_column_name()
    pos_col = temp_column_name()
    bins = F.struct(
        *(
            _quantise(df, value, 1 << bits).alias(f"axis{axis}")
            for axis, value in enumerate(values)
        )
    )
    indexed_df, n_rows = with_offsets(
        df.withColumn(idx_col, curve_index(bins)), [idx_col, *values, "doc_id"], pos_col
    )
    shard = f"({pos_col} * {n_shards} DIV {max(n_rows, 1)})"
    shard_start = f"({shard} * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    output_exprs = {
        "curve_index": idx_col,
        "shard": f"int({shard})",
        "slot": f"{pos_col} - {shard_start}",
    }
    return indexed_df.withColumns(
        {name: F.expr(sql) for name, sql in output_exprs.items()}
    ).drop(idx_col, pos_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new ``path`` as Parquet, partitioned by shard and in curve order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each dimension's min, max and null count per shard, for readers that prune shards themselves."""

    def column_stats(name: str) -> Column:
        value = F.col(identifier(name))
        stats = (
            F.min(value).alias("min"),
            F.max(value).alias("max"),
            F.count_if(value.isNull()).alias("n_null"),
        )
        return F.struct(*stats).alias(name)

    return sharded_df.groupBy("shard").agg(*map(column_stats, dimensions))


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``coords``; see Skilling, "Programming the Hilbert Curve" (2004)."""
    axes = coords.astype(np.int64)
    for bit in reversed(range(1, bits)):
        lower_bits = (1 << bit) - 1
        for axis in axes:
            is_reflected = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & lower_bits * (1 - is_reflected)
            axes[0] ^= swap_mask | lower_bits * is_reflected
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _quantise(df: DataFrame, value: Column, n_bins: int) -> Column:
    upper_bounds = equi_depth_bins(df, value, n_bins)
    bin_id = F.get(
        F.lit([*upper_bounds, n_bins - 1]),
        count_below(list(upper_bounds.values()), value),
    )
    return F.when(value.isNull(), 0).otherwise(bin_id)
