"""Bounded stratified sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postveil.operators.joins import lookup_join


def sample_rows(df: DataFrame, stratum: Column, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per stratum, deterministically by row hash.

    Each stratum is first downsampled to about twice that many rows, before the rows are shuffled.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*df.columns), 11) / (1 << 53)
    stratified_df = df.withColumn("stratum", F.struct(stratum.alias("value")))
    counted_df = lookup_join(
        stratified_df, stratified_df.groupBy("stratum").count(), "stratum"
    )
    candidates = counted_df.filter(
        hash_fraction * F.col("count") < 2 * max_rows + 20
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("stratum").orderBy(hash_fraction)
    )
    return (
        candidates.withColumn("number", row_number)
        .filter(F.col("number") <= max_rows)
        .select(df.columns)
    )
