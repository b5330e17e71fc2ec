"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import functools
import math
import operator
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from postveil.functions.sql import let_expr
from postveil.operators.frames import filter_computed
from postveil.session import get_shuffle_partitions

_ROW_OVERHEAD_BYTES = 48
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 10_000
_N_RANGES = 64


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "left",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to ``lookup``; ``how`` is inner or any left join.

    The lookup table's size is measured unless the caller passes ``lookup_bytes``. The table is
    broadcast if it is within the session's broadcast threshold. Otherwise both sides are
    shuffled, and each hot key is salted in proportion to its frequency.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_broadcast_bytes(lookup)
    if lookup_bytes <= _broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(lookup), on, how)
    return _salted_join(df, lookup, on, how)


def attach_lookup(
    df: DataFrame,
    keys: Column,
    lookup: DataFrame,
    output: str,
    record_keys: DataFrame | None = None,
) -> DataFrame:
    """Add the map column ``output`` with the ``lookup`` entries that match each record's array of ``keys``.

    Use this to look up values nested in arrays, since a lambda cannot contain a join. ``lookup`` has two
    columns: a unique key and its value. The map is null if no key matches.

    The lookup table's size is measured first. Within the session's broadcast threshold, it is sent to every
    task and ``df`` is not shuffled. Above it, ``df`` is shuffled once, with hot keys salted across tasks.

    The shuffle path takes three extra passes over ``df`` to determine its keys. To skip them, pass
    ``record_keys`` with one row per record and key, and two columns: a non-null record ID and the key.
    If an earlier join already partitioned ``df`` by that ID, it is not shuffled again.
    """
    key, value = lookup.columns
    lookup_bytes = measure_broadcast_bytes(lookup)
    if lookup_bytes == 0:
        null_map = F.lit(None).cast(
            MapType(*[field.dataType for field in lookup.schema])
        )
        return df.withColumn(output, null_map)
    if lookup_bytes <= _broadcast_threshold(df.sparkSession):
        return _binary_search_lookup(
            df, keys, lookup, output, lookup_bytes // _ROW_OVERHEAD_BYTES
        )
    entries = F.map_from_entries(F.collect_set(F.struct(key, value))).alias(output)
    if record_keys is not None:
        record_id, _ = record_keys.columns
        matches = lookup_join(
            record_keys.toDF(record_id, key), lookup, key, "inner", lookup_bytes
        )
        return df.join(
            matches.groupBy(record_id).agg(entries).hint("merge"), record_id, "left"
        )
    # Hash collisions only add extra entries to the affected records' maps.
    hash_col = f"_keys_{uuid.uuid4().hex}"
    hashed = df.withColumn(hash_col, F.xxhash64(keys))
    exploded_keys = hashed.select(
        hash_col, F.array_distinct(keys).alias(key)
    ).withColumn(key, F.explode_outer(key))
    entries_by_hash = (
        lookup_join(exploded_keys, lookup, key, "inner", lookup_bytes)
        .groupBy(hash_col)
        .agg(entries)
    )
    return _salted_join(hashed, entries_by_hash, hash_col, "left").drop(hash_col)


def covering_ranges(df: DataFrame, column: str) -> Column:
    """Build a pushdown-friendly predicate of a few ranges that cover every integer in ``column``.

    Unlike a single min/max range, it is not widened by an outlier.
    """
    value = F.col(column)
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return F.lit(False)
    bucket = F.floor(
        (value.cast("double") - float(min_value))
        * _N_RANGES
        / float(max_value - min_value + 1)
    )
    bounds = (
        df.filter(value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(value), F.max(value))
        .collect()
    )
    return functools.reduce(
        operator.or_, [value.between(low, high) for _, low, high in bounds]
    )


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the broadcast size of ``df`` in bytes by scanning its rows."""
    return df.select(size_in_bytes()).first()[0]


def size_in_bytes() -> Column:
    """Return the aggregate size expression used by ``measure_broadcast_bytes``."""
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _broadcast_threshold(spark: SparkSession) -> int:
    """Return the adaptive (AQE) broadcast threshold in bytes, falling back to the static threshold."""
    static_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    threshold = spark.conf.get(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", static_threshold
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _binary_search_lookup(
    df: DataFrame, keys: Column, lookup: DataFrame, output: str, max_rows: int
) -> DataFrame:
    """Aggregate the lookup table into one sorted array and binary search it for each key.

    Unlike a literal, a scalar subquery keeps the table's contents out of the query plan. Subqueries are not
    allowed in lambdas, so it gets its own column, which Spark inlines because it is referenced only once.
    """
    pairs = lookup.toDF("key", "value").filter(F.isnotnull("key"))
    entries = pairs.agg(F.sort_array(F.collect_list(F.struct("*")))).scalar()
    steps = ", ".join(str(1 << bit) for bit in reversed(range(max_rows.bit_length())))
    matches = let_expr(
        entries=F.col(output),
        keys=F.array_distinct(keys),
        nearest=f"""
            transform(keys, key -> get(entries, aggregate(
                array({steps}), 0, (at, step) -> if(get(entries, at + step).key <= key, at + step, at))))""",
        found="filter(nearest, (entry, i) -> entry.key = keys[i])",
        result="if(size(found) > 0, map_from_entries(found), NULL)",
    )
    # Optimizer barrier: merging with an expensive child projection would block inlining and copy the table per row.
    return (
        filter_computed(df, F.lit(True))
        .withColumn(output, entries)
        .withColumn(output, matches)
    )


def _salted_join(df: DataFrame, lookup: DataFrame, on: str, how: str) -> DataFrame:
    """Join with salted hot keys, replicating their lookup rows once per salt.

    The salt is derived from the input partition ID. Unlike a random salt, it is stable across task
    retries, and unlike a row hash, it also distributes exact duplicates.
    """
    hot_keys = _hot_keys(df, on)
    if not hot_keys:
        return df.join(lookup.hint("merge"), on, how)
    hash_col, n_salts_col, salt_col = (
        f"_{name}_{uuid.uuid4().hex}" for name in ("hash", "salts", "salt")
    )
    values_sql = ", ".join(f"({key_hash}L, {count})" for key_hash, count in hot_keys)
    salt_counts = F.broadcast(
        df.sparkSession.sql(f"VALUES {values_sql}").toDF(hash_col, n_salts_col)
    )
    n_salts = F.coalesce(n_salts_col, F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.withColumn(hash_col, F.xxhash64(on)).join(
            salt_counts, hash_col, "left"
        )
        return joined.withColumn(salt_col, salt).drop(hash_col, n_salts_col)

    left = add_salt(df, F.spark_partition_id() % n_salts)
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right.hint("merge"), [on, salt_col], how).drop(salt_col)


def _hot_keys(df: DataFrame, on: str) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for each key that would fill more than a quarter of a partition.

    Key frequencies are estimated from a sample. They affect only partitioning, never the join result.
    """
    hashes = df.select(F.xxhash64(on).alias("hash")).sample(_SAMPLE_FRACTION, seed=0)
    counts = hashes.rollup("hash").count().filter(F.col("count") > 1)
    top_counts = dict(counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    n_splits = 4 * get_shuffle_partitions(df.sparkSession)
    salt_counts = {
        key_hash: math.ceil(n_splits * count / total)
        for key_hash, count in top_counts.items()
    }
    return [
        (key_hash, n_salts) for key_hash, n_salts in salt_counts.items() if n_salts > 1
    ]
