"""Compute corpus-wide frequencies for the features of each text.

A text has a feature, such as a shingle, for every few bytes, and nearly all of them are unique.
Exploding to one row per feature, aggregating and joining back would shuffle many times the corpus
size. Instead:

1. The texts are partitioned into shards of a few megabytes. Each shard pre-aggregates its features and
   sends the partial counts, as packed arrays, to buckets chosen by feature hash.
2. Each bucket sums the partial counts and returns totals only for features in more than one text.
3. Each shard is cogrouped with its totals and processes its texts.

A feature is sent to its bucket once per shard, regardless of its frequency. Within a bucket it is
identified by a 32-bit hash. Colliding features are counted together, consistently across shards:
counts are never underestimated, and a shared feature is never missed.

Shard and bucket sizes stay constant as the corpus grows, so the arrays they exchange get shorter. Beyond
a few terabytes, each array holds a single feature and the cost matches that of a plain aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postveil.llm.vectors import (
    flatten_list_column,
    to_list_array,
    parent_indices,
    runs,
)
from postveil.session import get_shuffle_partitions

_SHARD_BYTES = 4 << 20
_ROW_BYTES = 32
_SHARDS_PER_BUCKET = 1.5
_MESSAGE_SCHEMA = (
    "shard int, bucket int, hashes array<int>, counts array<bigint>, labels array<int>"
)


@dataclass(frozen=True)
class Features:
    """The features in a shard, as parallel arrays of 64-bit hashes, source row indices and 32-bit labels."""

    hashes: np.ndarray
    rows: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class SharedFeatures:
    """Features that occur in multiple texts: their index in ``Features``, corpus-wide count and minimum label."""

    index: np.ndarray
    counts: np.ndarray
    labels: np.ndarray


def map_shards_with_feature_counts[T: Features](
    texts_df: DataFrame,
    key: Sequence[str],
    extract_features: Callable[[pa.Table], T],
    process_shard: Callable[[pa.Table, T, SharedFeatures], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_shard`` to each shard of ``texts_df`` and return the resulting rows with the given ``schema``.

    ``texts_df`` must have a binary ``data`` column. Rows are deduplicated by ``key``.
    """
    n_bytes = texts_df.select(F.sum(F.length("data") + _ROW_BYTES)).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / _SHARD_BYTES), get_shuffle_partitions(texts_df.sparkSession)
    )
    n_buckets = math.ceil(n_shards / _SHARDS_PER_BUCKET)

    def count_features(shard: pa.Table) -> pa.Table:
        return _count_shard_features(
            shard["shard"][0], extract_features(shard), n_buckets
        )

    def map_shard(shard: pa.Table, totals: pa.Table) -> pa.Table:
        features = extract_features(shard)
        return process_shard(
            shard, features, _lookup_shared_features(features, totals, n_buckets)
        )

    shards = _deduplicate_and_shard(texts_df, key, n_shards).groupBy("shard")
    counts_df = shards.applyInArrow(
        count_features, f"{_MESSAGE_SCHEMA}, shared array<boolean>"
    )
    totals_df = (
        _repartition_round_robin(counts_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket, _MESSAGE_SCHEMA)
    )
    return shards.cogroup(
        _repartition_round_robin(totals_df, "shard").groupBy("shard")
    ).applyInArrow(map_shard, schema)


def _repartition_round_robin(df: DataFrame, group_id_col: str) -> DataFrame:
    """Assign groups to partitions round-robin by ID. Hash partitioning would heavily skew task sizes."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), group_id_col)


def _deduplicate_and_shard(
    texts_df: DataFrame, key: Sequence[str], n_shards: int
) -> DataFrame:
    """Add ``shard`` and deduplicate by ``key``: per batch before the shuffle, then globally after it."""

    def dedup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_rows = np.asarray(
                indexed.group_by(key, use_threads=False).aggregate([("row", "min")])[
                    "row_min"
                ]
            )
            yield batch if len(first_rows) == len(batch) else batch.take(first_rows)

    shard_id = F.pmod(F.xxhash64(*key), F.lit(n_shards)).cast("int")
    sharded_df = _repartition_round_robin(
        texts_df.mapInArrow(dedup_batches, texts_df.schema).withColumn(
            "shard", shard_id
        ),
        "shard",
    )
    row_number = F.row_number().over(Window.partitionBy("shard", *key).orderBy("shard"))
    return sharded_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def _bucket_addresses(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket ID into the upper 32 bits of an int64 and the within-bucket hash into the lower 32."""
    return ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _count_shard_features(
    shard_id: pa.Scalar, features: Features, n_buckets: int
) -> pa.Table:
    addresses = _bucket_addresses(features.hashes, n_buckets)
    order = addresses.argsort()
    addresses = addresses[order]
    row_indices = features.rows[order]
    feature_starts, counts = runs(addresses)
    addresses = addresses[feature_starts]
    bucket_starts, lengths = runs(addresses >> 32)
    in_other_text = row_indices != row_indices[feature_starts].repeat(counts)
    return pa.table(
        {
            "shard": pa.repeat(shard_id, len(bucket_starts)),
            "bucket": (addresses[bucket_starts] >> 32).astype(np.int32),
            "hashes": to_list_array(addresses.astype(np.int32), lengths),
            "counts": to_list_array(counts, lengths),
            "labels": to_list_array(
                np.minimum.reduceat(features.labels[order], feature_starts), lengths
            ),
            "shared": to_list_array(
                np.logical_or.reduceat(in_other_text, feature_starts), lengths
            ),
        }
    )


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    hashes, lengths = flatten_list_column(bucket["hashes"])
    order = hashes.argsort()
    _, n_shards = runs(hashes[order])
    order = order[
        (n_shards > 1).repeat(n_shards)
        | flatten_list_column(bucket["shared"])[0][order]
    ]
    feature_starts, n_shards = runs(hashes[order])
    counts = np.add.reduceat(
        flatten_list_column(bucket["counts"])[0][order], feature_starts
    ).repeat(n_shards)
    labels = np.minimum.reduceat(
        flatten_list_column(bucket["labels"])[0][order], feature_starts
    ).repeat(n_shards)

    inverse_order = order.argsort()
    source_rows = parent_indices(lengths)[order[inverse_order]]
    row_starts, lengths = runs(source_rows)
    return pa.table(
        {
            "shard": bucket["shard"].take(source_rows[row_starts]),
            "bucket": bucket["bucket"].take(source_rows[row_starts]),
            "hashes": to_list_array(hashes[order[inverse_order]], lengths),
            "counts": to_list_array(counts[inverse_order], lengths),
            "labels": to_list_array(labels[inverse_order], lengths),
        }
    )


def _lookup_shared_features(
    features: Features, totals: pa.Table, n_buckets: int
) -> SharedFeatures:
    hashes, lengths = flatten_list_column(totals["hashes"])
    shared_addresses = np.asarray(totals["bucket"], np.int64).repeat(
        lengths
    ) << 32 | hashes.view(np.uint32)
    positions = (
        pc.index_in(
            _bucket_addresses(features.hashes, n_buckets), pa.array(shared_addresses)
        )
        .fill_null(-1)
        .to_numpy()
    )
    index = np.flatnonzero(positions >= 0)
    return SharedFeatures(
        index,
        *(
            flatten_list_column(totals[name])[0][positions[index]]
            for name in ("counts", "labels")
        ),
    )
