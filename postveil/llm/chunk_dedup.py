"""Passage deduplication using content-defined chunking.

A rolling gear hash is computed over each text. A chunk starts at each local minimum of the hash,
following the local-extremum rule of Bjørner, Blass and Gurevich (2010). A boundary depends only on the few
dozen bytes around it, so an insertion changes only the chunks that it touches. Chunks are then compared
across the corpus by digest.

This is cheaper than ``suffix_dedup`` but coarser: it leaves the partial chunks at both ends of a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.llm.documents import (
    document_key_columns,
    checkpoint_and_release,
    text_bytes,
)
from postveil.llm.spans import kept_text, with_spans
from postveil.llm.vectors import (
    flatten_binary_column,
    mix64,
    ranges,
    sliding_min,
    split_batches,
)
from postveil.operators.frames import repartition_if_small
from postveil.operators.joins import lookup_join

_GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)
# Rolling window size: each byte shifts the 16-bit hash by one bit, so older bytes have no effect.
_GEAR_BYTES = 16
# Score penalties: boundaries prefer word starts and never split a UTF-8 character.
_INSIDE_WORD, _NO_CUT = 1 << 16, 1 << 17
_MAX_CHUNK_RADII = 8
_SCAN_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_SCHEMA = "doc_id bigint, text_key bigint, start int, end int, digest_high bigint, digest_low bigint"


def find_repeated_chunks(
    docs_df: DataFrame, radius: int = 20, min_bytes: int = 64
) -> DataFrame:
    """Add ``spans``: ranges of at least ``min_bytes`` whose chunks also occur under a smaller ``doc_id``.

    Chunks average ``2 * radius`` bytes. Ranges shorter than ``min_bytes`` are treated as common phrases and
    ignored, as are repeats within a single document or among rows with the same ID. Rows with a null ID
    are excluded from matching and get no spans. Null and empty texts get no spans, and duplicate rows get
    identical spans. Text is never truncated, other columns pass through, and empty input gives empty output.
    """
    chunks_df = content_chunks(docs_df.filter(F.isnotnull("doc_id")), radius)
    id_ranges_df = chunks_df.groupBy(*_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_df = id_ranges_df.filter("first_id < last_id").select(
        "digest_high", F.col("digest_low").alias("rest"), "first_id"
    )
    matched_df = lookup_join(
        chunks_df, checkpoint_and_release(shared_df), "digest_high", "inner"
    )
    duplicates_df = matched_df.filter(
        (F.col("digest_low") == F.col("rest")) & (F.col("doc_id") > F.col("first_id"))
    )
    return with_spans(
        docs_df,
        duplicates_df.select("doc_id", "text_key", "start", "end").distinct(),
        min_bytes,
    )


def remove_repeated_chunks(
    docs_df: DataFrame, radius: int = 20, min_bytes: int = 64
) -> DataFrame:
    """Run ``find_repeated_chunks`` and remove the resulting spans from ``text``."""
    return find_repeated_chunks(docs_df, radius, min_bytes).withColumn(
        "text", kept_text()
    )


def content_chunks(docs_df: DataFrame, radius: int = 20) -> DataFrame:
    """Return one row per chunk with its document key, byte range and the two halves of its 128-bit digest."""
    if radius < 1:
        raise ValueError(f"radius must be at least 1, not {radius}")
    texts_df = repartition_if_small(
        docs_df.select(*document_key_columns(), text_bytes().alias("data"))
    )
    return texts_df.mapInArrow(partial(_chunk_batches, radius=radius), _CHUNK_SCHEMA)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "data", _BATCH_BYTES):
        data, offsets = flatten_binary_column(batch["data"])
        boundaries = _add_forced_boundaries(
            data,
            np.union1d(offsets, _find_chunk_boundaries(data, offsets, radius)),
            radius,
        )
        text, starts, ends = data.tobytes(), boundaries[:-1], boundaries[1:]
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(text[start:end])
                for start, end in zip(starts.data, ends.data)
            ]
        )
        high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        row_indices = offsets.searchsorted(starts, "right") - 1
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices)
                    for name in ("doc_id", "text_key")
                },
                "start": (starts - offsets[row_indices]).astype(np.int32),
                "end": (ends - offsets[row_indices]).astype(np.int32),
                "digest_high": high,
                "digest_low": low,
            }
        )


def _find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the positions of the rolling hash's local minima, excluding those whose window spans two texts."""
    lookback = _GEAR_BYTES + radius
    lookahead = radius + 1
    block_starts = range(0, len(data) - lookback - radius, _SCAN_BYTES)
    minima = [
        pos + _local_minima(data[pos : pos + _SCAN_BYTES + lookback + radius], radius)
        for pos in block_starts
    ]
    boundaries = np.concatenate([np.empty(0, np.int64), *minima])
    row_indices = offsets.searchsorted(boundaries, "right") - 1
    return boundaries[
        (boundaries - lookback >= offsets[row_indices])
        & (boundaries + lookahead <= offsets[row_indices + 1])
    ]


def _local_minima(block: np.ndarray, radius: int) -> np.ndarray:
    hashes, window_size = _GEAR_TABLE[block[:-1]], 1
    while window_size < _GEAR_BYTES:
        hashes = (hashes[:-window_size] << window_size) + hashes[window_size:]
        window_size *= 2
    prev_bytes = block[_GEAR_BYTES - 1 : -1]
    next_bytes = block[_GEAR_BYTES:]
    scores = hashes + (prev_bytes > ord(" ")) * np.int32(_INSIDE_WORD)
    scores[next_bytes & 0xC0 == 0x80] = _NO_CUT
    window_min = sliding_min(scores, radius)
    is_local_min = scores[radius:-radius] < np.minimum(
        window_min[: -radius - 1], window_min[radius + 1 :]
    )
    return np.flatnonzero(is_local_min) + _GEAR_BYTES + radius


def _add_forced_boundaries(
    data: np.ndarray, boundaries: np.ndarray, radius: int
) -> np.ndarray:
    """Add boundaries at fixed intervals to split periodic text, which has no local minima.

    Each forced boundary moves back to a nearby word start, or failing that, a character start. A repeated
    word therefore produces the same few chunks regardless of where the run began.
    """
    max_chunk_bytes = _MAX_CHUNK_RADII * radius
    n_forced = (np.diff(boundaries) - 1) // max_chunk_bytes
    forced = boundaries[:-1].repeat(n_forced) + ranges(1, n_forced) * max_chunk_bytes
    forced -= (data[forced[:, None] - np.arange(1, radius + 1)] <= ord(" ")).argmax(
        axis=1
    )
    for _ in range(3):
        forced -= data[forced] & 0xC0 == 0x80
    return np.sort(np.append(boundaries, forced))
