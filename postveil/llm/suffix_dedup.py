"""Exact substring deduplication across documents using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. Suffixes that start with the same
window are adjacent in a suffix array. The corpus is too large for one array, so its suffixes are
partitioned into many small ones, with equal windows always in the same partition:

1. A window's *anchor* (minimizer) is its half-length substring with the smallest hash. Equal windows have
   equal anchors, so a window whose anchor is unique to one document cannot repeat and needs no sorting.
2. The remaining windows are extracted as *segments* (the ``piece`` column), each a run of consecutive
   windows assigned to the same suffix array. More frequent anchors are partitioned more finely, so
   that no array grows with the corpus.
3. Each suffix array gives the minimum ``doc_id`` that contains each of its windows.

Hashes are only used for partitioning. Matches are compared byte by byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postveil.llm.census import Features, SharedFeatures, map_shards_with_feature_counts
from postveil.llm.documents import (
    document_key_columns,
    checkpoint_and_release,
    text_bytes,
)
from postveil.llm.spans import kept_text, with_spans
from postveil.llm.suffix_array import suffix_arrays
from postveil.llm.vectors import (
    combine_hashes,
    flatten_binary_column,
    flatten_list_column,
    to_list_array,
    mix64,
    parent_indices,
    ranges,
    runs,
    sliding_min,
    split_batches,
)

# Windows whose anchor occurs at most this often are partitioned with one chunk of a document containing the anchor.
# A duplicated passage is then shuffled as a few long segments.
_RARE_ANCHOR = 64
_STRETCH_BYTES = 1024
# Other windows are partitioned by the bytes around their anchor. Maps an anchor count threshold to a band width:
# above that count, anchor offsets within an array differ by less than the width. At width 1 all windows are equal.
_PLACES_BY_COUNT = {256: 4, 65_536: 1}

# Longer texts are split into overlapping slices. ``origin`` is a slice's byte offset in the text.
_SLICE_BYTES = 1 << 18
_SCAN_BYTES = 1 << 15
_SORT_BYTES = 3 << 18
_RANGE = "doc_id bigint, text_key bigint, start int, end int"
_PIECE_OR_RANGE = f"{_RANGE}, array_id bigint, piece binary, starts array<int>"


def find_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``spans``: byte ranges covered by substrings of ``min_bytes`` that also occur under a smaller ``doc_id``.

    Substrings never cross document boundaries and are matched against the original input. Duplicates within
    a single document, or among rows with the same id, are not flagged. Rows with a null id are excluded from
    matching: they get no spans and cause none. Null, empty and short texts get no spans.
    Texts are never truncated, other columns are preserved, and empty input gives empty output.
    """
    if min_bytes < 16:
        raise ValueError(f"min_bytes must be at least 16, not {min_bytes}")
    texts = docs.select(*document_key_columns(), text_bytes().alias("data")).filter(
        F.isnotnull("doc_id")
    )
    slice_offsets = F.sequence(
        F.lit(0),
        F.greatest(F.length("data") - min_bytes, F.lit(0)),
        F.lit(_SLICE_BYTES),
    )
    data = F.substring("data", F.col("origin") + 1, F.lit(_SLICE_BYTES + min_bytes - 1))
    slices = texts.withColumn("origin", F.explode(slice_offsets)).withColumn(
        "data", data
    )
    find = partial(_find_anchors, width=min_bytes)
    extract = partial(_extract_segments, width=min_bytes)
    segments = checkpoint_and_release(
        map_shards_with_feature_counts(
            slices, ["doc_id", "text_key", "origin"], find, extract, _PIECE_OR_RANGE
        )
    )
    duplicates = (
        segments.filter(F.isnotnull("piece"))
        .drop("start", "end")
        .repartition("array_id")
        .sortWithinPartitions("array_id", "doc_id")
        .mapInArrow(partial(_search_segments, width=min_bytes), _RANGE)
    )
    return with_spans(
        docs,
        duplicates.unionByName(
            segments.filter(F.isnull("piece")).select(duplicates.columns)
        ),
    )


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Run ``find_repeated_passages`` and remove the spans from ``text``. Multi-byte characters are never split."""
    return find_repeated_passages(docs, min_bytes).withColumn("text", kept_text())


@dataclass(frozen=True)
class _Anchors(Features):
    """Byte offsets within the shard of each anchor and of its first and last window."""

    places: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def _anchor_bytes(width: int) -> int:
    return width // 16 * 8


def _find_anchors(shard: pa.Table, width: int) -> _Anchors:
    data, offsets = flatten_binary_column(shard["data"])
    n_windows = len(data) - width + 1
    anchors = [
        _scan_anchors(data, block_start, width)
        for block_start in range(0, n_windows, _SCAN_BYTES)
    ]
    anchors = np.concatenate([np.empty((3, 0), np.int64), *anchors], axis=1)
    positions, first_windows, hashes = anchors[:, runs(anchors[0])[0]]
    last_windows = np.append(first_windows, n_windows)[1:] - 1

    rows = offsets.searchsorted(positions, "right") - 1
    first_windows = np.maximum(first_windows, offsets[rows])
    last_windows = np.minimum(last_windows, offsets[rows + 1] - width)
    in_bounds = first_windows <= last_windows
    rows = rows[in_bounds]
    positions = positions[in_bounds]
    doc_hashes = mix64(shard["doc_id"].to_numpy() ^ shard["text_key"].to_numpy()).view(
        np.int64
    )
    text_starts = offsets[:-1] - shard["origin"].to_numpy()
    chunk_ids = mix64(
        doc_hashes[rows] + (positions - text_starts[rows]) // _STRETCH_BYTES
    ).astype(np.int32)
    return _Anchors(
        mix64(hashes[in_bounds]),
        rows,
        chunk_ids,
        positions,
        first_windows[in_bounds],
        last_windows[in_bounds],
    )


def _scan_anchors(data: np.ndarray, block_start: int, width: int) -> np.ndarray:
    """Return the position, first window and hash of each anchor in a block. Ties resolve to the leftmost."""
    block = data[block_start : block_start + _SCAN_BYTES + width - 1]
    uint64_view = np.ndarray(len(block) - 7, "<u8", block, strides=1)
    hashes = combine_hashes(mix64(uint64_view), _anchor_bytes(width) // 8, step=8).view(
        np.int64
    )
    minimizers = sliding_min(
        hashes >> 32 << 32 | np.arange(len(hashes)), width - _anchor_bytes(width) + 1
    )
    first_windows, _ = runs(minimizers)
    positions = minimizers[first_windows] & 0xFFFFFFFF
    return np.stack(
        [block_start + positions, block_start + first_windows, hashes[positions]]
    )


def _extract_segments(
    shard: pa.Table, anchors: _Anchors, shared: SharedFeatures, width: int
) -> pa.Table:
    """Return the shard's segments, each with its start offsets in the shard's earliest document containing it.

    Later duplicates within the shard are emitted directly as ranges, so even a passage that occurs in
    every document is shuffled only once per shard.
    """
    data, offsets = flatten_binary_column(shard["data"])
    text = data.tobytes()
    rare = _rare_anchor_segments(anchors, shared, width)
    common = _common_anchor_segments(text, anchors, shared, width)
    array_ids, starts, ends = np.concatenate([rare, common], axis=1)
    code_by_segment: dict[bytes, int] = {}
    code_iter = (
        code_by_segment.setdefault(text[start:end], len(code_by_segment))
        for start, end in zip(starts.data, ends.data)
    )
    codes = np.fromiter(code_iter, np.int64, len(starts))
    rows = offsets.searchsorted(starts, "right") - 1
    text_starts = offsets[rows] - shard["origin"].to_numpy()[rows]
    starts, ends, doc_ids = (
        starts - text_starts,
        ends - text_starts,
        shard["doc_id"].to_numpy()[rows],
    )
    min_doc_ids = np.full(len(code_by_segment), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]

    original_indices = np.flatnonzero(~is_duplicate)
    original_indices = original_indices[
        np.lexsort((rows[original_indices], codes[original_indices]))
    ]
    run_starts, n_starts = runs(codes[original_indices], rows[original_indices])
    segments = {
        **{
            name: shard[name].take(rows[original_indices[run_starts]])
            for name in ("doc_id", "text_key")
        },
        "array_id": array_ids[original_indices[run_starts]],
        "piece": pa.array(list(code_by_segment), pa.binary()).take(
            codes[original_indices[run_starts]]
        ),
        "starts": to_list_array(starts[original_indices].astype(np.int32), n_starts),
    }
    duplicate_ranges = _merge_ranges(
        shard, rows[is_duplicate], starts[is_duplicate], ends[is_duplicate]
    )
    return pa.concat_tables(
        [duplicate_ranges, pa.table(segments)], promote_options="default"
    )


def _rare_anchor_segments(
    anchors: _Anchors, shared: SharedFeatures, width: int
) -> np.ndarray:
    """Return (array id, start, end) for each run of windows whose rare anchors have the same label."""
    is_rare = shared.counts <= _RARE_ANCHOR
    index = shared.index[is_rare]
    labels = shared.labels[is_rare]
    run_starts, run_lengths = runs(
        labels, anchors.rows[index], index - np.arange(len(index))
    )
    first = index[run_starts]
    last = index[run_starts + run_lengths - 1]
    return np.stack(
        [
            labels[run_starts],
            anchors.first_windows[first],
            anchors.last_windows[last] + width,
        ]
    )


def _common_anchor_segments(
    text: bytes, anchors: _Anchors, shared: SharedFeatures, width: int
) -> np.ndarray:
    """Return (array id, start, end) for the windows of common anchors, grouped into bands by anchor offset.

    The array id is the hash of the bytes shared by every possible window in the band.
    """
    is_common = shared.counts > _RARE_ANCHOR
    index = shared.index[is_common]
    max_offset = width - _anchor_bytes(width)
    band_widths = np.array([max_offset + 1, *_PLACES_BY_COUNT.values()])
    band_widths = band_widths[
        np.searchsorted(list(_PLACES_BY_COUNT), shared.counts[is_common])
    ]
    first_bands = (anchors.places[index] - anchors.last_windows[index]) // band_widths
    n_bands = (
        (anchors.places[index] - anchors.first_windows[index]) // band_widths
        - first_bands
        + 1
    )

    index = index.repeat(n_bands)
    band_widths = band_widths.repeat(n_bands)
    max_starts = anchors.places[index] - ranges(first_bands, n_bands) * band_widths
    min_starts = np.maximum(
        max_starts - band_widths + 1, anchors.places[index] - max_offset
    )
    overlaps = (
        text[start:end]
        for start, end in zip(max_starts.data, (min_starts + width).data)
    )
    array_ids = np.fromiter(
        map(xxhash.xxh3_64_intdigest, overlaps), np.uint64, len(index)
    ).view(np.int64)
    starts = np.maximum(min_starts, anchors.first_windows[index])
    last_windows = np.minimum(max_starts, anchors.last_windows[index])
    return np.stack([array_ids, starts, last_windows + width])


def _search_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges in segments sorted by ``array_id`` and ``doc_id``.

    A segment depends only on preceding segments, so an array can be split at any row as long as its
    distinct segments are carried over into the next block.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in split_batches(batches, "piece", _SORT_BYTES):
        block = pa.concat_batches([*carryover, batch])
        encoded = block["piece"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        distinct = block.take(np.unique(codes, return_index=True)[1])
        data, offsets = flatten_binary_column(encoded.dictionary)
        array_starts, _ = runs(distinct["array_id"].to_numpy())
        suffixes = suffix_arrays(data, np.append(offsets[array_starts], len(data)))
        min_doc_ids = _min_doc_id_per_window(
            data, offsets, suffixes, distinct["doc_id"].to_numpy(), width
        )
        yield from _repeated_ranges(
            block, offsets[codes], np.diff(offsets)[codes], min_doc_ids, width
        ).to_batches()
        carryover = [distinct.slice(array_starts[-1])]


def _min_doc_id_per_window(
    data: np.ndarray,
    offsets: np.ndarray,
    suffixes: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the minimum ``doc_id`` of the segments containing each window, indexed by window start."""
    segment_indices = parent_indices(np.diff(offsets))
    has_window = np.arange(len(data)) + width <= offsets[1:][segment_indices]
    suffixes = suffixes[has_window[suffixes]]
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)
    run_starts, run_lengths = runs(windows[suffixes])
    min_doc_ids = np.empty(len(data), np.int64)
    min_doc_ids[suffixes] = np.minimum.reduceat(
        doc_ids[segment_indices[suffixes]], run_starts
    ).repeat(run_lengths)
    return min_doc_ids


def _repeated_ranges(
    block: pa.RecordBatch,
    places: np.ndarray,
    lengths: np.ndarray,
    min_doc_ids: np.ndarray,
    width: int,
) -> pa.Table:
    """Return the ranges that also occur in an earlier document, for the segments at offsets ``places``."""
    n_windows = lengths - width + 1
    rows = parent_indices(n_windows)
    windows = ranges(places, n_windows)
    is_duplicate = min_doc_ids[windows] < block["doc_id"].to_numpy()[rows]
    run_starts, run_lengths = runs(rows, is_duplicate)
    run_starts, run_lengths = (
        run_starts[is_duplicate[run_starts]],
        run_lengths[is_duplicate[run_starts]],
    )
    rows = rows[run_starts]
    segment_starts, n_starts = flatten_list_column(block["starts"].take(rows))
    starts = segment_starts + (windows[run_starts] - places[rows]).repeat(n_starts)
    return _merge_ranges(
        block,
        rows.repeat(n_starts),
        starts,
        starts + (run_lengths + width - 1).repeat(n_starts),
    )


def _merge_ranges(
    table: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Table:
    """Merge adjacent or overlapping ranges within each row and return them with their document keys."""
    starts, ends = np.sort(rows << 32 | starts), np.sort(rows << 32 | ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[is_gap[:-1]], ends[is_gap[1:]]
    doc_keys = {name: table[name].take(starts >> 32) for name in ("doc_id", "text_key")}
    return pa.table(
        {**doc_keys, "start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    )
