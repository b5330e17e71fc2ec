"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into 64 bits, with the finalizer of SplitMix64."""
    bits = values.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def combine_hashes(hashes: np.ndarray, count: int, step: int = 1) -> np.ndarray:
    """For each place, one hash of the ``count`` scrambled ``hashes`` that follow, ``step`` apart."""
    places = max(len(hashes) - (count - 1) * step, 0)
    combined = hashes[:places].copy()
    for ahead in range(step, count * step, step):
        combined *= 0x9E3779B97F4A7C15
        combined += hashes[ahead : ahead + places]
    return combined


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of neighbouring rows that are equal in all ``columns``."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[0] = is_edge[-1] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    edges = is_edge.nonzero()[0]
    return edges[:-1], edges[1:] - edges[:-1]


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of each range, one range after the other."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of the given lengths, the number of the list that each element is in."""
    return np.arange(len(lengths)).repeat(lengths)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes exceed ``budget`` by less than their last element."""
    starts, _ = runs((sizes.cumsum() - sizes) // budget)
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def flatten_list_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of lists, and the length of each list."""
    return np.asarray(pc.list_flatten(column)), np.asarray(
        pc.list_value_length(column), np.int64
    )


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the offsets at which its values start and end."""
    values = column.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(split: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each non-empty string of the lists, and how many each list holds."""
    encoded = split.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    lengths = np.asarray(split.value_lengths(), np.int64)
    empty = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
    n_empty = np.bincount(
        lengths.cumsum().searchsorted(empty, "right"), minlength=len(lengths)
    )
    return hashes[np.delete(codes, empty)], lengths - n_empty


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``budget`` bytes of a text column, or one longer text."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column]), np.int64)
        yield from (batch[portion] for portion in slice_by_budget(sizes, budget))
    _release_memory()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *key: str
) -> Iterator[pa.Table]:
    """The groups of batches that are sorted by ``key``, one at a time."""
    parts, current = [], None
    for batch in batches:
        columns = [batch[name].to_numpy() for name in key]
        for start, length in zip(*runs(*columns)):
            group = [column[start] for column in columns]
            if parts and group != current:
                yield pa.Table.from_batches(parts)
                parts = []
            parts.append(batch.slice(start, length))
            current = group
    if parts:
        yield pa.Table.from_batches(parts)
    _release_memory()


def _release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task and would keep its peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
