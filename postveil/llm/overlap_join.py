"""Size-aware set similarity join within a single task.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). Similar
sets share at least two prefix tokens. Small prefixes are matched by enumerating their two-token subsets,
which stays cheap even when individual tokens are frequent. Large prefixes would have too many subsets,
so the inverted lists of their tokens are scanned instead. The size boundary minimises the total cost.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from postveil.llm.vectors import parent_indices, slice_by_budget, ranges, runs

_BATCH_SIZE = 1 << 20
# All subsets are held in memory at once, whereas inverted list scans are batched.
_SUBSET_BUDGET = 1 << 21


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens that a set of each size must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def similar_pairs(
    tokens: np.ndarray,
    lengths: np.ndarray,
    sizes: np.ndarray,
    pair_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets in the square ``pair_mask`` whose Jaccard similarity is at least ``threshold``.

    ``tokens`` concatenates ``lengths`` tokens from each set, in a global token order. Any remaining tokens
    counted in ``sizes`` are unique to their set and are treated as sorting first.
    """
    required_overlap = min_overlap(sizes, threshold)
    in_prefix = ranges(0, lengths) < (lengths - required_overlap + 2).repeat(lengths)
    codes = np.unique(tokens[in_prefix], return_inverse=True)[1] + 1
    # Sets small enough to match on a single token all get sentinel token 0 as a second shared token.
    tiny_sets = np.flatnonzero(required_overlap == 1)
    rows = np.append(tiny_sets, parent_indices(lengths)[in_prefix])
    codes = np.append(np.zeros_like(tiny_sets), codes)
    order = rows.argsort(kind="stable")
    rows, codes = rows[order], codes[order]

    candidates = candidate_pair_mask(
        rows, codes, len(sizes), choose_size_boundary(rows, codes, len(sizes))
    )
    left, right = np.nonzero(candidates & pair_mask)
    overlaps = count_overlaps(tokens, lengths, left, right)
    is_similar = (
        overlaps * threshold.denominator
        >= (sizes[left] + sizes[right] - overlaps) * threshold.numerator
    )
    return left[is_similar], right[is_similar]


def choose_size_boundary(rows: np.ndarray, codes: np.ndarray, n_sets: int) -> int:
    """Return the minimum size at which a set is treated as large.

    The cost of a large set is the total length of its tokens' inverted lists. The cost of a small set is
    its subset count plus the lengths of the subsets' lists, estimated assuming independent tokens.
    """
    list_lengths = np.bincount(codes)[codes]
    sizes = np.bincount(rows, minlength=n_sets)
    n_subsets = sizes * (sizes - 1) // 2
    scan_cost = np.bincount(rows, list_lengths, n_sets)
    subset_cost = n_subsets + (
        scan_cost**2 - np.bincount(rows, list_lengths**2, n_sets)
    ) / (2 * n_sets)
    within_budget = np.bincount(sizes, n_subsets).cumsum() <= _SUBSET_BUDGET
    extra_cost = np.bincount(sizes, subset_cost - scan_cost).cumsum()[within_budget]
    return int(np.append(0, extra_cost).argmin())


def candidate_pair_mask(
    rows: np.ndarray, codes: np.ndarray, n_sets: int, boundary: int
) -> np.ndarray:
    """Return a square mask of sets sharing at least two tokens. ``rows`` is sorted and maps each code to its set."""
    is_large = np.bincount(rows, minlength=n_sets)[rows] >= boundary
    scan_mask = _count_cooccurrences(rows, codes, is_large, n_sets) >= 2

    rows, codes = rows[~is_large], codes[~is_large]
    starts, sizes = runs(rows)
    n_following = (starts + sizes).repeat(sizes) - np.arange(len(rows)) - 1
    first = codes.repeat(n_following)
    second = codes[ranges(np.arange(len(rows)) + 1, n_following)]
    subsets = np.minimum(first, second) << 32 | np.maximum(first, second)
    subset_mask = (
        _count_cooccurrences(
            rows.repeat(n_following), subsets, np.ones(len(subsets), bool), n_sets
        )
        >= 1
    )
    return scan_mask | scan_mask.T | subset_mask


def count_overlaps(
    tokens: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact intersection size of each pair of sets, using one bitmap per set."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = parent_indices(lengths)[is_shared[codes]]
    bits = is_shared.cumsum()[codes[is_shared[codes]]]
    bitmaps = np.zeros((len(lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    overlaps = np.empty(len(left), np.int64)
    batch_size = max(_BATCH_SIZE // bitmaps.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitmaps[left[batch]] & bitmaps[right[batch]]
        ).sum(axis=1)
    return overlaps


def component_roots(n_sets: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest index in each set's connected component, treating the given pairs as edges."""
    roots = np.arange(n_sets)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _count_cooccurrences(
    rows: np.ndarray, keys: np.ndarray, is_probe: np.ndarray, n_sets: int
) -> np.ndarray:
    """Count co-occurrences for each pair of sets by scanning the inverted list of each ``is_probe`` entry's key."""
    order = keys.argsort()
    rows, is_probe = rows[order], is_probe[order]
    starts, sizes = runs(keys[order])
    probe_rows = rows[is_probe]
    starts = starts.repeat(sizes)[is_probe]
    sizes = sizes.repeat(sizes)[is_probe]
    counts = np.zeros(n_sets * n_sets, np.int64)
    for batch in slice_by_budget(sizes, _BATCH_SIZE):
        pair_indices = (probe_rows[batch] * n_sets).repeat(sizes[batch]) + rows[
            ranges(starts[batch], sizes[batch])
        ]
        counts += np.bincount(pair_indices, minlength=len(counts))
    return counts.reshape(n_sets, n_sets)
