"""Non-recursive suffix array construction by grouping.

Based on Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
The first phase groups suffixes by their longest Lyndon prefix; the second orders the suffixes within
each group. Both phases visit every suffix once. A text is processed one group at a time, so the work
is vectorised across many short texts: each step handles one group from every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from postveil.llm.vectors import parent_indices, ranges, runs

# Sentinel for positions before or after a text. Arrays indexed by position reserve their last element for it.
_OUTSIDE = -1


class _FinishedGroups(NamedTuple):
    """One finalised group per text, and the chains of consecutive prefixes formed by its members."""

    slots: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    chain_lengths: np.ndarray
    after_chains: np.ndarray


class _SuffixGroups:
    """Ordered groups of suffixes. A group is a range of suffix array slots, identified by its first slot.

    Members are appended to a log in text order. A suffix that changes group leaves a stale entry in the old one.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        size = len(data)
        self.of, self.end, self.ending_at, self.log_start, self.log_length = np.empty(
            (5, size + 1), np.int32
        )
        self.log = np.empty(2 * size, np.int32)
        self.n_logged = 0
        self.is_open = np.ones(size, bool)
        by_first_byte = np.sort(
            (parent_indices(np.diff(offsets)) << 8 | data) << 31 | np.arange(size)
        )
        slots, sizes = runs(by_first_byte >> 31)
        self._found(slots, sizes, by_first_byte & 0x7FFFFFFF)

    def close(self, groups: np.ndarray) -> np.ndarray:
        """Close the highest open groups and return their members, skipping promoted (already closed) suffixes."""
        log_entries = self.log[
            ranges(self.log_start[groups], self.log_length[groups])
        ].astype(np.intp)
        members = log_entries[self.is_open[log_entries]]
        self.is_open[members] = False
        return members

    def promote(self, suffixes: np.ndarray, chain_lengths: np.ndarray) -> None:
        """Split ``suffixes`` off the top of their groups into one new group per chain length, in ascending order."""
        keys = self.of[suffixes].astype(np.int64) << 32 | chain_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        run_starts, n_promoted = runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.end[old_groups] = ends = self.end[old_groups] - n_promoted
        is_nonempty = ends > old_groups
        self.ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        run_starts, sizes = runs(keys)
        self._found(ranges(ends, n_promoted)[run_starts], sizes, suffixes[order])

    def _found(self, slots: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        self.of[members] = slots.repeat(sizes)
        self.end[slots] = ends = slots + sizes
        self.ending_at[ends] = slots
        self.log_start[slots], self.log_length[slots] = (
            self.n_logged + sizes.cumsum() - sizes,
            sizes,
        )
        self.log[self.n_logged : self.n_logged + len(members)] = members
        self.n_logged += len(members)


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of texts ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    ranks = np.full(len(data) + 1, -1, np.int32)
    for finished_groups in reversed(list(_group_by_lyndon_prefix(data, offsets))):
        _assign_ranks(finished_groups, ranks)
    suffixes = np.empty(len(data), np.intp)
    suffixes[ranks[:_OUTSIDE]] = np.arange(len(data))
    return suffixes


def _group_by_lyndon_prefix(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[_FinishedGroups]:
    """Finalise and yield the groups of each text in descending order.

    Members of the highest open group share a prefix that cannot be extended. It is appended to the
    prefix of each member's previous smaller suffix, which is then promoted above its current group.
    Open suffixes form a linked list, in which that suffix immediately precedes a chain of members.
    """
    groups = _SuffixGroups(data, offsets)
    has_text = offsets[1:] > offsets[:-1]
    starts = offsets[:-1][has_text]
    ends = offsets[1:][has_text]
    prev_open = np.arange(-1, len(data), dtype=np.int32)
    next_open = np.arange(1, len(data) + 2, dtype=np.int32)
    prev_open[starts] = next_open[ends - 1] = _OUTSIDE
    while len(ends):
        highest_groups = groups.ending_at[ends].astype(np.intp)
        members = groups.close(highest_groups)
        predecessors = prev_open[members].astype(np.intp)
        chain_bounds = np.concatenate(
            ([True], predecessors[1:] != members[:-1], [True])
        ).nonzero()[0]
        chain_lengths = chain_bounds[1:] - chain_bounds[:-1]
        prev_smaller = predecessors[chain_bounds[:-1]]
        after_chains = next_open[members[chain_bounds[1:] - 1]]
        next_open[prev_smaller], prev_open[after_chains] = after_chains, prev_smaller
        yield _FinishedGroups(
            highest_groups, ends - highest_groups, members, chain_lengths, after_chains
        )

        in_bounds = prev_smaller != _OUTSIDE
        groups.promote(prev_smaller[in_bounds], chain_lengths[in_bounds])
        has_open_groups = highest_groups > starts
        starts = starts[has_open_groups]
        ends = highest_groups[has_open_groups]


def _assign_ranks(finished_groups: _FinishedGroups, ranks: np.ndarray) -> None:
    """Rank the members of ``finished_groups``. All lower groups must already be ranked.

    Each member consists of its prefix, repeated to the end of its chain, followed by a suffix from a
    lower group. Members therefore sort by ascending repeat count, then by the rank of that suffix.
    """
    slots, sizes, members, chain_lengths, after_chains = finished_groups
    repeats = chain_lengths.cumsum().repeat(chain_lengths) - np.arange(len(members))
    keys = ((slots.repeat(sizes) + repeats) << 32) + ranks[after_chains].repeat(
        chain_lengths
    )
    ranks[members[keys.argsort()]] = ranges(slots, sizes)
