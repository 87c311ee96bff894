"""Suffix array construction by Lyndon grouping (Baier, 2016), with no recursion or symbol renaming.

A suffix's *context* is a Lyndon word that prefixes it, initially just its first symbol. Suffixes
with equal contexts form a group, identified by the first rank that it occupies.

Phase one visits groups in descending order. A visited context is complete and is appended to the
context of its *previous smaller* suffix, which moves to a new group just above its old one. Phase
two visits groups in ascending order. The suffix following a context belongs to a lower group and is
already ranked, which determines the order within the current group.

Texts are sorted as a batch, one group per text per step, so that every step is vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from liftframe.llm.arrays import concat_ranges, split_at_boundaries


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return suffix positions in lexicographic order for each text delimited by ``offsets``."""
    # Insert a sentinel, smaller than every byte, before each text and after the last one.
    symbols = np.insert(data.astype(np.int64) + 1, offsets, 0)
    sentinels = offsets + np.arange(len(offsets))
    visits = list(_LyndonGroups(symbols, sentinels).descend())

    rank = np.zeros(len(symbols), np.int64)
    for visit in reversed(visits):
        order = (visit.tier * len(rank) + rank[visit.rest]).argsort(kind="stable")
        rank[visit.members[order]] = concat_ranges(visit.groups, visit.sizes)

    sentinels_before = np.arange(1, len(offsets)).repeat(np.diff(offsets))
    suffixes = np.empty(len(data), np.int64)
    suffixes[np.delete(rank, sentinels) - sentinels_before] = np.arange(len(data))
    return suffixes


class _GroupVisit(NamedTuple):
    """One completed group per text. Each member is a repeated context followed by ``rest``."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    # Group id plus extra repeats. ``rest`` sorts below the context, so fewer repeats sort first.
    tier: np.ndarray
    rest: np.ndarray


class _LyndonGroups:
    def __init__(self, symbols: np.ndarray, sentinels: np.ndarray) -> None:
        self._count = count = len(symbols)
        self._sentinels = sentinels
        positions = np.arange(count)
        keys = np.cumsum(symbols == 0) * (symbols.max() + 1) + symbols
        keys, members = np.divmod(np.sort(keys * count + positions), count)

        # Doubly linked list of unvisited suffixes. A context extends to the next node, and the
        # node before a run of equal contexts is that run's previous smaller suffix.
        self._previous = positions - 1
        self._next = positions + 1
        self._group_of = np.empty(count, np.int64)
        self._size = np.zeros(count, np.int64)
        self._ending_at = np.zeros(count + 1, np.int64)
        # Each group's members are stored once, in position order; stale entries are skipped on read.
        self._roster = np.empty(2 * count, np.int64)
        self._used = 0
        self._listed_at = np.zeros(count, np.int64)
        self._listed = np.zeros(count, np.int64)
        self._found_groups(members, keys, positions)

    def descend(self) -> Iterator[_GroupVisit]:
        """Yield each text's groups in descending order, stopping before its sentinel."""
        lower_bounds = self._sentinels[:-1]
        groups = self._sentinels[1:]
        while True:
            groups = self._ending_at[groups]
            is_active = groups != lower_bounds
            lower_bounds = lower_bounds[is_active]
            groups = groups[is_active]
            if not len(groups):
                return
            entry_counts = self._listed[groups]
            sizes = self._size[groups]
            members = self._roster[concat_ranges(self._listed_at[groups], entry_counts)]
            members = members[self._group_of[members] == groups.repeat(entry_counts)]

            previous = self._previous[members]
            run_starts, run_lengths = split_at_boundaries(previous[1:] != members[:-1])
            run_ends = run_starts + run_lengths - 1
            parents = previous[run_starts]
            successors = self._next[members[run_ends]]
            self._next[parents], self._previous[successors] = successors, parents
            self._promote(parents, run_lengths)

            tier = (
                groups.repeat(sizes)
                + run_ends.repeat(run_lengths)
                - np.arange(len(members))
            )
            yield _GroupVisit(
                groups, sizes, members, tier, successors.repeat(run_lengths)
            )

    def _promote(self, parents: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move parent suffixes to the top ranks of their groups, ordered by appended run length."""
        old_groups = self._group_of[parents]
        keys = old_groups * self._count + run_lengths
        order = keys.argsort(kind="stable")
        old_groups = old_groups[order]
        run_starts, moved_counts = split_at_boundaries(
            old_groups[1:] != old_groups[:-1]
        )
        old_groups = old_groups[run_starts]
        self._size[old_groups] = remaining_sizes = self._size[old_groups] - moved_counts
        group_ends = old_groups + remaining_sizes
        is_nonempty = remaining_sizes > 0
        self._ending_at[group_ends[is_nonempty]] = old_groups[is_nonempty]
        self._found_groups(
            parents[order], keys[order], concat_ranges(group_ends, moved_counts)
        )

    def _found_groups(
        self, members: np.ndarray, keys: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Create a group for each run of equal keys, occupying its members' ``ranks``."""
        run_starts, sizes = split_at_boundaries(keys[1:] != keys[:-1])
        groups = ranks[run_starts]
        self._group_of[members] = groups.repeat(sizes)
        self._size[groups] = self._listed[groups] = sizes
        self._ending_at[groups + sizes] = groups
        self._listed_at[groups] = self._used + run_starts
        self._roster[self._used : self._used + len(members)] = members
        self._used += len(members)
