"""Non-recursive suffix array construction by Lyndon grouping (Baier, 2016; Bertram, Ellert and Fischer, 2021).

Suffixes are initially grouped by their first byte. Phase 1 finalizes the groups in descending order. Each suffix
in the highest unprocessed group points to its previous smaller suffix, the nearest unprocessed position to its
left. That suffix's Lyndon prefix is extended by the finalized one, which moves it to a new group directly above
its old one. Afterwards, each group holds the suffixes that share a longest Lyndon prefix. Phase 2 visits the groups
in ascending order and sorts each by the rank of the suffix after the prefix, which is in a lower group and
therefore already ranked.

The groups of a single string must be processed sequentially, so the work is vectorized across strings: each array
operation finalizes one group of every string.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from alongside.llm.arrays import offsets, concat_ranges, run_lengths, run_starts


def build_suffix_arrays(strings: Sequence[bytes]) -> np.ndarray:
    """Return the concatenated suffix arrays of all strings, as offsets into the concatenated strings."""
    lengths = np.array([len(string) for string in strings], np.int64)
    # Insert a sentinel before each string and after the last. The sentinels form the lowest group.
    sentinels = offsets(lengths + 1)
    string_ids = np.arange(len(strings) + 1).repeat([*(lengths + 1), 1])
    first_symbols = string_ids * 256 + np.frombuffer(
        b"\0".join([b"", *strings, b""]), np.uint8
    )
    first_symbols[sentinels] = -1

    rank = np.zeros(len(string_ids), np.int64)
    shape = (len(strings), lengths.max(initial=0) + 1, len(rank))
    for step in reversed(
        list(
            _finalize_groups_descending(
                _SuffixGroups(first_symbols), offsets(lengths) + len(sentinels)
            )
        )
    ):
        # A suffix with more repeats of the Lyndon prefix sorts higher, since what follows is smaller than the prefix.
        group_indices = np.arange(len(step.groups)).repeat(step.sizes)
        sort_keys = np.ravel_multi_index(
            (group_indices, step.exits - step.members, rank[step.exits]), shape
        )
        rank[step.members[sort_keys.argsort()]] = concat_ranges(step.groups, step.sizes)

    suffix_array = np.empty(lengths.sum(), np.int64)
    suffix_array[np.delete(rank, sentinels) - len(sentinels)] = np.arange(
        len(suffix_array)
    )
    return suffix_array


class _Step(NamedTuple):
    """Finalized groups, their members in text order, and the end offset of each member's Lyndon prefix repeats."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    exits: np.ndarray


class _SuffixGroups:
    """Groups of suffixes, each covering an interval of the suffix array and identified by its start index.

    Member lists are stored in an append-only pool, and stale entries are filtered out on read. Each move is
    triggered by a distinct finalized suffix, so the pool size never exceeds twice the number of suffixes.
    """

    def __init__(self, first_symbols: np.ndarray):
        count = len(first_symbols)
        self.of, self.ending_at, self.size, self._list_start, self._list_length = (
            np.zeros((5, count + 1), np.int64)
        )
        self._pool = np.empty(2 * count, np.int64)
        self._pool_used = 0
        order = first_symbols.argsort(kind="stable")
        starts = run_starts(first_symbols[order])
        self._open(order, starts, starts)

    def members(self, groups: np.ndarray) -> np.ndarray:
        lengths = self._list_length[groups]
        candidates = self._pool[concat_ranges(self._list_start[groups], lengths)]
        return candidates[self.of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their current group's interval, ordered by repeat count."""
        sort_keys = self.of[suffixes] * len(self.of) + repeats
        order = sort_keys.argsort(kind="stable")
        suffixes = suffixes[order]
        group_ids = self.of[suffixes]
        starts = run_starts(group_ids)
        old_groups = group_ids[starts]
        moved_counts = run_lengths(starts, len(suffixes))
        remaining = self.size[old_groups] - moved_counts
        self.size[old_groups] = remaining
        self.ending_at[(old_groups + remaining)[remaining > 0]] = old_groups[
            remaining > 0
        ]
        starts = run_starts(sort_keys[order])
        self._open(
            suffixes,
            starts,
            concat_ranges(old_groups + remaining, moved_counts)[starts],
        )

    def _open(
        self, suffixes: np.ndarray, starts: np.ndarray, groups: np.ndarray
    ) -> None:
        sizes = run_lengths(starts, len(suffixes))
        self.of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self._list_length[groups] = sizes
        self.ending_at[groups + sizes] = groups
        self._list_start[groups] = self._pool_used + starts
        self._pool[self._pool_used : self._pool_used + len(suffixes)] = suffixes
        self._pool_used += len(suffixes)


def _finalize_groups_descending(
    groups: _SuffixGroups, bounds: np.ndarray
) -> Iterator[_Step]:
    """Finalize each string's groups in descending order. `bounds` delimits each string's suffix array range."""
    # Unprocessed positions form a doubly linked list. The span from one to the next is its current Lyndon prefix.
    prev_pos = np.arange(-1, len(groups.of))
    next_pos = np.arange(1, len(groups.of) + 2)
    lower_bounds, cursors = bounds[:-1], bounds[1:]
    while (active := cursors > lower_bounds).any():
        lower_bounds = lower_bounds[active]
        cursors = groups.ending_at[cursors[active]]
        members = groups.members(cursors)

        # Consecutive members repeat the same Lyndon word and share their previous smaller suffix.
        predecessors = prev_pos[members]
        starts = np.flatnonzero(predecessors != np.concatenate(([-1], members[:-1])))
        repeats = run_lengths(starts, len(members))
        prev_smaller = predecessors[starts]
        run_ends = next_pos[members[starts + repeats - 1]]
        next_pos[prev_smaller], prev_pos[run_ends] = run_ends, prev_smaller
        yield _Step(cursors, groups.size[cursors], members, run_ends.repeat(repeats))

        not_sentinel = groups.of[prev_smaller] > 0
        groups.promote(prev_smaller[not_sentinel], repeats[not_sentinel])
