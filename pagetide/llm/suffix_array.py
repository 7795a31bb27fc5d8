"""Suffix arrays by grouping on Lyndon prefixes (Baier, 2016; Bertram, Ellert and Fischer, 2021).

The *Lyndon prefix* of a suffix extends to the next smaller suffix. The first phase sorts suffixes
into groups with equal Lyndon prefixes, processing groups in descending order. The second processes
them in ascending order and sorts within each group. Neither phase renames symbols or recurses.

Both phases process groups sequentially. To amortise the overhead of each numpy call, many strings
are sorted as a batch: each step handles the next group of every string.
"""

import numpy as np

from pagetide.llm.arrays import concat_ranges, run_bounds

SENTINEL = 0


def suffix_arrays(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of concatenated strings, each prefixed with ``SENTINEL``.

    Each string's slice of the result lists its positions in ascending suffix order. A suffix stops
    at the end of its string, and the sentinel's position represents the empty suffix.
    """
    sentinels = np.flatnonzero(symbols == SENTINEL)
    ends = np.append(sentinels, len(symbols))[1:]
    max_length = int((ends - sentinels).max(initial=0))
    if len(symbols) * (max_length + 1) ** 2 >= 1 << 63:
        raise ValueError(
            f"a string of {max_length} symbols is too long to be sorted here"
        )
    grouping = _SuffixGroups(symbols)
    steps = []
    top_groups = grouping.ending_at[ends]
    string_starts = sentinels
    while (is_active := top_groups > string_starts).any():
        top_groups = top_groups[is_active].astype(np.int64)
        string_starts = string_starts[is_active]
        steps.append(grouping.close(top_groups))
        top_groups = grouping.ending_at[top_groups]
    return _sort_groups(
        steps, grouping.group, grouping.next_smaller, sentinels, max_length + 1
    )


class _SuffixGroups:
    """Ordered groups of suffixes. A group's id is its first slot in the suffix array.

    The members of a group share a prefix, initially one symbol. Positions whose group is still open
    form a linked list, and their prefixes partition the string. Only greater groups have been
    closed, so a position's neighbours in that list are its previous and next smaller suffixes.
    """

    def __init__(self, symbols: np.ndarray):
        length = len(symbols)
        string_ids = np.cumsum(symbols == SENTINEL, dtype=np.int64)
        keys = (string_ids * (int(symbols.max(initial=0)) + 1) + symbols) << 32
        keys |= np.arange(length)
        keys.sort()
        bounds = run_bounds(keys >> 32)
        groups, sizes = bounds[:-1], np.diff(bounds)

        # Each group lists its members in a roster slice, in text order. Stale entries are retained.
        self.roster = np.empty(2 * length, np.int32)
        self.roster_end = 0
        self.group, self.size, self.ending_at, self.listed_at, self.listed = (
            np.zeros(length + 1, np.int32) for _ in range(5)
        )
        self._open(groups, sizes, keys & 0xFFFFFFFF, groups)
        self.previous_smaller = np.arange(-1, length, dtype=np.int32)
        self.next_smaller = np.arange(1, length + 2, dtype=np.int32)

    def close(self, groups: np.ndarray) -> np.ndarray:
        """Close the greatest open group of each string, and return the members.

        Their Lyndon prefix is complete and is appended to the prefix of their previous smaller
        suffix, once for each member in a run of adjacent members.
        """
        entry_counts = self.listed[groups]
        members = self.roster[
            concat_ranges(self.listed_at[groups], entry_counts)
        ].astype(np.int64)
        members = members[self.group[members] == groups.repeat(entry_counts)]
        previous = self.previous_smaller[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = previous[1:] != members[:-1]
        bounds = is_boundary.nonzero()[0]
        run_lengths = bounds[1:] - bounds[:-1]
        parents = previous[bounds[:-1]].astype(np.int64)
        successors = self.next_smaller[members[bounds[1:] - 1]]
        self.next_smaller[members] = successors.repeat(run_lengths)
        self.next_smaller[parents] = successors
        self.previous_smaller[successors] = parents
        self._promote(parents, run_lengths)
        return members.astype(np.int32)

    def _promote(self, parents: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones; longer runs rank higher."""
        keys = self.group[parents].astype(np.int64) << 32 | run_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        bounds = run_bounds(keys)
        offsets = bounds[:-1]
        source_groups = keys[offsets] >> 32
        splits = run_bounds(source_groups)
        old_groups = source_groups[splits[:-1]]
        moved_bounds = bounds[splits]
        remaining = self.size[old_groups] - (moved_bounds[1:] - moved_bounds[:-1])
        self.size[old_groups] = remaining
        is_nonempty = remaining > 0
        self.ending_at[(old_groups + remaining)[is_nonempty]] = old_groups[is_nonempty]
        new_groups = offsets + (old_groups + remaining - moved_bounds[:-1]).repeat(
            splits[1:] - splits[:-1]
        )
        self._open(new_groups, bounds[1:] - offsets, parents[order], offsets)

    def _open(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self.group[members] = groups.repeat(sizes)
        self.size[groups] = self.listed[groups] = sizes.astype(np.int32)
        self.ending_at[groups + sizes] = groups
        self.listed_at[groups] = self.roster_end + offsets
        self.roster[self.roster_end : self.roster_end + len(members)] = members
        self.roster_end += len(members)


def _sort_groups(
    steps: list[np.ndarray],
    group_ids: np.ndarray,
    next_smaller: np.ndarray,
    sentinels: np.ndarray,
    base: int,
) -> np.ndarray:
    """Sort the suffixes within each group, processing groups in ascending order.

    A member consists of repetitions of its group's Lyndon prefix, followed by an already ranked
    suffix from a smaller group. Members are ordered by repetition count, then by that suffix.
    """
    suffix_array = np.empty(len(group_ids) - 1, np.int32)
    suffix_array[sentinels] = sentinels
    ranks = np.full(len(group_ids), -base, np.int32)
    for step in reversed(steps):
        members = step.astype(np.int64)
        groups = group_ids[members].astype(np.int64)
        successors = next_smaller[members]
        rank_gaps = np.minimum(groups - ranks[successors], base - 1)
        keys = (groups * base + (successors - members)) * base - rank_gaps
        members = members[keys.argsort(kind="stable")]
        bounds = run_bounds(groups)
        slots = concat_ranges(groups[bounds[:-1]], bounds[1:] - bounds[:-1])
        suffix_array[slots] = members
        ranks[members] = slots
    return suffix_array
