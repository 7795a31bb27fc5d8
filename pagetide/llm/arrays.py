"""Small numpy building blocks for the work that is done within tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator: its step and its two multipliers.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one, so that each bit of a result depends on all of the input."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start``, all in one array."""
    shifts = (starts + counts - counts.cumsum()).repeat(counts)
    shifts += np.arange(len(shifts))
    return shifts


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, and where the last one ends."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_bound[1:-1] |= column[1:] != column[:-1]
    return is_bound.nonzero()[0]


def true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    ordered = np.sort(values)
    repeats = pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    return pc.is_in(pa.array(values), repeats).to_numpy(zero_copy_only=False)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each position, where the least of the ``width`` hashes from there on lies.

    Hashes compare by their upper half and the leftmost wins a tie, so the choice depends on the
    content of the window alone. The last windows are cut short by the end of the array.
    """
    least = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        np.minimum(least[:-step], least[step:], out=least[:-step])
        covered += step
    least &= _LOW_32_MASK
    return least.view(np.int64)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions that exceed ``limit`` by one item at most."""
    bounds = run_bounds(counts_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise(bounds))


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Consecutive values as Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of one length as the fields of an Arrow struct."""
    return pa.record_batch(fields).to_struct_array()
