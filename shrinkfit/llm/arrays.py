"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers bijectively, so that every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes by repeatedly doubling the covered span."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix_hash(hashes[:-step]) + hashes[step:]
        span += step
    return mix_hash(hashes)


def offsets_of(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment ids of the elements at the given positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = offsets_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_range_chunks(
    starts: np.ndarray, sizes: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (range ids, positions) in chunks of about `chunk_size` positions. Longer ranges are never split."""
    for first, stop in pairwise(run_offsets(np.cumsum(sizes) // chunk_size)):
        yield np.repeat(np.arange(first, stop), sizes[first:stop]), concat_ranges(
            starts[first:stop], sizes[first:stop]
        )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that start a run: the first row and any row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given the output of `run_start_mask`, return a mask of the rows whose run has more than one row."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers."""
    if keys.max(initial=0) < 1 << 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    order = _argsort_low_bits(keys)
    return (
        order if keys.max() < 1 << 32 else order[_argsort_low_bits((keys >> 32)[order])]
    )


def _argsort_low_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort by the low 32 bits. Packing in each key's index breaks ties, allowing NumPy's faster unstable sort."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def find_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each target's insertion index and whether it was found."""
    indices = np.searchsorted(sorted_values, targets)
    if not len(sorted_values):
        return indices, np.zeros(len(targets), bool)
    return indices, sorted_values.take(indices, mode="clip") == targets


def equal_ranges(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of each target's matches in a sorted array."""
    starts, found = find_sorted(sorted_values, targets)
    sizes = np.zeros(len(targets), np.int64)
    sizes[found] = (
        np.searchsorted(sorted_values, targets[found], side="right") - starts[found]
    )
    return starts, sizes


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group id and start."""
    base = group_ids.astype(np.int64) << 32
    starts = np.sort(base + starts)
    stops = np.sort(base + stops)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    starts = starts[is_new_span]
    stops = stops[np.roll(is_new_span, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def outside_spans_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions outside the given sorted, non-overlapping spans."""
    boundaries = np.concatenate(([0], np.column_stack((starts, stops)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
