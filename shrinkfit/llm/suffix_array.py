"""Build suffix arrays and longest common prefix (LCP) arrays per byte shard, and merge sorted suffixes across shards."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np

from shrinkfit.llm.arrays import find_sorted, duplicate_run_mask, run_start_mask
from shrinkfit.llm.texts import uint64_windows

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_SHARD_BYTES = (1 << _BITS) - 1
_FIRST_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` bytes.

    Uses the prefix doubling of Larsson and Sadakane, "Faster suffix sorting", 2007. Suffixes with the same prefix so far
    form a group. Each round sorts the groups by the rank of the suffix that follows the prefix, doubling the sorted
    depth, and drops singleton groups. All groups in a round are sorted in one call.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    slots = np.arange(size)
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    # Include the unpadded length so that a suffix that ends sorts before one that continues with zero bytes.
    prefix_keys = (uint64_windows(data, ">")[:size] >> 24 << 3) | np.minimum(
        size - slots, _FIRST_DEPTH
    ).view(np.uint64)
    keys = (prefix_keys << _BITS) | slots.view(np.uint64)
    sorted_depth = _FIRST_DEPTH
    while True:
        keys.sort(kind="stable" if sorted_depth > _FIRST_DEPTH else None)
        starts = (keys & MAX_SHARD_BYTES).view(np.int64)
        is_group_start = run_start_mask(keys >> _BITS)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffixes[slots], ranks[starts] = starts, group_ranks
        unsorted = np.flatnonzero(duplicate_run_mask(is_group_start))
        if sorted_depth >= depth or not len(unsorted):
            return suffixes
        slots, starts = slots[unsorted], starts[unsorted]
        keys = (
            ((group_ranks[unsorted] << _BITS) | ranks[starts + sorted_depth]) << _BITS
        ) | starts
        sorted_depth *= 2


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the common prefix length of each suffix and its predecessor in the suffix array, capped at `limit`.

    As in Kasai et al., 2001, suffixes are processed in text order and reuse the adjacent comparison: while a suffix and
    its predecessor advance together over equal bytes, their LCP decreases by one. Only the last pair of each such chain
    is compared, and the comparison is vectorized across chains.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.empty(size, np.int64)
    predecessors[suffixes] = np.concatenate(([size], suffixes))[:-1]
    continues_chain = np.zeros(size, bool)
    continues_chain[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(~continues_chain)
    mismatches = chain_ends + _match_lengths(
        data, chain_ends, predecessors[chain_ends], limit
    )
    return np.minimum(
        np.repeat(mismatches, np.diff(chain_ends, prepend=-1)) - positions, limit
    )[suffixes]


def merge_runs(
    data: np.ndarray, runs: Iterable[np.ndarray], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs pairwise. Return the merged run of first occurrences and the positions of all duplicates.

    A run lists the start positions in `data` of distinct strings of `length` bytes. Each string of the shorter run is
    located in the longer one by binary search.
    """
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    runs = deque(runs)
    duplicates = [np.empty(0, np.int64)]
    while len(runs) > 1:
        shorter, longer = sorted((runs.popleft(), runs.popleft()), key=len)
        insert_idx, is_match = find_sorted(strings[longer], strings[shorter])
        merged = longer.copy()
        match_idx = insert_idx[is_match]
        duplicates.append(np.maximum(longer[match_idx], shorter[is_match]))
        merged[match_idx] = np.minimum(longer[match_idx], shorter[is_match])
        runs.append(np.insert(merged, insert_idx[~is_match], shorter[~is_match]))
    return runs[0], np.concatenate(duplicates)


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, capped at `limit`, comparing eight bytes at a time."""
    windows = uint64_windows(data)
    max_lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = windows[left[active] + offset] ^ windows[right[active] + offset]
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset + 8)]
    return np.minimum(lengths, max_lengths)
