"""Block tables for Hamming search: any two 128-bit fingerprints within the radius share a key in at least one table.

Each table holds the fingerprints sorted with some of their bit blocks permuted to the front, as in Manku et al.,
"Detecting near-duplicates for web crawling", 2007. Using every block combination would need millions of tables for
long keys at a large radius, so combinations follow Pagh, "Locality-sensitive hashing without false negatives", 2016.

The bits are split into parts, each with its own radius s (its slack), so that a near pair differs by at most s bits in
at least one part. Within a part, blocks are labelled with vectors of s + 1 bits. Each non-zero vector v defines a table
whose key consists of the blocks whose label has an odd inner product with v. For any s labels, some v is orthogonal to
all of them, so its key excludes every differing bit. Fewer parts give more tables with longer keys, which becomes more
efficient as the number of fingerprints grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shrinkfit.llm.arrays import (
    duplicate_run_mask,
    iter_range_chunks,
    run_start_mask,
    run_offsets,
)

FINGERPRINT_BITS = 128

# Relative costs of shuffling a fingerprint, sorting it into a table, and comparing a pair.
_SHUFFLE_COST, _SORT_COST, _PAIR_COST = 100, 4, 1
_MAX_PART_RADIUS = 13
_PAIRS_PER_STEP = 1 << 15
# Odd multipliers for hashing the two 64-bit lanes of a key.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


class ShuffleRoute(NamedTuple):
    """A group of tables in one part whose keys have the same `prefix` bits, so they can share a single shuffle."""

    part: int
    tables: np.ndarray
    prefix: np.ndarray


class BlockTableLayout(NamedTuple):
    """The bit mask, radius (slack) and table key masks of each part. Each mask is stored as two 64-bit lanes."""

    radius: int
    parts: list[np.ndarray]
    slacks: list[int]
    keys: list[np.ndarray]
    routes: list[ShuffleRoute]

    @classmethod
    def cheapest(cls, radius: int, n_rows: int, prefix_bits: int) -> BlockTableLayout:
        """Return the layout with the lowest expected cost for `n_rows` random fingerprints."""

        def estimate_cost(n_parts: int) -> float:
            lengths_by_part = [
                _covering_keys(len(bits), part_radius).sum(axis=1)
                for bits, part_radius in _partition_bits(radius, n_parts)
            ]
            return sum(
                _SHUFFLE_COST * min(len(key_lengths), 2 << prefix_bits)
                + _SORT_COST * len(key_lengths)
                + _PAIR_COST * n_rows / 2 * np.exp2(-key_lengths).sum()
                for key_lengths in lengths_by_part
            )

        return cls.of(
            radius,
            min(
                range(radius // (_MAX_PART_RADIUS + 1) + 1, radius + 2),
                key=estimate_cost,
            ),
            prefix_bits,
        )

    @classmethod
    def of(cls, radius: int, n_parts: int, prefix_bits: int) -> BlockTableLayout:
        layout = cls(radius, [], [], [], [])
        for part, (bits, part_radius) in enumerate(_partition_bits(radius, n_parts)):
            keys = _covering_keys(len(bits), part_radius)
            layout.parts.append(_pack_masks(bits, np.ones(len(bits), bool)))
            layout.slacks.append(part_radius)
            layout.keys.append(_pack_masks(bits, keys))
            for tables, prefix in _group_by_shared_bits(keys, prefix_bits):
                layout.routes.append(
                    ShuffleRoute(part, tables, _pack_masks(bits, prefix))
                )
        return layout

    def near_pairs(
        self, route: int, lanes: np.ndarray, sides: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the near pairs assigned to a route's tables in bounded chunks. Each pair has one table in the layout.

        `lanes` has one column per fingerprint. `sides` is all 0 for a self-join, or -1 and 1 for a two-sided join, in
        which case only pairs from opposite sides are returned.
        """
        part, tables, _ = self.routes[route]
        row_tags = (np.arange(len(sides)) + len(sides) * (sides > 0)).view(np.uint64)
        for table in tables:
            row_indices, starts, sizes = _find_candidate_ranges(
                lanes, self.keys[part][table], row_tags, sides.any()
            )
            high = lanes[0, row_indices]
            low = lanes[1, row_indices]
            for left, right in iter_range_chunks(starts, sizes, _PAIRS_PER_STEP):
                matches = self._falling_to(
                    part, table, high[left] ^ high[right], low[left] ^ low[right]
                )
                if len(matches):
                    yield row_indices[left[matches]], row_indices[right[matches]]

    def _falling_to(
        self, part: int, table: int, xor_high: np.ndarray, xor_low: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the pairs within the radius that match this table but no earlier part or table."""
        matches = np.flatnonzero(
            np.bitwise_count(xor_high) + np.bitwise_count(xor_low) <= self.radius
        )
        for part_index, (mask, part_radius) in enumerate(
            zip(self.parts[: part + 1], self.slacks)
        ):
            within_radius = (
                np.bitwise_count(xor_high[matches] & mask[0])
                + np.bitwise_count(xor_low[matches] & mask[1])
                <= part_radius
            )
            matches = matches[within_radius == (part_index == part)]
        earlier_keys = self.keys[part][:table]
        key = self.keys[part][table]
        while len(matches) and len(earlier_keys):
            key_batch, earlier_keys = np.split(
                earlier_keys, [_PAIRS_PER_STEP // len(matches) + 1]
            )
            matches = matches[
                (
                    xor_high[matches] & key_batch[:, :1]
                    | xor_low[matches] & key_batch[:, 1:]
                ).all(axis=0)
            ]
        return matches[(xor_high[matches] & key[0] | xor_low[matches] & key[1]) == 0]


def _find_candidate_ranges(
    lanes: np.ndarray, key: np.ndarray, row_tags: np.ndarray, two_sided: bool
) -> tuple[np.ndarray, ...]:
    """Return the indices of colliding fingerprints, sorted by key hash, and the candidate range for each one."""
    # Pack each row's tag into the low bits of its key hash, because a plain sort is fastest.
    shift = len(row_tags).bit_length() + 1
    entries = (
        (lanes[0] & key[0]) * _MULTIPLIERS[0] + (lanes[1] & key[1]) * _MULTIPLIERS[1]
    ) >> shift << shift | row_tags
    entries.sort()
    entries = entries[
        np.flatnonzero(duplicate_run_mask(run_start_mask(entries >> shift)))
    ]
    row_indices = (entries & (1 << shift) - 1).view(np.int64)

    def find_run_ends(*columns: np.ndarray) -> np.ndarray:
        offsets = run_offsets(entries >> shift, *columns)
        return np.repeat(offsets[1:], np.diff(offsets))

    starts = np.arange(1, len(row_indices) + 1)
    if two_sided:
        starts = find_run_ends(row_indices // len(row_tags))
        row_indices = row_indices % len(row_tags)
    return row_indices, starts, find_run_ends() - starts


def _partition_bits(radius: int, n_parts: int) -> list[tuple[np.ndarray, int]]:
    """Return each part's bit positions and radius. Exceeding every part's radius takes `radius + 1` differing bits."""
    return [
        (bits, (radius - part) // n_parts)
        for part, bits in enumerate(
            np.array_split(np.arange(FINGERPRINT_BITS), n_parts)
        )
    ]


def _covering_keys(n_bits: int, part_radius: int) -> np.ndarray:
    """Return a boolean key mask for each table in a part, assigning bits greedily to lengthen the shortest keys."""
    vectors = np.arange(2 << part_radius)
    keys = np.zeros((len(vectors), n_bits), bool)
    collision_rates = (vectors > 0).astype(float)
    for bit in range(n_bits):
        # For each label, the Walsh-Hadamard transform gives the collision rates left unchanged minus those halved.
        spectrum = collision_rates
        for _ in range(part_radius + 1):
            spectrum = np.concatenate(
                (spectrum[::2] + spectrum[1::2], spectrum[::2] - spectrum[1::2])
            )
        keys[:, bit] = np.bitwise_count(vectors & spectrum.argmin()) % 2
        collision_rates = np.where(keys[:, bit], collision_rates / 2, collision_rates)
    return keys[1:]


def _group_by_shared_bits(
    keys: np.ndarray, prefix_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Greedily group keys that share `prefix_bits` bits (or all of a shorter key), yielding (indices, shared bits)."""
    remaining = np.arange(len(keys))
    while len(remaining):
        group = remaining
        shared_bits = np.zeros(keys.shape[1], bool)
        while (
            shared_bits.sum() < prefix_bits
            and (keys_per_bit := keys[group].sum(axis=0) * ~shared_bits).any()
        ):
            shared_bits[keys_per_bit.argmax()] = True
            group = group[keys[group, keys_per_bit.argmax()]]
        yield group, shared_bits
        remaining = np.setdiff1d(remaining, group, assume_unique=True)


def _pack_masks(bits: np.ndarray, part_masks: np.ndarray) -> np.ndarray:
    full_masks = np.zeros((*part_masks.shape[:-1], FINGERPRINT_BITS), bool)
    full_masks[..., bits] = part_masks
    return np.packbits(full_masks, axis=-1).view(np.uint64)
