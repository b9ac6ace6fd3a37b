"""K-d trees over vectors of small counts, with construction and search vectorized one level at a time.

See Bentley, "Multidimensional binary search trees used for associative searching", 1975. Searches encode counts in
unary, one bit per unit, so the distance from a vector to a bounding box reduces to a popcount.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shrinkfit.llm.arrays import offsets_of, segment_ids, stable_argsort

_VISITS_PER_STEP = 1 << 16


class KdTree(NamedTuple):
    """Per-node arrays of bounding boxes (`low` to `high`) and splits. The root is node 0."""

    low: np.ndarray
    high: np.ndarray
    axis: np.ndarray
    first_child: np.ndarray
    """Index of the left child (lower counts on the split axis), or 0 for a leaf. The right child is the next node."""

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int = 1) -> tuple[KdTree, np.ndarray]:
        """Build a tree with tight bounding boxes, and return it with each point's leaf index.

        Nodes split at the mean of the highest-variance axis, until they have at most `leaf_size` points or all are equal.
        """
        point_ids = np.arange(len(points))
        sizes = np.array([len(points)])
        levels = []
        leaf_ids = np.zeros(len(points), np.int64)
        n_nodes = 0
        while len(point_ids):
            level_points = points[point_ids]
            offsets = offsets_of(sizes)
            node = segment_ids(offsets)
            low = np.minimum.reduceat(level_points, offsets[:-1])
            high = np.maximum.reduceat(level_points, offsets[:-1])
            sums = np.add.reduceat(level_points, offsets[:-1], dtype=np.int64)
            sum_squares = np.add.reduceat(
                np.square(level_points, dtype=np.float64), offsets[:-1]
            )
            axis = np.where(
                low < high, sum_squares - sums * (sums / sizes[:, None]), -np.inf
            ).argmax(axis=1)
            should_split = (low < high).any(axis=1) & (sizes > leaf_size)

            leaf_ids[point_ids] = n_nodes + node
            n_nodes += len(sizes)
            first_child = 2 * (np.cumsum(should_split) - 1)
            levels.append((low, high, axis, (n_nodes + first_child) * should_split))

            point_ids = point_ids[should_split[node]]
            node = node[should_split[node]]
            child = first_child[node] + (
                points[point_ids, axis[node]] * sizes[node] > sums[node, axis[node]]
            )
            point_ids = point_ids[stable_argsort(child)]
            sizes = np.bincount(child)
        return cls(*map(np.concatenate, zip(*levels))), leaf_ids

    def filling_space(self) -> KdTree:
        """Return a tree with the same splits and boxes expanded so that every count vector is in exactly one leaf."""
        low = np.zeros_like(self.low)
        high = np.full_like(self.high, np.iinfo(self.high.dtype).max)
        for node in np.flatnonzero(self.first_child):
            left = self.first_child[node]
            axis = self.axis[node]
            low[left : left + 2], high[left : left + 2] = low[node], high[node]
            high[left, axis], low[left + 1, axis] = (
                self.high[left, axis],
                self.high[left, axis] + 1,
            )
        return self._replace(low=low, high=high)

    def leaves_near(
        self, queries: np.ndarray, over: int, under: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query indices, leaf indices) where the query is within range of the leaf's box.

        Summed over all axes, a query may be up to `over` above the box and `under` below. Its L1 distance is their sum.
        """
        query_min = queries.min(axis=0)
        query_max = queries.max(axis=0)
        floor = np.clip(self.low[0], query_min - over - 1, query_min)
        ceiling = np.clip(self.high[0], query_max, query_max + under + 1)
        lanes = list(
            zip(
                *(
                    _encode_unary(counts, floor, ceiling)
                    for counts in (queries, self.low, self.high)
                )
            )
        )

        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(nodes) > _VISITS_PER_STEP:
                stack += zip(np.array_split(query_ids, 2), np.array_split(nodes, 2))
                continue
            distance_above, distance_below = np.zeros((2, len(nodes)), np.int32)
            for query_bits, low_bits, high_bits in lanes:
                active_bits = query_bits[query_ids]
                distance_above += np.bitwise_count(active_bits & ~high_bits[nodes])
                distance_below += np.bitwise_count(low_bits[nodes] & ~active_bits)
            in_range = np.flatnonzero(
                (distance_above <= over) & (distance_below <= under)
            )
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            children = self.first_child[nodes]
            is_leaf = children == 0
            yield query_ids[is_leaf], nodes[is_leaf]
            if not is_leaf.all():
                query_ids = query_ids[~is_leaf]
                children = children[~is_leaf]
                stack.append(
                    (np.tile(query_ids, 2), np.concatenate((children, children + 1)))
                )


def _encode_unary(
    counts: np.ndarray, floor: np.ndarray, ceiling: np.ndarray
) -> np.ndarray:
    """Encode counts in 64-bit lanes, with one bit per axis and value in [floor, ceiling), set if the count is greater."""
    offsets = offsets_of(ceiling - floor)
    axes = segment_ids(offsets)
    bits = np.zeros((len(counts), len(axes) + -len(axes) % 64), bool)
    bits[:, : len(axes)] = (
        counts[:, axes] > floor[axes] + np.arange(len(axes)) - offsets[axes]
    )
    return np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)
