"""Cover trees of unit vectors, and a dual-tree traversal that finds all similar pairs between two trees."""

from __future__ import annotations

import io
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shrinkfit.llm.arrays import offsets_of, run_offsets, stable_argsort

# Slack added to distance bounds. It is far larger than any floating-point rounding error in a distance.
DISTANCE_TOLERANCE = 1e-6

_LEAVES_PER_SUBTREE = 32
_COVER_CHUNK = 256
_PAIRS_PER_STEP = 1 << 22


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays.

    A node covers `points[start:stop]`, all of which lie within `radius` of the first point, its centre. Its children
    cover those points within half that radius, their centres are more than half that radius apart, and the first child
    shares the parent's centre. Nodes with few or coincident points have one leaf per point instead. `children` holds
    the offset of each node's first child, and `order` holds each point's index in the input.
    """

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        n_children = []
        for start, stop in spans:
            radius, boundaries = 0.0, [start]
            if stop - start > 1:
                members = points[order[start:stop]]
                radius = cosine_to_distance((members @ members[0]).min())
                centres = np.arange(len(members))
                if len(members) > _LEAVES_PER_SUBTREE and radius > DISTANCE_TOLERANCE:
                    centres = _greedy_cover(members, radius / 2)
                by_centre = stable_argsort(centres)
                order[start:stop] = order[start:stop][by_centre]
                boundaries = (start + run_offsets(centres[by_centre])).tolist()
            spans.extend(pairwise(boundaries))
            radii.append(radius)
            n_children.append(len(boundaries) - 1)
        return cls(
            points[order],
            order,
            *np.array(spans).T,
            np.array(radii),
            1 + offsets_of(n_children),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        tree = cls(**np.load(io.BytesIO(data)))
        return tree._replace(points=normalize_rows(tree.points.astype(np.float64)))

    def to_bytes(self, vectors: np.ndarray) -> bytes:
        """Serialize the tree with its original, unnormalized vectors, using float32 when that is lossless."""
        with np.errstate(over="ignore"):
            downcast = vectors.astype(np.float32)
        packed = self._replace(
            points=(downcast if np.array_equal(downcast, vectors) else vectors)[
                self.order
            ]
        )
        np.savez(buffer := io.BytesIO(), **packed._asdict())
        return buffer.getvalue()

    def descend(
        self, nodes: np.ndarray, paired_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each distinct node in `nodes`, yield its children and all the nodes it is paired with."""
        order = stable_argsort(nodes)
        for start, stop in pairwise(run_offsets(nodes[order])):
            node = nodes[order[start]]
            yield np.arange(self.children[node], self.children[node + 1]), paired_nodes[
                order[start:stop]
            ]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. Rows must be non-zero."""
    # Scaling by a power of two is exact and prevents the squares from overflowing or underflowing.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def find_similar_node_pairs(
    tree_a: CoverTree, tree_b: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs in which every pair of points has a cosine similarity of at least `threshold`.

    Each matching pair of points is covered by exactly one node pair. A node pair is pruned if the covering radii prove
    that all its points are too far apart, and accepted if they prove that all are close enough. Otherwise the node with
    the larger radius is expanded.
    """
    max_dist = cosine_to_distance(threshold)
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        left, right = stack.pop()
        if len(left) > 1 and len(left) * len(right) > _PAIRS_PER_STEP:
            stack += [(half, right) for half in np.array_split(left, 2)]
            continue
        centres_a = tree_a.points[tree_a.start[left]]
        centres_b = tree_b.points[tree_b.start[right]]
        in_range = _balls_may_overlap(
            centres_a,
            tree_a.radius[left] + max_dist + DISTANCE_TOLERANCE,
            centres_b,
            tree_b.radius[right],
        )
        rows = np.flatnonzero(in_range.any(axis=1))
        columns = np.flatnonzero(in_range[rows].any(axis=0))
        i, j = np.nonzero(in_range[rows][:, columns])
        left, right, cosines = (
            left[rows[i]],
            right[columns[j]],
            (centres_a[rows] @ centres_b[columns].T)[i, j],
        )

        dist = cosine_to_distance(cosines)
        radius_sum = tree_a.radius[left] + tree_b.radius[right] + DISTANCE_TOLERANCE
        left_leaf = tree_a.stop[left] - tree_a.start[left] == 1
        right_leaf = tree_b.stop[right] - tree_b.start[right] == 1
        matched = np.where(
            left_leaf & right_leaf, cosines >= threshold, dist + radius_sum <= max_dist
        )
        yield left[matched], right[matched]

        undecided = (
            ~matched & ~(left_leaf & right_leaf) & (dist - radius_sum <= max_dist)
        )
        expand_left = (
            undecided & ~left_leaf & (tree_a.radius[left] >= tree_b.radius[right])
        )
        expand_right = undecided & ~expand_left
        stack += tree_a.descend(left[expand_left], right[expand_left])
        stack += [
            pair[::-1]
            for pair in tree_b.descend(right[expand_right], left[expand_right])
        ]


def _balls_may_overlap(
    centres_a: np.ndarray,
    radii_a: np.ndarray,
    centres_b: np.ndarray,
    radii_b: np.ndarray,
) -> np.ndarray:
    """Check whether 2 - 2 cos <= (r + s)^2 may hold for each pair, using one float32 matmul with a safety margin."""
    left = np.concatenate(
        (centres_a, np.column_stack((radii_a, np.ones(len(centres_a))))),
        axis=1,
        dtype=np.float32,
    )
    right = np.concatenate(
        (centres_b, np.column_stack((radii_b, radii_b**2 / 2))),
        axis=1,
        dtype=np.float32,
    )
    margin = 16 * left.shape[1] * np.finfo(np.float32).eps
    return left @ right.T >= (1 - radii_a**2 / 2 - margin).astype(np.float32)[:, None]


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to an earlier centre within `radius`, or make it a new centre if there is none."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = np.array([0])
    for start in range(1, len(points), _COVER_CHUNK):
        chunk = np.arange(start, min(start + _COVER_CHUNK, len(points)))
        cosines = points[chunk] @ points[centres].T
        covered = cosines.max(axis=1) >= min_cosine
        assignments[chunk[covered]] = centres[cosines[covered].argmax(axis=1)]
        chunk = chunk[~covered]
        within_radius = np.tril(points[chunk] @ points[chunk].T >= min_cosine, -1)
        for row in np.flatnonzero(within_radius.any(axis=1)):
            nearby_centres = chunk[within_radius[row] & (assignments[chunk] == chunk)]
            if len(nearby_centres):
                assignments[chunk[row]] = nearby_centres[0]
        centres = np.append(centres, chunk[assignments[chunk] == chunk])
    return assignments
