"""Exact near-duplicate clustering of embeddings, using dual-tree traversal of cover trees.

The upper levels of the tree are built and traversed as DataFrames until the cells are small enough for a single task.
Each resulting block builds its own subtree, and each pair of blocks that survives pruning is traversed in one task.

The effectiveness of pruning depends on the data. For vectors spread evenly over many dimensions, almost no cell pairs
are pruned and the cost is quadratic, as with any exact method.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import offsets_of, concat_ranges
from shrinkfit.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
    normalize_rows,
)
from shrinkfit.llm.frames import restore_columns, stash_columns, materialize_stage
from shrinkfit.llm.graph import (
    EDGE_SUMMARY_SCHEMA,
    build_edge_summary,
    with_component_stats,
    update_component_roots,
)
from shrinkfit.llm.vector_cells import (
    BLOCK_KEY,
    BlockingLimits,
    partition_into_blocks,
    vectors_to_matrix,
)
from shrinkfit.operators.joins import lookup

_TREE_SCHEMA = (
    "cell bigint, block bigint, tree binary, nodes array<bigint>, copies array<bigint>"
)


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    limits: BlockingLimits = BlockingLimits(),
) -> DataFrame:
    """Cluster rows by linking every pair whose `embedding` cosine similarity (in float64) is at least `threshold`.

    Adds `n_links`, the number of other rows linked directly; `component_id`, the lowest `vec_id` in the connected
    component, or null if all its ids are null; and `kept`, whether that is the row's own id (null-safe equality).

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never linked. Vectors of
    different lengths are not compared. Duplicate rows are linked to each other and get the same result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    vector = F.col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    digests = {
        f"digest_{seed}": F.when(is_valid, F.xxhash64(F.lit(seed), vector))
        for seed in (0, 1)
    }
    df = stash_columns(
        vectors, id=F.col("vec_id").cast("bigint"), vector=vector, **digests
    )
    aggregates = (
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    distinct = df.dropna(subset=list(digests)).groupBy(*digests).agg(*aggregates)
    nodes = materialize_stage(
        distinct.withColumns(
            {"width": F.size("vector"), "node": F.monotonically_increasing_id()}
        )
    )

    summary = with_component_stats(
        nodes.drop("vector", "width"), _find_edges(nodes, threshold, limits)
    )
    joined = lookup(df, summary.drop("node", "copies"), list(digests))
    n_links = F.coalesce("n_links", F.lit(0))
    min_id = F.coalesce("component_id", "id")
    return restore_columns(
        joined,
        n_links=n_links,
        component_id=min_id,
        kept=min_id.eqNullSafe(F.col("id")),
    )


def _find_edges(
    nodes: DataFrame, threshold: float, limits: BlockingLimits
) -> DataFrame:
    blocks = partition_into_blocks(nodes, float(cosine_to_distance(threshold)), limits)
    paired_trees = lookup(
        blocks.meetings,
        blocks.members.groupBy(*BLOCK_KEY).applyInArrow(_build_tree, _TREE_SCHEMA),
        BLOCK_KEY,
    )
    return paired_trees.groupBy("pair").applyInArrow(
        lambda pair: _join_trees(pair, threshold), EDGE_SUMMARY_SCHEMA
    )


def _build_tree(block: pa.Table) -> pa.Table:
    # Sort so that a retried task builds the same tree.
    block = block.sort_by("node")
    vectors = vectors_to_matrix(block["vector"])
    tree = CoverTree.build(normalize_rows(vectors))
    nodes, copies = (block[name].to_numpy()[tree.order] for name in ("node", "copies"))
    block_key = {column: block[column][:1] for column in BLOCK_KEY}
    return pa.table(
        block_key
        | {"tree": [tree.to_bytes(vectors)], "nodes": [nodes], "copies": [copies]}
    )


def _join_trees(pair: pa.Table, threshold: float) -> pa.Table:
    """Run a similarity join between two trees, or a self-join on one, and return the edge summary."""
    trees = [CoverTree.from_bytes(data) for data in pair["tree"].to_pylist()]
    nodes, copies = (
        pair[name].combine_chunks().flatten().to_numpy() for name in ("nodes", "copies")
    )
    tree_a, tree_b = trees[0], trees[-1]
    offset_b = len(nodes) - len(tree_b.points)
    cumulative_copies = offsets_of(copies)
    roots = np.arange(len(nodes))
    degree_deltas = np.zeros(len(nodes) + 1, np.int64)
    max_stops = np.arange(len(nodes))

    for left, right in find_similar_node_pairs(tree_a, tree_b, threshold):
        spans = (tree_a.start[left], tree_a.stop[left]), (
            offset_b + tree_b.start[right],
            offset_b + tree_b.stop[right],
        )
        # A self-join yields every pair in both orders, so counting one side is enough.
        for (start, stop), (other_start, other_stop) in [spans, spans[::-1]][
            : len(trees)
        ]:
            n_neighbours = (
                cumulative_copies[other_stop] - cumulative_copies[other_start]
            )
            np.add.at(degree_deltas, start, n_neighbours)
            np.subtract.at(degree_deltas, stop, n_neighbours)
            np.maximum.at(max_stops, start, stop)
        roots = update_component_roots(roots, spans[0][0], spans[1][0])

    centres = np.arange(len(nodes))
    roots = update_component_roots(
        roots,
        np.repeat(centres, max_stops - centres),
        concat_ranges(centres, max_stops - centres),
    )
    return build_edge_summary(
        nodes, roots, np.cumsum(degree_deltas[:-1]) - (copies if len(trees) == 1 else 0)
    )
