"""Connected components of undirected graphs with integer node ids."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.frames import materialize_stage
from shrinkfit.operators.joins import lookup, lookup_all

EDGE_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"

_EDGES_PER_TASK = 500_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node id in each node's connected component, for a graph that fits in memory."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def update_component_roots(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Update the result of `find_component_roots` with new edges, so that earlier edges need not be retained."""
    unmerged = roots[src] != roots[dst]
    return (
        find_component_roots(len(roots), roots[src[unmerged]], roots[dst[unmerged]])[
            roots
        ]
        if unmerged.any()
        else roots
    )


def label_components(
    edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Assign each `node` in a two-column edge list a `label` that identifies its connected component.

    The label is one of the component's nodes. Each round of randomized contraction maps every node to whichever of
    itself and its neighbours has the lowest hash, reseeded per round. On average this shrinks any graph, including long
    chains, by a constant factor. Once at most `links_per_task` edges remain, a single task labels the rest.
    """
    edges, mappings = materialize_stage(edges.toDF("a", "b").filter("a != b")), []
    for iteration in count():
        if edges.count() <= links_per_task:
            break
        mapping = materialize_stage(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)")
            .groupBy("node")
            .agg(
                F.min_by("candidate", F.xxhash64("candidate", F.lit(iteration))).alias(
                    "label"
                )
            )
        )
        contracted = lookup_all(
            edges,
            [
                (mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint])
                for endpoint in edges.columns
            ],
        )
        ordered = contracted.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize_stage(ordered.filter("a != b").distinct())
        mappings.append(mapping)

    labels = materialize_stage(
        edges.coalesce(1).mapInArrow(
            _label_local_components, "node bigint, label bigint"
        )
    )
    for mapping in reversed(mappings):
        relabelled = lookup(mapping, labels.toDF("label", "final"), ["label"])
        labels = materialize_stage(
            relabelled.select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels


def with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the component `label` of each row's `node`. An isolated node is labelled with its own id."""
    return lookup(nodes, labels, ["node"]).withColumn(
        "label", F.coalesce("label", "node")
    )


def with_component_min(nodes: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace `column` with its minimum over each node's connected component."""
    labelled = materialize_stage(with_component_labels(nodes, labels))
    component_min = labelled.groupBy("label").agg(F.min(column).alias(column))
    return lookup(labelled.drop(column), component_min, ["label"]).drop("label")


def build_edge_summary(
    nodes: np.ndarray, roots: np.ndarray, degrees: np.ndarray
) -> pa.Table:
    """Summarize a task's edges in `EDGE_SUMMARY_SCHEMA`: the degree and local root of each non-isolated node.

    This takes one row per node, whereas the full edge list would be quadratic in the size of a cluster.
    """
    non_isolated = np.flatnonzero(degrees)
    return pa.table(
        {
            "node": nodes[non_isolated],
            "root": nodes[roots[non_isolated]],
            "n_links": degrees[non_isolated].astype(np.int64),
        }
    )


def with_component_stats(nodes: DataFrame, edge_summary: DataFrame) -> DataFrame:
    """Add `n_links` and `component_id` to nodes that each represent `copies` duplicates with minimum id `first_id`."""
    edge_summary = materialize_stage(edge_summary)
    degrees = edge_summary.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_degrees = lookup(nodes, degrees, ["node"]).withColumn(
        "n_links", F.expr("coalesce(n_links, 0) + copies - 1")
    )
    labels = label_components(edge_summary.select("node", "root"))
    return materialize_stage(
        with_component_min(with_degrees, labels, "first_id").withColumnRenamed(
            "first_id", "component_id"
        )
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.column_stack(batch.columns) for batch in batches]:
        nodes, indices = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "label": nodes[find_component_roots(len(nodes), *indices.T)],
            }
        )
