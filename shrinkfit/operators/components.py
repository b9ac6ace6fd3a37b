"""Connected components of a bipartite graph, by randomized contraction.

Each round assigns new pseudo-random priorities and relabels every node with the top-priority node among itself and its
neighbours. This shrinks the graph by a constant factor on average, so even a long chain takes only a logarithmic
number of rounds (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import lookup, lookup_all
from shrinkfit.sources.scratch import materialize


def component_sizes(links: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return one row per component, with its smallest left key `first_left` and counts `n_left`, `n_right`, `n_links`.

    Each input row is an edge from a left key to a right key. Keys must be non-null integers; equal keys on opposite
    sides are different nodes.
    """
    links = links.selectExpr(
        f"{quoted(left_col)} AS member", f"{quoted(right_col)} AS node"
    )
    right_nodes = materialize(links.groupBy("node").count())
    # The highest-degree node always gets top priority, so its whole neighbourhood contracts in one round.
    hub = next(
        (row.node for row in right_nodes.orderBy(F.desc("count"), "node").take(1)), 0
    )

    def priority_sql(node_col: str, round_no: int) -> str:
        return f"if({node_col} = {hub}, -1, shiftrightunsigned(xxhash64({node_col}, {round_no}), 1))"

    # Contract each left node into one of its right neighbours, leaving a graph of right nodes only.
    left_nodes = materialize(
        links.groupBy("member").agg(
            F.expr(f"min_by(node, {priority_sql('node', 0)}) AS home"),
            F.expr("count(*) AS n"),
        )
    )
    edges = _deduplicate_edges(
        lookup(links, left_nodes.drop("n"), ["member"]), "home", "node"
    )
    node_stats = (
        left_nodes.groupBy(F.col("home").alias("node"))
        .agg(
            F.expr("min(member) AS first_left"),
            F.expr("count(*) AS n_left"),
            F.expr("sum(n) AS n_links"),
        )
        .unionByName(
            right_nodes.selectExpr("node", "1L AS n_right"), allowMissingColumns=True
        )
    )

    for round_no in count(1):
        if edges.isEmpty():
            break
        labels = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)")
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(candidate, {priority_sql('candidate', round_no)}) AS name"
                )
            )
            .filter("name != node")
        )
        relabeled = lookup_all(
            edges,
            [(labels.toDF("a", "new_a"), ["a"]), (labels.toDF("b", "new_b"), ["b"])],
        )
        edges = _deduplicate_edges(
            relabeled, "coalesce(new_a, a)", "coalesce(new_b, b)"
        )
        node_stats = (
            lookup(node_stats, labels, ["node"], reuse=True)
            .withColumn("node", F.coalesce("name", "node"))
            .drop("name")
        )

    size_aggs = [F.sum(name).alias(name) for name in ("n_left", "n_right", "n_links")]
    return (
        node_stats.groupBy("node")
        .agg(F.min("first_left").alias("first_left"), *size_aggs)
        .drop("node")
    )


def _deduplicate_edges(df: DataFrame, src_expr: str, dst_expr: str) -> DataFrame:
    """Materialize the distinct undirected edges, smaller endpoint first, dropping self-loops."""
    edges = df.selectExpr(
        f"least({src_expr}, {dst_expr}) AS a", f"greatest({src_expr}, {dst_expr}) AS b"
    )
    return materialize(edges.filter("a != b").distinct())
