import math

import numpy as np
import pytest

from shrinkfit.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
    normalize_rows,
)
from shrinkfit.llm.embedding_dedup import BlockingLimits, cluster_similar_vectors
from shrinkfit.llm.frames import materialize_stage
from shrinkfit.llm.vector_cells import BLOCK_KEY, partition_into_blocks
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_points(dim, n_points=900):
    rng = np.random.default_rng(dim)
    centres = rng.normal(size=(6, dim))[rng.integers(6, size=n_points)]
    points = centres + rng.normal(size=(n_points, dim)) * rng.choice(
        [0, 0.02, 0.2, 3], size=(n_points, 1)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    tree = CoverTree.build(generate_clustered_points(3))
    for node, (start, stop) in enumerate(zip(tree.start, tree.stop)):
        children = np.arange(*tree.children[node : node + 2])
        assert (
            cosine_to_distance(tree.points[start:stop] @ tree.points[start]).max()
            <= tree.radius[node] + 1e-7
        )
        if stop - start > 1:
            assert [start, *tree.stop[children]] == [*tree.start[children], stop]
            assert tree.radius[children].max() <= tree.radius[node] / 2 + 1e-7


@pytest.mark.parametrize("width", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.5, 0.95, 0.9999])
def test_traversal_finds_each_similar_pair_exactly_once(width, threshold):
    left_tree, right_tree = map(
        CoverTree.build, np.split(generate_clustered_points(width), [400])
    )
    match_counts = np.zeros((400, 500), int)
    for left_nodes, right_nodes in find_similar_node_pairs(
        left_tree, right_tree, threshold
    ):
        for a, b in zip(left_nodes, right_nodes):
            match_counts[
                left_tree.start[a] : left_tree.stop[a],
                right_tree.start[b] : right_tree.stop[b],
            ] += 1
    assert np.array_equal(
        match_counts, left_tree.points @ right_tree.points.T >= threshold
    )


def test_tree_serialization_is_lossless_and_smaller_for_float32():
    float64_vectors = 3 * generate_clustered_points(64)
    serialized_sizes = []
    for vectors in (
        float64_vectors,
        float64_vectors.astype(np.float32).astype(np.float64),
    ):
        tree = CoverTree.build(normalize_rows(vectors))
        assert all(
            map(np.array_equal, CoverTree.from_bytes(tree.to_bytes(vectors)), tree)
        )
        serialized_sizes.append(len(tree.to_bytes(vectors)))
    assert serialized_sizes[1] < 0.6 * serialized_sizes[0]


def test_multilevel_partitioning_pairs_only_neighbouring_blocks(spark):
    select_exprs = (
        "id AS node",
        "1L AS copies",
        "array(cos(id), sin(id)) AS vector",
        "2 AS width",
    )
    circle_df = materialize_stage(spark.range(3000).selectExpr(*select_exprs))
    blocks = partition_into_blocks(
        circle_df, reach=0.001, limits=BlockingLimits(block_vectors=10, children=8)
    )
    assert collect_sorted_tuples(blocks.members.select("node")) == [
        (node,) for node in range(3000)
    ]
    pairs_per_block = [
        count for *_, count in blocks.meetings.groupBy(*BLOCK_KEY).count().collect()
    ]
    assert len(pairs_per_block) >= 300
    assert np.mean(pairs_per_block) < 15


@pytest.mark.parametrize(
    ("width", "threshold", "limits"),
    [
        (3, 0.995, BlockingLimits(50, 12)),
        (4, 0.99, BlockingLimits(25, 4, 2)),
        (32, 0.95, BlockingLimits()),
    ],
)
def test_link_counts_and_components_match_brute_force(
    no_broadcast, width, threshold, limits
):
    points = generate_clustered_points(width)
    adjacency = points @ points.T >= threshold
    component_ids = brute_force.find_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    vectors_df = create_small_df(
        no_broadcast,
        [(vec_id, point * (1 + vec_id % 3)) for vec_id, point in enumerate(points)],
        SCHEMA,
    )
    result_df = cluster_similar_vectors(vectors_df, threshold, limits).drop("embedding")
    assert collect_sorted_tuples(result_df) == [
        (
            vec_id,
            adjacency[vec_id].sum() - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in component_ids
    ]


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (None, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    # The cosine similarity of these two vectors is exactly 19/20.
    rows += [(4, [1.0, 0, 0, 0, 0]), (5, [19.0, 5, 3, 2, 1])]
    result_df = cluster_similar_vectors(
        corpora.with_clashing_columns(create_small_df(spark, rows, SCHEMA), "kept")
    )
    assert collect_sorted_tuples(
        result_df.select("vec_id", "n_links", "component_id", "kept")
    ) == [
        *[
            (None, 0, None, True),
            (None, 2, 2, False),
            (2, 2, 2, True),
            (2, 2, 2, True),
            (3, 0, 3, True),
        ],
        *[(4, 1, 4, True), (5, 1, 4, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(100, 112)],
    ]
    corpora.assert_columns_preserved(result_df, "kept")


def test_parallel_vectors_link_across_blocks_when_some_blocks_are_empty(spark):
    rows = [(vec_id, [vec_id + 1.0, 0.0]) for vec_id in range(12)] + [
        (12, [0.0, 1.0]),
        (13, [1.0]),
        (14, [2.0]),
    ]
    result_df = cluster_similar_vectors(
        create_small_df(spark, rows, SCHEMA), limits=BlockingLimits(block_vectors=1)
    )
    expected = [(vec_id, 11, 0) for vec_id in range(12)] + [
        (12, 0, 12),
        (13, 1, 13),
        (14, 1, 13),
    ]
    assert (
        collect_sorted_tuples(result_df.select("vec_id", "n_links", "component_id"))
        == expected
    )


def test_high_dimensional_vectors_are_not_truncated(spark):
    ones = [1.0] * 100_000
    rows = [
        (1, ones),
        (2, ones[:-2_000] + [-1.0] * 2_000),
        (3, [-1.0] * 3_000 + ones[3_000:]),
    ]
    result_df = cluster_similar_vectors(create_small_df(spark, rows, SCHEMA))
    assert collect_sorted_tuples(
        result_df.select("vec_id", "n_links", "component_id")
    ) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_vectors(create_small_df(spark, [], SCHEMA)).collect() == []
