import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shrinkfit.llm import strassen
from shrinkfit.llm.hard_negatives import mine_hard_negatives
from shrinkfit.llm.tiles import map_tiles
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import corpora


def create_embeddings_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(3)


def brute_force_triplets(rows, every):
    vectors = {
        key: (np.array([math.floor(256 * x) for x in vector], object), label)
        for key, vector, label in rows
    }
    triplets = []
    for anchor in (key for key in vectors if key % every == 0):
        anchor_vector, anchor_label = vectors[anchor]
        ranked = sorted(
            (-(anchor_vector @ vector), key, label == anchor_label)
            for key, (vector, label) in vectors.items()
            if key != anchor
        )
        for positive_score, positive in [
            (-score, key) for score, key, same_label in ranked if same_label
        ][:5]:
            candidates = [
                (-s, key)
                for s, key, same_label in ranked
                if not same_label and 50 * positive_score <= -100 * s
            ]
            for rank, (score, key) in enumerate(
                [row for row in candidates if 100 * row[0] <= 95 * positive_score][:3],
                1,
            ):
                triplets.append((anchor, positive, rank, key, positive_score, score))
    return sorted(triplets)


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (0, 3, 2), (3, 0, 2), (8, 8, 8), (13, 7, 21), (70, 67, 35)]
)
@pytest.mark.parametrize("cutoff", [2, 32])
def test_strassen_product_is_exact_for_any_shape(shape, cutoff):
    rng = np.random.default_rng(0)
    a = rng.integers(-(2**28), 2**28, shape[:2])
    b = rng.integers(-(2**28), 2**28, shape[1:])
    assert strassen.strassen_product(a, b, cutoff).tolist() == (a @ b).tolist()


def test_strassen_product_is_exact_despite_intermediate_overflow():
    a = np.diag([2**62, 2**62])
    b = np.array([[1, -1], [1, 1]])
    assert strassen.strassen_product(a, b, cutoff=1).tolist() == [
        [2**62, -(2**62)],
        [2**62, 2**62],
    ]


def test_strassen_uses_seven_multiplications_per_recursion_level(monkeypatch):
    calls, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: calls.append(1) or original_einsum(*args)
    )
    strassen.strassen_product(
        np.ones((128, 128), np.int64), np.ones((128, 128), np.int64)
    )
    assert len(calls) == 7 * 7


@pytest.mark.parametrize(
    ("session", "n_rows", "width", "spread", "block_components"),
    [
        ("spark", 700, 5, 2, 10**6),
        ("spark", 150, 67, 90, 10**6),
        ("no_broadcast", 200, 3, 10**8, 500),
    ],
)
def test_triplets_match_brute_force(
    request, session, n_rows, width, spread, block_components
):
    rng = np.random.default_rng(width)
    vectors = rng.uniform(-spread, spread, (n_rows, width)) / 256
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(n_rows) < 0.4, 0, rng.integers(-3, 40, n_rows))
    rows = list(zip(range(-20, n_rows - 20), vectors.tolist(), labels.tolist()))
    embeddings_df = create_embeddings_df(request.getfixturevalue(session), rows)
    result = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 2 == 0, block_components=block_components
    )
    assert collect_sorted_tuples(result) == brute_force_triplets(rows, every=2) != []


def test_handles_score_range_boundaries_and_invalid_rows(spark):
    rows = [
        (0, [1.0], 1),
        (0, [1.0], 1),
        (1, [100.0], 1),
        (2, [0.5], 1),
        (3, [-8.0], 1),
    ]
    rows += [
        (4, [96.0], 2),
        (5, [95.9], 2),
        (6, [50.0], 3),
        (6, [60.0], 3),
        (7, [49.9], 2),
        (8, [0.0], 2),
    ]
    rows += [
        (9, [-5.0], 2),
        (None, [70.0], 2),
        (10, None, 2),
        (11, [70.0], None),
        (12, [None], 2),
        (13, [], 2),
    ]
    rows += [
        (14, [math.nan], 2),
        (15, [math.inf], 1),
        (16, [1e30], 1),
        (17, [70.0] * 200_000, 2),
    ]
    embeddings_df = corpora.with_clashing_columns(
        create_embeddings_df(spark, rows), "id", "score", "rank"
    )
    assert collect_sorted_tuples(
        mine_hard_negatives(embeddings_df, F.expr("vec_id IN (0, 13, 17)"), scale=1)
    ) == [(0, 1, 1, 5, 100, 95), (0, 1, 2, 6, 100, 50), (0, 2, 1, 8, 0, 0)]
    assert mine_hard_negatives(embeddings_df.limit(0), F.lit(True)).collect() == []


def test_excludes_pairs_whose_score_would_overflow(spark):
    rows = [
        (0, [2.0**40], 1),
        (1, [2.0**40 + 4], 1),
        (2, [4.0], 1),
        (3, [3.0], 2),
        (4, [2.0**24 + 3], 2),
    ]
    result = mine_hard_negatives(
        create_embeddings_df(spark, rows), F.expr("vec_id = 0"), scale=1
    )
    assert collect_sorted_tuples(result) == [(0, 2, 1, 3, 4 * 2**40, 3 * 2**40)]


def test_tiles_are_bounded_and_cover_each_pair_in_a_group_once(spark):
    def count_tile_rows(tile):
        n_queries = sum(tile["is_query"].to_pylist())
        return pa.table(
            {
                "kind": tile["kind"][:1],
                "n_queries": [n_queries],
                "n_others": [len(tile) - n_queries],
            }
        )

    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 10 THEN 1 WHEN id = 11 THEN 2 END AS kind"
    )
    df = df.withColumn("is_query", F.expr("id % 5 = 0"))
    tile_counts_df = map_tiles(
        df,
        ["kind"],
        "id",
        F.lit(1 / 400),
        count_tile_rows,
        "kind int, n_queries bigint, n_others bigint",
    )
    totals_df = tile_counts_df.groupBy("kind").agg(
        F.expr("sum(n_queries * n_others)"), F.expr("max(n_queries + n_others) < 900")
    )
    assert collect_sorted_tuples(totals_df) == [
        (None, 598 * 2391, True),
        (1, 2 * 8, True),
    ]
