import random

import numpy as np
import pytest
from shrinkfit.operators.components import component_sizes
from shrinkfit.queries import exploration, inputs
from shrinkfit.sources.tables import create_small_df
from tests import brute_force
from tests.comparison import collect_sorted_tuples


@pytest.mark.parametrize(
    ("session", "data"),
    [("spark", "larger_tables"), ("no_broadcast", "awkward_tables")],
)
def test_components_match_union_find(request, session, data):
    session = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    edges = collect_sorted_tuples(
        inputs.read_valid_ratings(session, data_dir).select("user_id", "movie_id")
    )
    assert collect_sorted_tuples(
        exploration.rating_graph_components(session, data_dir)
    ) == brute_force.compute_component_sizes(edges)


def test_long_chain_forms_single_component(spark):
    rng = random.Random(1)
    chain_edges = [(i // 2, (i + 1) // 2) for i in range(3000)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(400)
    ]
    edges_df = create_small_df(
        spark, chain_edges + random_edges, "user bigint, movie bigint"
    )
    assert collect_sorted_tuples(
        component_sizes(edges_df, "user", "movie")
    ) == brute_force.compute_component_sizes(chain_edges + random_edges)


@pytest.mark.parametrize("data", ["tables", "larger_tables", "awkward_tables"])
def test_movie_clusters_are_nested_with_low_within_cluster_variance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    ratings_by_movie = (
        inputs.read_valid_ratings(spark, data_dir).toPandas().groupby("movie_id").rating
    )
    features = ratings_by_movie.agg(
        mean="mean", spread=lambda x: x.std(ddof=0), log_n=lambda x: np.log(len(x))
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assignments = (
        exploration.hierarchical_movie_clusters(spark, data_dir)
        .toPandas()
        .set_index("movie_id")
        .sort_index()
    )

    assert assignments.index.equals(features.index)
    for n_clusters, max_variance in ((2, 0.85), (4, 0.6), (8, 0.4), (16, 0.3)):
        labels = assignments[f"cluster_{n_clusters}"]
        assert labels.between(0, n_clusters - 1).all()
        assert (labels // 2 == assignments.get(f"cluster_{n_clusters // 2}", 0)).all()
        assert (
            np.square(features - features.groupby(labels).transform("mean")).mean(
                axis=None
            )
            <= max_variance
        )
