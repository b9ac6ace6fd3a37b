"""Test the ranking metrics that evaluate recommendation lists against held-out ratings."""

from math import log2

import pytest

from shrinkfit.operators.list_quality import compute_ranking_metrics
from shrinkfit.plans.training import build_ratings_trainer
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples


def test_ranking_metrics_match_hand_computed_values(spark):
    items_by_user = {"a": "xyz", "b": "y", "likes nothing": "wv"}
    ranked_rows = [
        (user, item, rank)
        for user, items in items_by_user.items()
        for rank, item in enumerate(items, 1)
    ]
    recommended_df = create_small_df(
        spark, ranked_rows, "`the user` string, item string, place int"
    )
    relevant_rows = [
        ("a", "y"),
        ("a", "z"),
        ("a", "q"),
        ("b", "y"),
        ("has no list", "x"),
    ]
    relevant_df = create_small_df(
        spark, relevant_rows, "`the user` string, item string"
    )

    ndcg = (1 / log2(3) / (1 + 1 / log2(3)) + 1 + 0) / 3
    assert compute_ranking_metrics(
        recommended_df, relevant_df, "the user", "item", k=2
    ) == pytest.approx((3, 2, 1 / 3, 4 / 9, ndcg, 4))
    assert compute_ranking_metrics(
        recommended_df, relevant_df.limit(0), "the user", "item", k=2
    ) == (0, 0, None, None, None, 4)
