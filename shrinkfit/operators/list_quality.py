"""Ranking metrics for recommendation lists: precision, recall and NDCG at k."""

from __future__ import annotations

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import lookup


class RankingMetrics(NamedTuple):
    """Precision, recall and NDCG are averaged over users with a relevant item, and are None if there are none."""

    n_users: int
    n_hits: int
    precision: float | None
    """Hits divided by k, even if the list has fewer than k items."""
    recall: float | None
    """Hits divided by the number of relevant items."""
    ndcg: float | None
    """DCG, the sum of 1 / log2(place + 1) over the hits, divided by the user's ideal DCG."""
    n_items: int
    """Number of distinct items recommended across all users, including those with no relevant items."""


def compute_ranking_metrics(
    recommendations: DataFrame,
    relevant_items: DataFrame,
    user_col: str,
    item_col: str,
    k: int,
) -> RankingMetrics:
    """Evaluate the top `k` recommendations by 1-based `place`. A hit is a recommended item relevant to that user.

    Both inputs must be unique on (user, item) and should be materialized. They are joined on that composite key, so
    neither popular items nor very active users cause skew.
    """
    keys = quoted(user_col), quoted(item_col)
    top_k_df = recommendations.filter(F.col("place") <= k).select(*keys, "place")
    per_user_df = (
        lookup(relevant_items.select(*keys), top_k_df, [user_col, item_col])
        .groupBy(keys[0])
        .agg(
            F.expr("count(*) AS _likes"),
            F.expr("count(place) AS _hits"),
            F.expr("sum(1 / log2(place + 1)) AS _gain"),
        )
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcgs, F.least("_likes", F.lit(k)).cast("int"))
    metrics_df = per_user_df.agg(
        F.count("*"),
        F.expr("coalesce(sum(_hits), 0)"),
        F.avg(F.col("_hits") / k),
        F.expr("avg(_hits / _likes)"),
        F.avg(F.coalesce("_gain", F.lit(0)) / ideal_dcg),
    )
    return RankingMetrics(
        *metrics_df.first(), top_k_df.select(keys[1]).distinct().count()
    )
