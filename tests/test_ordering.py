import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shrinkfit.operators.ordering import (
    compute_order_statistics,
    top_k_per_group,
    with_position,
    with_running_totals,
)
from shrinkfit.sources.tables import create_small_df
from tests.comparison import assert_same_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def many_runs(spark):
    """Return a session with AQE partition coalescing disabled, so that groups span several sorted partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_positions_are_consecutive_and_ordered_with_duplicates(many_runs):
    df = many_runs.range(3000).selectExpr("if(id % 3 = 0, 500, id * 7 % 1000) AS value")
    actual = collect_sorted_tuples(
        with_position(df, [F.desc("value")]).select("position", "value")
    )
    assert actual == list(
        enumerate(sorted((row.value for row in df.collect()), reverse=True))
    )


def test_running_totals_match_window_aggregation(many_runs):
    df = many_runs.range(3000).selectExpr(
        "if(id % 2 = 0, 20, id % 41) AS key", "hash(id) AS time", "id % 7 AS amount"
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumns(
        {
            "n": F.count("*").over(window),
            "total": F.coalesce(F.sum("amount").over(window), F.lit(0)),
        }
    )
    assert_same_rows(
        with_running_totals(
            df, ["key"], ["time"], {"n": F.lit(1), "total": F.col("amount")}
        ),
        expected,
    )


@pytest.mark.parametrize("small_histogram", [5, 5000])
def test_order_statistics_are_exact(many_runs, small_histogram):
    rng = random.Random(1)
    values = [rng.choice([7, rng.randrange(-500, 500)]) for _ in range(2000)]
    df = create_small_df(many_runs, [(value,) for value in values], "x bigint")
    n, values_by_rank = compute_order_statistics(
        df, "x", lambda n: [*range(0, n, 37), n - 1], small_histogram
    )
    assert n == 2000
    assert values_by_rank == {
        rank: sorted(values)[rank] for rank in [*range(0, n, 37), n - 1]
    }


def test_top_k_per_group_keeps_all_rows_of_groups_smaller_than_k(spark):
    df = create_small_df(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 9)], "key string, score int"
    )
    assert collect_sorted_tuples(
        top_k_per_group(df, ["key"], [F.desc("score")], 2)
    ) == [(None, 9, 1), ("a", 2, 2), ("a", 3, 1)]
