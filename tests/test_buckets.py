"""Jobs over rows that lie in buckets must give the same results, and must not shuffle the rows pass after pass."""

import pytest
from pyspark.sql import functions as F

from shrinkfit.operators import buckets
from shrinkfit.operators.buckets import (
    BUCKET,
    Lookup,
    IterativeJoinInput,
    bucketed_joins,
)
from shrinkfit.operators.effects import Factor
from shrinkfit.sources import scratch
from shrinkfit.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.test_plans import count_rating_shuffles

TWO_FACTORS = [Factor("item", "item", 3), Factor("user", "user", 5)]


def count_shuffles(monkeypatch):
    """Let a few rows fill a bucket. Returns how often each table that is stored from now on shuffles ratings."""
    counts = []

    def counting(store):
        return lambda rows, *where: counts.append(
            count_rating_shuffles([rows])
        ) or store(rows, *where)

    monkeypatch.setattr(buckets, "_MIN_ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(scratch, "_store", counting(scratch._store))
    monkeypatch.setattr(
        buckets, "materialize_in_buckets", counting(buckets.materialize_in_buckets)
    )
    return counts


def create_skewed_ratings(session):
    """A third of the rows have the null user, and a fifth have the null item."""
    columns = (
        "if(id % 3 = 0, NULL, id % 701) AS user",
        "if(id % 5 = 0, NULL, id % 53) AS item",
        "sin(id) AS rating",
    )
    return materialize(session.range(6_000, numPartitions=2).selectExpr(*columns))


def test_stationary_rows_join_and_sum_like_plain_ones_and_spread_a_hot_key(
    no_broadcast, monkeypatch
):
    rows = create_skewed_ratings(no_broadcast)
    shuffles = count_shuffles(monkeypatch)
    settings = no_broadcast.conf.getAll
    stationary = IterativeJoinInput(rows, ["item", "user"])
    items = Lookup(
        materialize(rows.filter("NOT item <=> 7").groupBy("item").count()),
        "item",
        ["count"],
        lasting=True,
    )
    users = stationary.summarize(
        stationary.joined([items]), ["user"], F.sum("count").alias("total")
    )
    expected = rows.selectExpr(
        "*", "if(item = 7, NULL, count(*) OVER (PARTITION BY item)) AS count"
    )
    expected = expected.selectExpr("*", "sum(count) OVER (PARTITION BY user) AS total")
    with bucketed_joins(no_broadcast):
        joined = materialize(
            stationary.joined([items, Lookup(users, "user", ["total"])])
        )

    assert_same_rows(joined.drop(BUCKET), expected)
    assert_same_rows(users, expected.select("user", "total").distinct())
    assert (
        max(size for _, size in joined.groupBy(BUCKET).count().collect())
        < 6_000 * 2 / 3
    )
    assert sum(shuffles) == 1
    assert no_broadcast.conf.getAll == settings and not no_broadcast.catalog.listTables(
        pattern="scratch_*"
    )
