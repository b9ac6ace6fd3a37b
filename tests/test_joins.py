import re

import pytest
from pyspark.sql import functions as F

from shrinkfit.operators.joins import fits_broadcast, lookup, left_join_attributes
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.sizes import compute_table_stats, estimate_stored_bytes
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.jobs import counted_jobs


def create_skewed_join_inputs(session, hot):
    """Return a fact table where a third of the rows are hot-key duplicates, and a lookup missing every fifth key."""
    fact_df = session.range(60_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot}, id % 1000) AS key", "if(id % 3 = 0, 0, id) AS payload"
    )
    lookup_df = (
        session.range(1001)
        .filter("id % 5 != 4")
        .selectExpr("int(nullif(id, 1000)) AS key", "id * 2 AS value")
    )
    return fact_df, materialize(lookup_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_lookup_matches_null_safe_join(request, session, how):
    fact_df, lookup_df = create_skewed_join_inputs(
        request.getfixturevalue(session), hot="NULL"
    )
    expected = fact_df.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(lookup(fact_df, lookup_df, ["key"], how), expected)


@pytest.mark.parametrize("hot", ["7", "9", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined = lookup(*create_skewed_join_inputs(session, hot), ["key"])
    partition_sizes = [
        row.n
        for row in joined.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("value"))
        .collect()
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 10


def test_fits_broadcast_respects_session_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    small_df, large_df = (
        materialize(session.range(n, numPartitions=1).selectExpr("xxhash64(id) AS key"))
        for n in (10, 10_000)
    )
    assert fits_broadcast(small_df)
    assert not fits_broadcast(large_df)


@pytest.mark.parametrize("how", ["left", "anti"])
def test_small_input_does_not_shuffle_large_lookup_table(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    lookup_df = materialize(
        session.range(50_000, numPartitions=2).selectExpr(
            "nullif(id, 7) AS key", "-id AS value"
        )
    )
    fact_df = materialize(
        session.createDataFrame([(3,), (3,), (7,), (None,)], "key bigint")
    )
    joined = lookup(fact_df, lookup_df, ["key"], how)
    joined.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_tuples(joined) == (
        [(None, -7), (3, -3), (3, -3), (7, None)] if how == "left" else [(7,)]
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_highly_compressed_table_uses_salted_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    titles = materialize(
        session.range(1000).selectExpr(
            "id AS key", "repeat('The Sequel ', 500) AS title"
        )
    )
    assert estimate_stored_bytes(titles) < 1 << 20 and not fits_broadcast(titles)
    assert fits_broadcast(titles.select("key"))

    joined = lookup(
        materialize(create_skewed_join_inputs(session, hot="7")[0]),
        titles,
        ["key"],
        how,
    ).agg(F.sum(F.length("title")))
    assert joined.collect()[0][0] == 60_000 * 5_500
    final_plan = (
        joined._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert re.search(r"SortMergeJoin.*_salt", final_plan)


@pytest.mark.parametrize("session", ["spark", "no_broadcast"])
def test_join_is_null_safe_only_when_lookup_has_null_keys(request, session):
    fact_df, lookup_df = create_skewed_join_inputs(
        request.getfixturevalue(session), hot="NULL"
    )
    for right_df, expect_null_safe in (
        (lookup_df, True),
        (materialize(lookup_df.dropna()), False),
    ):
        plan = (
            lookup(fact_df, right_df, ["key"])
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
        assert ("<=> " in plan) == expect_null_safe


def test_decoded_size_includes_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "map(1, array(named_struct('a b', repeat('x', 1000)))) AS value", "NULL AS gap"
    )
    decoded_bytes, keys_with_nulls = compute_table_stats(nested_df, ["gap"])
    assert 10_000 < decoded_bytes < 12_000 and keys_with_nulls == {"gap"}


def test_parquet_footer_stats_match_full_scan_and_run_no_jobs(spark):
    columns = (
        "nullif(id, 7) AS `a.b`",
        "id AS whole",
        "if(id % 3 = 0, NULL, repeat('é', int(id))) AS text",
        "id / 2",
    )
    df = materialize(spark.range(100).selectExpr(*columns)).withColumnRenamed(
        "whole", "renamed"
    )
    with counted_jobs(spark) as jobs:
        footer_stats = compute_table_stats(df, ["a.b", "renamed"])
    assert not jobs
    assert footer_stats == compute_table_stats(
        df.filter("renamed >= 0"), ["a.b", "renamed"]
    )
    assert footer_stats.keys_with_nulls == {"a.b"}
    assert (
        compute_table_stats(df.selectExpr("repeat(text, 10) AS text")).decoded_bytes
        > 5 * footer_stats.decoded_bytes
    )


def test_hot_key_detection_is_cached_per_column(no_broadcast):
    fact_df, lookup_df = create_skewed_join_inputs(no_broadcast, hot="11")
    lookup(fact_df, lookup_df.selectExpr("coalesce(key, -1) AS key"), ["key"])
    with counted_jobs(no_broadcast) as jobs:
        second_join = lookup(
            fact_df, lookup_df.selectExpr("coalesce(key, -1) AS key", "value"), ["key"]
        )
    assert (
        not jobs
        and "_salt" in second_join._jdf.queryExecution().optimizedPlan().toString()
    )


def test_attributes_are_not_broadcast_when_small_on_disk_but_large_decoded(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1m")
    titles = materialize(
        session.range(1000).selectExpr("id", "repeat('The Sequel ', 500) AS title")
    )
    joined = left_join_attributes(session.range(2000), titles, "id").agg(
        F.sum(F.length("title"))
    )
    assert joined.collect()[0][0] == 1000 * 5_500
    assert (
        "BroadcastHashJoin"
        not in joined._jdf.queryExecution().executedPlan().toString()
    )
