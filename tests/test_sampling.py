import hashlib
import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shrinkfit.operators.coverage import split_holdout, filter_covered
from shrinkfit.operators.sampling import (
    assign_folds,
    describe_strata,
    flag_stratified_samples,
    compute_quartile_breaks,
    sampling_hash,
)
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples

SCHEMA = "id bigint, y double"


def sampling_key():
    return sampling_hash("seed", F.col("id"))


def ticket_order(row):
    row_id, outcome = row
    return (
        hashlib.md5(f"seed|{'' if row_id is None else row_id}".encode()).hexdigest(),
        outcome,
    )


def sort_within_strata(rows):
    """Group rows by stratum and sort each group by sampling hash."""
    inner_breaks = np.unique(
        np.quantile([y for _, y in rows], [0, 0.25, 0.5, 0.75, 1])
    )[1:-1]
    strata = {}
    for row in sorted(rows, key=ticket_order):
        strata.setdefault(1 + int((inner_breaks < row[1]).sum()), []).append(row)
    return strata


def expected_sample(rows, fraction):
    return Counter(
        (*row, stratum, rank < math.ceil(len(stratum_rows) * Fraction(str(fraction))))
        for stratum, stratum_rows in sort_within_strata(rows).items()
        for rank, row in enumerate(stratum_rows)
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(
            st.none() | st.integers(-3, 300),
            st.sampled_from([0.5, 2.0, 3.5, 4.25, 5.0]),
        ),
        min_size=1,
        max_size=80,
    ),
    share=st.sampled_from([0, 0.1, 0.5, 0.99, 1]),
)
def test_sample_selects_lowest_hashes_per_stratum(spark, rows, share):
    flagged_df = flag_stratified_samples(
        create_small_df(spark, rows, SCHEMA), "y", sampling_key(), {"drawn": share}
    )
    assert Counter(collect_sorted_tuples(flagged_df)) == expected_sample(rows, share)


@pytest.mark.parametrize("max_rows_per_task", [10, 10_000])
@pytest.mark.parametrize("partitions", [1, 7])
def test_sample_cutoff_can_fall_among_duplicate_rows(
    spark, partitions, max_rows_per_task
):
    rows = [(1, 3.0)] * 2000 + [(i, float(i % 5)) for i in range(1000)]
    flagged_df = flag_stratified_samples(
        create_small_df(spark, rows, SCHEMA).repartition(partitions),
        "y",
        sampling_key(),
        {"drawn": 0.5},
        max_rows_per_task,
    )
    assert Counter(collect_sorted_tuples(flagged_df)) == expected_sample(rows, 0.5)


def test_hashes_differing_only_in_last_digits_are_ordered_correctly(spark):
    df = spark.range(100).selectExpr("id", "1.0D AS y")
    shared_prefix_hash = F.lpad(F.lower(F.hex(99 - F.col("id"))), 32, "0")
    assert collect_sorted_tuples(
        flag_stratified_samples(df, "y", shared_prefix_hash, {"drawn": 0.03})
        .filter("drawn")
        .select("id")
    ) == [(97,), (98,), (99,)]
    assert all(
        row.fold == (99 - row.id) % 7
        for row in assign_folds(df, "y", shared_prefix_hash, 7).collect()
    )


def test_sample_size_is_not_inflated_by_floating_point_error(spark):
    df = create_small_df(spark, [(i, 1.0) for i in range(30)], SCHEMA)
    assert (
        flag_stratified_samples(df, "y", sampling_key(), {"drawn": 0.1})
        .filter("drawn")
        .count()
        == 3
    )


def test_quartiles_of_continuous_outcome_are_exact(spark):
    values = np.random.default_rng(1).normal(size=3002)
    breaks = compute_quartile_breaks(
        create_small_df(spark, [(0, value) for value in values], SCHEMA), "y"
    )
    assert breaks == pytest.approx(
        np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), abs=1e-14
    )


@pytest.mark.parametrize(
    ("values", "strata"),
    [
        ([], []),
        ([3, 3], [(1, 3, 3, 2)]),
        ([1, 5], [(1, 1, 2, 1), (4, 4, 5, 1)]),
        ([1, 1, 1, 1, 5], [(1, 1, 5, 5)]),
    ],
)
def test_describe_strata_omits_empty_strata(spark, values, strata):
    assert (
        collect_sorted_tuples(
            describe_strata(
                create_small_df(spark, [(0, value) for value in values], SCHEMA), "y"
            )
        )
        == strata
    )


@pytest.mark.parametrize("bad", [None, float("nan"), float("inf")])
def test_null_or_non_finite_outcome_is_rejected(spark, bad):
    with pytest.raises(ValueError, match="null, NaN or infinite"):
        flag_stratified_samples(
            create_small_df(spark, [(1, 1.0), (2, bad)], SCHEMA),
            "y",
            sampling_key(),
            {"drawn": 0.5},
        )


def test_folds_are_assigned_round_robin_in_hash_order(spark):
    rows = [(1, 3.0)] * 100 + [(i, float(i % 5)) for i in range(200)]
    expected = Counter(
        (*row, rank % 7)
        for stratum_rows in sort_within_strata(rows).values()
        for rank, row in enumerate(stratum_rows)
    )
    assert (
        Counter(
            collect_sorted_tuples(
                assign_folds(
                    create_small_df(spark, rows, SCHEMA), "y", sampling_key(), 7
                )
            )
        )
        == expected
    )


def test_coverage_is_checked_per_column_and_treats_null_as_a_level(spark):
    train = create_small_df(spark, [(1, "a"), (1, "a"), (None, "b")], "x int, y string")
    candidates = create_small_df(
        spark,
        [(1, "b"), (1, "b"), (None, "a"), (0, "a"), (1, None), (1, "A")],
        "x int, y string",
    )
    assert collect_sorted_tuples(filter_covered(candidates, train, ["x", "y"])) == [
        (None, "a"),
        (1, "b"),
        (1, "b"),
    ]


def test_holdout_preserves_rows_and_tests_only_levels_seen_in_training(spark):
    df = spark.range(600).selectExpr(
        "id", "double(id % 5) AS y", "if(id < 500, id % 20, id) AS level"
    )
    holdout = split_holdout(df, "y", sampling_key(), 0.3, ["level"])
    unsampled, covered, cold_start = (
        collect_sorted_tuples(subset)
        for subset in (holdout.undrawn, holdout.covered, holdout.cold)
    )
    train_levels = {level for _, _, level in unsampled}
    assert sorted(unsampled + covered + cold_start) == collect_sorted_tuples(df)
    assert covered and all(level in train_levels for _, _, level in covered)
    assert cold_start and not any(level in train_levels for _, _, level in cold_start)
