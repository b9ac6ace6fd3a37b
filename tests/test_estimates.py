"""Approximate and numerical queries must stay within their documented error bounds."""

import numpy as np
import pytest
from shrinkfit.operators.sketches import (
    LevelBloomFilter,
    bootstrap_rmse,
    find_heavy_hitters,
)
from shrinkfit.queries import diagnostics, exploration, splits
from shrinkfit.queries import shared_sql as sql
from shrinkfit.sources.outputs import OutputFolder
from tests.brute_force import FACTOR_NAMES, Ratings, root_mean_square
from tests.comparison import run_sql, collect_sorted_tuples


@pytest.fixture(params=["larger_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_absolute_errors(data_dir):
    test_rows = Ratings(data_dir).test_rows
    return (test_rows.pred - test_rows.rating).abs().to_numpy()


def test_level_counts_are_within_five_percent(spark, folder):
    exact_sql = f"""
        SELECT factor, level, count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies
        FROM (FROM {sql.unpivot_levels(sql.TRAINING)} UNION ALL SELECT *, 'all', NULL FROM {sql.TRAINING})
        WHERE factor NOT IN ('movie', 'user') GROUP BY ALL"""
    expected = {
        (row["factor"], row["level"]): (
            row["n"],
            *(
                pytest.approx(row[name], rel=0.05, abs=3)
                for name in ("users", "movies")
            ),
        )
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    assert {
        row[:2]: row[2:]
        for row in exploration.approx_level_counts(spark, folder).collect()
    } == expected


def test_heavy_levels_include_all_frequent_and_no_rare_levels(spark, folder):
    exact_sql = f"""
        SELECT factor, level, count(*) AS n FROM {sql.unpivot_levels(sql.TRAINING)}
        WHERE factor IN ('movie', 'user') GROUP BY ALL"""
    counts = {
        (row["factor"], int(row["level"])): row["n"]
        for row in run_sql(folder, exact_sql).to_pylist()
    }
    total = sum(counts.values()) // 2
    heavy_hitters = {
        row[:2]: row for row in exploration.approx_heavy_levels(spark, folder).collect()
    }
    assert {level for level, n in counts.items() if n > 0.002 * total} <= set(
        heavy_hitters
    )
    for level, row in heavy_hitters.items():
        assert counts[level] >= 0.001 * total
        assert (row.approx_n, row.n_total) == (
            pytest.approx(counts[level], abs=0.001 * total),
            total,
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000, numPartitions=300).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 40 = 1 THEN -2 ELSE id END AS x"
    )
    heavy_hitters = {
        row.level_id: row.approx_n
        for row in find_heavy_hitters(df, {"x": "x"}, share=0.01).collect()
    }
    assert heavy_hitters == pytest.approx(
        {-1: 133_334, -2: 6_667}, abs=400_000 * 0.01 / 3
    )


def test_error_quantiles_are_within_rank_error_bound(spark, folder):
    errors = compute_absolute_errors(folder)
    rows = collect_sorted_tuples(diagnostics.approx_error_quantiles(spark, folder))
    assert [(pct, n) for pct, n, _ in rows] == [
        (pct, len(errors)) for pct in (25, 50, 75, 90, 95, 99)
    ]
    for pct, n, estimate in rows:
        assert (errors < estimate - 1e-9).sum() <= (pct / 100 + 0.001) * n + 1
        assert (errors <= estimate + 1e-9).sum() >= (pct / 100 - 0.001) * n - 1


def test_bootstrap_interval_matches_normal_approximation(spark, folder):
    errors = compute_absolute_errors(folder)
    rmse = root_mean_square(errors)
    std_error = np.std(errors**2) / (2 * rmse * np.sqrt(len(errors)))
    result = diagnostics.bootstrap_rmse_interval(spark, folder).first()
    assert (result.n, result.rmse) == (len(errors), pytest.approx(rmse, abs=1e-9))
    assert (result.rmse_low, result.rmse_high) == pytest.approx(
        (rmse - 1.96 * std_error, rmse + 1.96 * std_error), abs=std_error
    )


def test_bootstrap_is_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id", "sin(id) AS error")
    first, second = (
        tuple(bootstrap_rmse(df.repartition(n), "id", "error", 200, 0.95).first())
        for n in (1, 7)
    )
    assert first == pytest.approx(second, abs=1e-12)


def test_coverage_filter_has_no_false_negatives(spark, folder):
    maybe_covered = dict(splits.approx_coverage_filter(spark, folder).collect())
    exact_rows = run_sql(
        folder, f"SELECT probe_id, pred IS NOT NULL AS covered FROM {sql.SCORED_PROBES}"
    ).to_pylist()
    assert sorted(maybe_covered) == sorted(row["probe_id"] for row in exact_rows)
    assert all(maybe_covered[row["probe_id"]] for row in exact_rows if row["covered"])
    false_positive_flags = [
        maybe_covered[row["probe_id"]] for row in exact_rows if not row["covered"]
    ]
    assert false_positive_flags and sum(false_positive_flags) <= 0.02 * len(
        false_positive_flags
    )


def test_saved_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    LevelBloomFilter.build(
        spark.range(100_000).selectExpr("nullif(id, 5) AS x"), ["x"]
    ).save(OutputFolder(spark, tmp_path))
    candidates_df = spark.range(200_000).selectExpr(
        "int(nullif(id, 5)) AS x", "id < 100000 AS known"
    )
    flagged_df = LevelBloomFilter.load(OutputFolder(spark, tmp_path)).screen(
        candidates_df
    )
    positive_counts = dict(
        flagged_df.filter("maybe_covered").groupBy("known").count().collect()
    )
    assert positive_counts[True] == 100_000
    assert positive_counts.get(False, 0) < 100
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 3.5 * 100_000
    )


def test_principal_components_match_numpy(spark, folder):
    ratings = Ratings(folder)
    encoded = [
        ratings.effect(name, ratings.centred, 0)[ratings.train] for name in FACTOR_NAMES
    ]
    variances = np.linalg.eigvalsh(np.corrcoef(encoded))[::-1]
    expected = np.column_stack(
        [range(1, 6), variances, variances / 5, np.cumsum(variances) / 5]
    )
    assert np.array(
        collect_sorted_tuples(exploration.pca_explained_variance(spark, folder))
    ) == pytest.approx(expected, abs=1e-9)


def test_regression_weights_match_numpy(spark, folder):
    ratings = Ratings(folder)
    effects = ratings.one_pass(sql.DEFAULT_PENALTIES).values()
    design_matrix = np.column_stack([np.ones(len(ratings.train)), *effects])[
        ~ratings.train
    ]
    targets = ratings.test_rows.rating.to_numpy()
    weights = np.linalg.lstsq(design_matrix, targets)[0]
    fit_stats = len(targets), pytest.approx(
        root_mean_square(design_matrix @ weights - targets), abs=1e-9
    )
    expected = {
        term: (pytest.approx(weight, abs=1e-6), *fit_stats)
        for term, weight in zip(["intercept", *FACTOR_NAMES], weights)
    }
    assert {
        row.term: row[1:]
        for row in diagnostics.regression_on_effects(spark, folder).collect()
    } == expected
