"""Queries for penalty sweeps, hyperparameter tuning and the end-to-end analysis."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.plans import analysis, penalties
from shrinkfit.plans.modelling_table import build_movie_attributes, with_weekday
from shrinkfit.plans.penalties import GreedyTuning
from shrinkfit.plans.splits import TrainTestSplit
from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql
from shrinkfit.sources.scratch import new_scratch_path


def error_curve_sql(
    rows: str,
    factor: str,
    grid: tuple[float, float, int],
    earlier: Mapping[str, object],
) -> str:
    """Build DuckDB SQL for a factor's RMSE curve over a `(start, step, size)` penalty grid.

    Preceding factors use the penalties in `earlier`; later factors are unregularized.
    """
    start, step, size = grid
    preceding_factors = list(sql.COLUMNS)[: list(sql.COLUMNS).index(factor)]
    factor_penalties = (
        sql.ZERO_PENALTIES
        | {name: earlier[name] for name in preceding_factors}
        | {factor: "penalty"}
    )
    exploded_sql = f"""(
        SELECT *, ({start} + grid_idx * {step})::DOUBLE AS penalty
        FROM (SELECT {sql.RATING_AND_LEVEL_COLUMNS}, is_train, unnest(range({size}))::INT AS grid_idx FROM {rows}))"""
    return f"""
        WITH curve AS MATERIALIZED (
            SELECT grid_idx, penalty, {sql.RMSE} AS rmse
            FROM {sql.with_fitted_effects(exploded_sql, factor_penalties, full_residual=factor != "genres", per="grid_idx")}
            WHERE NOT is_train AND pred IS NOT NULL GROUP BY ALL),
        best AS (SELECT min(grid_idx) FROM curve WHERE rmse <= (SELECT min(rmse) FROM curve) + 1e-12)
        SELECT *, grid_idx = (FROM best) AS chosen FROM curve"""


_GRIDS = {
    "movie": (3.4, 0.05, 17),
    "user": (4.2, 0.1, 11),
    "year": (30, 0.5, 31),
    "weekday": (165000, 1000, 21),
    "genres": (0, 0.5, 31),
}
_WINNERS = {name: f"SELECT penalty FROM {name}_curve WHERE chosen" for name in _GRIDS}
_CURVES = {
    name: error_curve_sql("inner_split", name, grid, _WINNERS)
    for name, grid in _GRIDS.items()
}
_TUNING = f"""
    WITH inner_split AS MATERIALIZED (FROM {sql.INNER_SPLIT}),
    {", ".join(f"{name}_curve AS MATERIALIZED ({curve})" for name, curve in _CURVES.items())},
    stages AS (SELECT unnest({list(_GRIDS)}) AS factor, unnest(range(1, 6))::INT AS stage),
    curves AS (
        FROM ({" UNION ALL ".join(f"SELECT *, '{name}' AS factor FROM {name}_curve" for name in _GRIDS)})
        JOIN stages USING (factor)),
    winners AS (FROM stages LEFT JOIN (FROM curves WHERE chosen) USING (factor, stage)),
    naive AS (
        SELECT {sql.RMSE} AS rmse FROM {sql.with_fitted_effects("inner_split", sql.ZERO_PENALTIES, full_residual=True)}
        WHERE NOT is_train)"""


def tune_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Select the five penalties with one greedy tuning pass on the inner split."""
    return _resume_greedy_tuning(spark, folder).publish_penalties()


TUNE_PENALTIES_SQL = f"""{_TUNING}
    SELECT stage, factor, penalty, rmse, grid_idx IN (0, max(grid_idx) OVER (PARTITION BY stage)) AS at_grid_edge
    FROM curves QUALIFY chosen"""


def tuning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMSE of all 111 candidates in the greedy tuning pass."""
    return _resume_greedy_tuning(spark, folder).publish_curves()


TUNING_CURVES_SQL = (
    f"{_TUNING} SELECT stage, grid_idx, factor, penalty, rmse, chosen FROM curves"
)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inner test RMSE with zero to five effects regularized, and the gain over the naive model."""
    return _resume_greedy_tuning(spark, folder).publish_comparison()


COMPARE_MODELS_SQL = f"""{_TUNING}
    SELECT *, 100 * (1 - rmse / nullif((FROM naive), 0)) AS gain_pct
    FROM (SELECT 0 AS stage, 'No shrinkage' AS method, rmse FROM naive
          UNION ALL SELECT stage, 'Shrunk: ' || string_agg(factor, ', ') OVER (ORDER BY stage), rmse FROM winners)"""


def tuned_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Split, tune, refit and validate, then report the selected penalties and the RMSE at each stage."""
    ratings_df, movies_df = inputs.read_ratings_and_movies(spark, folder)
    return analysis.analyse_tables(
        ratings_df, movies_df, new_scratch_path(spark, "analysis")
    )


TUNED_MODEL_REPORT_SQL = f"""{_TUNING}
    SELECT ['alpha', 'lambda', 'delta', 'kappa', 'omega'][stage] AS metric, penalty AS value FROM winners
    UNION ALL SELECT 'rmse_' || factor, rmse FROM winners
    UNION ALL SELECT 'rmse_naive', rmse FROM naive
    UNION ALL SELECT 'rmse_final', {sql.RMSE} FROM {sql.with_fitted_effects(sql.OUTER_SPLIT, _WINNERS)} WHERE NOT is_train"""


def sweep_movie_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE over the coarse grid of movie penalties."""
    return penalties.sweep_penalty(inputs.build_probe_scorer(spark, folder), "movie")


SWEEP_MOVIE_PENALTY_SQL = error_curve_sql(
    sql.TRAINING_AND_PROBES, "movie", (0, 1, 11), sql.DEFAULT_PENALTIES
)


def sweep_user_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE over the coarse grid of user penalties."""
    return penalties.sweep_penalty(inputs.build_probe_scorer(spark, folder), "user")


SWEEP_USER_PENALTY_SQL = error_curve_sql(
    sql.TRAINING_AND_PROBES, "user", (0, 1, 11), sql.DEFAULT_PENALTIES
)


def sweep_year_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE over the coarse grid of year penalties."""
    return penalties.sweep_penalty(inputs.build_probe_scorer(spark, folder), "year")


SWEEP_YEAR_PENALTY_SQL = error_curve_sql(
    sql.TRAINING_AND_PROBES, "year", (0, 1, 51), sql.DEFAULT_PENALTIES
)


def sweep_weekday_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE over the coarse grid of weekday penalties."""
    return penalties.sweep_penalty(inputs.build_probe_scorer(spark, folder), "weekday")


SWEEP_WEEKDAY_PENALTY_SQL = error_curve_sql(
    sql.TRAINING_AND_PROBES, "weekday", (0, 10000, 101), sql.DEFAULT_PENALTIES
)


def sweep_genre_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE over the coarse grid of genre penalties."""
    return penalties.sweep_penalty(inputs.build_probe_scorer(spark, folder), "genres")


SWEEP_GENRE_PENALTY_SQL = error_curve_sql(
    sql.TRAINING_AND_PROBES, "genres", (0, 1, 101), sql.DEFAULT_PENALTIES
)


def joint_penalty_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE of the movie and user effects for all 121 pairs of their penalties."""
    return penalties.joint_penalty_grid(
        inputs.trainer(spark, folder), inputs.load_probe_rows(spark, folder)
    )


_PAIR_COPIES = f"""(
    SELECT rating, movie_id, user_id, is_train, unnest(range(121))::INT AS pair
    FROM {sql.with_fitted_effects(sql.TRAINING_AND_PROBES)} WHERE pred IS NOT NULL)"""
JOINT_PENALTY_GRID_SQL = f"""
    WITH grid AS MATERIALIZED (
        SELECT pair, {sql.RMSE} AS rmse
        FROM {sql.with_fitted_effects(_PAIR_COPIES, {"movie": "pair // 11", "user": "pair % 11"}, per="pair")}
        WHERE NOT is_train GROUP BY pair)
    SELECT pair // 11 AS movie_penalty, pair % 11 AS user_penalty, rmse,
           pair = (SELECT min(pair) FROM grid WHERE rmse <= (SELECT min(rmse) FROM grid) + 1e-12) AS chosen
    FROM grid"""


def coarse_to_fine_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Tune each penalty with three rounds of coarse-to-fine grid search."""
    return penalties.tune_coarse_to_fine(
        inputs.build_probe_scorer(spark, folder),
        new_scratch_path(spark, "coarse-to-fine"),
    )


def cyclic_penalty_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Retune the penalties in repeated passes, starting from the defaults, until they converge."""
    return penalties.tune_cyclically(
        inputs.build_probe_scorer(spark, folder),
        new_scratch_path(spark, "cyclic-tuning"),
    )


def _resume_greedy_tuning(spark: SparkSession, folder: str) -> GreedyTuning:
    attributes_df = build_movie_attributes(inputs.read_movies(spark, folder))
    if attributes_df is None:
        split = inputs.load_tuning_split(spark, folder)
    else:
        split = TrainTestSplit(
            *map(with_weekday, inputs.load_inner_split(spark, folder))
        )
    return GreedyTuning.resume(
        split, new_scratch_path(spark, "tuning"), attributes=attributes_df
    )
