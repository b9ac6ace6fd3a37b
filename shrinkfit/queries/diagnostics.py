"""Error diagnostics on held-out ratings for the default model, which is fitted to the full rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.operators.effects import EffectsModel
from shrinkfit.plans import diagnostics
from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql


def attach_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each test prediction into the global mean and the five effects, and report its residual."""
    return diagnostics.explain(*_load_model_and_probes(spark, folder), key="probe_id")


ATTACH_EFFECTS_SQL = f"""
    SELECT probe_id, mu, b_movie, b_user, b_year, b_weekday, b_genres, pred, rating - pred AS residual
    FROM {sql.SCORED_PROBES}"""


def effect_ladder_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE as the five effects are added cumulatively to the global mean."""
    return diagnostics.compute_cumulative_effect_errors(
        *_load_model_and_probes(spark, folder)
    )


_TERMS = ["mu", *(f"b_{name}" for name in sql.COLUMNS)]
EFFECT_LADDER_RMSE_SQL = f"WITH test AS MATERIALIZED {sql.COVERED_PROBES} " + " UNION ALL ".join(
    f"""SELECT {step} AS step, '{added}' AS added, count(*) AS n_test,
               sqrt(avg(({" + ".join(_TERMS[: step + 1])} - rating) ** 2)) AS rmse
        FROM test""" for step, added in enumerate(["mu", *sql.COLUMNS])
)


def cold_start_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE for cold-start users and movies, which the coverage filter otherwise excludes."""
    return diagnostics.compute_cold_start_errors(*_load_model_and_probes(spark, folder))


COLD_START_RMSE_SQL = f"""
    SELECT n_user = 0 AS cold_user, n_movie = 0 AS cold_movie, count(*) AS n,
           sqrt(avg((filled - rating) ** 2)) AS rmse, sqrt(avg((mu - rating) ** 2)) AS rmse_mu
    FROM {sql.SCORED_PROBES} WHERE mu IS NOT NULL GROUP BY ALL"""


def rmse_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE for each movie, user, release year, weekday and genre combination."""
    return diagnostics.compute_errors_by_level(*_load_model_and_probes(spark, folder))


RMSE_BY_LEVEL_SQL = f"""
    SELECT factor, level, count(*) AS n, avg(pred - rating) AS mean_error, {sql.RMSE} AS rmse
    FROM {sql.unpivot_levels(sql.COVERED_PROBES)} GROUP BY ALL"""


def prediction_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and actual ratings in quarter-star buckets."""
    return diagnostics.calibration(*_load_model_and_probes(spark, folder))


PREDICTION_CALIBRATION_SQL = f"""
    SELECT floor(4 * pred)::INT AS bucket, count(*) AS n, avg(pred) AS mean_pred, avg(rating) AS mean_rating,
           {sql.RMSE} AS rmse
    FROM {sql.COVERED_PROBES} GROUP BY ALL"""


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of the absolute test error."""
    return diagnostics.estimate_error_quantiles(*_load_model_and_probes(spark, folder))


def bootstrap_rmse_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the test RMSE with a 95% bootstrap confidence interval."""
    return diagnostics.estimate_rmse_interval(
        *_load_model_and_probes(spark, folder), key="probe_id"
    )


def regression_on_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Regress held-out ratings on the effects to estimate a weight for each effect."""
    return diagnostics.fit_effect_weights(*_load_model_and_probes(spark, folder))


def outlier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged ratings whose absolute residual exceeds three times the training RMSE."""
    return diagnostics.find_outliers(inputs.trainer(spark, folder))


OUTLIER_RATINGS_SQL = f"""
    SELECT {sql.RATING}, rating - pred AS residual FROM {sql.FITTED_TRAINING}
    QUALIFY abs(rating - pred) > 3 * sqrt(avg((rating - pred) ** 2) OVER ())"""


def _load_model_and_probes(
    spark: SparkSession, folder: str
) -> tuple[EffectsModel, DataFrame]:
    return inputs.fit_default_model(spark, folder), inputs.load_probe_rows(
        spark, folder
    )
