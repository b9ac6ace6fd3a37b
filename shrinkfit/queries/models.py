"""Queries that fit, validate, apply and refresh the additive model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.functions.statistics import is_finite
from shrinkfit.operators.effects import Factor
from shrinkfit.operators.fitting import fit_effects
from shrinkfit.plans import training
from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql
from shrinkfit.settings import NAIVE_FACTORS
from shrinkfit.sources.scratch import new_scratch_path
from shrinkfit.sources.tables import read_table

ORDER_LINE_FACTORS = (
    Factor("l_partkey", "l_partkey", 3.85),
    Factor("l_suppkey", "l_suppkey", 4.8),
    Factor("l_returnflag", "l_returnflag"),
)


def fit_effects_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the five regularized effects to all valid ratings, save them and read them back."""
    return training.train_model(
        *inputs.read_ratings_and_movies(spark, folder), new_scratch_path(spark, "model")
    ).describe()


FIT_EFFECTS_MODEL_SQL = f"FROM {sql.summarize_effects(sql.FITTED_TRAINING)}"


def naive_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the five effects without regularization."""
    return inputs.trainer(spark, folder).fit(NAIVE_FACTORS).describe()


NAIVE_EFFECTS_SQL = f"FROM {sql.summarize_effects(sql.with_fitted_effects(sql.TRAINING, sql.ZERO_PENALTIES, full_residual=True))}"


def joint_ridge_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the five effects jointly by penalized least squares (ridge regression)."""
    train_df, attributes_df = inputs.load_training_rows_and_attributes(spark, folder)
    return training.fit_joint_model(train_df, attributes=attributes_df).describe()


def fit_effects_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the additive model to `lineitem`, modelling quantity by part, supplier and return flag."""
    lineitem_df = read_table(spark, folder, "lineitem").filter(
        is_finite(F.col("l_quantity"))
    )
    return fit_effects(lineitem_df, "l_quantity", ORDER_LINE_FACTORS).describe()


FIT_EFFECTS_ANY_TABLE_SQL = """
    WITH centred AS (SELECT *, l_quantity - avg(l_quantity) OVER () AS r FROM lineitem WHERE isfinite(l_quantity)),
    parts AS (
        SELECT *, sum(r) OVER w / (count(*) OVER w + 3.85) AS a FROM centred WINDOW w AS (PARTITION BY l_partkey)),
    fit AS (SELECT *, sum(r - a) OVER w / (count(*) OVER w + 4.8) AS b FROM parts WINDOW w AS (PARTITION BY l_suppkey))
    SELECT 'mu' AS factor, NULL::VARCHAR AS level, count(*) AS n, avg(l_quantity) AS effect FROM fit HAVING count(*) > 0
    UNION ALL SELECT 'l_partkey', l_partkey::VARCHAR, count(*), any_value(a) FROM fit GROUP BY l_partkey
    UNION ALL SELECT 'l_suppkey', l_suppkey::VARCHAR, count(*), any_value(b) FROM fit GROUP BY l_suppkey
    UNION ALL SELECT 'l_returnflag', l_returnflag, count(*), avg(r - a - b) FROM fit GROUP BY l_returnflag"""


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request with a saved model. The prediction is null if any factor level is unseen in training."""
    requests_df = read_table(spark, folder, "score_requests")
    movies_df = read_table(spark, folder, "movies")
    return training.predict_requests(
        requests_df,
        movies_df,
        inputs.train_and_save_model(spark, folder),
        new_scratch_path(spark, "predictions"),
    )


PREDICT_RATINGS_SQL = f"SELECT request_id, pred FROM {sql.SCORED_REQUESTS}"


def naive_model_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of the unregularized model on the inner split."""
    return training.evaluate_holdout(
        inputs.load_inner_split(spark, folder),
        inputs.read_movies(spark, folder),
        NAIVE_FACTORS,
    )


NAIVE_MODEL_RMSE_SQL = f"""
    SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test, any_value(mu) AS mu,
           sqrt(avg((pred - rating) ** 2) FILTER (NOT is_train)) AS rmse
    FROM {sql.with_fitted_effects(sql.INNER_SPLIT, sql.ZERO_PENALTIES, full_residual=True)}"""


def final_holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the validation RMSE with the default penalties and check it against the target."""
    outer_split = inputs.load_outer_split(spark, folder)
    movies_df = inputs.read_movies(spark, folder)
    return training.validate_model(
        outer_split, movies_df, new_scratch_path(spark, "validation")
    )


FINAL_HOLDOUT_RMSE_SQL = f"""
    SELECT count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_validation, any_value(mu) AS mu,
           sqrt(avg((pred - rating) ** 2) FILTER (NOT is_train)) AS rmse, rmse < 0.8649 AS meets_target
    FROM {sql.with_fitted_effects(sql.OUTER_SPLIT)}"""


def refresh_effects_model(spark: SparkSession, folder: str) -> DataFrame:
    """Update a saved model with the rating feed and return its new and previous effects."""
    ratings_df, movies_df = inputs.read_ratings_and_movies(spark, folder)
    return training.refresh_model(
        ratings_df,
        read_table(spark, folder, "rating_feed"),
        movies_df,
        inputs.train_and_save_model(spark, folder),
    )


_LOG_AND_FEED = f"(FROM {sql.TRAINING} UNION ALL SELECT *, true FROM {sql.enrich_rows(sql.NEW_RATINGS)})"
REFRESH_EFFECTS_MODEL_SQL = f"""
    SELECT fresh.factor, fresh.level, fresh.n, fresh.n - coalesce(stale.n, 0) AS n_added, fresh.effect,
           stale.effect AS old_effect
    FROM {sql.summarize_effects(sql.with_fitted_effects(_LOG_AND_FEED))} fresh LEFT JOIN {sql.summarize_effects(sql.FITTED_TRAINING)} stale
      ON fresh.factor = stale.factor AND fresh.level IS NOT DISTINCT FROM stale.level"""
