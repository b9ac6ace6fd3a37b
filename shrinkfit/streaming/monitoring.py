"""Drift monitoring for the deployed model, based on the rating feed. Valid deliveries are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shrinkfit.functions.calendar import utc_date
from shrinkfit.functions.sql_text import double
from shrinkfit.plans.modelling_table import filter_valid_ratings, with_levels
from shrinkfit.plans.training import load_model
from shrinkfit.settings import OUTCOME, TARGET_RMSE
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.streaming.runner import RunningTotals, start

_DAILY_ERRORS = RunningTotals(
    "daily_errors",
    "rated_on date, n_scored bigint, n_unscored bigint, squares double",
    keys=("rated_on",),
    combine={"n_scored": "sum", "n_unscored": "sum", "squares": "sum"},
)
_COLD_LEVELS = RunningTotals(
    "cold_levels",
    "factor string, level string, n bigint, earliest struct<arrived_at timestamp, feed_id bigint>",
    keys=("factor", "level"),
    combine={"n": "sum", "earliest": "min"},
)


def start_daily_errors(
    feed: DataFrame,
    movies: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each delivery with the saved model and aggregate the squared errors by rating date."""
    model = load_model(feed.sparkSession, model_folder)
    folder = OutputFolder(feed.sparkSession, output)

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.predict(with_levels(batch_df, movies, reuse=True))
        daily_errors = scored.groupBy(
            utc_date(F.col("rated_at")).alias("rated_on")
        ).agg(
            F.count("pred").alias("n_scored"),
            F.count_if(F.isnull("pred")).alias("n_unscored"),
            F.sum(F.pow(F.col("pred") - F.col(OUTCOME), 2)).alias("squares"),
        )
        _DAILY_ERRORS.add(folder, daily_errors, batch_id)

    return start(filter_valid_ratings(feed), folder, aggregate_batch, interval)


def read_daily_errors(
    spark: SparkSession, output: str, target: float = TARGET_RMSE
) -> DataFrame:
    """Return each day's scored and unscored delivery counts, its RMSE, and whether the RMSE meets the target."""
    daily_errors = _DAILY_ERRORS.read(OutputFolder(spark, output)).withColumn(
        "rmse", F.sqrt(F.try_divide("squares", "n_scored"))
    )
    return daily_errors.selectExpr(
        "rated_on",
        "n_scored",
        "n_unscored",
        "rmse",
        f"rmse < {double(target)} AS meets_target",
    )


def start_tracking_cold_levels(
    feed: DataFrame,
    movies: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count deliveries for each cold-start factor level, meaning one that the saved model did not see in training."""
    model = load_model(feed.sparkSession, model_folder)
    folder = OutputFolder(feed.sparkSession, output)
    stack_args = ", ".join(
        f"'{f.name}', string({f.column}), {f.effect_column}" for f in model.factors
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        cold_levels = (
            model.attach(with_levels(batch_df, movies, reuse=True))
            .selectExpr(
                "arrived_at",
                "feed_id",
                f"stack({len(model.factors)}, {stack_args}) AS (factor, level, effect)",
            )
            .filter("effect IS NULL")
            .groupBy("factor", "level")
            .agg(
                F.count("*").alias("n"),
                F.min(F.struct("arrived_at", "feed_id")).alias("earliest"),
            )
        )
        _COLD_LEVELS.add(folder, cold_levels, batch_id)

    return start(filter_valid_ratings(feed), folder, aggregate_batch, interval)


def read_cold_levels(spark: SparkSession, output: str) -> DataFrame:
    """Return each cold-start level with its delivery count and the `feed_id` of its earliest delivery."""
    cold_levels = _COLD_LEVELS.read(OutputFolder(spark, output))
    return cold_levels.selectExpr(
        "factor", "level", "n", "earliest.feed_id AS first_feed_id"
    )
