"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql
from shrinkfit.sources.scratch import new_scratch_path
from shrinkfit.sources.tables import read_table, stream_table
from shrinkfit.streaming import intake, learning, monitoring, serving


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the valid ratings in the feed and add their factor levels."""
    feed_df = stream_table(spark, folder, "rating_feed")
    output_path = new_scratch_path(spark, "distinct-ratings")
    intake.start_deduplicating_ratings(
        feed_df, read_table(spark, folder, "movies"), output_path
    ).awaitTermination()
    return intake.read_distinct_ratings(spark, output_path)


STREAM_DROP_REDELIVERIES_SQL = f"""
    SELECT DISTINCT {sql.RATING}, genres, year_of_release, rateday FROM {sql.enrich_rows(sql.filter_valid("rating_feed"))}"""


def stream_movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the global mean and movie effects using only the rating feed."""
    output_path = new_scratch_path(spark, "movie-effects")
    learning.start_movie_effects(
        stream_table(spark, folder, "rating_feed"), output_path
    ).awaitTermination()
    return learning.read_movie_effects(spark, output_path)


STREAM_MOVIE_EFFECTS_SQL = f"""
    SELECT movie_id, count(*) AS n, mu, sum(rating - mu) / (count(*) + 3.85) AS effect
    FROM (SELECT *, avg(rating) OVER () AS mu FROM {sql.filter_valid("rating_feed")}) GROUP BY movie_id, mu"""


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score every request, falling back to the known effects for cold-start users and movies."""
    return serving.read_answers(
        spark, _run_with_model(spark, folder, serving.start_answering, "score_requests")
    )


STREAM_SCORE_REQUESTS_SQL = f"""
    SELECT request_id, filled AS pred, (5 - list_count([b_movie, b_user, b_year, b_weekday, b_genres]))::INT AS n_unseen
    FROM {sql.SCORED_REQUESTS}"""


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Join served predictions to the actual ratings given within seven days after the request."""
    output_path = _run_with_model(
        spark, folder, serving.start_matching_outcomes, "score_requests", "rating_feed"
    )
    return serving.read_outcomes(spark, output_path)


STREAM_REQUEST_OUTCOMES_SQL = f"""
    SELECT request_id, feed_id, filled AS pred, feed.rating, feed.rated_at - requested_at AS wait_seconds
    FROM {sql.SCORED_REQUESTS} JOIN {sql.filter_valid("rating_feed")} feed USING (user_id, movie_id)
    WHERE feed.rated_at::HUGEINT - requested_at BETWEEN 0 AND 604800"""


def stream_daily_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the deployed model's RMSE on the feed, grouped by rating date."""
    output_path = _run_with_model(
        spark, folder, monitoring.start_daily_errors, "rating_feed"
    )
    return monitoring.read_daily_errors(spark, output_path)


STREAM_DAILY_RMSE_SQL = f"""
    SELECT {sql.epoch_to_date("rated_at")} AS rated_on, count(pred) AS n_scored, count(*) - count(pred) AS n_unscored,
           {sql.RMSE} AS rmse, rmse < 0.8649 AS meets_target
    FROM {sql.SCORED_FEED} GROUP BY rated_on"""


def stream_cold_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cold-start factor levels: those in the feed but not in the deployed model's training data."""
    output_path = _run_with_model(
        spark, folder, monitoring.start_tracking_cold_levels, "rating_feed"
    )
    return monitoring.read_cold_levels(spark, output_path)


STREAM_COLD_LEVELS_SQL = f"""
    SELECT factor, level, count(*) AS n, first(feed_id ORDER BY arrived_at, feed_id) AS first_feed_id
    FROM {sql.unpivot_levels(sql.enrich_rows(sql.filter_valid("rating_feed")))} delivered
    ANTI JOIN (SELECT DISTINCT factor, level FROM {sql.unpivot_levels(sql.TRAINING)}) trained
      ON delivered.factor = trained.factor AND delivered.level IS NOT DISTINCT FROM trained.level
    GROUP BY factor, level"""


def stream_online_user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Score each feed event with a user effect updated online from that user's earlier events."""
    output_path = _run_with_model(
        spark, folder, learning.start_online_user_effects, "rating_feed"
    )
    return learning.read_online_predictions(spark, output_path)


STREAM_ONLINE_USER_EFFECTS_SQL = f"""
    WITH learned AS (
        SELECT *, count(*) OVER history AS n_history,
               coalesce(sum(rating - mu - coalesce(b_movie, 0)) OVER history, 0)
                   / (count(*) OVER history + 4.8) AS user_effect
        FROM {sql.with_fitted_effects(sql.union_with_training(sql.enrich_rows(sql.filter_valid("rating_feed"))))}
        WINDOW history AS (
            PARTITION BY user_id ORDER BY is_train DESC, arrived_at, feed_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT feed_id, user_id, n_history, user_effect, filled - coalesce(b_user, 0) + user_effect AS pred
    FROM learned WHERE NOT is_train AND mu IS NOT NULL"""


def _run_with_model(
    spark: SparkSession, folder: str, start: Callable[..., StreamingQuery], *tables: str
) -> str:
    """Train and save the model, run a streaming job with it over `tables`, and return the job's output path."""
    streams = [stream_table(spark, folder, table) for table in tables]
    output_path = new_scratch_path(spark, "stream")
    start(
        *streams,
        read_table(spark, folder, "movies"),
        inputs.train_and_save_model(spark, folder),
        output_path,
    ).awaitTermination()
    return output_path
