"""Queries that append or upsert an incoming batch into a stored copy of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.plans import maintenance
from shrinkfit.queries import shared_sql as sql
from shrinkfit.sources.scratch import new_scratch_path
from shrinkfit.sources.tables import read_table


def append_new_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed ratings that are not already in the ratings table, and return the appended rows."""
    ratings_df = read_table(spark, folder, "ratings")
    feed_df = read_table(spark, folder, "rating_feed")
    return maintenance.append_new_ratings(
        ratings_df, feed_df, new_scratch_path(spark, "rating-log")
    )


APPEND_NEW_RATINGS_SQL = f"FROM {sql.NEW_RATINGS}"


def merge_rating_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rating feed and return the latest rating for each user and movie."""
    ratings_df = read_table(spark, folder, "ratings")
    feed_df = read_table(spark, folder, "rating_feed")
    return maintenance.merge_rating_feed(
        ratings_df, feed_df, new_scratch_path(spark, "current-ratings")
    )


MERGE_RATING_FEED_SQL = f"""
    SELECT {sql.RATING},
           CASE WHEN logged THEN 'kept' WHEN bool_or(logged) OVER pair THEN 'updated' ELSE 'inserted' END AS outcome
    FROM (SELECT {sql.RATING}, true AS logged FROM {sql.filter_valid("ratings")}
          UNION ALL SELECT {sql.RATING}, false FROM {sql.filter_valid("rating_feed")})
    WINDOW pair AS (PARTITION BY user_id, movie_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC, logged DESC) = 1"""


def merge_movie_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a batch of raw movie lines into the catalogue and return the merged table."""
    movies_df = read_table(spark, folder, "movies")
    lines_df = read_table(spark, folder, "movie_lines")
    return maintenance.merge_catalogue(
        movies_df, lines_df, new_scratch_path(spark, "catalogue")
    )


MERGE_MOVIE_CATALOGUE_SQL = f"""
    WITH winners AS (
        FROM {sql.parse_movie_fields("movie_lines")} WHERE movie_id IS NOT NULL AND title != ''
        QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))
    SELECT movie_id, coalesce(w.title, m.title) AS title, coalesce(w.genres, m.genres) AS genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted'
                WHEN w.movie_id IS NULL OR w.title = m.title AND w.genres = m.genres THEN 'kept'
                ELSE 'updated' END AS outcome
    FROM movies m FULL JOIN winners w USING (movie_id)"""
