"""Validate and enrich logged ratings to build the modelling table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.calendar import utc_weekday
from shrinkfit.functions.text import release_year
from shrinkfit.operators.joins import lookup
from shrinkfit.settings import HIGHEST_RATING, LOWEST_RATING, OUTCOME
from shrinkfit.sources.outputs import OutputFolder

ENRICHED_TABLE = "enriched_ratings"
INVALID_TABLE = "invalid_ratings"


def is_valid() -> Column:
    """Return a predicate that checks whether the rating is within the allowed range. Null and NaN are invalid."""
    return F.col(OUTCOME).isNotNull() & F.col(OUTCOME).between(
        LOWEST_RATING, HIGHEST_RATING
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.filter(is_valid())


def filter_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_ratings` rejects, with a `reason` column."""
    reason = F.when(F.col(OUTCOME).isNull(), "null_rating").otherwise(
        "off_scale_rating"
    )
    return ratings.filter(~is_valid()).withColumn("reason", reason)


def with_release_year(movies: DataFrame) -> DataFrame:
    return movies.withColumn("year_of_release", release_year(F.col("title")))


def derive_movie_levels(movies: DataFrame, title: bool = False) -> DataFrame:
    """Return each movie's `genres` and `year_of_release`. The year is parsed once per movie rather than per rating."""
    return with_release_year(movies).select(
        "movie_id", *(["title"] if title else []), "genres", "year_of_release"
    )


def with_weekday(rows: DataFrame, time: str = "rated_at") -> DataFrame:
    return rows.withColumn("rateday", utc_weekday(F.col(time)))


def with_levels(
    rows: DataFrame,
    movies: DataFrame,
    time: str = "rated_at",
    title: bool = False,
    reuse: bool = False,
) -> DataFrame:
    """Add `genres`, `year_of_release`, `rateday` and optionally `title` to ratings or prediction requests.

    Rows with no match in the catalogue are kept, with null movie attributes.
    """
    return with_weekday(
        lookup(rows, derive_movie_levels(movies, title), ["movie_id"], reuse=reuse),
        time,
    )


def build_modelling_rows(
    ratings: DataFrame, movies: DataFrame, title: bool = False
) -> DataFrame:
    """Return the valid ratings, including duplicates, with all five factor columns, prepared for repeated scans."""
    return with_levels(filter_valid_ratings(ratings), movies, title=title, reuse=True)


def build_movie_attributes(movies: DataFrame) -> DataFrame | None:
    """Return the movie `attributes` table for a `Trainer`, or None if `movie_id` has duplicates or nulls."""
    has_unique_key = movies.agg(F.count("*") == F.count_distinct("movie_id")).first()[0]
    return derive_movie_levels(movies) if has_unique_key else None


def build_rows_and_attributes(
    ratings: DataFrame, movies: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Like `build_modelling_rows`, but return year and genres in a separate attributes table when possible."""
    attributes = build_movie_attributes(movies)
    return (
        build_modelling_rows(ratings, movies)
        if attributes is None
        else with_weekday(filter_valid_ratings(ratings))
    ), attributes


def enrich_ratings(ratings: DataFrame, movies: DataFrame, output: str) -> DataFrame:
    """Publish the modelling table, including titles, and a quarantine table of invalid ratings."""
    tables = {
        ENRICHED_TABLE: with_levels(filter_valid_ratings(ratings), movies, title=True),
        INVALID_TABLE: filter_invalid_ratings(ratings),
    }
    return OutputFolder(ratings.sparkSession, output).publish_all(tables)[0]
