"""Incremental updates to stored tables from incoming batches.

Each job initializes its table from the given snapshot if it does not exist yet. Jobs are idempotent and can be
interrupted and rerun at any point: the table stays readable, and the same batch is never applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.operators.merging import KeyedTable, greatest_per_key, find_new_rows
from shrinkfit.plans.modelling_table import filter_invalid_ratings, filter_valid_ratings
from shrinkfit.sources.delimited import MOVIE_COLUMNS, RATING_COLUMNS, parse_movie_lines
from shrinkfit.sources.outputs import OutputFolder

LOG_TABLE = "rating_log"
CURRENT_RATINGS_TABLE = "current_ratings"
CATALOGUE_TABLE = "movies"
INVALID_DELIVERIES_TABLE = "invalid_deliveries"
REJECTED_LINES_TABLE = "rejected_lines"

_RATING_KEY_COLUMNS = ("user_id", "movie_id")


def append_new_ratings(
    initial_snapshot: DataFrame, feed: DataFrame, output: str
) -> DataFrame:
    """Deduplicate the feed's valid ratings, append those not already in the log, and return the appended rows."""
    folder = OutputFolder(feed.sparkSession, output)
    folder.append(LOG_TABLE, initial_snapshot.select(*RATING_COLUMNS), batch=0)
    _quarantine_rows(folder, INVALID_DELIVERIES_TABLE, filter_invalid_ratings(feed))
    return folder.append(
        LOG_TABLE,
        find_new_rows(
            filter_valid_ratings(feed).select(*RATING_COLUMNS),
            folder.read_batches(LOG_TABLE),
        ),
    )


def merge_rating_feed(
    initial_snapshot: DataFrame, feed: DataFrame, output: str
) -> DataFrame:
    """Upsert the latest rating per user and movie, and report each row's merge result in `outcome`.

    The latest `rated_at` is kept, with ties broken by the higher rating, so the table is independent of arrival order.
    """
    table = open_current_ratings(feed.sparkSession, output)
    if not table.exists():
        table.start(
            _get_latest_ratings(filter_valid_ratings(initial_snapshot)).select(
                *RATING_COLUMNS
            )
        )
    _quarantine_rows(
        table.folder, INVALID_DELIVERIES_TABLE, filter_invalid_ratings(feed)
    )
    return table.upsert(
        _get_latest_ratings(filter_valid_ratings(feed)), only_if_greater=True
    )


def open_current_ratings(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table that `merge_rating_feed` maintains in the output folder."""
    return KeyedTable(
        OutputFolder(spark, output), CURRENT_RATINGS_TABLE, _RATING_KEY_COLUMNS
    )


def merge_catalogue(
    initial_snapshot: DataFrame, lines: DataFrame, output: str
) -> DataFrame:
    """Upsert catalogue lines into the movie table, keeping the highest `line_id` per movie. Movies are never deleted."""
    folder = OutputFolder(lines.sparkSession, output)
    table = KeyedTable(folder, CATALOGUE_TABLE, ["movie_id"])
    if not table.exists():
        table.start(initial_snapshot.select(*MOVIE_COLUMNS))
    reason = F.when(F.isnull("movie_id"), "bad_movie_id").when(
        F.col("title") == "", "empty_title"
    )
    parsed = parse_movie_lines(lines).withColumn("reason", reason)
    _quarantine_rows(
        folder,
        REJECTED_LINES_TABLE,
        parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason"),
    )
    latest_movies = greatest_per_key(
        parsed.filter("reason IS NULL"), ["movie_id"], ["line_id", "title", "genres"]
    )
    return table.upsert(latest_movies.select(*MOVIE_COLUMNS))


def _get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, breaking ties by the higher rating.

    The ratings must be valid. Null timestamps sort lowest.
    """
    # An exact decimal sort key allows hash aggregation; a struct key would make Spark sort the whole log.
    # Every double >= 0.5 is an integer multiple of 2 ** -53, so scaling the rating is lossless.
    timestamp_sql = f"coalesce(CAST(rated_at AS decimal(19)), {-(2**63) - 1})"
    sort_key = F.expr(f"{timestamp_sql} * {10**17}BD + bigint(rating * {2**53})")
    return ratings.groupBy(*_RATING_KEY_COLUMNS).agg(
        F.max("rated_at").alias("rated_at"),
        F.max_by("rating", sort_key).alias("rating"),
    )


def _quarantine_rows(
    folder: OutputFolder, table_name: str, rejected: DataFrame
) -> None:
    """Append rejected rows to a quarantine table, skipping those already stored by an earlier batch."""
    folder.append(
        table_name,
        (
            find_new_rows(rejected, folder.read_batches(table_name))
            if folder.batches(table_name)
            else rejected
        ),
    )
