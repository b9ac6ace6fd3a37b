"""Streaming ingestion of ratings from text files or from a queue with at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shrinkfit.plans.ingest import build_rating_line_tables
from shrinkfit.plans.maintenance import INVALID_DELIVERIES_TABLE
from shrinkfit.plans.modelling_table import (
    ENRICHED_TABLE,
    filter_invalid_ratings,
    is_valid,
    filter_valid_ratings,
    with_levels,
)
from shrinkfit.sources.delimited import RATING_COLUMNS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.streaming.runner import RunningTotals, start

_FILE_STATS = RunningTotals(
    "file_accounts",
    "file_name string, status string, n_lines bigint, n_valid bigint, stars double",
    keys=("file_name", "status"),
    combine={"n_lines": "sum", "n_valid": "sum", "stars": "sum"},
)


def start_loading_files(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append parsed lines from `stream_lines` to `ratings` and malformed ones to `bad_lines`, tracking per-file stats."""
    folder = OutputFolder(lines.sparkSession, output)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        ratings, bad_lines = folder.append_all(
            build_rating_line_tables(batch_df), batch_id
        )
        written_df = ratings.withColumn("status", F.lit("ok")).unionByName(
            bad_lines, allowMissingColumns=True
        )
        valid_rating = F.when(is_valid(), F.col("rating"))
        file_stats = written_df.groupBy("file_name", "status").agg(
            F.count("*").alias("n_lines"),
            F.count(valid_rating).alias("n_valid"),
            F.sum(valid_rating).alias("stars"),
        )
        _FILE_STATS.add(folder, file_stats, batch_id)

    return start(lines, folder, load_batch, interval)


def read_file_stats(spark: SparkSession, output: str) -> DataFrame:
    """Return the line count, valid rating count and mean valid rating so far for each file and status."""
    file_stats = _FILE_STATS.read(OutputFolder(spark, output))
    return file_stats.withColumn("mean_rating", F.try_divide("stars", "n_valid")).drop(
        "stars"
    )


def start_deduplicating_ratings(
    feed: DataFrame, movies: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated valid ratings with their factor levels, and quarantine every invalid delivery.

    Uses a stateful aggregation instead of `dropDuplicates`, as partial aggregation merges duplicates before the shuffle.
    A rating is new if its first and last occurrences are in the same batch.
    """
    folder = OutputFolder(feed.sparkSession, output)
    deduplicated = (
        feed.withColumn("batch_time", F.current_timestamp())
        .groupBy(
            F.when(~is_valid(), F.col("feed_id")).alias("feed_id"), *RATING_COLUMNS
        )
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = with_levels(
            filter_valid_ratings(batch_df).select(*RATING_COLUMNS), movies
        )
        folder.append_all(
            {
                ENRICHED_TABLE: enriched,
                INVALID_DELIVERIES_TABLE: filter_invalid_ratings(batch_df),
            },
            batch_id,
        )

    return start(
        deduplicated.filter("is_new").drop("is_new"),
        folder,
        append_batch,
        interval,
        stateful=True,
    )


def read_distinct_ratings(spark: SparkSession, output: str) -> DataFrame:
    return OutputFolder(spark, output).read_batches(ENRICHED_TABLE)
