"""Ingest text files and zip archives into typed tables. Invalid records are quarantined with their lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.operators.merging import greatest_per_key
from shrinkfit.plans.modelling_table import (
    ENRICHED_TABLE,
    INVALID_TABLE,
    filter_invalid_ratings,
    filter_valid_ratings,
    with_levels,
    with_release_year,
)
from shrinkfit.sources.archives import (
    UnpackedArchives,
    base_name,
    read_archives,
    unpack_archives,
)
from shrinkfit.sources.delimited import (
    MOVIE_COLUMNS,
    RATING_COLUMNS,
    parse_movie_lines,
    parse_rating_lines,
    read_lines,
)
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import materialize, scratch_scope

# Names of the data files inside a downloaded archive.
RATINGS_MEMBER = "ratings.dat"
MOVIES_MEMBER = "movies.dat"

_LINEAGE_COLUMNS = ("archive_id", "member", "line_no")


def load_rating_files(
    spark: SparkSession, folder: str, output: str, line_end: str | None = None
) -> DataFrame:
    """Publish a folder's well-formed lines as `ratings` and its malformed lines as `bad_lines`; return their union."""
    with scratch_scope(spark):
        ratings, bad_lines = OutputFolder(spark, output).publish_all(
            build_rating_line_tables(read_lines(spark, folder, line_end))
        )
    all_lines = ratings.withColumn("status", F.lit("ok")).unionByName(
        bad_lines, allowMissingColumns=True
    )
    return all_lines.select("file_name", "status", *RATING_COLUMNS, "raw_line")


def build_rating_line_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Split raw lines into a typed table and a quarantine table with rejection reasons, scanning the input once."""
    parsed = _parse_and_materialize(lines)
    return {
        "ratings": parsed.filter("status = 'ok'").select("file_name", *RATING_COLUMNS),
        "bad_lines": parsed.filter("status != 'ok'").select(
            "file_name", "status", "raw_line"
        ),
    }


def load_movie_files(
    spark: SparkSession, folder: str, output: str, line_end: str | None = None
) -> DataFrame:
    """Parse a folder of catalogue files and publish every line as a row of `movies`, with its release year."""
    movies = parse_movie_lines(read_lines(spark, folder, line_end)).select(
        "file_name", *MOVIE_COLUMNS
    )
    return OutputFolder(spark, output).publish("movies", with_release_year(movies))


def scan_archives(archives: DataFrame, output: str) -> DataFrame:
    """Return the numbered lines of all rating and movie members, and publish the list of corrupt archives."""
    unpacked = unpack_archives(archives, [RATINGS_MEMBER, MOVIES_MEMBER])
    OutputFolder(archives.sparkSession, output).publish(
        "damaged_archives", unpacked.damaged
    )
    return unpacked.lines


def ingest_archive_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Publish the modelling table for a folder of zip files, treating them as a single dataset."""
    return ingest_archives(read_archives(spark, folder), OutputFolder(spark, output))


def ingest_archives(archives: DataFrame, output: OutputFolder) -> DataFrame:
    """Publish the catalogue and quarantine tables, then the valid ratings enriched with their factor levels.

    A movie may be listed in any archive. Movies are deduplicated by ID, keeping the last line.
    """
    with scratch_scope(output.spark):
        return _publish_members(
            unpack_archives(archives, [RATINGS_MEMBER, MOVIES_MEMBER]), output
        )


def _parse_and_materialize(lines: DataFrame) -> DataFrame:
    """Parse and materialize rating lines for reuse by several tables, keeping `raw_line` only for malformed ones."""
    return materialize(
        parse_rating_lines(lines).withColumn(
            "raw_line", F.expr("if(status = 'ok', NULL, raw_line)")
        )
    )


def _publish_members(unpacked: UnpackedArchives, output: OutputFolder) -> DataFrame:
    member_name = base_name(F.col("member"))
    rating_lines = _parse_and_materialize(
        unpacked.lines.filter(member_name == RATINGS_MEMBER)
    )
    movie_lines = parse_movie_lines(unpacked.lines.filter(member_name == MOVIES_MEMBER))

    ratings = rating_lines.filter("status = 'ok'").select(
        *_LINEAGE_COLUMNS, *RATING_COLUMNS
    )
    latest_movies = greatest_per_key(
        movie_lines.dropna(subset="movie_id"),
        ["movie_id"],
        [*_LINEAGE_COLUMNS, "title", "genres"],
    )
    movies, *_ = output.publish_all(
        {
            "movies": latest_movies.select(*MOVIE_COLUMNS),
            "damaged_archives": unpacked.damaged,
            "bad_rating_lines": rating_lines.filter("status != 'ok'").select(
                *_LINEAGE_COLUMNS, "status", "raw_line"
            ),
            "bad_movie_lines": movie_lines.filter("movie_id IS NULL").select(
                *_LINEAGE_COLUMNS, "raw_line"
            ),
            INVALID_TABLE: filter_invalid_ratings(ratings),
        }
    )
    return output.publish(
        ENRICHED_TABLE,
        with_levels(
            filter_valid_ratings(ratings).select(*RATING_COLUMNS), movies, title=True
        ),
    )
