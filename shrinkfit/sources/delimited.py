"""Read and parse headerless, `::`-delimited text files with no quoting rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.functions.text import parse_decimal, parse_integer, split_fixed
from shrinkfit.sources.filesystem import HadoopPath

SEPARATOR = "::"
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
MOVIE_COLUMNS = ("movie_id", "title", "genres")

# Null markers for the rating and timestamp fields.
_MISSING_VALUES = ("", "NA")


def read_lines(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read a folder of UTF-8 text files into one row per line, with `file_name` and `raw_line` columns.

    Lines end at LF, CRLF or CR unless `line_end` is set. Large files are split across tasks.
    For files in subfolders, `file_name` is the path relative to `folder`.
    """
    return _to_lines_with_file_name(
        spark.read.text(folder, lineSep=line_end, recursiveFileLookup=True), folder
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    line_end: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of `read_lines` that picks up files as they arrive in the folder."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_lines_with_file_name(
        reader.text(folder, lineSep=line_end, recursiveFileLookup=True), folder
    )


def split_rating_fields(raw_line: Column) -> Column:
    """Split a rating line on `::` or tabs. Any extra fields remain unsplit in a fifth element."""
    return F.split(to_tab_separated(raw_line), "\t", len(RATING_COLUMNS) + 1)


def to_tab_separated(raw_line: Column) -> Column:
    """Replace each `::` with a tab, matching from left to right."""
    return F.replace(raw_line, F.lit(SEPARATOR), F.lit("\t"))


def parse_rating_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `user::movie::rating::seconds` lines, adding a `status` and the four typed rating columns.

    The status is 'ok', 'blank', 'field_count' or 'bad_number'. The typed columns are null unless it is 'ok'. An empty
    or 'NA' rating or timestamp is accepted as null. The rating range is not validated here.
    """
    user_field, movie_field, rating_field, time_field = (
        F.get("_fields", index) for index in range(len(RATING_COLUMNS))
    )
    typed_df = lines_df.withColumn(
        "_fields", split_rating_fields(F.col("raw_line"))
    ).withColumns(
        {
            "user_id": parse_integer(user_field),
            "movie_id": parse_integer(movie_field),
            "rating": parse_decimal(rating_field),
            "rated_at": parse_integer(time_field),
        }
    )
    is_parseable = (
        F.isnotnull("user_id")
        & F.isnotnull("movie_id")
        & (F.isnotnull("rating") | F.trim(rating_field).isin(*_MISSING_VALUES))
        & (F.isnotnull("rated_at") | F.trim(time_field).isin(*_MISSING_VALUES))
    )
    status = (
        F.when(F.trim("raw_line") == "", "blank")
        .when(F.size("_fields") != len(RATING_COLUMNS), "field_count")
        .when(is_parseable, "ok")
        .otherwise("bad_number")
    )
    value_columns = [
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in RATING_COLUMNS
    ]
    return typed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *value_columns
    )


def parse_movie_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `movie::title::genres` lines, adding `movie_id`, `title` and `genres` columns.

    An unparseable ID becomes null. Title and genres are preserved verbatim, whereas a CSV reader would alter
    a title that starts with a quote.
    """
    movie_field, title, genres = split_fixed(
        F.col("raw_line"), SEPARATOR, len(MOVIE_COLUMNS)
    )
    return lines_df.withColumns(
        {"movie_id": parse_integer(movie_field), "title": title, "genres": genres}
    )


def _to_lines_with_file_name(text_df: DataFrame, folder: str) -> DataFrame:
    file_name = HadoopPath(text_df.sparkSession, folder).path_below(
        F.col("_metadata.file_path")
    )
    return text_df.select(
        file_name.alias("file_name"), F.col("value").alias("raw_line")
    )
