"""Schemas and readers for the rating service's Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shrinkfit.sources.filesystem import HadoopPath

_RATING_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
_LINE_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "probe_ratings": f"probe_id bigint, {_RATING_SCHEMA}",
    "score_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at bigint",
    "rating_feed": f"feed_id bigint, {_RATING_SCHEMA}, arrived_at timestamp",
    "rating_lines": _LINE_SCHEMA,
    "movie_lines": _LINE_SCHEMA,
    "rating_archives": "archive_id bigint, file_name string, zip_bytes binary",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, a file or a folder. The schema is inferred for tables not in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{folder}/{name}.parquet"
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{folder}/{{{name}.parquet}}" if HadoopPath(spark, path).is_file() else path
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
