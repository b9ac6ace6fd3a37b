"""Read a folder's files as large chunks of raw bytes, from any file system available to the session.

Small files are read as one row each with Spark's binaryFile source. Row size is limited, so larger files are split with
the text reader, which streams a file and preserves the bytes between line feeds. The lines in each Arrow batch are then
concatenated back into chunks within the same task. Files are never decompressed, regardless of their extension.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.sources.filesystem import HadoopPath, list_input_files

MAX_WHOLE_BYTES = 16 << 20
MAX_LINE_BYTES = 256 << 20

# File extensions that Spark decompresses in addition to those of Hadoop's codecs.
_SPARK_CODEC_SUFFIXES = (".gzip", ".zstd")
_CODECS_PACKAGE = "org.apache.hadoop.io.compress"
_CHUNK_SCHEMA = (
    "uri string, length bigint, block_start bigint, line_id bigint, content binary"
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's relative path as `file_name`, with its `length` and `modified_at` (null for empty files)."""
    return _get_file_metadata(
        _scan_binary_files(spark, folder), HadoopPath(spark, folder)
    )


def read_raw_files(
    spark: SparkSession,
    folder: str,
    max_whole_bytes: int = MAX_WHOLE_BYTES,
    max_line_bytes: int = MAX_LINE_BYTES,
) -> DataFrame:
    """Read the `file_name`, `length`, `piece` and `content` of all files in a folder, without shuffling their content.

    A file of up to `max_whole_bytes` yields one row with a null `piece`; for an empty file, only `file_name` is set.
    To reassemble a larger file, concatenate its chunks in `piece` order and take the first `length` bytes. The result
    is shorter only if the file starts with a byte-order mark or contains `max_line_bytes` without a line feed, as in
    a zero-filled download.
    """
    root = HadoopPath(spark, folder)
    files = _scan_binary_files(spark, folder)
    small_files = files.filter(F.col("length") <= max_whole_bytes).select(
        root.path_below(F.col("_metadata.file_path")).alias("file_name"),
        "length",
        F.lit(None).cast("struct<block_start: bigint, line_id: bigint>").alias("piece"),
        "content",
    )
    # Spark lists empty files but never reads them, so add them explicitly to make empty downloads detectable.
    dfs = [
        small_files,
        _get_file_metadata(files, root).filter("length IS NULL").select("file_name"),
    ]

    is_large = F.col("_metadata.file_size") > max_whole_bytes
    codec_suffix = _get_codec_suffix(spark)
    for (suffix,) in files.filter(is_large).select(codec_suffix).distinct().collect():
        lines = _read_raw_lines(spark, folder, suffix, max_line_bytes).filter(
            is_large & (codec_suffix == suffix)
        )
        dfs.append(_group_lines_into_chunks(lines, root))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True)


def _get_file_metadata(files: DataFrame, root: HadoopPath) -> DataFrame:
    file_names = list_input_files(files).select(
        root.path_below(F.col("uri")).alias("file_name")
    )
    file_name = root.path_below(F.col("_metadata.file_path")).alias("file_name")
    metadata = files.select(
        file_name, "length", F.col("modificationTime").alias("modified_at")
    )
    return file_names.join(metadata, "file_name", "left")


def _get_codec_suffix(spark: SparkSession) -> Column:
    """Return the file extension from which the text reader would infer a compression codec, or an empty string."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codecs = getattr(
        spark._jvm, f"{_CODECS_PACKAGE}.CompressionCodecFactory"
    ).getCodecClasses(hadoop_conf)
    suffixes = [
        *(codec.newInstance().getDefaultExtension() for codec in codecs),
        *_SPARK_CODEC_SUFFIXES,
    ]
    return F.regexp_extract(
        F.lower("_metadata.file_name"), f"({'|'.join(map(re.escape, suffixes))})$", 0
    )


def _read_raw_lines(
    spark: SparkSession, folder: str, suffix: str, max_line_bytes: int
) -> DataFrame:
    """Read files as text, mapping `suffix` to Hadoop's PassthroughCodec to disable decompression."""
    reader = spark.read.option(
        "mapreduce.input.linerecordreader.line.maxlength", max_line_bytes
    )
    if suffix:
        # The option has a different name in Hadoop's shaded client, so read the name from the codec class.
        codec = getattr(spark._jvm, f"{_CODECS_PACKAGE}.PassthroughCodec")
        reader = reader.option("io.compression.codecs", codec.CLASSNAME).option(
            codec.OPT_EXTENSION, suffix
        )
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True)


def _group_lines_into_chunks(lines: DataFrame, root: HadoopPath) -> DataFrame:
    lines_with_metadata = lines.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS length",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS line_id",
        "concat(binary(value), X'0A') AS content",
    )
    return lines_with_metadata.mapInArrow(_concat_block_lines, _CHUNK_SCHEMA).select(
        root.path_below(F.col("uri")).alias("file_name"),
        "length",
        F.struct("block_start", "line_id").alias("piece"),
        "content",
    )


def _concat_block_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch, concatenate consecutive lines from the same file block into one row."""
    for batch in batches:
        is_boundary = pc.or_(
            *(
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("uri", "block_start")
            )
        )
        offsets = np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [len(batch)]))
        line_groups = pa.ListArray.from_arrays(offsets, batch["content"])
        content = pc.binary_join(
            line_groups, pa.scalar(b"", line_groups.type.value_type)
        )
        yield batch.drop_columns("content").take(offsets[:-1]).append_column(
            "content", content
        )
