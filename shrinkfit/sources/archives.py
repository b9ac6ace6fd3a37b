"""Extract text files from zip archives on the executors.

A compressed member is not splittable, so decompression runs in a single task per archive.
That task streams each member as blocks of complete lines. The blocks are then shuffled, so line splitting and
parsing run in the JVM across the whole cluster, regardless of the size of any one archive.
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shrinkfit.sources.raw_files import MAX_WHOLE_BYTES, list_files, read_raw_files
from shrinkfit.sources.scratch import materialize

BLOCK_CHARACTERS = 1 << 20
MAX_BUFFERED_BYTES = 64 << 20

_BLOCK_COLUMNS = "member string, first_line_no bigint, text string, damage string"

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_UNPACK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class UnpackedArchives:
    lines: DataFrame
    """One row per line of each valid archive: `archive_id`, `member`, `line_no` and `raw_line`."""
    damaged: DataFrame
    """One row per unreadable archive: `archive_id` and the error message in `damage`."""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `archive_id` of each file in a folder, with `length` and `modified_at` for non-empty files."""
    return list_files(spark, folder).withColumnRenamed("file_name", "archive_id")


def read_archives(
    spark: SparkSession, folder: str, max_whole_bytes: int = MAX_WHOLE_BYTES
) -> DataFrame:
    """Read a folder's files for `unpack_archives`, chunking large ones. `archive_id` is the file's relative path."""
    files_df = read_raw_files(spark, folder, max_whole_bytes)
    return files_df.withColumnsRenamed(
        {"file_name": "archive_id", "content": "zip_bytes"}
    )


def unpack_archives(
    archives_df: DataFrame,
    member_names: Collection[str],
    block_characters: int = BLOCK_CHARACTERS,
    max_buffered_bytes: int = MAX_BUFFERED_BYTES,
) -> UnpackedArchives:
    """Extract numbered lines from the members with the given base names, in any folder of the archive.

    `archives_df` comes from `read_archives`, or has one row per archive with a unique `archive_id` and its `zip_bytes`.
    Only chunked archives are shuffled, and a task spills any archive larger than `max_buffered_bytes` to disk.
    Extraction is atomic per archive: if the zip file is incomplete or a requested member fails its checksum, it is
    reported in `damaged` and yields no lines. Lines end at LF, CRLF or CR, and invalid UTF-8 bytes become U+FFFD.
    """
    schema = StructType(
        [archives_df.schema["archive_id"], *StructType.fromDDL(_BLOCK_COLUMNS)]
    )
    arrow_schema = to_arrow_schema(schema)
    target_names = frozenset(member_names)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_chars = [], 0
        for archive_id, archive_file in _reassemble_archives(
            batches, max_buffered_bytes
        ):
            for block in _iter_line_blocks(
                archive_file, target_names, block_characters
            ):
                blocks.append({"archive_id": archive_id, **block})
                buffered_chars += len(block.get("text", ""))
                if buffered_chars >= BLOCK_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(blocks, arrow_schema)
                    blocks, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(blocks, arrow_schema)

    if "piece" in archives_df.columns:
        chunks_df = archives_df.where("piece IS NOT NULL").repartition("archive_id")
        archives_df = archives_df.where("piece IS NULL").union(
            chunks_df.sortWithinPartitions("archive_id", "piece")
        )
    else:
        archives_df = archives_df.withColumn("length", F.length("zip_bytes"))
    blocks_df = archives_df.select("archive_id", "zip_bytes", "length").mapInArrow(
        unpack_partition, schema
    )
    blocks_df = materialize(
        blocks_df.repartition("archive_id", "member", "first_line_no")
    )
    # A checksum failure is only detected at the end of a member, after its lines have been emitted.
    damaged_df = materialize(
        blocks_df.where("damage IS NOT NULL").select("archive_id", "damage")
    )
    valid_blocks_df = blocks_df.join(damaged_df, "archive_id", "anti")
    lines_df = valid_blocks_df.select(
        "*", F.posexplode(F.split("text", "\n")).alias("offset", "raw_line")
    ).selectExpr(
        "archive_id", "member", "first_line_no + offset AS line_no", "raw_line"
    )
    return UnpackedArchives(lines_df, damaged_df)


def base_name(member: Column) -> Column:
    """Return the part of a member's path after the last slash."""
    return F.substring_index(member, "/", -1)


def _reassemble_archives(
    batches: Iterator[pa.RecordBatch], max_buffered_bytes: int
) -> Iterator[tuple[object, IO[bytes]]]:
    """Concatenate each archive's consecutive chunks into a seekable file, since a zip file is read from its end."""
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for archive_id, archive_chunks in groupby(chunks, itemgetter(0)):
        with SpooledTemporaryFile(max_buffered_bytes) as archive_file:
            for _, data, length in archive_chunks:
                if data:
                    archive_file.write(data[: length - archive_file.tell()])
            yield archive_id, archive_file


def _iter_line_blocks(
    archive_file: IO[bytes], target_names: frozenset[str], block_characters: int
) -> Iterator[dict]:
    """Yield blocks of complete LF-separated lines, followed by an error record if extraction fails."""
    try:
        archive = zipfile.ZipFile(archive_file)
        members = {
            entry.filename: entry
            for entry in archive.infolist()
            if entry.filename.split("/")[-1] in target_names
        }
        for member, entry in members.items():
            line_no = 1
            with io.TextIOWrapper(
                archive.open(entry), encoding="utf-8", errors="replace"
            ) as reader:
                while block := reader.read(block_characters) + reader.readline():
                    block = block.removesuffix("\n")
                    yield {"member": member, "first_line_no": line_no, "text": block}
                    line_no += block.count("\n") + 1
    except _UNPACK_ERRORS as error:
        yield {"damage": f"{type(error).__name__}: {error}"}
