"""Output table storage for jobs, designed so that a rerun or restart never duplicates or loses rows.

All data is written to a hidden staging folder and then renamed, so readers never see partial results.
Like Structured Streaming checkpoints, this requires a file system with atomic directory renames.
Nothing is overwritten or deleted; old versions remain until their owner removes them.

    <folder>/<table>/v000001/   a versioned table, replaced by each run; the highest version is current
    <folder>/<table>/batch=0/   an append-only table; any Parquet reader sees all of its batches
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shrinkfit.session import map_concurrently
from shrinkfit.sources.filesystem import HadoopPath

_VERSION = re.compile(r"v(\d+)")
_BATCH = re.compile(r"batch=(\d+)")
_SCHEMA_FILE = "_schema.json"
_BUNDLE_FILE = "_bundle.json"
_RUN_FILE = "_run.json"


class OutputFolder:
    """The output tables of one job. With a `run_key`, a restarted run can reuse the versions it already committed."""

    def __init__(self, spark: SparkSession, path: str, run_key: str | None = None):
        self.spark = spark
        self._root = HadoopPath(spark, path)
        self._run_key = run_key

    def path(self, name: str) -> str:
        return str(self._root / name)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows as the next version of a table and return a DataFrame that reads that version."""
        with self.new_version(name) as staging_dir:
            _write_with_schema(rows, staging_dir)
        return self.read(name)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda table: self.publish(*table), tables.items()
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self._read([self.current_version(name)])

    def publish_bundle(
        self, name: str, tables: Mapping[str, DataFrame], metadata: object
    ) -> None:
        """Atomically publish related tables and JSON-serializable metadata as a single new version."""
        with self.new_version(name) as staging_dir:
            parts = [
                (df, staging_dir / f"part{index}")
                for index, df in enumerate(tables.values())
            ]
            map_concurrently(self.spark, lambda part: _write_with_schema(*part), parts)
            (staging_dir / _BUNDLE_FILE).write_json(
                {"tables": list(tables), "details": metadata}
            )

    def read_bundle(self, name: str) -> tuple[dict[str, DataFrame], Any]:
        """Return the tables and metadata of a bundle's current version."""
        version_dir = self.current_version(name)
        manifest = (version_dir / _BUNDLE_FILE).read_json()
        tables = {
            table: self._read([version_dir / f"part{index}"])
            for index, table in enumerate(manifest["tables"])
        }
        return tables, manifest["details"]

    def stage(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Publish the result of `compute`, or read it back if this run has already published it."""
        return (
            self.read(name) if self.is_finished(name) else self.publish(name, compute())
        )

    def is_finished(self, name: str) -> bool:
        """Return whether the current version of a table was written by this run."""
        if self._run_key is None or not self.versions(name):
            return False
        marker = self.current_version(name) / _RUN_FILE
        return marker.exists() and marker.read_json() == self._run_key

    def versions(self, name: str) -> list[int]:
        return self._numbered(name, _VERSION)

    def current_version(self, name: str) -> HadoopPath:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"nothing has been published at {self.path(name)}")
        return self._version(name, versions[-1])

    @contextmanager
    def new_version(self, name: str) -> Iterator[HadoopPath]:
        """Yield a staging folder that is committed as the current version if the block succeeds."""
        target_dir = self._version(name, max(self.versions(name), default=0) + 1)
        staging_dir = self._hidden(name)
        yield staging_dir
        if self._run_key is not None:
            (staging_dir / _RUN_FILE).write_json(self._run_key)
        staging_dir.rename(target_dir)

    def append(self, name: str, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append a batch to a table and read it back. The write is skipped if the batch already exists."""
        if batch is None:
            batch = max(self.batches(name), default=-1) + 1
        target_dir = self._batch(name, batch)
        if not target_dir.exists():
            staging_dir = self._hidden(name)
            _write_with_schema(rows, staging_dir)
            staging_dir.rename(target_dir)
        return self._read([target_dir])

    def append_all(
        self, tables: Mapping[str, DataFrame], batch: int | None = None
    ) -> list[DataFrame]:
        """Append to independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda table: self.append(*table, batch), tables.items()
        )

    def batches(self, name: str) -> list[int]:
        return self._numbered(name, _BATCH)

    def read_batches(
        self, name: str, batches: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches of an append-only table, or all batches committed so far."""
        batch_ids = self.batches(name) if batches is None else batches
        if not batch_ids:
            raise FileNotFoundError(f"nothing has been appended at {self.path(name)}")
        if batches is not None:
            return self._read([self._batch(name, batch) for batch in batches])
        return (
            self.spark.read.schema(_read_schema(self._batch(name, batch_ids[-1])))
            .parquet(self.path(name))
            .drop("batch")
        )

    def _read(self, folders: Sequence[HadoopPath]) -> DataFrame:
        return self.spark.read.schema(_read_schema(folders[-1])).parquet(
            *map(str, folders)
        )

    def _numbered(self, name: str, pattern: re.Pattern) -> list[int]:
        matches = map(pattern.fullmatch, (self._root / name).children())
        return sorted(int(match[1]) for match in matches if match)

    def _version(self, name: str, version: int) -> HadoopPath:
        return self._root / f"{name}/v{version:06d}"

    def _batch(self, name: str, batch: int) -> HadoopPath:
        return self._root / f"{name}/batch={batch}"

    def _hidden(self, name: str) -> HadoopPath:
        return self._root / f"{name}/_writing-{uuid.uuid4().hex}"


def open_resumable_folder(
    path: str, inputs: Sequence[DataFrame], settings: object
) -> OutputFolder:
    """Open an output folder whose completed stages are reused only if the input rows and settings are unchanged."""
    spark = inputs[0].sparkSession
    checksums = map_concurrently(spark, _compute_checksum, inputs)
    return OutputFolder(
        spark, path, hashlib.sha256(repr((checksums, settings)).encode()).hexdigest()
    )


def _compute_checksum(rows: DataFrame) -> tuple:
    """Compute an order-independent checksum. The sum detects pairs of duplicate rows, which cancel out in the XOR."""
    digests = rows.select(F.xxhash64("*").alias("digest"))
    return tuple(
        digests.selectExpr(
            "count(*)", "bit_xor(digest)", "sum(shiftright(digest, 46))"
        ).first()
    )


def _read_schema(folder: HadoopPath) -> StructType:
    return StructType.fromJson((folder / _SCHEMA_FILE).read_json())


def _write_with_schema(rows: DataFrame, folder: HadoopPath) -> None:
    # Write small, driver-local DataFrames to a single file, preserving their row order.
    (rows.coalesce(1) if rows.isLocal() else rows).write.parquet(str(folder))
    (folder / _SCHEMA_FILE).write_json(rows.schema.jsonValue())
