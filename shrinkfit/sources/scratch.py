"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.sources.filesystem import TemporaryFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_application_folders: dict[tuple[str, str], str] = {}
_application_lock = threading.Lock()
_scoped_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session that runs in one process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shrinkfit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for jobs that are not given an output path.

    The path is cleaned up when the application ends.
    """
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and return a DataFrame that reads it.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, the table is columnar, so
    downstream steps benefit from column pruning, and its actual size determines whether it can be broadcast.
    Scratch tables are removed when the application, or the enclosing `scratch_scope`, ends.
    """
    return _store(rows, _get_current_folder(rows.sparkSession))


def materialize_in_buckets(rows: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Materialize the rows as a bucketed table, so Spark can group and join on the column without a shuffle.

    The input should already be partitioned by the column; otherwise every task writes a file for every bucket.
    """
    spark = rows.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    writer = rows.write.options(
        **_WRITE_OPTIONS, path=f"{_get_current_folder(spark)}/{table_name}"
    )
    writer.bucketBy(n_buckets, column).saveAsTable(table_name, "parquet")
    try:
        return spark.table(table_name)
    finally:
        # Bucketing can only be declared through the catalog. The table is external, so dropping it keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then remove the intermediate scratch tables it created."""
    return _materialize_in_scope(spark, build, _get_current_folder(spark))


class ScratchSlot:
    """A scratch table that is replaced on each iteration, so at most two iterations are stored at a time."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows, then delete the previous table. The rows may be derived from that table."""
        return self._refill(rows.sparkSession, partial(_store, rows))

    def rebuild(self, spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
        """Replace the table with the result of `build`, and remove the intermediate scratch tables it created."""
        return self._refill(spark, partial(_materialize_in_scope, spark, build))

    def _refill(
        self, spark: SparkSession, write: Callable[[str], DataFrame]
    ) -> DataFrame:
        folder = TemporaryFolder(spark, _get_current_folder(spark))
        materialized_df = write(str(folder))
        if self._folder is not None:
            self._folder.remove()
        self._folder = folder
        return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's scratch tables on exit, so they don't accumulate in a long-running application.

    Results must be published or collected inside the block.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(str(folder))
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _materialize_in_scope(
    spark: SparkSession, build: Callable[[], DataFrame], folder: str
) -> DataFrame:
    with scratch_scope(spark):
        return _store(build(), folder)


def _store(rows: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    with _application_lock:
        cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
        if cache_key not in _application_folders:
            _application_folders[cache_key] = str(
                TemporaryFolder(spark, get_shared_folder(spark))
            )
        return _application_folders[cache_key]
