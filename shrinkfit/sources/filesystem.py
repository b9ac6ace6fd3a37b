"""Minimal file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class HadoopPath:
    """A path to a file or folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self._text

    @cached_property
    def _path(self) -> Any:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, as Spark reports it in a file's `_metadata`."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def path_below(self, uri: Column) -> Column:
        """Return the decoded path of `uri` relative to this folder, or the file name if this path is the file itself."""
        depth = len([part for part in self.uri().split("/") if part])
        # A plus sign is literal in a path, so escape it to stop `url_decode` from turning it into a space.
        parts = F.split(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "/+")
        return F.array_join(
            F.slice(parts, F.least(F.lit(depth + 1), F.size(parts)), F.size(parts)), "/"
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def rename(self, target: HadoopPath) -> None:
        """Rename this folder to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot create {target}; is another job writing to the same table?"
            )

    def write_json(self, value: Any) -> None:
        stream = self._fs.create(self._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class TemporaryFolder(HadoopPath):
    """A uniquely named temporary folder, deleted when `remove` is called or the application exits.

    This is the only kind of path that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def get_jvm_file_list(table: DataFrame) -> Any:
    """Return a table's input files, including empty ones, as a JVM sequence without copying them to Python."""
    return getattr(
        table.sparkSession._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(table._jdf.inputFiles())


def list_input_files(table: DataFrame) -> DataFrame:
    """Return a table's input files, including empty ones, as a DataFrame with a single `uri` column."""
    spark = table.sparkSession
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(get_jvm_file_list(table), encoder).toDF(),
        spark,
    ).toDF("uri")
