"""Shared Spark helpers for preserving input columns, bounding Arrow batch sizes and materializing stages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.llm.arrays import run_offsets
from shrinkfit.session import shuffle_cleanup, with_setting
from shrinkfit.sources.scratch import materialize

BatchTransform = Callable[[pa.RecordBatch], pa.RecordBatch]

BATCH_BYTES = 2 << 20
_BATCH_ROWS = 4096

_INPUT_PREFIX = "input:"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stash_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add temporary columns and prefix the input columns to avoid name collisions until `restore_columns`."""
    return rows.select("*", *temp_columns.values()).toDF(
        *[_INPUT_PREFIX + name for name in rows.columns], *temp_columns
    )


def restore_columns(rows: DataFrame, *kept: str, **derived: Column) -> DataFrame:
    """Restore the stashed input columns, adding the `kept` and `derived` columns or replacing any of the same name."""
    stashed = {
        name.removeprefix(_INPUT_PREFIX): name
        for name in rows.columns
        if name.startswith(_INPUT_PREFIX)
    }
    columns = {
        name: F.col(quoted(source))
        for name, source in [*stashed.items(), *zip(kept, kept)]
    } | derived
    return rows.select(
        *{name.lower(): value.alias(name) for name, value in columns.items()}.values()
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `size` bytes or list elements of `column`. Larger values are kept whole."""
    for batch in batches:
        values = batch[column]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
        for start, stop in pairwise(run_offsets(end_offsets // size)):
            for offset in range(start, stop, _BATCH_ROWS):
                yield batch.slice(offset, min(stop - offset, _BATCH_ROWS))
    # The Python worker outlives the task and would otherwise hold on to freed Arrow memory while idle.
    pa.default_memory_pool().release_unused()


def computed(
    kernel: BatchTransform, schema: str, *columns: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Apply `kernel` to `columns` as an Arrow UDF that returns a struct per row. The first column bounds batch size."""

    def compute(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, structs), columns[0], batch_bytes
        ):
            yield kernel(batch).to_struct_array()

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for every filter.
    return F.arrow_udf(compute, schema).asNondeterministic()(F.struct(*columns))


def materialize_stage(rows: DataFrame) -> DataFrame:
    """Write a stage to a scratch table and release its shuffle files."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batch size, unless the session already configures one.

    Several copies of each batch are held off-heap, and the operators process small chunks anyway.
    """
    return with_setting(
        spark, _ARROW_BATCH_BYTES, spark.conf.get(_ARROW_BATCH_BYTES, None) or "8m"
    )


def with_small_arrow_batches(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` under `small_arrow_batches`, or return it as is if the session sets a batch size."""
    if rows.sparkSession.conf.get(_ARROW_BATCH_BYTES, None):
        return rows
    with small_arrow_batches(rows.sparkSession):
        return materialize_stage(rows)


def bucket_count(rows: DataFrame, total_size: int, bucket_size: int) -> int:
    """Return the number of buckets needed for about `bucket_size` each, with at least one per shuffle partition."""
    return max(
        total_size // bucket_size,
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
