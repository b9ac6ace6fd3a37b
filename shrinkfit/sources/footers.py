"""Read column statistics from the footers of a small Parquet table without running a Spark job."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

# Above this many files, a Spark job is faster than reading footers sequentially.
_MAX_FILES = 16


class ColumnStats(NamedTuple):
    n_nulls: int
    text_bytes: int
    """Total decoded size of a string or binary column's values, or 0 for a fixed-width column."""


def read_footer_stats(table: DataFrame) -> tuple[int, list[ColumnStats]] | None:
    """Return the row count and per-column statistics, or None if the footers cannot provide them all exactly.

    Supports flat columns selected directly, optionally aliased, from a small number of files written by Spark.
    """
    column_names = _resolve_source_columns(table._jdf.queryExecution().optimizedPlan())
    if column_names is None or len(files := table.inputFiles()) > _MAX_FILES:
        return None
    jvm = table.sparkSession._jvm
    hadoop_conf = table.sparkSession._jsparkSession.sessionState().newHadoopConf()
    class_names = (
        "org.apache.parquet.hadoop.ParquetFileReader",
        "org.apache.hadoop.fs.Path",
        "java.net.URI",
    )
    reader_cls, path_cls, uri_cls = (getattr(jvm, name) for name in class_names)

    n_rows = 0
    totals = dict.fromkeys(column_names, ColumnStats(0, 0))
    for file in files:
        footer = reader_cls.readFooter(hadoop_conf, path_cls(uri_cls(file)))
        schema = footer.getFileMetaData().getSchema()
        row_groups = footer.getBlocks()
        for row_group in map(row_groups.get, range(row_groups.size())):
            n_rows += row_group.getRowCount()
            for name, total in totals.items():
                if (
                    chunk_stats := _read_column_chunk_stats(schema, row_group, name)
                ) is None:
                    return None
                totals[name] = ColumnStats(
                    total.n_nulls + chunk_stats.n_nulls,
                    total.text_bytes + chunk_stats.text_bytes,
                )
    return n_rows, [totals[name] for name in column_names]


def _resolve_source_columns(plan: Any) -> list[str] | None:
    """Return each output column's source name, or None unless the plan is a plain projection of a Parquet scan."""
    scan, outputs = (
        (plan.child(), plan.projectList())
        if plan.nodeName() == "Project"
        else (plan, plan.output())
    )
    if scan.nodeName() != "LogicalRelation" or scan.relation().toString() != "parquet":
        return None
    source_exprs = [
        expr.child() if expr.nodeName() == "Alias" else expr
        for expr in map(outputs.apply, range(outputs.size()))
    ]
    return (
        [expr.name() for expr in source_exprs]
        if all(expr.nodeName() == "AttributeReference" for expr in source_exprs)
        else None
    )


def _read_column_chunk_stats(
    schema: Any, row_group: Any, column_name: str
) -> ColumnStats | None:
    # Column chunk indexes match field indexes only up to the first nested field.
    chunk = (
        row_group.getColumns().get(schema.getFieldIndex(column_name))
        if schema.containsField(column_name)
        else None
    )
    if (
        chunk is None
        or chunk.getPath().toDotString() != column_name
        or (n_nulls := chunk.getStatistics().getNumNulls()) < 0
    ):
        return None
    if (physical_type := chunk.getType().name()) not in (
        "BINARY",
        "FIXED_LEN_BYTE_ARRAY",
    ):
        return ColumnStats(n_nulls, 0)
    size_stats = chunk.getSizeStatistics() if physical_type == "BINARY" else None
    text_bytes = (
        None
        if size_stats is None
        else size_stats.getUnencodedByteArrayDataBytes().orElse(None)
    )
    # Treat zero as unknown: a size omitted by the writer is indistinguishable from a column with no text.
    return ColumnStats(n_nulls, text_bytes) if text_bytes else None
