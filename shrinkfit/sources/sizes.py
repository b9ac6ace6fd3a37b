"""Table statistics: on-disk and in-memory size estimates, and which columns contain nulls."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shrinkfit.functions.sql_text import quoted
from shrinkfit.sources.filesystem import get_jvm_file_list
from shrinkfit.sources.footers import read_footer_stats

_FIXED_WIDTH_BYTES_SQL = "8"
_SCAN_NODES = {"Project", "Filter", "Union", "LogicalRelation", "LocalRelation"}


class TableStats(NamedTuple):
    decoded_bytes: int
    keys_with_nulls: set[str]


def estimate_stored_bytes(table: DataFrame) -> int:
    """Estimate the on-disk size of the selected columns. For unmaterialized data, this is Spark's high estimate."""
    return int(_plan(table).stats().sizeInBytes())


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of all source tables in the DataFrame's query plan."""
    leaves = _plan(rows).collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def compute_table_stats(table: DataFrame, keys: Sequence[str] = ()) -> TableStats:
    """Compute the decoded size of a table that is small on disk, and find which keys contain nulls.

    Repetitive values can be a thousand times larger once decoded. Only key and variable-width columns are inspected.
    Statistics come from the Parquet footers if available; otherwise a single task computes them and they are cached.
    """
    scan_columns = [
        c.name
        for c in table.schema
        if c.name in keys
        or _decoded_size_sql("value", c.dataType) != _FIXED_WIDTH_BYTES_SQL
    ]
    projected_df = table.selectExpr(*map(quoted, scan_columns))
    if footer_stats := read_footer_stats(projected_df):
        n_rows, column_stats = footer_stats
        size_bytes = 8 * n_rows * (1 + len(column_stats)) + sum(
            stats.text_bytes for stats in column_stats
        )
        null_flags = [stats.n_nulls > 0 for stats in column_stats]
    else:
        n_rows, size_bytes, *null_flags = _collect_stats(TableCacheKey(projected_df))
    columns_with_nulls = {
        name for name, has_nulls in zip(scan_columns, null_flags) if has_nulls
    }
    return TableStats(
        (size_bytes or 0) + 8 * n_rows * (len(table.columns) - len(scan_columns)),
        columns_with_nulls.intersection(keys),
    )


def find_nullable_columns(table: DataFrame, columns: Sequence[str]) -> frozenset[str]:
    """Return the given columns that may contain nulls. File statistics keep this cheap for stored tables of any size."""
    nullable = frozenset(name for name in columns if table.schema[name].nullable)
    if nullable and _is_scan(_plan(table)):
        if not table.filter(
            " OR ".join(f"{quoted(name)} IS NULL" for name in sorted(nullable))
        ).count():
            return frozenset()
    return nullable


class TableCacheKey:
    """A cache key for a DataFrame. Keys are equal if their plans compute the same result from the same files."""

    def __init__(self, table: DataFrame):
        self.table, self._plan = table, _plan(table)
        self._key = (
            self._plan.semanticHash(),
            int(self._plan.stats().sizeInBytes()),
            get_jvm_file_list(table).hashCode(),
        )

    def __hash__(self) -> int:
        return hash(self._key)

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, TableCacheKey)
            and self._key == other._key
            and self._plan.sameResult(other._plan)
        )


@lru_cache(maxsize=128)
def _collect_stats(rows: TableCacheKey) -> tuple:
    row_size_sql = " + ".join(
        [
            "8L",
            *(
                _decoded_size_sql(quoted(field.name), field.dataType)
                for field in rows.table.schema
            ),
        ]
    )
    null_checks = [f"bool_or({quoted(name)} IS NULL)" for name in rows.table.columns]
    return tuple(
        rows.table.coalesce(1)
        .selectExpr("count(*)", f"sum({row_size_sql})", *null_checks)
        .collect()[0]
    )


def _decoded_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build a SQL expression for the approximate size of a value, in bytes, in Spark's internal row format."""
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({value_sql})"
        case StructType():
            size_sql = " + ".join(
                [
                    "8",
                    *(
                        _decoded_size_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
                        for f in data_type
                    ),
                ]
            )
        case ArrayType():
            size_sql = f"aggregate({value_sql}, 16L, (total, item) -> total + {_decoded_size_sql('item', data_type.elementType)})"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            size_sql = _decoded_size_sql(
                f"map_entries({value_sql})", ArrayType(entry_type)
            )
        case _:
            return _FIXED_WIDTH_BYTES_SQL
    return f"8 + coalesce({size_sql}, 0)"


def _plan(table: DataFrame) -> Any:
    return table._jdf.queryExecution().optimizedPlan()


def _is_scan(plan: Any) -> bool:
    children = plan.children()
    return plan.nodeName() in _SCAN_NODES and all(
        _is_scan(children.apply(index)) for index in range(children.size())
    )
