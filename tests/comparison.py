"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(folder: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that both tables have the same column names, types and rows, including duplicates."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            row_index = next(
                i for i, (a, b) in enumerate(zip(actual_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 6)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
