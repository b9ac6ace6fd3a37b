"""Per-level aggregates for multiple columns, computed in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import find_hot_key_hashes, union_all
from shrinkfit.sources.tables import create_small_df

OVERALL = "all"

_ROWS_PER_TASK = 1_000_000


def aggregate_by_level(
    rows: DataFrame,
    factors: Mapping[str, str],
    *aggregates: Column,
    overall: bool = False,
) -> DataFrame:
    """Aggregate by each factor column separately, returning `factor`, `level` as a string, and the aggregates.

    `factors` maps names to columns. `overall` adds a grand total row with factor 'all', unless the input is empty.
    """
    keys = {name: f"_level_{index}" for index, name in enumerate(factors)}
    keyed_df = rows.withColumns(
        {keys[name]: F.col(quoted(column)) for name, column in factors.items()}
    )
    grouping_sets = [[key] for key in keys.values()] + ([[]] if overall else [])
    factor = F.coalesce(
        *[F.when(F.grouping(key) == 0, name) for name, key in keys.items()],
        F.lit(OVERALL),
    )
    grouped_df = keyed_df.groupingSets(grouping_sets, *keys.values()).agg(
        factor.alias("factor"), *aggregates
    )
    level = F.coalesce(*[F.col(key).cast("string") for key in keys.values()])
    return grouped_df.select(
        "factor", level.alias("level"), *grouped_df.columns[len(keys) + 1 :]
    )


def value_counts(rows: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Sum `n` per distinct value of a column, bounding the number of values per task regardless of cardinality.

    A plain aggregate would hold all values of an input split. Here only hot keys are pre-aggregated before the shuffle.
    """
    quoted_column = quoted(column)
    n_tasks = n_rows // _ROWS_PER_TASK + 1
    dfs = [rows.select(quoted_column, "n")]
    if n_tasks > 1:
        is_hot = F.xxhash64(quoted_column).isin(
            sorted(find_hot_key_hashes(rows.select(quoted_column), n_tasks))
        )
        dfs = [
            dfs[0].filter(is_hot),
            dfs[0].filter(~is_hot).repartition(n_tasks, quoted_column),
        ]
    return union_all(df.groupBy(quoted_column).agg(F.sum("n").alias("n")) for df in dfs)


def profile_columns(schema: StructType, *dfs: DataFrame) -> DataFrame:
    """Return one row per column with its data type, row count, exact null and distinct counts, and example values.

    Each DataFrame holds a subset of the columns and a weight `n`, the number of source rows that each row represents.
    """
    row_counts = [df.count() for df in dfs]
    counts_df = union_all(
        value_counts(df, name, n_rows).select(
            F.lit(name).alias("factor"), F.expr(f"string({quoted(name)}) level"), "n"
        )
        for df, n_rows in zip(dfs, row_counts)
        for name in df.columns
        if name != "n"
    )
    summary_df = counts_df.groupBy("factor").agg(
        F.sum("n"),
        F.sum(F.when(F.isnull("level"), F.col("n")).otherwise(0)),
        F.count("level"),
        F.concat_ws(" | ", F.array_distinct(F.array(F.min("level"), F.max("level")))),
    )
    stats = {name: column_stats for name, *column_stats in summary_df.collect()}
    return create_small_df(
        counts_df.sparkSession,
        [
            (c.name, i, c.dataType.simpleString(), *stats.get(c.name, (0, 0, 0, "")))
            for i, c in enumerate(schema, 1)
        ],
        "column_name string, ordinal int, data_type string, n_rows bigint, n_null bigint, n_distinct bigint, "
        "examples string",
    )
