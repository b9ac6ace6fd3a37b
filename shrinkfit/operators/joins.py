"""Skew-resistant joins between a large DataFrame and a keyed lookup table.

One of three strategies is chosen by comparing sizes with the session's `spark.sql.autoBroadcastJoinThreshold`:

* A lookup table whose decoded size is small is broadcast.
* For a small input, such as a streaming micro-batch, a large table is filtered to the input's keys without a shuffle.
* Otherwise both sides are shuffled, and hot keys are salted to spread their rows across tasks.

Joins are null-safe. A key that is never null in the lookup table is compared with plain equality, which is faster.
"""

from __future__ import annotations

import math
from collections.abc import Container, Iterable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.sizes import (
    TableStats,
    TableCacheKey,
    find_nullable_columns,
    compute_table_stats,
    estimate_source_bytes,
    estimate_stored_bytes,
)

# If an input's source size is within this multiple of the broadcast threshold, its distinct keys may be broadcastable.
_SMALL_TABLE_LIMIT_MULTIPLIER = 4

# Hot keys are detected by sampling. The sample only affects partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_MAX_HOT_KEYS = 10_000


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the decoded size is within the broadcast threshold. Only scans tables that are small on disk."""
    return measure_if_broadcastable(table, []) is not None


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    reuse: bool = False,
) -> DataFrame:
    """Join `table` to `df` on key columns of the same name. `how` is 'left', 'inner', 'semi' or 'anti'.

    Pass `reuse=True` if the result will be read more than once. It is then materialized if the table is large;
    a plain broadcast join is cheaper to recompute than to materialize.
    """
    return lookup_all(df, [(table, keys)], how, reuse)


def lookup_all(
    df: DataFrame,
    tables: Iterable[tuple[DataFrame, Sequence[str]]],
    how: str = "left",
    reuse: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup`, but join several tables to `df`, each on its own join keys.

    `like` is an optional DataFrame with the same keys that is cheaper to scan. It is used for hot key detection.
    """
    joined_df, has_large_table = df, False
    for table, keys in tables:
        if stats := measure_if_broadcastable(table, keys):
            joined_df = join_on_keys(
                joined_df, F.broadcast(table), keys, how, stats.keys_with_nulls
            )
        else:
            key_source = (
                like if like is not None and set(keys) <= set(like.columns) else df
            )
            joined_df = _join_with_salting(
                joined_df, table, key_source.select(*map(quoted, keys)), how
            )
            has_large_table = True
    return materialize(joined_df) if reuse and has_large_table else joined_df


def left_join_attributes(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join two tables that are both unique on `key`, so there is no skew. Null keys never match."""
    if measure_if_broadcastable(table, [key]):
        table = F.broadcast(table)
    elif estimate_stored_bytes(table) <= _get_broadcast_threshold(table.sparkSession):
        table = table.hint("merge")
    return df.join(table, key, "left")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def join_on_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe_keys: Container[str],
) -> DataFrame:
    """Equi-join on key columns of the same name, using null-safe equality for those in `null_safe_keys`."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} {'<=>' if key in null_safe_keys else '='} {aliases[key]}"
        for key in keys
    )
    return df.join(table.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def measure_if_broadcastable(
    table: DataFrame, keys: Sequence[str]
) -> TableStats | None:
    """Return the table's statistics if it is small enough to broadcast, otherwise None."""
    threshold = _get_broadcast_threshold(table.sparkSession)
    if (
        estimate_stored_bytes(table) <= threshold
        and (stats := compute_table_stats(table, keys)).decoded_bytes <= threshold
    ):
        return stats
    return None


def _join_with_salting(
    df: DataFrame, table: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    keys = keys_df.columns
    threshold = _get_broadcast_threshold(df.sparkSession)
    if estimate_source_bytes(keys_df) <= min(
        _SMALL_TABLE_LIMIT_MULTIPLIER * threshold, estimate_source_bytes(table) // 2
    ):
        distinct_keys = materialize(keys_df.distinct())
        if stats := measure_if_broadcastable(distinct_keys, keys):
            table = materialize(
                join_on_keys(
                    table,
                    F.broadcast(distinct_keys),
                    keys,
                    "semi",
                    stats.keys_with_nulls,
                )
            )
        if stats := measure_if_broadcastable(table, keys):
            return join_on_keys(
                df, F.broadcast(table), keys, how, stats.keys_with_nulls
            )

    null_safe_keys = find_nullable_columns(
        table, [field.name for field in keys_df.schema if field.nullable]
    )
    if (hot_keys := _find_hot_keys(keys_df)) is not None:
        df = _salt_rows(df, keys, hot_keys)
        table = _replicate_per_salt(table, keys_df, hot_keys)
        keys = [*keys, "_salt"]
    # Force a sort-merge join, or Spark would broadcast a side that is small on disk regardless of its decoded size.
    if estimate_stored_bytes(table) <= threshold or (
        how == "inner" and estimate_stored_bytes(df) <= threshold
    ):
        table = table.hint("merge")
    return join_on_keys(df, table, keys, how, null_safe_keys).drop("_salt")


def find_hot_key_hashes(keys: DataFrame, partitions: int) -> frozenset[int]:
    """Return the `xxhash64` of each key that would fill over half a partition, given the partition count."""
    return frozenset(
        key_hash for key_hash, _ in _sample_hot_keys(TableCacheKey(keys), partitions)
    )


def _find_hot_keys(keys: DataFrame) -> DataFrame | None:
    """Return the hash and salt count of each key that would fill over half a shuffle partition, or None if none do."""
    hot_keys = _sample_hot_keys(
        TableCacheKey(keys),
        int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    values = ", ".join(f"({key_hash}L, {n_salts})" for key_hash, n_salts in hot_keys)
    return (
        F.broadcast(
            keys.sparkSession.sql(f"VALUES {values} AS hot(_hot_digest, _salts)")
        )
        if hot_keys
        else None
    )


@lru_cache(maxsize=64)
def _sample_hot_keys(keys: TableCacheKey, partitions: int) -> list[tuple[int, int]]:
    """Return (hash, salt count) per hot key. Cached, since an iterative fit joins on the same keys in every pass."""
    sample = keys.table.select(F.xxhash64("*").alias("digest")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = (
        sample.rollup("digest")
        .count()
        .orderBy(F.desc("count"))
        .take(min(2 * partitions, _MAX_HOT_KEYS) + 1)
    )
    total = max((count for _, count in counts), default=0)
    return [
        (key_hash, math.ceil(8 * partitions * count / total))
        for key_hash, count in counts
        if key_hash is not None
        and count >= max(_MIN_SAMPLED_ROWS, total / (2 * partitions))
    ]


def _with_salt_counts(
    df: DataFrame, key_hash: Column, hot_keys: DataFrame
) -> DataFrame:
    joined_df = df.join(hot_keys, key_hash == F.col("_hot_digest"), "left")
    return joined_df.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
        "_hot_digest"
    )


def row_salt_hash(df: DataFrame) -> Column:
    """Return a row hash for distributing the rows of a hot key across salts."""
    # The salt must be deterministic across task retries, which rules out random numbers and floating-point
    # sums. The partition ID separates duplicate rows.
    integer_columns = [
        quoted(name) for name, dtype in df.dtypes if dtype in ("int", "bigint")
    ]
    return F.xxhash64(F.spark_partition_id(), *integer_columns)


def _salt_rows(df: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    salted_df = _with_salt_counts(df, F.xxhash64(*map(quoted, keys)), hot_keys)
    return salted_df.withColumn(
        "_salt", F.pmod(row_salt_hash(df), F.col("_salts")).cast("int")
    ).drop("_salts")


def _replicate_per_salt(
    table: DataFrame, keys_df: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    # Equal numbers of different types hash differently, so cast the keys to the left side's types before hashing.
    key_hash = F.xxhash64(
        *[
            F.col(quoted(field.name)).try_cast(field.dataType)
            for field in keys_df.schema
        ]
    )
    salted_df = _with_salt_counts(table, key_hash, hot_keys)
    return salted_df.withColumn(
        "_salt", F.explode(F.expr("sequence(0, _salts - 1)"))
    ).drop("_salts")
