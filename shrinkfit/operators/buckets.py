"""Bucketed joins of one DataFrame against many lookup tables, without reshuffling it for each join.

Each pass of a fit joins the same rows to one table per factor. When the tables are too large to broadcast, plain joins
shuffle all rows for every table and pass. Here the rows are shuffled once and bucketed by the highest-cardinality key.
Lookup rows are replicated only to the buckets that contain their key, and aggregations by the bucketing key stay local.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import (
    find_hot_key_hashes,
    join_on_keys,
    lookup,
    lookup_all,
    measure_if_broadcastable,
    row_salt_hash,
)
from shrinkfit.session import with_setting
from shrinkfit.sources.scratch import materialize, materialize_in_buckets

BUCKET = "_home_bucket"

# These only affect task size. Rows are spread over all cores unless the buckets would fall below the minimum.
_MAX_ROWS_PER_BUCKET = 4_000_000
_MIN_ROWS_PER_BUCKET = 50_000


def bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable co-partitioned joins within a `with` block. Outside it, queries return the same rows but shuffle."""
    return with_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def bucket_labels(spark: SparkSession, n_rows: int) -> tuple[int, ...]:
    """Choose a bucket count for `n_rows` and return one label per bucket. Each label hashes to its own partition."""
    cores = spark.sparkContext.defaultParallelism
    n_buckets = min(
        cores * math.ceil(n_rows / (cores * _MAX_ROWS_PER_BUCKET)),
        n_rows // _MIN_ROWS_PER_BUCKET,
    )
    return _find_partition_labels(spark, max(n_buckets, 2))


@lru_cache(maxsize=32)
def _find_partition_labels(spark: SparkSession, count: int) -> tuple[int, ...]:
    candidates = spark.range(64 * count, numPartitions=1).selectExpr("int(id) AS label")
    min_labels = candidates.groupBy(F.expr(f"pmod(hash(label), {count})")).min("label")
    return tuple(label for _, label in sorted(min_labels.collect()))


@dataclass(frozen=True)
class BucketLayout:
    """Maps the values of a key column to buckets. Rows with a hot key are salted across all buckets."""

    key: str
    key_type: DataType
    labels: tuple[int, ...]
    hot: frozenset[int]
    """The hashes of the hot keys."""
    tables: dict[DataFrame, DataFrame] = field(default_factory=dict)
    """Maps each table on this key that is already materialized in this layout to its bucketed copy."""

    @staticmethod
    def of(rows: DataFrame, key: str, labels: tuple[int, ...]) -> BucketLayout:
        return BucketLayout(
            key,
            rows.schema[key].dataType,
            labels,
            find_hot_key_hashes(rows.select(quoted(key)), len(labels)),
        )

    def is_hot(self) -> Column:
        return self._digest().isin(sorted(self.hot))

    def home(self) -> Column:
        """Return the key's primary bucket, which is its only bucket unless the key is hot."""
        return self._label(self._digest())

    def bucket_of_row(self, spread: Column) -> Column:
        """Return each row's bucket. Rows with a hot key are assigned by the salt hash `spread`."""
        return (
            F.when(self.is_hot(), self._label(spread)).otherwise(self.home())
            if self.hot
            else self.home()
        )

    def buckets_of_value(self) -> Column:
        """Explode to one row per bucket that may contain the key."""
        primary = self.home()
        return (
            F.explode(F.when(self.is_hot(), self._all()).otherwise(F.array(primary)))
            if self.hot
            else primary
        )

    def _digest(self) -> Column:
        # Equal numbers of different types hash differently, so cast to the key type of the bucketed rows first.
        return F.xxhash64(F.col(quoted(self.key)).try_cast(self.key_type))

    def _all(self) -> Column:
        return F.expr(f"array({', '.join(map(str, self.labels))})")

    def _label(self, digest: Column) -> Column:
        return F.get(self._all(), F.pmod(digest, len(self.labels)).cast("int"))


class BucketedTable(NamedTuple):
    """A materialized table and its bucket layout."""

    rows: DataFrame
    layout: BucketLayout


class Lookup(NamedTuple):
    """A materialized lookup table, the join key (same name on both sides) and the SQL expressions to select."""

    table: DataFrame
    key: str
    columns: Sequence[str]
    lasting: bool = False
    """Whether later passes join the same table, which makes it worth materializing a bucketed copy."""


class IterativeJoinInput:
    """The left side of repeated joins. Bucketed once a lookup table can't be broadcast, if it fills two buckets."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        colocate_with: IterativeJoinInput | None = None,
    ):
        """Rows are bucketed by one of `keys`, reusing the layout of `colocate_with` if possible to share tables."""
        self.columns = rows.columns
        self._rows = rows
        self._keys = keys
        self._beside = colocate_with
        self._layout: BucketLayout | None = None
        self._routes: dict[str, DataFrame] = {}
        self._copies: dict[DataFrame, DataFrame] = {}
        self._widened: dict[DataFrame, DataFrame] = {}
        self._lock = threading.Lock()

    def companion(self, rows: DataFrame) -> IterativeJoinInput:
        """Wrap other rows with the same keys, such as a test set, that will be joined to this input's aggregates."""
        return IterativeJoinInput(rows, self._keys, self)

    def placement(self, key: str) -> BucketedTable | None:
        """Return the bucketed rows if they are already bucketed by `key`, otherwise None."""
        with self._lock:
            return (
                BucketedTable(self._rows, self._layout)
                if self._layout and self._layout.key == key
                else None
            )

    def joined(self, lookups: Iterable[Lookup]) -> DataFrame:
        """Left-join each lookup table in order, with null-safe keys. Evaluate the result inside `bucketed_joins`."""
        views = [
            (spec, spec.table.selectExpr(quoted(spec.key), *spec.columns))
            for spec in lookups
        ]
        broadcast_stats = [
            measure_if_broadcastable(view, [spec.key]) for spec, view in views
        ]
        with self._lock:
            if self._layout is None and not all(broadcast_stats):
                if self._n_rows < 2 * _MIN_ROWS_PER_BUCKET:
                    return self._joined_by_shuffles(views)
                self._settle()
            rows = self._rows
            for (spec, view), stats in zip(views, broadcast_stats):
                if stats:
                    rows = join_on_keys(
                        rows,
                        F.broadcast(view),
                        [spec.key],
                        "left",
                        stats.keys_with_nulls,
                    )
                else:
                    with bucketed_joins(rows.sparkSession):
                        bucketed = self._delivered(spec, rows).hint("shuffle_hash")
                    rows = join_on_keys(
                        rows, bucketed, [BUCKET, spec.key], "left", [spec.key]
                    )
            return rows

    def summarize(
        self, rows: DataFrame, keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate rows that come from `joined` by `keys` and materialize the result."""
        layout = self._layout
        group_cols = [quoted(key) for key in keys]
        with bucketed_joins(rows.sparkSession):
            if BUCKET not in rows.columns or layout.key not in keys:
                return materialize(rows.groupBy(*group_cols).agg(*aggregates))
            aggregated = (
                rows.filter(~layout.is_hot())
                .groupBy(BUCKET, *group_cols)
                .agg(*aggregates)
            )
            if layout.hot:
                hot_aggregated = (
                    rows.filter(layout.is_hot()).groupBy(*group_cols).agg(*aggregates)
                )
                aggregated = aggregated.unionByName(
                    hot_aggregated.withColumn(BUCKET, layout.buckets_of_value())
                )
            bucketed = materialize_in_buckets(aggregated, BUCKET, len(layout.labels))
        table = (
            bucketed.filter(F.col(BUCKET) == layout.home()) if layout.hot else bucketed
        ).drop(BUCKET)
        layout.tables[table] = bucketed
        return table

    def derive(
        self, table: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a row-wise `transform` to a table and its bucketed copy. It must preserve any extra columns."""
        transformed = transform(table)
        if self._layout and table in self._layout.tables:
            self._layout.tables[transformed] = transform(self._layout.tables[table])
        return transformed

    @cached_property
    def _n_rows(self) -> int:
        return self._rows.count()

    def _joined_by_shuffles(
        self, views: Sequence[tuple[Lookup, DataFrame]]
    ) -> DataFrame:
        """Join a small input, which is cheaper to shuffle than the tables. The first join is cached if `lasting`."""
        (first, _), rows = views[0], self._rows
        if first.lasting:
            if first.table not in self._widened:
                table = first.table.drop(
                    *(name for name in self.columns if name != first.key)
                )
                self._widened[first.table] = lookup(
                    rows, table, [first.key], reuse=True
                )
            rows = self._widened[first.table].selectExpr(
                *map(quoted, self.columns), *first.columns
            )
            views = views[1:]
        # Join sequentially, since one table may supply the join key of a later one.
        for spec, view in views:
            rows = lookup_all(rows, [(view, [spec.key])], like=self._rows)
        return rows

    def _settle(self) -> None:
        layout = self._shared_layout() or self._own_layout()
        with_bucket = self._rows.withColumn(
            BUCKET, layout.bucket_of_row(row_salt_hash(self._rows))
        )
        self._rows = materialize_in_buckets(
            with_bucket.repartition(len(layout.labels), BUCKET),
            BUCKET,
            len(layout.labels),
        )
        self._layout = layout

    def _shared_layout(self) -> BucketLayout | None:
        if self._beside is None or (shared := self._beside._layout) is None:
            return None
        required = BucketLayout.of(self._rows, shared.key, shared.labels)
        return (
            shared
            if required.key_type == shared.key_type and required.hot <= shared.hot
            else None
        )

    def _own_layout(self) -> BucketLayout:
        cardinalities = list(
            self._rows.agg(
                *(F.approx_count_distinct(quoted(key), 0.2) for key in self._keys)
            ).first()
        )
        key = self._keys[cardinalities.index(max(cardinalities))]
        return BucketLayout.of(
            self._rows, key, bucket_labels(self._rows.sparkSession, self._n_rows)
        )

    def _delivered(self, spec: Lookup, rows: DataFrame) -> DataFrame:
        """Return the lookup's columns, with each row replicated to every bucket that needs it."""
        table, key, columns, is_reused = spec
        cached = self._layout.tables.get(table, self._copies.get(table))
        if cached is None and is_reused:
            replicated = self._sent(table, key, rows)
            cached = self._copies[table] = materialize_in_buckets(
                replicated, BUCKET, len(self._layout.labels)
            )
        if cached is None:
            return self._sent(table.selectExpr(quoted(key), *columns), key, rows)
        return cached.selectExpr(BUCKET, quoted(key), *columns)

    def _sent(self, table: DataFrame, key: str, rows: DataFrame) -> DataFrame:
        if key == self._layout.key:
            replicated = table.withColumn(BUCKET, self._layout.buckets_of_value())
        else:
            if key not in self._routes:
                bucket_keys = (
                    (self._rows if key in self.columns else rows)
                    .select(BUCKET, quoted(key))
                    .distinct()
                )
                by_key = bucket_keys.repartition(quoted(key)).groupBy(quoted(key))
                self._routes[key] = materialize(
                    by_key.agg(F.collect_list(BUCKET).alias(BUCKET))
                )
            routed = join_on_keys(
                self._routes[key], table.hint("merge"), [key], "inner", [key]
            )
            replicated = routed.withColumn(BUCKET, F.explode(BUCKET))
        return replicated.repartition(len(self._layout.labels), BUCKET)
