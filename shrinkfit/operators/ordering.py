"""Ranks, running totals and exact quantiles that avoid sorting a whole group in a single task.

Rows are range-partitioned into sorted runs. Each run is numbered or summed in its own task, and only one
total per run is carried forward to the next.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.tables import create_small_df

# Histograms with at most this many distinct values are collected to the driver.
MAX_SMALL_HISTOGRAM_SIZE = 1_000

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in each task before the shuffle, so only the top rows of a large group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "position",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number in the given order. Tied rows get distinct positions and may span many tasks.

    Numbering restarts for each value of the `groups` columns, and `order` must keep each group contiguous. Groups may
    be any size, but their keys must be low-cardinality and non-null.
    """
    with_id_df = materialize(df.withColumn("_copy", F.monotonically_increasing_id()))
    runs_df = _materialize_sorted_runs(with_id_df, [*order, "_copy"])
    segments_df = runs_df.groupBy(*groups, "_run").agg(
        F.min("_index").alias("_offset"), F.count("*").alias("_size")
    )
    offsets, group_counts = [], Counter()
    for *group, run_id, first_index, size in sorted(segments_df.collect()):
        offsets.append((*group, run_id, group_counts[tuple(group)] - first_index))
        group_counts[tuple(group)] += size
    offsets_df = create_small_df(
        df.sparkSession, offsets, segments_df.drop("_size").schema.toDDL()
    )
    position = (F.col("_index") + F.col("_offset")).alias(output_col)
    return runs_df.join(F.broadcast(offsets_df), [*groups, "_run"]).select(
        *map(quoted, df.columns), position
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each entry of `totals`, excluding the current row.

    `keys` must not be null and `order` must be unique within a group.
    """
    runs_df = _materialize_sorted_runs(df, [*keys, *order])
    segment_keys = [*keys, "_run"]
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*segment_keys)
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the first group of a run can continue from an earlier run, so this has at most one row per run.
    offsets_df = (
        runs_df.groupBy(*segment_keys)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .select(
            *segment_keys,
            *[
                F.sum(name).over(preceding_runs).alias(f"_carried_{name}")
                for name in totals
            ],
        )
        .dropna("all", subset=[f"_carried_{name}" for name in totals])
    )
    zero = F.lit(0)
    running_totals = [
        (
            F.coalesce(f"_carried_{name}", zero)
            + F.coalesce(F.sum(value).over(preceding_rows), zero)
        ).alias(name)
        for name, value in totals.items()
    ]
    return runs_df.join(F.broadcast(offsets_df), segment_keys, "left").select(
        *map(quoted, df.columns), *running_totals
    )


def compute_order_statistics(
    df: DataFrame,
    column: str,
    choose_ranks: Callable[[int], Iterable[int]],
    max_histogram_size: int = MAX_SMALL_HISTOGRAM_SIZE,
) -> tuple[int, dict[int, object]]:
    """Return the row count n and the column's exact values at the 0-based sorted positions `choose_ranks(n)`.

    For a column known to have high cardinality, `max_histogram_size=0` saves a pass.
    """
    histogram_df = df.groupBy(F.col(quoted(column)).alias("value")).count()
    if max_histogram_size:
        bins = histogram_df.orderBy("value").take(max_histogram_size + 1)
        if 0 < len(bins) <= max_histogram_size:
            cum_counts = list(accumulate(count for _, count in bins))
            return cum_counts[-1], {
                rank: bins[bisect_right(cum_counts, rank)].value
                for rank in choose_ranks(cum_counts[-1])
            }

    runs_df = _materialize_sorted_runs(materialize(histogram_df), ["value"])
    run_totals = sorted(runs_df.groupBy("_run").sum("count").collect())
    if not run_totals:
        return 0, {}
    run_ids, run_sizes = zip(*run_totals)
    offsets = [0, *accumulate(run_sizes)]
    run_index_by_rank = {
        rank: bisect_right(offsets, rank) - 1 for rank in choose_ranks(offsets[-1])
    }
    targets = [
        (run_ids[index], rank, offsets[index])
        for rank, index in run_index_by_rank.items()
    ]
    end = F.col("start") + F.sum("count").over(
        Window.partitionBy("rank").orderBy("_index")
    )
    matched_df = (
        runs_df.join(
            F.broadcast(
                create_small_df(
                    df.sparkSession, targets, "_run bigint, rank bigint, start bigint"
                )
            ),
            "_run",
        )
        .withColumn("end", end)
        .filter("rank >= end - count AND rank < end")
    )
    return offsets[-1], dict(matched_df.select("rank", "value").collect())


def _materialize_sorted_runs(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Materialize rows as sorted runs: `_run` increases with the sort order, and `_index` is 0-based within a run."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_slot", F.monotonically_increasing_id())
    )
    run_id = F.shiftright("_slot", _INDEX_BITS)
    index = F.col("_slot") % (1 << _INDEX_BITS)
    return sorted_df.withColumns({"_run": run_id, "_index": index}).drop("_slot")
