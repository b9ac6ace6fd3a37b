"""Deterministic stratified sampling with an exact fraction of each outcome quartile.

Each row gets a sampling hash computed from a seed and the row's own values, and a sample takes the rows with the
lowest hashes in each stratum. The result therefore depends neither on row order nor on partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.ordering import compute_order_statistics, with_position
from shrinkfit.sources.scratch import materialize

QUARTILES = tuple(Fraction(quarter, 4) for quarter in range(5))

# A bucket of at most this many rows is ranked by a single task.
MAX_ROWS_PER_TASK = 50_000
# The equivalent limit for fold assignment, where all buckets are ranked in parallel.
_MAX_FOLD_ROWS_PER_TASK = 1_000_000

# `_lot` is a packed sort key: the stratum, followed by the first 60 bits of the sampling hash.
# A bucket holds the rows that share the stratum and the first 8 bits of the hash.
_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 8
_BUCKET_SQL = f"shiftright(_lot, {_SAMPLING_HASH_BITS - _BUCKET_BITS})"


class _BucketPosition(NamedTuple):
    """A row's bucket and its 0-based rank within that bucket."""

    bucket: int
    rank: int


def sampling_hash(seed: str, *key_cols: Column) -> Column:
    """Return the hex MD5 of the seed and key columns, joined by `|`. Nulls are treated as empty strings."""
    return F.md5(
        F.concat_ws(
            "|",
            F.lit(seed),
            *[F.coalesce(col.cast("string"), F.lit("")) for col in key_cols],
        )
    )


def compute_quartile_breaks(df: DataFrame, outcome: str) -> list[float]:
    """Return the distinct values among the outcome's minimum, exact linearly interpolated quartiles and maximum."""

    def get_bounding_ranks(n: int) -> list[int]:
        return [
            round_fn((n - 1) * q)
            for q in QUARTILES
            for round_fn in (math.floor, math.ceil)
        ]

    n, values = compute_order_statistics(df, outcome, get_bounding_ranks)
    if n == 0:
        return []
    if any(value is None or not math.isfinite(value) for value in values.values()):
        raise ValueError(f"the outcome {outcome!r} holds null, NaN or infinite values")
    breaks = set()
    for position in ((n - 1) * q for q in QUARTILES):
        lower = float(values[math.floor(position)])
        upper = float(values[math.ceil(position)])
        breaks.add(lower + (upper - lower) * float(position % 1))
    return sorted(breaks)


def assign_stratum(outcome: str, breaks: Sequence[float]) -> Column:
    """Return the 1-based stratum. Intervals are right-closed, and the first also includes its lower break."""
    return sum(
        ((F.col(quoted(outcome)) > boundary).cast("int") for boundary in breaks[1:-1]),
        F.lit(1),
    )


def describe_strata(df: DataFrame, outcome: str) -> DataFrame:
    """Return the `stratum`, `lower_break`, `upper_break` and row count `n` of each non-empty stratum."""
    breaks = compute_quartile_breaks(df, outcome)
    bounds = F.lit(breaks + breaks[-1:]).cast("array<double>")
    counts_df = (
        df.select(assign_stratum(outcome, breaks).alias("stratum"))
        .groupBy("stratum")
        .count()
    )
    return counts_df.select(
        "stratum",
        F.get(bounds, F.col("stratum") - 1).alias("lower_break"),
        F.get(bounds, F.col("stratum")).alias("upper_break"),
        F.col("count").alias("n"),
    )


def flag_stratified_samples(
    df: DataFrame,
    outcome: str,
    hash_col: Column,
    fractions: Mapping[str, float],
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add `stratum` and, for each named fraction p, a flag on the ceil(n * p) lowest-hash rows of each stratum.

    The input is materialized once with each row's bucket, so it should be narrow. There is no global sort: row counts
    per bucket locate the bucket containing each cutoff, and only that bucket is ranked and materialized with its flags.
    Reading the result therefore recomputes no hashes. Rows with equal hashes and outcomes are treated as
    interchangeable, and a cutoff may fall between them.
    """
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError(f"shares must lie from 0 to 1, got {dict(fractions)}")
    bucketed_df = _with_sampling_keys(df, outcome, hash_col).withColumn(
        "_bucket", F.expr(f"int({_BUCKET_SQL})")
    )
    materialized_df = materialize(bucketed_df.drop("stratum", "_lot"))
    bucket_sizes = dict(sorted(materialized_df.groupBy("_bucket").count().collect()))
    sample_cutoffs = {
        name: _find_sample_cutoffs(bucket_sizes, fraction)
        for name, fraction in fractions.items()
    }

    cutoff_buckets = sorted(
        {cutoff.bucket for cutoffs in sample_cutoffs.values() for cutoff in cutoffs}
    )
    unranked_df = materialized_df.filter(~F.col("_bucket").isin(cutoff_buckets))
    result_df = unranked_df.withColumns(
        {
            name: _is_before_cutoff_bucket(cutoffs)
            for name, cutoffs in sample_cutoffs.items()
        }
    )
    if cutoff_buckets:
        is_large = any(
            bucket_sizes[bucket] > max_rows_per_task for bucket in cutoff_buckets
        )
        ranked_df = _with_bucket_rank(
            materialized_df.filter(F.col("_bucket").isin(cutoff_buckets)),
            [hash_col, quoted(outcome)],
            is_large,
        )
        flagged_df = ranked_df.withColumns(
            {
                name: _is_within_cutoff(cutoffs)
                for name, cutoffs in sample_cutoffs.items()
            }
        )
        result_df = result_df.union(
            materialize(flagged_df.select(*map(quoted, result_df.columns)))
        )
    stratum = F.shiftright("_bucket", _BUCKET_BITS).alias("stratum")
    passthrough_cols = [
        quoted(name)
        for name in materialized_df.columns
        if name not in ("_bucket", *fractions)
    ]
    return result_df.select(*passthrough_cols, stratum, *map(quoted, fractions))


def assign_folds(
    df: DataFrame,
    outcome: str,
    hash_col: Column,
    n_folds: int,
    max_rows_per_task: int = _MAX_FOLD_ROWS_PER_TASK,
) -> DataFrame:
    """Add a `fold` from 0 to n_folds - 1, assigned round-robin in hash order within each stratum.

    Cumulative bucket sizes determine each bucket's starting fold. Rows are shuffled once, by bucket, and without
    their hashes, which are larger than the rows themselves.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {n_folds}")
    columns = [quoted(name) for name in df.columns]
    materialized_df = materialize(
        _with_sampling_keys(df, outcome, hash_col).selectExpr(
            *columns, f"int({_BUCKET_SQL}) AS _bucket"
        )
    )
    bucket_sizes = dict(sorted(materialized_df.groupBy("_bucket").count().collect()))
    fold_offsets = [0] * (max(bucket_sizes, default=0) + 1)
    stratum_counts = Counter()
    for bucket, size in bucket_sizes.items():
        fold_offsets[bucket] = stratum_counts[bucket >> _BUCKET_BITS] % n_folds
        stratum_counts[bucket >> _BUCKET_BITS] += size
    fold_sql = f"int((array({', '.join(map(str, fold_offsets))})[_bucket] + _rank) % {n_folds}) AS fold"

    order = [hash_col, quoted(outcome)]
    large_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > max_rows_per_task
    ]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        parallelism, min(stratum_counts.total() // max_rows_per_task, len(bucket_sizes))
    )
    small_buckets_df = materialized_df.filter(
        ~F.col("_bucket").isin(large_buckets)
    ).repartition(n_partitions, "_bucket")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)) - 1
    result_df = materialize(
        small_buckets_df.withColumn("_rank", rank).selectExpr(*columns, fold_sql)
    )
    if large_buckets:
        ranked_df = _with_bucket_rank(
            materialized_df.filter(F.col("_bucket").isin(large_buckets)),
            order,
            is_large=True,
        )
        result_df = result_df.union(ranked_df.selectExpr(*columns, fold_sql))
    return result_df


def _with_sampling_keys(df: DataFrame, outcome: str, hash_col: Column) -> DataFrame:
    stratified_df = df.withColumn(
        "stratum", assign_stratum(outcome, compute_quartile_breaks(df, outcome))
    )
    leading_bits = F.conv(
        F.substring(hash_col, 1, _SAMPLING_HASH_BITS // 4), 16, 10
    ).cast("bigint")
    return stratified_df.withColumn(
        "_lot",
        F.shiftleft(F.col("stratum").cast("bigint"), _SAMPLING_HASH_BITS)
        + leading_bits,
    )


def _find_sample_cutoffs(
    bucket_sizes: Mapping[int, int], fraction: float
) -> list[_BucketPosition]:
    """Return the position of each stratum's last sampled row. `bucket_sizes` must be in ascending bucket order."""
    cutoffs = []
    for _, stratum_buckets in groupby(
        bucket_sizes, lambda bucket: bucket >> _BUCKET_BITS
    ):
        buckets = list(stratum_buckets)
        # Use exact arithmetic: in floating point, 30 * 0.1 exceeds 3 and would be rounded up to 4.
        n_remaining = math.ceil(
            sum(map(bucket_sizes.get, buckets)) * Fraction(str(fraction))
        )
        for bucket in buckets:
            if 0 < n_remaining <= bucket_sizes[bucket]:
                cutoffs.append(_BucketPosition(bucket, n_remaining - 1))
            n_remaining -= bucket_sizes[bucket]
    return cutoffs


def _is_before_cutoff_bucket(cutoffs: Sequence[_BucketPosition]) -> Column:
    """Return whether a row's bucket precedes the cutoff bucket of its stratum."""
    conditions = [
        f"_bucket BETWEEN {bucket >> _BUCKET_BITS << _BUCKET_BITS} AND {bucket - 1}"
        for bucket, _ in cutoffs
    ]
    return F.expr(" OR ".join(conditions) or "false")


def _is_within_cutoff(cutoffs: Sequence[_BucketPosition]) -> Column:
    """Return whether a ranked row is at or before the cutoff of its stratum."""
    conditions = [f"_bucket = {bucket} AND _rank <= {rank}" for bucket, rank in cutoffs]
    return _is_before_cutoff_bucket(cutoffs) | F.expr(
        " OR ".join(conditions) or "false"
    )


def _with_bucket_rank(
    materialized_df: DataFrame, order: Sequence[Column | str], is_large: bool
) -> DataFrame:
    """Add each row's `_rank` within its bucket, breaking ties by file name and row index."""
    indexed_df = materialized_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
    )
    if is_large:
        return with_position(
            indexed_df,
            ["_bucket", *order, "_file", "_row"],
            "_rank",
            groups=["_bucket"],
        )
    bucket_window = Window.partitionBy("_bucket").orderBy(*order, "_file", "_row")
    return indexed_df.withColumn("_rank", F.row_number().over(bucket_window) - 1)
