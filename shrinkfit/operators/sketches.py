"""Approximate algorithms with known error bounds: Bloom filters, heavy hitters and bootstrap intervals."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import lookup_all
from shrinkfit.sources.outputs import OutputFolder

# 20 bits per level, in blocks of eight 64-bit words, gives a false positive rate of about 0.03%.
_BITS_PER_LEVEL = 20
_WORDS_PER_BLOCK = 8

# Sketches are first merged in this many groups, so that no task has to merge one from every input partition.
_MERGE_GROUPS = 256

# Cap on bootstrap weights. A Poisson(1) draw exceeds this with a probability of about 1e-8.
_MAX_COPIES = 10


@dataclass(frozen=True)
class LevelBloomFilter:
    """One split-block Bloom filter per column, with no false negatives.

    Each level sets one bit in each word of one block. Blocks are stored as DataFrame rows, so a filter is built with a
    regular aggregation and has no size limit.
    """

    n_blocks: Mapping[str, int]
    tables: Mapping[str, DataFrame]

    @staticmethod
    def build(df: DataFrame, columns: Sequence[str]) -> LevelBloomFilter:
        distinct_counts = df.agg(
            *[F.approx_count_distinct(quoted(column)) for column in columns]
        ).first()
        n_blocks = {
            column: n * _BITS_PER_LEVEL // (64 * _WORDS_PER_BLOCK) + 1
            for column, n in zip(columns, distinct_counts)
        }
        tables = {}
        for column in columns:
            word_aggs = [
                F.expr(f"bit_or(shiftleft(1L, {bit})) AS word{word}")
                for word, bit in enumerate(_bit_masks_sql("_level"))
            ]
            hashed_df = df.withColumns(
                _bloom_hash_columns(column, n_blocks[column], "_level")
            )
            tables[column] = hashed_df.groupBy(
                F.col("_level_block").alias("block")
            ).agg(*word_aggs)
        return LevelBloomFilter(n_blocks, tables)

    def screen(self, df: DataFrame, output_col: str = "maybe_covered") -> DataFrame:
        """Add a flag that is false only if one of the row's levels is definitely not in the filter."""
        hash_cols, lookups, bit_checks = {}, [], []
        for i, (column, table) in enumerate(self.tables.items()):
            prefix, word_cols = f"_level{i}", [
                f"_level{i}_word{word}" for word in range(_WORDS_PER_BLOCK)
            ]
            hash_cols |= _bloom_hash_columns(column, self.n_blocks[column], prefix)
            lookups.append(
                (table.toDF(f"{prefix}_block", *word_cols), [f"{prefix}_block"])
            )
            bit_checks += [
                f"shiftright({word}, {bit})"
                for word, bit in zip(word_cols, _bit_masks_sql(prefix))
            ]
        might_contain = F.expr(f"({' & '.join(bit_checks)} & 1) <=> 1")
        return lookup_all(df.withColumns(hash_cols), lookups).select(
            *map(quoted, df.columns), might_contain.alias(output_col)
        )

    def save(
        self, folder: OutputFolder, name: str = "level_filter"
    ) -> LevelBloomFilter:
        """Publish the filter as a single new version and return it reloaded from storage."""
        folder.publish_bundle(name, self.tables, self.n_blocks)
        return LevelBloomFilter.load(folder, name)

    @staticmethod
    def load(folder: OutputFolder, name: str = "level_filter") -> LevelBloomFilter:
        tables, n_blocks = folder.read_bundle(name)
        return LevelBloomFilter(n_blocks, tables)


def _bloom_hash_columns(column: str, n_blocks: int, prefix: str) -> dict[str, Column]:
    """Return a level's block index and two 32-bit hashes for its bits. Hashing as a string suits any integer type."""
    digest_sql = f"xxhash64(string({quoted(column)}))"
    return {
        f"{prefix}_block": F.expr(f"pmod({digest_sql}, {n_blocks})"),
        f"{prefix}_hash0": F.expr(f"hash({digest_sql})"),
        f"{prefix}_hash1": F.expr(f"hash(~{digest_sql})"),
    }


def _bit_masks_sql(prefix: str) -> list[str]:
    """Return SQL for a level's bit position in each word of its block. Shifts use only a position's lowest six bits."""
    return [
        f"shiftright({prefix}_hash{word % 2}, {6 * (word // 2)})"
        for word in range(_WORDS_PER_BLOCK)
    ]


def find_heavy_hitters(
    df: DataFrame, factor_columns: Mapping[str, str], share: float
) -> DataFrame:
    """Return `factor`, `level_id`, `approx_n` and `n_total` for each level with roughly `share` of the rows or more.

    Builds one frequent-items sketch per column in a single pass, with no shuffle by level. The estimation error is less
    than a third of `share` times the row count. All columns must have the same type.
    """
    top_k = math.ceil(2 / share)
    max_items_tracked = 8 * top_k
    sketch_cols = [f"_sketch{i}" for i in range(len(factor_columns))]
    partial_df = (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.expr("count(*) AS n"),
            *[
                F.expr(
                    f"approx_top_k_accumulate({quoted(column)}, {max_items_tracked}) AS {sketch_col}"
                )
                for sketch_col, column in zip(sketch_cols, factor_columns.values())
            ],
        )
    )
    top_k_exprs = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_items_tracked}), {top_k})"
        )
        for name in sketch_cols
    ]
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.sum("n").alias("n_total"),
        F.map_from_arrays(F.lit(list(factor_columns)), F.array(*top_k_exprs)).alias(
            "tops"
        ),
    )
    levels_df = merged_df.selectExpr(
        "n_total", "explode(tops) AS (factor, top)"
    ).selectExpr("*", "inline(top)")
    return levels_df.filter(F.col("count") >= share * F.col("n_total")).selectExpr(
        "factor", "item AS level_id", "count AS approx_n", "n_total"
    )


def bootstrap_rmse(
    df: DataFrame,
    key: str,
    error_col: str,
    n_resamples: int,
    confidence: float,
    seed: int = 1,
) -> DataFrame:
    """Return one row with `n`, the exact `rmse`, and the percentile interval from `rmse_low` to `rmse_high`.

    Uses a Poisson bootstrap: in each resample, a row's weight is derived from a hash of its unique key. This amounts to
    sampling about n rows with replacement, but is deterministic, takes one pass and shuffles one row per resample and task.
    """
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(k) for k in range(_MAX_COPIES)
    )
    weight_sql = " + ".join(
        f"int(luck > {int((probability - 0.5) * 2**64)}L)"
        for probability in poisson_cdf
    )
    # Resample 0 is the original data, with every row weighted 1.
    resamples_df = (
        df.selectExpr(
            f"xxhash64({quoted(key)}, {seed}) AS digest",
            f"pow({quoted(error_col)}, 2) AS square",
        )
        .selectExpr("*", f"explode(sequence(0, {n_resamples})) AS resample")
        .selectExpr("*", "xxhash64(digest, resample) AS luck")
        .selectExpr(
            "resample", "square", f"if(resample = 0, 1, {weight_sql}) AS copies"
        )
        .groupBy("resample")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr("sqrt(try_divide(sum(copies * square), sum(copies))) AS rmse"),
        )
    )
    resampled_rmse = F.when(F.col("resample") > 0, F.col("rmse"))
    tail_prob = (1 - confidence) / 2
    return resamples_df.agg(
        F.expr("coalesce(max(if(resample = 0, n, NULL)), 0) AS n"),
        F.expr("max(if(resample = 0, rmse, NULL)) AS rmse"),
        F.percentile(resampled_rmse, tail_prob).alias("rmse_low"),
        F.percentile(resampled_rmse, 1 - tail_prob).alias("rmse_high"),
    )
