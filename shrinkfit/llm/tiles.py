"""Tiled cross join of each group's queries and candidates, keeping task size bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.frames import materialize_stage
from shrinkfit.operators.joins import lookup

_MAX_PARTITIONS = 200_000


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    load: Column,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to tiles, where each pair of an `is_query` row and a candidate in its group is in exactly one tile.

    `load` is the fraction of a block that a row occupies. A group's queries and candidates are each hash-partitioned
    by `id_col` into as many blocks as needed, and a tile pairs one query block with one candidate block. A group with
    no queries or no candidates produces no tiles. `df` is read more than once, so it should be materialized.
    """
    side_filters = {
        "_query_blocks": F.col("is_query"),
        "_other_blocks": ~F.col("is_query"),
    }
    block_count_exprs = [
        F.ceil(F.sum(F.when(condition, load))).alias(name)
        for name, condition in side_filters.items()
    ]
    block_counts = materialize_stage(
        df.groupBy(*group_cols)
        .agg(*block_count_exprs)
        .dropna(subset=list(side_filters))
    )
    n_tiles = (
        block_counts.selectExpr("sum(_query_blocks * _other_blocks)").first()[0] or 1
    )

    replicated = lookup(df, block_counts, group_cols, "inner").selectExpr(
        "*",
        f"pmod(xxhash64({id_col}), if(is_query, _query_blocks, _other_blocks)) AS _own",
        "explode(sequence(0L, if(is_query, _other_blocks, _query_blocks) - 1)) AS _facing",
    )
    tile_id = F.expr(
        "if(is_query, _own * _other_blocks + _facing, _facing * _other_blocks + _own)"
    )
    tiles = replicated.select(*df.columns, tile_id.alias("tile"))
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    tiles = tiles.repartition(min(2 * n_tiles, _MAX_PARTITIONS), *group_cols, "tile")
    return tiles.groupBy(*group_cols, "tile").applyInArrow(
        lambda table: kernel(table), schema
    )
