"""Partition vectors into task-sized blocks by a dual-tree traversal of a cover tree's upper levels, stored as tables.

All vectors of the same dimension start in one cell. At each level, large cells are split around well-separated
centres, and each pair of cells is replaced by the pairs of their children that can't be pruned by covering radius.
Centres are chosen from a bounded sample of each cell, which affects performance but not results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    cosine_to_distance,
    normalize_rows,
)
from shrinkfit.llm.frames import materialize_stage
from shrinkfit.operators.joins import lookup, lookup_all, union_all
from shrinkfit.operators.ordering import top_k_per_group

BLOCK_KEY = ("cell", "block")

_MEMBER_COLUMNS = ("node", "copies", "vector", "width")
_ASSIGNMENT_SCHEMA = "node bigint, copies bigint, vector array<double>, width int, cell bigint, child bigint, gap double"
_CENTRES_SCHEMA = "cell bigint, child bigint, vector array<double>"
_MAX_BLOCK_VALUES = 1 << 20
_MAX_BLOCKS_PER_CELL = 4
_SAMPLE_PER_CENTRE = 8


class BlockingLimits(NamedTuple):
    """Partitioning limits. These don't affect results: a cell that stays large is hash-partitioned into blocks."""

    block_vectors: int = 8192
    children: int = 64
    levels: int = 6


class VectorBlocks(NamedTuple):
    """`members` holds the vectors with their `BLOCK_KEY`. `meetings` has one row per block for each candidate `pair` of
    blocks that may contain nearby vectors. Every block is also paired with itself, in a single row.
    """

    members: DataFrame
    meetings: DataFrame


def partition_into_blocks(
    nodes: DataFrame, reach: float, limits: BlockingLimits
) -> VectorBlocks:
    """Partition a materialized table of `node`, `copies`, `vector` and its `width` into blocks, so that any two vectors
    within distance `reach` after normalization fall in a candidate block pair."""
    levels = [
        nodes.select(*_MEMBER_COLUMNS, F.col("width").cast("bigint").alias("cell"))
    ]
    roots = levels[0].groupBy("cell").agg(_n_blocks(limits))
    cells = materialize_stage(
        roots.selectExpr("*", "1D AS radius", "array_repeat(0D, int(cell)) AS centre")
    )
    pairs = cells.selectExpr("cell", "cell AS other_cell")

    # Nothing can be pruned in a cell whose vectors are all within `reach` of each other.
    should_split = (F.col("blocks") > _MAX_BLOCKS_PER_CELL) & (
        F.col("radius") > reach / 2 + DISTANCE_TOLERANCE
    )
    while len(levels) <= limits.levels and cells.filter(should_split).count():
        members, children = _split_cells(levels[-1], cells.filter(should_split), limits)
        levels.append(members)
        cells = materialize_stage(
            children.unionByName(
                cells.filter(~should_split).withColumn("parent", F.col("cell"))
            )
        )
        pairs = materialize_stage(_expand_candidate_pairs(pairs, cells, reach))

    members = _assign_blocks(union_all(levels), cells).select(
        "node", "copies", "vector", *BLOCK_KEY
    )
    return VectorBlocks(
        members,
        materialize_stage(
            _build_block_pairs(
                materialize_stage(members.select(*BLOCK_KEY).distinct()), pairs
            )
        ),
    )


def vectors_to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix with one row per vector."""
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _n_blocks(limits: BlockingLimits) -> Column:
    required_blocks = F.greatest(
        F.count("*") / limits.block_vectors, F.sum("width") / _MAX_BLOCK_VALUES
    )
    return F.ceil(required_blocks).alias("blocks")


def _assign_blocks(members: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the members of the given cells, each assigned by hash to a `block` among its cell's `blocks`."""
    cell_members = lookup(members, cells.select("cell", "blocks"), ["cell"], "inner")
    return cell_members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _split_cells(
    members: DataFrame, cells: DataFrame, limits: BlockingLimits
) -> tuple[DataFrame, DataFrame]:
    """Split the given cells. Return the reassigned members, and the child cells with their `parent`."""
    blocked_members = _assign_blocks(members, cells)
    sample = top_k_per_group(
        blocked_members,
        ["cell"],
        [F.xxhash64("node", "cell")],
        _SAMPLE_PER_CENTRE * limits.children,
    )
    centres = materialize_stage(
        sample.groupBy("cell").applyInArrow(
            lambda cell_sample: _choose_centres(cell_sample, limits), _CENTRES_SCHEMA
        )
    )

    blocks = _repartition_across_tasks(
        cells.selectExpr("cell", "explode(sequence(0, blocks - 1)) AS block")
    )
    members_and_centres = blocked_members.unionByName(
        lookup(blocks, centres, ["cell"], "inner"), allowMissingColumns=True
    )
    child_cell_id = F.xxhash64("cell", "child").alias("cell")
    assigned = materialize_stage(
        members_and_centres.groupBy(*BLOCK_KEY)
        .applyInArrow(_assign_nearest_centre, _ASSIGNMENT_SCHEMA)
        .select(*_MEMBER_COLUMNS, child_cell_id, "gap")
    )

    child_stats = assigned.groupBy("cell").agg(
        _n_blocks(limits), F.max("gap").alias("radius")
    )
    child_centres = centres.select(
        F.col("cell").alias("parent"), F.col("vector").alias("centre"), child_cell_id
    )
    return assigned.drop("gap"), lookup(child_stats, child_centres, ["cell"])


def _expand_candidate_pairs(
    pairs: DataFrame, cells: DataFrame, reach: float
) -> DataFrame:
    """Expand cell pairs into the child pairs that are still within `reach`. An unsplit cell is its own child."""
    balls = cells.select("parent", F.struct("cell", "radius", "centre"))
    lookups = [
        (balls.toDF("cell", "ours"), ["cell"]),
        (balls.toDF("other_cell", "theirs"), ["other_cell"]),
    ]
    squared_diffs = F.zip_with(
        "ours.centre", "theirs.centre", lambda a, b: (a - b) * (a - b)
    )
    centre_distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    )
    child_pairs = lookup_all(_repartition_across_tasks(pairs), lookups, "inner")
    candidate_pairs = child_pairs.filter(
        centre_distance - F.col("ours.radius") - F.col("theirs.radius")
        <= reach + DISTANCE_TOLERANCE
    )
    return candidate_pairs.selectExpr("ours.cell AS cell", "theirs.cell AS other_cell")


def _build_block_pairs(blocks: DataFrame, cell_pairs: DataFrame) -> DataFrame:
    block_pairs = lookup(
        _repartition_across_tasks(blocks), cell_pairs, ["cell"], "inner"
    )
    block_pairs = lookup(
        block_pairs, blocks.toDF("other_cell", "other_block"), ["other_cell"], "inner"
    )
    left_key = F.concat_ws(".", *BLOCK_KEY)
    right_key = F.concat_ws(".", "other_cell", "other_block")
    return block_pairs.select(
        *BLOCK_KEY,
        F.concat_ws(
            " ", F.least(left_key, right_key), F.greatest(left_key, right_key)
        ).alias("pair"),
    )


def _repartition_across_tasks(df: DataFrame) -> DataFrame:
    """Repartition a few rows that are each expensive to process. Based on size, Spark would put them in one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns
    )


def _choose_centres(sample: pa.Table, limits: BlockingLimits) -> pa.Table:
    """Choose up to 25% more centres than the cell has blocks, using farthest-first traversal."""
    max_centres = min(limits.children, 5 * sample["blocks"][0].as_py() // 4)
    points = normalize_rows(
        vectors_to_matrix(
            sample.sort_by("place")["vector"][: _SAMPLE_PER_CENTRE * max_centres]
        )
    )
    centre_indices = [0]
    max_cosines = points @ points[0]
    while (
        len(centre_indices) < max_centres
        and cosine_to_distance(max_cosines.min()) > DISTANCE_TOLERANCE
    ):
        centre_indices.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, points @ points[centre_indices[-1]])
    child_ids = np.arange(len(centre_indices))
    return pa.table(
        {
            "cell": sample["cell"].take(child_ids),
            "child": child_ids,
            "vector": list(points[centre_indices]),
        }
    )


def _assign_nearest_centre(offers: pa.Table) -> pa.Table:
    """Assign each block member to its nearest centre. In `offers`, centres are the rows with a non-null `child`."""
    points = normalize_rows(vectors_to_matrix(offers["vector"]))
    is_member = offers["child"].is_null().to_numpy()
    cosines = points[is_member] @ points[~is_member].T
    assigned = offers.select([*_MEMBER_COLUMNS, "cell"]).filter(is_member)
    assigned = assigned.append_column(
        "child", offers["child"].drop_null().take(cosines.argmax(axis=1))
    )
    return assigned.append_column(
        "gap", pa.array(cosine_to_distance(cosines.max(axis=1)))
    )
