"""Hard negative mining: build (anchor, positive, negative) triplets for contrastive training.

A positive is a similar row with the anchor's label, and a hard negative is an almost as similar row with another label.

Vectors are quantized to integers, so scores are exact and ties are reproducible on any machine. Anchors are scored
against candidates in tiles, using Strassen matrix multiplication. The first pass buckets rows by label and keeps a
top-k heap of positives per anchor. Each positive then defines a score window, and the second pass keeps a top-k heap
per window. Heaps are merged within each task and then across tasks, so the full score matrix is never shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import offsets_of, run_offsets
from shrinkfit.llm.frames import bucket_count, materialize_stage
from shrinkfit.llm.strassen import strassen_product
from shrinkfit.llm.texts import flatten_struct_lists
from shrinkfit.llm.tiles import map_tiles
from shrinkfit.operators.joins import lookup
from shrinkfit.operators.ordering import top_k_per_group

BLOCK_COMPONENTS = 1 << 20

_MAX_SCORE = 2**62
_ANCHORS_PER_PRODUCT = 256
_CANDIDATES_PER_PRODUCT = 512
# Size of a row in a block excluding its vector, measured in vector components.
_ROW_OVERHEAD = 8
_WINDOWS_TYPE = "array<struct<slot: int, low: bigint, high: bigint>>"
_HEAPS_SCHEMA = "anchor_id bigint, slot bigint, id bigint, score bigint"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """For each anchor and each of its top positives, find the top negatives within the positive's score window.

    Reads `vec_id`, `embedding` and `label`. Each component x is quantized to floor(scale * x), and a row's score is its
    inner product with the anchor. Rows are ranked by descending score, with ties broken by ascending id. Positives are
    the other rows with the anchor's label, and negatives are rows with any other label. `window_percent` gives the
    inclusive bounds of the window as percentages of the positive's score, so the window is empty if that score is below
    zero. Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.

    A row is ignored if its id, label or vector is null, or if a component is null, non-finite or exceeds 62 bits after
    scaling. Rows are deduplicated by id, keeping the smallest label and vector. Two vectors aren't compared if their
    lengths differ or their inner product could exceed 62 bits. Each task holds two blocks of about `block_components`
    vector components.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "mining needs a positive, a negative and a window within 0 to 100 percent"
        )
    quantized = materialize_stage(_quantize_vectors(vectors, is_anchor, scale))
    row_size = F.col("width") + _ROW_OVERHEAD
    top_k = partial(_top_k_in_windows, load=row_size / block_components)

    n_buckets = bucket_count(
        quantized, quantized.agg(F.sum(row_size)).first()[0] or 0, block_components
    )
    by_label = quantized.withColumn(
        "bucket", F.pmod(F.xxhash64("label"), F.lit(n_buckets))
    )
    full_range = F.array(F.struct(F.lit(0), F.lit(-_MAX_SCORE), F.lit(_MAX_SCORE)))
    positives = top_k(
        by_label.filter("is_anchor").withColumn("windows", full_range),
        by_label,
        True,
        n_positives,
    )
    positives = materialize_stage(
        positives.selectExpr(
            "anchor_id", "place AS slot", "id AS positive_id", "score AS positive_score"
        )
    )

    low, high = (
        f"CAST(positive_score AS decimal(20)) * {percent} / 100"
        for percent in window_percent
    )
    windows = F.expr(
        f"collect_list(struct(slot, ceil({low}), floor({high}))) AS windows"
    )
    windows = materialize_stage(
        positives.groupBy(F.col("anchor_id").alias("id")).agg(windows)
    )
    single_bucket = quantized.withColumn("bucket", F.lit(0))
    negatives = top_k(
        lookup(single_bucket.filter("is_anchor"), windows, ["id"], "inner"),
        single_bucket,
        False,
        n_negatives,
    )

    return lookup(
        materialize_stage(negatives), positives, ["anchor_id", "slot"], "inner"
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    df = vectors.select(F.col("vec_id").cast("bigint"), "label", scaled, is_anchor)
    df = df.toDF("id", "label", "scaled", "is_anchor").filter(
        "id IS NOT NULL AND label IS NOT NULL"
    )
    valid_df = df.filter(F.forall("scaled", lambda x: F.abs(x) < _MAX_SCORE))
    row = F.struct(
        "label",
        F.transform("scaled", lambda x: F.floor(x)).alias("vector"),
        "is_anchor",
    )
    return (
        valid_df.groupBy("id")
        .agg(F.min(row).alias("row"))
        .select("id", "row.*", F.size("row.vector").alias("width"))
    )


def _top_k_in_windows(
    anchors: DataFrame, candidates: DataFrame, same_label: bool, k: int, load: Column
) -> DataFrame:
    """Return the top `k` candidates in each of an anchor's `windows`, with their rank in `place`.

    Only rows in the same `bucket` are compared.
    """
    common_columns = "width", "bucket", "id", "label", "vector"
    sides = [
        df.select(
            *common_columns,
            windows.cast(_WINDOWS_TYPE).alias("windows"),
            F.lit(is_query).alias("is_query"),
        )
        for df, windows, is_query in (
            (anchors, F.col("windows"), True),
            (candidates, F.lit(None), False),
        )
    ]
    kernel = partial(_search, same_label=same_label, k=k)
    heaps = map_tiles(
        DataFrame.union(*sides), ["width", "bucket"], "id", load, kernel, _HEAPS_SCHEMA
    )
    return top_k_per_group(heaps, ["anchor_id", "slot"], [F.desc("score"), "id"], k)


class _TopKHeaps:
    """The running top `k` candidates per window, best first. Empty entries hold a sentinel score below the window."""

    def __init__(self, lower_bounds: np.ndarray, k: int):
        self.scores = np.repeat(lower_bounds[:, None] - 1, k, axis=1)
        self.ids = np.zeros((len(lower_bounds), k), np.int64)

    def merge(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge new candidates into the heaps. The input must be sorted by window."""
        k = self.ids.shape[1]
        offsets = run_offsets(windows)
        affected = windows[offsets[:-1]]
        scores = np.append(self.scores[affected], scores)
        ids = np.append(self.ids[affected], ids)
        order = np.lexsort((ids, -scores, np.append(np.repeat(affected, k), windows)))
        top_k_idx = order[offsets_of(np.diff(offsets) + k)[:-1, None] + np.arange(k)]
        self.scores[affected], self.ids[affected] = scores[top_k_idx], ids[top_k_idx]


def _search(tile: pa.Table, same_label: bool, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = np.asarray(tile["id"])
    is_anchor = np.asarray(tile["is_query"])
    labels = np.asarray(tile["label"].combine_chunks().dictionary_encode().indices)
    matrix = np.asarray(pc.list_flatten(tile["vector"])).reshape(
        len(tile), tile["width"][0].as_py()
    )
    anchors = np.flatnonzero(is_anchor)
    candidates = np.flatnonzero(~is_anchor)
    window_anchors, slots, lower_bounds, upper_bounds = flatten_struct_lists(
        tile["windows"].take(anchors).combine_chunks()
    )

    heaps = _TopKHeaps(lower_bounds, k)
    for col_start in range(0, len(candidates), _CANDIDATES_PER_PRODUCT):
        columns = candidates[col_start : col_start + _CANDIDATES_PER_PRODUCT]
        transposed = np.ascontiguousarray(matrix[columns].T)
        for row_start in range(0, len(anchors), _ANCHORS_PER_PRODUCT):
            rows = anchors[row_start : row_start + _ANCHORS_PER_PRODUCT]
            scores = _compute_scores(matrix[rows], transposed)
            window_slice = slice(
                *np.searchsorted(window_anchors, [row_start, row_start + len(rows)])
            )
            scores = scores[window_anchors[window_slice] - row_start]
            # Candidates are processed in ascending id order, so one that ties with a heap's last entry cannot enter.
            windows, col_idx = np.nonzero(
                (scores > heaps.scores[window_slice, -1:])
                & (scores <= upper_bounds[window_slice, None])
            )
            anchor = anchors[window_anchors[window_slice][windows]]
            candidate = columns[col_idx]
            eligible = ((labels[anchor] == labels[candidate]) == same_label) & (
                ids[anchor] != ids[candidate]
            )
            heaps.merge(
                window_slice.start + windows[eligible],
                scores[windows, col_idx][eligible],
                ids[candidate[eligible]],
            )

    windows, ranks = np.nonzero(heaps.scores >= lower_bounds[:, None])
    key_columns = {
        "anchor_id": ids[anchors[window_anchors[windows]]],
        "slot": slots[windows],
    }
    return pa.table(
        key_columns
        | {"id": heaps.ids[windows, ranks], "score": heaps.scores[windows, ranks]}
    )


def _compute_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute `anchors @ candidates` exactly. Entries that could overflow get a sentinel score below every window."""
    scores = strassen_product(anchors, candidates)
    magnitudes = [np.abs(side, dtype=float) for side in (anchors, candidates)]
    if (
        magnitudes[0].max(initial=0) * magnitudes[1].max(initial=0) * len(candidates)
        >= _MAX_SCORE
    ):
        scores[magnitudes[0] @ magnitudes[1] >= _MAX_SCORE] = -_MAX_SCORE - 1
    return scores
