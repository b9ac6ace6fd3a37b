"""Substring deduplication: remove repeated word sequences using difference-cover anchors.

A difference cover is a set of residues modulo a period such that every residue is the difference of two members. For any
two positions, some shift smaller than the period therefore puts both in the cover. It is thus enough to hash an anchor of
`window - period + 1` words at each cover position: two identical windows, wherever they start, contain an identical
anchor at the same offset. Discarding unique anchors prunes most of the corpus. Each repeated anchor is expanded to its
surrounding windows, and each window is compared only with its first occurrence, so a passage that appears in n documents
costs O(n) rather than O(n^2).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import mix_hash, concat_ranges, rolling_hashes
from shrinkfit.llm.corpus import DOC_KEY, Corpus
from shrinkfit.llm.frames import computed, restore_columns, materialize_stage
from shrinkfit.llm.repeats import (
    SPANS_SCHEMA,
    FingerprintArrays,
    VolumeEstimate,
    find_repeated_fingerprints,
    merge_spans_by_document,
)
from shrinkfit.llm.texts import (
    SPANS_TYPE,
    Texts,
    build_span_lists,
    flatten_struct_lists,
)

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often match by chance.
_MIN_ANCHOR_WORDS = 8
_BYTES_PER_WORD = 5
_ORDER_COLUMNS = (*DOC_KEY, "place")


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start position. Windows are matched on the original input and may
    overlap. They are compared by hash, with about one false match per 10^13 windows. Words are not normalized.

    Replaces `text` with the deduplicated text; each word is removed together with its trailing whitespace. Adds `n_words`
    (before removal), `n_removed`, and `removed_spans`, the half-open ranges of removed word indices.

    A null text stays null and has zero words. Texts shorter than `window` words are unchanged. Null ids sort last, and
    ties on id are broken by text hash. Rows equal in both are treated as one document and get the same result.
    """
    if window < 1:
        raise ValueError("the window must be at least one word")
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(1, window - _MIN_ANCHOR_WORDS + 1)
    )
    corpus = Corpus(docs)

    volume = VolumeEstimate(
        corpus.n_bytes,
        corpus.n_bytes // _BYTES_PER_WORD * len(DIFFERENCE_COVERS[period]) // period,
    )
    hash_anchors = partial(_hash_anchors, window=window, period=period)
    expand_anchors = partial(_candidate_window_starts, period=period)
    candidates = materialize_stage(
        find_repeated_fingerprints(
            corpus.texts, hash_anchors, expand_anchors, SPANS_SCHEMA, volume
        )
    )

    n_windows = (
        candidates.selectExpr("inline(spans)")
        .selectExpr("sum(stop - start)")
        .first()[0]
        or 0
    )
    hash_windows = partial(_hash_windows, window=window)
    find_duplicates = partial(_duplicate_window_spans, window=window)
    volume = VolumeEstimate(corpus.n_bytes, n_windows)
    key_dtypes = {"key": np.uint64}
    removals = materialize_stage(
        find_repeated_fingerprints(
            corpus.texts_with(candidates),
            hash_windows,
            find_duplicates,
            SPANS_SCHEMA,
            volume,
            key_dtypes,
            _ORDER_COLUMNS,
        )
    )

    deduplicated = computed(
        _remove_word_spans,
        f"text string, n_words bigint, n_removed bigint, spans {SPANS_TYPE}",
        "text",
        "spans",
    )
    return restore_columns(
        corpus.rows_with(removals).withColumn("cut", deduplicated),
        text=F.when(F.col("text").isNotNull(), F.col("cut.text")),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
    )


def _hash_anchors(batch: pa.RecordBatch, window: int, period: int) -> FingerprintArrays:
    texts = Texts.of(batch["text"])
    words = texts.words()
    anchor_width = window - period + 1
    word_counts = np.diff(words.offsets)
    n_periods = np.where(
        word_counts >= window, (word_counts - anchor_width) // period + 1, 0
    )
    cover = np.array(DIFFERENCE_COVERS[period])
    rows = np.repeat(np.arange(len(word_counts)), n_periods * len(cover))
    positions = (period * concat_ranges(0, n_periods)[:, None] + cover).ravel()
    in_bounds = positions + anchor_width <= word_counts[rows]
    rows = rows[in_bounds]
    positions = positions[in_bounds]
    hashes = rolling_hashes(texts.hash_spans(words.starts, words.stops), anchor_width)
    return {
        "row": rows,
        "place": positions,
        "hash": hashes[words.offsets[rows] + positions],
    }


def _candidate_window_starts(anchors: FingerprintArrays, period: int) -> pa.Table:
    """Return the ranges of start positions of the windows that contain a repeated anchor."""
    return merge_spans_by_document(
        anchors, np.maximum(anchors["place"] - period + 1, 0), anchors["place"] + 1
    )


def _hash_windows(batch: pa.RecordBatch, window: int) -> FingerprintArrays:
    texts = Texts.of(batch["text"])
    words = texts.words()
    rows, starts, stops = flatten_struct_lists(batch["spans"])
    window_counts = (
        np.minimum(stops, np.diff(words.offsets)[rows] - window + 1) - starts
    )
    rows = np.repeat(rows, window_counts)
    positions = concat_ranges(starts, window_counts)
    word_hashes = texts.hash_spans(words.starts, words.stops)
    batch_positions = words.offsets[rows] + positions
    return {
        "row": rows,
        "place": positions,
        "hash": rolling_hashes(word_hashes, window)[batch_positions],
        "key": rolling_hashes(mix_hash(~word_hashes), window)[batch_positions],
    }


def _duplicate_window_spans(windows: FingerprintArrays, window: int) -> pa.Table:
    is_duplicate = np.any(
        [windows[name] != windows[f"first_{name}"] for name in _ORDER_COLUMNS], axis=0
    )
    duplicates = {name: windows[name][is_duplicate] for name in _ORDER_COLUMNS}
    return merge_spans_by_document(
        duplicates, duplicates["place"], duplicates["place"] + window
    )


def _remove_word_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    words = texts.words()
    rows, starts, stops = flatten_struct_lists(batch["spans"])
    word_starts = np.append(words.starts, len(texts.data))
    byte_starts = word_starts[words.offsets[rows] + starts]
    byte_stops = np.minimum(
        word_starts[words.offsets[rows] + stops], texts.offsets[rows + 1]
    )
    return pa.record_batch(
        {
            "text": texts.without(rows, byte_starts, byte_stops).to_arrow(pa.string()),
            "n_words": np.diff(words.offsets),
            "n_removed": np.bincount(rows, stops - starts, len(batch)).astype(np.int64),
            "spans": build_span_lists(rows, starts, stops, len(batch)),
        }
    )
