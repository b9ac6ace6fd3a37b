"""Benchmark decontamination: find benchmark passages in a corpus so that a model isn't trained on its test data.

The benchmark is split into shards of bounded size. Each shard is sent to every task, where its word windows become the
patterns of a Wu-Manber search. A single-shard benchmark needs one pass over the corpus and no shuffle. Each additional
shard needs another pass, which materializes only its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import (
    merge_spans,
    segment_ids_at,
    concat_ranges,
    iter_range_chunks,
    run_start_mask,
    run_offsets,
)
from shrinkfit.llm.frames import (
    computed,
    restore_columns,
    stash_columns,
    materialize_stage,
)
from shrinkfit.llm.texts import SPANS_TYPE, build_span_lists, flatten_struct_lists
from shrinkfit.llm.wu_manber import PhraseTable, HashedWords
from shrinkfit.operators.joins import lookup, union_all
from shrinkfit.operators.ordering import with_running_totals

SHARD_BYTES = 16 << 20

_BYTES_PER_ITEM = 8
_ITEMS_PER_STEP = 1 << 20
_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find every run of `window` consecutive words, anywhere in a text, that also occurs in a benchmark item.

    The benchmark has the columns `item_id` and `text`. Words are runs of digits, ASCII letters (case-insensitive) and
    non-ASCII characters, so differences in whitespace and punctuation don't prevent a match. An item shorter than
    `window` words is treated as one window, and an item with no words matches nothing. A null text has no words.

    Adds `n_words`; `n_hit`, the number of words covered by any match; `hit_spans`, the UTF-8 byte ranges of the
    matches; and `item_ids`, the distinct ids of the matched items as sorted strings. An item with a null id counts
    towards the hits but isn't listed, and rows with the same id are one item. Only a document's text is read, so its id
    and duplicate rows don't affect the result. A task needs memory of about 15 times the size of its shard plus its
    longest text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    *prior_shards, last_shard = _shard_benchmark(benchmark, shard_bytes)
    null_columns = {
        "known_spans": F.lit(None).cast(SPANS_TYPE),
        "known_ids": F.lit(None).cast("array<string>"),
    }
    df = stash_columns(docs, text=F.col("text").cast("string"), **null_columns)
    if prior_shards:
        df = df.withColumn("digest", F.unhex(F.sha2("text", 256)))
        shard_hits = (
            df.select("digest", _match_shard(shard, window)).filter("found.n_hit > 0")
            for shard in prior_shards
        )
        prior_hits = (
            union_all(materialize_stage(hits.distinct()) for hits in shard_hits)
            .groupBy("digest")
            .agg(
                F.flatten(F.collect_list("found.hit_spans")).alias("known_spans"),
                F.flatten(F.collect_list("found.item_ids")).alias("known_ids"),
            )
        )
        df = lookup(df.drop(*null_columns), materialize_stage(prior_hits), ["digest"])

    df = df.select("*", _match_shard(last_shard, window)).select("*", "found.*")
    item_ids = F.sort_array(
        F.array_union("item_ids", F.coalesce("known_ids", "item_ids"))
    )
    return restore_columns(df, "n_words", "n_hit", "hit_spans", item_ids=item_ids)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.0
) -> DataFrame:
    """Keep the rows in which at most `max_share` of the words match the benchmark, preserving the input schema."""
    annotated = find_contamination(
        stash_columns(docs, text=F.col("text")), benchmark, window
    )
    return restore_columns(
        annotated.filter(F.col("n_hit") <= max_share * F.col("n_words"))
    )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more shards, each exceeding `shard_bytes` by at most one item."""
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).filter("text != ''")
    size = F.expr(
        f"{_BYTES_PER_ITEM}L + octet_length(text) + coalesce(octet_length(item_id), 0)"
    )
    if (items.agg(F.sum(size)).first()[0] or 0) <= shard_bytes:
        return [items]
    with_offsets = with_running_totals(
        items.distinct().withColumn("turn", F.xxhash64("*")),
        [],
        ["turn"],
        {"before": size},
    )
    items = materialize_stage(
        with_offsets.selectExpr("item_id", "text", f"before div {shard_bytes} AS shard")
    )
    return [
        items.filter(F.col("shard") == shard)
        for (shard,) in sorted(items.select("shard").distinct().collect())
    ]


def _match_shard(shard: DataFrame, window: int) -> Column:
    return computed(
        _BenchmarkShard(shard.toArrow(), window).search,
        _MATCH_SCHEMA,
        "text",
        "known_spans",
    ).alias("found")


class _WindowIndex(NamedTuple):
    """An inverted index from the distinct windows of one width to the benchmark items that contain them.

    `offsets` holds the start of each window's posting list in `items`.
    """

    table: PhraseTable
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, items: np.ndarray, width: int) -> _WindowIndex:
        counts = np.diff(words.offsets)[items] - width + 1
        starts = concat_ranges(words.offsets[items], counts)
        items = np.repeat(items, counts)
        hashes = words.hash_runs(starts, width)
        order = np.argsort(hashes, kind="stable")
        order = order[run_start_mask(hashes[order], items[order])]
        offsets = run_offsets(hashes[order])
        return cls(
            PhraseTable(words, starts[order[offsets[:-1]]], width),
            items[order],
            offsets,
        )

    def items_in(
        self, text_ids: np.ndarray, window_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Expand (text, window) matches into (text, item) pairs, each packed as `text << 32 | item`."""
        text_ids, window_ids = np.divmod(
            np.unique(text_ids << 32 | window_ids), 1 << 32
        )
        starts = self.offsets[window_ids]
        for match_idx, posting_idx in iter_range_chunks(
            starts, self.offsets[window_ids + 1] - starts, _ITEMS_PER_STEP
        ):
            yield np.unique(text_ids[match_idx] << 32 | self.items[posting_idx])


class _BenchmarkShard:
    """A shard of benchmark items. Its indexes are several times larger than the items, so each task builds its own."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].combine_chunks()
        self.texts = items["text"]
        self.window = window

    @cached_property
    def windows(self) -> list[_WindowIndex]:
        words = HashedWords.of(self.texts)
        widths = np.minimum(np.diff(words.offsets), self.window)
        return [
            _WindowIndex.of(words, np.flatnonzero(widths == width), width)
            for width in set(widths.tolist()) - {0}
        ]

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Match each `text` against this shard and merge in the `known_spans` from other shards."""
        words = HashedWords.of(batch["text"])
        spans = [flatten_struct_lists(batch["known_spans"])]
        pairs = [np.empty(0, np.int64)]
        text_offsets = words.texts.offsets
        for index in self.windows:
            first_words, window_ids = index.table.search(words)
            text_ids, last_words = (
                segment_ids_at(words.offsets, first_words),
                first_words + index.table.width - 1,
            )
            spans.append(
                (
                    text_ids,
                    words.starts[first_words] - text_offsets[text_ids],
                    words.stops[last_words] - text_offsets[text_ids],
                )
            )
            pairs += index.items_in(text_ids, window_ids)

        text_ids, starts, stops = merge_spans(*map(np.concatenate, zip(*spans)))
        start_words, stop_words = (
            np.searchsorted(words.starts, text_offsets[text_ids] + bound)
            for bound in (starts, stops)
        )
        matched_texts, items = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
        item_ids = self.ids.take(items)
        id_offsets = np.searchsorted(
            matched_texts[np.asarray(item_ids.is_valid())], np.arange(len(batch) + 1)
        )
        return pa.record_batch(
            {
                "n_words": np.diff(words.offsets),
                "n_hit": np.bincount(
                    text_ids, stop_words - start_words, len(batch)
                ).astype(np.int64),
                "hit_spans": build_span_lists(text_ids, starts, stops, len(batch)),
                "item_ids": pa.ListArray.from_arrays(
                    pa.array(id_offsets, pa.int32()), item_ids.drop_null()
                ),
            }
        )
