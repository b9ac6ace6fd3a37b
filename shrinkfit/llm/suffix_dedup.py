"""Exact substring deduplication using per-shard suffix arrays that are merged across shards.

Every fixed-length substring has a *seed*: a minimizer about half its length, selected by hashing its content only.
Equal substrings have equal seeds, and adjacent substrings usually share one.

1. Text whose seeds occur only once cannot contain duplicates and is not indexed. The remaining candidate passages are
   packed into shards, with similar passages colocated.
2. A suffix array and an LCP array are built for each shard to find the duplicates within it. The result is a sorted
   run of distinct substrings, so a passage with millions of copies is emitted only once per shard. Substrings whose
   seed occurs in no other shard need no further processing.
3. The runs are partitioned into buckets by seed, along with the bytes they reference, and the runs from all shards are
   merged by binary search. If a hot seed makes a bucket too large, or far larger than the others, the bucket is split
   further by a hash of the whole substring.

Hashes are only used to decide which substrings are compared. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import (
    merge_spans,
    mix_hash,
    offsets_of,
    segment_ids_at,
    concat_ranges,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from shrinkfit.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, Corpus
from shrinkfit.llm.frames import (
    split_batches,
    bucket_count,
    computed,
    restore_columns,
    materialize_stage,
)
from shrinkfit.llm.repeats import (
    FingerprintArrays,
    VolumeEstimate,
    find_repeated_fingerprints,
    number_documents,
)
from shrinkfit.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from shrinkfit.llm.texts import (
    SPANS_TYPE,
    Texts,
    uint64_windows,
    build_struct_lists,
    build_span_lists,
    flatten_struct_lists,
)
from shrinkfit.operators.joins import lookup
from shrinkfit.sources.scratch import materialize_and_clean_up

_MIN_LENGTH, _MAX_LENGTH = 16, 10_000
_STARTS_PER_PASSAGE = 1 << 15
_SEED_CHUNK = 1 << 15
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_PLACE_BYTES, _START_BYTES = 32, 4
_MAX_TIMES_MEAN_BUCKET = 3

_SEEDS_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, seeds array<struct<start: int, stop: int, count: bigint>>"
)
_PASSAGES_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, text binary, seed_counts array<bigint>, likeness bigint"
_PLACES_TYPE = (
    "array<struct<doc: bigint, variant: bigint, start: bigint, stop: bigint>>"
)
_RUNS_SCHEMA = f"bucket bigint, places {_PLACES_TYPE}, text binary, starts binary"
_SETTLED, _NO_STRING = -1, -2


class SuffixDedupLimits(NamedTuple):
    """Shard and bucket size limits. These only affect partitioning, not results."""

    shard_bytes: int = 1 << 19
    bucket_strings: int = 500_000


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, limits: SuffixDedupLimits = SuffixDedupLimits()
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings are matched
    against the original input, may overlap and never cross document boundaries. Adds `kept_bytes` (binary, because a
    removal can split a character), `n_bytes` (before removal), `n_removed`, and `removed_spans`, the maximal
    contiguous ranges of removed bytes.

    Null text is treated as empty, and text shorter than `length` is unchanged. Null ids sort last, and ties on id are
    broken by a hash of the text. Rows with the same id and hash are treated as one document and get the same result.
    """
    if not _MIN_LENGTH <= length <= _MAX_LENGTH:
        raise ValueError(
            f"the length must be from {_MIN_LENGTH} to {_MAX_LENGTH} bytes"
        )
    corpus = Corpus(docs)
    duplicate_spans = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_repeated_spans(
            _find_candidate_passages(corpus, length), length, limits
        ),
    )

    removal_col = computed(
        _remove_byte_spans,
        f"kept binary, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}",
        "text",
        "spans",
    )
    return restore_columns(
        corpus.rows_with(duplicate_spans).withColumn("cut", removal_col),
        kept_bytes=F.col("cut.kept"),
        n_bytes=F.col("cut.n_bytes"),
        n_removed=F.col("cut.n_removed"),
        removed_spans=F.col("cut.spans"),
    )


def _find_candidate_passages(corpus: Corpus, length: int) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> FingerprintArrays:
        return _compute_seeds(Texts.of(batch["text"]), length)

    volume = VolumeEstimate(corpus.n_bytes, 4 * corpus.n_bytes // length)
    fields = {"n_strings": np.uint16}
    repeated_seeds = materialize_stage(
        find_repeated_fingerprints(
            corpus.texts,
            compute_fingerprints,
            _group_seeds_by_document,
            _SEEDS_SCHEMA,
            volume,
            fields,
        )
    )
    return materialize_stage(
        corpus.texts_with(repeated_seeds).mapInArrow(
            partial(_extract_passages, length=length), _PASSAGES_SCHEMA
        )
    )


def _find_repeated_spans(
    passages: DataFrame, length: int, limits: SuffixDedupLimits
) -> DataFrame:
    n_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = bucket_count(passages, n_bytes, limits.bucket_strings)
    sort_keys = ("likeness", *DOC_KEY, "start")
    tasks = bucket_count(passages, n_bytes, 64 * limits.shard_bytes)
    shards = passages.repartitionByRange(tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    index_fn = partial(
        _index_shards, length=length, shard_bytes=limits.shard_bytes, buckets=buckets
    )
    indexed = materialize_stage(shards.mapInArrow(index_fn, _RUNS_SCHEMA))

    runs = _split_skewed_buckets(
        indexed.filter(F.col("bucket") != _SETTLED),
        length,
        buckets,
        limits.bucket_strings,
    )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_bucket_runs(
            batches, length, max_bytes=limits.bucket_strings * 32
        )

    by_bucket = _deal_to_tasks(runs, buckets, tasks).groupBy("task", "bucket")
    cross_shard_spans = materialize_stage(
        by_bucket.applyInArrow(merge_bucket, f"places {_PLACES_TYPE}")
    )
    spans = (
        indexed.filter(F.col("bucket") == _SETTLED)
        .select("places")
        .union(cross_shard_spans)
        .selectExpr("inline(places)")
    )
    return spans.groupBy(*DOC_KEY).agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )


def _split_skewed_buckets(
    runs: DataFrame, length: int, buckets: int, max_strings: int
) -> DataFrame:
    """Split each skewed bucket into sub-buckets no larger than the mean bucket size."""
    n_strings = F.sum(F.length("starts")) / _START_BYTES
    n_bytes = F.sum(
        F.length("text") + F.length("starts") + _PLACE_BYTES * F.size("places")
    )
    bucket_sizes = materialize_stage(
        runs.groupBy("bucket").agg(
            n_strings.alias("n_strings"), n_bytes.alias("n_bytes")
        )
    )
    mean_bytes = (bucket_sizes.agg(F.sum("n_bytes")).first()[0] or 1) / buckets
    is_skewed = (F.col("n_strings") > max_strings) | (
        F.col("n_bytes") > _MAX_TIMES_MEAN_BUCKET * mean_bytes
    )
    if bucket_sizes.filter(is_skewed).isEmpty():
        return runs

    # Adjacent substrings hash to different sub-buckets, so each needs its own copy of its bytes and location.
    strings_per_split = max(
        min(mean_bytes / (length + _PLACE_BYTES + _START_BYTES), max_strings / 2), 1
    )
    n_splits = F.ceil(F.col("n_strings") / strings_per_split).alias("parts")
    skewed_buckets = bucket_sizes.filter(is_skewed).select("bucket", n_splits)
    split_fn = partial(_split_runs, length=length, buckets=buckets)
    return lookup(runs, skewed_buckets, ["bucket"], "anti").unionByName(
        lookup(runs, skewed_buckets, ["bucket"], "inner").mapInArrow(
            split_fn, _RUNS_SCHEMA
        )
    )


def _deal_to_tasks(runs: DataFrame, buckets: int, tasks: int) -> DataFrame:
    """Assign buckets and their sub-buckets to tasks round-robin, since hash partitioning distributes them unevenly."""
    task_id = F.expr(f"int((bucket % {buckets} + bucket div {buckets}) % {tasks})")
    return runs.withColumn("task", task_id).repartitionById(tasks, "task")


class _PassageShard(NamedTuple):
    """Concatenated passages, with the source document and start offset of each."""

    texts: Texts
    doc: np.ndarray
    variant: np.ndarray
    start: np.ndarray

    def places(
        self, positions: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Map spans of the shard to document locations, grouped into lists by `offsets`."""
        passage_ids = segment_ids_at(self.texts.offsets, positions)
        start = self.start[passage_ids] + positions - self.texts.offsets[passage_ids]
        return build_struct_lists(
            offsets,
            doc=self.doc[passage_ids],
            variant=self.variant[passage_ids],
            start=start,
            stop=start + sizes,
        )

    def covered_by(self, starts: np.ndarray, length: int) -> pa.ListArray:
        """Return a single list of the document spans covered by the substrings at `starts`."""
        range_starts, counts, _ = self._stretches(starts, np.zeros_like(starts))
        return self.places(
            range_starts, counts + length - 1, np.array([0, len(range_starts)])
        )

    def deal(self, run: np.ndarray, buckets: np.ndarray, length: int) -> pa.RecordBatch:
        """Partition a sorted run into one sorted run per bucket, each with only the bytes its substrings cover."""
        range_starts, counts, range_buckets = self._stretches(run, buckets)
        sizes = counts + length - 1
        row_offsets = run_offsets(range_buckets)
        offsets = offsets_of(sizes)
        new_positions = np.empty(len(self.texts.data), np.int32)
        new_positions[concat_ranges(range_starts, counts)] = concat_ranges(
            offsets[:-1] - np.repeat(offsets[row_offsets[:-1]], np.diff(row_offsets)),
            counts,
        )
        starts = new_positions[run[stable_argsort(buckets)]]
        return pa.record_batch(
            {
                "bucket": range_buckets[row_offsets[:-1]],
                "places": self.places(range_starts, sizes, row_offsets),
                "text": Texts(
                    self.texts.data[concat_ranges(range_starts, sizes)],
                    offsets[row_offsets],
                ).to_arrow(),
                "starts": Texts(
                    starts.view(np.uint8), 4 * offsets_of(counts)[row_offsets]
                ).to_arrow(),
            }
        )

    def _stretches(
        self, starts: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Coalesce consecutive starts in the same bucket into ranges of (start, count, bucket), sorted by bucket."""
        bucket_by_position = np.full(len(self.texts.data), -1)
        bucket_by_position[starts] = buckets
        boundaries = run_offsets(bucket_by_position)
        range_ids = np.flatnonzero(bucket_by_position[boundaries[:-1]] >= 0)
        range_ids = range_ids[stable_argsort(bucket_by_position[boundaries[range_ids]])]
        return (
            boundaries[range_ids],
            boundaries[range_ids + 1] - boundaries[range_ids],
            bucket_by_position[boundaries[range_ids]],
        )


def _compute_seeds(texts: Texts, length: int) -> FingerprintArrays:
    """Return one fingerprint per range of `n_strings` substrings, starting at `place`, that share a seed position."""
    seed_bytes = length // 16 * 8
    n_candidates = length - seed_bytes + 1
    windows = uint64_windows(texts.data)
    n_starts = max(len(texts.data) - length + 1, 0)
    range_starts, seed_starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for chunk_start in range(0, n_starts, _SEED_CHUNK):
        min_hashes = (
            windows[
                chunk_start : min(chunk_start + _SEED_CHUNK, n_starts)
                + n_candidates
                - 1
            ]
            * _GOLDEN_RATIO
        )
        min_hashes = (min_hashes >> 16 << 16) | np.arange(
            len(min_hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        change_points = run_offsets(min_hashes)[:-1]
        range_starts.append(chunk_start + change_points)
        seed_starts.append(
            chunk_start + (min_hashes[change_points] & 0xFFFF).view(np.int64)
        )

    is_new_seed = run_start_mask(np.concatenate(seed_starts))
    boundaries, seed_starts = (
        np.append(np.concatenate(range_starts)[is_new_seed], n_starts),
        np.concatenate(seed_starts)[is_new_seed],
    )
    # Keep only substrings that lie entirely within the text containing their seed.
    rows = segment_ids_at(texts.offsets, seed_starts)
    range_starts = np.maximum(boundaries[:-1], texts.offsets[rows])
    counts = (
        np.minimum(boundaries[1:], texts.offsets[rows + 1] - length + 1) - range_starts
    )
    rows, range_starts, counts, seed_starts = (
        values[counts > 0] for values in (rows, range_starts, counts, seed_starts)
    )
    hashes = texts.hash_spans(seed_starts, seed_starts + seed_bytes)
    return {
        "row": rows,
        "place": range_starts - texts.offsets[rows],
        "hash": hashes,
        "n_strings": counts,
    }


def _group_seeds_by_document(shared: FingerprintArrays) -> pa.Table:
    doc_indices, representative_rows = number_documents(shared)
    order = np.lexsort((shared["place"], doc_indices))
    starts, sizes, counts = (
        shared[name][order] for name in ("place", "n_strings", "count")
    )
    seeds = build_struct_lists(
        run_offsets(doc_indices[order]), start=starts, stop=starts + sizes, count=counts
    )
    return pa.table(
        {name: shared[name][representative_rows] for name in DOC_KEY} | {"seeds": seeds}
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the passages covered by substrings with repeated seeds, along with each seed's corpus-wide count.

    `likeness` is a MinHash-style clustering key: similar passages tend to have the same minimum seed hash.
    """
    for batch in split_batches(batches, "text"):
        texts = Texts.of(batch["text"])
        rows, starts, stops, counts = flatten_struct_lists(batch["seeds"])
        boundaries = run_offsets(
            rows, np.cumsum(starts != np.roll(stops, 1)), starts // _STARTS_PER_PASSAGE
        )
        rows, starts = rows[boundaries[:-1]], starts[boundaries[:-1]]
        sizes = stops[boundaries[1:] - 1] - starts + length - 1
        passages = Texts(
            texts.data[concat_ranges(texts.offsets[rows] + starts, sizes)],
            offsets_of(sizes),
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOC_KEY},
                "start": starts,
                "text": passages.to_arrow(),
                "seed_counts": pa.ListArray.from_arrays(
                    pa.array(boundaries, pa.int32()), counts
                ),
                "likeness": mix_hash(
                    np.minimum.reduceat(
                        _compute_seeds(passages, length)["hash"], boundaries[:-1]
                    )
                ).view(np.int64),
            }
        )


def _index_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """For each shard, yield one `_SETTLED` row with its local duplicates, then its sorted runs of first occurrences."""
    for batch in split_batches(batches, "text", shard_bytes):
        batch = batch.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
        texts = Texts.of(batch["text"])
        shard = _PassageShard(
            texts, *(batch[name].to_numpy() for name in (*DOC_KEY, "start"))
        )
        seeds = _compute_seeds(texts, length)
        _, seed_ids, local_counts = np.unique(
            seeds["hash"], return_inverse=True, return_counts=True
        )
        in_other_shards = (
            local_counts[seed_ids] < batch["seed_counts"].flatten().to_numpy()
        )
        seed_buckets = np.where(
            in_other_shards, (seeds["hash"] % buckets).astype(np.int32), _SETTLED
        )
        bucket_by_position = np.full(len(texts.data), _NO_STRING, np.int32)
        starts = concat_ranges(
            texts.offsets[seeds["row"]] + seeds["place"], seeds["n_strings"]
        )
        bucket_by_position[starts] = np.repeat(seed_buckets, seeds["n_strings"])

        suffixes = build_suffix_array(texts.data, length)
        substring_ids = np.cumsum(
            build_lcp_array(texts.data, suffixes, length) < length
        )
        within_passage = bucket_by_position[suffixes] != _NO_STRING
        suffixes = suffixes[within_passage]
        group_offsets = run_offsets(substring_ids[within_passage])
        run = np.minimum.reduceat(suffixes, group_offsets[:-1])
        duplicate_spans = shard.covered_by(
            suffixes[suffixes != np.repeat(run, np.diff(group_offsets))], length
        )
        yield pa.record_batch(
            {
                "bucket": [_SETTLED],
                "places": duplicate_spans,
                "text": [b""],
                "starts": [b""],
            }
        )
        run = run[bucket_by_position[run] != _SETTLED]
        yield shard.deal(run, bucket_by_position[run], length)


def _read_runs(rows: pa.RecordBatch) -> tuple[_PassageShard, list[np.ndarray]]:
    """Deserialize runs into one shard, with passages in corpus order so that a lower offset is an earlier occurrence."""
    _, doc, variant, start, stop = flatten_struct_lists(rows["places"])
    texts = Texts.of(rows["text"])
    starts = Texts.of(rows["starts"])
    sizes = stop - start
    order = np.lexsort((start, variant, doc))
    old_positions = concat_ranges(offsets_of(sizes)[order], sizes[order])
    new_positions = np.empty(len(old_positions), np.int32)
    new_positions[old_positions] = np.arange(len(old_positions), dtype=np.int32)
    all_starts = new_positions[
        starts.data.view(np.int32)
        + np.repeat(texts.offsets[:-1], np.diff(starts.offsets) // 4)
    ]
    shard = _PassageShard(
        Texts(texts.data[old_positions], offsets_of(sizes[order])),
        doc[order],
        variant[order],
        start[order],
    )
    return shard, np.split(all_starts, starts.offsets[1:-1] // 4)


def _split_runs(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, (bucket, n_splits) in enumerate(
            zip(batch["bucket"].to_pylist(), batch["parts"].to_pylist())
        ):
            shard, (run,) = _read_runs(batch.slice(row, 1))
            sub_buckets = (shard.texts.hash_spans(run, run + length) % n_splits).view(
                np.int64
            )
            yield shard.deal(run, bucket + buckets * sub_buckets, length)


def _merge_bucket_runs(
    batches: Iterator[pa.RecordBatch], length: int, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge a bucket's runs incrementally, so memory use doesn't grow with the number of shards sharing a substring."""
    buffer, buffered_bytes = [], 0
    for batch in chain(batches, [None]):
        if batch is None or buffered_bytes > max_bytes:
            shard, runs = _read_runs(pa.concat_batches(buffer))
            merged, duplicate_starts = merge_runs(shard.texts.data, runs, length)
            yield pa.record_batch(
                {"places": shard.covered_by(duplicate_starts, length)}
            )
            if batch is None:
                return
            buffer = [
                shard.deal(merged, np.zeros_like(merged), length).cast(batch.schema)
            ]
            buffered_bytes = 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes


def _remove_byte_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = Texts.of(batch["text"])
    rows, starts, stops = merge_spans(*flatten_struct_lists(batch["spans"]))
    deduplicated = texts.without(
        rows, texts.offsets[rows] + starts, texts.offsets[rows] + stops
    )
    return pa.record_batch(
        {
            "kept": deduplicated.to_arrow(),
            "n_bytes": np.diff(texts.offsets),
            "n_removed": np.diff(texts.offsets - deduplicated.offsets),
            "spans": build_span_lists(rows, starts, stops, len(batch)),
        }
    )
