"""Find repeated fingerprints in a large corpus, along with their counts and first occurrences.

A fingerprint is a hashed word window, signature or seed. There are about as many fingerprints as words, so they are
packed for the shuffle: one row holds, in columnar form, all fingerprints that one document batch sends to one bucket.

Equal fingerprints within a batch are pre-aggregated into a local group (the `team` column). Only the group's
representative goes to the key's bucket, where the partial counts from all batches are merged. The results are shuffled
back to the source batch and copied to the other group members. This limits skew: a hot key that occurs in every
document adds just one fingerprint per batch to its bucket, and batches and buckets are sized so that this at most
doubles the bucket's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shrinkfit.llm.arrays import (
    duplicate_run_mask,
    merge_spans,
    mix_hash,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from shrinkfit.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from shrinkfit.llm.frames import BATCH_BYTES, split_batches, bucket_count
from shrinkfit.llm.texts import SPANS_TYPE, Texts, build_span_lists

FingerprintArrays = dict[str, np.ndarray]

SPANS_SCHEMA = f"{DOC_KEY_SCHEMA}, spans {SPANS_TYPE}"

_FINGERPRINTS_PER_BUCKET = 400_000


class VolumeEstimate(NamedTuple):
    """Estimated text size and fingerprint count, used only to size batches and buckets."""

    n_bytes: int
    n_marks: int


def find_repeated_fingerprints(
    texts_df: DataFrame,
    extract_fingerprints: Callable[[pa.RecordBatch], FingerprintArrays],
    build_output: Callable[[FingerprintArrays], pa.Table],
    schema: str,
    volume: VolumeEstimate,
    fields: Mapping[str, type] | None = None,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Apply `build_output` to the fingerprints that occur at least twice, passing all of a document's in one call.

    `extract_fingerprints` converts a batch of documents into arrays with one entry per fingerprint: its document's
    `row` in the batch, its position in the document (`place`), a 64-bit `hash`, and any extra `fields`. Two
    fingerprints are equal if they hash to the same bucket and have the same `key`. The key defaults to the upper half
    of the hash, which gives a false positive rate of about 1 in 10,000. For exact results, supply an independent
    64-bit `key` as a field.

    `build_output` receives `doc`, `variant`, `place`, the extra fields and the fingerprint's corpus-wide `count`. For
    each name in `first_by` it also receives `first_<name>`, taken from the occurrence that sorts first by those columns.
    """
    scale_factor = 1 + math.isqrt(
        volume.n_bytes // (BATCH_BYTES * _FINGERPRINTS_PER_BUCKET)
    )
    buckets = bucket_count(
        texts_df, volume.n_marks, scale_factor * _FINGERPRINTS_PER_BUCKET
    )
    base_dtypes = {
        "key": np.uint32,
        "doc": np.int64,
        "variant": np.int64,
        "place": np.int32,
        "team": np.int32,
    }
    base_dtypes |= fields or {}
    partial_dtypes = base_dtypes | {"count": np.int32}
    passthrough_dtypes = {
        name: dtype for name, dtype in base_dtypes.items() if name != "key"
    }
    agg_dtypes = {"count": np.int64} | {
        f"first_{name}": base_dtypes[name] for name in first_by
    }

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch_id = TaskContext.get().partitionId() << 32
        for batch_id, batch in enumerate(
            split_batches(batches, "text", scale_factor * BATCH_BYTES), first_batch_id
        ):
            fingerprints = extract_fingerprints(batch)
            hashes = fingerprints.pop("hash")
            fingerprints.setdefault("key", (hashes >> 32).astype(np.uint32))
            fingerprints |= {
                name: batch[name].to_numpy()[fingerprints["row"]] for name in DOC_KEY
            }
            shuffle_keys = hashes % buckets
            fingerprints |= _pre_aggregate_fingerprints(
                fingerprints, shuffle_keys, first_by
            )
            shuffle_keys[fingerprints["count"] == 0] = (
                mix_hash(np.array([batch_id], np.uint64)) % buckets
            )
            rows = _pack_fingerprints(
                fingerprints, partial_dtypes, stable_argsort(shuffle_keys), shuffle_keys
            )
            yield rows.append_column("origin", pa.array(np.full(len(rows), batch_id)))

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        fingerprints = _unpack_fingerprints(rows, partial_dtypes)
        batch_ids = np.repeat(
            rows["origin"].to_numpy(), np.diff(Texts.of(rows["doc"]).offsets) // 8
        )
        fingerprints |= _merge_partial_counts(fingerprints, first_by)
        return pa.table(
            _pack_fingerprints(
                fingerprints,
                passthrough_dtypes | agg_dtypes,
                np.flatnonzero(fingerprints["count"] != 1),
                batch_ids,
            )
        )

    def propagate_totals(rows: pa.Table) -> pa.Table:
        fingerprints = _unpack_fingerprints(rows, passthrough_dtypes | agg_dtypes)
        representatives = np.flatnonzero(fingerprints["count"])
        duplicates = np.flatnonzero(fingerprints["count"] == 0)
        representative_by_group = np.zeros(fingerprints["team"].max() + 1, np.int64)
        representative_by_group[fingerprints["team"][representatives]] = representatives
        source_indices = np.arange(len(fingerprints["team"]))
        source_indices[duplicates] = representative_by_group[
            fingerprints["team"][duplicates]
        ]
        return build_output(
            fingerprints
            | {name: fingerprints[name][source_indices] for name in agg_dtypes}
        )

    # Sort so that a retried task produces the same batches, and therefore the same local groups.
    partials_df = texts_df.sortWithinPartitions(*DOC_KEY).mapInArrow(
        emit_partial_counts, f"{_packed_schema(partial_dtypes)}, origin bigint"
    )
    totals_df = partials_df.groupBy("route").applyInArrow(
        aggregate_bucket, _packed_schema(passthrough_dtypes | agg_dtypes)
    )
    return totals_df.groupBy("route").applyInArrow(propagate_totals, schema)


def number_documents(fingerprints: FingerprintArrays) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's zero-based document index, and the index of one fingerprint per document."""
    runs = run_offsets(fingerprints["doc"], fingerprints["variant"])
    doc = fingerprints["doc"][runs[:-1]]
    variant = fingerprints["variant"][runs[:-1]]
    order = np.lexsort((variant, doc))
    is_doc_start = run_start_mask(doc[order], variant[order])
    doc_indices = np.empty(len(order), np.int64)
    doc_indices[order] = np.cumsum(is_doc_start) - 1
    return np.repeat(doc_indices, np.diff(runs)), runs[order[is_doc_start]]


def merge_spans_by_document(
    fingerprints: FingerprintArrays, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    """Merge the per-fingerprint spans into one `SPANS_SCHEMA` row per document."""
    doc_indices, representatives = number_documents(fingerprints)
    spans = build_span_lists(
        *merge_spans(doc_indices, starts, stops), len(representatives)
    )
    return pa.table(
        {name: fingerprints[name][representatives] for name in DOC_KEY}
        | {"spans": spans}
    )


def _pre_aggregate_fingerprints(
    fingerprints: FingerprintArrays, buckets: np.ndarray, first_by: Sequence[str]
) -> FingerprintArrays:
    """Assign a local group ID to equal fingerprints and store each group's count on its representative."""
    order = stable_argsort(fingerprints["key"])
    members, groups, representatives = _find_duplicate_groups(
        fingerprints,
        order,
        run_start_mask(fingerprints["key"][order], buckets[order]),
        first_by,
    )
    counts = np.ones(len(order), np.int32)
    local_group_ids = np.zeros(len(order), np.int32)
    counts[members], local_group_ids[members] = 0, groups + 1
    counts[representatives] = np.bincount(groups)
    return {"count": counts, "team": local_group_ids}


def _merge_partial_counts(
    fingerprints: FingerprintArrays, first_by: Sequence[str]
) -> FingerprintArrays:
    """Compute the total count and first occurrence of each representative's key within a bucket.

    The other members of a local group have count 0 and pass through unchanged.
    """
    representatives = np.flatnonzero(fingerprints["count"])
    order = representatives[stable_argsort(fingerprints["key"][representatives])]
    members, groups, first_indices = _find_duplicate_groups(
        fingerprints, order, run_start_mask(fingerprints["key"][order]), first_by
    )
    aggregates = {"count": fingerprints["count"].astype(np.int64)}
    aggregates["count"][members] = np.bincount(groups, fingerprints["count"][members])[
        groups
    ]
    for name in first_by:
        aggregates[f"first_{name}"] = fingerprints[name].copy()
        aggregates[f"first_{name}"][members] = fingerprints[name][first_indices][groups]
    return aggregates


def _find_duplicate_groups(
    fingerprints: FingerprintArrays,
    order: np.ndarray,
    is_run_start: np.ndarray,
    first_by: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members of all duplicate groups, each member's group ID, and each group's first by `first_by`."""
    is_duplicate = duplicate_run_mask(is_run_start)
    members = order[is_duplicate]
    groups = np.cumsum(is_run_start[is_duplicate]) - 1
    candidates, candidate_groups = members, groups
    for name in first_by:
        values = fingerprints[name][candidates]
        is_min = (
            values
            == np.minimum.reduceat(values, run_offsets(candidate_groups)[:-1])[
                candidate_groups
            ]
        )
        candidates = candidates[is_min]
        candidate_groups = candidate_groups[is_min]
    return members, groups, candidates[run_start_mask(candidate_groups)]


def _packed_schema(dtypes: Mapping[str, type]) -> str:
    return ", ".join(["route bigint", *(f"{name} binary" for name in dtypes)])


def _pack_fingerprints(
    fingerprints: FingerprintArrays,
    dtypes: Mapping[str, type],
    indices: np.ndarray,
    shuffle_keys: np.ndarray,
) -> pa.RecordBatch:
    """Pack the fingerprints at `indices` into one row per run of equal shuffle keys."""
    runs = run_offsets(shuffle_keys[indices])
    columns = {"route": shuffle_keys[indices[runs[:-1]]].astype(np.int64)}
    for name, dtype in dtypes.items():
        values = fingerprints[name].astype(dtype, copy=False)[indices]
        columns[name] = Texts(values.view(np.uint8), runs * values.itemsize).to_arrow()
    return pa.record_batch(columns)


def _unpack_fingerprints(
    rows: pa.Table, dtypes: Mapping[str, type]
) -> FingerprintArrays:
    return {
        name: Texts.of(rows[name]).data.view(dtype) for name, dtype in dtypes.items()
    }
