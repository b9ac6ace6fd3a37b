"""Signature schemes for set-similarity joins: any two sets that meet the threshold share a signature.

A scheme generates signatures for each set (`marks`), then assigns sets to candidate buckets based on the signatures
they share with other sets (`seats`). It applies prefix filtering: signatures are ordered from rarest to most frequent,
and only enough are kept that any similar set must share one. Boilerplate is frequent, so it is usually pruned. Sets
that keep the same signature go to the same candidate bucket (the `venue` column). The bucket ID is derived from the
smallest set with that signature, so the hundreds of signatures that two near-duplicates share collapse into one bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shrinkfit.llm.arrays import (
    mix_hash,
    offsets_of,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from shrinkfit.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from shrinkfit.llm.repeats import FingerprintArrays, number_documents
from shrinkfit.llm.texts import Shingles, Texts

CANDIDATE_BUCKETS_SCHEMA = f"{DOC_KEY_SCHEMA}, size int, venue bigint"
SIZE_ORDER_COLUMNS = ("size", *DOC_KEY)

_CELLS_PER_PART = 3
# Use more parts than the pigeonhole argument requires, so that a set can skip its most frequent signatures.
_PARTITION_HEADROOM = 1.4
_MAX_SET_SIZE = 1 << 31


@dataclass(frozen=True)
class SimilarityThreshold:
    """Two texts match if the Jaccard similarity of their `width`-word shingle sets is at least `percent` percent."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Shingles:
        return Texts.of(texts).lower_case().shingles(self.width)

    def links(self, overlap: np.ndarray, sum_of_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (sum_of_sizes - overlap)

    def largest_partner(self, size: np.ndarray | int) -> np.ndarray | int:
        return size * 100 // self.percent

    def most_differences(self, sum_of_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference of two matching sets."""
        return sum_of_sizes * (100 - self.percent) // (100 + self.percent)


class PartEnum:
    """The PartEnum scheme from Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006.

    Set sizes are divided into bands so that matching sets fall in the same or adjacent bands. For each pair of adjacent
    bands, the shingle hash space is partitioned into parts, and each part into cells. A signature hashes a set's
    contents in all but one cell of a part, and every such subset of cells is enumerated. Changing all signatures of a
    part takes two differences within it, and matching sets have too few differences to do that in every part.

    An instance handles the band pairs whose upper band has the given parity, so every set falls in exactly one pair.
    A required signature that is shared by more than `crowd` sets gets a null bucket ID (`venue`).
    """

    def __init__(self, similarity: SimilarityThreshold, parity: int, crowd: int):
        self.similarity = similarity
        self.parity = parity
        self.crowd = crowd
        upper_bounds = [0, 1]
        while upper_bounds[-2] < _MAX_SET_SIZE:
            upper_bounds.append(
                max(
                    similarity.largest_partner(upper_bounds[-1] + 1),
                    upper_bounds[-1] * 9 // 8,
                )
            )
        self.band_tops = np.array(upper_bounds)

    def marks(self, batch: pa.RecordBatch) -> FingerprintArrays:
        sets = self.similarity.sets(batch["text"])
        sizes = np.diff(sets.offsets)
        upper_bounds = self._top_size(sizes)
        n_cells = np.where(sizes > 0, self._n_parts(upper_bounds) * _CELLS_PER_PART, 0)
        cell_offsets = offsets_of(n_cells)
        cells = ((sets.hashes >> 33).view(np.int64) * np.repeat(n_cells, sizes)) >> 31
        cell_hashes = np.zeros(
            (cell_offsets[-1] // _CELLS_PER_PART, _CELLS_PER_PART), np.uint64
        )
        np.add.at(
            cell_hashes.reshape(-1),
            cells + np.repeat(cell_offsets[:-1], sizes),
            sets.hashes,
        )
        leave_one_out_hashes = (sum(cell_hashes.T)[:, None] - cell_hashes).ravel()
        rows = segment_ids(cell_offsets)
        slots = concat_ranges(0, n_cells)
        salts = mix_hash(
            mix_hash(upper_bounds.view(np.uint64))[rows] + slots.view(np.uint64)
        )
        return {
            "row": rows,
            "place": slots,
            "hash": mix_hash(leave_one_out_hashes + salts),
            "size": sizes[rows],
        }

    def seats(self, signatures: FingerprintArrays) -> pa.Table:
        doc_indices, representatives = number_documents(signatures)
        sizes = signatures["size"][representatives].astype(np.int64)
        upper_bounds = self._top_size(sizes)
        max_differences = self.similarity.most_differences(
            sizes + np.minimum(upper_bounds, self.similarity.largest_partner(sizes))
        )
        order = _sort_by_frequency(signatures, doc_indices)
        doc_indices = doc_indices[order]
        ranks = np.arange(len(order))

        # A candidate needs one difference to miss a part's first signature, and a second to also miss its last.
        part_offsets = offsets_of(self._n_parts(upper_bounds))
        parts = (
            part_offsets[doc_indices] + signatures["place"][order] // _CELLS_PER_PART
        )
        first_rank = np.full(part_offsets[-1], len(order))
        last_rank = np.zeros(part_offsets[-1], np.int64)
        np.minimum.at(first_rank, parts, ranks)
        np.maximum.at(last_rank, parts, ranks)
        is_fully_shared = np.bincount(parts)[parts] == _CELLS_PER_PART
        cumulative_costs = offsets_of(
            (is_fully_shared & (first_rank[parts] == ranks)).astype(np.int8)
            + (last_rank[parts] == ranks)
        )
        suffix_costs = (
            cumulative_costs[run_offsets(doc_indices)[1:]][doc_indices]
            - cumulative_costs[:-1]
        )
        prefix_indices = order[
            2 * np.diff(part_offsets)[doc_indices] - suffix_costs
            <= max_differences[doc_indices]
        ]
        return _build_bucket_assignments(
            signatures,
            prefix_indices,
            unnamed=signatures["count"][prefix_indices] > self.crowd,
        )

    def _top_size(self, sizes: np.ndarray) -> np.ndarray:
        """Return the upper bound of the band pair that contains each size."""
        bands = np.searchsorted(self.band_tops, sizes)
        return self.band_tops[bands + (bands + self.parity) % 2]

    def _n_parts(self, upper_bounds: np.ndarray) -> np.ndarray:
        return np.ceil(
            _PARTITION_HEADROOM
            * (self.similarity.most_differences(2 * upper_bounds) + 1)
            / 2
        ).astype(np.int64)


@dataclass(frozen=True)
class SingleShingleScheme:
    """The finest-grained scheme, with one signature per shingle. It distinguishes sets that are mostly boilerplate."""

    similarity: SimilarityThreshold

    def marks(self, batch: pa.RecordBatch) -> FingerprintArrays:
        sets = self.similarity.sets(batch["text"])
        rows = segment_ids(sets.offsets)
        sizes = np.diff(sets.offsets)
        return {
            "row": rows,
            "place": concat_ranges(0, sizes),
            "hash": sets.hashes,
            "size": sizes[rows],
        }

    def seats(self, signatures: FingerprintArrays) -> pa.Table:
        doc_indices, _ = number_documents(signatures)
        order = _sort_by_frequency(signatures, doc_indices)
        doc_indices = doc_indices[order]
        sizes = signatures["size"][order].astype(np.int64)
        # If this is the rarest shingle that two sets share, their overlap is bounded by the shingles from here on.
        max_overlap = run_offsets(doc_indices)[1:][doc_indices] - np.arange(len(order))
        min_candidate_size = np.maximum(max_overlap, signatures["first_size"][order])
        return _build_bucket_assignments(
            signatures,
            order[self.similarity.links(max_overlap, sizes + min_candidate_size)],
        )


def _sort_by_frequency(
    signatures: FingerprintArrays, doc_indices: np.ndarray
) -> np.ndarray:
    """Return indices that sort each document's signatures rarest first, in an order consistent across documents."""
    order = stable_argsort(signatures["place"])
    order = order[stable_argsort(signatures["count"][order])]
    return order[stable_argsort(doc_indices[order])]


def _build_bucket_assignments(
    signatures: FingerprintArrays,
    prefix_indices: np.ndarray,
    unnamed: np.ndarray | None = None,
) -> pa.Table:
    doc, variant, first_doc, first_variant = (
        signatures[name][prefix_indices]
        for name in (*DOC_KEY, "first_doc", "first_variant")
    )
    bucket_ids = (
        mix_hash(first_doc.view(np.uint64)) + first_variant.view(np.uint64)
    ).view(np.int64)
    unnamed = np.zeros(len(prefix_indices), bool) if unnamed is None else unnamed
    assignments = pa.table(
        [
            doc,
            variant,
            signatures["size"][prefix_indices],
            pa.array(bucket_ids, mask=unnamed),
        ],
        [*DOC_KEY, "size", "venue"],
    )
    run_starts = assignments.filter(run_start_mask(doc, variant, bucket_ids, unnamed))
    return run_starts.group_by(assignments.column_names, use_threads=False).aggregate(
        []
    )
