"""Vectorized tokenization, shingling and span operations on a batch of texts stored in one byte array.

A word is a maximal run of bytes other than space and the control characters 0x09 to 0x0D. Null text is treated as
empty.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shrinkfit.llm.arrays import (
    mix_hash,
    offsets_of,
    outside_spans_mask,
    segment_ids,
    concat_ranges,
    run_offsets,
    rolling_hashes,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The start and stop byte positions of each word, and each text's offset into those arrays."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class Shingles(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, their counts within the text, and per-text offsets."""

    hashes: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts, and the offset of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> Texts:
        values = values.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        offsets = pa.array(self.offsets, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            data_type, len(self.offsets) - 1, [None, offsets, pa.py_buffer(self.data)]
        )

    def lower_case(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.offsets
        )

    def without(self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Remove sorted, disjoint spans of `data`. Each span must lie within the text given by `rows`."""
        removed_bytes = np.bincount(rows, stops - starts, len(self.offsets) - 1).astype(
            np.int64
        )
        return Texts(
            self.data[outside_spans_mask(starts, stops, len(self.data))],
            self.offsets - offsets_of(removed_bytes),
        )

    def words(self) -> Words:
        return self.runs((self.data != 0x20) & (self.data - 0x09 > 4))

    def runs(self, mask: np.ndarray) -> Words:
        """Return the maximal runs of bytes selected by `mask` within each text."""
        in_word = np.concatenate(([False], mask, [False]))
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        return Words(
            starts,
            np.flatnonzero(prev_in_word & is_boundary),
            np.searchsorted(starts, self.offsets),
        )

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> Texts:
        """Extract each span as a separate text. Spans may overlap."""
        return Texts(
            self.data[concat_ranges(starts, stops - starts)], offsets_of(stops - starts)
        )

    def hash_spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the bytes in each span."""
        windows = uint64_windows(self.data)
        sizes = np.subtract(stops, starts, dtype=np.int64)
        hashes = mix_hash(
            windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
        ) + sizes.view(np.uint64)
        long_spans = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = windows[starts[span_ids] + chunk_offsets] & _LOW_BYTE_MASKS.take(
            sizes[span_ids] - chunk_offsets, mode="clip"
        )
        np.add.at(
            hashes,
            span_ids,
            mix_hash(mix_hash(tail_chunks) + chunk_offsets.view(np.uint64)),
        )
        return mix_hash(hashes)

    def shingles(self, width: int) -> Shingles:
        """Hash all n-grams of `width` words. A shorter text yields one shingle, and a text with no words yields none."""
        words = self.words()
        word_counts = np.diff(words.offsets)
        # Zero-pad after each text so that shingles don't cross texts and short texts fill a whole window.
        padded_offsets = offsets_of(word_counts + width - 1)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = self.hash_spans(
            words.starts, words.stops
        )
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        hashes = rolling_hashes(padded, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        offsets = offsets_of(shingle_counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        group_offsets = run_offsets(hashes, segment_ids(offsets))
        return Shingles(
            hashes[group_offsets[:-1]],
            np.diff(group_offsets),
            np.searchsorted(group_offsets, offsets),
        )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at each offset from 0 through `len(data)` as a uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def build_struct_lists(offsets: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Build lists of structs from list offsets and one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of integer structs into an array of parent list indices, followed by one array per field."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return segment_ids(offsets_of(sizes)), *(
        field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()
    )


def build_span_lists(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build one list of spans per row. The spans must be sorted by row."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1))
    return build_struct_lists(
        offsets, start=starts.astype(np.int32), stop=stops.astype(np.int32)
    )
