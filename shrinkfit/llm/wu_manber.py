"""Multi-pattern search over a batch of texts (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994),
using words as the symbols.

A cursor marks a candidate end position. The block of words before it is looked up in the shift table, which gives how
far the cursor can advance without skipping a match. On a shift of 0, the phrases in that block's hash bucket are
filtered by prefix hash and verified against the text. The scan is vectorized, with one cursor per segment of words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shrinkfit.llm.arrays import equal_ranges, segment_ids_at, iter_range_chunks
from shrinkfit.llm.texts import Texts

_BLOCK_WORDS = 3
_WORDS_PER_CURSOR = 128
_WORDS_PER_STEP = 1 << 17
_SLOTS_PER_PHRASE = 16
_MAX_SHIFT = np.iinfo(np.uint8).max
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class HashedWords(NamedTuple):
    """Tokenized texts: the byte span and hash of each word, and the offset of each text's first word.

    A word is a maximal run of digits, ASCII letters of either case, and non-ASCII characters.
    """

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> HashedWords:
        texts = Texts.of(values).lower_case()
        words = texts.runs(
            (texts.data - ord("a") < 26)
            | (texts.data - ord("0") < 10)
            | (texts.data >= 0x80)
        )
        return cls(texts, *words, texts.hash_spans(words.starts, words.stops))

    def hash_runs(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words at each start index."""
        hashes = np.zeros(len(start_indices), np.uint64)
        for offset in range(width):
            hashes = hashes * _GOLDEN_RATIO + self.hashes[start_indices + offset]
        return hashes

    def spell_runs(self, start_indices: np.ndarray, width: int) -> pa.Array:
        """Return the bytes of the `width` words at each start index, as a flat array with one element per word."""
        word_indices = (start_indices[:, None] + np.arange(width)).ravel()
        return self.texts.spans(
            self.starts[word_indices], self.stops[word_indices]
        ).to_arrow()


class PhraseTable:
    """Shift and hash tables for the phrases of `width` words that begin at `start_indices` in `source`.

    The shortest phrase bounds the maximum shift, so each width gets separate tables.
    """

    def __init__(self, source: HashedWords, start_indices: np.ndarray, width: int):
        self.source = source
        self.firsts = start_indices
        self.width = width
        self._block = min(width, _BLOCK_WORDS)
        self._spare_bits = (
            64 - (_SLOTS_PER_PHRASE * (len(start_indices) + width)).bit_length()
        )

        max_shift = min(width - self._block + 1, _MAX_SHIFT)
        self.shifts = np.full(1 << (64 - self._spare_bits), max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._slots(source, start_indices + width - shift)] = shift

        keys = self._keys(source, start_indices)
        self._by_bucket = np.argsort(keys)
        self._sorted_keys = keys[self._by_bucket]

    def search(self, text: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and phrase index of each match. Matches may overlap but never span texts."""
        stops = self.possible_ends(text)
        starts = (
            stops[
                stops - self.width
                >= text.offsets[segment_ids_at(text.offsets, stops - 1)]
            ]
            - self.width
        )
        matches = [(starts[:0], starts[:0])]
        chunk_size = max(_WORDS_PER_STEP // self.width, 1)
        for candidate, entry in iter_range_chunks(
            *equal_ranges(self._sorted_keys, self._keys(text, starts)), chunk_size
        ):
            start = starts[candidate]
            phrase = self._by_bucket[entry]
            is_equal = pc.equal(
                text.spell_runs(start, self.width),
                self.source.spell_runs(self.firsts[phrase], self.width),
            )
            is_match = np.asarray(is_equal).reshape(-1, self.width).all(axis=1)
            matches.append((start[is_match], phrase[is_match]))
        return tuple(map(np.concatenate, zip(*matches)))

    def possible_ends(self, text: HashedWords) -> np.ndarray:
        """Return the candidate end positions (exclusive), where a cursor finds a shift of 0."""
        cursors = np.arange(self.width, len(text.hashes) + 1, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, len(text.hashes) + 1)
        ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(text, cursors)]
            ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(ends)

    def _slots(self, words: HashedWords, stops: np.ndarray) -> np.ndarray:
        return words.hash_runs(stops - self._block, self._block) >> self._spare_bits

    def _keys(self, words: HashedWords, start_indices: np.ndarray) -> np.ndarray:
        """Build lookup keys with the bucket of the last block in the high bits and the prefix hash in the low bits."""
        prefix_hashes = words.hash_runs(start_indices, self.width - self._block) >> (
            64 - self._spare_bits
        )
        return (
            self._slots(words, start_indices + self.width) << self._spare_bits
            | prefix_hashes
        )
