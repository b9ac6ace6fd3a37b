"""Split a batch of texts into normalized sentences and cover each sentence with overlapping windows.

A window extends from one cut point of a sentence to a later one. Cut points lie between words, and between all
characters of a word that is very long or written in a script without spaces. A window spans up to two consecutive
segments, or more if they fit in `WINDOW_BYTES`, and includes its leading and trailing spaces. Every part of a sentence
is therefore covered by windows of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shrinkfit.llm.arrays import offsets_of, segment_ids, concat_ranges
from shrinkfit.llm.texts import Texts

WINDOW_BYTES = 20

# Matches words over 20 characters long or containing Thai, Lao, Tibetan, Burmese, Khmer, kana, Han or Hangul.
_UNSPACED_PATTERN = (
    r".{21}|[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{D7AF}\x{20000}-\x{3FFFF}]"
)
_SPACE = ord(" ")
_CUTS_PER_STEP = 4096


class SentenceWindows(NamedTuple):
    """Byte ranges of the windows that start at a slice of cut points, with offsets that group them by cut point."""

    cuts: slice
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class Sentences(NamedTuple):
    """Normalized sentences: words are lowercased, reduced to letters and digits, and surrounded by single spaces."""

    data: np.ndarray
    cuts: np.ndarray
    """Byte offset of each segment, followed by the offset of the final space."""
    offsets: np.ndarray
    """Start index of each sentence in `cuts`. Sentences are never empty."""
    text_offsets: np.ndarray
    """Index of each text's first sentence."""

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> Sentences:
        tokens, sentence_starts, text_starts = _tokenize(Texts.of(values))
        normalized_vocab = pc.replace_substring_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pN]+", ""
        )
        nonempty_indices = np.flatnonzero(
            np.asarray(pc.binary_length(normalized_vocab))[tokens.indices]
        )
        word_ids = tokens.indices.take(nonempty_indices)
        padded_words = Texts.of(
            pc.binary_join_element_wise("", normalized_vocab, " ").take(word_ids)
        )
        data = np.append(padded_words.data, np.uint8(_SPACE))

        is_cut = data == _SPACE
        unspaced = np.flatnonzero(
            np.asarray(pc.match_substring_regex(normalized_vocab, _UNSPACED_PATTERN))[
                word_ids
            ]
        )
        interior_positions = concat_ranges(
            padded_words.offsets[unspaced] + 2,
            np.diff(padded_words.offsets)[unspaced] - 2,
        )
        is_cut[interior_positions] = data[interior_positions] & 0xC0 != 0x80
        cuts = np.flatnonzero(is_cut)

        def to_cut_indices(token_indices: np.ndarray) -> np.ndarray:
            return np.searchsorted(
                cuts,
                padded_words.offsets[np.searchsorted(nonempty_indices, token_indices)],
            )

        offsets = np.unique(to_cut_indices(sentence_starts))
        return cls(
            data, cuts, offsets, np.searchsorted(offsets, to_cut_indices(text_starts))
        )

    def windows(self) -> Iterator[SentenceWindows]:
        """Yield all windows in chunks of bounded size, ordered by start offset."""
        sentence_ends = self.offsets[1:][segment_ids(self.offsets)]
        stops = self.cuts + (self.data[self.cuts] == _SPACE)
        for chunk_start in range(0, len(sentence_ends), _CUTS_PER_STEP):
            chunk = slice(
                chunk_start, min(chunk_start + _CUTS_PER_STEP, len(sentence_ends))
            )
            cut_indices = np.arange(chunk.start, chunk.stop)
            nearby_cuts = self.cuts[chunk_start : chunk.stop + WINDOW_BYTES]
            max_end_indices = (
                chunk_start
                + np.searchsorted(nearby_cuts, self.cuts[chunk] + WINDOW_BYTES)
                - 1
            )
            counts = (
                np.minimum(
                    np.maximum(max_end_indices, cut_indices + 2), sentence_ends[chunk]
                )
                - cut_indices
            )
            starts = np.repeat(self.cuts[chunk], counts)
            yield SentenceWindows(
                chunk,
                starts,
                stops[concat_ranges(cut_indices + 1, counts)],
                offsets_of(counts),
            )

    def spell(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        return (
            Texts(self.data, np.array([0, len(self.data)]))
            .spans(starts, stops)
            .to_arrow(pa.string())
        )


def _tokenize(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Split on whitespace and return the tokens with their sentence and text offsets, including the end offset."""
    starts, stops, text_offsets = texts.words()
    is_sentence_start = np.ones(len(starts) + 1, bool)
    is_sentence_start[1:] = np.isin(texts.data[stops - 1], list(b".!?"))
    is_sentence_start[1:] |= np.isin(texts.data.take(stops, mode="clip"), list(b"\r\n"))
    is_sentence_start[text_offsets] = True

    # Merge three or more consecutive single characters into one token: they are a word spelled out with spaces.
    is_single_char = stops - starts == 1
    is_continuation = (
        np.append(is_single_char & np.roll(is_single_char, 1), False)
        & ~is_sentence_start
    )
    boundaries = np.flatnonzero(
        ~(
            is_continuation
            & (np.roll(is_continuation, 1) | np.roll(is_continuation, -1))
        )
    )
    tokens = (
        Texts(texts.data, np.append(starts, len(texts.data))[boundaries])
        .to_arrow(pa.string())
        .dictionary_encode()
    )
    return (
        tokens,
        np.flatnonzero(is_sentence_start[boundaries]),
        np.searchsorted(boundaries, text_offsets),
    )
