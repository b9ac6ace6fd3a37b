"""A gap-weighted subsequence kernel (Lodhi et al., "Text classification using string kernels", 2002).

Similarity is measured by shared byte subsequences, with each occurrence down-weighted for every byte it skips. This makes
the kernel robust to inserted, doubled or deleted letters. Spaces are treated as ordinary bytes, so subsequences also
capture word boundaries and word order. Weights are normalized by string length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shrinkfit.llm.arrays import (
    equal_ranges,
    offsets_of,
    segment_ids,
    iter_range_chunks,
    run_offsets,
)
from shrinkfit.llm.texts import Texts

_STRINGS_PER_PRODUCT = 128
_MATCHES_PER_STEP = 1 << 16
# Weights are summed in fixed point with this unit, so a window's score does not depend on its position in the batch.
_WEIGHT_UNIT = 2.0**-32


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of `length` bytes that skip at most `max_gaps` bytes, weighted by `decay` per skip."""

    length: int = 4
    max_gaps: int = 3
    decay: float = 0.8

    def __post_init__(self) -> None:
        if not 2 <= self.length <= 7:
            raise ValueError("a subsequence must have from 2 to 7 bytes")

    def features(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse feature map as (string index, integer subsequence code, weight) arrays, sorted by code."""
        data, offsets = Texts.of(strings)
        string_ids = segment_ids(offsets)
        scales = self.scales(np.diff(offsets))
        entries = []
        for gaps, codes in self.walk(
            data.astype(np.int64), lambda _, prefixes: prefixes << 8
        ):
            valid_starts = np.flatnonzero(
                np.arange(len(data)) + self.length + gaps <= offsets[1:][string_ids]
            )
            entries.append(
                (
                    string_ids[valid_starts],
                    codes[valid_starts],
                    self.decay**gaps * scales[string_ids[valid_starts]],
                )
            )
        rows, codes, weights = map(np.concatenate, zip(*entries))
        order = np.lexsort((rows, codes))
        run_starts = run_offsets(rows[order], codes[order])[:-1]
        return (
            rows[order[run_starts]],
            codes[order[run_starts]],
            np.add.reduceat(weights[order], run_starts),
        )

    def matrix(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per string and one column per landmark."""
        columns, landmark_codes, landmark_weights = self.features(landmarks)
        blocks = []
        for start in range(0, len(strings), _STRINGS_PER_PRODUCT):
            chunk = strings[start : start + _STRINGS_PER_PRODUCT]
            (rows, codes, weights), block = self.features(chunk), np.zeros(
                len(chunk) * len(landmarks)
            )
            for feature_idx, match_idx in iter_range_chunks(
                *equal_ranges(landmark_codes, codes), _MATCHES_PER_STEP
            ):
                flat_indices = rows[feature_idx] * len(landmarks) + columns[match_idx]
                block += np.bincount(
                    flat_indices,
                    weights[feature_idx] * landmark_weights[match_idx],
                    len(block),
                )
            blocks.append(block.reshape(len(chunk), -1))
        return np.vstack(blocks)

    def scales(self, sizes: np.ndarray) -> np.ndarray:
        """Return the normalization factor for each string size, which gives unit L2 norm if no subsequence repeats."""
        n_positions = sizes - self.length + 1
        squared_norms = sum(
            math.comb(self.length - 2 + gaps, gaps)
            * self.decay ** (2 * gaps)
            * np.maximum(n_positions - gaps, 0)
            for gaps in range(self.max_gaps + 1)
        )
        return 1 / np.sqrt(np.maximum(squared_norms, 1))

    def walk(
        self, symbols: np.ndarray, advance: Callable[[int, np.ndarray], np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """For each gap pattern, yield its gap count and the subsequence code at every valid start position.

        Codes are built incrementally: appending a symbol gives `advance(prefix_length, prefix_codes) + symbol`.
        """
        stack = [(symbols, 1, 0)]
        while stack:
            codes, length, gaps = stack.pop()
            if length == self.length:
                yield gaps, codes
                continue
            base_codes = advance(length, codes)
            for total_gaps in range(gaps, self.max_gaps + 1):
                next_symbols = symbols[length + total_gaps :]
                stack.append(
                    (
                        base_codes[: len(next_symbols)] + next_symbols,
                        length + 1,
                        total_gaps,
                    )
                )


class KernelSum:
    """A weighted sum of kernels against landmarks, at a cost independent of the number of landmarks and windows.

    The landmarks' subsequences are stored in a trie with a weight at each leaf. The text is matched against the trie
    once, and each window's score is then a difference of prefix sums.
    """

    def __init__(
        self, kernel: SubsequenceKernel, landmarks: pa.Array, coefficients: np.ndarray
    ):
        self.kernel = kernel
        alphabet = np.unique(Texts.of(landmarks).data)
        # Symbol 0 represents any out-of-alphabet byte, and node 0 of each level is the dead state for unmatched prefixes.
        self._symbols = np.zeros(256, np.int64)
        n_symbols = len(alphabet) + 1
        self._symbols[alphabet] = np.arange(1, n_symbols)

        landmark_ids, codes, weights = kernel.features(landmarks)
        *prefix_symbols, last_symbols = (
            self._symbols[codes >> 8 * byte_idx & 0xFF]
            for byte_idx in reversed(range(kernel.length))
        )
        self._levels, nodes, n_nodes = [], 0, 1
        for symbols in prefix_symbols:
            edges = np.unique(nodes + symbols)
            transitions = np.zeros(n_nodes * n_symbols, np.int64)
            transitions[edges] = n_symbols * np.arange(1, len(edges) + 1)
            self._levels.append(transitions)
            nodes = transitions[nodes + symbols]
            n_nodes = len(edges) + 1
        leaf_weights = np.bincount(
            nodes + last_symbols,
            weights * coefficients[landmark_ids],
            n_nodes * n_symbols,
        )
        self._leaves = np.rint(leaf_weights / _WEIGHT_UNIT).astype(np.int64)

    def of_windows(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Score each byte window. Windows should be close together, since the whole range they span is scanned."""
        kernel = self.kernel
        min_start = starts.min(initial=len(data))
        symbols = self._symbols[data[min_start : stops.max(initial=0)]]
        starts = starts - min_start
        stops = stops - min_start
        weights_by_gaps = np.zeros((kernel.max_gaps + 1, len(symbols)), np.int64)
        for gaps, leaves in kernel.walk(
            symbols, lambda length, edges: self._levels[length - 1].take(edges)
        ):
            weights_by_gaps[gaps, : len(leaves)] += self._leaves.take(leaves)
        scores = np.zeros(len(starts))
        for gaps, prefix_sums in enumerate(map(offsets_of, weights_by_gaps)):
            start_limits = np.maximum(stops - kernel.length - gaps + 1, starts)
            scores += kernel.decay**gaps * (
                prefix_sums[start_limits] - prefix_sums[starts]
            )
        sizes = stops - starts
        return (
            scores
            * (_WEIGHT_UNIT * kernel.scales(np.arange(sizes.max(initial=0) + 1)))[sizes]
        )
