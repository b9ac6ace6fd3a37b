"""Score texts with a trained SVM.

A sentence's score is the maximum margin over its windows. A logistic model maps a text's margins to a probability.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shrinkfit.llm.arrays import segment_ids
from shrinkfit.llm.nystrom_svm import BIAS, SvmModel
from shrinkfit.llm.sentences import Sentences
from shrinkfit.llm.string_kernel import KernelSum
from shrinkfit.llm.texts import Texts

# A window's toxicity ramps linearly from 0 at this margin to 1 at one unit above it.
SUSPECT_MARGIN = -0.5

_STRINGS_PER_STEP = 2048


class ToxicityModel(NamedTuple):
    """The trained SVM, and the logistic regression weights for the features from `ToxicityScorer.evidence`."""

    machine: SvmModel
    calibration: np.ndarray


class ToxicityScorer:
    """Applies a trained SVM. Its trie is far larger than its landmarks, so each task builds the trie lazily."""

    def __init__(self, svm: SvmModel):
        self.machine = svm

    @cached_property
    def _sum(self) -> KernelSum:
        return KernelSum(
            self.machine.kernel, self.machine.landmarks, self.machine.coefficients
        )

    def margins(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return self._sum.of_windows(data, starts, stops) + BIAS

    def margins_of(self, strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        data, offsets = Texts.of(strings)
        chunks = (
            offsets[start : start + _STRINGS_PER_STEP + 1]
            for start in range(0, len(offsets), _STRINGS_PER_STEP)
        )
        return np.concatenate(
            [self.margins(data, chunk[:-1], chunk[1:]) for chunk in chunks]
        )

    def worst_windows(
        self, sentences: Sentences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the margin, start and stop of each sentence's highest-margin window, taking the first on ties."""
        margins = np.empty(len(sentences.cuts) - 1)
        stops = np.empty(len(sentences.cuts) - 1, np.int64)
        for windows in sentences.windows():
            window_margins = self.margins(sentences.data, windows.starts, windows.stops)
            max_indices = segment_argmax(window_margins, windows.offsets)
            margins[windows.cuts], stops[windows.cuts] = (
                window_margins[max_indices],
                windows.stops[max_indices],
            )
        max_indices = segment_argmax(margins, sentences.offsets)
        return margins[max_indices], sentences.cuts[max_indices], stops[max_indices]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's calibration features: max margin, log toxic span count, length dilution and intercept."""
        sentences = Sentences.of(texts)
        margins = np.empty(len(sentences.cuts) - 1)
        for windows in sentences.windows():
            window_margins = self.margins(sentences.data, windows.starts, windows.stops)
            margins[windows.cuts] = np.maximum.reduceat(
                window_margins, windows.offsets[:-1]
            )

        # Consecutive windows overlap the same toxic span, so sum only the increases to avoid double counting.
        toxicity = np.clip(margins - SUSPECT_MARGIN, 0, 1)
        increases = np.diff(toxicity, prepend=0).clip(0)
        increases[sentences.offsets[:-1]] = toxicity[sentences.offsets[:-1]]
        margin_offsets = sentences.offsets[sentences.text_offsets]
        max_margins = np.full(len(texts), -1.0)
        text_ids = segment_ids(margin_offsets)
        np.maximum.at(max_margins, text_ids, margins)
        toxic_span_counts = np.bincount(text_ids, increases, len(texts))
        dilution = np.minimum(toxic_span_counts, 1) * np.log1p(
            np.diff(margin_offsets) / 10
        )
        return np.column_stack(
            (
                np.minimum(max_margins, 1),
                np.log1p(toxic_span_counts),
                dilution,
                np.ones(len(texts)),
            )
        )


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index into `values` of the first maximum in each segment. Segments must be non-empty."""
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, offsets[:-1]), np.diff(offsets))
    )
    return max_indices[np.searchsorted(max_indices, offsets[:-1])]


def calibrated_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))
