"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import WORD_PATTERN


def find_repeated_positions(
    sequences: Mapping[int, Sequence], window_size: int
) -> dict[int, set[int]]:
    """Return each sequence's positions covered by a window already seen, scanning the sequences in key order."""
    seen, covered = set(), {}
    for key in sorted(sequences):
        covered[key] = set()
        for start in range(len(sequences[key]) - window_size + 1):
            window = sequences[key][start : start + window_size]
            if window in seen:
                covered[key].update(range(start, start + window_size))
            seen.add(window)
    return covered


def find_maximal_runs(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(
                position + 1 for position in positions if position + 1 not in positions
            ),
        )
    )


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_jaccard_pairs(
    sets: Mapping[int, frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(key for key in sets if sets[key]), 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_len = len(os.path.commonprefix([a, b]))
    return longer[prefix_len + 1 :] == shorter[prefix_len:]


def spelling_groups(counts: Mapping[str, int], min_count_ratio: int = 5) -> list[tuple]:
    """Return (word, correction, root, count, number of one-edit neighbours, correction's count) for each word."""
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= min_count_ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w in sorted(counts)
    ]


def train_reference_ppm(
    training_texts: Iterable[str], order: int
) -> Callable[[str], float]:
    """Train a byte-level PPM model and return a function that computes a text's code length in bits.

    A byte not seen in a context is coded by escaping to the next shorter context.
    """

    def extract_context_pairs(text: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + text.encode().lower()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for text in training_texts for pair in extract_context_pairs(text)
    ):
        for offset in range(order + 1):
            counts_by_context[context[offset:]][byte] += 1

    def compute_code_length(text: str) -> float:
        bits = 0.0
        for context, byte in extract_context_pairs(text):
            excluded = set()
            for byte_counts in filter(
                None,
                (counts_by_context[context[offset:]] for offset in range(order + 1)),
            ):
                total_count = len(byte_counts) + sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                )
                bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total_count)
                if byte_counts[byte]:
                    break
                excluded.update(byte_counts)
            else:
                bits += math.log2(256 - len(excluded))
        return bits

    return compute_code_length


def count_sampled_words(
    rows: Sequence[tuple[str | None, int, int]], weights: Sequence[int], max_epochs: int
) -> list[int]:
    """Return the number of words sampled from each (source, key, size) row, cycling through each source in key order."""
    source_sizes = Counter()
    for source, _, size in rows:
        source_sizes[source] += size
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    pending_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    quotas = {}
    while pending_weights:
        words_per_weight = Fraction(
            source_sizes.total() - sum(quotas.values()), sum(pending_weights.values())
        )
        capped_sources = [
            source
            for source, weight in pending_weights.items()
            if words_per_weight * weight > max_epochs * source_sizes[source]
        ]
        for source in capped_sources or list(pending_weights):
            quotas[source] = min(
                words_per_weight * pending_weights.pop(source),
                max_epochs * source_sizes[source],
            )

    sampled = [0] * len(rows)
    remaining = {
        source: math.floor(quota + Fraction(1, 2)) for source, quota in quotas.items()
    }
    for i in sorted(range(len(rows)), key=lambda i: rows[i][1]) * max_epochs:
        source, _, size = rows[i]
        sampled[i] += min(size, remaining[source])
        remaining[source] -= min(size, remaining[source])
    return sampled
