"""Train the string-kernel SVM on the sentences of a labelled sample.

This is multiple-instance learning: every sentence of a clean text is clean, and a toxic text has at least one toxic
sentence. Each sentence is represented by its highest-scoring window, called its witness. Training alternates between
fitting the SVM and reselecting the witnesses, as in Andrews et al., "Support vector machines for multiple-instance
learning", 2002. The initial witnesses are the windows most strongly associated with toxic texts. Frequent witnesses are
augmented with obfuscated variants, which keeps the margin wide against such edits.

Texts and features stay on the executors. Each round collects at most one window per sample sentence to the driver.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import segment_ids
from shrinkfit.llm.frames import split_batches, computed, materialize_stage
from shrinkfit.llm.nystrom_svm import SvmModel, fit_svm
from shrinkfit.llm.sentences import Sentences
from shrinkfit.llm.string_kernel import SubsequenceKernel
from shrinkfit.llm.toxicity_model import (
    SUSPECT_MARGIN,
    ToxicityScorer,
    ToxicityModel,
    segment_argmax,
    calibrated_probabilities,
)
from shrinkfit.operators.factorization import lists_to_matrix, matrix_to_lists
from shrinkfit.operators.joins import lookup

_TRAINING_ROUNDS = 4
# Flag a window immediately if the probability of it occurring in so many toxic texts by chance is below exp(-threshold).
_LOG_LIKELIHOOD_THRESHOLD = 7.0
_ATTRIBUTION_STEPS = 4
_MIN_ATTRIBUTION_SHARE = 0.05
_AUGMENTATIONS_PER_DOUBLING = 8
_FILLER_CHARS = string.ascii_lowercase + string.digits
_CALIBRATION_PENALTY = 0.1
_CALIBRATION_STEPS = 30

_EXAMPLES_SCHEMA = pa.schema({"window": pa.string(), "votes": pa.int64()})
_WINDOW_SCHEMA = "ticket bigint, toxic boolean, window string"


def fit(
    sample_df: DataFrame, kernel: SubsequenceKernel, n_landmarks: int
) -> ToxicityModel:
    """Fit a toxicity model to a materialized sample.

    The sample has a unique ID (`ticket`), `text`, `toxic` and `weight`, the number of texts that each row represents.
    If no window separates toxic from clean texts, every text scores about the toxic base rate, or 0 if none is toxic.
    """
    class_stats = {
        toxic: stats
        for toxic, *stats in sample_df.groupBy("toxic")
        .agg(F.count("*"), F.sum("weight"))
        .collect()
    }
    (n_toxic, toxic_weight), (n_clean, clean_weight) = (
        class_stats.get(toxic, (0, 0)) for toxic in (True, False)
    )
    base_rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)

    svm = None
    negatives = _EXAMPLES_SCHEMA.empty_table()
    for _ in range(_TRAINING_ROUNDS if n_toxic and n_clean else 0):
        witnesses_df = (
            _select_top_scoring_witnesses(sample_df, svm)
            if svm
            else _select_initial_witnesses(sample_df, base_rate, kernel)
        )
        positives, new_negatives = _aggregate_examples(witnesses_df, base_rate)
        if not len(positives):
            break
        negatives = pa.concat_tables(
            [_exclude_examples(negatives, positives, new_negatives), new_negatives]
        )
        landmarks = _select_landmarks(positives, negatives, svm, n_landmarks)
        significant_positives = positives.filter(
            pc.field("votes") > _LOG_LIKELIHOOD_THRESHOLD / -np.log(base_rate)
        )
        examples = pa.concat_tables(
            [
                positives,
                negatives,
                _exclude_examples(
                    _augment_examples(significant_positives), positives, negatives
                ),
            ]
        )
        svm = fit_svm(sample_df.sparkSession, examples, kernel, landmarks)

    if svm is None:
        odds = (toxic_weight + 1e-9) / (clean_weight + 1e-3)
        return ToxicityModel(
            SvmModel(kernel, pa.array([""]), np.zeros(1)),
            np.array([0, 0, 0, np.log(odds)]),
        )
    return ToxicityModel(svm, _fit_calibration(sample_df, ToxicityScorer(svm)))


def _select_initial_witnesses(
    sample_df: DataFrame, base_rate: float, kernel: SubsequenceKernel
) -> DataFrame:
    """Select the recurring window with the highest log-likelihood ratio in each toxic text.

    The top window of each other sentence is included too if its ratio exceeds the threshold.
    """
    counts_df = _map_sentences(
        sample_df, _count_windows, "window string, n_toxic bigint, n_clean bigint"
    )
    counts_df = counts_df.groupBy("window").agg(
        *(F.sum(name).alias(name) for name in ("n_toxic", "n_clean"))
    )
    recurring_df = counts_df.filter(
        f"n_toxic > 1 AND octet_length(window) >= {kernel.length}"
    )
    skewed_df = recurring_df.filter(
        _is_skewed_toxic(F.col("n_toxic"), F.col("n_clean"), base_rate)
    )
    candidates_df = materialize_stage(
        skewed_df.select("window", _log_likelihood_ratio(base_rate).alias("surprise"))
    )

    windows_df = _map_sentences(
        sample_df.filter("toxic"),
        _extract_windows,
        f"{_WINDOW_SCHEMA}, sentence bigint",
    )
    # Substrings of a toxic phrase score as high as the full phrase, so break ties by length.
    best_window = F.max(F.struct("surprise", F.octet_length("window"), "window")).alias(
        "best"
    )
    best_per_sentence_df = (
        lookup(windows_df, candidates_df, ["window"], "inner")
        .groupBy("ticket", "toxic", "sentence")
        .agg(best_window)
    )
    is_best_in_text = F.col("best") == F.max("best").over(Window.partitionBy("ticket"))
    is_flagged = is_best_in_text | (F.col("best.surprise") > _LOG_LIKELIHOOD_THRESHOLD)
    return best_per_sentence_df.select(
        "ticket", "toxic", "best.window", is_flagged.alias("blamed")
    ).filter("blamed")


def _select_top_scoring_witnesses(sample_df: DataFrame, svm: SvmModel) -> DataFrame:
    """Select the highest-scoring window of each text and of each sentence above `SUSPECT_MARGIN`.

    The `blamed` column flags each text's top window and any window with a positive margin.
    """
    return _map_sentences(
        sample_df,
        partial(_find_suspect_windows, judge=ToxicityScorer(svm)),
        f"{_WINDOW_SCHEMA}, blamed boolean",
    )


def _aggregate_examples(
    witnesses_df: DataFrame, base_rate: float
) -> tuple[pa.Table, pa.Table]:
    """Aggregate witnesses into positive (toxic) and negative (clean) examples, counting one vote per text.

    Positive examples are sorted by the number of texts attributed to them, in descending order.
    """
    deduped = witnesses_df.groupBy("window", "ticket", "toxic").agg(
        F.max("blamed").alias("blamed")
    )
    deduped = deduped.toArrow().sort_by(
        [("window", "ascending"), ("ticket", "ascending")]
    )
    encoded = deduped["window"].combine_chunks().dictionary_encode()
    window_ids = np.asarray(encoded.indices)
    toxic = np.asarray(deduped["toxic"])
    n_windows = len(encoded.dictionary)
    n_toxic = np.bincount(window_ids[toxic], minlength=n_windows)
    n_clean = np.bincount(window_ids[~toxic], minlength=n_windows)
    is_skewed = _is_skewed_toxic(n_toxic, n_clean, base_rate)

    is_flagged = toxic & np.asarray(deduped["blamed"]) & is_skewed[window_ids]
    attribution, votes = _attribute_labels(
        np.asarray(deduped["ticket"])[is_flagged], window_ids[is_flagged], n_windows
    )
    examples = pa.table(
        [encoded.dictionary, np.where(is_skewed, votes, -n_clean)],
        schema=_EXAMPLES_SCHEMA,
    )
    examples = examples.take(np.argsort(-attribution, kind="stable"))
    return examples.filter(pc.field("votes") > 0), examples.filter(
        pc.field("votes") < 0
    )


def _attribute_labels(
    text_ids: np.ndarray, window_ids: np.ndarray, n_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's total attribution and the number of texts in which its share is non-negligible.

    Every sentence of a heavily duplicated toxic text is as skewed as a truly toxic phrase. To separate the two, each
    text iteratively distributes one unit of attribution among its windows, in proportion to their totals across all
    texts. This down-weights windows that occur nowhere else.
    """
    text_indices = np.unique(text_ids, return_inverse=True)[1]
    attribution = np.ones(n_windows)
    for _ in range(_ATTRIBUTION_STEPS):
        shares = (
            attribution[window_ids]
            / np.bincount(text_indices, attribution[window_ids])[text_indices]
        )
        attribution = np.bincount(window_ids, shares, n_windows)
    max_per_text = np.zeros(len(text_ids))
    np.maximum.at(max_per_text, text_indices, attribution[window_ids])
    return attribution, np.bincount(
        window_ids[
            attribution[window_ids]
            >= _MIN_ATTRIBUTION_SHARE * max_per_text[text_indices]
        ],
        minlength=n_windows,
    )


def _is_skewed_toxic[Counts: (Column, np.ndarray)](
    n_toxic: Counts, n_clean: Counts, base_rate: float
) -> Counts:
    """Return whether a window's toxic rate exceeds the midpoint between the base rate and 1."""
    return n_toxic > (1 + base_rate) / 2 * (n_toxic + n_clean)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a window's observed toxic rate against the base rate."""
    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    counts_and_priors = (n_toxic, base_rate), (n_clean, 1 - base_rate)
    return sum(
        n * F.log(F.greatest(n, F.lit(1)) / (n_toxic + n_clean) / prior)
        for n, prior in counts_and_priors
    )


def _select_landmarks(
    positives: pa.Table, negatives: pa.Table, svm: SvmModel | None, n_landmarks: int
) -> pa.Array:
    """Select the top positives for up to half of the landmarks, and the previous SVM's hardest negatives for the rest."""
    top_positives = positives["window"][: max(n_landmarks // 2, 1)].combine_chunks()
    if svm is None:
        return top_positives
    hardness = (
        ToxicityScorer(svm).margins_of(negatives["window"]).round(6) + 1.1
    ) * -np.asarray(negatives["votes"])
    hardest_indices = np.argsort(-hardness, kind="stable")[
        : n_landmarks - len(top_positives)
    ]
    return pa.concat_arrays(
        [top_positives, negatives["window"].take(hardest_indices).combine_chunks()]
    )


def _augment_examples(positives: pa.Table) -> pa.Table:
    """Generate extra positives by inserting or replacing characters, and negatives from each half of a window."""
    variants = []
    for window, votes in zip(*positives.to_pydict().values()):
        rng, phrase, n_variants = (
            random.Random(window),
            window.strip(),
            _AUGMENTATIONS_PER_DOUBLING * (votes - 1).bit_length(),
        )
        halves = phrase[: (len(phrase) + 1) // 2], phrase[len(phrase) // 2 :]
        variants += [
            {"window": window.replace(phrase, half.strip()), "votes": -n_variants // 2}
            for half in halves
        ]
        for _ in range(n_variants):
            obfuscated = phrase
            for n_replaced in rng.choice([[0], [0], [0, 0], [1]]):
                position = rng.randrange(1, max(len(obfuscated), 2))
                obfuscated = (
                    obfuscated[:position]
                    + rng.choice(_FILLER_CHARS)
                    + obfuscated[position + n_replaced :]
                )
            variants.append({"window": window.replace(phrase, obfuscated), "votes": 1})
    return pa.Table.from_pylist(variants, _EXAMPLES_SCHEMA)


def _exclude_examples(examples: pa.Table, *others: pa.Table) -> pa.Table:
    return examples.filter(
        pc.invert(
            pc.is_in(
                examples["window"], pa.concat_tables(others)["window"].combine_chunks()
            )
        )
    )


def _map_sentences(
    sample_df: DataFrame,
    transform: Callable[[pa.RecordBatch, Sentences], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield from transform(
                batch.select(["ticket", "toxic"]), Sentences.of(batch["text"])
            )

    return sample_df.mapInArrow(map_batches, schema)


def _extract_windows(
    texts: pa.RecordBatch, sentences: Sentences
) -> Iterator[pa.RecordBatch]:
    sentence_by_cut = segment_ids(sentences.offsets)
    text_by_sentence = segment_ids(sentences.text_offsets)
    for windows in sentences.windows():
        sentence_ids = np.repeat(
            sentence_by_cut[windows.cuts], np.diff(windows.offsets)
        )
        rows = texts.take(text_by_sentence[sentence_ids]).append_column(
            "window", sentences.spell(windows.starts, windows.stops)
        )
        yield rows.append_column("sentence", pa.array(sentence_ids))


def _count_windows(
    texts: pa.RecordBatch, sentences: Sentences
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts in a batch that contain each window."""
    if window_batches := list(_extract_windows(texts, sentences)):
        deduped = (
            pa.Table.from_batches(window_batches)
            .group_by(["window", "ticket", "toxic"], use_threads=False)
            .aggregate([])
        )
        counts = deduped.group_by("window", use_threads=False).aggregate(
            [("toxic", "sum"), ([], "count_all")]
        )
        n_toxic = counts["toxic_sum"].cast(pa.int64())
        n_clean = pc.subtract(counts["count_all"], n_toxic)
        yield from pa.table(
            {"window": counts["window"], "n_toxic": n_toxic, "n_clean": n_clean}
        ).to_batches(1 << 16)


def _find_suspect_windows(
    texts: pa.RecordBatch, sentences: Sentences, judge: ToxicityScorer
) -> Iterator[pa.RecordBatch]:
    margins, starts, stops = judge.worst_windows(sentences)
    is_flagged = margins > 0
    is_flagged[segment_argmax(margins, np.unique(sentences.text_offsets))] = True
    selected = np.flatnonzero(is_flagged | (margins > SUSPECT_MARGIN))
    rows = texts.take(segment_ids(sentences.text_offsets)[selected])
    rows = rows.append_column(
        "window", sentences.spell(starts[selected], stops[selected])
    )
    yield rows.append_column("blamed", pa.array(is_flagged[selected]))


def _fit_calibration(sample_df: DataFrame, judge: ToxicityScorer) -> np.ndarray:
    """Fit a logistic regression of the labels on each text's calibration features and return its coefficients."""

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"figures": matrix_to_lists(judge.evidence(batch["text"]))}
        )

    features_col = computed(extract_features, "figures array<double>", "text")[
        "figures"
    ].alias("figures")
    rows = (
        sample_df.select("ticket", "toxic", "weight", features_col)
        .toArrow()
        .sort_by("ticket")
    )
    features = lists_to_matrix(rows["figures"].combine_chunks())
    toxic = np.asarray(rows["toxic"])
    weights = np.asarray(rows["weight"]) / np.mean(rows["weight"])

    def loss(coefficients: np.ndarray) -> float:
        log_losses = np.logaddexp(0, np.where(toxic, -1, 1) * (features @ coefficients))
        return (
            weights @ log_losses
            + _CALIBRATION_PENALTY * coefficients @ coefficients / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_CALIBRATION_STEPS):
        predicted = calibrated_probabilities(features, coefficients)
        gradient = (
            features.T @ (weights * (predicted - toxic))
            + _CALIBRATION_PENALTY * coefficients
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = -np.linalg.solve(
            hessian + _CALIBRATION_PENALTY * np.eye(len(coefficients)), gradient
        )
        # A full Newton step can overshoot and oscillate, so run a line search over shorter steps.
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=loss
        )
    return coefficients
