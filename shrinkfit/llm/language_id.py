"""Language identification: predict the language whose context tree encodes a text in the fewest bits.

The trees remain in a distributed table. Code lengths for a bounded number of frequent n-grams are sent to the tasks,
which score nearly all bytes of typical text map-side. The remaining n-grams are counted and joined with the trees, so
code lengths are always exact and the bound affects only the shuffle volume.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import find_sorted, segment_ids_at
from shrinkfit.llm.context_trees import (
    BIT_RESOLUTION,
    START_SYMBOL,
    LanguageModels,
    iter_ngrams,
    train_language_models,
)
from shrinkfit.llm.frames import (
    computed,
    restore_columns,
    stash_columns,
    materialize_stage,
)
from shrinkfit.llm.texts import build_struct_lists
from shrinkfit.operators.joins import lookup, union_all

UNDETERMINED = "und"
FREQUENT_GRAMS = 1 << 16
# A model trained on less text than this would score even its own language poorly.
MIN_TRAINING_BYTES = 1_000

_DIGEST = ("digest_0", "digest_1")
_VERDICT = ("lang_pred", "score", "bits_per_byte")


def with_code_lengths(
    docs: DataFrame, models: LanguageModels, frequent_grams: int = FREQUENT_GRAMS
) -> DataFrame:
    """Add `bits`, the code length of the whole `text` under each language model, in order. Null text counts as empty."""
    rows = _with_digests(docs)
    if not models.n_bytes:
        return restore_columns(rows, bits=F.array().cast("array<double>"))
    return restore_columns(
        lookup(
            rows,
            materialize_stage(_score_distinct_texts(rows, models, frequent_grams)),
            _DIGEST,
        ),
        "bits",
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels, frequent_grams: int = FREQUENT_GRAMS
) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and the text's `bits_per_byte` under that language's model.

    Only `text` is read. The prior is a language's share of the training bytes, and ties go to the first name. If the
    text is null or has no letters, or no language was trained, the result is 'und' with a score of 0 and null bits.

    The driver and each task hold 8 bytes per language for up to `frequent_grams` n-grams. Very long texts are scored in
    chunks, and use another 24 bytes for each distinct infrequent n-gram in each chunk.
    """
    rows = _with_digests(docs)
    if not models.n_bytes:
        return restore_columns(
            rows, **{name: _undetermined_prediction()[name] for name in _VERDICT}
        )
    prediction = (
        _predict_language(F.col("bits"), models.n_bytes)
        .otherwise(_undetermined_prediction())
        .alias("verdict")
    )
    predictions = (
        _score_distinct_texts(rows, models, frequent_grams)
        .select(*_DIGEST, prediction)
        .select(*_DIGEST, "verdict.*")
    )
    return restore_columns(
        lookup(rows, materialize_stage(predictions), _DIGEST), *_VERDICT
    )


def identify_out_of_fold(
    docs: DataFrame, frequent_grams: int = FREQUENT_GRAMS
) -> DataFrame:
    """Like `identify_languages`, but with out-of-fold predictions from models trained on the input's `lang` column.

    Texts are split into two folds by CRC-32, so duplicates share a fold, and each fold is scored by the other's models.
    A row is also 'und' if those models have less than `MIN_TRAINING_BYTES` of training text for its declared language
    or, if its `lang` is null, for every language.
    """
    fold = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit(""))) % 2
    lang = F.col("lang").cast("string")
    # Prefix each language with its fold so that both folds' models are trained and applied in the same passes.
    models = train_language_models(
        docs.select("text", F.concat(fold.cast("string"), lang).alias("lang"))
    )
    if not models.n_bytes:
        return identify_languages(docs, models)

    prediction = _undetermined_prediction()
    slice_start = 1
    for train_fold in (0, 1):
        training_bytes = {
            name[1:]: size
            for name, size in models.n_bytes.items()
            if name[0] == str(train_fold)
        }
        if supported_langs := [
            name for name, size in training_bytes.items() if size >= MIN_TRAINING_BYTES
        ]:
            can_predict = (F.col("fold") != train_fold) & F.coalesce(
                F.col("lang").isin(supported_langs), F.lit(True)
            )
            prediction = F.coalesce(
                F.when(
                    can_predict,
                    _predict_language(
                        F.slice("bits", slice_start, len(training_bytes)),
                        training_bytes,
                    ),
                ),
                prediction,
            )
        slice_start += len(training_bytes)
    rows = _with_digests(docs, fold=fold, lang=lang)
    scored = lookup(
        rows,
        materialize_stage(_score_distinct_texts(rows, models, frequent_grams)),
        _DIGEST,
    )
    return restore_columns(
        scored.withColumn("verdict", prediction).select("*", "verdict.*"), *_VERDICT
    )


def _predict_language(bits: Column, n_bytes: dict[str, int]) -> Column:
    """Build the prediction struct from a text's per-language code lengths, or null if the text has no letters."""
    costs = F.zip_with(
        bits,
        F.lit(np.log2([*n_bytes.values()]).tolist()),
        lambda code_length, log_prior: code_length - log_prior,
    )
    min_cost = F.array_min(costs)
    best_index = F.array_position(costs, min_cost).cast("int")
    odds = F.zip_with(
        costs,
        F.array_repeat(min_cost, len(n_bytes)),
        lambda cost, best_cost: F.pow(2.0, best_cost - cost),
    )
    score = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
    fields = (
        F.element_at(F.lit([*n_bytes]), best_index),
        score,
        F.try_divide(F.element_at(bits, best_index), "n_bytes"),
    )
    return F.when(
        F.col("n_bytes") > 0,
        F.struct(*(field.alias(name) for field, name in zip(fields, _VERDICT))),
    )


def _undetermined_prediction() -> Column:
    return F.expr(
        f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_byte)"
    )


def _with_digests(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    text = F.col("text").cast("string")
    return stash_columns(
        docs,
        text=text,
        **{name: F.xxhash64(F.lit(name), text) for name in _DIGEST},
        **extra_columns,
    )


def _score_distinct_texts(
    rows: DataFrame, models: LanguageModels, frequent_grams: int
) -> DataFrame:
    """Return each distinct text's digest, per-language `bits`, and `n_bytes`, which is 0 if it has no letters."""
    table = (
        models.code_lengths(models.frequent_grams(frequent_grams))
        .toArrow()
        .sort_by("gram")
    )
    sum_columns = ["n_bytes", *models.columns]
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in sum_columns),
            "rest array<struct<gram: bigint, n: bigint>>",
        ]
    )
    partial_scores = computed(
        partial(_score_frequent_ngrams, table=table, order=models.order), schema, "text"
    ).alias("coding")
    texts = materialize_stage(
        rows.select(*_DIGEST, partial_scores)
        .dropDuplicates(_DIGEST)
        .select(*_DIGEST, "coding.*")
    )

    rare_ngrams = texts.select(*_DIGEST, F.inline("rest"))
    rare_scores = lookup(
        rare_ngrams,
        materialize_stage(
            models.code_lengths(
                materialize_stage(rare_ngrams.select("gram").distinct())
            )
        ),
        ["gram"],
        "inner",
    )
    rare_scores = rare_scores.select(
        *_DIGEST, F.lit(0), *(F.col("n") * F.col(name) for name in models.columns)
    )
    bits = F.array(*(F.sum(name) * BIT_RESOLUTION for name in models.columns)).alias(
        "bits"
    )
    return (
        texts.drop("rest")
        .union(rare_scores)
        .groupBy(*_DIGEST)
        .agg(F.sum("n_bytes").alias("n_bytes"), bits)
    )


def _score_frequent_ngrams(
    batch: pa.RecordBatch, table: pa.Table, order: int
) -> pa.RecordBatch:
    """For each text, sum the code lengths of the n-grams found in `table` and count the remaining n-grams."""
    known_grams, *code_lengths = map(np.asarray, table.columns)
    totals = np.zeros((len(code_lengths), len(batch)), np.int64)
    rare_chunks = [np.empty((3, 0), np.int64)]
    for grams, offsets in iter_ngrams(batch["text"], order):
        encoded = pa.array(grams).dictionary_encode()
        distinct_grams = encoded.dictionary.to_numpy()
        gram_ids = encoded.indices.to_numpy().astype(np.int64)
        table_indices, is_known = find_sorted(known_grams, distinct_grams)
        nonempty_texts = np.flatnonzero(np.diff(offsets))
        gram_costs = np.zeros(len(distinct_grams), np.int64)
        for lang_totals, lang_code_lengths in zip(totals, code_lengths):
            gram_costs[is_known] = lang_code_lengths[table_indices[is_known]]
            lang_totals[nonempty_texts] += np.add.reduceat(
                gram_costs[gram_ids], offsets[nonempty_texts]
            )

        rare_positions = np.flatnonzero(
            (~is_known & (distinct_grams & 0xFF != START_SYMBOL))[gram_ids]
        )
        text_gram_keys, counts = np.unique(
            segment_ids_at(offsets, rare_positions) * len(distinct_grams)
            + gram_ids[rare_positions],
            return_counts=True,
        )
        rare_chunks.append(
            np.array(
                [
                    text_gram_keys // len(distinct_grams),
                    distinct_grams[text_gram_keys % len(distinct_grams)],
                    counts,
                ]
            )
        )

    text_ids, grams, counts = np.hstack(rare_chunks)
    has_letter = pc.match_substring_regex(batch["text"], r"\pL").fill_null(False)
    return pa.record_batch(
        {
            "n_bytes": pc.if_else(has_letter, pc.binary_length(batch["text"]), 0).cast(
                pa.int64()
            ),
            **dict(zip(table.column_names[1:], totals)),
            "rest": build_struct_lists(
                np.searchsorted(text_ids, np.arange(len(batch) + 1)),
                gram=grams,
                n=counts,
            ),
        }
    )
