"""Train a toxicity classifier on labelled documents or sentences, and score a corpus without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.frames import (
    BATCH_BYTES,
    computed,
    restore_columns,
    stash_columns,
    materialize_stage,
)
from shrinkfit.llm.sentence_svm import fit
from shrinkfit.llm.string_kernel import SubsequenceKernel
from shrinkfit.llm.toxicity_model import (
    ToxicityScorer,
    ToxicityModel,
    calibrated_probabilities,
)
from shrinkfit.operators.joins import lookup
from shrinkfit.sources.tables import create_small_df


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_texts_per_label: int = 5_000,
    max_bytes_per_label: int = 12 << 20,
    n_landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the documents or single sentences whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    For each label, training samples at most `max_texts_per_label` distinct texts and `max_bytes_per_label` bytes, in
    hash order. No other limit applies: every sampled sentence is used, regardless of word length. Null ids, texts and
    labels are ignored, duplicate rows count once, and a text with both labels is treated as toxic. Without examples
    of both labels, the model gives all texts the same score.
    """
    texts = (
        docs.select("doc_id", _text().alias("text"))
        .dropna()
        .withColumn("ticket", F.xxhash64("text"))
    )
    labels_by_doc = (
        labels.select("doc_id", F.col("toxic").cast("int")).dropna().groupBy("doc_id")
    )
    text_sizes = materialize_stage(
        texts.select("doc_id", "ticket", F.octet_length("text").alias("size"))
    )
    labelled = lookup(
        text_sizes,
        materialize_stage(labels_by_doc.agg((F.max("toxic") > 0).alias("toxic"))),
        ["doc_id"],
        "inner",
    )
    candidates = materialize_stage(
        labelled.groupBy("ticket", "size").agg(F.max("toxic").alias("toxic"))
    )

    sampled_rows, sampled_bytes = [], 0
    for toxic, label_count in candidates.groupBy("toxic").count().collect():
        text_hashes, remaining_bytes = [], max_bytes_per_label
        for text_hash, size, _ in (
            candidates.filter(F.col("toxic") == toxic)
            .orderBy("ticket")
            .take(max_texts_per_label)
        ):
            if size <= remaining_bytes:
                text_hashes.append(text_hash)
                remaining_bytes -= size
        sampled_rows += [
            (text_hash, toxic, label_count / len(text_hashes))
            for text_hash in text_hashes
        ]
        sampled_bytes += max_bytes_per_label - remaining_bytes

    sample_keys = F.broadcast(
        create_small_df(
            docs.sparkSession,
            sampled_rows,
            "ticket bigint, toxic boolean, weight double",
        )
    )
    n_partitions = sampled_bytes // BATCH_BYTES + 1
    sample = (
        texts.drop("doc_id")
        .join(sample_keys, "ticket")
        .distinct()
        .repartition(n_partitions, "ticket")
    )
    return fit(materialize_stage(sample), kernel, n_landmarks)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic, and `predicted`, which is 1 when `score` >= 0.5.

    The score depends only on the text, so identical texts get the same score. Null or empty text is scored as having
    no suspicious content. Very long texts are scored in chunks, but one with no spaces can use up to about 60 times
    its size in memory.
    """
    scorer = ToxicityScorer(model.machine)

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "score": calibrated_probabilities(
                    scorer.evidence(batch["text"]), model.calibration
                )
            }
        )

    score_struct = computed(score_batch, "score double", "text")
    scored = stash_columns(docs, text=_text()).withColumn(
        "score", score_struct["score"]
    )
    return restore_columns(
        scored, "score", predicted=(F.col("score") >= 0.5).cast("int")
    )


def _text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))
