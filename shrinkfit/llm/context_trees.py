"""Prediction by partial matching (PPM), with every language's context tree in one distributed table.

A tree stores byte contexts with the counts of the bytes that followed them. A byte is encoded in the longest context in
which it was observed. Each longer known context costs an escape, with probabilities from Moffat's method C, and the
bytes observed in that context are then excluded from shorter ones.

With static counts, the code length is a plain sum. Every known context of the byte adds its escape cost, and every
context in which the byte was observed adds a correction relative to escaping to the next shorter one. Scoring therefore
only needs joins by key, and no executor has to hold a whole tree. A node is encoded as an integer made of a leading 1
followed by its bytes, so the root is 1. An n-gram (`gram`) is a byte together with the `order` preceding bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shrinkfit.llm.frames import split_batches, materialize_stage
from shrinkfit.llm.texts import Texts, uint64_windows
from shrinkfit.operators.joins import lookup
from shrinkfit.sources.outputs import OutputFolder

# This byte never occurs in UTF-8, so it can pad the context at the start of a text.
START_SYMBOL = 0xFF
# Code lengths are summed as integer multiples of this value, so results do not depend on summation order.
BIT_RESOLUTION = 2.0**-24

_MAX_ORDER = 6
_CHUNK_BYTES = 1 << 21
# Extra bits of precision for the individual terms of a code length.
_GUARD_BITS = 16


@dataclass(frozen=True)
class LanguageModels:
    """A context tree for each language, with contexts of up to `order` bytes."""

    order: int
    n_bytes: dict[str, int]
    """Number of training bytes per language, sorted by language name."""
    terms: DataFrame
    """One row per `lang` and node, with the node as `key`, its count `n` and its code length term in `units`. Each
    context has an additional row under the negated key that holds its escape cost."""

    @property
    def columns(self) -> list[str]:
        """Names of the code length columns, one per language."""
        return [f"units_{index}" for index in range(len(self.n_bytes))]

    def code_lengths(self, ngrams: DataFrame) -> DataFrame:
        """Return the code length of each `gram`'s last byte per language, in multiples of `BIT_RESOLUTION`.

        The input must be materialized and deduplicated.
        """
        nodes = [node for node, _ in _suffix_nodes(self.order)]
        keys = F.array(*nodes, *(-F.shiftright(node, 8) for node in nodes))
        matched = lookup(
            ngrams.select("gram", F.explode(keys).alias("key")),
            self.terms.drop("n"),
            ["key"],
            "inner",
        )
        totals = (
            F.sum(F.when(F.col("lang") == lang, F.col("units")))
            for lang in self.n_bytes
        )
        rounded = [
            F.shiftright(total + (1 << _GUARD_BITS - 1), _GUARD_BITS)
            for total in totals
        ]
        return matched.groupBy("gram").agg(*rounded).toDF("gram", *self.columns)

    def frequent_grams(self, limit: int) -> DataFrame:
        """Return up to `limit` of the most frequent training n-grams, read from a materialized table.

        N-grams are binned by log count, and each bin is included either completely or not at all.
        """
        prefix = 256 ** (self.order + 1)
        grouped = self.terms.filter(F.col("key") >= prefix).groupBy(
            (F.col("key") - prefix).alias("gram")
        )
        binned = materialize_stage(
            grouped.agg(F.floor(4 * F.log2(F.sum("n"))).alias("magnitude"))
        )
        bins = sorted(binned.groupBy("magnitude").count().collect(), reverse=True)
        top_bins = [
            bin_id
            for (bin_id, _), total in zip(bins, accumulate(size for _, size in bins))
            if total <= limit
        ]
        return binned.filter(F.col("magnitude").isin(top_bins)).select("gram")

    def save(
        self, folder: OutputFolder, name: str = "language_models"
    ) -> LanguageModels:
        """Publish the models as a single new version and return them reloaded from storage."""
        folder.publish_bundle(
            name, {"terms": self.terms}, {"order": self.order, "n_bytes": self.n_bytes}
        )
        return LanguageModels.load(folder, name)

    @staticmethod
    def load(folder: OutputFolder, name: str = "language_models") -> LanguageModels:
        tables, metadata = folder.read_bundle(name)
        return LanguageModels(**metadata, **tables)


def train_language_models(docs: DataFrame, order: int = 3) -> LanguageModels:
    """Train a PPM model per language on all texts with a non-null `lang`, lowercasing ASCII letters.

    Duplicate rows are counted each time, and nothing is pruned. The trees are held in a scratch table until saved.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    ngram_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
    )
    suffixes = F.array(
        *(
            F.struct(node.alias("node"), backoff.alias("shorter"))
            for node, backoff in _suffix_nodes(order)
        )
    )
    total = F.sum("n").alias("n")
    nodes = (
        ngram_counts.groupBy("lang", "gram")
        .agg(total)
        .select("lang", F.inline(suffixes), "n")
    )
    nodes = (
        nodes.groupBy("lang", "node", "shorter")
        .agg(total)
        .withColumn("context", F.shiftright("node", 8))
    )
    nodes = materialize_stage(
        nodes.withColumn("mass", _aggregate_over_siblings(F.sum(F.col("n") + 1)))
    )

    n_bytes = nodes.filter("context = 1").groupBy("lang").agg(total).collect()
    return LanguageModels(
        order, dict(sorted(n_bytes)), materialize_stage(_compute_node_terms(nodes))
    )


def iter_ngrams(
    values: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of n-grams, one per byte, with the start offset of each text in the chunk.

    Padding n-grams between two texts end in `START_SYMBOL` and belong to neither text.
    """
    texts = Texts.of(values).lower_case()
    padded = np.insert(texts.data, np.repeat(texts.offsets[:-1], order), START_SYMBOL)
    offsets = texts.offsets + order * np.arange(len(texts.offsets))
    windows = uint64_windows(padded, ">")[: len(padded) - order]
    for start in range(0, len(windows), _CHUNK_BYTES):
        ngrams = (windows[start : start + _CHUNK_BYTES] >> 8 * (7 - order)).view(
            np.int64
        )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 4 * _CHUNK_BYTES):
        for lang in batch["lang"].unique():
            for ngrams, _ in iter_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                gram, n = pc.value_counts(ngrams).flatten()
                counts = pa.record_batch(
                    {"lang": pa.repeat(lang, len(n)), "gram": gram, "n": n}
                )
                yield counts.filter(gram.to_numpy() & 0xFF != START_SYMBOL)


def _suffix_nodes(order: int) -> list[tuple[Column, Column]]:
    """Return the node for each suffix of `gram`, paired with its backoff node (the suffix without its first byte)."""
    nodes = [F.col("gram") % 256**length + 256**length for length in range(order + 2)]
    return list(zip(nodes[1:], nodes))


def _compute_node_terms(nodes: DataFrame) -> DataFrame:
    """Convert node counts to code length terms.

    A node has at most 256 siblings and at most 256 nodes that back off to it, so there are no hot keys.
    """
    backoff = nodes.selectExpr(
        "lang", "node AS shorter", "n AS shorter_n", "mass AS shorter_mass"
    ).hint("merge")
    # The root backs off to a uniform distribution over 256 bytes, which gives every sum its base cost of 8 bits.
    nodes = nodes.join(backoff, ["lang", "shorter"], "left").fillna(
        {"shorter_n": 1, "shorter_mass": 256}
    )
    # Excluding a context's bytes rescales all backoff probabilities equally, so the factor is folded into the escape.
    remaining_mass = F.col("shorter_mass") - _aggregate_over_siblings(
        F.sum("shorter_n")
    )
    mass_per_symbol = remaining_mass / _aggregate_over_siblings(F.count("*"))
    first_sibling = _aggregate_over_siblings(F.min("node"))
    nodes = nodes.withColumns({"spread": mass_per_symbol, "first": first_sibling})
    terms = nodes.selectExpr(
        *("lang", "n"),
        """stack(2, node, log2(shorter_n / n / spread),
                 if(node = first, -context, NULL), log2(mass * spread / shorter_mass) + if(context = 1, 8, 0)
           ) AS (key, bits)""",
    )
    units = (
        F.rint(F.col("bits") / BIT_RESOLUTION * 2**_GUARD_BITS)
        .cast("bigint")
        .alias("units")
    )
    return terms.filter("key IS NOT NULL").select(
        "lang", "key", F.when(F.col("key") > 0, F.col("n")).alias("n"), units
    )


def _aggregate_over_siblings(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("lang", "context"))
