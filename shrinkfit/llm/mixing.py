"""Mix the sources of a corpus to target weights with exact word counts, using only DataFrame operations.

Each source contributes as many full epochs as fit its budget, followed by a partial epoch. For the partial epoch, its
documents are ordered by a seeded hash, and a distributed prefix sum of their sizes finds where the budget runs out.
Only keys and sizes are sorted; the rows holding the text are then compared with their source's cutoff in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.frames import restore_columns, stash_columns, materialize_stage
from shrinkfit.llm.texts import WHITESPACE_CHARS
from shrinkfit.operators.joins import lookup
from shrinkfit.operators.ordering import with_running_totals


@dataclass(frozen=True)
class MixingRecipe:
    """Configuration for splitting a budget of `share` times the total word count across sources.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a sequence that is cycled
    over the sources in code-point order, nulls last. Each source is capped at `max_epochs` times its word count; the
    excess is redistributed to the other sources by weight, up to their own caps.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def allocate_word_budget(docs: DataFrame, recipe: MixingRecipe) -> DataFrame:
    """Add each row's `size` in words, its `source_size` and `target`, and the words `taken` from it across all epochs.

    Per source, `taken` sums to the rounded target. A null `source` is treated as its own source, and a null text has
    size 0. Every row counts regardless of its id; which of several identical rows supplies the last words is
    unspecified. The result doesn't depend on the order or partitioning of the input.
    """
    return restore_columns(
        _compute_allocations(docs, recipe), "size", "source_size", "target", "taken"
    )


def mix_corpus(docs: DataFrame, recipe: MixingRecipe) -> DataFrame:
    """Emit each row once per 0-based `epoch` in which `allocate_word_budget` takes `n_words` > 0 words from it.

    At most one row per source has its `text` truncated, after the word that fills the budget.
    """
    # Avoid filtering on `taken`: predicate pushdown would count every text's words two more times.
    epochs = F.expr("if(taken > 0, sequence(0, (taken - 1) div size), NULL)")
    rows = _compute_allocations(docs, recipe).withColumn("epoch", F.explode(epochs))
    rows = rows.withColumn("n_words", F.expr("least(size, taken - epoch * size)"))
    words = F.regexp_extract_all(
        "text", F.lit(f"\\G[{WHITESPACE_CHARS}]*+[^{WHITESPACE_CHARS}]+"), 0
    )
    truncated_text = F.array_join(F.slice(words, 1, F.col("n_words").cast("int")), "")
    return restore_columns(
        rows,
        "epoch",
        "n_words",
        text=F.when(F.expr("n_words < size"), truncated_text).otherwise(F.col("text")),
    )


def _compute_allocations(docs: DataFrame, recipe: MixingRecipe) -> DataFrame:
    text = F.col("text").cast("string")
    rows = stash_columns(
        docs,
        text=text,
        label=_label(F.col("source")),
        key=F.xxhash64(F.lit(recipe.seed), F.col("doc_id").cast("bigint"), text),
    )
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"[^{WHITESPACE_CHARS}]+")
    ).cast("bigint")
    key_sizes = materialize_stage(
        rows.groupBy("label", "key").agg(F.sum(word_count).alias("size"))
    )
    rows_with_cutoffs = lookup(
        rows,
        _with_cutoffs(key_sizes, _compute_source_budgets(key_sizes, recipe)),
        ["label"],
    )

    off_cutoff = rows_with_cutoffs.filter("NOT key <=> cut_key").withColumn(
        "size", word_count
    )
    off_cutoff = off_cutoff.withColumn("left", F.expr("if(key < cut_key, size, 0)"))
    # Identical rows share a key, so the remaining words are split among the rows tied at the cutoff.
    at_cutoff = materialize_stage(
        rows_with_cutoffs.filter("key = cut_key").withColumns(
            {"size": word_count, "copy": F.monotonically_increasing_id()}
        )
    )
    at_cutoff = with_running_totals(
        at_cutoff, ["label"], ["copy"], {"earlier": F.col("size")}
    )
    at_cutoff = at_cutoff.withColumn("left", F.expr("cut_words - earlier")).drop(
        "copy", "earlier"
    )
    return off_cutoff.unionByName(at_cutoff).withColumn(
        "taken", F.expr("epochs * size + greatest(0, least(size, left))")
    )


def _label(source: Column) -> Column:
    """Encode a source as a non-null string key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _compute_source_budgets(key_sizes: DataFrame, recipe: MixingRecipe) -> DataFrame:
    """Compute each source's `target` and split it into full `epochs` and a remainder in words (`rest`)."""
    sources = _with_source_weights(
        materialize_stage(
            key_sizes.groupBy("label").agg(F.sum("size").alias("source_size"))
        ),
        recipe.weights,
    )
    sources = materialize_stage(
        sources.withColumn("cap", F.col("source_size") * recipe.max_epochs)
    )
    total_words, total_weight = (
        sources.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    # Water-filling: sources reach their caps in order of cap / weight. Each candidate level is the words per unit of
    # weight if only the preceding sources are capped. Wrong candidates underestimate, so the maximum is the true level.
    weighted_sources = sources.filter("weight > 0").withColumn(
        "room", F.expr("cap / weight")
    )
    cumulative = with_running_totals(
        weighted_sources,
        [],
        ["room", "label"],
        {"caps": F.col("cap"), "weights": F.col("weight")},
    )
    candidate_level = F.try_divide(
        recipe.share * total_words - F.col("caps"), total_weight - F.col("weights")
    )
    level = cumulative.agg(F.max(candidate_level)).first()[0] or 0.0

    budget = "bigint(round(target))"
    divisor = "greatest(source_size, 1)"
    targets = sources.select(
        "label", "source_size", F.least(level * F.col("weight"), "cap").alias("target")
    )
    return targets.selectExpr(
        "*", f"{budget} div {divisor} AS epochs", f"{budget} % {divisor} AS rest"
    )


def _with_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        labels = F.array(*[_label(F.lit(name)) for name in weights])
        weight_map = F.map_from_arrays(labels, F.lit([*map(float, weights.values())]))
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "label"), F.lit(0.0))
        )
    numbered = with_running_totals(sources, [], ["label"], {"number": F.lit(1)})
    weight_index = (F.col("number") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([*map(float, weights)]), weight_index)
    ).drop("number")


def _with_cutoffs(key_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add `cut_key`, the key at which a source's partial epoch ends, and `cut_words`, the words left for that key."""
    cumulative = with_running_totals(
        key_sizes, ["label"], ["key"], {"earlier": F.col("size")}
    )
    boundary_rows = lookup(
        cumulative, budgets.select("label", "rest"), ["label"]
    ).filter("earlier <= rest AND rest < earlier + size")
    cutoffs = materialize_stage(
        boundary_rows.selectExpr(
            "label", "key AS cut_key", "rest - earlier AS cut_words"
        )
    )
    return materialize_stage(lookup(budgets.drop("rest"), cutoffs, ["label"]))
