"""Cold-start detection, and holdout splits whose test set contains only rows a model can score.

A level is cold if it does not occur in the training data; null counts as a regular level. A row is covered if none of
its levels is cold. The levels do not have to occur together in a single training row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import fits_broadcast, lookup_all
from shrinkfit.operators.sampling import flag_stratified_samples
from shrinkfit.sources.scratch import materialize


class HoldoutSplit(NamedTuple):
    """Three disjoint subsets that together contain every input row. The caller decides how to handle the cold rows."""

    undrawn: DataFrame
    covered: DataFrame
    cold: DataFrame


def flag_cold_start(
    candidates: DataFrame, train: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Add a boolean column for each `{flag: column}` entry, true where the candidate's value in that column is cold."""
    columns = [quoted(column) for column in flags.values()]
    combined = train.select(*columns, F.lit(False).alias("_is_candidate")).union(
        candidates.select(*columns, F.lit(True))
    )
    return _join_cold_start_flags(candidates, combined, flags)


def filter_covered(
    candidates: DataFrame, train: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the candidates whose value in each of `columns` occurs in the training data."""
    flags = _flag_names(columns)
    return flag_cold_start(candidates, train, flags).filter(~any_of(flags)).drop(*flags)


def split_holdout(
    df: DataFrame,
    label_col: str,
    sampling_key: Column,
    fraction: float,
    columns: Sequence[str],
) -> HoldoutSplit:
    """Take a stratified sample and split it into covered and cold rows, using the unsampled rows as training data."""
    tagged = flag_stratified_samples(
        df, label_col, sampling_key, {"_is_candidate": fraction}
    )
    flags = _flag_names(columns)
    holdout = _join_cold_start_flags(
        tagged.filter("_is_candidate").select(*map(quoted, df.columns)),
        tagged,
        flags,
        reuse=True,
    )
    splits = (
        tagged.filter("NOT _is_candidate"),
        holdout.filter(~any_of(flags)),
        holdout.filter(any_of(flags)),
    )
    return HoldoutSplit(*[split.select(*map(quoted, df.columns)) for split in splits])


def any_of(flags: Iterable[str]) -> Column:
    return F.expr(" OR ".join(map(quoted, flags)) or "false")


def _flag_names(columns: Sequence[str]) -> dict[str, str]:
    return {f"_cold_{index}": column for index, column in enumerate(columns)}


def _join_cold_start_flags(
    candidates: DataFrame,
    combined: DataFrame,
    flags: Mapping[str, str],
    reuse: bool = False,
) -> DataFrame:
    if not flags:
        return candidates
    # There are far fewer cold levels than training levels, so they can often be broadcast when the latter cannot.
    columns = list(dict.fromkeys(map(quoted, flags.values())))
    grouping_flags = [
        (F.grouping(quoted(column)) == 0).alias(flag) for flag, column in flags.items()
    ]
    levels = combined.groupingSets([[column] for column in columns], *columns)
    cold_levels = materialize(
        levels.agg(
            F.bool_and("_is_candidate").alias("_is_cold"), *grouping_flags
        ).filter("_is_cold")
    )
    lookups = [
        (cold_levels.filter(quoted(flag)).select(quoted(key), quoted(flag)), [key])
        for flag, key in flags.items()
    ]
    if not fits_broadcast(cold_levels):
        # Materialize each lookup separately so that a small one doesn't inherit the size estimate of a large one.
        lookups = [(materialize(table), keys) for table, keys in lookups]
    return lookup_all(candidates, lookups, reuse=reuse).fillna(False, list(flags))
