"""Nested holdout splits of the valid ratings.

The outer split reserves a validation set that is scored only once, for the final evaluation. The inner split divides
the outer training set again, so that penalties can be tuned without leaking validation data. Both need only the four
rating log columns; the catalogue is joined afterwards, when a split is published or used.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.operators.coverage import (
    HoldoutSplit,
    any_of,
    flag_cold_start,
    split_holdout,
    filter_covered,
)
from shrinkfit.operators.sampling import flag_stratified_samples, sampling_hash
from shrinkfit.plans.modelling_table import with_levels, with_weekday
from shrinkfit.settings import (
    FACTOR_COLUMNS,
    INNER_SAMPLE,
    OUTCOME,
    OUTER_SAMPLE,
    SampleSettings,
)
from shrinkfit.sources.delimited import RATING_COLUMNS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import materialize, scratch_scope

OUTER_TABLES = ("outer_train", "validation")
INNER_TABLES = ("inner_train", "inner_test")
DROPPED_TABLE = "inner_dropped"

# Year and genres are functionally dependent on the movie, so if a movie occurs in training, they do too.
_INDEPENDENT_COLUMNS = ("movie_id", "user_id", "rateday")


class TrainTestSplit(NamedTuple):
    train: DataFrame
    test: DataFrame

    def with_levels(
        self, movies: DataFrame, title: bool = False, reuse: bool = False
    ) -> TrainTestSplit:
        return TrainTestSplit(
            *(with_levels(df, movies, title=title, reuse=reuse) for df in self)
        )


def rating_sampling_hash(seed: str) -> Column:
    """Return the hash that determines a rating's sampling order.

    The rating is hashed as an integer number of half stars, since decimal formatting differs between systems.
    """
    return sampling_hash(
        seed,
        F.col("user_id"),
        F.col("movie_id"),
        F.col("rated_at"),
        F.floor(F.col(OUTCOME) * 2),
    )


def stratified_split(
    ratings: DataFrame, settings: SampleSettings = OUTER_SAMPLE
) -> DataFrame:
    """Add `stratum` and `is_test` columns to valid ratings, without checking training coverage."""
    return flag_stratified_samples(
        ratings,
        OUTCOME,
        rating_sampling_hash(settings.seed),
        {"is_test": settings.share},
    )


def build_outer_split(
    ratings: DataFrame, settings: SampleSettings = OUTER_SAMPLE
) -> TrainTestSplit:
    """Build the training and validation sets. Sampled cold-start rows move back to training, flagged as `returned`."""
    holdout = _build_holdout(ratings, settings)
    # Materialize the few returned rows so that repeated scans of the training set avoid a join.
    returned = materialize(holdout.cold).withColumn("returned", F.lit(True))
    return TrainTestSplit(
        holdout.undrawn.withColumn("returned", F.lit(False)).union(returned),
        holdout.covered,
    )


def build_inner_split(
    outer_train: DataFrame, settings: SampleSettings = INNER_SAMPLE
) -> TrainTestSplit:
    """Build the training and test sets for tuning. Sampled cold-start rows are excluded from both."""
    holdout = _build_holdout(outer_train, settings)
    return TrainTestSplit(holdout.undrawn, holdout.covered)


def publish_outer_split(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    settings: SampleSettings = OUTER_SAMPLE,
) -> DataFrame:
    """Publish the outer split's two tables; return their union with `split` and `returned` columns."""
    with scratch_scope(ratings.sparkSession):
        tables = dict(
            zip(
                OUTER_TABLES,
                build_outer_split(ratings, settings).with_levels(movies, title=True),
            )
        )
        train, validation = OutputFolder(ratings.sparkSession, output).publish_all(
            tables
        )
    return _union_with_split_labels(
        train=train, validation=validation.withColumn("returned", F.lit(False))
    )


def publish_inner_split(
    outer_train: DataFrame,
    movies: DataFrame,
    output: str,
    settings: SampleSettings = INNER_SAMPLE,
) -> DataFrame:
    """Publish the inner split's two tables and its dropped rows; return their union with a `split` label column."""
    with scratch_scope(outer_train.sparkSession):
        holdout = _build_holdout(outer_train, settings)
        enriched_split = TrainTestSplit(holdout.undrawn, holdout.covered).with_levels(
            movies, title=True
        )
        tables = dict(zip(INNER_TABLES, enriched_split)) | {DROPPED_TABLE: holdout.cold}
        train, test, dropped = OutputFolder(
            outer_train.sparkSession, output
        ).publish_all(tables)
    return _union_with_split_labels(train=train, test=test, dropped=dropped)


def covered(candidates: DataFrame, train: DataFrame) -> DataFrame:
    """Return the candidates whose five factor levels all occur in training.

    Both inputs must be enriched from the same catalogue.
    """
    return filter_covered(candidates, train, _INDEPENDENT_COLUMNS)


def find_uncovered_rows(candidates: DataFrame, train: DataFrame) -> DataFrame:
    """Return the candidates that have a level unseen in training, with a `cold_<factor>` flag for each factor."""
    flags = {f"cold_{name}": column for name, column in FACTOR_COLUMNS.items()}
    return flag_cold_start(candidates, train, flags).filter(any_of(flags))


def _build_holdout(ratings: DataFrame, settings: SampleSettings) -> HoldoutSplit:
    rows = with_weekday(ratings.select(*RATING_COLUMNS))
    holdout = split_holdout(
        rows,
        OUTCOME,
        rating_sampling_hash(settings.seed),
        settings.share,
        _INDEPENDENT_COLUMNS,
    )
    return HoldoutSplit(*(df.select(*RATING_COLUMNS) for df in holdout))


def _union_with_split_labels(**splits: DataFrame) -> DataFrame:
    labelled = [df.withColumn("split", F.lit(name)) for name, df in splits.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
