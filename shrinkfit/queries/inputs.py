"""Input loaders shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.operators.effects import EffectsModel
from shrinkfit.operators.fitting import Trainer
from shrinkfit.operators.scoring import HoldoutScorer
from shrinkfit.plans import splits, training
from shrinkfit.plans.modelling_table import (
    build_rows_and_attributes,
    build_modelling_rows,
    filter_valid_ratings,
    with_levels,
)
from shrinkfit.plans.splits import TrainTestSplit
from shrinkfit.settings import FACTORS
from shrinkfit.sources.scratch import new_scratch_path
from shrinkfit.sources.tables import read_table


def read_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(read_table(spark, data_dir, "ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid ratings with their factor levels, for queries that scan them once."""
    return with_levels(
        read_valid_ratings(spark, data_dir), read_movies(spark, data_dir)
    )


def load_reusable_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid ratings with their factor levels, for queries that scan them repeatedly."""
    return build_modelling_rows(*read_ratings_and_movies(spark, data_dir))


def load_training_rows_and_attributes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    """Load training rows and movie attributes separately, to avoid joining the catalogue to every rating."""
    return build_rows_and_attributes(*read_ratings_and_movies(spark, data_dir))


def load_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid probe (held-out test) ratings with their factor levels."""
    return build_modelling_rows(
        read_table(spark, data_dir, "probe_ratings"),
        read_table(spark, data_dir, "movies"),
    )


def load_probe_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return TrainTestSplit(
        load_reusable_training_rows(spark, data_dir), load_probe_rows(spark, data_dir)
    )


def load_outer_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return splits.build_outer_split(read_valid_ratings(spark, data_dir))


def load_inner_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    return splits.build_inner_split(load_outer_split(spark, data_dir).train)


def load_tuning_split(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Load the inner split with its factor levels."""
    return load_inner_split(spark, data_dir).with_levels(
        read_movies(spark, data_dir), reuse=True
    )


def trainer(spark: SparkSession, data_dir: str) -> Trainer:
    """Build a trainer over all valid ratings."""
    return training.build_ratings_trainer(*read_ratings_and_movies(spark, data_dir))


def build_trainer_without_timestamps(spark: SparkSession, data_dir: str) -> Trainer:
    """Build a trainer without the rating timestamps, which take more space than any other column."""
    return training.build_ratings_trainer(
        *read_ratings_and_movies(spark, data_dir), keep=()
    )


def build_probe_scorer(spark: SparkSession, data_dir: str) -> HoldoutScorer:
    """Build a probe-set scorer for candidates fitted to all valid ratings.

    Probe rows get their year and genres from the join with the per-movie aggregates.
    """
    probe_df, _ = build_rows_and_attributes(
        read_table(spark, data_dir, "probe_ratings"), read_movies(spark, data_dir)
    )
    return HoldoutScorer(build_trainer_without_timestamps(spark, data_dir), probe_df)


def fit_default_model(spark: SparkSession, data_dir: str) -> EffectsModel:
    """Fit the model to all valid ratings using the default penalties."""
    return trainer(spark, data_dir).fit(FACTORS)


def train_and_save_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save that model; returns the folder that holds it."""
    model_dir = new_scratch_path(spark, "model")
    training.train_model(*read_ratings_and_movies(spark, data_dir), model_dir)
    return model_dir
