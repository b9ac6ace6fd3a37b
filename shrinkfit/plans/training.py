"""Rating model lifecycle: training, persistence, validation, batch scoring and retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.functions.statistics import strict_rmse
from shrinkfit.operators.backfitting import fit_jointly
from shrinkfit.operators.effects import EffectsModel, Factor
from shrinkfit.operators.fitting import Trainer
from shrinkfit.operators.merging import find_new_rows
from shrinkfit.plans.modelling_table import (
    derive_movie_levels,
    filter_valid_ratings,
    with_levels,
    with_weekday,
)
from shrinkfit.plans.splits import TrainTestSplit
from shrinkfit.settings import FACTORS, OUTCOME, TARGET_RMSE
from shrinkfit.sources.delimited import RATING_COLUMNS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.tables import create_small_df


class UnscoredRowsError(RuntimeError):
    """Raised when a test set that should be covered by its training set contains an unseen factor level."""


def build_ratings_trainer(
    ratings: DataFrame, movies: DataFrame, keep: Sequence[str] = ("rated_at",)
) -> Trainer:
    """Build a trainer over all valid ratings. It needs no modelling table and shuffles by movie at most once."""
    return Trainer(
        with_weekday(filter_valid_ratings(ratings)),
        OUTCOME,
        FACTORS,
        keep,
        derive_movie_levels(movies),
    )


def fit_model(
    rows: DataFrame,
    factors: Sequence[Factor] = FACTORS,
    attributes: DataFrame | None = None,
) -> EffectsModel:
    """Fit the rating model to modelling rows in one forward pass. `attributes` optionally supplies movie attributes."""
    return Trainer(rows, OUTCOME, factors, attributes=attributes).fit(factors)


def fit_joint_model(
    rows: DataFrame,
    tolerance: float = 0.004,
    max_rounds: int = 100,
    attributes: DataFrame | None = None,
) -> EffectsModel:
    """Fit all five effects to their joint optimum, or raise `NotConvergedError`. See `fit_model` for `attributes`."""
    attribute_tables = None if attributes is None else {"movie": attributes}
    return fit_jointly(
        rows,
        OUTCOME,
        FACTORS,
        {"movie": ("year", "genres")},
        tolerance,
        max_rounds,
        attribute_tables,
    )


def train_model(
    ratings: DataFrame,
    movies: DataFrame,
    output: str,
    factors: Sequence[Factor] = FACTORS,
) -> EffectsModel:
    """Fit the model to all valid ratings and save it in the output folder."""
    return (
        build_ratings_trainer(ratings, movies, keep=())
        .fit(factors)
        .save(OutputFolder(ratings.sparkSession, output))
    )


def load_model(spark: SparkSession, folder: str) -> EffectsModel:
    """Load the latest model saved in a job's output folder."""
    return EffectsModel.load(OutputFolder(spark, folder))


def predict_requests(
    requests: DataFrame, movies: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Score every request with the saved model and publish the results. `pred` is null if any level is unseen."""
    spark = requests.sparkSession
    predictions = load_model(spark, model_folder).predict(
        with_levels(requests, movies, time="requested_at")
    )
    return OutputFolder(spark, output).publish(
        "predictions", predictions.select("request_id", "pred")
    )


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with `n`, `n_unscored` and `rmse`. The RMSE is null unless every row has a `pred`."""
    error = F.col("pred") - F.col(OUTCOME)
    return predictions.agg(
        F.count("*").alias("n"),
        F.count_if(error.isNull()).alias("n_unscored"),
        strict_rmse(error).alias("rmse"),
    )


def compute_strict_rmse(predictions: DataFrame) -> tuple[int, float | None]:
    """Return the row count and RMSE of a test set, or raise `UnscoredRowsError` if any prediction is missing."""
    n, n_unscored, rmse = summarize_errors(predictions).first()
    if n_unscored:
        raise UnscoredRowsError(
            f"{n_unscored} of {n} test rows have a level that the model was not trained on"
        )
    return n, rmse


def evaluate_holdout(
    split: TrainTestSplit, movies: DataFrame, factors: Sequence[Factor]
) -> DataFrame:
    """Fit on the training set and score the test set; return a single row with `n_train`, `n_test`, `mu` and `rmse`."""
    model = build_ratings_trainer(split.train, movies).fit(factors)
    n_test, rmse = compute_strict_rmse(model.predict(with_levels(split.test, movies)))
    schema = "n_train bigint, n_test bigint, mu double, rmse double"
    return create_small_df(
        split.train.sparkSession, [(model.n_rows, n_test, model.mean, rmse)], schema
    )


def validate_model(
    outer_split: TrainTestSplit,
    movies: DataFrame,
    output: str,
    factors: Sequence[Factor] = FACTORS,
    target: float = TARGET_RMSE,
) -> DataFrame:
    """Refit with the given penalties, score the validation set once, and publish the RMSE with a `meets_target` flag."""
    metrics = evaluate_holdout(outer_split, movies, factors).withColumnRenamed(
        "n_test", "n_validation"
    )
    report = metrics.withColumn("meets_target", F.col("rmse") < target)
    return OutputFolder(metrics.sparkSession, output).publish(
        "validation_error", report
    )


def refresh_model(
    ratings: DataFrame, feed: DataFrame, movies: DataFrame, model_folder: str
) -> DataFrame:
    """Retrain a model fitted on `ratings` with the new rows in `feed`, save it, and report the old and new effects.

    New ratings shift the global mean and therefore every effect, so the model is fully refitted with its saved penalties.
    Readers see the previous version until the new one is completely written.
    """
    old_model = load_model(ratings.sparkSession, model_folder)
    new_ratings = materialize(
        find_new_rows(filter_valid_ratings(feed).select(*RATING_COLUMNS), ratings)
    )
    new_model = train_model(
        ratings.select(*RATING_COLUMNS).unionByName(new_ratings),
        movies,
        model_folder,
        old_model.factors,
    )
    old_effects = old_model.describe().toDF(
        "old_factor", "old_level", "old_n", "old_effect"
    )
    effect_changes = new_model.describe().join(
        old_effects, F.expr("factor = old_factor AND level <=> old_level"), "left"
    )
    return effect_changes.selectExpr(
        "factor",
        "level",
        "n",
        "n - coalesce(old_n, 0) AS n_added",
        "effect",
        "old_effect",
    )
