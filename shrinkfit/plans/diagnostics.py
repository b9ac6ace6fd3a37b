"""Error analysis for a fitted model on test ratings.

Test rows use the modelling table schema. Unless stated otherwise, rows with a level unseen in training are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import double
from shrinkfit.functions.statistics import root_mean_square
from shrinkfit.operators.effects import MEAN_FACTOR, EffectsModel
from shrinkfit.operators.fitting import Trainer
from shrinkfit.operators.levels import aggregate_by_level
from shrinkfit.operators.linear import least_squares
from shrinkfit.operators.sketches import bootstrap_rmse
from shrinkfit.settings import FACTOR_COLUMNS, FACTORS, OUTCOME
from shrinkfit.sources.delimited import RATING_COLUMNS
from shrinkfit.sources.tables import create_small_df

# Approximate percentiles have a relative rank error of at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 10_000


def score_covered_rows(
    model: EffectsModel, test_df: DataFrame, reuse: bool = False
) -> DataFrame:
    """Return the rows that the model can score, with their effects, `pred` and `error` (prediction minus rating)."""
    predictions_df = (
        model.attach(test_df, reuse=reuse)
        .withColumn("pred", model.prediction())
        .dropna(subset="pred")
    )
    return predictions_df.withColumn("error", F.col("pred") - F.col(OUTCOME))


def explain(model: EffectsModel, test_df: DataFrame, key: str) -> DataFrame:
    """Return the mean, effects, prediction and residual for every test row, including rows with unseen levels."""
    return model.attach(test_df).select(
        key,
        F.expr(f"{double(model.mean)} AS mu"),
        *[factor.effect_column for factor in model.factors],
        model.prediction().alias("pred"),
        (F.col(OUTCOME) - model.prediction()).alias("residual"),
    )


def compute_cumulative_effect_errors(
    model: EffectsModel, test_df: DataFrame
) -> DataFrame:
    """Return the RMSE of the mean-only baseline and after adding each successive effect."""
    factor_names = [factor.name for factor in model.factors]
    step_metrics = [
        F.struct(
            F.lit(step).alias("step"),
            F.lit(added_factor).alias("added"),
            F.count("*").alias("n_test"),
            root_mean_square(
                model.only(factor_names[:step]).prediction() - F.col(OUTCOME)
            ).alias("rmse"),
        )
        for step, added_factor in enumerate([MEAN_FACTOR, *factor_names])
    ]
    return (
        score_covered_rows(model, test_df)
        .agg(F.array(*step_metrics).alias("rungs"))
        .select(F.inline("rungs"))
    )


def compute_cold_start_errors(model: EffectsModel, test_df: DataFrame) -> DataFrame:
    """Return the RMSE by user and movie cold-start status. Unseen levels have effect 0, so every test row is scored."""
    scored_df = (
        model.attach(test_df)
        .withColumn("pred", model.prediction(unseen_as_zero=True))
        .dropna(subset="pred")
    )
    return scored_df.groupBy(
        F.isnull("b_user").alias("cold_user"), F.isnull("b_movie").alias("cold_movie")
    ).agg(
        F.count("*").alias("n"),
        root_mean_square(F.col("pred") - F.col(OUTCOME)).alias("rmse"),
        root_mean_square(model.only([]).prediction() - F.col(OUTCOME)).alias("rmse_mu"),
    )


def compute_errors_by_level(model: EffectsModel, test_df: DataFrame) -> DataFrame:
    """Return the mean error and RMSE for each level of each factor."""
    return aggregate_by_level(
        score_covered_rows(model, test_df),
        FACTOR_COLUMNS,
        F.count("*").alias("n"),
        F.avg("error").alias("mean_error"),
        root_mean_square(F.col("error")).alias("rmse"),
    )


def calibration(
    model: EffectsModel, test_df: DataFrame, buckets_per_star: int = 4
) -> DataFrame:
    """Compare the mean prediction with the mean actual rating in each prediction bucket."""
    bucket = F.floor(F.col("pred") * buckets_per_star).cast("int").alias("bucket")
    return (
        score_covered_rows(model, test_df)
        .groupBy(bucket)
        .agg(
            F.count("*").alias("n"),
            F.avg("pred").alias("mean_pred"),
            F.avg(OUTCOME).alias("mean_rating"),
            root_mean_square(F.col("error")).alias("rmse"),
        )
    )


def estimate_error_quantiles(
    model: EffectsModel,
    test_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the absolute error from a single mergeable sketch."""
    estimates = F.percentile_approx(
        F.abs("error"), [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    summary_df = score_covered_rows(model, test_df).agg(
        F.count("*").alias("n"), estimates.alias("estimates")
    )
    exploded_df = summary_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct")
    )
    return exploded_df.select(
        "pct", "n", F.get("estimates", F.col("index")).alias("abs_error")
    )


def estimate_rmse_interval(
    model: EffectsModel, test_df: DataFrame, key: str, n_resamples: int = 400
) -> DataFrame:
    """Return the RMSE with a 95% bootstrap interval, without refitting the model. `key` must be unique per test row."""
    return bootstrap_rmse(
        score_covered_rows(model, test_df), key, "error", n_resamples, confidence=0.95
    )


def find_outliers(trainer: Trainer, rmse_multiplier: float = 3.0) -> DataFrame:
    """Return the training ratings whose absolute residual exceeds `rmse_multiplier` times the training RMSE."""
    fitted_df = trainer.fitted_rows(FACTORS, reuse=True)
    rmse = fitted_df.agg(root_mean_square(F.col("residual"))).first()[0] or 0.0
    return fitted_df.filter(F.abs("residual") > rmse_multiplier * rmse).select(
        *RATING_COLUMNS, "residual"
    )


def fit_effect_weights(model: EffectsModel, test_df: DataFrame) -> DataFrame:
    """Fit a linear regression of held-out ratings on the effects. A weight below 1 indicates an overfitted effect."""
    scored_df = score_covered_rows(model, test_df, reuse=True)
    effect_cols = [factor.effect_column for factor in model.factors]
    intercept, weights = least_squares(scored_df, effect_cols, OUTCOME)
    prediction = sum(
        (F.col(effect) * weight for effect, weight in zip(effect_cols, weights)),
        F.lit(intercept),
    )
    n, rmse = scored_df.agg(
        F.count("*"), root_mean_square(prediction - F.col(OUTCOME))
    ).first()
    terms = (
        zip(
            ["intercept", *(factor.name for factor in model.factors)],
            [intercept, *weights],
        )
        if n
        else []
    )
    schema = "term string, weight double, n bigint, rmse double"
    return create_small_df(
        test_df.sparkSession,
        [(term, weight, n, rmse) for term, weight in terms],
        schema,
    )
