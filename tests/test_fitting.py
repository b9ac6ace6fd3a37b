"""Tests for the additive model, on a synthetic dataset small enough to derive expected values from exact fractions."""

import math
from dataclasses import replace

import pytest

from shrinkfit.operators import residual_sums
from shrinkfit.operators.effects import EffectsModel, Factor
from shrinkfit.operators.fitting import Trainer, fit_effects
from shrinkfit.plans.modelling_table import build_modelling_rows
from shrinkfit.plans.training import (
    UnscoredRowsError,
    compute_strict_rmse,
    fit_model,
    build_ratings_trainer,
)
from shrinkfit.settings import FACTORS, NAIVE_FACTORS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import SCHEMAS, create_small_df
from tests.comparison import assert_same_rows, collect_sorted_tuples

MONDAY = 1000080000
TUESDAY = 1000166400
WEDNESDAY = 1000252800
SUNDAY = 1000684799
MOVIES = [
    (1, "Paper Harbor (1995)", "Comedy|Drama"),
    (2, "Iron Orchard Road (1995)", "Action"),
    (3, "Quiet Lanterns (2001)", "Comedy|Drama"),
    (4, "Salt Engine (1984)", "Action"),
    (5, "Unseen Meridian (2001)", "Action"),
]
TRAIN = [
    (1, 1, 5, MONDAY),
    (1, 2, 3, TUESDAY),
    (1, 3, 4.5, SUNDAY),
    (2, 1, 4, MONDAY),
    (2, 2, 2, MONDAY),
    (2, 4, 1.5, SUNDAY),
    (3, 1, 3.5, TUESDAY),
    (3, 3, 5, SUNDAY),
    (3, 4, 3, SUNDAY),
    (4, 2, 3.5, TUESDAY),
]
SEEN_LEVEL_RATINGS = [
    (1, 4, 3, MONDAY),
    (2, 3, 3.5, TUESDAY),
    (3, 2, 3, SUNDAY),
    (4, 1, 4.5, SUNDAY),
]
COLD_START_RATINGS = [(9, 1, 4, MONDAY), (1, 5, 2, MONDAY), (4, 3, 4, WEDNESDAY)]

REGULARIZED_FACTORS = [
    factor.with_penalty(penalty) for factor, penalty in zip(FACTORS, [2, 1, 3, 1, 2])
]
REGULARIZED_EFFECTS = {
    "movie": [0.4, -0.4, 0.625, -0.625],
    "user": [0.34375, -0.59375, 0.15, 0.2],
    "year": [-0.16125, 0.016667, 0.15125],
    "weekday": [0.2234375, -0.2109375, -0.006],
}
CASES = {
    "no shrinkage": (
        NAIVE_FACTORS,
        {
            "movie": [0.666667, -0.666667, 1.25, -1.25],
            "user": [0.25, -0.583333, 0.111111, 0.666667],
            "year": [0.236111, -0.018519, -0.180556],
            "weekday": [0.268519, -0.268519, 0],
            "genres": [-0.001852, 0.001852],
        },
        [3.002778, 3.719444, 2.924074, 4.816667],
        0.196345,
    ),
    "genres ignore the weekday": (
        REGULARIZED_FACTORS,
        REGULARIZED_EFFECTS | {"genres": [-0.183393, 0.18625]},
        [3.097545, 3.6578125, 3.077274, 4.296917],
        0.142858,
    ),
    "complete residuals": (
        [replace(factor, ignores=()) for factor in REGULARIZED_FACTORS],
        REGULARIZED_EFFECTS | {"genres": [-0.153330, 0.154259]},
        [3.127607, 3.625821, 3.107336, 4.264926],
        0.157238,
    ),
}


def create_ratings_and_movies(spark, ratings):
    return create_small_df(spark, ratings, SCHEMAS["ratings"]), create_small_df(
        spark, MOVIES, SCHEMAS["movies"]
    )


def create_enriched_ratings(spark, ratings):
    return build_modelling_rows(*create_ratings_and_movies(spark, ratings))


@pytest.fixture(scope="module")
def trainer(spark):
    return build_ratings_trainer(*create_ratings_and_movies(spark, TRAIN))


@pytest.mark.parametrize("case", CASES)
def test_effects_predictions_and_rmse_match_expected(spark, trainer, case):
    factors, effects, predictions, rmse = CASES[case]
    model = trainer.fit(factors)
    scored_df = model.predict(create_enriched_ratings(spark, SEEN_LEVEL_RATINGS))
    assert (model.mean, model.n_rows) == (3.5, 10)
    for name, expected in effects.items():
        assert [
            effect for _, _, effect in collect_sorted_tuples(model.tables[name])
        ] == pytest.approx(expected, abs=1e-6)
    assert [row[-1] for row in collect_sorted_tuples(scored_df)] == pytest.approx(
        predictions, abs=1e-6
    )
    assert compute_strict_rmse(scored_df) == (4, pytest.approx(rmse, abs=1e-6))


def test_unseen_level_predicts_null_and_fails_validation(spark, trainer):
    scored_df = trainer.fit(REGULARIZED_FACTORS).predict(
        create_enriched_ratings(spark, COLD_START_RATINGS)
    )
    assert [row.pred for row in scored_df.collect()] == [None] * 3
    with pytest.raises(UnscoredRowsError, match="3 of 3"):
        compute_strict_rmse(scored_df)


@pytest.mark.parametrize(
    "coarse",
    [
        (),
        ("genres",),
        ("movie", "weekday"),
        ("movie", "user", "year", "weekday", "genres"),
    ],
)
def test_preaggregation_and_deferred_movie_join_do_not_change_model(
    spark, trainer, coarse
):
    factors = [
        replace(factor, coarse=factor.name in coarse) for factor in REGULARIZED_FACTORS
    ]
    expected = trainer.fit(REGULARIZED_FACTORS).describe()
    assert_same_rows(
        fit_model(create_enriched_ratings(spark, TRAIN), factors).describe(), expected
    )


def test_deferred_movie_join_supports_any_factor_order(spark):
    factors = [replace(factor, ignores=()) for factor in reversed(REGULARIZED_FACTORS)]
    deferred_join_model = build_ratings_trainer(
        *create_ratings_and_movies(spark, TRAIN)
    ).fit(factors)
    assert_same_rows(
        deferred_join_model.describe(),
        fit_model(create_enriched_ratings(spark, TRAIN), factors).describe(),
    )


def test_fitted_rows_match_model_predictions(spark, trainer):
    columns = ["user_id", "movie_id", "rated_at", "pred"]
    expected = trainer.fit(REGULARIZED_FACTORS).predict(
        create_enriched_ratings(spark, TRAIN)
    )
    assert_same_rows(
        trainer.fitted_rows(REGULARIZED_FACTORS).select(columns),
        expected.select(columns),
    )


def test_changing_last_penalty_reuses_cached_sums(trainer, monkeypatch):
    trainer.fit(REGULARIZED_FACTORS)
    monkeypatch.setattr(
        residual_sums,
        "materialize",
        lambda df: pytest.fail("the stored sums should have been reused"),
    )
    trainer.fit([*REGULARIZED_FACTORS[:-1], REGULARIZED_FACTORS[-1].with_penalty(99)])


def test_save_and_load_preserves_predictions(spark, trainer, tmp_path):
    model = trainer.fit(
        [*REGULARIZED_FACTORS[:-1], REGULARIZED_FACTORS[-1].with_penalty(math.inf)]
    )
    model.save(OutputFolder(spark, tmp_path))
    reloaded = EffectsModel.load(OutputFolder(spark, tmp_path))
    df = create_enriched_ratings(spark, SEEN_LEVEL_RATINGS + COLD_START_RATINGS)
    assert reloaded.factors == model.factors
    assert_same_rows(reloaded.predict(df), model.predict(df), tolerance=0)


def test_supports_arbitrary_column_names_and_types(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, true), (3, true), (8, NULL) AS t(`units sold`, `on.sale`)"
    )
    model = fit_effects(df, "units sold", [Factor("sale price", "on.sale")])
    assert collect_sorted_tuples(model.predict(df)) == [
        (1, True, 2.0),
        (3, True, 2.0),
        (8, None, 8.0),
    ]


@pytest.mark.parametrize("penalty", [-0.1, math.nan])
def test_rejects_negative_or_nan_penalty(penalty):
    with pytest.raises(ValueError, match="must be 0 or more"):
        FACTORS[0].with_penalty(penalty)


@pytest.mark.parametrize("outcome", [None, math.nan])
def test_rejects_missing_outcome(spark, outcome):
    with pytest.raises(ValueError, match="in 1 training rows"):
        fit_effects(
            create_small_df(spark, [(1, 2.0), (1, outcome)], "x int, y double"),
            "y",
            [Factor("x", "x")],
        )


@pytest.mark.parametrize(
    "factors",
    [
        [],
        [Factor("a", "id"), Factor("b", "id")],
        [Factor("a", "id", ignores=("b",)), Factor("b", "other")],
    ],
)
def test_rejects_inconsistent_factors(spark, factors):
    with pytest.raises(ValueError, match="factor"):
        Trainer(spark.range(1), "id", factors)
