"""Test the accuracy of matrix factorization, taste clustering and the random forest on held-out ratings."""

import numpy as np
import pytest

from shrinkfit.operators.factorization import FactorizationSettings, factorize
from shrinkfit.plans.training import build_ratings_trainer
from shrinkfit.queries import inputs
from shrinkfit.settings import FACTORS
from shrinkfit.sources.tables import read_table, create_small_df
from tests.brute_force import Ratings, root_mean_square
from tests.comparison import assert_same_rows


def join_predictions_with_actuals(query, spark, data_dir):
    """Join a query's predictions to the actual ratings, asserting that they cover exactly the scorable test rows."""
    predictions = query(spark, data_dir).toPandas().set_index("probe_id").sort_index()
    actuals = Ratings(data_dir).test_rows.sort_index()
    assert predictions.index.equals(actuals.index)
    assert predictions.base_pred.to_numpy() == pytest.approx(
        actuals.pred.to_numpy(), abs=1e-9
    )
    assert np.isfinite(predictions.pred).all()
    return actuals.drop(columns="pred").join(predictions)


def compute_rmse_ratio(scored):
    return root_mean_square(scored.pred - scored.rating) / root_mean_square(
        scored.base_pred - scored.rating
    )


def test_factorization_recovers_missing_entries_of_low_rank_matrix(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(50, 2)) @ rng.normal(size=(2, 40))
    entries = [
        (2**40 + row, f"c{column}", value, rng.random() < 0.8)
        for (row, column), value in np.ndenumerate(matrix)
    ]
    df = create_small_df(
        spark,
        [*entries, (7, "unknown", 0.0, False)],
        "r bigint, c string, value double, known boolean",
    )
    model = factorize(
        df.where("known"),
        "r",
        "c",
        "value",
        FactorizationSettings(rank=2, penalty=1e-6, iterations=6),
    )
    assert (
        model.predict(df.where("NOT known"))
        .selectExpr("max(abs(value - interaction))")
        .first()[0]
        < 1e-3
    )


@pytest.mark.parametrize("settings", [{"rank": 0}, {"penalty": 0}, {"iterations": 0}])
def test_invalid_factorization_settings_are_rejected(settings):
    with pytest.raises(ValueError, match="must be positive"):
        FactorizationSettings(**settings)


def test_out_of_fold_effects_have_no_target_leakage(spark, tables):
    ratings = inputs.read_valid_ratings(spark, tables)
    movies = inputs.read_movies(spark, tables)
    fold_expr = "pmod(hash(user_id, movie_id), 3)"
    perturbed = ratings.selectExpr(
        "user_id", "movie_id", f"if({fold_expr} = 1, 5D, rating) AS rating", "rated_at"
    )
    before, after = (
        build_ratings_trainer(df, movies).out_of_fold_rows(FACTORS, fold_expr, 3)
        for df in (ratings, perturbed)
    )
    assert_same_rows(
        *(
            df.where(f"{fold_expr} = 1").drop("rating", "residual")
            for df in (before, after)
        )
    )
