import numpy as np
import pytest
from shrinkfit.operators.effects import Factor
from shrinkfit.plans.training import fit_joint_model
from shrinkfit.queries import inputs
from shrinkfit.queries.models import FIT_EFFECTS_MODEL_SQL, joint_ridge_effects
from shrinkfit.queries.shared_sql import DEFAULT_PENALTIES
from shrinkfit.sources.tables import create_small_df
from tests.brute_force import FACTOR_NAMES, Ratings
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.mark.parametrize(
    ("session", "data"),
    [
        ("spark", "tables"),
        ("spark", "awkward_tables"),
        ("no_broadcast", "awkward_tables"),
    ],
)
def test_joint_fit_converges_to_fixed_point(request, session, data):
    session = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(data)
    result = joint_ridge_effects(session, data_dir).toArrow()
    ratings = Ratings(data_dir)
    assert_same_rows(
        result.drop_columns("effect"),
        run_sql(data_dir, FIT_EFFECTS_MODEL_SQL).drop_columns("effect"),
    )
    fitted = {
        (row["factor"], row["level"]): row["effect"] for row in result.to_pylist()
    }
    effects = {
        name: np.array([fitted[name, level] for level in ratings.rows[name]])
        for name in FACTOR_NAMES
    }
    for name in FACTOR_NAMES:
        refitted = ratings.effect(
            name,
            ratings.centred - sum(effects.values()) + effects[name],
            DEFAULT_PENALTIES[name],
        )
        assert np.abs(refitted - effects[name]).max() <= 0.005


@pytest.fixture(scope="module")
def sales(spark):
    rng = np.random.default_rng(1)
    shops = rng.integers(6, size=80)
    days = rng.integers(3, size=80)
    rows = zip(
        shops.tolist(),
        (shops // 2).tolist(),
        days.tolist(),
        rng.normal(shops + days).tolist(),
    )
    return create_small_df(spark, rows, "shop int, town int, day int, y double")


SALES_FACTORS = [
    Factor("shop", "shop", 8),
    Factor("town", "town", 20),
    Factor("day", "day", 40),
]
