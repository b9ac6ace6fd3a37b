"""Movie-rating model configuration: rating scale, factors, default penalties, search grids and splits."""

from __future__ import annotations

from typing import NamedTuple

from shrinkfit.operators.effects import Factor
from shrinkfit.operators.tuning import build_penalty_grid

OUTCOME = "rating"

# Bounds of the star rating scale. Ratings outside this range are invalid.
LOWEST_RATING = 0.5
HIGHEST_RATING = 5.0

# Acceptance threshold: a model's RMSE on held-out ratings must be below this value.
TARGET_RMSE = 0.8649

# The five factors in fitting order, with penalties suited to about ten million ratings. By definition, the regularized
# genres effect is fitted without subtracting the weekday effect; `model_variant_rmse` measures the impact on RMSE.
FACTORS = (
    Factor("movie", "movie_id", 3.85),
    Factor("user", "user_id", 4.8),
    Factor("year", "year_of_release", 37, coarse=True),
    Factor("weekday", "rateday", 176_000, coarse=True),
    Factor("genres", "genres", 6.5, ignores=("weekday",), coarse=True),
)
NAIVE_FACTORS = tuple(factor.unshrunk() for factor in FACTORS)
FACTOR_COLUMNS = {factor.name: factor.column for factor in FACTORS}
PENALTIES = {factor.name: factor.penalty for factor in FACTORS}

# Display name of each factor's penalty in reports.
PENALTY_SYMBOLS = {
    "movie": "alpha",
    "user": "lambda",
    "year": "delta",
    "weekday": "kappa",
    "genres": "omega",
}

# Default search grids for penalty tuning.
NARROW_GRIDS = {
    "movie": build_penalty_grid(3.4, 4.2, 0.05),
    "user": build_penalty_grid(4.2, 5.2, 0.1),
    "year": build_penalty_grid(30, 45, 0.5),
    "weekday": build_penalty_grid(165_000, 185_000, 1_000),
    "genres": build_penalty_grid(0, 15, 0.5),
}

# Grids for an initial coarse search on new data, used to choose the range of the narrow grids.
WIDE_GRIDS = {
    "movie": build_penalty_grid(0, 10, 1),
    "user": build_penalty_grid(0, 10, 1),
    "year": build_penalty_grid(0, 50, 1),
    "weekday": build_penalty_grid(0, 1_000_000, 10_000),
    "genres": build_penalty_grid(0, 100, 1),
}


class SampleSettings(NamedTuple):
    seed: str
    share: float


# Hold out 10% of all ratings for final validation; half of the remainder is the test set for tuning.
OUTER_SAMPLE = SampleSettings("1:outer", 0.1)
INNER_SAMPLE = SampleSettings("1:inner", 0.5)
LEARNING_CURVE_SEED = "1:curve"
