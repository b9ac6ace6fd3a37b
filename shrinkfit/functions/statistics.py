"""Aggregate expressions for effects and prediction errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rankings compare scores at this precision so that floating-point summation order doesn't affect ranks.
RANKING_DECIMALS = 9


def shrunken_mean(value: Column, penalty: float | Column) -> Column:
    """Return the mean shrunk toward zero, as if the group had `penalty` extra rows with value 0."""
    return F.sum(value) / (F.count(value) + penalty)


def root_mean_square(error: Column) -> Column:
    """Return the root mean square of the non-null errors, or null if there are none."""
    return F.sqrt(F.avg(error * error))


def strict_rmse(error: Column) -> Column:
    """Return the RMSE, or null if any error is null, since a plain mean would silently skip unscored rows."""
    return F.when(F.count_if(error.isNull()) == 0, root_mean_square(error))


def is_finite(value: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Never returns null."""
    return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))


def ranking_score(score: Column) -> Column:
    """Return a sort key for a score rounded to `RANKING_DECIMALS`. Avoids the decimal string conversion in `round`."""
    return F.rint(score * 10**RANKING_DECIMALS)
