"""Exploratory analysis of the ratings before model fitting."""

from __future__ import annotations

from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shrinkfit.functions.calendar import utc_date
from shrinkfit.operators.buckets import bucketed_joins
from shrinkfit.operators.clustering import bisecting_hierarchy
from shrinkfit.operators.fitting import Trainer
from shrinkfit.operators.joins import lookup
from shrinkfit.operators.levels import (
    OVERALL,
    aggregate_by_level,
    profile_columns,
    value_counts,
)
from shrinkfit.operators.linear import principal_variances
from shrinkfit.plans.modelling_table import with_levels, with_weekday
from shrinkfit.settings import FACTOR_COLUMNS, NAIVE_FACTORS, OUTCOME
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.tables import create_small_df

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Profile each column of the full rating log joined to the catalogue, including invalid rows.

    Titles and genres are profiled from per-movie counts, so they are never joined to individual ratings.
    """
    weighted_ratings = ratings.withColumn("n", F.lit(1))
    movie_counts = materialize(
        value_counts(weighted_ratings, "movie_id", ratings.count())
    )
    profile_inputs = weighted_ratings.drop("movie_id"), lookup(
        movie_counts, movies, ["movie_id"], reuse=True
    )
    return profile_columns(
        StructType([*ratings.schema, *movies.drop("movie_id").schema]), *profile_inputs
    )


def aggregate_ratings_by_day(ratings: DataFrame) -> DataFrame:
    """Compute the rating count, distinct users and mean rating per UTC date.

    Timestamps that cannot be converted to a date form a single group.
    """
    daily_stats = ratings.groupBy(utc_date(F.col("rated_at")).alias("rated_on")).agg(
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(OUTCOME).alias("mean_rating"),
    )
    return daily_stats.select(
        "rated_on",
        (F.weekday("rated_on") + 1).alias("rateday"),
        "n",
        "n_users",
        "mean_rating",
    )


def compute_level_statistics(rows: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and variance of the ratings, overall and for each level of each factor."""
    return aggregate_by_level(
        rows,
        FACTOR_COLUMNS,
        F.count("*").alias("n"),
        F.sum(OUTCOME).alias("rating_sum"),
        F.avg(OUTCOME).alias("mean_rating"),
        F.var_pop(OUTCOME).alias("rating_variance"),
        overall=True,
    )


def approximate_level_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate the number of distinct users and movies per release year, weekday and genre combination.

    HyperLogLog sketches merge losslessly, so ratings are only sketched by (year, genres) and by weekday, then rolled up.
    """
    sketches = [
        F.hll_sketch_agg(f"{entity}_id", _SKETCH_BITS).alias(entity)
        for entity in ("user", "movie")
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(entity)).alias(f"approx_{entity}s")
        for entity in ("user", "movie")
    ]

    def estimate_counts(
        df: DataFrame, factor_names: list[str], overall: bool
    ) -> DataFrame:
        factor_columns = {name: FACTOR_COLUMNS[name] for name in factor_names}
        group_sketches = df.groupBy(*factor_columns.values()).agg(
            F.count("*").alias("n"), *sketches
        )
        return aggregate_by_level(
            group_sketches,
            factor_columns,
            F.sum("n").alias("n"),
            *estimates,
            overall=overall,
        )

    year_genre_counts = estimate_counts(
        with_levels(ratings, movies), ["year", "genres"], overall=False
    )
    return year_genre_counts.union(
        estimate_counts(with_weekday(ratings), ["weekday"], overall=True)
    )


def compute_variance_by_factor(rows: DataFrame) -> DataFrame:
    """Run a one-way ANOVA per factor and derive a suggested penalty without a grid search.

    The optimal penalty for a random effect is the within-level variance divided by the between-level variance.
    """
    # Special-case identical ratings so that floating-point error cannot produce a nonzero variance.
    is_constant = F.min(OUTCOME) == F.max(OUTCOME)
    mean = F.when(is_constant, F.min(OUTCOME)).otherwise(F.avg(OUTCOME)).alias("mean")
    variance = F.when(is_constant, 0.0).otherwise(F.var_pop(OUTCOME)).alias("variance")
    level_stats = materialize(
        aggregate_by_level(
            rows, FACTOR_COLUMNS, F.count("*").alias("n"), mean, variance, overall=True
        )
    )
    n, overall_mean = level_stats.filter(F.col("factor") == OVERALL).select(
        "n", "mean"
    ).first() or (0, 0.0)
    anova_sums = level_stats.groupBy("factor").agg(
        F.count("*"),
        F.sum(F.col("n") * F.pow(F.col("mean") - overall_mean, 2)),
        F.sum(F.col("n") * F.col("variance")),
        F.sum(F.pow("n", 2)),
    )
    estimates = {
        factor: _estimate_variance_components(n, *sums)
        for factor, *sums in anova_sums.collect()
    }
    return create_small_df(
        rows.sparkSession,
        [(name, *estimates.get(name, (0, None, None))) for name in FACTOR_COLUMNS],
        "factor string, n_levels bigint, explained_share double, suggested_penalty double",
    )


def compute_principal_components(
    rows: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Compute the variance explained by each principal component of the five mean-encoded factors.

    `attributes` optionally supplies the movie attributes, as in `Trainer`.
    """
    # A level's mean is the overall mean plus an unregularized effect fitted independently of the other factors.
    factor_names = tuple(FACTOR_COLUMNS)
    factors = [
        replace(factor, ignores=factor_names[:index])
        for index, factor in enumerate(NAIVE_FACTORS)
    ]
    trainer = Trainer(rows, OUTCOME, factors, attributes=attributes)
    level_means = [
        (F.col(factor.effect_column) + trainer.sums.mean()).alias(factor.name)
        for factor in factors
    ]
    with bucketed_joins(trainer.spark):
        variances = principal_variances(
            trainer.fitted_rows(factors).select(*level_means), factor_names
        )
    cumulative_sums = list(accumulate(variances))
    components = [
        (
            component,
            variance,
            *(
                (variance / cumulative_sums[-1], cumulative / cumulative_sums[-1])
                if cumulative_sums[-1]
                else (None, None)
            ),
        )
        for component, (variance, cumulative) in enumerate(
            zip(variances, cumulative_sums), start=1
        )
    ]
    schema = "component int, eigenvalue double, variance_share double, cumulative_share double"
    return create_small_df(rows.sparkSession, components, schema)


def cluster_movies(ratings: DataFrame, depth: int = 4) -> DataFrame:
    """Cluster movies hierarchically by the mean, standard deviation and log count of their ratings."""
    features = {
        "mean": F.avg(OUTCOME),
        "spread": F.stddev_pop(OUTCOME),
        "log_n": F.log(F.count("*")),
    }
    movie_features = materialize(
        ratings.groupBy("movie_id").agg(
            *[expr.alias(name) for name, expr in features.items()]
        )
    )
    return bisecting_hierarchy(movie_features, list(features), depth).drop(*features)


def _estimate_variance_components(
    n: int,
    n_levels: int,
    ss_between: float,
    ss_within: float,
    sum_squared_counts: float,
) -> tuple[int, float | None, float | None]:
    ss_total = ss_between + ss_within
    explained_share = ss_between / ss_total if ss_total else None
    if not 1 < n_levels < n:
        return n_levels, explained_share, None
    within_variance = ss_within / (n - n_levels)
    between_variance = (ss_between - (n_levels - 1) * within_variance) / (
        n - sum_squared_counts / n
    )
    return (
        n_levels,
        explained_share,
        within_variance / between_variance if between_variance > 0 else None,
    )
