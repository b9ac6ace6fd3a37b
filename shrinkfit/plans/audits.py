"""Data quality checks for issues that would distort the model without failing any job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.text import ends_in_bracketed_year
from shrinkfit.operators.components import component_sizes
from shrinkfit.operators.joins import union_all
from shrinkfit.plans.modelling_table import (
    is_valid,
    filter_valid_ratings,
    with_release_year,
)
from shrinkfit.plans.splits import INNER_TABLES, OUTER_TABLES, TrainTestSplit
from shrinkfit.sources.delimited import RATING_COLUMNS


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each type of data quality issue in the ratings and movies tables, as `finding` and `n`.

    The ratings are scanned once and rolled up from distinct rows to user-movie pairs, and then to movies.
    """
    row_count = F.col("count")
    distinct_df = ratings.groupBy(*RATING_COLUMNS).count()
    pair_counts_df = distinct_df.groupBy("user_id", "movie_id").agg(
        F.sum(row_count).alias("rows"),
        F.sum(F.when(F.isnull("rating"), row_count)).alias("null_rating"),
        F.sum(F.when(F.isnotnull("rating") & ~is_valid(), row_count)).alias(
            "off_scale_rating"
        ),
        F.sum(F.when(F.isnull("rated_at"), row_count)).alias("null_time"),
        F.sum(row_count - 1).alias("repeated_row"),
        (F.count("*") > 1).cast("bigint").alias("rerated_pair"),
    )
    count_cols = pair_counts_df.columns[2:]
    movie_counts_df = pair_counts_df.groupBy("movie_id").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    totals_df = movie_counts_df.join(
        movies.select("movie_id", F.lit(True).alias("listed")), "movie_id", "full"
    ).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.sum(F.when(F.isnull("listed"), F.col("rows"))).alias("unlisted_movie"),
        F.count_if(F.isnull("rows")).alias("unrated_movie"),
    )
    findings = [
        F.struct(F.lit(name).alias("finding"), F.coalesce(name, F.lit(0)).alias("n"))
        for name in totals_df.columns
    ]
    return totals_df.select(F.inline(F.array(*findings)))


def audit_release_years(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return movies whose title doesn't end in a bracketed year, with their parsed year and valid rating count."""
    irregular_titles_df = with_release_year(movies).filter(
        ~ends_in_bracketed_year(F.col("title"))
    )
    rating_counts_df = filter_valid_ratings(ratings).groupBy("movie_id").count()
    return irregular_titles_df.join(rating_counts_df, "movie_id", "left").select(
        "movie_id",
        "title",
        "year_of_release",
        F.coalesce("count", F.lit(0)).alias("n_ratings"),
    )


def audit_splits(outer: TrainTestSplit, inner: TrainTestSplit) -> DataFrame:
    """Return row, user and movie counts, mean rating and train/test overlap by user-movie pair for the four subsets."""
    return union_all(
        [_audit_split(outer, OUTER_TABLES), _audit_split(inner, INNER_TABLES)]
    )


def rating_graph_components(ratings: DataFrame) -> DataFrame:
    """Return the connected components of the user-movie graph. Effects aren't comparable across components."""
    components_df = component_sizes(
        filter_valid_ratings(ratings), "user_id", "movie_id"
    )
    return components_df.toDF("first_user_id", "n_users", "n_movies", "n_ratings")


def _audit_split(split: TrainTestSplit, subset_names: Sequence[str]) -> DataFrame:
    """Summarize a split's train and test sets with one aggregation by user-movie pair, avoiding a join between them."""
    combined_df = union_all(
        df.select("user_id", "movie_id", "rating", F.lit(i).alias("side"))
        for i, df in enumerate(split)
    )
    pairs_df = combined_df.groupBy("user_id", "movie_id").agg(
        *[F.expr(f"count_if(side = {side}) AS n{side}") for side in (0, 1)],
        *[
            F.expr(f"sum(if(side = {side}, rating, 0)) AS stars{side}")
            for side in (0, 1)
        ],
    )
    unpivoted_df = pairs_df.selectExpr(
        "user_id",
        "movie_id",
        "stack(2, 0, n0, stars0, n1, 1, n1, stars1, n0) AS (side, n, stars, n_opposite)",
    ).filter("n > 0")
    placeholders_df = combined_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS side", "0L AS n"
    )
    summary_df = (
        unpivoted_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("side")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(DISTINCT user_id) AS n_users"),
            F.expr("count(DISTINCT movie_id) AS n_movies"),
            F.expr("try_divide(sum(stars), sum(n)) AS mean_rating"),
            F.expr("sum(if(n_opposite > 0, n, 0)) AS n_shared"),
        )
    )
    return summary_df.select(
        F.get(F.lit(list(subset_names)), F.col("side")).alias("subset"),
        *summary_df.columns[1:],
    )
