"""Exploratory analysis and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.operators.sketches import find_heavy_hitters
from shrinkfit.plans import audits, exploration, ingest, modelling_table
from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql
from shrinkfit.sources.scratch import new_scratch_path
from shrinkfit.sources.tables import read_table

# Heavy-hitter threshold: midway between 0.1% of all ratings (too small to report) and 0.2% (must be reported).
_HEAVY_SHARE = 0.0015


def scan_zip_member(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rating and movie files in the stored zip archives as numbered lines."""
    return ingest.scan_archives(
        read_table(spark, folder, "rating_archives"),
        new_scratch_path(spark, "archive-lines"),
    )


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modelling table: valid ratings enriched with title, genres, release year and weekday."""
    return modelling_table.enrich_ratings(
        *inputs.read_ratings_and_movies(spark, folder),
        new_scratch_path(spark, "enriched"),
    )


ENRICH_RATINGS_SQL = f"FROM {sql.enrich_rows(sql.filter_valid('ratings'))}"


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of ratings joined to movies: data type, row, null and distinct counts, and examples."""
    return exploration.profile_ratings(*inputs.read_ratings_and_movies(spark, folder))


PROFILE_TABLE_SQL = (
    "WITH joined AS (FROM ratings LEFT JOIN movies USING (movie_id)) "
    + " UNION ALL ".join(
        f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal,
               replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type, count(*) AS n_rows,
               count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
               concat_ws(' | ', min(shown), nullif(max(shown), min(shown))) AS examples
        FROM (SELECT *, regexp_replace(regexp_replace({name}::VARCHAR, '^nan$', 'NaN'), '^inf$', 'Infinity') AS shown
              FROM joined)"""
        for ordinal, name in enumerate(
            ["user_id", "movie_id", "rating", "rated_at", "title", "genres"], start=1
        )
    )
)


def ratings_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating count, distinct user count and mean rating per calendar day."""
    return exploration.aggregate_ratings_by_day(
        inputs.read_valid_ratings(spark, folder)
    )


RATINGS_BY_DAY_SQL = f"""
    SELECT rated_on, isodow(rated_on)::INT AS rateday, count(*) AS n, count(DISTINCT user_id) AS n_users,
           avg(rating) AS mean_rating
    FROM (SELECT *, {sql.epoch_to_date("rated_at")} AS rated_on FROM {sql.filter_valid("ratings")}) GROUP BY rated_on"""


def factor_level_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, sum, mean and variance of the ratings, overall and per factor level."""
    return exploration.compute_level_statistics(
        inputs.load_training_rows(spark, folder)
    )


_LEVELS_AND_OVERALL = f"(FROM {sql.unpivot_levels(sql.TRAINING)} UNION ALL SELECT *, 'all', NULL FROM {sql.TRAINING})"
FACTOR_LEVEL_STATS_SQL = f"""
    SELECT factor, level, count(*) AS n, sum(rating) AS rating_sum, avg(rating) AS mean_rating,
           var_pop(rating) AS rating_variance
    FROM {_LEVELS_AND_OVERALL} GROUP BY factor, level"""


def approx_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct user and movie counts for each release year, weekday and genre combination."""
    ratings_df, movies_df = inputs.read_ratings_and_movies(spark, folder)
    return exploration.approximate_level_counts(
        modelling_table.filter_valid_ratings(ratings_df), movies_df
    )


def approx_heavy_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: movies and users that account for a large share of valid ratings."""
    return find_heavy_hitters(
        inputs.read_valid_ratings(spark, folder),
        {"movie": "movie_id", "user": "user_id"},
        _HEAVY_SHARE,
    )


def variance_by_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of variance explained by each factor alone, and a suggested penalty for it."""
    return exploration.compute_variance_by_factor(
        inputs.load_training_rows(spark, folder)
    )


VARIANCE_BY_FACTOR_SQL = f"""
    WITH levels AS (
        SELECT factor, count(*) AS n, avg(rating) AS mean, var_pop(rating) AS variance
        FROM {sql.unpivot_levels(sql.TRAINING)} GROUP BY factor, level),
    squares AS (
        SELECT factor, count(*) AS k, sum(n) AS total, sum(n * n) AS sizes, sum(n * variance) AS w,
               sum(n * (mean - (SELECT avg(rating) FROM {sql.filter_valid("ratings")})) ** 2) AS b
        FROM levels GROUP BY factor),
    variances AS (
        SELECT *, w / nullif(total - k, 0) AS inside,
               (b - (k - 1) * inside) / nullif(total - sizes / total, 0) AS across
        FROM squares)
    SELECT factor, coalesce(k, 0) AS n_levels, b / nullif(b + w, 0) AS explained_share,
           CASE WHEN across > 0 THEN inside / across END AS suggested_penalty
    FROM (SELECT unnest({list(sql.COLUMNS)}) AS factor) LEFT JOIN variances USING (factor)"""


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the variance explained by the principal components of the five mean-encoded factors."""
    return exploration.compute_principal_components(
        *inputs.load_training_rows_and_attributes(spark, folder)
    )


def hierarchical_movie_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group movies into 2, 4, 8 and 16 nested clusters by the mean, spread and count of their ratings."""
    return exploration.cluster_movies(inputs.read_valid_ratings(spark, folder))


def audit_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in the ratings and movies tables."""
    return audits.audit_ratings(*inputs.read_ratings_and_movies(spark, folder))


AUDIT_RATINGS_SQL = """
    SELECT 'rows' AS finding, count(*) AS n FROM ratings
    UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
    UNION ALL SELECT 'off_scale_rating', count(*) FROM ratings WHERE isnan(rating) OR rating NOT BETWEEN 0.5 AND 5
    UNION ALL SELECT 'null_time', count(*) FROM ratings WHERE rated_at IS NULL
    UNION ALL SELECT 'unlisted_movie', count(*) FROM ratings ANTI JOIN movies USING (movie_id)
    UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - count(*) FROM (SELECT DISTINCT * FROM ratings)
    UNION ALL SELECT 'rerated_pair', count(*)
              FROM (SELECT 1 FROM (SELECT DISTINCT * FROM ratings) GROUP BY user_id, movie_id HAVING count(*) > 1)
    UNION ALL SELECT 'unrated_movie', count(*) FROM movies ANTI JOIN ratings USING (movie_id)"""


def audit_release_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return movies whose title has a missing or malformed release year."""
    return audits.audit_release_years(*inputs.read_ratings_and_movies(spark, folder))


AUDIT_RELEASE_YEARS_SQL = rf"""
    SELECT movie_id, title, {sql.extract_release_year("title")} AS year_of_release, count(rating) AS n_ratings
    FROM movies LEFT JOIN {sql.filter_valid("ratings")} USING (movie_id)
    WHERE title IS NULL OR NOT regexp_full_match(right(title, 6), '\([0-9]{{4}}\)')
    GROUP BY movie_id, title"""


def rating_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sizes of the connected components of the user-movie rating graph."""
    return audits.rating_graph_components(read_table(spark, folder, "ratings"))
