"""Queries for stratified sampling, factor level coverage and the two holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shrinkfit.operators.sampling import describe_strata
from shrinkfit.operators.sketches import LevelBloomFilter
from shrinkfit.plans import audits, splits
from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql
from shrinkfit.settings import FACTOR_COLUMNS, OUTCOME
from shrinkfit.sources.delimited import RATING_COLUMNS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import new_scratch_path


def outcome_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating quartile bins used for stratified sampling."""
    return describe_strata(inputs.read_valid_ratings(spark, folder), OUTCOME)


OUTCOME_STRATA_SQL = f"""
    SELECT stratum, breaks[stratum] AS lower_break, coalesce(breaks[stratum + 1], breaks[1]) AS upper_break,
           count(*) AS n
    FROM {sql.with_stratum(sql.filter_valid("ratings"))} GROUP BY ALL"""


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return all valid ratings, flagging an exact 10% sample of each stratum as test rows."""
    return splits.stratified_split(inputs.read_valid_ratings(spark, folder))


STRATIFIED_SPLIT_SQL = f"""
    SELECT {sql.RATING}, stratum, turn * 10 < stratum_size AS is_test
    FROM {sql.rank_by_sampling_hash(sql.filter_valid("ratings"), "1:outer")}"""


def holdout_return_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Split ratings 90/10 into training and validation, moving cold-start rows back to training."""
    ratings_df = inputs.read_valid_ratings(spark, folder)
    movies_df = inputs.read_movies(spark, folder)
    labelled_df = splits.publish_outer_split(
        ratings_df, movies_df, new_scratch_path(spark, "outer-split")
    )
    return labelled_df.select(*RATING_COLUMNS, "split", "returned")


HOLDOUT_RETURN_COLD_SQL = f"""
    SELECT {sql.RATING}, if(is_train, 'train', 'validation') AS split, drawn AND is_train AS returned
    FROM {sql.OUTER_SPLIT}"""


def holdout_drop_cold(spark: SparkSession, folder: str) -> DataFrame:
    """Split the outer training set 50/50, labelling cold-start test rows as dropped."""
    ratings_df = inputs.load_outer_split(spark, folder).train
    movies_df = inputs.read_movies(spark, folder)
    labelled_df = splits.publish_inner_split(
        ratings_df, movies_df, new_scratch_path(spark, "inner-split")
    )
    return labelled_df.select(*RATING_COLUMNS, "split")


HOLDOUT_DROP_COLD_SQL = f"""
    SELECT {sql.RATING}, CASE WHEN NOT drawn THEN 'train' WHEN covered THEN 'test' ELSE 'dropped' END AS split
    FROM {sql.INNER_SAMPLE}"""


def audit_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Report the balance of both splits and the leakage of user-movie pairs between training and test sets."""
    outer_split = inputs.load_outer_split(spark, folder)
    return audits.audit_splits(outer_split, splits.build_inner_split(outer_split.train))


AUDIT_SPLITS_SQL = f"""
    WITH sides AS (
        SELECT *, if(is_train, 'outer_train', 'validation') AS subset, 1 AS depth FROM {sql.OUTER_SPLIT}
        UNION ALL SELECT *, if(is_train, 'inner_train', 'inner_test'), 2 FROM {sql.INNER_SPLIT}),
    flagged AS (SELECT *, count(DISTINCT subset) OVER (PARTITION BY depth, user_id, movie_id) = 2 AS shared FROM sides)
    SELECT subset, count(rating) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           avg(rating) AS mean_rating, count(*) FILTER (shared) AS n_shared
    FROM (SELECT unnest(['outer_train', 'validation', 'inner_train', 'inner_test']) AS subset)
    LEFT JOIN flagged USING (subset) GROUP BY subset"""


def filter_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test ratings whose five factor levels all occur in the training set."""
    train_df, probe_df = inputs.load_probe_split(spark, folder)
    return splits.covered(probe_df, train_df).select(
        "probe_id",
        "user_id",
        "movie_id",
        "rating",
        "year_of_release",
        "rateday",
        "genres",
    )


FILTER_COVERED_SQL = f"""
    SELECT probe_id, user_id, movie_id, rating, year_of_release, rateday, genres FROM {sql.COVERED_PROBES}"""


def find_uncovered(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cold-start test ratings, flagging which factor levels are unseen in training."""
    train_df, probe_df = inputs.load_probe_split(spark, folder)
    return splits.find_uncovered_rows(probe_df, train_df).select(
        "probe_id", *(f"cold_{name}" for name in FACTOR_COLUMNS)
    )


FIND_UNCOVERED_SQL = f"""
    SELECT probe_id, {", ".join(f"n_{name} = 0 AS cold_{name}" for name in sql.COLUMNS)}
    FROM {sql.SCORED_PROBES} WHERE pred IS NULL"""


def approx_coverage_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Check each test rating against saved Bloom filters of the training levels, with no false negatives."""
    train_df, probe_df = inputs.load_probe_split(spark, folder)
    output = OutputFolder(spark, new_scratch_path(spark, "level-filter"))
    bloom_filter = LevelBloomFilter.build(train_df, list(FACTOR_COLUMNS.values())).save(
        output
    )
    return bloom_filter.screen(probe_df).select("probe_id", "maybe_covered")
