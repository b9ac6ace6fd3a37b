"""Individual pipeline steps exposed as standalone queries for inspecting intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shrinkfit.functions import calendar, statistics, text
from shrinkfit.operators.effects import Factor
from shrinkfit.plans import diagnostics, modelling_table, penalties, splits, training
from shrinkfit.queries import inputs
from shrinkfit.queries import shared_sql as sql
from shrinkfit.queries.penalties import error_curve_sql
from shrinkfit.queries.splits import STRATIFIED_SPLIT_SQL
from shrinkfit.settings import (
    FACTORS,
    NAIVE_FACTORS,
    NARROW_GRIDS,
    OUTCOME,
    PENALTIES,
    PENALTY_SYMBOLS,
)
from shrinkfit.sources import delimited
from shrinkfit.sources.delimited import MOVIE_COLUMNS, RATING_COLUMNS
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import new_scratch_path
from shrinkfit.sources.tables import read_table, create_small_df

# Parsing raw lines


def replace_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the `::` delimiter with a tab in each rating line."""
    lines_df = read_table(spark, folder, "rating_lines")
    return lines_df.select(
        "line_id", delimited.to_tab_separated(F.col("raw_line")).alias("tab_line")
    )


REPLACE_DELIMITER_SQL = (
    "SELECT line_id, replace(raw_line, '::', chr(9)) AS tab_line FROM rating_lines"
)


def name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the first four fields of each rating line as named string columns."""
    fields = delimited.split_rating_fields(F.col("raw_line"))
    named_columns = [
        F.get(fields, index).alias(name) for index, name in enumerate(RATING_COLUMNS)
    ]
    return read_table(spark, folder, "rating_lines").select("line_id", *named_columns)


NAME_COLUMNS_SQL = f"""
    SELECT line_id, f[1] AS user_id, f[2] AS movie_id, f[3] AS rating, f[4] AS rated_at
    FROM {sql.parse_rating_fields("rating_lines")}"""


def cast_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the four rating fields to numeric types. In a malformed line, a null marks the field that failed to parse."""
    parsers = {
        name: text.parse_decimal if name == OUTCOME else text.parse_integer
        for name in RATING_COLUMNS
    }
    return name_columns(spark, folder).withColumns(
        {name: parse(F.col(name)) for name, parse in parsers.items()}
    )


CAST_COLUMNS_SQL = (
    f"SELECT line_id, {sql.RATING} FROM {sql.parse_rating_fields('rating_lines')}"
)


def scan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse rating lines into typed rows, dropping malformed lines."""
    parsed_df = delimited.parse_rating_lines(read_table(spark, folder, "rating_lines"))
    return parsed_df.filter("status = 'ok'").select("line_id", *RATING_COLUMNS)


SCAN_RATINGS_SQL = f"{CAST_COLUMNS_SQL} WHERE status = 'ok'"


def split_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Split each movie line into exactly three string fields."""
    fields = text.split_fixed(
        F.col("raw_line"), delimited.SEPARATOR, len(MOVIE_COLUMNS)
    )
    return (
        read_table(spark, folder, "movie_lines")
        .select("line_id", *fields)
        .toDF("line_id", *MOVIE_COLUMNS)
    )


SPLIT_FIXED_SQL = f"SELECT line_id, id_text AS movie_id, title, genres FROM {sql.parse_movie_fields('movie_lines')}"


def scan_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse movie lines into typed rows, dropping lines with an unparseable ID."""
    parsed_df = delimited.parse_movie_lines(read_table(spark, folder, "movie_lines"))
    return parsed_df.dropna(subset="movie_id").select("line_id", *MOVIE_COLUMNS)


SCAN_MOVIES_SQL = f"""
    SELECT line_id, movie_id, title, genres FROM {sql.parse_movie_fields("movie_lines")} WHERE movie_id IS NOT NULL"""

# Feature engineering


def release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the release year from each movie's title."""
    return modelling_table.with_release_year(read_table(spark, folder, "movies")).drop(
        "genres"
    )


RELEASE_YEAR_SQL = f"SELECT movie_id, title, {sql.extract_release_year('title')} AS year_of_release FROM movies"


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Add each rating's timestamp as a UTC string, tolerating extreme epoch values."""
    return read_table(spark, folder, "ratings").withColumn(
        "rated_utc", calendar.utc_instant_text(F.col("rated_at"))
    )


EPOCH_TO_TIMESTAMP_SQL = f"""
    SELECT * EXCLUDE (instant), CASE WHEN year(instant) > 9999 THEN '+' WHEN year(instant) < 0 THEN '-' ELSE '' END
           || printf('%04d', abs(year(instant))) || strftime(instant, '-%m-%dT%H:%M:%SZ') AS rated_utc
    FROM (SELECT *, CASE WHEN rated_at BETWEEN -{calendar.LAST_TIMESTAMP_SECOND} AND {calendar.LAST_TIMESTAMP_SECOND}
                    THEN make_timestamp(rated_at * 1000000) END AS instant FROM ratings)"""


def rating_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Add the UTC weekday to each rating."""
    return read_table(spark, folder, "ratings").withColumn(
        "rateday", calendar.utc_weekday(F.col("rated_at"))
    )


RATING_WEEKDAY_SQL = (
    f"SELECT *, {sql.epoch_to_weekday('rated_at')} AS rateday FROM ratings"
)


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    """Add the factor level columns to every rating, including invalid ones."""
    return modelling_table.with_levels(*inputs.read_ratings_and_movies(spark, folder))


DERIVE_FEATURES_SQL = f"SELECT * EXCLUDE (title) FROM {sql.enrich_rows('ratings')}"

# Train/test splitting


def select_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10% of valid ratings held out by the outer split."""
    return (
        splits.stratified_split(inputs.read_valid_ratings(spark, folder))
        .filter("is_test")
        .select(*RATING_COLUMNS)
    )


SELECT_SAMPLED_SQL = f"SELECT {sql.RATING} FROM ({STRATIFIED_SPLIT_SQL}) WHERE is_test"


def select_complement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 90% of valid ratings not held out by the outer split."""
    return (
        splits.stratified_split(inputs.read_valid_ratings(spark, folder))
        .filter("NOT is_test")
        .select(*RATING_COLUMNS)
    )


SELECT_COMPLEMENT_SQL = (
    f"SELECT {sql.RATING} FROM ({STRATIFIED_SPLIT_SQL}) WHERE NOT is_test"
)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Union the training rows with the test ratings that cannot be scored and so cannot be used for evaluation."""
    train_df, test_df = inputs.load_probe_split(spark, folder)
    return train_df.unionByName(
        splits.find_uncovered_rows(test_df, train_df).select(*train_df.columns)
    )


APPEND_ROWS_SQL = f"""
    SELECT {sql.RATING}, genres, year_of_release, rateday FROM {sql.with_fitted_effects(sql.TRAINING_AND_PROBES)}
    WHERE is_train OR pred IS NULL"""

# Aggregations


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and global mean of valid ratings. The mean is the baseline for every prediction."""
    return inputs.read_valid_ratings(spark, folder).agg(
        F.count("*").alias("n"), F.avg(OUTCOME).alias("mu")
    )


GLOBAL_MEAN_SQL = (
    f"SELECT count(*) AS n, avg(rating) AS mu FROM {sql.filter_valid('ratings')}"
)


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per movie."""
    return (
        inputs.read_valid_ratings(spark, folder)
        .groupBy("movie_id")
        .agg(F.avg(OUTCOME).alias("mean_rating"))
    )


GROUP_MEAN_SQL = f"SELECT movie_id, avg(rating) AS mean_rating FROM {sql.filter_valid('ratings')} GROUP BY movie_id"


def group_sum_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's count and sum of residuals from the global mean, which determine its effect at any penalty."""
    return (
        _load_centred_ratings(spark, folder)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum("residual").alias("total"))
    )


_CENTRED = f"(SELECT *, rating - avg(rating) OVER () AS residual FROM {sql.filter_valid('ratings')})"
GROUP_SUM_COUNT_SQL = f"SELECT movie_id, count(*) AS n, sum(residual) AS total FROM {_CENTRED} GROUP BY movie_id"


def shrunken_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's mean residual from the global mean, with and without shrinkage."""
    shrunk = statistics.shrunken_mean(F.col("residual"), PENALTIES["user"])
    return (
        _load_centred_ratings(spark, folder)
        .groupBy("user_id")
        .agg(F.avg("residual").alias("plain"), shrunk.alias("shrunken"))
    )


SHRUNKEN_MEAN_SQL = f"""
    SELECT user_id, avg(residual) AS plain, sum(residual) / (count(*) + 4.8) AS shrunken FROM {_CENTRED}
    GROUP BY user_id"""


def penalty_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's effect for every penalty in the default movie grid."""
    candidates = F.posexplode(F.lit(NARROW_GRIDS["movie"])).alias("grid_idx", "penalty")
    grid_df = group_sum_count(spark, folder).select("*", candidates)
    return grid_df.selectExpr(
        "movie_id", "grid_idx", "penalty", "total / (n + penalty) AS effect"
    )


PENALTY_GRID_SQL = f"""
    SELECT movie_id, grid_idx, (3.4 + 0.05 * grid_idx)::DOUBLE AS penalty, total / (n + penalty) AS effect
    FROM (SELECT *, unnest(range(17))::INT AS grid_idx FROM ({GROUP_SUM_COUNT_SQL}))"""

# Sequential fitting: each effect depends only on the preceding ones


def _effect_sql(name: str, shrunk: bool) -> str:
    fitted_sql = (
        sql.FITTED_TRAINING
        if shrunk
        else sql.with_fitted_effects(
            sql.TRAINING, sql.ZERO_PENALTIES, full_residual=True
        )
    )
    return f"SELECT {sql.COLUMNS[name]}, count(*) AS n, any_value(b_{name}) AS effect FROM {fitted_sql} GROUP BY ALL"


def movie_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each movie's mean residual from the global mean."""
    return _fit_last_effect(spark, folder, NAIVE_FACTORS[:1])


def user_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's mean residual after subtracting the movie effect."""
    return _fit_last_effect(spark, folder, NAIVE_FACTORS[:2])


def year_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each release year's mean residual after subtracting the movie and user effects."""
    return _fit_last_effect(spark, folder, NAIVE_FACTORS[:3])


def weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each weekday's mean residual after subtracting the movie, user and year effects."""
    return _fit_last_effect(spark, folder, NAIVE_FACTORS[:4])


def genre_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genre combination's mean residual after subtracting the other four effects."""
    return _fit_last_effect(spark, folder, NAIVE_FACTORS)


def shrunken_movie_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default model's regularized movie effects."""
    return _fit_last_effect(spark, folder, FACTORS[:1])


def shrunken_user_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default model's regularized user effects."""
    return _fit_last_effect(spark, folder, FACTORS[:2])


def shrunken_year_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default model's regularized release year effects."""
    return _fit_last_effect(spark, folder, FACTORS[:3])


def shrunken_weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default model's regularized weekday effects."""
    return _fit_last_effect(spark, folder, FACTORS[:4])


def shrunken_genre_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default model's regularized genre effects, fitted without subtracting the weekday effect."""
    return _fit_last_effect(spark, folder, FACTORS)


MOVIE_EFFECT_SQL = _effect_sql("movie", shrunk=False)
USER_EFFECT_SQL = _effect_sql("user", shrunk=False)
YEAR_EFFECT_SQL = _effect_sql("year", shrunk=False)
WEEKDAY_EFFECT_SQL = _effect_sql("weekday", shrunk=False)
GENRE_EFFECT_SQL = _effect_sql("genres", shrunk=False)
SHRUNKEN_MOVIE_EFFECT_SQL = _effect_sql("movie", shrunk=True)
SHRUNKEN_USER_EFFECT_SQL = _effect_sql("user", shrunk=True)
SHRUNKEN_YEAR_EFFECT_SQL = _effect_sql("year", shrunk=True)
SHRUNKEN_WEEKDAY_EFFECT_SQL = _effect_sql("weekday", shrunk=True)
SHRUNKEN_GENRE_EFFECT_SQL = _effect_sql("genres", shrunk=True)

# Scoring and reporting


def extract_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return only the prediction for each test rating, keyed by `probe_id`."""
    return (
        inputs.fit_default_model(spark, folder)
        .predict(inputs.load_probe_rows(spark, folder))
        .select("probe_id", "pred")
    )


EXTRACT_COLUMN_SQL = f"SELECT probe_id, pred FROM {sql.SCORED_PROBES}"


def residual_math(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the signed, absolute and squared error of each test rating covered by the model."""
    return _score_probes(spark, folder).selectExpr(
        "probe_id", "error", "abs(error) AS absolute", "error * error AS squared"
    )


RESIDUAL_MATH_SQL = f"""
    SELECT probe_id, pred - rating AS error, abs(error) AS absolute, error * error AS squared
    FROM {sql.COVERED_PROBES}"""


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE over the test ratings covered by the model."""
    return training.summarize_errors(_score_probes(spark, folder))


RMSE_SQL = f"SELECT count(*) AS n, count(*) - count(pred) AS n_unscored, {sql.RMSE} AS rmse FROM {sql.COVERED_PROBES}"


def best_penalty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the penalty in the default movie grid with the lowest test RMSE."""
    error_curve_df = penalties.sweep_penalty(
        inputs.build_probe_scorer(spark, folder), "movie", NARROW_GRIDS["movie"]
    )
    return error_curve_df.filter("chosen").drop("chosen")


BEST_PENALTY_SQL = f"""
    SELECT grid_idx, penalty, rmse FROM ({error_curve_sql(sql.TRAINING_AND_PROBES, "movie", (3.4, 0.05, 17), {})})
    WHERE chosen"""


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the default model's penalties, global mean and test RMSE as a `metric`/`value` table."""
    model = inputs.fit_default_model(spark, folder)
    _, test_rmse = training.compute_strict_rmse(
        diagnostics.score_covered_rows(model, inputs.load_probe_rows(spark, folder))
    )
    penalty_by_symbol = {
        PENALTY_SYMBOLS[factor.name]: float(factor.penalty) for factor in model.factors
    }
    results_df = create_small_df(
        spark,
        (penalty_by_symbol | {"mu": model.mean, "rmse": test_rmse}).items(),
        "metric string, value double",
    )
    return OutputFolder(spark, new_scratch_path(spark, "results")).publish(
        "results", results_df
    )


WRITE_RESULTS_SQL = f"""
    SELECT unnest(['alpha', 'lambda', 'delta', 'kappa', 'omega', 'mu', 'rmse']) AS metric,
           unnest([3.85, 4.8, 37, 176000, 6.5, (SELECT mu FROM ({GLOBAL_MEAN_SQL})),
                  (SELECT rmse FROM ({RMSE_SQL}))]) AS value"""


def _load_centred_ratings(spark: SparkSession, folder: str) -> DataFrame:
    mean = global_mean(spark, folder).first().mu
    return inputs.read_valid_ratings(spark, folder).withColumn(
        "residual", F.col(OUTCOME) - mean
    )


def _fit_last_effect(
    spark: SparkSession, folder: str, factors: Sequence[Factor]
) -> DataFrame:
    return inputs.trainer(spark, folder).fit(factors).tables[factors[-1].name]


def _score_probes(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.score_covered_rows(
        inputs.fit_default_model(spark, folder), inputs.load_probe_rows(spark, folder)
    )
