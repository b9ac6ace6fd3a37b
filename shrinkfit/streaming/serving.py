"""Streaming jobs that score requests with a saved model and join the predictions to later ratings for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shrinkfit.functions.calendar import SECONDS_PER_WEEK
from shrinkfit.operators.effects import EffectsModel
from shrinkfit.operators.joins import lookup, union_all
from shrinkfit.plans.modelling_table import filter_valid_ratings, with_levels
from shrinkfit.plans.training import load_model
from shrinkfit.session import map_concurrently
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.streaming.history import SegmentedTable, build_range_filter
from shrinkfit.streaming.runner import start

_PREDICTIONS_TABLE = "predictions"
_OUTCOMES_TABLE = "request_outcomes"
_REQUESTS = SegmentedTable("served_requests", key="slot")
_DELIVERIES = SegmentedTable("deliveries", key="slot")

_PAIR = ("user_id", "movie_id")

# A slot combines a time period with a hash bucket of (user_id, movie_id), so a few late rows don't force a
# micro-batch to scan entire periods.
_SLOT = f"greatest(-{2**40}, least(period, {2**40})) * 4096 + pmod(xxhash64(bigint(user_id), bigint(movie_id)), 4096)"


def score_requests(
    model: EffectsModel, requests: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add `pred` and `n_unseen` to each request. Unseen factor levels contribute 0 and are counted in `n_unseen`."""
    n_unseen = sum(
        (F.isnull(factor.effect_column).cast("int") for factor in model.factors),
        F.lit(0),
    )
    return model.attach(
        with_levels(requests, movies, time="requested_at", reuse=True)
    ).select(
        *requests.columns,
        model.prediction(unseen_as_zero=True).alias("pred"),
        n_unseen.alias("n_unseen"),
    )


def start_answering(
    requests: DataFrame,
    movies: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends a prediction for every request."""
    model = load_model(requests.sparkSession, model_folder)
    output_folder = OutputFolder(requests.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_folder.append(
            _PREDICTIONS_TABLE,
            score_requests(model, batch_df, movies).select(
                "request_id", "pred", "n_unseen"
            ),
            batch_id,
        )

    return start(requests, output_folder, process_batch, interval)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    return OutputFolder(spark, output).read_batches(_PREDICTIONS_TABLE)


def start_matching_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    movies: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
    max_wait: int = SECONDS_PER_WEEK,
) -> StreamingQuery:
    """Join each request to valid ratings of the same user and movie up to `max_wait` seconds later; append the matches.

    Either side can arrive first and be arbitrarily late, so no state can be evicted. Both sides are stored as tables
    rather than in the state store, where they would exhaust executor capacity and a hot key couldn't be split. Each
    micro-batch reads only the slots of the other side that its rows can match.
    """
    model = load_model(requests.sparkSession, model_folder)
    output_folder = OutputFolder(requests.sparkSession, output)
    requests_df = requests.select("request_id", *_PAIR, "requested_at").dropna()
    ratings_df = (
        filter_valid_ratings(feed)
        .select("feed_id", *_PAIR, "rating", "rated_at")
        .dropna()
    )

    def with_slot(df: DataFrame, time_col: str) -> DataFrame:
        return df.selectExpr(
            "*", f"{time_col} div {max_wait + 1} AS period"
        ).selectExpr("*", f"{_SLOT} AS slot")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_requests(
            model, batch_df.select(*requests_df.columns).dropna(), movies
        )
        dfs_by_table = {
            _REQUESTS: with_slot(scored_df, "requested_at"),
            _DELIVERIES: with_slot(
                batch_df.select(*ratings_df.columns).dropna(), "rated_at"
            ),
        }
        stored_dfs = map_concurrently(
            output_folder.spark,
            lambda table: table.add(output_folder, dfs_by_table[table], batch_id),
            dfs_by_table,
        )
        new_requests_df, new_ratings_df = map(_explode_join_periods, stored_dfs)
        matched_dfs = [_pairs(stored_dfs[1], new_requests_df, max_wait)]
        if batch_id > 0:
            for table, new_df in (
                (_DELIVERIES, new_requests_df),
                (_REQUESTS, new_ratings_df),
            ):
                slot_filter = build_range_filter(new_df.selectExpr(f"{_SLOT} AS slot"))
                matched_dfs.append(
                    _pairs(
                        table.before(output_folder, batch_id).filter(slot_filter),
                        new_df,
                        max_wait,
                    )
                )
        output_folder.append(_OUTCOMES_TABLE, union_all(matched_dfs), batch_id)

    return start(
        requests_df.unionByName(ratings_df, allowMissingColumns=True),
        output_folder,
        process_batch,
        interval,
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    return OutputFolder(spark, output).read_batches(_OUTCOMES_TABLE)


def _explode_join_periods(new: DataFrame) -> DataFrame:
    """Emit each row once per period it can join on. A matching rating falls in its request's period or the next."""
    period_offset = 1 if "request_id" in new.columns else -1
    return new.drop("slot").withColumn(
        "period", F.explode(F.array("period", F.col("period") + period_offset))
    )


def _pairs(side: DataFrame, partners: DataFrame, max_wait: int) -> DataFrame:
    candidates_df = lookup(side, partners, [*_PAIR, "period"], how="inner").selectExpr(
        "request_id",
        "feed_id",
        "pred",
        "rating",
        "try_subtract(rated_at, requested_at) AS wait_seconds",
    )
    return candidates_df.filter(F.col("wait_seconds").between(0, max_wait))
