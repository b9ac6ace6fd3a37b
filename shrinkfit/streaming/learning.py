"""Online updates of effects from the rating feed between model fits. Valid deliveries are not deduplicated."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shrinkfit.functions.sql_text import double
from shrinkfit.operators.effects import EffectsModel
from shrinkfit.operators.joins import lookup
from shrinkfit.operators.merging import greatest_per_key
from shrinkfit.operators.ordering import with_running_totals
from shrinkfit.plans.modelling_table import filter_valid_ratings, with_levels
from shrinkfit.plans.training import load_model
from shrinkfit.settings import OUTCOME, PENALTIES
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import materialize
from shrinkfit.streaming.history import SegmentedTable, KeyedTotals
from shrinkfit.streaming.runner import RunningTotals, start

# Each batch emits cumulative totals per movie. Ratings are positive, so `max` selects the latest totals.
_MOVIE_TOTALS = RunningTotals(
    "movie_totals",
    "movie_id bigint, n bigint, stars double",
    keys=("movie_id",),
    combine={"n": "max", "stars": "max"},
)
_USER_TOTALS = KeyedTotals(
    "user_totals",
    "user_id",
    combine={"n_streamed": "sum", "streamed": "sum", "latest": "max"},
)
_DELIVERY_HISTORY = SegmentedTable("learned_deliveries", key="arrival_micros")
_PREDICTIONS_TABLE = "online_predictions"
_ARRIVAL_ORDER = ("arrived_at", "feed_id")


def start_movie_effects(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each movie's rating count and sum, so that `read_movie_effects` can be called after any batch."""
    folder = OutputFolder(feed.sparkSession, output)
    totals = (
        filter_valid_ratings(feed)
        .groupBy("movie_id")
        .agg(F.count("*").alias("n"), F.sum(OUTCOME).alias("stars"))
    )
    return start(
        totals, folder, partial(_MOVIE_TOTALS.add, folder), interval, stateful=True
    )


def read_movie_effects(
    spark: SparkSession, output: str, penalty: float = PENALTIES["movie"]
) -> DataFrame:
    """Return the global mean and each movie's regularized effect, computed on read so all use the current mean."""
    totals = _MOVIE_TOTALS.read(OutputFolder(spark, output))
    mean_sql = double(totals.selectExpr("sum(stars) / sum(n)").first()[0])
    return totals.selectExpr(
        "movie_id",
        "n",
        f"{mean_sql} AS mu",
        f"(stars - n * {mean_sql}) / (n + {double(penalty)}) AS effect",
    )


def start_online_user_effects(
    feed: DataFrame,
    movies: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each delivery with a user effect updated from that user's earlier deliveries.

    The other effects keep their saved values and default to 0 for unseen levels. Deliveries are ordered by
    `arrived_at`, then `feed_id`. If a delivery arrives out of order, that user's later deliveries are rescored with a
    higher `revision`, so the result is independent of micro-batch boundaries.
    """
    model = load_model(feed.sparkSession, model_folder)
    folder = OutputFolder(feed.sparkSession, output)
    penalty_sql = double(
        next(factor.penalty for factor in model.factors if factor.name == "user")
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched = _join_saved_history(
            model, with_levels(batch_df, movies, reuse=True), penalty_sql
        )
        new_df = _DELIVERY_HISTORY.add(
            folder,
            enriched.withColumn(_DELIVERY_HISTORY.key, F.unix_micros("arrived_at")),
            batch_id,
        )
        running_sums = {"n_pending": F.lit(1), "pending": F.col("residual")}
        effect_sql = f"coalesce(try_divide(saved + streamed + pending, n_history + {penalty_sql}), 0)"
        predictions = (
            with_running_totals(
                _join_streamed_history(new_df, folder, batch_id),
                ["user_id"],
                _ARRIVAL_ORDER,
                running_sums,
            )
            .selectExpr(
                "*",
                f"{batch_id}L AS revision",
                "n_saved + n_streamed + n_pending AS n_history",
            )
            .selectExpr(
                "feed_id",
                "user_id",
                "fixed",
                "revision",
                "n_history",
                f"{effect_sql} AS user_effect",
            )
            .selectExpr("*", "fixed + user_effect AS pred")
        )
        folder.append(_PREDICTIONS_TABLE, predictions, batch_id)
        _USER_TOTALS.add(folder, _aggregate_user_totals(new_df), batch_id)

    return start(filter_valid_ratings(feed), folder, score_batch, interval)


def read_online_predictions(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest prediction for each delivery, with the history size and user effect it was based on."""
    revisions = OutputFolder(spark, output).read_batches(_PREDICTIONS_TABLE)
    latest = greatest_per_key(
        revisions,
        ["feed_id"],
        ["revision", "user_id", "n_history", "user_effect", "pred"],
    )
    return latest.drop("revision")


def _join_saved_history(
    model: EffectsModel, deliveries: DataFrame, penalty_sql: str
) -> DataFrame:
    """Join the saved model's terms. Inverting the shrinkage recovers a user's residual sum without the training data."""
    fixed_model = model.only(
        [factor.name for factor in model.factors if factor.name != "user"]
    )
    enriched = model.attach(deliveries, counts=True).select(
        "user_id",
        *_ARRIVAL_ORDER,
        fixed_model.prediction(unseen_as_zero=True).alias("fixed"),
        (F.col(OUTCOME) - model.only(["movie"]).prediction(unseen_as_zero=True)).alias(
            "residual"
        ),
        F.expr("coalesce(n_user, 0) AS n_saved"),
        F.expr(f"coalesce(b_user * (n_user + {penalty_sql}), 0) AS saved"),
    )
    return enriched.filter("fixed IS NOT NULL")


def _join_streamed_history(
    new_df: DataFrame, folder: OutputFolder, batch_id: int
) -> DataFrame:
    """Return the deliveries to score in this batch, joined with each user's totals over the preceding streamed ones.

    Normally only new deliveries are scored, and the users' running totals suffice. If one is out of order, the history
    is read from its arrival time onward, and the user's later deliveries are subtracted from the totals and rescored.
    """
    if batch_id == 0:
        return new_df.selectExpr("*", "0L AS n_streamed", "0D AS streamed")
    first_arrivals = materialize(
        new_df.groupBy("user_id").agg(F.min(_arrival_sort_key()).alias("first_new"))
    )
    totals = materialize(
        _USER_TOTALS.read_for(folder, batch_id, first_arrivals).join(
            first_arrivals, "user_id"
        )
    )
    out_of_order_users = totals.filter("latest > first_new").select(
        "user_id", "first_new"
    )
    pending_df = new_df
    if (
        replay_from := out_of_order_users.agg(
            F.unix_micros(F.min("first_new.arrived_at"))
        ).first()[0]
    ) is not None:
        recent_df = _DELIVERY_HISTORY.before(folder, batch_id).filter(
            F.col(_DELIVERY_HISTORY.key) >= replay_from
        )
        replay_df = lookup(
            recent_df, out_of_order_users, ["user_id"], how="inner"
        ).filter(_arrival_sort_key() >= F.col("first_new"))
        replay_df = materialize(replay_df.drop("first_new"))
        with_retractions = totals.select("user_id", "n_streamed", "streamed").union(
            replay_df.selectExpr("user_id", "-1", "-residual")
        )
        totals = with_retractions.groupBy("user_id").agg(
            *[F.sum(name).alias(name) for name in ("n_streamed", "streamed")]
        )
        pending_df = new_df.union(replay_df)
    prior_totals = totals.select("user_id", "n_streamed", "streamed")
    return lookup(pending_df, prior_totals, ["user_id"], reuse=True).fillna(
        0, ["n_streamed", "streamed"]
    )


def _aggregate_user_totals(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("user_id").agg(
        F.count("*").alias("n_streamed"),
        F.sum("residual").alias("streamed"),
        F.max(_arrival_sort_key()).alias("latest"),
    )


def _arrival_sort_key() -> Column:
    return F.struct(*_ARRIVAL_ORDER)
