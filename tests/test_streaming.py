"""Test streaming jobs with out-of-order data across several micro-batches and a restart that replays a batch."""

import os
import random
import time
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shrinkfit.plans.maintenance import INVALID_DELIVERIES_TABLE
from shrinkfit.plans.modelling_table import filter_invalid_ratings
from shrinkfit.queries import inputs, streams
from shrinkfit.sources.delimited import stream_lines
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import read_table, create_small_df, stream_table
from shrinkfit.streaming import intake, learning, monitoring, serving
from shrinkfit.streaming.history import SegmentedTable, KeyedTotals, build_range_filter
from shrinkfit.streaming.runner import RunningTotals
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples

NUM_CHUNKS = 3


@pytest.fixture(scope="module")
def model_folder(spark, awkward_tables):
    return inputs.train_and_save_model(spark, awkward_tables)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_stream_in_chunks(
    spark, source_dir, tmp_path, table_names, start_query, in_order=False
):
    """Write the tables in chunks and run `start_query(*streams, output_dir)` after each, replaying the second chunk."""
    output_dir = tmp_path / "out"
    for chunk_index in range(NUM_CHUNKS):
        for name in table_names:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            shuffled = table.take(
                random.Random(name).sample(range(len(table)), len(table))
            )
            events = (
                table.sort_by([("arrived_at", "ascending"), ("feed_id", "ascending")])
                if in_order
                else shuffled
            )
            chunk_size = len(table) // NUM_CHUNKS + 1
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                events.slice(chunk_index * chunk_size, chunk_size),
                tmp_path / f"{name}.parquet" / f"{chunk_index}.parquet",
            )
        for replay in range(2 if chunk_index == 1 else 1):
            if replay:
                delete_last_commit(output_dir)
            start_query(
                *[stream_table(spark, str(tmp_path), name) for name in table_names],
                str(output_dir),
            ).awaitTermination()
    return str(output_dir)


MODEL_JOBS = {
    "answers": (
        ["score_requests"],
        serving.start_answering,
        serving.read_answers,
        streams.STREAM_SCORE_REQUESTS_SQL,
    ),
    "outcomes": (
        ["score_requests", "rating_feed"],
        serving.start_matching_outcomes,
        serving.read_outcomes,
        streams.STREAM_REQUEST_OUTCOMES_SQL,
    ),
    "daily errors": (
        ["rating_feed"],
        monitoring.start_daily_errors,
        monitoring.read_daily_errors,
        streams.STREAM_DAILY_RMSE_SQL,
    ),
    "cold levels": (
        ["rating_feed"],
        monitoring.start_tracking_cold_levels,
        monitoring.read_cold_levels,
        streams.STREAM_COLD_LEVELS_SQL,
    ),
    "online user effects": (
        ["rating_feed"],
        learning.start_online_user_effects,
        learning.read_online_predictions,
        streams.STREAM_ONLINE_USER_EFFECTS_SQL,
    ),
}


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_batching_and_restarts_do_not_change_result(
    spark, awkward_tables, model_folder, tmp_path, job
):
    table_names, start_query, read_output, expected_sql = MODEL_JOBS[job]
    movies = read_table(spark, awkward_tables, "movies")
    output_dir = run_stream_in_chunks(
        spark,
        awkward_tables,
        tmp_path,
        table_names,
        lambda *args: start_query(*args[:-1], movies, model_folder, args[-1]),
    )
    assert_same_rows(
        read_output(spark, output_dir), run_sql(awkward_tables, expected_sql)
    )


def test_in_order_events_are_scored_only_once(
    spark, awkward_tables, model_folder, tmp_path
):
    def start_query(feed, output_dir):
        movies = read_table(spark, awkward_tables, "movies")
        return learning.start_online_user_effects(
            feed, movies, model_folder, output_dir
        )

    output_dir = run_stream_in_chunks(
        spark, awkward_tables, tmp_path, ["rating_feed"], start_query, in_order=True
    )
    expected = run_sql(awkward_tables, streams.STREAM_ONLINE_USER_EFFECTS_SQL)
    written = OutputFolder(spark, output_dir).read_batches("online_predictions")
    assert_same_rows(written.select(expected.column_names), expected)


def test_streaming_movie_effects_match_batch_fit(spark, awkward_tables, tmp_path):
    output_dir = run_stream_in_chunks(
        spark, awkward_tables, tmp_path, ["rating_feed"], learning.start_movie_effects
    )
    assert_same_rows(
        learning.read_movie_effects(spark, output_dir),
        run_sql(awkward_tables, streams.STREAM_MOVIE_EFFECTS_SQL),
    )


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, awkward_tables, tmp_path
):
    feed = read_table(spark, awkward_tables, "rating_feed")
    feed.repartition(18).write.parquet(str(tmp_path / "rating_feed.parquet"))
    backlog = stream_table(spark, str(tmp_path), "rating_feed", files_per_batch=1)
    output_dir = str(tmp_path / "out")

    learning.start_movie_effects(backlog, output_dir).awaitTermination()

    assert OutputFolder(spark, output_dir).batches("movie_totals") == list(range(18))
    expected = run_sql(awkward_tables, streams.STREAM_MOVIE_EFFECTS_SQL)
    assert_same_rows(learning.read_movie_effects(spark, output_dir), expected)


def test_ratings_are_deduplicated_across_batches(spark, awkward_tables, tmp_path):
    def start_query(feed, output_dir):
        return intake.start_deduplicating_ratings(
            feed, read_table(spark, awkward_tables, "movies"), output_dir
        )

    output_dir = run_stream_in_chunks(
        spark, awkward_tables, tmp_path, ["rating_feed"], start_query
    )
    expected = run_sql(awkward_tables, streams.STREAM_DROP_REDELIVERIES_SQL)
    assert_same_rows(intake.read_distinct_ratings(spark, output_dir), expected)
    quarantined = OutputFolder(spark, output_dir).read_batches(INVALID_DELIVERIES_TABLE)
    assert_same_rows(
        quarantined,
        filter_invalid_ratings(read_table(spark, awkward_tables, "rating_feed")),
    )


def test_files_are_ingested_on_arrival(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    # The malformed lines are synthetic test data.
    (landing_dir / "a.dat").write_text("1::1::4::0\n1::2::99::0\nbroken\n1::3::5::0\n")
    (tmp_path / "b.dat").write_text("\n2::1::NA::0\n")

    query = intake.start_loading_files(
        stream_lines(spark, str(landing_dir)),
        str(output_dir),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        (tmp_path / "b.dat").rename(landing_dir / "b.dat")
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(output_dir)
    intake.start_loading_files(
        stream_lines(spark, str(landing_dir)), str(output_dir)
    ).awaitTermination()

    assert collect_sorted_tuples(intake.read_file_stats(spark, str(output_dir))) == [
        ("a.dat", "field_count", 1, 0, None),
        ("a.dat", "ok", 3, 2, 4.5),
        ("b.dat", "blank", 1, 0, None),
        ("b.dat", "ok", 1, 0, None),
    ]
    assert [
        OutputFolder(spark, output_dir).read_batches(name).count()
        for name in ("ratings", "bad_lines")
    ] == [4, 2]


def test_running_totals_read_only_batches_since_last_snapshot(spark, tmp_path):
    totals = RunningTotals(
        "totals", "key int, n bigint", ["key"], {"n": "sum"}, batches_per_snapshot=3
    )
    folder = OutputFolder(spark, tmp_path)
    assert collect_sorted_tuples(totals.read(folder)) == []
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        totals.add(
            folder,
            create_small_df(spark, [(batch_id % 2, batch_id)], totals.schema),
            batch_id,
        )
    assert collect_sorted_tuples(totals.read(folder)) == [(0, 12), (1, 16)]
    assert {path.split("/")[-2] for path in totals.read(folder).inputFiles()} == {
        "batch=6",
        "batch=7",
    }


def test_outlier_timestamps_do_not_trigger_full_history_scan(
    spark, awkward_tables, model_folder, tmp_path, monkeypatch
):
    n_batches = 20
    batch_size = 30
    week_seconds = 604_800
    requests = [
        (n, n % batch_size, 1, 10**9 + week_seconds * (n // batch_size))
        for n in range(n_batches * batch_size)
    ]
    # Each batch holds the ratings for the previous batch's requests, plus outlier timestamps:
    # 0, -1, one in milliseconds and one that arrives very late.
    outlier_timestamps = {0: 0, 1: -1, 2: 10**12, 3: 10**9}
    ratings = [
        (n, user, movie, 3.0, outlier_timestamps.get(user, ts - week_seconds + 5))
        for n, user, movie, ts in requests
    ]
    for name, rows in (("score_requests", requests), ("rating_feed", ratings)):
        table = pa.table(
            list(map(list, zip(*rows))),
            read_table(spark, awkward_tables, name).columns[: len(rows[0])],
        )
        (tmp_path / f"{name}.parquet").mkdir()
        for batch_id in range(n_batches):
            path = tmp_path / f"{name}.parquet/{batch_id}.parquet"
            pq.write_table(table.slice(batch_id * batch_size, batch_size), path)
            os.utime(path, (time.time() - n_batches + batch_id,) * 2)

    original_pairs, join_inputs = serving._pairs, []
    monkeypatch.setattr(
        serving,
        "_pairs",
        lambda df, *args: join_inputs.append(df) or original_pairs(df, *args),
    )
    feeds = [
        stream_table(spark, str(tmp_path), name, files_per_batch=1)
        for name in ("score_requests", "rating_feed")
    ]
    movies = read_table(spark, awkward_tables, "movies")
    output_dir = str(tmp_path / "out")
    serving.start_matching_outcomes(
        *feeds, movies, model_folder, output_dir
    ).awaitTermination()

    expected = [
        (req[0], rating[0])
        for req in requests
        for rating in ratings
        if req[1] == rating[1] and 0 <= rating[4] - req[3] <= week_seconds
    ]
    assert (
        collect_sorted_tuples(
            serving.read_outcomes(spark, output_dir).select("request_id", "feed_id")
        )
        == expected
    )
    for history in join_inputs[-2:]:
        assert history.count() <= 3 * batch_size
        assert len({path.rpartition("/")[0] for path in history.inputFiles()}) <= 2 + 3


def test_segmented_table_compacts_in_tiers_and_tolerates_replays(spark, tmp_path):
    history = SegmentedTable("numbers", key="id", fan_in=2)
    folder = OutputFolder(spark, tmp_path)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        history.add(
            folder, spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    for batch_id in range(1, 6):
        assert collect_sorted_tuples(history.before(folder, batch_id)) == [
            (prior_id,) for prior_id in range(batch_id)
        ]
    assert sorted(
        path.split("/")[-3] for path in history.before(folder, 5).inputFiles()
    ) == ["tier0", "tier2"]


def count_scanned_rows(df):
    """Return the number of rows output by the Parquet scans of a completed query that ran with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_batch_scans_small_fraction_of_user_totals(spark, tmp_path):
    session, n_users = spark.newSession(), 1_000_000
    session.conf.set("spark.sql.adaptive.enabled", "false")
    totals = replace(learning._USER_TOTALS, fan_in=2)
    folder = OutputFolder(session, tmp_path)
    for batch_id in (0, 1, 1, 2):
        metric_exprs = (
            "1L AS n_streamed",
            "id / 2 AS streamed",
            f"struct({batch_id} AS arrived_at) AS latest",
        )
        users = session.range(n_users - 1, -1, -1, numPartitions=1)
        totals.add(
            folder, users.selectExpr("7 * id AS user_id", *metric_exprs), batch_id
        )

    matched_df = totals.read_for(
        folder,
        3,
        create_small_df(session, [(14,), (15,), (4_200_000,)], "user_id bigint"),
    )
    assert collect_sorted_tuples(matched_df) == [
        (14, 3, 3.0, (2,)),
        (4_200_000, 3, 900_000.0, (2,)),
    ]
    assert totals.before(folder, 3).count() == 2 * n_users
    assert 0 < count_scanned_rows(matched_df) < 0.05 * 2 * n_users


@pytest.mark.parametrize(("count", "extra"), [(0, 0), (200, 0), (150_000, 300_000)])
def test_range_filter_has_no_false_negatives(spark, count, extra):
    keys_df = (
        spark.range(count)
        .selectExpr("3 * id - 100 AS id")
        .union(spark.range(2**62, 2**62 + bool(count)))
    )
    range_filter = build_range_filter(keys_df)
    assert keys_df.filter(~range_filter).isEmpty()
    assert (
        spark.range(-1000, 10**6).filter(range_filter).count() <= count + 1.01 * extra
    )
