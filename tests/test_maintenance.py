import pytest

from shrinkfit.operators.merging import KeyedTable
from shrinkfit.plans import maintenance, training
from shrinkfit.plans.modelling_table import filter_invalid_ratings
from shrinkfit.queries import inputs
from shrinkfit.queries import maintenance as queries
from shrinkfit.sources.filesystem import HadoopPath
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def log_and_feed(spark, awkward_tables):
    return read_table(spark, awkward_tables, "ratings"), read_table(
        spark, awkward_tables, "rating_feed"
    )


def test_overlapping_batches_are_appended_once(
    spark, awkward_tables, log_and_feed, tmp_path
):
    ratings, feed = log_and_feed
    for batch_df in (feed.filter("feed_id < 500"), feed):
        maintenance.append_new_ratings(ratings, batch_df, str(tmp_path))

    assert maintenance.append_new_ratings(ratings, feed, str(tmp_path)).isEmpty()
    output = OutputFolder(spark, tmp_path)
    expected = run_sql(
        awkward_tables, f"FROM ratings UNION ALL {queries.APPEND_NEW_RATINGS_SQL}"
    )
    assert_same_rows(output.read_batches(maintenance.LOG_TABLE), expected)
    assert_same_rows(
        output.read_batches(maintenance.INVALID_DELIVERIES_TABLE),
        filter_invalid_ratings(feed),
    )


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    awkward_tables, log_and_feed, tmp_path
):
    ratings, feed = log_and_feed
    for batch_df in (feed.filter("feed_id >= 500"), feed.filter("feed_id < 500"), feed):
        merged = maintenance.merge_rating_feed(ratings, batch_df, str(tmp_path))

    assert collect_sorted_tuples(merged.select("outcome").distinct()) == [("kept",)]
    assert_same_rows(
        merged.drop("outcome"),
        run_sql(awkward_tables, queries.MERGE_RATING_FEED_SQL).drop_columns("outcome"),
    )


def test_small_merge_preserves_existing_files_even_if_interrupted(
    spark, log_and_feed, tmp_path, monkeypatch
):
    ratings, feed = log_and_feed
    before = maintenance.merge_rating_feed(ratings, feed.limit(0), str(tmp_path))
    small_feed = feed.filter("feed_id < 20")
    original_rename = HadoopPath.rename

    def fail_on_changes_rename(source, target):
        if "changes" in str(target).removeprefix(str(tmp_path)):
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopPath, "rename", fail_on_changes_rename)
        maintenance.merge_rating_feed(ratings, small_feed, str(tmp_path))
    assert_same_rows(
        maintenance.open_current_ratings(spark, str(tmp_path)).read(), before
    )

    after = maintenance.merge_rating_feed(ratings, small_feed, str(tmp_path))
    assert set(before.inputFiles()) < set(after.inputFiles())
    written = spark.read.parquet(
        *set(after.inputFiles()).difference(before.inputFiles())
    )
    assert (
        0
        < written.count()
        == after.filter("outcome != 'kept'").count()
        <= small_feed.count()
    )


def test_upserts_are_compacted_into_new_version_after_max_batches(spark, tmp_path):
    table = KeyedTable(
        OutputFolder(spark, tmp_path), "numbers", ["id"], compact_at=100, max_batches=2
    )
    table.start(spark.range(4).selectExpr("id", "0 AS value"))
    for value in (1, 2, 3):
        merged = table.upsert(
            spark.range(value, value + 2).selectExpr("id", f"{value} AS value")
        )
    assert table.folder.versions("numbers") == [1, 2]
    assert collect_sorted_tuples(merged) == [
        (0, 0, "kept"),
        (1, 1, "kept"),
        (2, 2, "kept"),
        (3, 3, "updated"),
        (4, 3, "inserted"),
    ]


def test_catalogue_merge_is_idempotent(spark, awkward_tables, tmp_path):
    movies = read_table(spark, awkward_tables, "movies")
    lines = read_table(spark, awkward_tables, "movie_lines")
    first, second = (
        maintenance.merge_catalogue(movies, lines, str(tmp_path)) for _ in range(2)
    )

    assert collect_sorted_tuples(second.select("outcome").distinct()) == [("kept",)]
    assert_same_rows(second.drop("outcome"), first.drop("outcome"))
    rejected = OutputFolder(spark, tmp_path).read_batches(
        maintenance.REJECTED_LINES_TABLE
    )
    assert collect_sorted_tuples(rejected.select("raw_line", "reason")) == [
        ("", "bad_movie_id"),
        ("900::::Road", "empty_title"),
        ("901", "empty_title"),
        ("m5::Bad Id (1999)::Drama", "bad_movie_id"),
    ]


def test_refresh_keeps_previous_model_usable(spark, awkward_tables, log_and_feed):
    model_dir = inputs.train_and_save_model(spark, awkward_tables)
    old_model = training.load_model(spark, model_dir)
    before = old_model.describe().toArrow()

    effect_changes = training.refresh_model(
        *log_and_feed, read_table(spark, awkward_tables, "movies"), model_dir
    )

    assert_same_rows(old_model.describe(), before)
    assert_same_rows(
        training.load_model(spark, model_dir).describe(),
        effect_changes.select("factor", "level", "n", "effect"),
    )
