from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shrinkfit.session import map_concurrently
from shrinkfit.sources.outputs import OutputFolder, open_resumable_folder
from shrinkfit.sources.scratch import (
    ScratchSlot,
    materialize_and_clean_up,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples


def get_input_files(df):
    return [Path(urlparse(path).path) for path in df.inputFiles()]


def test_publish_replaces_table_and_keeps_previous_version_readable(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    previous_df = output.publish("numbers", spark.range(2))
    output.publish("numbers", spark.range(5, 6))
    assert collect_sorted_tuples(output.read("numbers")) == [(5,)]
    assert collect_sorted_tuples(previous_df) == [(0,), (1,)]


def test_publish_preserves_row_order_of_small_report(spark, tmp_path):
    rows = [(number,) for number in (5, 3, 9, 1, 7, 2, 8, 4, 6)]
    assert (
        OutputFolder(spark, tmp_path)
        .publish("report", create_small_df(spark, rows, "x int"))
        .collect()
        == rows
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    output.publish("numbers", spark.range(1))
    output.append("log", spark.range(1))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 99, "stopped").isNull()
    )
    for write, name in ((output.publish, "numbers"), (output.append, "log")):
        with pytest.raises(Exception, match="stopped"):
            write(name, failing_df)
    assert (
        collect_sorted_tuples(output.read("numbers"))
        == collect_sorted_tuples(output.read_batches("log"))
        == [(0,)]
    )


def test_batch_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    for batch_id in (0, 1, 1):
        output.append("log", spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted_tuples(output.read_batches("log")) == [(0,), (1,)]
    assert collect_sorted_tuples(
        spark.read.parquet(output.path("log")).select("id")
    ) == [(0,), (1,)]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="numbers"):
        OutputFolder(spark, tmp_path).read("numbers")


def test_stage_is_reused_only_for_same_input_and_settings(spark, tmp_path):
    runs = []

    def run_stage(df, settings):
        open_resumable_folder(str(tmp_path), [df], settings).stage(
            "copy", lambda: runs.append(settings) or df
        )

    run_stage(spark.range(9), "first")
    run_stage(spark.range(9).repartition(3), "first")
    run_stage(spark.range(9), "second")
    run_stage(spark.range(9).union(spark.range(1)).union(spark.range(1)), "second")
    assert runs == ["first", "second", "second"]


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in get_input_files(materialize(spark.range(3)))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_mode_requires_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            path
            for df in map_concurrently(spark, materialize, [outer_df, outer_df])
            for path in get_input_files(df)
        ]
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert not any(path.exists() for path in scoped_files)
    assert outer_df.count() == 3


def test_slot_replace_deletes_previous_table(spark):
    slot = ScratchSlot()
    first = slot.replace(spark.range(2))
    old_files = get_input_files(first)
    second = slot.replace(first.selectExpr("id + 1 AS id"))
    assert collect_sorted_tuples(second) == [(1,), (2,)]
    assert old_files and not any(path.exists() for path in old_files)


def test_materialize_and_clean_up_deletes_intermediate_tables(spark):
    intermediate_files = []

    def build():
        intermediate_files.extend(
            get_input_files(intermediate_df := materialize(spark.range(2)))
        )
        return intermediate_df.selectExpr("id + 1 AS id")

    assert collect_sorted_tuples(materialize_and_clean_up(spark, build)) == [(1,), (2,)]
    assert intermediate_files and not any(path.exists() for path in intermediate_files)


def test_slot_rebuild_deletes_previous_and_intermediate_tables(spark):
    slot = ScratchSlot()
    first = slot.replace(spark.range(2))
    stale_files = get_input_files(first)

    def build():
        stale_files.extend(get_input_files(intermediate_df := materialize(first)))
        return intermediate_df.selectExpr("id + 1 AS id")

    assert collect_sorted_tuples(slot.rebuild(spark, build)) == [(1,), (2,)]
    assert stale_files and not any(path.exists() for path in stale_files)
