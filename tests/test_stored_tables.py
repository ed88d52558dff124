"""Tests for MergedTable, the run log and the shared workspace directory."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stridemill.queries import evaluations
from stridemill.schemas import TABLES
from stridemill.sources import merged_table, storage, workspace
from stridemill.sources.merged_table import MergedTable
from stridemill.sources.tables import create_local_dataframe, read_table
from stridemill.streaming.feed import session_job
from stridemill.streaming.run_entries import current_entry_job
from tests.support import add_rows, at, reading, collect_sorted_tuples

SCHEMA = "key bigint, n bigint"


def open_table(spark, path, bucket_rows=20):
    return MergedTable(spark, path, SCHEMA, ["key"], bucket_rows)


def add(stored, changes):
    return (
        stored.union(changes).groupBy("key").agg(F.sum("n").alias("n")).filter("n != 0")
    )


def test_upsert_rewrites_only_affected_buckets(spark, out_dir):
    table = open_table(spark, out_dir)
    assert table.read().count() == 0
    table.upsert(
        create_local_dataframe(spark, [(key, 0) for key in range(40)], SCHEMA), ["key"]
    )
    files_before = set(table.read().inputFiles())

    reopened = open_table(spark, out_dir, bucket_rows=90)
    reopened.upsert(create_local_dataframe(spark, [(7, 1)], SCHEMA), ["key"])
    assert collect_sorted_tuples(reopened.read()) == [
        (key, int(key == 7)) for key in range(40)
    ]
    assert (
        len(files_before),
        len(files_before & set(reopened.read().inputFiles())),
    ) == (4, 3)
    assert reopened.unused_folders() == []


def log_entry(run_id):
    return (run_id, run_id, "metric", "accuracy", 0.5, None, at(run_id))


def lone_reading(no):
    """Build a reading for a fixed subject, spaced in time so that it forms its own session."""
    return reading(501, no, recorded=100 * no)


@pytest.mark.parametrize(
    "make_job, table, make_row",
    [
        (current_entry_job, "run_entries", log_entry),
        (session_job, "sensor_readings", lone_reading),
    ],
)
def test_write_amplification_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch, make_job, table, make_row
):
    monkeypatch.setattr(merged_table, "BUCKET_ROWS", 100)

    def count_rewritten_rows(n_stored):
        history_df, batch_df = (
            create_local_dataframe(spark, map(make_row, row_ids), TABLES[table].toDDL())
            for row_ids in (range(n_stored), range(n_stored - 5, n_stored + 5))
        )
        job = make_job(history_df, str(tmp_path / str(n_stored)))
        job.apply(history_df, 0)
        files_before = set(job.read().inputFiles())
        job.apply(batch_df, 1)
        assert job.read().count() == n_stored + 5
        return spark.read.parquet(*set(job.read().inputFiles()) - files_before).count()

    assert 10 <= count_rewritten_rows(1500) <= 1.3 * count_rewritten_rows(150) <= 100


def test_late_reading_merges_sessions_across_buckets(spark, out_dir, monkeypatch):
    monkeypatch.setattr(merged_table, "BUCKET_ROWS", 2)
    schema = TABLES["sensor_readings"].toDDL()
    history_df = create_local_dataframe(spark, map(lone_reading, range(5)), schema)
    job = session_job(history_df, out_dir)
    job.apply(history_df, 0)
    assert len(job.read().inputFiles()) == 5
    job.apply(create_local_dataframe(spark, [reading(501, 9, recorded=250)], schema), 1)
    assert collect_sorted_tuples(job.read(), "n_readings") == [(1,), (1,), (1,), (3,)]


def test_merge_is_idempotent_per_batch_after_failure(spark, out_dir, monkeypatch):
    changes = create_local_dataframe(spark, [(1, 5)], SCHEMA)
    open_table(spark, out_dir).merge(changes, add, batch_no=0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_text", Mock(side_effect=OSError("made to fail")))
        open_table(spark, out_dir).merge(changes, add, batch_no=1)
    table = open_table(spark, out_dir)
    assert collect_sorted_tuples(table.read()) == [(1, 5)]
    for batch_id in (1, 1, 0):
        table.merge(changes, add, batch_id)
    assert collect_sorted_tuples(table.read()) == [(1, 10)]


def test_table_deletes_only_superseded_directories_it_created(spark, out_dir):
    open_table(spark, out_dir).merge(
        create_local_dataframe(spark, [(1, 4)], SCHEMA), add
    )
    (preexisting_dir,) = (path for path in Path(out_dir).iterdir() if path.is_dir())
    table = open_table(spark, out_dir)
    for _ in range(4):
        table.merge(create_local_dataframe(spark, [(1, -1)], SCHEMA), add)
    remaining_dirs = [path for path in Path(out_dir).iterdir() if path.is_dir()]
    assert preexisting_dir in remaining_dirs and len(remaining_dirs) == 3
    assert table.read().count() == 0
    assert table.unused_folders() == sorted(map(str, remaining_dirs))


def test_retried_append_completes_without_duplicates(spark, tmp_path, out_dir):
    rows = [(eval_id, "svm", 0, 501, 1, 1, at(0)) for eval_id in (1, 2)]
    data_dir = add_rows(tmp_path, "window_predictions", rows)
    log_dir = f"{out_dir}/run_log"
    first_result = collect_sorted_tuples(
        evaluations.evaluation_run_log(spark, data_dir, out_dir)
    )
    shutil.rmtree(Path(log_dir, "tracking_runs.parquet"))
    assert (
        collect_sorted_tuples(evaluations.evaluation_run_log(spark, data_dir, out_dir))
        == first_result
    )
    assert read_table(spark, log_dir, "run_entries").count() == 6
    assert read_table(spark, log_dir, "tracking_runs").count() == 2


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_cluster_requires_configured_shared_dir():
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert workspace.get_shared_dir(session) == "hdfs:///shared"
