"""Streaming tests for late-arriving data, restarts and replayed micro-batches."""

import math
import re
import shutil
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stridemill.errors import InvalidInputError
from stridemill.models.catalog import SavedModel
from stridemill.models.linear import LogisticModel
from stridemill.operators.windowing import block_windows
from stridemill.queries import runs_sql, streams, streams_sql, uploads_sql
from stridemill.schemas import TABLES
from stridemill.session import session_settings
from stridemill.settings import Settings
from stridemill.sources import merged_table
from stridemill.streaming import feed, monitoring
from stridemill.streaming.run_entries import current_entry_job
from stridemill.streaming.runner import stream_table
from stridemill.streaming.uploads import UploadTable
from tests.support import (
    HEADER,
    add_rows,
    assert_same_table,
    at,
    csv_text,
    reading,
    run_sql,
    collect_sorted_tuples,
)


def upload_window_job(uploads, folder):
    return UploadTable.of_windows(uploads.sparkSession, folder).job(uploads)


@pytest.mark.parametrize(
    "make_job, table, statement",
    [
        (feed.window_job, "sensor_readings", streams_sql.COMPLETE_BLOCKS),
        (feed.session_job, "sensor_readings", streams_sql.RECORDING_SESSIONS),
        (
            monitoring.label_count_job,
            "sensor_readings",
            streams_sql.HOURLY_LABEL_COUNTS,
        ),
        (monitoring.accuracy_job, "window_predictions", streams_sql.SLIDING_ACCURACIES),
        (current_entry_job, "run_entries", runs_sql.CURRENT_ENTRIES),
        (upload_window_job, "subject_files", uploads_sql.FILE_WINDOWS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_failure_between_write_and_checkpoint_creates_no_duplicates(
    spark, odd_dir, out_dir, make_job, table, statement, monkeypatch
):
    monkeypatch.setattr(
        merged_table, "BUCKET_ROWS", run_sql(odd_dir, statement).num_rows // 2
    )
    job = make_job(stream_table(spark, odd_dir, table, out_dir), out_dir)

    def apply_then_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("made to fail")

    with pytest.raises(StreamingQueryException, match="made to fail"):
        replace(job, apply=apply_then_fail).catch_up()
    resumed_job = make_job(stream_table(spark, odd_dir, table, out_dir), out_dir)
    assert_same_table(resumed_job.catch_up().toArrow(), run_sql(odd_dir, statement))


def test_deduplicates_redelivered_readings_across_restarts(spark, tmp_path, out_dir):
    for seq_nos, expected in ([0, 1, 1], 2), ([1, 0], 2), ([1, 5], 3):
        data_dir = add_rows(
            tmp_path, "sensor_readings", [reading(1, seq_no) for seq_no in seq_nos]
        )
        result_df = streams.stream_ingest_readings(spark, data_dir, out_dir)
        assert collect_sorted_tuples(result_df, "n_rows") == [(expected,)]


def test_incomplete_window_state_persists_across_restarts(spark, tmp_path, out_dir):
    initial_rows = [reading(1, seq_no) for seq_no in range(1, 20)]
    data_dir = add_rows(tmp_path, "sensor_readings", initial_rows + initial_rows)
    assert streams.stream_subject_windows(spark, data_dir, out_dir).count() == 0
    add_rows(tmp_path, "sensor_readings", [reading(1, 0, value=10.5, received=10**7)])
    result_df = streams.stream_subject_windows(spark, data_dir, out_dir)
    assert collect_sorted_tuples(result_df, "block_no", "back_x", "label") == [
        (0, 1.0, 1)
    ]


def run_and_get_last_batch_shuffles(job):
    """Process all available data and return the last batch's Exchange nodes in execution order."""
    query = job.start(availableNow=True)
    query.awaitTermination()
    node = query._jsq.streamingQuery().lastExecution().executedPlan()
    exchanges = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            exchanges.insert(0, node)
        node = node.children().head()
    return exchanges


def get_shuffle_write_metric(exchange, unit):
    return exchange.metrics().apply(f"shuffle{unit}Written").value()


def build_threshold_job(readings_df, folder):
    """Build a job that predicts 7 when the mean of ``back_x`` exceeds 1.4, and 1 otherwise."""
    model = LogisticModel(
        (1, 7), np.array([[0.0] * 6, [1.0] + [0.0] * 5]), np.array([1.4, 0.0])
    )
    return feed.build_classification_job(
        readings_df, [SavedModel(1, "logistic_regression", model)], folder
    )


def test_classification_shuffles_readings_once_then_aggregated_blocks(
    spark, tmp_path, out_dir
):
    rows = [reading(1, seq_no) for seq_no in range(200)]
    data_dir = add_rows(tmp_path, "sensor_readings", rows + rows[:50])
    job = build_threshold_job(
        stream_table(spark, data_dir, "sensor_readings", out_dir), out_dir
    )
    assert [
        get_shuffle_write_metric(exchange, "Records")
        for exchange in run_and_get_last_batch_shuffles(job)
    ] == [250, 10]
    assert job.read().count() == 10


def test_blocks_handle_null_keys_missing_values_and_duplicates(
    spark, tmp_path, out_dir
):
    data_dir = add_rows(tmp_path, "sensor_readings", [])
    assert streams.stream_subject_windows(spark, data_dir, out_dir).count() == 0
    readings_df = stream_table(spark, data_dir, "sensor_readings", out_dir)
    assert build_threshold_job(readings_df, out_dir).catch_up().count() == 0
    rows = [reading(None, seq_no) for seq_no in range(20)]
    rows += [
        reading(1, seq_no, value=math.nan if seq_no % 2 else None)
        for seq_no in range(20)
    ]
    rows += [
        reading(2, seq_no, label=seq_no + 1 or None, value=2.0)
        for seq_no in range(-20, 0)
    ]
    rows += [reading(3, seq_no) for seq_no in range(19)] + [
        (3, None, *reading(3, 0)[2:])
    ] * 20
    add_rows(tmp_path, "sensor_readings", rows + rows)
    predictions_df = build_threshold_job(readings_df, out_dir).catch_up()
    assert collect_sorted_tuples(
        predictions_df, "subject_id", "block_no", "prediction"
    ) == [(2, -1, 7), (None, 0, 1)]
    windows_df = streams.stream_subject_windows(spark, data_dir, out_dir)
    expected = [(1, 0, None, 1), (2, -1, 2.0, None), (None, 0, 0.5, 1)]
    assert (
        collect_sorted_tuples(windows_df, "subject_id", "block_no", "back_x", "label")
        == expected
    )


def build_averaging_job(readings_df, folder):
    """Build a window job that uses the non-compact ``avg`` aggregation state."""
    stream = block_windows(feed.new_readings(readings_df), compact=False)
    return replace(
        feed.window_job(readings_df, folder),
        stream=stream,
        parameters={"window_size": 20},
    )


def test_compact_blocks_reduce_shuffle_bytes_with_identical_means(
    spark, data_dir, out_dir
):
    readings_df = stream_table(spark, data_dir, "sensor_readings", out_dir)
    jobs = feed.window_job(readings_df, f"{out_dir}/sums"), build_averaging_job(
        readings_df, f"{out_dir}/avg"
    )
    compact_bytes, avg_bytes = (
        get_shuffle_write_metric(run_and_get_last_batch_shuffles(job)[-1], "Bytes")
        for job in jobs
    )
    assert compact_bytes < 0.9 * avg_bytes
    assert (
        collect_sorted_tuples(jobs[0].read())
        == collect_sorted_tuples(jobs[1].read())
        != []
    )


def test_window_job_resumes_from_checkpoint_with_avg_state(spark, tmp_path, out_dir):
    initial_rows = [reading(1, seq_no) for seq_no in range(1, 20)]
    data_dir = add_rows(tmp_path, "sensor_readings", initial_rows)
    readings_df = stream_table(spark, data_dir, "sensor_readings", out_dir)
    assert build_averaging_job(readings_df, out_dir).catch_up().count() == 0
    add_rows(tmp_path, "sensor_readings", [*initial_rows, reading(1, 0, value=10.5)])
    result_df = feed.window_job(readings_df, out_dir).catch_up()
    assert collect_sorted_tuples(result_df, "block_no", "back_x", "label") == [
        (0, 1.0, 1)
    ]


@pytest.mark.parametrize("began_by_reading", [False, True])
def test_deduplicates_after_restart_with_different_spark_conf(
    spark, tmp_path, out_dir, began_by_reading
):
    initial_rows = [reading(1, seq_no, value=1.0) for seq_no in range(0, 200, 2)]
    late_rows = [reading(1, seq_no, value=2.0) for seq_no in range(1, 200, 2)]
    data_dir = add_rows(tmp_path, "sensor_readings", initial_rows)
    readings_df = stream_table(spark, data_dir, "sensor_readings", out_dir)
    job = build_threshold_job(readings_df, out_dir)
    if began_by_reading:
        job = replace(
            job, stream=block_windows(feed.new_readings(readings_df)), n_partitions=None
        )
    assert job.catch_up().count() == 0

    add_rows(tmp_path, "sensor_readings", initial_rows + late_rows)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.requireAllClusterKeysForDistribution": "true",
    }
    with session_settings(spark, conf_overrides):
        conf_before = dict(spark.conf.getAll)
        predictions_df = build_threshold_job(readings_df, out_dir).catch_up()
        assert spark.conf.getAll == conf_before
    assert collect_sorted_tuples(predictions_df, "block_no", "prediction") == [
        (block_no, 7) for block_no in range(10)
    ]


def test_late_reading_merges_two_sessions(spark, tmp_path, out_dir):
    rows = [
        reading(1, 0, recorded=0),
        reading(1, 2, recorded=120),
        reading(1, 3, recorded=180.5),
    ]
    data_dir = add_rows(tmp_path, "sensor_readings", rows)
    assert streams.stream_recording_sessions(spark, data_dir, out_dir).count() == 3
    add_rows(tmp_path, "sensor_readings", [reading(1, 1, label=None, recorded=60)])
    sessions_df = streams.stream_recording_sessions(spark, data_dir, out_dir)
    assert collect_sorted_tuples(sessions_df, "n_readings", "n_labelled") == [
        (1, 1),
        (3, 2),
    ]


def test_only_newer_readable_upload_replaces_subject_rows(spark, out_dir):
    def apply_batch(batch_id, *rows):
        table = UploadTable.of_readings(spark, out_dir)
        table.apply(
            spark.createDataFrame(list(rows), TABLES["subject_files"]), batch_id
        )
        return collect_sorted_tuples(table.read(), "subject_id", "label")

    first_result = apply_batch(
        0, (1, 501, at(5), csv_text([1, 1])), (2, 502, at(5), csv_text([7]))
    )
    assert first_result == [(501, 1), (501, 1), (502, 7)]
    assert (
        apply_batch(1, (3, 501, at(1), csv_text([6])), (4, 502, at(9), "label\nword"))
        == first_result
    )
    assert apply_batch(2, (5, 501, at(5), HEADER)) == [(502, 7)]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert collect_sorted_tuples(quarantined_df, "file_id", "status") == [
        (4, "bad_value")
    ]

    assert apply_batch(3, (6, 502, at(6), csv_text([8]))) == [(502, 8)]
    table = UploadTable.of_readings(spark, out_dir)
    unused_folders = table.unused_folders()
    assert sum("/loads/" in folder for folder in unused_folders) == 2
    for folder in unused_folders:
        shutil.rmtree(folder)
    assert collect_sorted_tuples(table.read(), "subject_id", "label") == [(502, 8)]


def test_replays_single_file_in_batches_without_changing_spark_conf(
    spark, tiny_dir, out_dir
):
    conf_before = dict(spark.conf.getAll)
    batch_sizes = []
    job = feed.ingest_job(
        stream_table(spark, tiny_dir, "sensor_readings", out_dir), out_dir
    )
    replace(
        job, apply=lambda batch_df, batch_id: batch_sizes.append(batch_df.count())
    ).catch_up()
    assert len(batch_sizes) == 3
    assert (
        sum(batch_sizes)
        == run_sql(tiny_dir, "SELECT DISTINCT * FROM sensor_readings").num_rows
    )
    assert spark.conf.getAll == conf_before


def test_rejects_resume_with_different_window_size(spark, tmp_path, out_dir):
    data_dir = add_rows(
        tmp_path, "sensor_readings", [reading(1, seq_no) for seq_no in range(40)]
    )
    assert streams.stream_subject_windows(spark, data_dir, out_dir).count() == 2
    larger_window_settings = Settings().updated({"data.window_size": 40})
    with pytest.raises(InvalidInputError, match="window_size"):
        streams.stream_subject_windows(spark, data_dir, out_dir, larger_window_settings)


@pytest.mark.parametrize(
    "make_job, table",
    [
        (feed.ingest_job, "sensor_readings"),
        (feed.window_job, "sensor_readings"),
        (feed.session_job, "sensor_readings"),
        (monitoring.label_count_job, "sensor_readings"),
        (monitoring.accuracy_job, "window_predictions"),
    ],
)
def test_deduplicates_without_python_udfs_or_watermark(
    spark, odd_dir, out_dir, make_job, table
):
    job = make_job(stream_table(spark, odd_dir, table, out_dir), out_dir)
    plan = job.stream._jdf.queryExecution().analyzed().toString()
    assert "Deduplicate" in plan and not re.findall(
        "Python|Pandas|Arrow|Watermark", plan
    )
