"""Streaming jobs that process all available data in a stored table and then stop.

When rerun with the same ``out_dir``, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from stridemill.functions.channels import channels_not_null
from stridemill.models import catalog
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources.tables import read_table
from stridemill.sources.workspace import resolve_output_dir
from stridemill.streaming import feed, monitoring
from stridemill.streaming.runner import stream_table


def stream_ingest_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the sensor stream into a deduplicated table and return a per-subject summary."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_readings"
    readings = stream_table(spark, data_dir, "sensor_readings", job_dir)
    ingested_readings = feed.ingest_job(readings, job_dir).catch_up()
    return ingested_readings.groupBy("subject_id").agg(
        count("*").alias("n_rows"),
        F.min("seq_no").alias("first_seq_no"),
        F.max("seq_no").alias("last_seq_no"),
        count("label").alias("n_labelled"),
        count_if(channels_not_null()).alias("n_complete"),
        F.max("received_at").alias("last_received_at"),
    )


def stream_subject_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the sensor stream into windows, emitting each once all its readings arrive."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_windows"
    readings = stream_table(spark, data_dir, "sensor_readings", job_dir)
    return feed.window_job(readings, job_dir, settings.data.window_size).catch_up()


def stream_classify_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the activity for each window as it completes, using the current saved models."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/live_predictions"
    models = catalog.load_current_models(read_table(spark, data_dir, "saved_models"))
    readings = stream_table(spark, data_dir, "sensor_readings", job_dir)
    return feed.build_classification_job(
        readings, models, job_dir, settings.data.window_size
    ).catch_up()


def stream_label_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the hourly label distribution of the sensor stream."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/hourly_labels"
    readings = stream_table(spark, data_dir, "sensor_readings", job_dir)
    return monitoring.label_count_job(readings, job_dir).catch_up()


def stream_model_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each model's accuracy over a one-day sliding window with a six-hour slide."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/daily_accuracy"
    predictions = stream_table(spark, data_dir, "window_predictions", job_dir)
    return monitoring.accuracy_job(predictions, job_dir).catch_up()


def stream_recording_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionise each subject's readings; a gap of more than one minute ends a session."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/recording_sessions"
    readings = stream_table(spark, data_dir, "sensor_readings", job_dir)
    return feed.session_job(readings, job_dir).catch_up()
