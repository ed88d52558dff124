"""Streaming aggregates over time windows, updated whenever late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, unix_micros, window

from stridemill.functions.numeric import MICROS_PER_SECOND, micros_between
from stridemill.operators import metrics
from stridemill.operators.feed import READING_KEY
from stridemill.sources.merged_table import MergedTable
from stridemill.streaming.feed import new_readings
from stridemill.streaming.runner import StreamingJob


def label_count_job(
    readings: DataFrame, folder: str, late_seconds: int = 60
) -> StreamingJob:
    """Build a job that counts distinct and late readings per UTC recording hour and label."""
    is_late = (
        micros_between("recorded_at", "received_at") > late_seconds * MICROS_PER_SECOND
    )
    counts = (
        readings.dropna(subset=["recorded_at", "label"])
        .select(*READING_KEY, "recorded_at", "label", is_late.alias("is_late"))
        .transform(new_readings)
        .groupBy(window("recorded_at", "1 hour")["start"].alias("hour_start"), "label")
        .agg(count("*").alias("n_readings"), count_if("is_late").alias("n_late"))
    )
    return _build_upsert_job(
        counts, folder, "hour_start", "label", late_seconds=late_seconds
    )


def accuracy_job(
    predictions: DataFrame, folder: str, length: str = "24 hours", step: str = "6 hours"
) -> StreamingJob:
    """Build a job that tracks distinct prediction counts and accuracy per sliding window and model."""
    accuracies = (
        metrics.scorable(predictions)
        .select(
            *metrics.MODEL_KEY,
            "window_no",
            "scored_at",
            metrics.is_right().alias("is_right"),
        )
        .dropDuplicates([*metrics.MODEL_KEY, "window_no"])
        .groupBy(
            window("scored_at", length, step)["start"].alias("period_start"),
            "model_name",
        )
        .agg(count("*").alias("n"), count_if("is_right").alias("n_correct"))
        .withColumn("accuracy", col("n_correct") / col("n"))
    )
    return _build_upsert_job(
        accuracies, folder, "period_start", "model_name", period=[length, step]
    )


def _build_upsert_job(
    aggregates: DataFrame,
    folder: str,
    start_col: str,
    group_col: str,
    **parameters: object,
) -> StreamingJob:
    """Build a job that upserts each batch's updated aggregates, ordered by window start."""
    key = [unix_micros(start_col)]
    table = MergedTable(
        aggregates.sparkSession, f"{folder}/table", aggregates.schema, key
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.upsert(updates, [start_col, group_col])

    return StreamingJob(
        aggregates, folder, upsert_batch, table.read, "update", parameters
    )
