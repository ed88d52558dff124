"""Streaming jobs on the sensor feed. Each reading counts once, even if duplicated or late."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from stridemill.functions.channels import channels_finite
from stridemill.functions.numeric import MICROS_PER_SECOND, floor_div, nan_to_null
from stridemill.models.catalog import SavedModel, predict_with_models
from stridemill.operators import episodes
from stridemill.operators.feed import READING_KEY
from stridemill.operators.windowing import block_windows
from stridemill.schemas import CHANNELS, WINDOW_SIZE
from stridemill.sources.merged_table import MergedTable
from stridemill.streaming.runner import (
    StreamingJob,
    build_append_job,
    get_custom_partition_count,
    read_pinned_parameters,
)

_SESSION_SCHEMA = (
    "subject_id bigint, started_at timestamp, ended_at timestamp,"
    " n_readings bigint, n_labelled bigint"
)


def new_readings(readings: DataFrame, *derived: str) -> DataFrame:
    """Deduplicate the stream by reading key, without a watermark so that late readings are kept.

    If the input is partitioned by columns ``derived`` from the key, pass them to avoid a shuffle.
    """
    return readings.dropDuplicates([*READING_KEY, *derived])


def ingest_job(readings: DataFrame, folder: str) -> StreamingJob:
    """Build a job that stores deduplicated readings, replacing NaN with null."""
    cleaned_columns = {channel: nan_to_null(channel) for channel in CHANNELS}
    return build_append_job(
        new_readings(readings), folder, lambda df: df.withColumns(cleaned_columns)
    )


def window_job(
    readings: DataFrame, folder: str, size: int = WINDOW_SIZE
) -> StreamingJob:
    """Build a job that stores a window per complete block of ``size`` consecutive ``seq_no``."""
    columns = ["subject_id", "block_no", *CHANNELS, "label", "completed_at"]
    return _build_block_job(
        readings, folder, size, lambda windows: windows.select(columns)
    )


def build_classification_job(
    readings: DataFrame,
    models: Sequence[SavedModel],
    folder: str,
    size: int = WINDOW_SIZE,
) -> StreamingJob:
    """Build a job that stores each model's prediction for complete blocks with six finite means."""
    is_valid = channels_finite()
    predictions = predict_with_models(models)

    def predict(windows: DataFrame) -> DataFrame:
        return windows.filter(is_valid).select("subject_id", "block_no", predictions)

    n_partitions = get_custom_partition_count(readings.sparkSession, folder)
    return _build_block_job(readings, folder, size, predict, n_partitions)


def _build_block_job(
    readings: DataFrame,
    folder: str,
    size: int,
    transform: Callable[[DataFrame], DataFrame],
    n_partitions: int | None = None,
) -> StreamingJob:
    """Build a job that applies ``transform`` to completed blocks and appends the result.

    By default, deduplication spreads a block across partitions, and each partial aggregate is
    shuffled again. With ``n_partitions``, readings are partitioned by block before deduplication,
    so each block is pre-aggregated to a single row.
    """
    readings = readings.drop("recorded_at")
    if n_partitions:
        with_block_no = readings.select(
            floor_div(col("seq_no"), size).alias("block_no"), "*"
        )
        partitioned_df = with_block_no.repartition(
            n_partitions, "subject_id", "block_no"
        )
        deduplicated_df = new_readings(partitioned_df, "block_no")
    else:
        deduplicated_df = new_readings(readings)
    pinned_parameters = read_pinned_parameters(readings.sparkSession, folder)
    compact = pinned_parameters is None or "compact" in pinned_parameters
    parameters = (
        {"window_size": size, "compact": True} if compact else {"window_size": size}
    )
    job = build_append_job(
        block_windows(deduplicated_df, size, compact), folder, transform
    )
    return replace(
        job, output_mode="update", parameters=parameters, n_partitions=n_partitions
    )


def session_job(
    readings: DataFrame, folder: str, max_pause_seconds: int = 60
) -> StreamingJob:
    """Build a job that sessionizes each subject's readings; a late reading can merge two sessions.

    Spark's session windows require a watermark, which would drop late readings. Instead, each
    micro-batch is aggregated into short spans, which are merged with nearby stored sessions.
    """
    subject = col("subject_id")
    gap_micros = max_pause_seconds * MICROS_PER_SECOND
    start = unix_micros("started_at")
    end = unix_micros("ended_at")
    table = MergedTable(
        readings.sparkSession, f"{folder}/table", _SESSION_SCHEMA, [subject, start]
    )

    def merge_sessions(sessions: DataFrame, spans: DataFrame) -> DataFrame:
        time_ranges = spans.groupBy(subject.alias("reached_subject")).agg(
            (F.min(start) - gap_micros).alias("earliest"),
            (F.max(end) + gap_micros).alias("latest"),
        )
        overlaps = (end >= col("earliest")) & (start <= col("latest"))
        join_condition = (subject == col("reached_subject")) & overlaps
        matched_df, unmatched_df = (
            sessions.join(time_ranges, join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return episodes.merge_spans(
            matched_df.unionByName(spans), max_pause_seconds
        ).unionByName(unmatched_df)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        spans = episodes.recording_spans(batch_df, max_pause_seconds)
        table.merge(
            spans,
            merge_sessions,
            batch_no,
            ([subject, start - gap_micros], [subject, end + gap_micros]),
        )

    timestamped_df = readings.select(*READING_KEY, "recorded_at", "label").dropna(
        subset="recorded_at"
    )
    parameters = {"max_pause_seconds": max_pause_seconds}
    return StreamingJob(
        new_readings(timestamped_df),
        folder,
        process_batch,
        table.read,
        parameters=parameters,
    )
