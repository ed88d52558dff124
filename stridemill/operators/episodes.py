"""Detect contiguous episodes per subject: activity bouts, sensor outages and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lag,
    least,
    lit,
    nullif,
    sequence,
    unix_micros,
    when,
)

from stridemill.functions.numeric import (
    MICROS_PER_SECOND,
    all_of,
    floor_div,
    is_finite,
    micros_between,
)
from stridemill.operators import ordering
from stridemill.operators.feed import CHUNK_KEY, Feed, chunk_window_spec
from stridemill.schemas import CHANNELS

_SUBJECT_KEY = ["subject_id"]


def find_bouts(feed: Feed) -> DataFrame:
    """Find maximal runs of consecutive readings with the same non-null label, numbered per subject.

    Runs are first found within each chunk. Those partial runs, rather than the raw readings, are
    then merged across chunks, so a bout can span the whole recording.
    """
    order_cols = ["first_seq_no"]
    runs = feed.in_slices(_find_runs_within_chunks(feed))
    runs = (
        ordering.with_previous_row(runs, _SUBJECT_KEY, order_cols, "label")
        .filter(col("label").isNotNull())
        .withColumn(
            "opens", (~col("label").eqNullSafe(col("previous.label"))).cast("long")
        )
    )
    runs = ordering.with_preceding_sum(
        runs, _SUBJECT_KEY, order_cols, col("opens"), "opened"
    )

    # A run that starts a bout is also emitted for the previous bout to supply its next_label.
    bout_offsets = explode(sequence(lit(0), least("opens", "opened")))
    in_bout = col("steps_back") == 0
    bout_no = col("opened") + col("opens") - 1 - col("steps_back")
    return (
        runs.withColumn("steps_back", bout_offsets)
        .groupBy("subject_id", bout_no.alias("bout_no"))
        .agg(
            F.max(when(in_bout, col("label"))).alias("label"),
            F.min(when(in_bout, col("first_seq_no"))).alias("first_seq_no"),
            F.max(when(in_bout, col("last_seq_no"))).alias("last_seq_no"),
            F.sum(when(in_bout, col("n_readings"))).alias("n_readings"),
            F.max(when(~in_bout, col("label"))).alias("next_label"),
        )
    )


def _find_runs_within_chunks(feed: Feed) -> DataFrame:
    """Find runs of equal labels, including null, split at chunk boundaries."""
    label_changed = ~col("label").eqNullSafe(lag("label").over(chunk_window_spec()))
    running_window = chunk_window_spec().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        feed.distinct()
        .withColumn("changes", label_changed)
        .withColumn("run_no", count_if("changes").over(running_window))
        .groupBy(*CHUNK_KEY, "run_no", "label")
        .agg(
            F.min("seq_no").alias("first_seq_no"),
            F.max("seq_no").alias("last_seq_no"),
            count("*").alias("n_readings"),
        )
        .drop("run_no")
    )


def summarize_transitions(activity_bouts: DataFrame) -> DataFrame:
    """Compute each label transition's frequency and the mean length of the preceding bout."""
    counts = (
        activity_bouts.filter(col("next_label") != col("label"))
        .groupBy("label", "next_label")
        .agg(
            count("*").alias("n_changes"),
            count_distinct("subject_id").alias("n_subjects"),
            avg("n_readings").alias("mean_readings_before"),
        )
    )
    total_transitions = F.sum("n_changes").over(Window.partitionBy("label"))
    return counts.withColumn("share", col("n_changes") / total_transitions)


def find_outages(readings: DataFrame) -> DataFrame:
    """Find runs of readings in which the ``back`` sensor, the ``thigh`` sensor or ``both`` fail.

    A sensor fails when none of its three channels is finite. The failure state is encoded as a
    label so that ``find_bouts`` can detect the runs.
    """
    back_fails = all_of(~is_finite(channel) for channel in CHANNELS[:3])
    thigh_fails = all_of(~is_finite(channel) for channel in CHANNELS[3:])
    state = nullif(back_fails.cast("int") + 2 * thigh_fails.cast("int"), lit(0))
    sensor = element_at(lit(["back", "thigh", "both"]), col("label")).alias("sensor")
    runs = find_bouts(Feed(readings.withColumn("label", state)))
    return runs.select(
        "subject_id", "first_seq_no", "last_seq_no", sensor, "n_readings"
    )


def recording_spans(readings: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Aggregate deduplicated readings into time spans too short to contain a session-ending gap."""
    time_bucket = floor_div(
        unix_micros("recorded_at"), max_gap_seconds * MICROS_PER_SECOND
    )
    return (
        readings.filter(col("recorded_at").isNotNull())
        .groupBy("subject_id", time_bucket.alias("slot"))
        .agg(
            F.min("recorded_at").alias("started_at"),
            F.max("recorded_at").alias("ended_at"),
            count("*").alias("n_readings"),
            count("label").alias("n_labelled"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Sessionize by merging a subject's spans that overlap or are within ``max_gap_seconds``.

    A session is itself a span, so the input can mix stored sessions with spans of late readings.
    """
    order_cols = ["started_at", "ended_at"]
    totals = [F.sum(name).alias(name) for name in ("n_readings", "n_labelled")]
    spans = ordering.assign_range_partitions(
        spans.groupBy(*_SUBJECT_KEY, *order_cols).agg(*totals),
        *_SUBJECT_KEY,
        *order_cols,
    )
    spans = ordering.with_preceding_max(
        spans, _SUBJECT_KEY, order_cols, col("ended_at"), "reach"
    )

    same_session = (
        micros_between("reach", "started_at") <= max_gap_seconds * MICROS_PER_SECOND
    )
    session_start = when(same_session, None).otherwise(col("started_at"))
    spans = ordering.with_preceding_max(
        spans, _SUBJECT_KEY, order_cols, session_start, "opened_at"
    )
    return spans.groupBy(
        "subject_id", coalesce(session_start, "opened_at").alias("started_at")
    ).agg(F.max("ended_at").alias("ended_at"), *totals)
