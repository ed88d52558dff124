"""Data quality checks and profiling for the raw sensor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridemill.operators import drift, episodes, profiles, quality, windowing
from stridemill.operators.feed import Feed
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources.tables import validate_table_schema, read_table, write_table
from stridemill.sources.workspace import resolve_output_dir

_TABLE = "sensor_readings"


def validate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count duplicates, sequence gaps, invalid values and timestamp errors per subject.

    Invalid rows are written to a quarantine table.
    """
    readings = read_table(spark, data_dir, _TABLE)
    validate_table_schema(spark, data_dir, _TABLE)
    quarantine_path = (
        f"{resolve_output_dir(spark, out_dir)}/quarantined_readings.parquet"
    )
    write_table(quality.invalid_readings(readings), quarantine_path)
    return quality.count_violations(readings)


def subject_label_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each subject's sorted labels and whether they include every selected activity."""
    return profiles.label_sets(
        read_table(spark, data_dir, _TABLE), settings.data.selected_labels
    )


def channel_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max per activity and channel."""
    return profiles.channel_statistics(Feed(read_table(spark, data_dir, _TABLE)))


def activity_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous runs (bouts) of each activity; their lengths limit the useful window size."""
    return episodes.find_bouts(Feed(read_table(spark, data_dir, _TABLE)))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transitions between activities, where a window can span two labels."""
    return episodes.summarize_transitions(activity_bouts(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where a sensor reported no finite values; long outages cause null means."""
    return episodes.find_outages(read_table(spark, data_dir, _TABLE))


def daily_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total duration of each activity per subject and day."""
    return profiles.daily_durations(read_table(spark, data_dir, _TABLE))


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per activity and channel over the raw feed."""
    return profiles.channel_quantiles(read_table(spark, data_dir, _TABLE))


def approx_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of subjects and readings per activity and day."""
    return profiles.daily_coverage(read_table(spark, data_dir, _TABLE))


def feed_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature drift between live and training windows to help decide when to retrain."""
    feed = Feed(read_table(spark, data_dir, _TABLE))
    labels = settings.data.selected_labels
    live_windows = windowing.windows_per_subject(feed, settings.data.window_size)
    training_windows = read_table(spark, data_dir, "feature_windows")
    return drift.compute_channel_drift(
        *(
            windowing.filter_by_labels(df, labels)
            for df in (live_windows, training_windows)
        )
    )
