"""Summary statistics for the sensor feed by activity, channel, subject and day."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    col,
    collect_set,
    count,
    percentile_approx,
    size,
    sort_array,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from stridemill.functions.numeric import all_of, finite_or_null, utc_date
from stridemill.operators.counting import count_distinct_and_total
from stridemill.operators.feed import Feed
from stridemill.schemas import CHANNELS, READINGS_PER_SECOND

_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# Relative error is at most 1/5000 for quantile ranks and about 0.8% for distinct counts.
_QUANTILE_ACCURACY = 5000
_SKETCH_SIZE_BITS = 14


def label_sets(readings: DataFrame, selected_labels: Sequence[int]) -> DataFrame:
    """Return each subject's distinct labels and whether they include all selected labels."""
    labels = sort_array(collect_set("label"))
    return readings.groupBy("subject_id").agg(
        array_join(labels.cast("array<string>"), ",").alias("label_list"),
        size(labels).alias("n_labels"),
        all_of(array_contains(labels, label) for label in selected_labels).alias(
            "has_all_selected"
        ),
    )


def channel_statistics(feed: Feed) -> DataFrame:
    """Compute the count, mean, stddev, min and max of finite values per label and channel."""

    def build_statistic_aggs(value: Column) -> list[Column]:
        return [
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_missing"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ]

    return _aggregate_by_label_and_channel(feed.distinct(), build_statistic_aggs)


def channel_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of finite values per label and channel in a single scan."""

    def build_quantile_aggs(value: Column) -> list[Column]:
        estimates = percentile_approx(
            value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
        )
        quantile_cols = [
            estimates[index].alias(name) for index, name in enumerate(_QUANTILES)
        ]
        return [count(value).alias("n_values"), *quantile_cols]

    return _aggregate_by_label_and_channel(readings, build_quantile_aggs).filter(
        col("n_values") > 0
    )


def _aggregate_by_label_and_channel(
    readings: DataFrame, build_aggs: Callable[[Column], list[Column]]
) -> DataFrame:
    """Aggregate the six channels by label in wide format, then unpivot them into rows."""
    return (
        readings.filter(col("label").isNotNull())
        .withColumns({channel: finite_or_null(col(channel)) for channel in CHANNELS})
        .groupBy("label")
        .agg(
            *[struct(*build_aggs(col(channel))).alias(channel) for channel in CHANNELS]
        )
        .unpivot("label", list(CHANNELS), "channel", "figures")
        .select("label", "channel", "figures.*")
    )


def daily_durations(readings: DataFrame) -> DataFrame:
    """Compute duration and share of the daily total per subject, UTC recording date and label."""
    dated_df = readings.filter(
        col("label").isNotNull() & col("recorded_at").isNotNull()
    )
    dated_df = dated_df.withColumn("recorded_on", utc_date("recorded_at"))
    day_key = ["subject_id", "recorded_on"]
    return count_distinct_and_total(
        dated_df, [*day_key, "label"], ["subject_id"], "seq_no"
    ).select(
        *day_key,
        "label",
        col("n").alias("n_readings"),
        (col("n") / READINGS_PER_SECOND).alias("duration_seconds"),
        (col("n") / F.sum("n").over(Window.partitionBy(*day_key))).alias("share"),
    )


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct subjects and readings per UTC arrival date and label.

    A theta sketch keeps a fixed number of the smallest hashes, so its estimate depends only on
    the set of values, not on duplicates or partitioning.
    """

    def estimate_distinct(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), _SKETCH_SIZE_BITS)
        )

    return (
        readings.filter(col("label").isNotNull())
        .groupBy(utc_date("received_at").alias("received_on"), "label")
        .agg(
            count("*").alias("n_delivered"),
            estimate_distinct("subject_id").alias("n_subjects"),
            estimate_distinct("subject_id", "seq_no").alias("n_readings"),
        )
    )
