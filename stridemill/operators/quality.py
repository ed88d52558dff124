"""Data quality checks on the sensor feed before preprocessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count_if, lag, struct, when

from stridemill.functions.channels import channels_finite
from stridemill.functions.numeric import all_of
from stridemill.operators import ordering
from stridemill.operators.feed import READING_KEY, CHUNK_KEY, Feed, chunk_window_spec
from stridemill.schemas import KNOWN_LABELS


def _violation_conditions() -> dict[str, Column]:
    """Return the conditions that make a reading invalid, keyed by reason."""
    return {
        "bad_channel": ~channels_finite(),
        "unlabelled": col("label").isNull(),
        "unknown_label": col("label").isNotNull() & ~col("label").isin(*KNOWN_LABELS),
    }


def _is_valid() -> Column:
    return all_of(~violation for violation in _violation_conditions().values())


def _sequence_violation_conditions(
    previous: Column, current: Column
) -> dict[str, Column]:
    """Return violation conditions for two consecutive ``(seq_no, recorded_at)`` structs."""
    return {
        "gaps": current["seq_no"] > previous["seq_no"] + 1,
        "clock_back": current["recorded_at"] < previous["recorded_at"],
    }


def invalid_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated invalid readings, each with a ``reasons`` array of its violations."""
    reasons = array_compact(
        array(
            *[
                when(violation, name)
                for name, violation in _violation_conditions().items()
            ]
        )
    )
    return (
        readings.filter(~_is_valid())
        .dropDuplicates(READING_KEY)
        .withColumn("reasons", reasons)
    )


def count_violations(readings: DataFrame) -> DataFrame:
    """Count delivered rows, distinct readings and violations of each check per subject.

    Consecutive readings are compared within each chunk, then across chunk boundaries.
    """
    flags = {
        **_violation_conditions(),
        "no_clock": col("recorded_at").isNull(),
        "valid": _is_valid(),
    }
    feed = Feed(readings.withColumns(flags))
    seq_and_time = struct("seq_no", "recorded_at")
    sequence_checks = _sequence_violation_conditions(col("previous"), seq_and_time)
    chunk_stats = (
        feed.distinct()
        .withColumn("previous", lag(seq_and_time).over(chunk_window_spec()))
        .withColumns(sequence_checks)
        .groupBy(*CHUNK_KEY)
        .agg(
            F.min(seq_and_time).alias("head"),
            F.max(seq_and_time).alias("tail"),
            *[count_if(name).alias(name) for name in [*flags, *sequence_checks]],
        )
    )
    boundary_checks = _sequence_violation_conditions(col("previous.tail"), col("head"))
    return (
        ordering.with_previous_row(
            feed.in_slices(chunk_stats), ["subject_id"], ["stretch_no"], "tail"
        )
        .groupBy("subject_id")
        .agg(
            F.sum("n_delivered").alias("n_delivered"),
            F.sum("n").alias("n_readings"),
            *[F.sum(name).alias(f"n_{name}") for name in flags if name != "valid"],
            *[
                (F.sum(name) + count_if(violation)).alias(f"n_{name}")
                for name, violation in boundary_checks.items()
            ],
            F.sum("valid").alias("n_valid"),
        )
    )
