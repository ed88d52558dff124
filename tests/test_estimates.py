"""Check that approximate queries stay within their error bounds of the exact results."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from stridemill.operators import metrics, profiles
from stridemill.queries import evaluations, readings
from stridemill.schemas import CHANNELS
from tests.support import run_sql, collect_sorted_tuples


def binomial_quantile(n, p, quantile):
    if p in (0, 1):
        return p
    counts = np.arange(1, n + 1)
    log_pmf_ratios = np.log((n - counts + 1) / counts) + math.log(p / (1 - p))
    pmf = np.exp(n * math.log1p(-p) + np.concatenate([[0], np.cumsum(log_pmf_ratios)]))
    return np.searchsorted(np.cumsum(pmf), quantile) / n


def assert_close_to_bootstrap(rows):
    assert rows
    for row in rows:
        tolerance = 2 / row.n + math.sqrt(row.accuracy * (1 - row.accuracy) / row.n) / 2
        assert 0 <= row.lower_bound <= row.accuracy <= row.upper_bound <= 1
        assert (
            abs(row.lower_bound - binomial_quantile(row.n, row.accuracy, 0.025))
            <= tolerance
        )
        assert (
            abs(row.upper_bound - binomial_quantile(row.n, row.accuracy, 0.975))
            <= tolerance
        )


def test_confidence_intervals_for_small_samples_and_extreme_accuracies(spark):
    cases = [(n, n_correct) for n in (*range(1, 40), 300) for n_correct in range(n + 1)]
    cases += [(50_000, n_correct) for n_correct in (1, 2, 25_000, 49_990, 49_999)]
    accuracies = spark.createDataFrame(
        [(n, n_correct, n_correct / n) for n, n_correct in cases],
        "n long, n_correct long, accuracy double",
    )
    assert_close_to_bootstrap(metrics.with_bootstrap_bounds(accuracies).collect())


def test_confidence_intervals_for_logged_predictions(spark, each_dir):
    assert_close_to_bootstrap(evaluations.accuracy_interval(spark, each_dir).collect())


def test_approx_quantiles_are_within_rank_error_bound(spark, each_dir):
    raw_readings = run_sql(each_dir, "FROM sensor_readings").to_pandas()
    rows = readings.approx_channel_quantiles(spark, each_dir).collect()
    assert len(rows) == raw_readings.label.nunique() * len(CHANNELS)
    for label, channel, n_values, *estimates in rows:
        values = raw_readings[channel][raw_readings.label == label].to_numpy()
        values = np.sort(values[np.isfinite(values)])
        assert n_values == len(values)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * n_values).min() <= 0.001 * n_values + 1


def test_coverage_is_close_to_exact_counts(spark, each_dir):
    exact = run_sql(
        each_dir,
        """SELECT make_timestamp(epoch_us(received_at))::DATE, label, count(*),
            count(DISTINCT subject_id), count(DISTINCT (subject_id, seq_no))
        FROM sensor_readings WHERE label IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    estimated = collect_sorted_tuples(readings.approx_label_coverage(spark, each_dir))
    for actual, row in zip(estimated, exact.to_pylist(), strict=True):
        expected = tuple(row.values())
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_duplicates_do_not_change_high_cardinality_estimates(spark):
    df = spark.range(300_000, numPartitions=1).select(
        (col("id") % 40_000).alias("subject_id"),
        col("id").alias("seq_no"),
        lit(1).alias("label"),
        timestamp_seconds(lit(0)).alias("received_at"),
    )
    baseline = collect_sorted_tuples(
        profiles.daily_coverage(df), "n_subjects", "n_readings"
    )
    coverage_with_duplicates = profiles.daily_coverage(df.union(df).repartition(7))
    assert baseline == collect_sorted_tuples(
        coverage_with_duplicates, "n_subjects", "n_readings"
    )
    assert baseline[0] == pytest.approx((40_000, 300_000), rel=0.05)
