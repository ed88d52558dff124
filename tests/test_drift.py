import numpy as np
import pytest

from stridemill.queries import readings, windows_sql
from stridemill.schemas import CHANNELS
from tests.support import (
    add_rows,
    reading,
    run_sql,
    collect_sorted_tuples,
    make_window_row,
)


def empirical_cdf(values, thresholds):
    return np.searchsorted(np.sort(values), thresholds, "right") / len(values)


def test_drift_approximates_exact_ks_distance(spark, sample_dir):
    datasets = [
        run_sql(sample_dir, statement).to_pandas()
        for statement in (windows_sql.SUBJECT_WINDOWS, "FROM feature_windows")
    ]
    rows = readings.feed_drift(spark, sample_dir).collect()
    assert len(rows) == 3 * len(CHANNELS)
    for row in rows:
        columns = [pdf[pdf.label == row.label][row.channel] for pdf in datasets]
        feed, training = (values[np.isfinite(values)] for values in columns)
        pooled = np.concatenate([feed, training])
        ks_distance = np.abs(
            empirical_cdf(feed, pooled) - empirical_cdf(training, pooled)
        ).max()
        assert (row.n_feed, row.n_training) == (len(feed), len(training))
        assert (row.feed_mean, row.training_mean) == pytest.approx(
            (feed.mean(), training.mean())
        )
        assert row.distance == pytest.approx(ks_distance, abs=0.001 + 1 / len(feed))


def test_compares_only_labels_present_in_both_datasets(spark, tmp_path):
    feed = [
        reading(1, seq_no, label=1 if seq_no < 20 else 6, value=-3.0)
        for seq_no in range(40)
    ]
    add_rows(tmp_path, "sensor_readings", feed)
    data_dir = add_rows(
        tmp_path,
        "feature_windows",
        [make_window_row(1, 1), make_window_row(2, 1), make_window_row(3, 7)],
    )
    drift = readings.feed_drift(spark, data_dir)
    assert (
        collect_sorted_tuples(drift, "label", "n_feed", "n_training", "distance")
        == [(1, 1, 2, 1)] * 6
    )
