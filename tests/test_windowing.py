import math

import pytest
from pyspark.sql.functions import col, lit, when

from stridemill.errors import InvalidInputError
from stridemill.operators import windowing
from stridemill.operators.feed import Feed
from stridemill.queries import readings, windows
from stridemill.schemas import TABLES
from stridemill.settings import Settings
from tests.support import add_rows, reading, collect_sorted_tuples


def make_feed(spark, rows):
    return Feed(spark.createDataFrame(rows, TABLES["sensor_readings"]))


def test_window_uses_most_frequent_label_and_ignores_missing_values(spark):
    labels = [7, 7, 1, 1, 6, 6, 6, None, 12, 8, 12, 1, 7]
    values = [
        0.5,
        math.nan,
        None,
        1.5,
        None,
        None,
        math.nan,
        None,
        1.0,
        2.0,
        3.0,
        6.0,
        9.0,
    ]
    rows = [
        reading(1, 5 * i, *row)
        for i, row in enumerate(zip(labels, values, strict=True))
    ]
    windows_df = windowing.feed_windows(make_feed(spark, rows), size=4)
    expected = [(0, 1.0, 1), (1, None, None), (2, 3.0, 12)]
    assert collect_sorted_tuples(windows_df, "window_id", "back_x", "label") == expected


def test_windows_span_subjects_unless_partitioned_by_subject(spark):
    rows = [
        reading(subject_id, seq_no, value=float(subject_id))
        for subject_id in (1, 2)
        for seq_no in range(30)
    ]
    feed = make_feed(spark, rows)
    assert collect_sorted_tuples(
        windowing.feed_windows(feed), "window_id", "back_x"
    ) == [(0, 1), (1, 1.5), (2, 2)]
    per_subject_df = windowing.windows_per_subject(feed)
    assert collect_sorted_tuples(
        per_subject_df, "subject_id", "window_no", "back_x"
    ) == [(1, 0, 1), (2, 0, 2)]


def test_multi_size_windows_match_single_size_windows(spark):
    rows = [reading(i % 3, i, i // 17, None if i % 5 else float(i)) for i in range(200)]
    feed = make_feed(spark, rows)
    columns = ("window_id", "thigh_z", "label")
    multi_size_df = windowing.windows_of_sizes(feed, [4, 6])
    for size in (4, 6):
        single_size_df = windowing.feed_windows(feed, size)
        assert collect_sorted_tuples(
            multi_size_df.filter(f"window_size = {size}"), *columns
        ) == collect_sorted_tuples(single_size_df, *columns)


def test_hot_key_is_deduplicated_before_shuffle(spark):
    seq_no = when(col("id") < 50, col("id")).otherwise(7)
    feed = Feed(
        spark.range(100_000).select(lit(1).alias("subject_id"), seq_no.alias("seq_no"))
    )
    assert (feed.n_delivered, feed.n_readings) == (100_000, 50)
    assert (
        "HashAggregate"
        in feed.distinct()._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_tuples(feed.numbered(), "seq_no", "row_index") == [
        (i, i) for i in range(50)
    ]


def test_windowed_dataset_applies_settings_and_overwrites_output(
    spark, tmp_path, out_dir
):
    data_dir = add_rows(
        tmp_path,
        "sensor_readings",
        [reading(1, seq_no, seq_no // 20) for seq_no in range(65)],
    )
    assert collect_sorted_tuples(
        windows.windowed_dataset(spark, data_dir, out_dir), "window_id"
    ) == [(1,)]
    settings = Settings().updated(
        {"data": {"window_size": 10, "selected_labels": [2, 3]}}
    )
    windows.windowed_dataset(spark, data_dir, out_dir, settings)
    result_df = spark.read.parquet(f"{out_dir}/windows.parquet")
    assert collect_sorted_tuples(result_df, "window_id", "label") == [(4, 2), (5, 2)]


def test_invalid_readings_are_quarantined_once_with_reasons(spark, tmp_path, out_dir):
    rows = [
        reading(1, 0),
        reading(1, 1, None, math.inf),
        reading(1, 2, 12),
        reading(1, 2, 12),
    ]
    readings.validate_readings(
        spark, add_rows(tmp_path, "sensor_readings", rows), out_dir
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_readings.parquet")
    assert collect_sorted_tuples(quarantined_df, "seq_no", "reasons") == [
        (1, ["bad_channel", "unlabelled"]),
        (2, ["unknown_label"]),
    ]


def test_validation_reports_type_mismatches_and_missing_columns(spark, tmp_path):
    invalid_df = spark.createDataFrame([(1, "0")], "subject_id long, seq_no string")
    invalid_df.write.parquet(str(tmp_path / "sensor_readings.parquet"))
    with pytest.raises(
        InvalidInputError, match="seq_no should be bigint but is string.*absent"
    ):
        readings.validate_readings(spark, str(tmp_path))
