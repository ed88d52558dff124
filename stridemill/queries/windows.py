"""Queries that window the sensor feed and summarise each preprocessing stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    count_if,
    isnotnull,
    lit,
    when,
)

from stridemill.errors import MissingInputError
from stridemill.functions import votes
from stridemill.operators import sampling, windowing
from stridemill.operators.counting import count_distinct_and_total
from stridemill.operators.feed import READING_KEY, Feed
from stridemill.plans import preprocessing
from stridemill.schemas import CHANNELS, LABELLED_WINDOWS, PREPROCESSING_RUN
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources.run_log import RunLog
from stridemill.sources.tables import create_local_dataframe, read_table, write_table
from stridemill.sources.workspace import resolve_output_dir


def _read_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(read_table(spark, data_dir, "sensor_readings"))


def _count_selected_and_balanced(
    feed: Feed, settings: Settings
) -> tuple[sampling.Counts, sampling.Counts]:
    """Count the windows for each selected label, before and after class balancing."""
    windows = windowing.feed_windows(feed, settings.data.window_size)
    selected = sampling.label_counts(windows, settings.data.selected_labels)
    balanced = sampling.balanced_quotas(selected)
    return selected, balanced if settings.preprocessing.undersampling else selected


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a global row index and a per-subject row index."""
    indexed_df = _read_feed(spark, data_dir).numbered(per_subject=True)
    return indexed_df.select(*READING_KEY, "row_index", "subject_row")


def windowed_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all windows with a selected activity label to a table, without class balancing."""
    feed = _read_feed(spark, data_dir)
    if not feed.n_readings:
        raise MissingInputError(f"there are no sensor readings in {data_dir}")
    windows = windowing.feed_windows(feed, settings.data.window_size)
    selected_df = windowing.filter_by_labels(windows, settings.data.selected_labels)
    path = f"{resolve_output_dir(spark, out_dir)}/windows.parquet"
    return write_table(selected_df.select(LABELLED_WINDOWS.names), path)


def window_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each window's channel means, first reading key and missing value count."""
    windows = windowing.feed_windows(
        _read_feed(spark, data_dir), settings.data.window_size
    )
    origin_columns = "first_subject_id", "first_seq_no", "n_subjects"
    return windows.select("window_id", *origin_columns, *CHANNELS, "n_missing")


def window_label_votes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each window's majority label and vote statistics."""
    size = settings.data.window_size
    labels = col("labels")
    return windowing.feed_windows(_read_feed(spark, data_dir), size).select(
        "window_id",
        "label",
        votes.max_vote_count(labels).alias("votes"),
        F.size(array_distinct(labels)).alias("n_labels"),
        (size - F.size(labels)).alias("n_unlabelled"),
        votes.is_tied(labels).alias("tied"),
    )


def subject_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build windows per subject, so that no window spans multiple subjects."""
    windows = windowing.windows_per_subject(
        _read_feed(spark, data_dir), settings.data.window_size
    )
    position_columns = "subject_id", "window_no", "first_seq_no", "last_seq_no"
    return windows.select(*position_columns, *CHANNELS, "label")


def label_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return label counts and shares for raw readings, selected windows and balanced windows."""
    readings = read_table(spark, data_dir, "sensor_readings")
    selected, balanced = _count_selected_and_balanced(Feed(readings), settings)
    stages = {"selected": selected, "balanced": balanced}
    window_counts = create_local_dataframe(
        spark,
        [
            (stage, *count)
            for stage, counts in stages.items()
            for count in counts.items()
        ],
        "stage string, label int, n bigint",
    )
    raw_counts = count_distinct_and_total(
        readings.filter(isnotnull("label")), ["label"], ["subject_id"], "seq_no"
    )
    counts = raw_counts.select(lit("raw").alias("stage"), "label", "n").union(
        window_counts
    )
    return counts.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("stage"))
    )


def stage_sizes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row count at each stage, from the delivered feed to the train/test split."""
    feed = _read_feed(spark, data_dir)
    n_selected, n_balanced = (
        sum(counts.values()) for counts in _count_selected_and_balanced(feed, settings)
    )
    n_test = sampling.compute_test_size(n_balanced, settings.data.test_size)
    sizes = {
        "delivered": feed.n_delivered,
        "raw": feed.n_readings,
        "windowed": feed.n_readings // settings.data.window_size,
        "selected": n_selected,
        "balanced": n_balanced,
        "train": n_balanced - n_test,
        "test": n_test,
    }
    return create_local_dataframe(spark, sizes.items(), "stage string, n_rows bigint")


def preprocessing_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log the preprocessing dataset sizes and class counts, and return the stored entries."""
    log = RunLog(spark, resolve_output_dir(spark, out_dir), settings.tracking)
    with log.new_run(PREPROCESSING_RUN) as run:
        feed = _read_feed(spark, data_dir)
        _, balanced = _count_selected_and_balanced(feed, settings)
        run.metrics.update(preprocessing.size_metrics(feed.n_readings, balanced))
    entries = log.append([run]).withColumn("run_name", lit(run.name))
    return entries.select("entry_key", "run_name", "kind", "value_double")


def window_size_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    sizes: Sequence[int] = (10, 20, 50, 100),
) -> DataFrame:
    """Compare window sizes by training data volume and label purity."""
    is_pure = isnotnull("label") & (array_min("labels") == array_max("labels"))
    label_counts = (
        windowing.windows_of_sizes(_read_feed(spark, data_dir), sizes)
        .groupBy("window_size", "label")
        .agg(F.count("*").alias("n"), count_if(is_pure).alias("n_pure"))
    )
    selected_count = when(col("label").isin(*settings.data.selected_labels), col("n"))
    sizes_df = create_local_dataframe(
        spark, [(size,) for size in sizes], "window_size int"
    )
    return (
        label_counts.unionByName(sizes_df, allowMissingColumns=True)
        .groupBy("window_size")
        .agg(
            F.sum("n").alias("n_windows"),
            F.sum("n_pure").alias("n_pure"),
            F.sum(selected_count).alias("n_selected"),
            (F.min(selected_count) * F.count(selected_count)).alias("n_balanced"),
        )
        .fillna(0)
    )
