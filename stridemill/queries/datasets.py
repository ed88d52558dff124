"""Training data preparation: balance, split, store and encode feature windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stridemill.functions.channels import channels_finite
from stridemill.operators import sampling
from stridemill.operators.encoding import LabelIndex
from stridemill.operators.windowing import filter_by_labels
from stridemill.plans.layout import OutputLayout
from stridemill.plans.training import split_windows
from stridemill.schemas import CHANNELS
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources import processed, storage
from stridemill.sources.tables import read_table
from stridemill.sources.workspace import resolve_output_dir


def undersample_balanced(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag a random sample of windows per selected label, exactly the minority class size."""
    labels = settings.data.selected_labels
    windows = filter_by_labels(read_table(spark, data_dir, "feature_windows"), labels)
    seed = settings.preprocessing.undersampling_random_state
    sample = sampling.undersample(windows, labels, seed)
    sampling.require_two_labels(sample.sizes)
    quota = sampling.lookup_by_label(sample.quotas).alias("quota")
    return windows.select("window_id", "label", quota, sample.is_chosen().alias("kept"))


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the selected windows into train and test sets with exact class proportions.

    Downstream jobs can reproduce the split from the same rows and seed, or from ``split.json``.
    """
    windows = read_table(spark, data_dir, "feature_windows")
    split = split_windows(windows, settings)
    storage.write_json(
        spark, f"{resolve_output_dir(spark, out_dir)}/split.json", split.to_json()
    )
    test_row_count = sampling.lookup_by_label(split.left_over).alias("label_test_rows")
    return filter_by_labels(windows, settings.data.selected_labels).select(
        "window_id", "label", test_row_count, sampling.subset_name(split)
    )


def processed_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature windows as processed CSV and read them back as a downstream stage would."""
    path = OutputLayout(resolve_output_dir(spark, out_dir)).processed_data
    processed.write_csv(read_table(spark, data_dir, "feature_windows"), path)
    return processed.read_csv(spark, path)


def encoded_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature columns with labels encoded as class indices and decoded back."""
    windows = read_table(spark, data_dir, "feature_windows").filter(channels_finite())
    label_index = LabelIndex(windows)
    return label_index.decode(label_index.encode(windows), "decoded_label").select(
        "window_id",
        *CHANNELS,
        "class_index",
        lit(label_index.n_classes).alias("n_classes"),
        "decoded_label",
    )
