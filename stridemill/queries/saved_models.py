"""Validation, inference and evaluation for saved models. Files that fail to load are skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stridemill.errors import NoModelError
from stridemill.functions.channels import channels_finite
from stridemill.models import catalog
from stridemill.operators import metrics
from stridemill.operators.feed import Feed
from stridemill.operators.windowing import filter_valid_windows, windows_per_subject
from stridemill.plans import training
from stridemill.plans.evaluation import catalog_cells, evaluate_catalog
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources.tables import (
    create_local_dataframe,
    read_table,
    table_path,
    write_table,
)
from stridemill.sources.workspace import resolve_output_dir


def model_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved model file's load status and whether it is the current version."""
    return catalog.build_load_report(read_table(spark, data_dir, "saved_models"))


def score_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score windows with finite features using each current model, and write the predictions."""
    models = catalog.load_current_models(read_table(spark, data_dir, "saved_models"))
    windows = read_table(spark, data_dir, "feature_windows").filter(channels_finite())
    predictions = windows.select("*", catalog.predict_with_models(models)).select(
        "model_name", "window_id", "model_id", "label", "prediction"
    )
    return write_table(
        predictions, f"{resolve_output_dir(spark, out_dir)}/predictions.parquet"
    )


def classify_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify each subject's windows with the current random forest and write the timeline."""
    forest_models = catalog.load_current_models(
        read_table(spark, data_dir, "saved_models"), ["random_forest"]
    )
    feed = Feed(read_table(spark, data_dir, "sensor_readings"))
    windows = windows_per_subject(feed, settings.data.window_size)
    timeline = windows.select("*", catalog.predict_with_models(forest_models)).select(
        "subject_id", "window_no", "first_seq_no", "model_id", "label", "prediction"
    )
    return write_table(
        timeline, f"{resolve_output_dir(spark, out_dir)}/timeline.parquet"
    )


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate every loadable model on the feature windows.

    Reports confusion matrices, accuracy and the best model.
    """
    saved_models = read_table(spark, data_dir, "saved_models")
    windows = read_table(spark, data_dir, "feature_windows")
    return evaluate_catalog(
        saved_models, windows, resolve_output_dir(spark, out_dir), settings
    )


def publish_trained_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train models, append them to a copy of ``saved_models``, and evaluate all models in it.

    The copy is written to the data directory ``<out_dir>/published``; the source is not modified.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    published_dir = f"{out_dir}/published"
    training_result = training.train(
        spark, table_path(data_dir, "feature_windows"), out_dir, settings
    )
    write_table(
        read_table(spark, data_dir, "saved_models"),
        table_path(published_dir, "saved_models"),
    )
    new_model_ids = list(training.publish(spark, out_dir, published_dir).values())

    saved_models = read_table(spark, published_dir, "saved_models")
    windows = read_table(spark, data_dir, "feature_windows")
    try:
        confusion_counts = catalog_cells(
            saved_models, filter_valid_windows(windows, settings.data.selected_labels)
        )
        accuracies = metrics.compute_accuracies(confusion_counts, ["model_id"])
    except NoModelError:
        accuracies = create_local_dataframe(
            spark, [], "model_id bigint, accuracy double"
        )
    return (
        catalog.build_load_report(saved_models)
        .join(saved_models.select("model_id", "saved_at"), "model_id")
        .join(accuracies, "model_id", "left")
        .select(
            "model_id",
            "model_name",
            "saved_at",
            col("model_id").isin(new_model_ids).alias("is_new"),
            "is_current",
            "class_list",
            lit(sum(training_result.split.sizes.values()))
            .cast("long")
            .alias("n_windows"),
            "accuracy",
        )
    )
