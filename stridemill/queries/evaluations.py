"""Metrics and model comparisons computed from logged predictions across evaluations.

Predictions are deduplicated, and rows with a null label or prediction are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr

from stridemill.operators import comparison, metrics
from stridemill.operators.metrics import MODEL_KEY
from stridemill.plans.evaluation import evaluation_entries
from stridemill.plans.training import report_entries
from stridemill.schemas import TRAINING_RUN_PREFIX
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources import result_documents
from stridemill.sources.run_log import RunLog
from stridemill.sources.tables import read_table
from stridemill.sources.workspace import resolve_output_dir

_PREDICTIONS_TABLE = "window_predictions"


def _read_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_confusion_cells(
        read_table(spark, data_dir, _PREDICTIONS_TABLE), MODEL_KEY
    )


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per evaluation and model."""
    return metrics.compute_accuracies(
        _read_prediction_counts(spark, data_dir), MODEL_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full confusion matrix and accuracy per evaluation and model."""
    return metrics.build_confusion_matrix(
        _read_prediction_counts(spark, data_dir), MODEL_KEY
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per evaluation, model and class."""
    return metrics.compute_class_scores(
        _read_prediction_counts(spark, data_dir), MODEL_KEY
    )


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute macro and support-weighted averages of the per-class scores."""
    return metrics.compute_score_averages(class_report(spark, data_dir), MODEL_KEY)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate model in each evaluation."""
    return metrics.select_best_models(accuracy_by_model(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model accuracy across all evaluations."""
    return comparison.compare_models(accuracy_by_model(spark, data_dir))


def accuracy_interval(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a bootstrap interval for each model's accuracy to show which differences matter."""
    accuracies = accuracy_by_model(spark, data_dir)
    return metrics.with_bootstrap_bounds(accuracies, confidence).drop("n_correct")


def accuracy_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy and most frequent misclassification per model and subject."""
    return comparison.subject_accuracies(
        read_table(spark, data_dir, _PREDICTIONS_TABLE)
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on shared windows to assess whether one outperforms the other."""
    return comparison.pairwise_outcomes(read_table(spark, data_dir, _PREDICTIONS_TABLE))


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare majority-vote ensemble accuracy with the best single model in each evaluation."""
    return comparison.ensemble_accuracies(
        read_table(spark, data_dir, _PREDICTIONS_TABLE)
    )


def evaluation_results_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each evaluation's full results as a nested JSON document, and read them back."""
    path = f"{resolve_output_dir(spark, out_dir)}/evaluations.json"
    result_documents.write_evaluations(_read_prediction_counts(spark, data_dir), path)
    return result_documents.read_evaluations(spark, path)


def report_metrics_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append classification report metrics to the run log and return the stored entries."""
    entries = report_entries(_read_prediction_counts(spark, data_dir), MODEL_KEY)
    entries = entries.withColumnRenamed("eval_id", "run_no")
    return _log_entries_idempotently(entries, out_dir, settings).select(
        col("run_no").alias("eval_id"),
        substr("run_name", lit(len(TRAINING_RUN_PREFIX) + 1)).alias("model_name"),
        "entry_key",
        "value_double",
    )


def evaluation_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log each evaluation's accuracies and best model, and return the stored run log entries."""
    entries = evaluation_entries(accuracy_by_model(spark, data_dir))
    return _log_entries_idempotently(entries, out_dir, settings).select(
        col("run_no").alias("eval_id"),
        "entry_key",
        "kind",
        "value_double",
        "value_string",
    )


def _log_entries_idempotently(
    entries: DataFrame, out_dir: str | None, settings: Settings
) -> DataFrame:
    spark = entries.sparkSession
    return RunLog(
        spark, resolve_output_dir(spark, out_dir), settings.tracking
    ).append_once(entries)
