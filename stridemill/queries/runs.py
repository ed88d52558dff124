"""Reports on tracked runs. ``data_dir`` may point to a run log written by the pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridemill.operators import tracking
from stridemill.sources.tables import read_table
from stridemill.sources.workspace import resolve_output_dir
from stridemill.streaming.run_entries import current_entry_job
from stridemill.streaming.runner import stream_table


def _read_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tracking_runs"), read_table(
        spark, data_dir, "run_entries"
    )


def merge_run_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert the append-only log into a table of each run's latest entries."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/current_entries"
    entries = stream_table(spark, data_dir, "run_entries", job_dir)
    return current_entry_job(entries, job_dir).catch_up()


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracked runs with their duration, model and main metrics."""
    return tracking.overview(*_read_tracking_tables(spark, data_dir))


def experiment_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` finished runs per experiment, ranked by accuracy."""
    return tracking.leaderboard(*_read_tracking_tables(spark, data_dir), places)


def metric_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric deltas against the previous run of the same stage and experiment."""
    return tracking.metric_deltas(*_read_tracking_tables(spark, data_dir))


def param_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters that changed since the previous run, to help explain metric deltas."""
    return tracking.changed_params(*_read_tracking_tables(spark, data_dir))


def accuracy_by_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and best accuracy per model type and parameter value."""
    return tracking.parameter_accuracies(*_read_tracking_tables(spark, data_dir))


def evaluation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each evaluation to its training and preprocessing runs, and compare the accuracies."""
    return tracking.lineage(*_read_tracking_tables(spark, data_dir))
