"""Analysis of tracked runs and their append-only log of parameters, metrics and artifacts.

A key can be logged many times. A run's *current* entry for a kind and key is the latest by
``logged_at``, then ``entry_id``, regardless of its value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    substr,
    when,
    zeroifnull,
)

from stridemill.functions.numeric import (
    MICROS_PER_SECOND,
    finite_or_null,
    micros_between,
    nan_to_null,
)
from stridemill.operators import ordering
from stridemill.schemas import (
    EVALUATION_RUN,
    MODEL_NAMES,
    PREPROCESSING_RUN,
    TRAINING_RUN_PREFIX,
)
from stridemill.sources.workspace import checkpoint

ENTRY_KEY = ["run_id", "kind", "entry_key"]


def _entry_version() -> Column:
    return struct(
        "logged_at",
        "entry_id",
        nan_to_null("value_double").alias("value_double"),
        "value_string",
    )


def _is_entry(kind: str, key: str) -> Column:
    return (col("kind") == kind) & (col("entry_key") == key)


def _current_metric(key: str) -> Column:
    """Aggregate a run's entries to the latest value of a metric, or null if it is not finite."""
    latest_entry = F.max(when(_is_entry("metric", key), _entry_version()))
    return finite_or_null(latest_entry["value_double"]).alias(key)


def _current_param(key: str) -> Column:
    """Aggregate a run's entries to the latest value of a parameter."""
    return F.max(when(_is_entry("param", key), _entry_version()))["value_string"].alias(
        key
    )


def _filter_finished(runs: DataFrame) -> DataFrame:
    return runs.filter(col("status") == "FINISHED")


def current_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per run, kind and key.

    Can be applied incrementally by passing the result back in together with new entries.
    """
    value_cols = ["entry_id", "value_double", "value_string", "logged_at"]
    return (
        entries.groupBy(*ENTRY_KEY)
        .agg(F.max(_entry_version()).alias("current"))
        .select(*ENTRY_KEY, *[f"current.{name}" for name in value_cols])
    )


def overview(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each run with its duration, key counts, model type and main metrics."""
    kinds = ("param", "metric", "artifact")
    main_metrics = ("accuracy", "train_size", "test_size")
    entry_summary = (
        entries.groupBy(*ENTRY_KEY)
        .agg(
            _current_param("model_type"),
            *[_current_metric(key) for key in main_metrics],
        )
        .groupBy("run_id")
        .agg(
            *[count_if(col("kind") == kind).alias(kind) for kind in kinds],
            *[F.max(key).alias(key) for key in ("model_type", *main_metrics)],
        )
    )
    return runs.join(entry_summary, "run_id", "left").select(
        "run_id",
        "experiment_name",
        "run_name",
        "status",
        (micros_between("started_at", "ended_at") / MICROS_PER_SECOND).alias(
            "duration_seconds"
        ),
        *[coalesce(kind, lit(0)).alias(f"n_{kind}s") for kind in kinds],
        "model_type",
        *main_metrics,
    )


def scored_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return finished runs with a finite accuracy, adding ``accuracy`` and ``model_type``."""
    scores = (
        entries.filter(
            _is_entry("metric", "accuracy") | _is_entry("param", "model_type")
        )
        .groupBy("run_id")
        .agg(_current_metric("accuracy"), _current_param("model_type"))
        .filter(col("accuracy").isNotNull())
    )
    return _filter_finished(runs).join(scores, "run_id")


def leaderboard(runs: DataFrame, entries: DataFrame, top_n: int) -> DataFrame:
    """Return each experiment's ``top_n`` finished runs by accuracy; ties go to the earlier run.

    Spark also applies the rank limit before the shuffle, so each task emits only its local top
    rows, even for the largest experiment.
    """
    rank_window = Window.partitionBy("experiment_name").orderBy(
        desc("accuracy"), "started_at", "run_id"
    )
    return (
        scored_runs(runs, entries)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("experiment_name", "place", "run_id", "model_type", "accuracy")
    )


def parameter_accuracies(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate the accuracy of finished runs by model type, parameter and parameter value."""
    is_hyperparam = (col("kind") == "param") & (col("entry_key") != "model_type")
    hyperparams = current_entries(entries.filter(is_hyperparam)).select(
        "run_id",
        col("entry_key").alias("param_key"),
        col("value_string").alias("param_value"),
    )
    best_run = F.min(struct((-col("accuracy")).alias("shortfall"), "run_id"))
    # Spark splits a skewed join only if both sides are shuffled for it, hence the checkpoint.
    scores = checkpoint(
        scored_runs(runs, entries).select("run_id", "model_type", "accuracy")
    )
    return (
        scores.join(hyperparams, "run_id")
        .filter(col("model_type").isNotNull() & col("param_value").isNotNull())
        .groupBy("model_type", "param_key", "param_value")
        .agg(
            count("*").alias("n_runs"),
            avg("accuracy").alias("mean_accuracy"),
            F.max("accuracy").alias("best_accuracy"),
            best_run["run_id"].alias("best_run_id"),
        )
    )


def pair_with_previous_run(runs: DataFrame) -> DataFrame:
    """Pair each finished run with the previous one that has the same experiment and run name."""
    group_cols = ["experiment_name", "run_name"]
    order_cols = ["started_at", "run_id"]
    named_runs = (
        _filter_finished(runs)
        .filter(col("run_name").isNotNull())
        .select(*group_cols, *order_cols)
    )
    return (
        ordering.with_previous_row(
            ordering.assign_range_partitions(named_runs, *group_cols, *order_cols),
            group_cols,
            order_cols,
        )
        .select("run_id", col("previous.run_id").alias("previous_run_id"))
        .filter(col("previous_run_id").isNotNull())
    )


def metric_deltas(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each run's finite metrics with the previous run's values and the differences."""
    metric_entries = current_entries(
        entries.filter(col("kind") == "metric")
    ).withColumn("value", finite_or_null(col("value_double")))
    return _join_previous_values(runs, metric_entries).withColumn(
        "delta", col("new_value") - col("old_value")
    )


def changed_params(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the parameters each run added, removed or changed relative to the previous run."""
    param_entries = current_entries(entries.filter(col("kind") == "param"))
    comparison_df = _join_previous_values(
        runs, param_entries.withColumnRenamed("value_string", "value")
    )
    return comparison_df.filter(~col("old_value").eqNullSafe(col("new_value")))


def _join_previous_values(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the old and new ``value`` of each key that is set in a run or its previous run."""
    run_pairs = pair_with_previous_run(runs).withColumn(
        "logged_by", explode(array("run_id", "previous_run_id"))
    )
    logged_values = entries.filter(col("value").isNotNull()).select(
        col("run_id").alias("logged_by"), "entry_key", "value"
    )
    is_new = col("logged_by") == col("run_id")
    return (
        run_pairs.join(logged_values, "logged_by")
        .groupBy("run_id", "entry_key", "previous_run_id")
        .agg(
            F.max(when(~is_new, col("value"))).alias("old_value"),
            F.max(when(is_new, col("value"))).alias("new_value"),
        )
    )


def training_attempts(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each training run's status, times, split sizes, accuracy and report metric count."""
    metric_keys = ("train_size", "test_size", "accuracy")
    is_report_metric = col("entry_key").rlike("_(precision|recall|f1-score|support)$")
    run_metrics = (
        current_entries(entries.filter(col("kind") == "metric"))
        .groupBy("run_id")
        .agg(
            *map(_current_metric, metric_keys),
            count_if(is_report_metric).alias("n_report_metrics"),
        )
    )
    return (
        runs.filter(col("run_name").startswith(TRAINING_RUN_PREFIX))
        .join(run_metrics, "run_id", "left")
        .select(
            "run_id",
            "run_name",
            "status",
            "started_at",
            "ended_at",
            col("train_size").cast("long"),
            col("test_size").cast("long"),
            "accuracy",
            zeroifnull("n_report_metrics").alias("n_report_metrics"),
        )
    )


def lineage(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Trace each finished evaluation and model to its training run and that run's preprocessing.

    ``agrees`` indicates whether training and evaluation logged exactly the same accuracy.
    """
    upstream_runs = checkpoint(_find_upstream_runs(runs))
    depends_on_preprocessing = col("source_name") == PREPROCESSING_RUN
    training_links = upstream_runs.filter(~depends_on_preprocessing).select(
        "run_id",
        substr("source_name", lit(len(TRAINING_RUN_PREFIX) + 1)).alias("model_name"),
        col("source_id").alias("training_run_id"),
    )
    preprocessing_links = upstream_runs.filter(depends_on_preprocessing).select(
        "run_id", "source_id"
    )

    metric_keys = [
        "accuracy",
        "processed_data_size",
        *(f"{name}_accuracy" for name in MODEL_NAMES),
    ]
    metric_entries = entries.filter(
        (col("kind") == "metric") & col("entry_key").isin(metric_keys)
    )
    # One run may be upstream of many. Checkpointing both sides lets Spark split the skewed joins.
    run_metrics = checkpoint(
        metric_entries.groupBy("run_id").agg(*map(_current_metric, metric_keys))
    )
    training_accuracies = run_metrics.select("run_id", "accuracy").toDF(
        "training_run_id", "training_accuracy"
    )
    dataset_sizes = run_metrics.select(
        col("run_id").alias("preprocessing_run_id"), "processed_data_size"
    )
    evaluation_accuracy = coalesce(
        *(
            when(col("model_name") == name, col(f"{name}_accuracy"))
            for name in MODEL_NAMES
        )
    )
    return (
        training_links.join(run_metrics.drop("processed_data_size"), "run_id", "left")
        .join(
            preprocessing_links.toDF("training_run_id", "preprocessing_run_id"),
            "training_run_id",
            "left",
        )
        .join(dataset_sizes, "preprocessing_run_id", "left")
        .join(training_accuracies, "training_run_id", "left")
        .select(
            "run_id",
            "model_name",
            "training_run_id",
            "preprocessing_run_id",
            evaluation_accuracy.alias("evaluation_accuracy"),
            "training_accuracy",
            "processed_data_size",
            (evaluation_accuracy == col("training_accuracy")).alias("agrees"),
        )
    )


def _find_upstream_runs(runs: DataFrame) -> DataFrame:
    """For each finished run and dependency, find the latest upstream run that ended by its start.

    This is an as-of join. Start and end events are unioned into one timeline per experiment and
    upstream run name, then range partitioned so even the largest experiment is spread over tasks.
    """
    training_run_names = [TRAINING_RUN_PREFIX + name for name in MODEL_NAMES]
    run_name = col("run_name")
    finished_runs = _filter_finished(runs)
    upstream_names = when(run_name == EVALUATION_RUN, lit(training_run_names)).when(
        run_name.isin(training_run_names), lit([PREPROCESSING_RUN])
    )
    group_cols = ["experiment_name", "source_name"]
    order_cols = ["at", "is_start"]
    start_events = finished_runs.select(
        "experiment_name", explode(upstream_names), "started_at", lit(True), "run_id"
    )
    end_events = finished_runs.filter(
        run_name.isin(PREPROCESSING_RUN, *training_run_names) & isnotnull("ended_at")
    )
    end_events = end_events.select(
        "experiment_name", "run_name", "ended_at", lit(False), "run_id"
    )
    events = start_events.union(end_events).toDF(*group_cols, *order_cols, "run_id")
    events = ordering.assign_range_partitions(events, *group_cols, *order_cols)
    ended_run = when(~col("is_start"), struct("at", "run_id"))
    return (
        ordering.with_preceding_max(events, group_cols, order_cols, ended_run, "source")
        .filter("is_start")
        .select("run_id", "source_name", col("source.run_id").alias("source_id"))
    )
