"""Stage two: split the processed data, then fit, score and save the classifiers."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from stridemill.errors import InvalidInputError
from stridemill.models import files, fitting, scoring
from stridemill.models.folder import ModelFolder
from stridemill.operators import metrics, sampling
from stridemill.operators.windowing import filter_valid_windows
from stridemill.plans.isolation import for_each_model
from stridemill.plans.layout import OutputLayout
from stridemill.schemas import MODEL_NAMES, TABLES, TRAINING_RUN_PREFIX
from stridemill.settings import DEFAULTS, Settings
from stridemill.sources import processed, storage
from stridemill.sources.run_log import Run, RunLog
from stridemill.sources.tables import create_local_dataframe, read_table, table_path

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The train/test split, each saved model's test scorecard and path, and all run ids."""

    split: sampling.StratifiedSample
    cards: dict[str, scoring.Scorecard]
    paths: dict[str, str]
    run_ids: dict[str, int]


def parameters(settings: Settings) -> dict[str, object]:
    """Return the settings that this stage's output depends on."""
    return {
        "selected_labels": list(settings.data.selected_labels),
        "test_size": settings.data.test_size,
        "random_state": settings.data.random_state,
        "models": asdict(settings.models),
    }


def split_windows(windows: DataFrame, settings: Settings) -> sampling.StratifiedSample:
    """Compute the stratified train/test split configured in ``settings``."""
    data_settings = settings.data
    return sampling.sample_train_rows(
        windows,
        data_settings.selected_labels,
        data_settings.test_size,
        data_settings.random_state,
    )


def train(
    spark: SparkSession,
    processed_path: str,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> TrainingResult:
    """Fit the three classifiers concurrently, save the models and results, and log their runs.

    The split is saved with the models so evaluation uses the same test rows. Each model's run
    records its own timestamps and stores a copy of the model and the split as artifacts. A model
    that fails is logged as a failed run; the stage fails only if every model does.
    """
    layout = OutputLayout(out_dir)
    run_log = RunLog(spark, out_dir, settings.tracking)
    model_folder = ModelFolder(spark, layout.models)
    labels = settings.data.selected_labels
    windows = processed.read_windows(spark, processed_path, layout.numbered_data)
    windows = filter_valid_windows(windows, labels)
    split = split_windows(windows, settings)
    training_data = fitting.TrainingDataset.drawn(windows, split)
    runs = {name: create_model_run(run_log, name, settings) for name in MODEL_NAMES}

    def fit_and_save(name: str) -> scoring.Scorecard:
        with runs[name] as run:
            model = fitting.fit(name, training_data, settings.models)
            scorecard = scoring.score(model, windows.filter(~split.is_chosen()))
            model_folder.save(name, model)
            run_log.keep(run, "model", model_folder.file(name))
            storage.write_json(
                spark, run.new_artifact("split", "split.json"), split.to_json()
            )
            run.metrics.update(outcome_metrics(split, scorecard))
        logger.info("trained %s: accuracy %.4f", name, scorecard.accuracy)
        return scorecard

    model_folder.clear_index()
    scorecards: dict[str, scoring.Scorecard] = {}
    try:
        scorecards = for_each_model(spark, MODEL_NAMES, fit_and_save)
    finally:
        _log_runs(spark, run_log, runs, scorecards)
    model_folder.write_index(list(scorecards), split)

    paths = {name: model_folder.file(name) for name in scorecards}
    results = {
        name: {"accuracy": scorecard.accuracy, "model_path": paths[name]}
        for name, scorecard in scorecards.items()
    }
    storage.write_json(spark, layout.training_results, results)
    return TrainingResult(
        split, scorecards, paths, {name: run.run_id for name, run in runs.items()}
    )


def create_model_run(run_log: RunLog, model_name: str, settings: Settings) -> Run:
    """Create a training run for one model, with the model's settings as its parameters."""
    params = asdict(getattr(settings.models, model_name))
    return run_log.new_run(
        TRAINING_RUN_PREFIX + model_name, **params, model_type=model_name
    )


def outcome_metrics(
    split: sampling.StratifiedSample, scorecard: scoring.Scorecard
) -> dict[str, float | None]:
    """Return the metrics logged by every training run: test accuracy and split sizes."""
    return {
        "accuracy": scorecard.accuracy,
        "train_size": split.n_chosen,
        "test_size": split.n_left_over,
    }


def publish(spark: SparkSession, out_dir: str, data_dir: str) -> dict[str, int]:
    """Append the trained models to a ``saved_models`` table, and return their ids.

    The models get the next available ids and a ``saved_at`` later than any existing row, which
    makes them the current versions. Assumes there are no concurrent writers.
    """
    saved_models_path = table_path(data_dir, "saved_models")
    last_id = last_micros = None
    if storage.exists(spark, saved_models_path):
        if not storage.is_folder(spark, saved_models_path):
            raise InvalidInputError(
                f"{saved_models_path} is a single file; only a folder can be appended to"
            )
        existing_df = read_table(spark, data_dir, "saved_models")
        max_saved_micros = F.max(unix_micros("saved_at"))
        last_id, last_micros = existing_df.agg(
            F.max("model_id"), max_saved_micros
        ).first()
    model_folder = ModelFolder(spark, OutputLayout(out_dir).models)
    names, _ = model_folder.read_index()
    model_ids = {
        name: model_id for model_id, name in enumerate(names, start=(last_id or 0) + 1)
    }
    rows = [
        (model_ids[name], name, files.to_json(model_folder.load(name)))
        for name in names
    ]
    saved_at = greatest(
        current_timestamp(), timestamp_micros(lit((last_micros or 0) + 1))
    )
    new_df = create_local_dataframe(
        spark, rows, "model_id bigint, model_name string, model_json string"
    )
    new_df = new_df.withColumn("saved_at", saved_at).select(
        TABLES["saved_models"].names
    )
    new_df.coalesce(1).write.parquet(saved_models_path, mode="append")
    return model_ids


def report_entries(confusion_cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Flatten each model's classification report into metric entries for its training run."""
    run_name = concat(lit(TRAINING_RUN_PREFIX), "model_name")
    return metrics.flatten_class_report(confusion_cells, group_cols).withColumns(
        {"run_name": run_name, "kind": lit("metric")}
    )


def _log_runs(
    spark: SparkSession,
    run_log: RunLog,
    runs: Mapping[str, Run],
    scorecards: Mapping[str, scoring.Scorecard],
) -> None:
    run_id_cases = (
        when(col("model_name") == name, run.run_id) for name, run in runs.items()
    )
    reports = report_entries(scoring.as_cells(spark, scorecards), ["model_name"])
    run_log.append(
        list(runs.values()), reports.withColumn("run_id", coalesce(*run_id_cases))
    )
