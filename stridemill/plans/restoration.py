"""Restore an earlier evaluation using only the run log and its artifacts, without retraining."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from stridemill.errors import MissingInputError
from stridemill.models import files, scoring
from stridemill.operators import tracking
from stridemill.operators.sampling import StratifiedSample
from stridemill.plans import evaluation
from stridemill.schemas import EVALUATION_RUN, MODEL_NAMES
from stridemill.sources import processed, storage
from stridemill.sources.run_log import RunLog
from stridemill.sources.workspace import new_scratch_folder


class RestoredModel(NamedTuple):
    """A model reloaded from its run's artifacts and rescored on that run's test set."""

    model_name: str
    processed_rows: int
    test_size: int
    class_list: str
    restored_accuracy: float
    reported_accuracy: float
    model_path: str


def get_latest_evaluation_ids(run_log: RunLog, n_runs: int) -> list[int]:
    """Return the ids of the experiment's latest ``n_runs`` finished evaluations, oldest first."""
    runs = run_log.read("tracking_runs").filter(
        (col("experiment_name") == run_log.experiment_name)
        & (col("run_name") == EVALUATION_RUN)
        & (col("status") == "FINISHED")
    )
    return [row.run_id for row in reversed(runs.sort(desc("started_at")).take(n_runs))]


def restore(
    spark: SparkSession, run_log: RunLog, evaluation_id: int
) -> list[RestoredModel]:
    """Reload and rescore each model of a logged evaluation using its original data and split.

    Training and preprocessing runs are resolved by ``tracking.lineage``. Raises if an artifact is
    missing or the data doesn't match the split.
    """
    entries = run_log.read("run_entries")
    lineage_df = tracking.lineage(run_log.read("tracking_runs"), entries)
    upstream_ids = {
        row.model_name: (row.training_run_id, row.preprocessing_run_id)
        for row in lineage_df.filter(col("run_id") == evaluation_id).collect()
    }
    run_ids = [
        evaluation_id,
        *(run_id for pair in upstream_ids.values() for run_id in pair),
    ]
    artifact_entries = entries.filter(
        (col("kind") == "artifact") & col("run_id").isin(run_ids)
    )
    paths = {
        (row.run_id, row.entry_key): row.value_string
        for row in tracking.current_entries(artifact_entries).collect()
    }

    def get_artifact_path(run_id: int | None, key: str) -> str:
        if (run_id, key) not in paths or not storage.exists(spark, paths[run_id, key]):
            raise MissingInputError(
                f"evaluation {evaluation_id} has no {key} to restore"
            )
        return paths[run_id, key]

    def restore_models(numbered_path: str) -> Iterator[RestoredModel]:
        results = storage.read_json(spark, get_artifact_path(evaluation_id, "results"))
        for name in filter(results.get, MODEL_NAMES):
            training_id, preprocessing_id = upstream_ids[name]
            model_path = get_artifact_path(training_id, "model")
            data_path = get_artifact_path(preprocessing_id, "processed_data")
            model = files.from_json(
                name, storage.read_text(spark, model_path), min_classes=1
            )
            split = StratifiedSample.from_json(
                storage.read_json(spark, get_artifact_path(training_id, "split"))
            )
            windows = processed.read_windows(spark, data_path, numbered_path)
            scorecard = scoring.score(model, evaluation.held_out(windows, split))
            evaluation.check_test_rows(scorecard, split, data_path)
            accuracies = scorecard.accuracy, results[name]["accuracy"]
            classes = ",".join(map(str, model.classes))
            yield RestoredModel(
                name,
                windows.count(),
                scorecard.n_rows,
                classes,
                *accuracies,
                model_path,
            )

    scratch = new_scratch_folder(spark)
    try:
        return list(restore_models(scratch.path))
    finally:
        scratch.remove()
