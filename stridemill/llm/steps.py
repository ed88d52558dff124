"""Checkpointing for intermediate DataFrames in multi-step jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from stridemill.session import session_settings
from stridemill.sources.workspace import ManagedFolder, materialize, new_scratch_folder

# Shuffle files are not read after a checkpoint is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CheckpointManager:
    """Checkpoint DataFrames to shared storage to truncate lineage and survive executor loss.

    Checkpoints created by ``store`` and ``counted`` are deleted by ``release`` or when the ``with``
    block exits. ``settings`` are applied to the session while each checkpoint is computed.
    """

    def __init__(self, settings: Mapping[str, str] | None = None) -> None:
        self._settings = {**_SHUFFLE_CLEANUP_CONF, **(settings or {})}
        self._folders: list[ManagedFolder] = []
        self._tables: list[tuple[DataFrame, ManagedFolder]] = []

    def __enter__(self) -> CheckpointManager:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary checkpoint."""
        folder = new_scratch_folder(df.sparkSession)
        self._folders.append(folder)
        checkpoint = self._write(df, folder)
        self._tables.append((checkpoint, folder))
        return checkpoint

    def release(self, *dfs: DataFrame) -> None:
        """Delete checkpoints that are no longer needed, ignoring DataFrames not managed here."""
        for checkpoint, folder in self._tables:
            if any(checkpoint is df for df in dfs):
                folder.remove()

    def counted(
        self, df: DataFrame, condition: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Checkpoint ``df`` and count its rows, or those matching ``condition``, in one pass."""
        observation = Observation()
        count = F.count("*") if condition is None else count_if(condition)
        return (
            self.store(df.observe(observation, count.alias("n"))),
            observation.get["n"],
        )

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a result that is retained until the application ends."""
        return self._write(df, new_scratch_folder(df.sparkSession))

    def _write(self, df: DataFrame, folder: ManagedFolder) -> DataFrame:
        with session_settings(df.sparkSession, self._settings):
            return materialize(df, folder)
