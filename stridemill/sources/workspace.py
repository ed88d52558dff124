"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is frozen here outlives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stridemill.sources.storage import resolve_hadoop_path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="stridemill-")
        )
    return configured_dir or context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a unique output path under the shared folder."""
    return out_dir or f"{get_shared_dir(spark)}/stridemill/output-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary DataFrame to truncate its lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame inside a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ManagedFolder:
    """A folder with a unique, random name. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        self.name = uuid.uuid4().hex
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion on application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)


def new_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new scratch folder for an intermediate table, under the shared folder."""
    return ManagedFolder(spark, f"{get_shared_dir(spark)}/stridemill/scratch")


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so later scans benefit from column pruning."""
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark)
    rows.write.parquet(folder.path)
    folder.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)
