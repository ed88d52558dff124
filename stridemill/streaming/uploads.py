"""Tables that track each subject's latest readable upload."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stridemill.operators.windowing import build_windows, filter_by_labels
from stridemill.schemas import CHANNELS
from stridemill.settings import DEFAULTS, DataSettings
from stridemill.sources import storage
from stridemill.sources.merged_table import MergedTable
from stridemill.sources.subject_files import SubjectFiles, newest_uploads, quarantined
from stridemill.sources.tables import write_table
from stridemill.streaming.runner import StreamingJob

_VALUE_FIELDS = ", ".join([*(f"{channel} double" for channel in CHANNELS), "label int"])
_READINGS_SCHEMA = f"subject_id bigint, row_no bigint, file_id bigint, time_text string, {_VALUE_FIELDS}"
_WINDOWS_SCHEMA = (
    f"subject_id bigint, window_no bigint, file_id bigint, {_VALUE_FIELDS}"
)
_CURRENT_UPLOADS_SCHEMA = (
    "subject_id bigint, uploaded_at timestamp, file_id bigint, load_id string"
)


class UploadTable:
    """A table of rows derived from each subject's *current* (latest readable) upload.

    Each batch writes the rows from its own files once, as a *load*, without rewriting other
    subjects' data. It then merges one row per subject into a small manifest table that points to
    the current file and load. That merge atomically replaces a subject's old rows with the new
    ones; a partially written load is never referenced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._loads = f"{folder}/loads"
        self._columns = schema
        self._derive = transform
        self._in_force = MergedTable(
            spark, f"{folder}/in_force", _CURRENT_UPLOADS_SCHEMA, ["subject_id"]
        )

    @classmethod
    def of_readings(cls, spark: SparkSession, folder: str) -> UploadTable:
        """Create a table of the typed readings parsed from the uploads."""
        return cls(spark, folder, _READINGS_SCHEMA, lambda readings: readings)

    @classmethod
    def of_windows(
        cls, spark: SparkSession, folder: str, settings: DataSettings = DEFAULTS.data
    ) -> UploadTable:
        """Create a table of per-upload windows, filtered to the selected labels."""

        def build_upload_windows(readings: DataFrame) -> DataFrame:
            partition_cols = ["subject_id", "file_id"]
            windows = build_windows(
                readings, settings.window_size, "row_no", "window_no", partition_cols
            )
            return filter_by_labels(windows, settings.selected_labels).drop(
                "labels", "n_readings"
            )

        return cls(spark, folder, _WINDOWS_SCHEMA, build_upload_windows)

    def job(self, uploads: DataFrame) -> StreamingJob:
        """Build the job that applies a stream of uploads to this table."""
        return StreamingJob(uploads, self._folder, self.apply, self.read)

    def apply(self, uploads: DataFrame, batch_id: int) -> None:
        """Apply one batch and quarantine unreadable files. Idempotent and order-independent."""
        with SubjectFiles.from_uploads(uploads) as files:
            quarantine_dir = f"{self._folder}/quarantine/batch_no={batch_id}"
            write_table(quarantined(uploads, files.report), quarantine_dir)
            if files.n_readable:
                self._load(files)

    def _load(self, files: SubjectFiles) -> None:
        load_id = f"load-{uuid.uuid4().hex}"
        latest_uploads = newest_uploads(files.readable(), "n_lines")
        df = self._derive(files.readings(latest_uploads)).withColumn(
            "load_id", lit(load_id)
        )
        df.write.parquet(f"{self._loads}/{load_id}")
        self._in_force.merge(
            latest_uploads.drop("n_lines").withColumn("load_id", lit(load_id)),
            lambda existing, incoming: newest_uploads(
                existing.unionByName(incoming), "load_id"
            ),
        )

    def in_force(self) -> DataFrame:
        """Return each subject's current upload, even if it has no rows."""
        return self._in_force.read().drop("load_id")

    def read(self) -> DataFrame:
        """Read the rows of the current uploads without scanning fully superseded loads."""
        current_keys = self._in_force.read().select("load_id", "file_id")
        df = self._spark.read.schema(f"{self._columns}, load_id string").parquet(
            *[f"{self._loads}/{load_id}" for load_id in self._loads_in_use()]
        )
        return df.join(current_keys, current_keys.columns, "left_semi").select(
            df.columns[:-1]
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job may delete while no batch is running."""
        superseded_ids = (
            set(storage.list_folders(self._spark, self._loads)) - self._loads_in_use()
        )
        load_dirs = [f"{self._loads}/{load_id}" for load_id in sorted(superseded_ids)]
        return load_dirs + self._in_force.unused_folders()

    def _loads_in_use(self) -> set[str]:
        """Collect the referenced load IDs. There is at most one per applied batch."""
        return {
            row.load_id
            for row in self._in_force.read().select("load_id").distinct().collect()
        }
