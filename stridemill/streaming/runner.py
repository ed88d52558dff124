"""Read stored tables as streams and run streaming jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stridemill.errors import InvalidInputError
from stridemill.schemas import TABLES
from stridemill.session import session_settings
from stridemill.sources import storage
from stridemill.sources.tables import read_table, table_path

_MAX_FILES_PER_BATCH = 1000
_PARAMETERS_FILE = "parameters.json"
_START_LOCK = threading.Lock()

# By default, Spark ignores files whose modification time is over a week older than the latest one.
_MAX_FILE_AGE = "36500d"

# Late data is always accepted, so state never expires and must be kept off the JVM heap.
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# These internal settings let a stateful operator accept input partitioned by a subset of its key.
# Spark then no longer guarantees that rows reach the right state partition after a restart, so use
# them only for jobs whose partition columns never change and whose partition count is pinned.
_CUSTOM_PARTITIONING_CONF = {
    "spark.sql.streaming.statefulOperator.useStrictDistribution": "false",
    "spark.sql.requireAllClusterKeysForDistribution": "false",
}


def stream_folder(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the named table's schema."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    reader = spark.readStream.schema(TABLES[name]).options(**options)
    return reader.parquet(folder).select(TABLES[name].names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, job_dir: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of several micro-batches.

    Spark's file source reads folders and batches whole files. A table stored as a folder is read
    in place; a single-file table is first copied into multiple files under ``job_dir``.
    """
    table = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    if not storage.is_folder(spark, folder):
        replay_dir = f"{job_dir}/replay/{storage.fingerprint(spark, folder)}"
        if not storage.is_write_complete(spark, replay_dir):
            rows_per_file = math.ceil(table.count() / min_batches)
            table.write.option("maxRecordsPerFile", rows_per_file).parquet(
                replay_dir, mode="overwrite"
            )
        table = spark.read.schema(TABLES[name]).parquet(replay_dir)
        folder = f"{job_dir}/replay/*"
    files_per_batch = min(len(table.inputFiles()) // min_batches, _MAX_FILES_PER_BATCH)
    return stream_folder(spark, folder, name, max(files_per_batch, 1))


def read_pinned_parameters(spark: SparkSession, folder: str) -> dict | None:
    """Return the parameters saved on the job's first run, or None if it has never started."""
    return storage.read_json(spark, f"{folder}/{_PARAMETERS_FILE}")


def get_custom_partition_count(spark: SparkSession, folder: str) -> int | None:
    """Return the partition count for repartitioning a job's stream before stateful operators.

    A new job uses the session setting. State can't be repartitioned, so a resumed job keeps its
    original count, or gets None if it was first started without custom partitioning.
    """
    pinned = read_pinned_parameters(spark, folder)
    if pinned is not None:
        return pinned.get("n_partitions")
    return int(
        spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, str(spark.sparkContext.defaultParallelism)
        )
    )


@dataclass(frozen=True)
class StreamingJob:
    """A job that writes micro-batches to a table via ``apply`` and reads the table via ``read``.

    The table and the checkpoint share ``folder``; starting a job on the same folder again resumes
    it. Spark may replay an interrupted batch, so ``apply`` must be idempotent.
    ``parameters`` affect the state or the table; resuming with different values raises an error.
    A job that repartitions its stream before a stateful operator sets ``n_partitions`` from
    ``get_custom_partition_count``.
    """

    stream: DataFrame
    folder: str
    apply: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output_mode: str = "append"
    parameters: Mapping[str, object] = field(default_factory=dict)
    n_partitions: int | None = None

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the job with a Spark trigger, such as ``processingTime="1 minute"``.

        A query copies the session config at startup, so unset options are temporarily given
        defaults: the RocksDB state store and one shuffle partition per core.
        """
        spark = self.stream.sparkSession
        self._pin_parameters()
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        parallelism = str(spark.sparkContext.defaultParallelism)
        defaults = {**_STATE_CONF, _SHUFFLE_PARTITIONS_KEY: parallelism}
        with _START_LOCK:
            settings = {
                key: spark.conf.get(key, default) for key, default in defaults.items()
            }
            if self.n_partitions:
                settings |= {
                    **_CUSTOM_PARTITIONING_CONF,
                    _SHUFFLE_PARTITIONS_KEY: str(self.n_partitions),
                }
            with session_settings(spark, settings):
                return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _pin_parameters(self) -> None:
        spark = self.stream.sparkSession
        path = f"{self.folder}/{_PARAMETERS_FILE}"
        parameters = dict(self.parameters)
        if self.n_partitions:
            parameters["n_partitions"] = self.n_partitions
        pinned = storage.read_json(spark, path)
        if pinned is None:
            storage.write_json(spark, path, parameters)
        elif pinned != parameters:
            raise InvalidInputError(
                f"the job in {self.folder} was started with {pinned}, not {parameters};"
                " use a new folder"
            )


def build_append_job(
    stream: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> StreamingJob:
    """Build a job that transforms each batch and writes it as one partition of a table.

    A replayed batch overwrites its own partition, so writes are idempotent.
    """
    spark = stream.sparkSession
    table_dir = f"{folder}/table"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.parquet(
            f"{table_dir}/batch_no={batch_id}", mode="overwrite"
        )

    def read() -> DataFrame:
        if not storage.is_write_complete(spark, f"{table_dir}/batch_no=0"):
            return transform(spark.createDataFrame([], stream.schema))
        return spark.read.parquet(table_dir).drop("batch_no")

    return StreamingJob(stream, folder, write_batch, read)
