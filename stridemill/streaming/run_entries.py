"""Merge the run log stream into a table of each run's latest entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from stridemill.operators.tracking import current_entries
from stridemill.sources.merged_table import MergedTable
from stridemill.streaming.runner import StreamingJob


def current_entry_job(entries: DataFrame, folder: str) -> StreamingJob:
    """Build a job that keeps the latest entry for each run, kind and key.

    The merge is idempotent and independent of batch order.
    """
    schema = current_entries(entries).schema
    key = ["run_id", xxhash64("kind", "entry_key")]
    table = MergedTable(entries.sparkSession, f"{folder}/table", schema, key)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            current_entries(batch),
            lambda old, new: current_entries(old.unionByName(new)),
        )

    return StreamingJob(entries, folder, merge_batch, table.read)
