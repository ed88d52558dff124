"""A Parquet table that supports atomic batch merges."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    count,
    explode,
    from_json,
    get,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stridemill.sources import storage
from stridemill.sources.workspace import ManagedFolder, cached

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
MergeKey = Sequence[Column | str]

BUCKET_ROWS = 50_000


class _Bucket(NamedTuple):
    first_key: list[int]
    n_rows: int
    place: str


class MergedTable:
    """A table range-partitioned into buckets, with a manifest of each bucket's current folder.

    A merge rewrites only the affected buckets to a new folder, then commits by replacing the
    manifest. A job that fails mid-merge leaves the table unchanged. A single writer is assumed.

    Buckets that exceed ``bucket_rows`` are split, so merge cost scales with the buckets a batch
    affects rather than with table size. ``key`` is one or more non-null integer columns; rows
    that are updated together should have adjacent keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: MergeKey,
        bucket_rows: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = _key_to_array(key)
        self._bucket_rows = bucket_rows or BUCKET_ROWS
        self._written: list[ManagedFolder] = []

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays readable until the second subsequent merge."""
        return self._scan(self._state()[0])

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        batch_no: int | None = None,
        key_range: tuple[MergeKey, MergeKey] | None = None,
    ) -> None:
        """Replace the affected buckets with ``merge_fn(existing_rows, changes)``.

        By default, a change affects existing rows with the same key. With ``key_range``, it
        affects the rows between the two bounds, plus the last row before that range.

        If ``merge_fn`` is not idempotent, pass a monotonically increasing ``batch_no`` so that
        batches that are already committed are skipped.
        """
        buckets, last_batch = self._state()
        bounds = map(_key_to_array, key_range) if key_range else [self._key]
        bucket_indices = transform(
            array(*bounds), lambda key: _find_bucket_index(key, buckets)
        )
        change_buckets = changes.select(bucket_indices.alias("ends")).select(
            explode(sequence(array_min("ends"), array_max("ends"))).alias("bucket")
        )
        with cached(changes):
            change_counts = dict(change_buckets.groupBy("bucket").count().collect())
            if not change_counts or (batch_no is not None and batch_no <= last_batch):
                return
            affected = {
                idx: bucket
                for idx, bucket in enumerate(buckets)
                if idx in change_counts
            }
            max_row_counts = change_counts | {
                idx: change_counts[idx] + bucket.n_rows
                for idx, bucket in affected.items()
            }
            folder = ManagedFolder(self._spark, self._path)
            merged_df = merge_fn(self._scan(affected.values()), changes)
            merged_df = merged_df.withColumn(
                "bucket", _find_bucket_index(self._key, buckets)
            )
            new_buckets = self._write(merged_df, max_row_counts, folder)

        unaffected = [
            bucket for idx, bucket in enumerate(buckets) if idx not in affected
        ]
        last_batch = last_batch if batch_no is None else batch_no
        manifest = {
            "buckets": sorted(unaffected + new_buckets),
            "last_batch": last_batch,
        }
        storage.write_text(
            self._spark, f"{self._path}/current.json", [json.dumps(manifest)]
        )
        self._remove_own_folders(except_for=buckets)
        self._written.append(folder)

    def upsert(self, changes: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same non-null key."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(updates_df, list(key), "left_anti").unionByName(
                updates_df
            )

        self.merge(changes, upsert_rows)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which a retention job may delete while no merge is running."""
        in_use = _get_folder_names(self._state()[0])
        names = storage.list_folders(self._spark, self._path)
        return [f"{self._path}/{name}" for name in names if name not in in_use]

    def _write(
        self, df: DataFrame, max_row_counts: dict[int, int], folder: ManagedFolder
    ) -> list[_Bucket]:
        """Write rows by ``bucket``, splitting potentially oversized buckets into half-full ranges."""
        oversized = [
            idx for idx, n_rows in max_row_counts.items() if n_rows > self._bucket_rows
        ]
        if oversized:
            n_ranges = math.ceil(2 * sum(max_row_counts.values()) / self._bucket_rows)
            part = when(col("bucket").isin(oversized), spark_partition_id()).otherwise(
                0
            )
            df = df.repartitionByRange(n_ranges, self._key).withColumn("part", part)
        else:
            df = df.repartition("bucket").withColumn("part", lit(0))
        df.write.partitionBy("bucket", "part").parquet(folder.path)
        written_df = self._spark.read.schema(df.schema).parquet(folder.path)
        bucket_stats = written_df.groupBy("bucket", "part").agg(
            F.min(self._key), count("*")
        )
        return [
            _Bucket(first_key, n_rows, f"{folder.name}/bucket={bucket}/part={part}")
            for bucket, part, first_key, n_rows in bucket_stats.collect()
        ]

    def _state(self) -> tuple[list[_Bucket], int]:
        """Return the manifest's buckets in ascending key order and its last merged batch number."""
        manifest = storage.read_json(self._spark, f"{self._path}/current.json")
        if manifest is None:
            return [], -1
        return [_Bucket(*bucket) for bucket in manifest["buckets"]], manifest[
            "last_batch"
        ]

    def _scan(self, buckets: Iterable[_Bucket]) -> DataFrame:
        paths = [f"{self._path}/{bucket.place}" for bucket in buckets]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _remove_own_folders(self, except_for: Iterable[_Bucket]) -> None:
        """Delete superseded folders written by this instance, keeping those from earlier runs."""
        in_use = _get_folder_names(except_for)
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)


def _get_folder_names(buckets: Iterable[_Bucket]) -> set[str]:
    return {bucket.place.partition("/")[0] for bucket in buckets}


def _key_to_array(key: MergeKey) -> Column:
    return array(*key).cast("array<long>")


def _find_bucket_index(key: Column, buckets: Sequence[_Bucket]) -> Column:
    """Binary search for the last bucket starting at or before ``key``, defaulting to index 0."""
    if len(buckets) < 2:
        return lit(0)
    first_keys_json = json.dumps([bucket.first_key for bucket in buckets])
    first_keys = from_json(lit(first_keys_json), "array<array<long>>")

    def advance(idx: Column, step: Column) -> Column:
        return when(get(first_keys, idx + step) <= key, idx + step).otherwise(idx)

    steps = [1 << bit for bit in reversed(range((len(buckets) - 1).bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
