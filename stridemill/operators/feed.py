"""Deduplicate the sensor feed and index its readings in recording order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, lag, shiftright

from stridemill.operators import ordering
from stridemill.operators.counting import count_distinct_and_total
from stridemill.sources.workspace import checkpoint

READING_KEY = ["subject_id", "seq_no"]
CHUNK_KEY = ["subject_id", "stretch_no"]

CHUNK_BITS = 14
_MAX_DUPLICATES_SHUFFLED = 4


def chunk_window_spec() -> WindowSpec:
    """Return a window spec partitioned by chunk and ordered by ``seq_no``."""
    return Window.partitionBy(*CHUNK_KEY).orderBy("seq_no")


class Feed:
    """Raw readings keyed by ``subject_id`` and ``seq_no``, unordered and possibly duplicated.

    The unit of work is a *chunk* (``stretch_no``): 16,384 consecutive ``seq_no`` values of one
    subject, so its size is bounded regardless of recording length. Creating a feed scans the two
    key columns once to count the readings per chunk. Row indices are then derived from running
    totals over that small table, and the readings themselves are shuffled once, by chunk.
    """

    def __init__(self, readings: DataFrame):
        self._readings = readings.withColumn(
            "stretch_no", shiftright("seq_no", CHUNK_BITS)
        )
        counts = count_distinct_and_total(
            self._readings, CHUNK_KEY, ["subject_id"], "seq_no"
        )
        self._stretches = ordering.assign_range_partitions(counts, *CHUNK_KEY)
        partition_stats = (
            self._stretches.groupBy(ordering.PARTITION_COL)
            .agg(
                F.sum("n").alias("n"),
                F.sum("n_delivered").alias("n_delivered"),
                F.max("n_delivered").alias("fullest"),
            )
            .collect()
        )
        self._slice_totals = {
            row[ordering.PARTITION_COL]: row.n for row in partition_stats
        }
        self._fullest_stretch = max((row.fullest for row in partition_stats), default=0)
        self.n_readings = sum(row.n for row in partition_stats)
        self.n_delivered = sum(row.n_delivered for row in partition_stats)

    def distinct(self) -> DataFrame:
        """Return deduplicated readings, partitioned by chunk and sorted within each chunk.

        Duplicates are adjacent after sorting and are dropped there. If heavy duplication would
        skew a chunk, they are first deduplicated map-side, at the cost of an extra shuffle.
        """
        readings = self._readings
        if self._fullest_stretch > _MAX_DUPLICATES_SHUFFLED << CHUNK_BITS:
            readings = readings.dropDuplicates(READING_KEY)
        is_duplicate = lag("seq_no").over(chunk_window_spec()).eqNullSafe(col("seq_no"))
        return (
            readings.withColumns(
                {
                    "is_copy": is_duplicate,
                    "stretch_row": dense_rank().over(chunk_window_spec()) - 1,
                }
            )
            .filter(~col("is_copy"))
            .drop("is_copy")
        )

    def in_slices(self, summaries: DataFrame) -> DataFrame:
        """Join each chunk's range partition and counts to its summaries, then checkpoint."""
        return checkpoint(summaries.join(self._stretches, CHUNK_KEY))

    def numbered(self, overall: bool = True, per_subject: bool = False) -> DataFrame:
        """Return deduplicated readings with consecutive zero-based indices.

        ``overall`` adds ``row_index``, a global index ordered by subject and ``seq_no``.
        ``per_subject`` adds ``subject_row``, which restarts for each subject.
        """
        chunks, index_cols = self._stretches, []
        if overall:
            chunk_offset = ordering.offset(CHUNK_KEY, col("n"), self._slice_totals)
            chunks = chunks.withColumn("row_index", chunk_offset)
            index_cols.append("row_index")
        if per_subject:
            chunks = ordering.with_preceding_sum(
                chunks, ["subject_id"], ["stretch_no"], col("n"), "subject_row"
            )
            index_cols.append("subject_row")
        return (
            self.distinct()
            .join(chunks.select(*CHUNK_KEY, *index_cols), CHUNK_KEY)
            .withColumns({name: col(name) + col("stretch_row") for name in index_cols})
            .drop("stretch_row")
        )
