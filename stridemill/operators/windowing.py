"""Count-based tumbling windows of readings, each aggregated to six channel means and a label.

Means ignore null and NaN. A window's label is the mode of its readings' labels (the smallest on
ties), or null if any reading is unlabelled. Windows also include ``labels``, the non-null labels of
their readings. Incomplete windows are dropped.

Readings are first reduced to partial aggregates, one per window, label and chunk. This is a
partition-local hash aggregate, so only the partials, about one per window, are shuffled and
merged to compute the means and the label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    struct,
    when,
)

from stridemill.functions.channels import channels_finite, per_channel
from stridemill.functions.numeric import floor_div
from stridemill.functions.votes import most_frequent_code
from stridemill.operators.feed import CHUNK_KEY, Feed
from stridemill.schemas import CHANNELS, SELECTED_LABELS, WINDOW_SIZE


def feed_windows(feed: Feed, size: int = WINDOW_SIZE) -> DataFrame:
    """Build windows over the concatenation of all recordings, with a zero-based ``window_id``.

    A window may span subjects, so each includes its first reading's key and its subject count.
    ``n_missing`` counts the channel values excluded from its means.
    """
    n_values = expr(f"sum({' + '.join(f'n_{channel}' for channel in CHANNELS)})")
    return _merge_partials(
        _aggregate_feed_partials(feed.numbered(), "row_index", size),
        [col("piece_no").alias("window_id")],
        size,
        F.min("subject_id").alias("first_subject_id"),
        F.min(struct("subject_id", "first_seq_no"))["first_seq_no"].alias(
            "first_seq_no"
        ),
        F.size(collect_set("subject_id")).alias("n_subjects"),
        (size * len(CHANNELS) - n_values).cast("int").alias("n_missing"),
    )


def windows_per_subject(feed: Feed, size: int = WINDOW_SIZE) -> DataFrame:
    """Build windows separately for each subject, with their first and last ``seq_no``."""
    return _merge_partials(
        _aggregate_feed_partials(
            feed.numbered(overall=False, per_subject=True), "subject_row", size
        ),
        ["subject_id", col("piece_no").alias("window_no")],
        size,
        F.min("first_seq_no").alias("first_seq_no"),
        F.max("last_seq_no").alias("last_seq_no"),
    )


def windows_of_sizes(feed: Feed, sizes: Sequence[int]) -> DataFrame:
    """Build the feed's windows for several sizes at once, identified by ``window_size``.

    Readings are aggregated once, into partials whose length divides every window size. Only the
    partials are replicated per size.
    """
    partial_size = math.gcd(*sizes)
    size = col("window_size")
    partials = _aggregate_feed_partials(feed.numbered(), "row_index", partial_size)
    return _merge_partials(
        partials.withColumn("window_size", explode(lit(sorted(set(sizes))))),
        [size, floor_div(col("piece_no") * partial_size, size).alias("window_id")],
        size,
    )


def build_windows(
    readings: DataFrame,
    size: int,
    index_col: str,
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build windows numbered ``index_col // size``. The index must be unique within each group."""
    partials = _aggregate_partials(readings, index_col, size, group_cols)
    return _merge_partials(
        partials, [*group_cols, col("piece_no").alias(output_col)], size
    )


def block_windows(
    readings: DataFrame, size: int = WINDOW_SIZE, compact: bool = True
) -> DataFrame:
    """Build a window per block of ``size`` consecutive ``seq_no`` values of deduplicated readings.

    Unlike contiguous row indexes, blocks don't shift when a reading arrives late, so they suit
    streaming. In update mode, each block is emitted once, in the micro-batch that completes it.

    A block's counts are mostly equal. ``compact`` keeps them adjacent so they compress well in the
    shuffle, whereas ``avg`` interleaves sums and counts. The means are the same either way, but the
    streaming state schema differs, so a stream must be restarted with the same ``compact`` value.
    """
    blocks = readings.groupBy(
        "subject_id", floor_div(col("seq_no"), size).alias("block_no")
    )
    labels = collect_list("label").alias("labels")
    n_readings = count("*").alias("n_readings")
    completed_at = F.max("received_at").alias("completed_at")
    if not compact:
        means = per_channel("avg(nanvl({0}, NULL)) AS {0}")
        return _label_complete_windows(
            blocks.agg(*means, labels, n_readings, completed_at), size
        )
    totals = blocks.agg(
        completed_at,
        *per_channel("sum(nanvl({0}, NULL)) AS sum_{0}"),
        *per_channel("count(nanvl({0}, NULL)) AS n_{0}"),
        n_readings,
        labels,
    )
    means = per_channel("try_divide(sum_{0}, n_{0}) AS {0}")
    return _label_complete_windows(totals, size).select(
        "subject_id",
        "block_no",
        *means,
        "labels",
        "n_readings",
        "completed_at",
        "label",
    )


def filter_by_labels(
    windows: DataFrame, labels: Sequence[int] = SELECTED_LABELS
) -> DataFrame:
    """Keep windows with the given labels. Filtering readings instead would shift the windows."""
    return windows.filter(col("label").isin(*labels))


def filter_valid_windows(
    windows: DataFrame, labels: Sequence[int] = SELECTED_LABELS
) -> DataFrame:
    """Keep windows usable for training: those with a selected label and six finite channels."""
    return filter_by_labels(windows, labels).filter(channels_finite())


def _aggregate_feed_partials(
    readings: DataFrame, index_col: str, partial_size: int
) -> DataFrame:
    seq_bounds = F.min("seq_no").alias("first_seq_no"), F.max("seq_no").alias(
        "last_seq_no"
    )
    return _aggregate_partials(
        readings, index_col, partial_size, CHUNK_KEY, *seq_bounds
    )


def _aggregate_partials(
    readings: DataFrame,
    index_col: str,
    partial_size: int,
    group_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    partial_id = floor_div(col(index_col), partial_size).alias("piece_no")
    return readings.groupBy(*group_cols, partial_id, "label").agg(
        *per_channel("sum(nanvl({0}, NULL)) AS sum_{0}"),
        *per_channel("count(nanvl({0}, NULL)) AS n_{0}"),
        count("*").cast("int").alias("n_readings"),
        *extra_aggs,
    )


def _merge_partials(
    partials: DataFrame,
    window_key: Sequence[Column | str],
    size: Column | int,
    *extra_aggs: Column,
) -> DataFrame:
    labels = when(isnotnull("label"), array_repeat("label", "n_readings"))
    windows = partials.groupBy(*window_key).agg(
        *per_channel("try_divide(sum(sum_{0}), sum(n_{0})) AS {0}"),
        flatten(collect_list(labels)).alias("labels"),
        F.sum("n_readings").alias("n_readings"),
        *extra_aggs,
    )
    return _label_complete_windows(windows, size)


def _label_complete_windows(windows: DataFrame, size: Column | int) -> DataFrame:
    label = when(F.size("labels") == size, most_frequent_code(col("labels")))
    return windows.filter(col("n_readings") == size).withColumn("label", label)
