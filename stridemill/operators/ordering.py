"""Running totals and lags that avoid moving a whole table or group into a single task.

A window partitioned by group sends the entire group to one task. Here the rows are first range
partitioned on the sort order into partitions of roughly equal size, so a large group spans many.
Each row's result combines the aggregate within its partition with the aggregate of all preceding
partitions, which is computed from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from stridemill.sources.workspace import checkpoint

PARTITION_COL = "slice_no"


def assign_range_partitions(df: DataFrame, *order_cols: str) -> DataFrame:
    """Add the partition id ``slice_no``, non-decreasing along ``order_cols`` (group columns first).

    Range boundaries are sampled, so the result is checkpointed: downstream readers and retried
    tasks must all see the same partitions.
    """
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn(
            PARTITION_COL, spark_partition_id()
        )
    )


def collect_partition_totals(partitioned_df: DataFrame, size: Column) -> dict[int, int]:
    """Collect the sum of ``size`` per range partition (at most one row per shuffle partition)."""
    return dict(partitioned_df.groupBy(PARTITION_COL).agg(F.sum(size)).collect())


def offset(
    order_cols: Sequence[str], size: Column, totals: Mapping[int, int]
) -> Column:
    """Return the sum of ``size`` over all preceding rows, given each range partition's total."""
    sizes = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    partition_offsets = expr(
        f"array({', '.join(f'{start}L' for start in accumulate(sizes, initial=0))})"
    )
    local_offset = F.sum(size).over(_preceding_rows_window([PARTITION_COL], order_cols))
    return get(partition_offsets, PARTITION_COL) + coalesce(local_offset, lit(0))


def with_row_index(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based row index ordered by ``order_cols``, and its row count."""
    partitioned_df = assign_range_partitions(df, *order_cols)
    totals = collect_partition_totals(partitioned_df, lit(1))
    indexed_df = partitioned_df.withColumn(
        output_col, offset(order_cols, lit(1), totals)
    ).drop(PARTITION_COL)
    return indexed_df, sum(totals.values())


def with_preceding_sum(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows in each group; 0 for the first row."""

    def add(local_sum: Column, carried_sum: Column) -> Column:
        return coalesce(local_sum, lit(0)) + coalesce(carried_sum, lit(0))

    return _with_preceding_aggregate(
        partitioned_df, group_cols, order_cols, value, output_col, F.sum, add
    )


def with_preceding_max(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows in each group; null if there is none."""
    return _with_preceding_aggregate(
        partitioned_df, group_cols, order_cols, value, output_col, F.max, greatest
    )


def with_previous_row(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    *columns: str,
) -> DataFrame:
    """Add ``previous``, a struct of ``order_cols`` and ``columns`` from the group's prior row."""
    return with_preceding_max(
        partitioned_df,
        group_cols,
        order_cols,
        struct(*order_cols, *columns),
        "previous",
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregate(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate ``value`` over the preceding rows in each group. Group keys must not be null."""
    partition_cols = [*group_cols, PARTITION_COL]
    carried_agg = aggregate(col("total")).over(
        _preceding_rows_window(group_cols, [PARTITION_COL])
    )
    carried_df = (
        partitioned_df.groupBy(*partition_cols)
        .agg(aggregate(value).alias("total"))
        .select(*partition_cols, carried_agg.alias("carried"))
    )
    return (
        partitioned_df.withColumn(
            output_col,
            aggregate(value).over(_preceding_rows_window(partition_cols, order_cols)),
        )
        .join(carried_df, partition_cols)
        .withColumn(output_col, combine(col(output_col), col("carried")))
        .drop("carried")
    )
