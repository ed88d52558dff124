"""Bitmap-based distinct counts for rows that may be delivered more than once.

A row is identified by its series key and an integer position within that series. Each row sets one
bit in the 64-bit word covering its position. Setting a bit is idempotent, so rows are deduplicated
map-side and the shuffle carries one word for up to 64 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
)


def count_distinct_and_total(
    df: DataFrame,
    group_cols: Sequence[str],
    series_cols: Sequence[str],
    position_col: str,
) -> DataFrame:
    """Count distinct rows (``n``) and rows including duplicates (``n_delivered``) per group."""
    bitmaps = _build_position_bitmaps(
        df, list(dict.fromkeys([*group_cols, *series_cols])), position_col
    )
    return bitmaps.groupBy(*group_cols).agg(
        F.sum(bit_count("seen")).alias("n"), F.sum("n_delivered").alias("n_delivered")
    )


def distinct_positions(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return the distinct combinations of ``columns`` and ``position_col``.

    Intended for columns that rarely change between consecutive positions.
    """
    set_bits = F.filter(
        sequence(lit(0), lit(63)), lambda offset: getbit("seen", offset) == 1
    )
    return (
        _build_position_bitmaps(df, columns, position_col)
        .withColumn("place", explode(set_bits))
        .select(*columns, (shiftleft("word_no", 6) + col("place")).alias(position_col))
    )


def _build_position_bitmaps(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    offset = col(position_col).bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("long"), offset)
    return df.groupBy(*columns, shiftright(position_col, 6).alias("word_no")).agg(
        bit_or(bit).alias("seen"), count("*").alias("n_delivered")
    )
