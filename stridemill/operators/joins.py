"""Join strategies and broadcast hints based on known row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

MAX_BROADCAST_ROWS = 500_000

_MAX_MASKS = 1 << 19


def is_broadcastable(max_rows: int) -> bool:
    """Return whether a narrow table of at most ``max_rows`` rows is small enough to broadcast."""
    return max_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if a narrow table of at most ``max_rows`` rows is small enough."""
    return broadcast(df) if is_broadcastable(max_rows) else df


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Inner join to a narrow lookup table of at most ``max_rows`` rows, expecting few matches.

    If the lookup table is too large to broadcast, a size-bounded Bloom filter of its join keys is
    broadcast instead. It has no false negatives and drops most unmatched rows before the shuffle.
    """
    if is_broadcastable(max_rows):
        return df.join(broadcast(lookup_df), key)
    hash_sql = f"xxhash64(`{key}`)"
    mask_no = expr(f"shiftright({hash_sql}, 18) & {_MAX_MASKS - 1}")
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = lookup_df.groupBy(mask_no.alias("mask_no")).agg(
        bit_or(bits).alias("mask")
    )
    may_match = (mask_no == col("mask_no")) & (col("mask").bitwiseAND(bits) == bits)
    return df.join(broadcast(bloom_filter), may_match, "left_semi").join(lookup_df, key)
