"""Helpers for joining and grouping on skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from stridemill.operators.joins import broadcast_if_small

MAX_ROWS_PER_JOIN_KEY = 1_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    n_rows: int,
    how: str = "left",
) -> DataFrame:
    """Join ``df``, which has ``n_rows`` rows, to a lookup table with one row per ``key``.

    If a hot key could overload a task, ``df`` is salted by a hash of its ``salt_by`` column. Lookup
    rows are replicated only for salts that occur with their key, avoiding fan-out for rare keys.
    """
    n_salts = math.ceil(n_rows / MAX_ROWS_PER_JOIN_KEY)
    if n_salts > 1:
        df = df.withColumn("salt", pmod(xxhash64(salt_by), lit(n_salts)))
        lookup_df = df.select(key, "salt").distinct().join(lookup_df, key)
    else:
        # Force a fresh shuffle on both sides, which Spark needs to split a skewed partition.
        df, lookup_df = (
            side.withColumn("salt", F.hash(key)) for side in (df, lookup_df)
        )
    return df.join(lookup_df, ["salt", key], how).drop("salt")


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], salt_by: str, n_rows: int, rows_per_bucket: int
) -> DataFrame:
    """Split each group into hash buckets of at most roughly ``rows_per_bucket`` rows.

    Adds the group's bucket count as ``n_parts`` and the row's bucket as ``part``. ``n_rows`` is an
    upper bound on the row count, so it also bounds the number of groups that are split.
    """
    skewed_groups = (
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_bucket).cast("int").alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    return (
        df.join(
            broadcast_if_small(skewed_groups, n_rows // rows_per_bucket),
            list(keys),
            "left",
        )
        .fillna({"n_parts": 1})
        .withColumn("part", pmod(xxhash64(salt_by), "n_parts").cast("int"))
    )
