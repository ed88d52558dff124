"""Majority voting over a short array of codes, such as the labels of one window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
)


def _mismatch_counts(codes: Column) -> Column:
    """Count the entries that differ from each distinct code. The minimum struct holds the mode."""
    return transform(
        array_distinct(codes),
        lambda code: struct(
            size(array_remove(codes, code)).alias("against"), code.alias("code")
        ),
    )


def most_frequent_code(codes: Column) -> Column:
    """Return the most frequent code (the smallest on ties), or null for an empty array."""
    return array_min(_mismatch_counts(codes))["code"]


def max_vote_count(codes: Column) -> Column:
    """Return the count of the most frequent code, or 0 for an empty array."""
    return size(codes) - coalesce(array_min(_mismatch_counts(codes))["against"], lit(0))


def is_tied(codes: Column) -> Column:
    """Return true if two or more codes share the highest frequency."""
    mismatches = sort_array(_mismatch_counts(codes)["against"])
    return coalesce(get(mismatches, 0) == get(mismatches, 1), lit(False))
