"""Numeric expressions that are independent of the session's ANSI mode and time zone."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    lit,
    nanvl,
    try_divide,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, terms)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinities. Relies on Spark ordering NaN above infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark aggregates skip nulls but propagate NaN."""
    return nanvl(value, lit(None).cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. Exact for every bigint, including negative values."""
    truncated = call_function("div", value, lit(divisor))
    return truncated - (value % divisor < 0).cast("long")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), _MICROS_PER_DAY).cast("int")
    )
