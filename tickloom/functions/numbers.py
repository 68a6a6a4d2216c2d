"""Null-safe arithmetic on prices and quantities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

BASIS_POINTS = 10_000

_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string to the nearest double, or null if it is invalid.

    A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_valid_amount(value: Column) -> Column:
    """Check that ``value`` is finite and non-negative, using a range to allow Parquet pushdown."""
    return (value >= -0.0) & (value < math.inf)


def round_for_comparison(value: Column) -> Column:
    """Round to six decimal places so floating-point error cannot flip a threshold comparison."""
    return F.round(value, 6)


def relative_change(previous: Column, current: Column) -> Column:
    """Return the fractional change from ``previous``; null if it is 0 or either input is null."""
    return try_divide(current - previous, previous)


def percent_change(previous: Column, current: Column) -> Column:
    """Return :func:`relative_change` as a percentage."""
    return relative_change(previous, current) * 100


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate ``value`` into a weighted mean, or null if the total ``weight`` is 0."""
    return try_divide(F.sum(value * weight), F.sum(weight))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))
