"""Epoch-aligned bucketing and UTC date helpers for timestamps in epoch milliseconds."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    create_map,
    date_from_unix_date,
    inline,
    lit,
    pmod,
    struct,
    timestamp_add,
    try_element_at,
)

from tickloom.catalog import DAY_MS, INTERVALS, SECOND_MS, resolve_interval

YEAR_10000_MS = 253_402_300_800_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, width: Column | int) -> Column:
    """Round an integer down to a multiple of ``width``, giving the start of its bucket."""
    value = _to_column(value)
    return value - pmod(value, lit(width))


def ceil_to(value: Column | str, width: int) -> Column:
    """Round an integer up to a multiple of ``width``."""
    return floor_to(_to_column(value) + (width - 1), width)


def floor_div(value: Column | str, width: int) -> Column:
    """Return the bucket index of ``value`` using exact integer floor division."""
    return call_function("div", floor_to(value, width), lit(width))


def is_valid_epoch_ms(time_ms: Column | str) -> Column:
    """Check that a timestamp is in the years 1970 to 9999, which rejects microsecond values."""
    return _to_column(time_ms).between(0, YEAR_10000_MS - 1)


def utc_date(time_ms: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(time_ms, DAY_MS).try_cast("int"))


def to_epoch_day(iso_date: str) -> int:
    """Convert an ISO date of any year to days since the Unix epoch."""
    return int(np.datetime64(iso_date, "D").astype(np.int64))


def format_utc(time_ms: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, such as ``2024-02-28 23:05:00``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", floor_div(time_ms, SECOND_MS), epoch).cast("string")


def explode_intervals(names: Iterable[str]) -> Column:
    """Generate one ``(interval_name, width_ms)`` row per named interval."""
    intervals = [
        struct(
            lit(name).alias("interval_name"),
            lit(INTERVALS[resolve_interval(name)]).alias("width_ms"),
        )
        for name in names
    ]
    return inline(array(*intervals))


def interval_width(name: Column) -> Column:
    """Return the width of a named interval in milliseconds, or null if the name is unknown."""
    widths = create_map(
        *(lit(part) for interval in INTERVALS.items() for part in interval)
    )
    return try_element_at(widths, name)


def format_duration(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration_ms} milliseconds"
