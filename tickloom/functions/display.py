"""Display formatting for dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import create_map, format_string, lit, try_element_at, when

from tickloom.catalog import METRICS


def format_percent(change: Column) -> Column:
    """Format a percent change to two decimal places, such as ``-1.25%``, or ``N/A`` if null."""
    unsigned_zero = when(change == 0, 0.0).otherwise(change)
    return when(change.isNull(), "N/A").otherwise(
        format_string("%.2f%%", unsigned_zero)
    )


def change_direction(change: Column) -> Column:
    """Return ``up`` if ``change`` is non-negative, ``down`` if negative, or null if null."""
    return when(change >= 0, "up").when(change < 0, "down")


def metric_label(metric: Column) -> Column:
    """Return the display name of a metric."""
    labels = create_map(*(lit(text) for m in METRICS for text in (m.name, m.label)))
    return try_element_at(labels, metric)


def chart_title(symbol: Column, metric: Column, interval: Column) -> Column:
    """Build a chart title, such as ``AAA - Price (5m)``."""
    return format_string("%s - %s (%s)", symbol, metric_label(metric), interval)
