"""Compact the revision logs, which accumulate files with every batch, into a single table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickloom.catalog import MEASURES
from tickloom.operators.revisions import current_bars, with_bar_date
from tickloom.sources.day_table import DayPartitionedTable
from tickloom.sources.metric_log import bar_schema
from tickloom.sources.metric_store import Store


def compact_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the compacted table, which has one wide row of current measures per bar."""
    return DayPartitionedTable(spark, path, f"{bar_schema(MEASURES)}, bar_date date")


def compact_store(store: Store, target: DayPartitionedTable) -> None:
    """Write the store's current bars to a :func:`compact_table` without modifying the logs.

    Only the date partitions read from the store are overwritten, so a nightly run only needs to
    read the latest day.
    """
    target.replace_days(with_bar_date(current_bars(store.logs())))
