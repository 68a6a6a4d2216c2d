"""Backfill bars from the archive into the metric store or a table of current values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickloom.catalog import BAR_KEY, BAR_WIDTH_MS, METRICS
from tickloom.operators.bars import trade_bars
from tickloom.operators.revisions import (
    VALUE_KEY,
    current_bars,
    current_values,
    with_bar_date,
)
from tickloom.operators.trades import archive_trades
from tickloom.session import cached
from tickloom.sources.day_table import DayPartitionedTable
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.table import well_sized


def backfill_store(
    archive: DataFrame, store: MetricStore, width_ms: int = BAR_WIDTH_MS
) -> DataFrame:
    """Aggregate the archive's valid trades into bars and write them to all four metric tables.

    For every date from the first trade to the last, the new bars replace all previously backfilled
    bars, regardless of width. They also supersede existing streaming revisions of the same bars.
    Returns the current bars for those dates, read back from the store.
    """
    bars = trade_bars(archive_trades(archive), width_ms)
    with well_sized(bars, "timestamp_ms", "symbol") as sized_bars:
        days = range(0) if sized_bars is None else store.backfill(sized_bars)
    return current_bars(store.create().on_days(days).logs())


def value_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    """Return the table of values per metric and bar, with each row's last merge outcome."""
    schema = (
        "metric string, symbol string, timestamp_ms long, metric_value double, "
        "previous_value double, outcome string, bar_date date"
    )
    return DayPartitionedTable(spark, path, schema)


def store_current_values(revisions: DataFrame, target: DayPartitionedTable) -> None:
    """Write the current bar values from ``revisions`` to a :func:`value_table`."""
    value = col("value")
    columns = {"metric_value": value, "previous_value": value, "outcome": lit("kept")}
    target.replace_days(with_bar_date(current_values(revisions)).withColumns(columns))


def merge_archive_bars(archive: DataFrame, target: DayPartitionedTable) -> None:
    """Upsert the archive's bars into a :func:`value_table`, rewriting only affected partitions.

    A recomputed value always overwrites the existing one, even if it is null. Existing bars with
    no match in the archive are retained.
    """
    bars = trade_bars(
        archive_trades(archive), measures=[metric.value for metric in METRICS]
    )
    with cached(with_bar_date(bars)) as dated_bars:
        metric_cols = [col(metric.value).alias(metric.name) for metric in METRICS]
        source = dated_bars.unpivot(list(BAR_KEY), metric_cols, "metric", "new_value")
        existing = target.days_of(dated_bars).select(*VALUE_KEY, "metric_value")
        joined = existing.withColumn("stored", lit(True)).join(
            source.withColumn("recomputed", lit(True)), list(VALUE_KEY), "full"
        )
        is_target_only = col("recomputed").isNull()
        old_value = col("metric_value")
        outcome = (
            when(is_target_only, "kept")
            .when(col("stored"), "replaced")
            .otherwise("inserted")
        )
        merged = joined.select(
            *VALUE_KEY,
            when(is_target_only, old_value)
            .otherwise(col("new_value"))
            .alias("metric_value"),
            old_value.alias("previous_value"),
            outcome.alias("outcome"),
        )
        target.replace_days(with_bar_date(merged))
