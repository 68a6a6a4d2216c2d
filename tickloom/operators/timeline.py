"""Window and as-of operators that avoid processing a key's full history in one task.

A plain window partitioned by symbol sorts all of that symbol's rows in a single partition. These
operators split each history into blocks and process them in parallel. Each block gets only what
it needs from its neighbours: a few overlapping rows, or one row of carried-over totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
)

from tickloom.catalog import DAY_MS, HOUR_MS
from tickloom.functions.times import floor_to

WindowColumns = Callable[[WindowSpec], dict[str, Column]]
"""Builds new columns from a window that holds one symbol's bars in time order."""

Totals = Mapping[str, Callable[[str], Column]]
"""Maps each column name to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``."""


def over_nearby_bars(
    bars: DataFrame, build_columns: WindowColumns, before_ms: int = 0, after_ms: int = 0
) -> DataFrame:
    """Add window columns that look at most ``before_ms`` back and ``after_ms`` ahead.

    The window is partitioned by symbol and day, and bars near midnight are replicated to the
    adjacent day. Bars outside the given range may or may not be in the window.
    """
    timestamp = col("timestamp_ms")
    days = sequence(
        floor_to(timestamp - after_ms, DAY_MS),
        floor_to(timestamp + before_ms, DAY_MS),
        lit(DAY_MS),
    )
    return _apply_daily_window(bars.withColumn("day_ms", explode(days)), build_columns)


def over_preceding_bars(
    bars: DataFrame, build_columns: WindowColumns, lookback: int
) -> DataFrame:
    """Add window columns that look at most ``lookback`` bars back, regardless of time gaps."""
    bars_with_day = bars.withColumn("day_ms", floor_to("timestamp_ms", DAY_MS))
    bar = struct("timestamp_ms", *bars.drop("symbol", "timestamp_ms").columns)

    def take_latest(bar_array: Column) -> Column:
        return F.slice(sort_array(bar_array, asc=False), 1, lookback)

    tails = bars_with_day.groupBy("symbol", "day_ms").agg(
        take_latest(collect_list(bar)).alias("tail")
    )
    prior_days = (
        Window.partitionBy("symbol").orderBy("day_ms").rowsBetween(-lookback, -1)
    )
    overlaps = tails.withColumn(
        "tail", take_latest(flatten(collect_list("tail").over(prior_days)))
    )
    overlap_rows = overlaps.select("symbol", "day_ms", inline("tail"))
    return _apply_daily_window(bars_with_day.unionByName(overlap_rows), build_columns)


def _apply_daily_window(
    bars_with_overlap: DataFrame, build_columns: WindowColumns
) -> DataFrame:
    daily_window = Window.partitionBy("symbol", "day_ms").orderBy("timestamp_ms")
    is_original = col("day_ms") == floor_to("timestamp_ms", DAY_MS)
    return (
        bars_with_overlap.withColumns(build_columns(daily_window))
        .filter(is_original)
        .drop("day_ms")
    )


def total_aggregates(totals: Totals) -> list[Column]:
    """Build the aggregate expressions for ``totals``, each aliased to its input column name."""
    return [agg_fn(name).alias(name) for name, agg_fn in totals.items()]


def running_totals(
    df: DataFrame, key: Sequence[str], order_col: str, totals: Totals, block_size: int
) -> DataFrame:
    """Compute running totals, with one row per key and value of the integer ``order_col``.

    Ties on ``order_col`` are aggregated first, so a block never exceeds ``block_size`` rows. Each
    block is then seeded with one extra row holding the totals of all earlier blocks.
    """
    agg_exprs = total_aggregates(totals)
    increments = (
        df.groupBy(*key, order_col)
        .agg(*agg_exprs)
        .withColumn("block", floor_to(order_col, block_size))
    )

    def accumulate(frame: DataFrame, window: WindowSpec) -> DataFrame:
        return frame.withColumns(
            {name: agg_fn(name).over(window) for name, agg_fn in totals.items()}
        )

    prior_blocks = (
        Window.partitionBy(*key)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_totals = accumulate(
        increments.groupBy(*key, "block").agg(*agg_exprs), prior_blocks
    )
    running_window = (
        Window.partitionBy(*key, "block")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seeded = increments.unionByName(initial_totals, allowMissingColumns=True)
    return (
        accumulate(seeded, running_window)
        .filter(col(order_col).isNotNull())
        .drop("block")
    )


def totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    totals: Totals,
) -> DataFrame:
    """As-of join each probe row to the totals of its key's events at or before its ``time_col``.

    The totals are null if there are no such events. Probes and events are unioned into one
    timeline instead of range-joined, so the cost is the sum of their sizes and not the product.
    """
    probe_times = probes.select(*key, time_col)
    timeline = events.select(*key, time_col, *totals).unionByName(
        probe_times, allowMissingColumns=True
    )
    return probes.join(
        running_totals(timeline, key, time_col, totals, HOUR_MS),
        [*key, time_col],
        "left",
    )
