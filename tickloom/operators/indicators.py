"""Indicators over the current bars of one metric, given as ``(symbol, timestamp_ms, value)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from tickloom.catalog import BAR_KEY, HOUR_MS, MINUTE_MS
from tickloom.functions.numbers import round_for_comparison, relative_change
from tickloom.functions.times import ceil_to, floor_div, floor_to
from tickloom.operators.timeline import over_nearby_bars


def _drop_null_values(bars: DataFrame) -> DataFrame:
    return bars.filter(col("value").isNotNull())


def value_at(window: WindowSpec, offset_ms: int) -> Column:
    """Return the value of the bar starting exactly ``offset_ms`` later, or earlier if negative."""
    return F.max("value").over(window.rangeBetween(offset_ms, offset_ms))


def rolling_trends(
    prices: DataFrame, short_minutes: int = 5, long_minutes: int = 30
) -> DataFrame:
    """Compute two time-based moving averages and the signed momentum over the short window."""

    def compute_trends(window: WindowSpec) -> dict[str, Column]:
        moving_averages = {
            f"avg_{span}m": avg("value").over(
                window.rangeBetween(1 - span * MINUTE_MS, 0)
            )
            for span in (short_minutes, long_minutes)
        }
        momentum = col("value") - value_at(window, -short_minutes * MINUTE_MS)
        return {**moving_averages, f"momentum_{short_minutes}m": momentum}

    look_back_ms = max(short_minutes, long_minutes) * MINUTE_MS
    trends = over_nearby_bars(
        prices.select(*BAR_KEY, "value"), compute_trends, before_ms=look_back_ms
    )
    return trends.withColumnRenamed("value", "price")


def fill_gaps(
    prices: DataFrame, end_ms: int | None, max_age_minutes: int = 30
) -> DataFrame:
    """Forward-fill prices to every minute up to ``end_ms``, for at most ``max_age_minutes``."""
    timestamp = col("timestamp_ms")
    max_age_ms = max_age_minutes * MINUTE_MS

    def compute_expiry(window: WindowSpec) -> dict[str, Column]:
        next_bar_ms = lead(timestamp).over(window)
        return {"until_ms": least(timestamp + max_age_ms, next_bar_ms - 1, lit(end_ms))}

    start_ms = ceil_to(timestamp, MINUTE_MS)
    minute = col("minute_ms")
    return (
        over_nearby_bars(_drop_null_values(prices), compute_expiry, after_ms=max_age_ms)
        .filter(start_ms <= col("until_ms"))
        .withColumn(
            "minute_ms", explode(sequence(start_ms, "until_ms", lit(MINUTE_MS)))
        )
        .select(
            "symbol",
            minute.alias("timestamp_ms"),
            col("value").alias("price"),
            floor_div(minute - timestamp, MINUTE_MS).cast("int").alias("age_minutes"),
        )
    )


def volume_spikes(
    volumes: DataFrame,
    min_ratio: float = 5.0,
    baseline_ms: int = HOUR_MS,
    min_bars: int = 5,
) -> DataFrame:
    """Return bars whose volume is at least ``min_ratio`` times the mean of the preceding window."""

    def compute_baseline(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(-baseline_ms, -1)
        return {
            "baseline_bars": count("value").over(trailing_window),
            "baseline_volume": avg("value").over(trailing_window),
        }

    return (
        over_nearby_bars(
            _drop_null_values(volumes).select(*BAR_KEY, "value"),
            compute_baseline,
            baseline_ms,
        )
        .withColumn("spike_ratio", try_divide("value", "baseline_volume"))
        .filter((col("baseline_bars") >= min_bars) & (col("baseline_volume") > 0))
        .filter(round_for_comparison(col("spike_ratio")) >= min_ratio)
        .withColumnRenamed("value", "total_trade_volume")
    )


def minute_returns(prices: DataFrame) -> DataFrame:
    """Compute the ``return`` between bars one minute apart, where both prices are positive."""

    def compute_return(window: WindowSpec) -> dict[str, Column]:
        return {"return": relative_change(value_at(window, -MINUTE_MS), col("value"))}

    returns = over_nearby_bars(
        prices.filter(col("value") > 0), compute_return, before_ms=MINUTE_MS
    )
    return returns.filter(col("return").isNotNull()).select(*BAR_KEY, "return")


def realized_volatility(returns: DataFrame) -> DataFrame:
    """Compute the square root of summed squared returns per symbol and hour (not annualised)."""
    minute_return = col("return")
    return returns.groupBy(
        "symbol", floor_to("timestamp_ms", HOUR_MS).alias("hour_ms")
    ).agg(
        count("*").alias("return_count"),
        sqrt(F.sum(minute_return * minute_return)).alias("realized_volatility"),
        F.max(F.abs(minute_return)).alias("max_abs_return"),
    )
