"""Aggregate trades into bars, one per symbol and time window.

All four metrics share a grouping key, so one aggregation computes them all. Spark's partial
aggregation before the shuffle prevents a high-volume symbol from causing skew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_millis,
    var_pop,
    when,
    zeroifnull,
)

from tickloom.catalog import BAR_KEY, BAR_WIDTH_MS, HOUR_MS, MEASURES, Metric
from tickloom.functions.numbers import weighted_mean
from tickloom.functions.times import format_duration, floor_to

MOMENTS_SCHEMA = (
    "symbol string, timestamp_ms long, trades long, volume double, turnover double, mean double, "
    "squares double, low double, high double"
)


def bar_measures(names: Iterable[str] = MEASURES) -> list[Column]:
    """Return aggregate expressions that compute the named measures from trades.

    ``rolling_avg_price`` is the unweighted mean within the window, and ``price_momentum`` is the
    same as ``price_range``: highest minus lowest price.
    """
    price_range = F.max("price") - F.min("price")
    stddev = stddev_samp("price")
    measures = {
        "trade_count": F.count("*"),
        "total_trade_volume": F.sum("quantity"),
        "avg_trade_size": avg("quantity"),
        "rolling_avg_price": avg("price"),
        "price_momentum": price_range,
        # Merging partial aggregates can introduce floating-point error when all prices are equal.
        "price_volatility": when((price_range == 0) & (stddev > 0), 0.0).otherwise(
            stddev
        ),
        "price_range": price_range,
        "vwap": weighted_mean(col("price"), col("quantity")),
    }
    return [measures[name].alias(name) for name in names]


def trade_bars(
    trades: DataFrame, width_ms: int = BAR_WIDTH_MS, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Build one bar per symbol and non-empty epoch-aligned window, starting at ``timestamp_ms``."""
    return group_by_bar(trades, width_ms).agg(*bar_measures(measures))


def group_by_bar(trades: DataFrame, width_ms: int = BAR_WIDTH_MS) -> GroupedData:
    """Group trades by symbol and window."""
    if width_ms <= 0:
        raise ValueError("the bar width must be positive")
    return trades.groupBy(
        "symbol", floor_to("trade_time_ms", width_ms).alias("timestamp_ms")
    )


def bar_moments() -> list[Column]:
    """Return mergeable trade aggregates from which all measures can be derived."""
    return [
        F.count("*").alias("trades"),
        F.sum("quantity").alias("volume"),
        F.sum(col("price") * col("quantity")).alias("turnover"),
        avg("price").alias("mean"),
        (var_pop("price") * F.count("*")).alias("squares"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]


def merge_moments(bars: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the moments in ``updates`` into matching ``bars``, ignoring unmatched updates."""
    joined = bars.join(
        updates.select(*BAR_KEY, struct("*").alias("more")), list(BAR_KEY), "left"
    )
    trade_count = col("trades") + zeroifnull("more.trades")
    update_weight = zeroifnull("more.trades") / trade_count
    mean_delta = zeroifnull(col("more.mean") - col("mean"))
    between_sum_sq = mean_delta * mean_delta * col("trades") * update_weight
    return joined.select(
        *BAR_KEY,
        trade_count.alias("trades"),
        (col("volume") + zeroifnull("more.volume")).alias("volume"),
        (col("turnover") + zeroifnull("more.turnover")).alias("turnover"),
        (col("mean") + mean_delta * update_weight).alias("mean"),
        (col("squares") + zeroifnull("more.squares") + between_sum_sq).alias("squares"),
        least("low", "more.low").alias("low"),
        greatest("high", "more.high").alias("high"),
    )


def measures_from_moments(moments: DataFrame) -> DataFrame:
    """Derive wide-format bars from their :func:`bar_moments`."""
    trade_count = col("trades")
    price_range = col("high") - col("low")
    sum_sq = when(price_range == 0, 0.0).otherwise(col("squares"))
    return moments.select(
        *BAR_KEY,
        trade_count.alias("trade_count"),
        col("volume").alias("total_trade_volume"),
        (col("volume") / trade_count).alias("avg_trade_size"),
        col("mean").alias("rolling_avg_price"),
        price_range.alias("price_momentum"),
        sqrt(try_divide(sum_sq, trade_count - 1)).alias("price_volatility"),
        price_range.alias("price_range"),
        try_divide("turnover", "volume").alias("vwap"),
    )


def windowed_bars(
    trades: DataFrame,
    aggregates: Iterable[Column],
    width_ms: int = BAR_WIDTH_MS,
    slide_ms: int | None = None,
) -> DataFrame:
    """Build bars over event-time windows, which a streaming watermark can finalise.

    Windows overlap if ``slide_ms`` is less than their width.
    """
    window = F.window(
        "trade_time", format_duration(width_ms), format_duration(slide_ms or width_ms)
    )
    bars = trades.groupBy("symbol", window).agg(*aggregates)
    window_start = unix_millis("window.start").alias("timestamp_ms")
    return bars.select("symbol", window_start, *bars.drop("symbol", "window").columns)


def metric_rows(bars: DataFrame, metric: Metric) -> DataFrame:
    """Select the columns for one metric's table from wide-format bars and add the metric's tag."""
    return bars.select(*BAR_KEY, *metric.measures, lit(metric.tag).alias("metric"))


def hourly_bars(bars: DataFrame) -> DataFrame:
    """Roll wide-format minute bars up to hourly bars, matching a direct aggregation of the trades.

    Volume is summed, prices are reweighted, and the variance is pooled from the within-minute
    and between-minute variances. Minutes without a volume bar are excluded.
    """
    count = col("trade_count")
    volume = col("total_trade_volume")
    mean = col("rolling_avg_price")
    vwap = col("vwap")
    weight = when(mean.isNotNull() & (count > 0), count)
    vwap_weight = when(vwap.isNotNull() & (volume > 0), volume)

    window = Window.partitionBy("symbol", "hour_ms")
    minute_bars = (
        bars.filter(count.isNotNull())
        .withColumn("hour_ms", floor_to("timestamp_ms", HOUR_MS))
        .withColumn(
            "hour_mean", F.sum(mean * weight).over(window) / F.sum(weight).over(window)
        )
    )
    within_sum_sq = (weight - 1) * F.pow(coalesce("price_volatility", lit(0.0)), 2)
    between_sum_sq = weight * F.pow(mean - col("hour_mean"), 2)
    return minute_bars.groupBy("symbol", "hour_ms").agg(
        F.sum(count).alias("trade_count"),
        F.sum(volume).alias("total_trade_volume"),
        weighted_mean(mean, weight).alias("avg_price"),
        weighted_mean(vwap, vwap_weight).alias("vwap"),
        sqrt(
            try_divide(F.sum(within_sum_sq + between_sum_sq), F.sum(weight) - 1)
        ).alias("price_volatility"),
    )
