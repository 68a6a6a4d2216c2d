"""Market statistics computed from valid trades.

Trades are always pre-aggregated. Window functions then run over per-minute or daily rows, never
over a symbol's raw trades.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from tickloom.catalog import BAR_KEY, CHART_INTERVALS, DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.functions.numbers import (
    BASIS_POINTS,
    relative_change,
    sum_if,
    weighted_mean,
)
from tickloom.functions.times import explode_intervals, floor_to
from tickloom.operators.bars import bar_measures, trade_bars
from tickloom.operators.timeline import over_nearby_bars
from tickloom.operators.trades import with_trade_date


def _minute() -> Column:
    return floor_to("trade_time_ms", MINUTE_MS).alias("timestamp_ms")


def _turnover() -> Column:
    return col("price") * col("quantity")


def candles(trades: DataFrame, intervals: Iterable[str] = CHART_INTERVALS) -> DataFrame:
    """Compute OHLC candles per symbol and bucket, rolling up minutes into longer intervals.

    Trades are ordered by time, then id (nulls first), then price.
    """
    trade_order = struct("trade_time", "trade_id", "price")
    minute_bars = trades.groupBy(_minute(), "symbol").agg(
        F.min(trade_order)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(trade_order)["price"].alias("close_price"),
        *bar_measures(["trade_count", "total_trade_volume"]),
    )
    bucket = floor_to("timestamp_ms", col("width_ms")).alias("bucket_ms")
    return (
        minute_bars.select("*", explode_intervals(intervals))
        .groupBy("interval_name", "symbol", bucket)
        .agg(
            min_by("open_price", "timestamp_ms").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "timestamp_ms").alias("close_price"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("total_trade_volume").alias("total_trade_volume"),
        )
    )


def taker_flow(trades: DataFrame, width_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Compute volume and VWAP by taker side. A trade is a sell if the buyer was the maker."""
    is_sell = col("is_buyer_maker")
    price = col("price")
    quantity = col("quantity")
    buy_volume = sum_if(~is_sell, quantity)
    sell_volume = sum_if(is_sell, quantity)
    return trades.groupBy(
        "symbol", floor_to("trade_time_ms", width_ms).alias("bucket_ms")
    ).agg(
        buy_volume.alias("buy_volume"),
        sell_volume.alias("sell_volume"),
        sum_if(is_sell.isNull(), quantity).alias("unknown_volume"),
        try_divide(buy_volume, buy_volume + sell_volume).alias("buy_share"),
        weighted_mean(price, when(~is_sell, quantity)).alias("buy_vwap"),
        weighted_mean(price, when(is_sell, quantity)).alias("sell_vwap"),
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Compute daily statistics per symbol, including turnover share and rank by trade count."""
    daily_stats = (
        with_trade_date(trades)
        .groupBy("trade_date", "symbol")
        .agg(
            *bar_measures(["trade_count", "total_trade_volume"]),
            F.sum(_turnover()).alias("turnover"),
            *bar_measures(["vwap"]),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
    )
    day_window = Window.partitionBy("trade_date")
    return daily_stats.withColumns(
        {
            "turnover_share": try_divide(
                "turnover", F.sum("turnover").over(day_window)
            ),
            "activity_place": row_number().over(
                day_window.orderBy(desc("trade_count"), "symbol")
            ),
        }
    )


def running_daily_vwap(trades: DataFrame) -> DataFrame:
    """Compute cumulative trade count, volume and VWAP per symbol and minute, reset at midnight."""
    minute_bars = trades.groupBy("symbol", _minute()).agg(
        *bar_measures(["trade_count", "total_trade_volume"]),
        F.sum(_turnover()).alias("turnover"),
    )
    day_window = Window.partitionBy("symbol", floor_to("timestamp_ms", DAY_MS)).orderBy(
        "timestamp_ms"
    )
    running_volume = F.sum("total_trade_volume").over(day_window)
    return minute_bars.select(
        *BAR_KEY,
        F.sum("trade_count").over(day_window).alias("running_trades"),
        running_volume.alias("running_volume"),
        try_divide(F.sum("turnover").over(day_window), running_volume).alias(
            "running_vwap"
        ),
    )


def largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the top trades by turnover per symbol and day, with their share of minute volume.

    Spark limits each task to ``count`` trades per symbol and day before the shuffle.
    """
    rank_window = Window.partitionBy("symbol", "trade_date").orderBy(
        desc("turnover"), "trade_time", asc_nulls_last("trade_id"), "price", "quantity"
    )
    top_trades = (
        with_trade_date(trades)
        .withColumn("turnover", _turnover())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("*", _minute())
    )
    minute_volumes = trade_bars(trades, MINUTE_MS, ["total_trade_volume"])
    return top_trades.join(minute_volumes, list(BAR_KEY)).select(
        "symbol",
        "trade_date",
        "place",
        "trade_id",
        "trade_time_ms",
        "price",
        "quantity",
        "turnover",
        try_divide("quantity", "total_trade_volume").alias("minute_share"),
    )


def vwap_slippage(trades: DataFrame, lookback_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Compute hourly taker slippage against the last completed minute's VWAP, in basis points.

    The benchmark is the latest positive VWAP within ``lookback_ms``. All trades in a minute share
    it and slippage is linear in price, so each side's count, mean and worst price per minute are
    sufficient. This avoids joining individual trades to their benchmark.
    """
    is_sell = col("is_buyer_maker")
    price = col("price")
    buy_price = when(~is_sell, price)
    sell_price = when(is_sell, price)
    minute_bars = trades.groupBy("symbol", _minute()).agg(
        *bar_measures(["trade_count", "vwap"]),
        F.count(buy_price).alias("buys"),
        avg(buy_price).alias("mean_buy"),
        F.max(buy_price).alias("worst_buy"),
        F.count(sell_price).alias("sells"),
        avg(sell_price).alias("mean_sell"),
        F.min(sell_price).alias("worst_sell"),
    )

    def compute_benchmark(window: WindowSpec) -> dict[str, Column]:
        latest_vwap = last(when(col("vwap") > 0, col("vwap")), ignorenulls=True)
        return {"benchmark": latest_vwap.over(window.rangeBetween(-lookback_ms, -1))}

    def premium_bps(price_col: str) -> Column:
        return relative_change(col("benchmark"), col(price_col)) * BASIS_POINTS

    def sum_premium_bps(count: str, mean: str) -> Column:
        return coalesce(F.sum(col(count) * premium_bps(mean)), lit(0.0))

    scored_trades = sum_if(col("benchmark").isNotNull(), col("buys") + col("sells"))
    total_slippage = sum_premium_bps("buys", "mean_buy") - sum_premium_bps(
        "sells", "mean_sell"
    )
    worst_slippage = greatest(premium_bps("worst_buy"), -premium_bps("worst_sell"))
    return (
        over_nearby_bars(minute_bars, compute_benchmark, before_ms=lookback_ms)
        .groupBy("symbol", floor_to("timestamp_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            F.sum("trade_count").alias("trade_count"),
            scored_trades.alias("scored_trades"),
            try_divide(total_slippage, scored_trades).alias("avg_slippage_bps"),
            F.max(worst_slippage).alias("max_slippage_bps"),
        )
    )
