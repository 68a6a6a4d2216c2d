"""A live ticker: each symbol's last trade and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tickloom.catalog import ARRIVAL_ORDER
from tickloom.operators.bars import bar_measures
from tickloom.streaming.runner import StreamJob


def tickers(trades: DataFrame) -> DataFrame:
    """Aggregate batch or streaming decoded trades into each symbol's last trade and totals.

    The last trade is the latest by trade time, then id, then arrival order. An older trade that
    arrives late therefore updates the totals without replacing the last trade.
    """
    last_trade = F.max(struct("trade_time_ms", "trade_id", *ARRIVAL_ORDER, "price"))
    return trades.groupBy("symbol").agg(
        last_trade["trade_time_ms"].alias("last_time_ms"),
        last_trade["trade_id"].alias("last_trade_id"),
        last_trade["price"].alias("last_price"),
        *bar_measures(["trade_count", "total_trade_volume"]),
    )


def ticker_job(trades: DataFrame, target: str, checkpoint: str) -> StreamJob:
    """Build a job that logs the tickers updated by each batch. State is one row per symbol."""
    return StreamJob.to_log(tickers(trades), target, checkpoint)
