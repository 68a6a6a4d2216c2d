"""Deduplicate trades by symbol and id. Trades without an id are never treated as duplicates.

Deduplication uses aggregation, so even a trade with millions of duplicates shuffles only one row
per task, and the retained row does not depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, unix_millis

from tickloom.catalog import ARRIVAL_ORDER, MESSAGE_KEY, TRADE_KEY

# Trade key columns in the order that sorts fastest, for sort-based aggregations and joins.
ID_FIRST = ("trade_id", "symbol")


def trades_with_id(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null ``trade_id``."""
    return trades.filter(col("trade_id").isNotNull())


def trades_without_id(trades: DataFrame) -> DataFrame:
    """Return trades with a null ``trade_id``."""
    return trades.filter(col("trade_id").isNull())


def deduplicate_trades(
    trades: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Keep the first row per trade key, sorted by ``order_by``, with the row count as ``copies``.

    Trades without an id are dropped.
    """
    record = struct(*order_by, *trades.drop(*TRADE_KEY, *order_by).columns)
    grouped = trades_with_id(trades).groupBy(*ID_FIRST)
    deduplicated = grouped.agg(F.min(record).alias("first"), count("*").alias("copies"))
    return deduplicated.select(*TRADE_KEY, "first.*", "copies")


def deduplicate(
    trades: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Apply :func:`deduplicate_trades`, also keeping trades without an id with ``copies`` of 1."""
    unkeyed_trades = trades_without_id(trades).withColumn("copies", lit(1))
    return deduplicate_trades(trades, order_by).unionByName(unkeyed_trades)


def duplicate_report(trades: DataFrame) -> DataFrame:
    """Report decoded trades that occur more than once, with counts by type of duplication.

    More ``copies`` than ``messages`` means a message was re-read, multiple ``messages`` means the
    trade was re-sent, and multiple ``versions`` means the duplicates conflict. Rows are aggregated
    in stages, so no stage has to collect all duplicates of a trade.
    """
    version_key = (*TRADE_KEY, "trade_time_ms", "price", "quantity")
    logged_ms = unix_millis("broker_time").alias("logged_ms")
    messages = (
        trades_with_id(trades).groupBy(*version_key, *MESSAGE_KEY, logged_ms).count()
    )
    versions = messages.groupBy(*version_key).agg(
        F.sum("count").alias("copies"),
        count("*").alias("messages"),
        F.min("logged_ms").alias("first_ms"),
        F.max("logged_ms").alias("last_ms"),
    )
    report = versions.groupBy(*TRADE_KEY).agg(
        F.sum("copies").alias("copies"),
        F.sum("messages").alias("messages"),
        count("*").alias("versions"),
        (F.max("last_ms") - F.min("first_ms")).alias("spread_ms"),
    )
    return report.filter(col("copies") > 1)
