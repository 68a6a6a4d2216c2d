"""Reconcile the feed against the topics to find undelivered trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import TRADE_KEY
from tickloom.operators.messages import decode_trades
from tickloom.operators.topic_audit import (
    delivery_counts,
    delivery_tallies,
    lost_trades,
)
from tickloom.operators.trades import TRADE_SCHEMA, feed_trades, filter_tracked
from tickloom.session import checkpoint_frame
from tickloom.sources.table import Table


def resend_table(spark: SparkSession, path: str) -> Table:
    """Return the table of trades to resend, which a collector can stream as its feed."""
    return Table(spark, path, TRADE_SCHEMA)


def audit_delivery(
    feed: DataFrame, symbols: DataFrame, messages: DataFrame, resend_queue: Table
) -> DataFrame:
    """Idempotently add missing trades to ``resend_queue`` and return hourly counts per symbol."""
    sent_trades = feed_trades(filter_tracked(feed, symbols))
    tallies = checkpoint_frame(delivery_tallies(sent_trades, decode_trades(messages)))
    resend_queue.insert_missing(lost_trades(tallies), TRADE_KEY)
    return delivery_counts(tallies)
