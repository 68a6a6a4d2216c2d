"""Serialize and deserialize trade messages. All operators support batch and streaming input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tickloom.functions.binding import with_pushdown_barrier
from tickloom.functions.payloads import (
    encode_payload,
    is_canonical_payload,
    parse_payload,
    detect_payload_error,
    topic_for_symbol,
    extract_trade_fields,
)
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.trades import filter_valid_trades, first_failed_rule


def encode_trades(feed: DataFrame) -> DataFrame:
    """Encode each feed row as a ``(topic, payload)`` message, without validating it."""
    return feed.select(
        topic_for_symbol(col("symbol")).alias("topic"),
        encode_payload().cast("binary").alias("payload"),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed trade columns and a rejection ``reason``, which is null for valid messages.

    The reason is the first of ``empty``, ``malformed``, ``bad_symbol``, ``bad_time``,
    ``bad_price`` and ``bad_quantity`` that applies. Invalid payloads never fail the job. Those
    exceeding Spark's JSON parser limits, such as 1,000 levels of nesting, count as ``malformed``.
    """
    payload = col("payload").cast("string")
    is_canonical = col("plain")
    trade = struct(*extract_trade_fields(col("parsed"), is_canonical), "reason")
    return (
        messages.withColumn("plain", is_canonical_payload(payload))
        .withColumns(
            {
                "parsed": parse_payload(payload),
                "reason": when(~is_canonical, detect_payload_error(payload)),
            }
        )
        .select(*messages.columns, with_pushdown_barrier(trade))
        .withColumn("reason", coalesce("reason", first_failed_rule()))
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decode the valid trades, keeping each message's position and arrival metadata."""
    return filter_valid_trades(validate_messages(messages)).drop("payload")


def topics_for_symbols(symbols: DataFrame) -> DataFrame:
    """Return the topic for each symbol."""
    return symbols.select(topic_for_symbol(col("symbol")).alias("topic"))


def filter_subscribed(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep only the messages on the topics of the given symbols."""
    return messages.join(
        broadcast_if_small(topics_for_symbols(symbols)), "topic", "left_semi"
    )
