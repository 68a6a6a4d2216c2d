"""Typed, validated trades from the archive and the feed.

A *trade* has the columns in ``TRADE_COLUMNS`` plus ``trade_time``, its event time as a timestamp.
It is *valid* if it has a non-empty symbol, a time in the years 1970 to 9999 and a finite,
non-negative price and quantity. Its id and flags are nullable.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from tickloom.functions.binding import with_pushdown_barrier
from tickloom.functions.numbers import finite_or_null, is_valid_amount, parse_decimal
from tickloom.functions.times import is_valid_epoch_ms, utc_date
from tickloom.operators.joins import broadcast_if_small

TRADE_SCHEMA = (
    "symbol string, trade_id long, trade_time_ms long, price double, quantity double, "
    "is_buyer_maker boolean, maker boolean"
)
TRADE_COLUMNS = tuple(field.split()[0] for field in TRADE_SCHEMA.split(","))


def _validation_rules() -> dict[str, Column]:
    return {
        "bad_symbol": col("symbol") != "",
        "bad_time": is_valid_epoch_ms("trade_time_ms"),
        "bad_price": is_valid_amount(col("price")),
        "bad_quantity": is_valid_amount(col("quantity")),
    }


def is_valid() -> Column:
    """Return whether a trade passes all rules, as a conjunction that allows predicate pushdown."""
    return reduce(and_, _validation_rules().values())


def first_failed_rule() -> Column:
    """Return the name of the first validation rule a trade fails, or null if it is valid."""
    return coalesce(
        *(
            when(~rule.eqNullSafe(True), name)
            for name, rule in _validation_rules().items()
        )
    )


def archive_trades(archive: DataFrame, drop_invalid: bool = True) -> DataFrame:
    """Return the valid trades from the archive.

    With ``drop_invalid=False``, keep every row with a non-null ``trade_time`` and replace NaN and
    infinite amounts with null.
    """
    timestamped = archive.filter(col("trade_time").isNotNull())
    trades = timestamped.withColumn("trade_time_ms", unix_millis("trade_time"))
    if drop_invalid:
        return trades.filter(is_valid())
    return trades.withColumns(
        {name: finite_or_null(col(name)) for name in ("price", "quantity")}
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Parse each feed row's amounts and add a rejection ``reason``, which is null for valid rows.

    The raw amounts are preserved in ``price_text`` and ``quantity_text``.
    """
    parsed_amounts = struct(
        parse_decimal(col("price_text")).alias("price"),
        parse_decimal(col("quantity_text")).alias("quantity"),
    )
    raw = feed.withColumnsRenamed({"price": "price_text", "quantity": "quantity_text"})
    return raw.select("*", with_pushdown_barrier(parsed_amounts)).withColumn(
        "reason", first_failed_rule()
    )


def feed_trades(feed: DataFrame) -> DataFrame:
    """Return the valid trades from the feed."""
    return filter_valid_trades(validate_feed(feed)).drop("price_text", "quantity_text")


def filter_valid_trades(validated: DataFrame) -> DataFrame:
    """Return the validated feed rows or messages with no rejection ``reason``, as trades."""
    valid = validated.filter(col("reason").isNull()).drop("reason")
    return valid.withColumn("trade_time", timestamp_millis("trade_time_ms"))


def with_trade_date(trades: DataFrame) -> DataFrame:
    """Add each trade's UTC date as ``trade_date``."""
    return trades.withColumn("trade_date", utc_date("trade_time_ms"))


def filter_tracked(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep only the rows whose symbol is in ``symbols``."""
    return df.join(broadcast_if_small(symbols), "symbol", "left_semi")
