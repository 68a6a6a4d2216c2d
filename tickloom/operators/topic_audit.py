"""Checks on feed-to-topic delivery: coverage, data loss, routing, latency and throughput."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    unix_millis,
    when,
)

from tickloom.catalog import (
    BAR_WIDTH_MS,
    HOUR_MS,
    ALLOWED_LATENESS_MS,
    MESSAGE_KEY,
    MINUTE_MS,
    TRIGGER_INTERVAL_MS,
)
from tickloom.functions.numbers import sum_if
from tickloom.functions.payloads import payload_size, topic_for_symbol
from tickloom.functions.times import floor_to, is_valid_epoch_ms
from tickloom.operators.dedup import deduplicate_trades, trades_with_id
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.membership import IdBitmap
from tickloom.operators.messages import topics_for_symbols
from tickloom.operators.timeline import running_totals
from tickloom.operators.trades import TRADE_COLUMNS
from tickloom.session import checkpoint_frame

_CANDIDATE_LIMITS_MS = (0, MINUTE_MS, ALLOWED_LATENESS_MS, 15 * MINUTE_MS, HOUR_MS)


def symbol_coverage(feed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Classify each symbol as ``active``, ``silent`` (tracked, not in the feed) or ``untracked``."""
    trade_time_ms = col("trade_time_ms")
    feed_stats = feed.groupBy("symbol").agg(
        count("*").alias("feed_rows"),
        F.max(when(is_valid_epoch_ms(trade_time_ms), trade_time_ms)).alias(
            "last_trade_ms"
        ),
    )
    status = (
        when(col("listed").isNull(), "untracked")
        .when(col("feed_rows").isNull(), "silent")
        .otherwise("active")
    )
    return feed_stats.join(
        symbols.withColumn("listed", lit(True)), "symbol", "full"
    ).select(
        "symbol",
        status.alias("status"),
        coalesce("feed_rows", lit(0)).alias("feed_rows"),
        "last_trade_ms",
    )


def delivery_tallies(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Deduplicate ``sent`` trades, keeping the earliest, and reconcile them with ``received``.

    Delivered trades are aggregated into one count per symbol and hour. Each undelivered trade
    keeps its own row, with its values in the ``lost`` struct.
    """
    deduplicated = deduplicate_trades(sent.select(*TRADE_COLUMNS), ["trade_time_ms"])
    flagged = IdBitmap.of(trades_with_id(received)).mark(deduplicated)
    hour = floor_to("trade_time_ms", HOUR_MS).alias("hour_ms")
    lost = when(~col("seen"), struct(*TRADE_COLUMNS)).alias("lost")
    return flagged.groupBy("symbol", hour, lost).count()


def lost_trades(tallies: DataFrame) -> DataFrame:
    """Return the distinct undelivered trades from the output of :func:`delivery_tallies`."""
    return tallies.filter(col("lost").isNotNull()).select("lost.*")


def delivery_counts(tallies: DataFrame) -> DataFrame:
    """Count sent, delivered and missing trades per symbol and hour."""
    return tallies.groupBy("symbol", "hour_ms").agg(
        F.sum("count").alias("feed_trades"),
        (F.sum("count") - count("lost")).alias("delivered"),
        count("lost").alias("missing"),
    )


def delay_profile(trades: DataFrame, limit_ms: int = ALLOWED_LATENESS_MS) -> DataFrame:
    """Compute the exact distribution of trade-to-broker latency per topic.

    Spark's exact percentile collects a group's values in one buffer. To avoid that, this builds a
    histogram and computes its cumulative counts block by block.
    """
    delay = (unix_millis("broker_time") - col("trade_time_ms")).alias("delay_ms")
    histogram = checkpoint_frame(trades.groupBy("topic", delay).count())
    topic_totals = histogram.groupBy("topic").agg(
        F.sum("count").alias("trades"),
        sum_if(col("delay_ms") > limit_ms, col("count")).alias("over_limit"),
    )
    cumulative = running_totals(
        histogram, ["topic"], "delay_ms", {"count": F.sum}, ALLOWED_LATENESS_MS
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = col("count") * 100 >= col("trades") * percent
        return F.min(when(reaches_rank, col("delay_ms")))

    return (
        cumulative.join(broadcast_if_small(topic_totals), "topic")
        .groupBy("topic")
        .agg(
            F.max("trades").alias("trades"),
            F.min("delay_ms").alias("min_delay_ms"),
            compute_percentile(50).alias("median_delay_ms"),
            compute_percentile(99).alias("p99_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
            F.max("over_limit").alias("over_limit"),
        )
    )


def lateness_losses(
    trades: DataFrame,
    limits_ms: Sequence[int] = _CANDIDATE_LIMITS_MS,
    width_ms: int = BAR_WIDTH_MS,
) -> DataFrame:
    """Compute the trades and volume a watermark would drop, per symbol and allowed lateness.

    Trades in the same delivery and bar are kept or dropped together, so they are pre-aggregated.
    All lateness limits are then evaluated in one pass, without replaying the stream.
    """
    end_ms = (floor_to("trade_time_ms", width_ms) + width_ms).alias("end_ms")
    partial_bars = checkpoint_frame(
        trades.groupBy("delivery_no", "symbol", end_ms).agg(
            count("*").alias("trades"),
            F.sum("quantity").alias("volume"),
            F.max("trade_time_ms").alias("newest_ms"),
        )
    )
    delivery_window = Window.partitionBy("lateness_ms").orderBy("delivery_no")
    prior_max_ms = F.max("newest_ms").over(
        delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks = (
        partial_bars.groupBy("delivery_no")
        .agg(F.max("newest_ms").alias("newest_ms"))
        .withColumn("lateness_ms", explode(lit(list(limits_ms)).cast("array<long>")))
        .withColumn("cutoff_ms", prior_max_ms - col("lateness_ms"))
    )
    is_dropped = col("end_ms") <= col("cutoff_ms")
    return (
        partial_bars.join(broadcast_if_small(watermarks), "delivery_no")
        .groupBy("lateness_ms", "symbol")
        .agg(
            F.sum("trades").alias("trade_count"),
            sum_if(is_dropped, col("trades")).alias("dropped_count"),
            sum_if(is_dropped, col("volume")).alias("dropped_volume"),
        )
    )


def misrouted(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Summarize trades published to the wrong topic for their symbol, per topic and symbol.

    Trades on a topic that is not ``subscribed`` are never aggregated into a bar.
    """
    misrouted_trades = trades.filter(col("topic") != topic_for_symbol(col("symbol")))
    route_stats = misrouted_trades.groupBy("topic", "symbol").agg(
        count("*").alias("trades"),
        F.min("trade_time_ms").alias("first_trade_ms"),
        F.max("trade_time_ms").alias("last_trade_ms"),
    )
    subscriptions = (
        topics_for_symbols(symbols).distinct().withColumn("subscribed", lit(True))
    )
    return route_stats.join(subscriptions, "topic", "left").fillna(
        {"subscribed": False}
    )


def topic_throughput(
    messages: DataFrame, slot_ms: int = TRIGGER_INTERVAL_MS
) -> DataFrame:
    """Compute hourly throughput and the peak time slot per topic, over deduplicated messages."""
    slot = floor_to(unix_millis("broker_time"), slot_ms).alias("slot_ms")
    message_sizes = messages.select(
        *MESSAGE_KEY, slot, payload_size(col("payload")).alias("size")
    )
    slot_stats = (
        message_sizes.distinct()
        .groupBy("topic", "slot_ms")
        .agg(
            count("*").alias("load"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("top"),
        )
    )
    return slot_stats.groupBy(
        "topic", floor_to("slot_ms", HOUR_MS).alias("hour_ms")
    ).agg(
        F.sum("load").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("top").alias("max_payload_bytes"),
        F.max("load").alias("peak_messages"),
        min_by("slot_ms", struct(-col("load"), "slot_ms")).alias("peak_start_ms"),
    )


def partition_totals(messages: DataFrame) -> DataFrame:
    """Return the message count, offset range and bytes per topic partition, without decoding."""
    return messages.groupBy("topic", "partition_no").agg(
        count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.sum(payload_size(col("payload"))).alias("payload_bytes"),
    )
