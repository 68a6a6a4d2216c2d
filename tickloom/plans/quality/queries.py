"""Query plans that audit the feed, topics, archive and metric store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import TRADE_KEY, VOLUME
from tickloom.jobs.delivery import audit_delivery, resend_table
from tickloom.operators import gaps, store_audit, topic_audit
from tickloom.operators.dedup import deduplicate, duplicate_report, trades_with_id
from tickloom.operators.membership import BloomFilter
from tickloom.operators.messages import decode_trades
from tickloom.operators.revisions import current_bars
from tickloom.operators.sketches import distinct_trade_estimates
from tickloom.operators.trades import archive_trades
from tickloom.session import scratch_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.table import create_table


def trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive, returning each trade's earliest record and its copy count."""
    order_cols = ("trade_time", "price", "quantity")
    trades = archive_trades(Dataset(spark, data_dir).archive.read())
    deduplicated = deduplicate(
        trades.select(*TRADE_KEY, *order_cols, "trade_time_ms"), order_cols
    )
    return deduplicated.select(
        *TRADE_KEY, "trade_time_ms", "price", "quantity", "copies"
    )


def duplicate_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trades in the topics: re-reads, resends and conflicting records."""
    return duplicate_report(decode_trades(Dataset(spark, data_dir).topics.read()))


def approx_seen_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test incoming trades against a persisted Bloom filter of archived trades."""
    dataset = Dataset(spark, data_dir)
    bloom = BloomFilter()
    archived = trades_with_id(archive_trades(dataset.archive.read()))
    bloom_table = create_table(
        bloom.add(archived), f"{scratch_folder(spark, 'seen')}/summary"
    )
    incoming = (
        trades_with_id(decode_trades(dataset.topics.read()))
        .select(*TRADE_KEY)
        .distinct()
    )
    return (
        bloom.holding(bloom_table.read())
        .mark(incoming)
        .withColumnRenamed("seen", "maybe_seen")
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trade counts per symbol and day, with totals and exact row counts."""
    return distinct_trade_estimates(
        archive_trades(Dataset(spark, data_dir).archive.read())
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trades missing from the archive as gaps in each symbol's trade ID sequence."""
    return gaps.trade_id_gaps(Dataset(spark, data_dir).archive.read())


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and stale symbols as gaps of five or more minutes in the volume bars."""
    return gaps.bar_gaps(Dataset(spark, data_dir).store.log(VOLUME))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed trades delivered to a topic, per symbol and hour."""
    dataset = Dataset(spark, data_dir)
    resend = resend_table(spark, scratch_folder(spark, "resend"))
    return audit_delivery(
        dataset.feed.read(), dataset.symbols.read(), dataset.topics.read(), resend
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per topic and count trades that exceed the allowed lateness."""
    return topic_audit.delay_profile(
        decode_trades(Dataset(spark, data_dir).topics.read())
    )


def lateness_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trades each symbol would drop at lateness thresholds from zero to one hour."""
    return topic_audit.lateness_losses(
        decode_trades(Dataset(spark, data_dir).topics.read())
    )


def misrouted_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades published to the wrong topic for their symbol."""
    dataset = Dataset(spark, data_dir)
    return topic_audit.misrouted(
        decode_trades(dataset.topics.read()), dataset.symbols.read()
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly throughput and peak ten-second load per topic."""
    return topic_audit.topic_throughput(Dataset(spark, data_dir).topics.read())


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars present in some metric tables but missing from others."""
    return store_audit.inconsistent_bars(Dataset(spark, data_dir).store.logs())


def contradictory_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose current measures cannot all be derived from the same trades."""
    return store_audit.find_rule_violations(
        current_bars(Dataset(spark, data_dir).store.logs())
    )


def store_write_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag to each bar's first and final write, per metric table and hour."""
    return store_audit.write_lag(Dataset(spark, data_dir).store.revisions())


def store_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored trade counts with the archive for the minutes that both cover."""
    dataset = Dataset(spark, data_dir)
    return store_audit.reconcile_counts(
        dataset.store.log(VOLUME), archive_trades(dataset.archive.read())
    )


def revision_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count superseded revisions in the store and measure how much they bias averages."""
    return store_audit.revision_bias(Dataset(spark, data_dir).store.revisions())
