"""Query plans for feed ingestion, topic subscription, decoding and archiving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.catalog import MESSAGE_KEY, TRADE_KEY
from tickloom.functions.payloads import payload_size
from tickloom.jobs.archive import validated_archive_table, merge_messages, seed_archive
from tickloom.jobs.quarantine import quarantine_table, quarantine_rejected_messages
from tickloom.operators.messages import decode_trades, validate_messages
from tickloom.operators.revisions import latest_rows_per_key
from tickloom.operators.topic_audit import partition_totals, symbol_coverage
from tickloom.operators.trades import TRADE_COLUMNS
from tickloom.session import scratch_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.replay import Replay
from tickloom.sources.topics import FolderTopics
from tickloom.streaming.collector import collector_job
from tickloom.streaming.runner import StreamJob


def collect_feed_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish feed events for tracked symbols as JSON and return the topic messages."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "collector")
    topics = FolderTopics(spark, f"{scratch_dir}/topics")
    collector_job(
        dataset.feed.stream(), dataset.symbols.read(), topics, f"{scratch_dir}/progress"
    ).catch_up()
    messages = topics.table.create().read()
    return messages.select("topic", col("payload").cast("string").alias("message"))


def topic_subscribe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe after the first delivery and return consumed message totals per partition."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "subscriber")
    replay = Replay(dataset.topics.read(), "delivery_no", scratch_dir)
    replay.release(1)
    checkpoint = f"{scratch_dir}/progress"
    messages = FolderTopics.of(replay.inbox).subscribe(
        dataset.symbols.read(), checkpoint
    )
    job = StreamJob.to_log(
        partition_totals(messages), f"{scratch_dir}/totals", checkpoint
    )
    replay.release()
    job.catch_up()
    return latest_rows_per_key(job.output.read(), ["topic", "partition_no"])


def trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all messages and return the valid trades with their message keys."""
    trades = decode_trades(Dataset(spark, data_dir).topics.read())
    return trades.select(*MESSAGE_KEY, *TRADE_COLUMNS)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid trade messages and return them with their rejection reasons."""
    quarantine = quarantine_table(spark, scratch_folder(spark, "quarantine"))
    quarantine_rejected_messages(
        validate_messages(Dataset(spark, data_dir).topics.read()), quarantine
    )
    payload_bytes = payload_size(col("payload")).alias("payload_bytes")
    return quarantine.read().select(*MESSAGE_KEY, "reason", payload_bytes)


def symbol_universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracked symbols missing from the feed, and feed symbols that are not tracked."""
    dataset = Dataset(spark, data_dir)
    return symbol_coverage(dataset.feed.read(), dataset.symbols.read())


def trade_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing trades from the topics into the validated archive and return the result."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "archive")
    target = validated_archive_table(spark, f"{scratch_dir}/trades")
    seed_archive(dataset.archive.read(), target)
    merge_messages(
        dataset.topics.read(),
        target,
        quarantine_table(spark, f"{scratch_dir}/quarantine"),
    )
    return target.read().select(
        *TRADE_KEY, "trade_time_ms", "price", "quantity", "origin"
    )
