"""Assemble the streaming application from its individual jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.catalog import BOARD_INTERVALS, METRICS, PRICE, VOLUME, Metric
from tickloom.operators.changes import symbol_changes
from tickloom.operators.membership import SeenTradeIndex
from tickloom.operators.messages import decode_trades
from tickloom.sources.metric_store import MetricStore, MetricWriter
from tickloom.sources.topics import StartingOffsets, Topics, open_topics
from tickloom.streaming.bars import MINUTE_BARS, WindowConfig, metrics_job
from tickloom.streaming.collector import collector_job
from tickloom.streaming.runner import StreamJob
from tickloom.streaming.sightings import deduplicate_trades_job


def metrics_application(
    topics: Topics,
    symbols: DataFrame,
    writer: MetricWriter,
    checkpoint: str,
    starting_offsets: StartingOffsets = "latest",
    metrics: Sequence[Metric] = METRICS,
    windows: WindowConfig = MINUTE_BARS,
    memory: SeenTradeIndex | None = None,
) -> list[StreamJob]:
    """Build the jobs that compute metric tables from the topics of ``symbols``, upstream first.

    If a seen-trade index is passed as ``memory``, trades are deduplicated once, before any metric
    is computed. Otherwise every valid message is counted.
    """
    trades = decode_trades(topics.subscribe(symbols, checkpoint, starting_offsets))
    jobs = []
    if memory is not None:
        deduplicated_path = f"{checkpoint}/first_sightings"
        jobs.append(
            deduplicate_trades_job(
                trades, memory, deduplicated_path, f"{checkpoint}/sightings"
            )
        )
        trades = jobs[-1].output.stream()
    return [
        *jobs,
        metrics_job(trades, writer, f"{checkpoint}/metrics", metrics, windows),
    ]


def feed_to_changes(
    feed: DataFrame,
    symbols: DataFrame,
    base_dir: str,
    intervals: Sequence[str] = BOARD_INTERVALS,
) -> DataFrame:
    """Publish a feed stream to topics, store its bars and return each symbol's changes.

    Topics, metrics and checkpoints are stored under ``base_dir``. Reruns on the same directory
    process only new data.
    """
    spark = feed.sparkSession
    topics = open_topics(spark, f"{base_dir}/topics")
    store = MetricStore(spark, f"{base_dir}/store")
    collector_job(feed, symbols, topics, f"{base_dir}/collector").catch_up()
    checkpoint = f"{base_dir}/application"
    for job in metrics_application(
        topics,
        symbols,
        store.writer(checkpoint),
        checkpoint,
        "earliest",
        (PRICE, VOLUME),
    ):
        job.catch_up()
    return symbol_changes(store.revisions(PRICE), store.revisions(VOLUME), intervals)
