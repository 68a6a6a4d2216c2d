"""CLI commands that run streaming jobs indefinitely or until all available data is processed."""

from __future__ import annotations

import signal
import threading
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tickloom.catalog import METRICS, resolve_metric
from tickloom.cli.options import (
    STORE_OR_CONNECTOR_OPTIONS,
    OUTPUT_OPTION,
    STORE_OPTION,
    SYMBOLS_OPTION,
    WIDTH_OPTION,
    command,
    write_result,
    duration_ms,
    open_store_from_args,
    option,
    read_symbols,
    required_option,
    settings,
)
from tickloom.operators.membership import BloomFilter, IdBitmap
from tickloom.operators.messages import decode_trades
from tickloom.sources.dataset import ARCHIVE_SCHEMA, FEED_SCHEMA
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.table import Table
from tickloom.sources.topics import Topics, open_topics
from tickloom.streaming import collector
from tickloom.streaming.alerts import alerts_job
from tickloom.streaming.application import feed_to_changes, metrics_application
from tickloom.streaming.bars import WindowConfig, closed_bars_job, revisions_job
from tickloom.streaming.handover import backfill_then_stream_job
from tickloom.streaming.ingest import ingest_job, read_feed_stream
from tickloom.streaming.lateness import lateness_job
from tickloom.streaming.runner import StreamJob, run_live
from tickloom.streaming.stalls import stalls_job
from tickloom.streaming.ticker import ticker_job
from tickloom.streaming.upsert import current_values_job

_FEED_OPTIONS = (
    required_option("--source", "the folder in which feed files land"),
    option(
        "--format",
        "the format of the files",
        choices=("parquet", "json"),
        default="parquet",
    ),
)
_TOPICS_OPTIONS = (
    required_option("--topics", "a folder of topics, or kafka://HOST:PORT"),
    settings("--kafka-option", "an option of Spark's Kafka connector"),
)
_SUBSCRIPTION_OPTIONS = (
    *_TOPICS_OPTIONS,
    SYMBOLS_OPTION,
    option(
        "--start",
        "where a first run starts",
        choices=("latest", "earliest"),
        default="latest",
    ),
    option(
        "--batch-bytes", "read a folder's backlog in batches of this size", type=int
    ),
)
_RUN_OPTIONS = (
    required_option(
        "--checkpoint", "a shared folder for progress and state; reuse it to resume"
    ),
    option("--trigger", "the time between batches", type=duration_ms, default="10s"),
    option("--once", "process what is waiting and end", action="store_true"),
)
_TARGET_OPTION = required_option("--target", "the table to write")
_LATENESS_OPTION = option(
    "--lateness", "how long a bar stays open", type=duration_ms, default="5m"
)


@command(*_FEED_OPTIONS, *_TOPICS_OPTIONS, SYMBOLS_OPTION, *_RUN_OPTIONS)
def collect(spark: SparkSession, args: Namespace) -> None:
    """Publish the feed of the tracked symbols as JSON messages, one topic per symbol."""
    feed_df = _read_feed_stream(spark, args)
    symbols_df = read_symbols(spark, args.symbols)
    _run_jobs(
        args,
        collector.collector_job(
            feed_df, symbols_df, _open_topics_from_args(spark, args), args.checkpoint
        ),
    )


@command(
    *_TOPICS_OPTIONS, required_option("--checkpoint", "the checkpoint of the collector")
)
def resend(spark: SparkSession, args: Namespace) -> None:
    """Replay a collector's dead-letter queue; exit with an error if any topic still fails."""
    if failed_topics := collector.replay_dead_letters(
        spark, _open_topics_from_args(spark, args), args.checkpoint
    ):
        raise SystemExit(f"{len(failed_topics)} topics still fail")


@command(
    required_option("--source", "the folder in which JSON-lines feed files land"),
    _TARGET_OPTION,
    required_option("--quarantine", "the table for invalid rows"),
    *_RUN_OPTIONS,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load feed files into a typed trade table and quarantine invalid rows."""
    _run_jobs(
        args,
        ingest_job(spark, args.source, args.target, args.quarantine, args.checkpoint),
    )


@command(
    *_SUBSCRIPTION_OPTIONS,
    *STORE_OR_CONNECTOR_OPTIONS,
    option(
        "--metrics",
        "keep only these metrics",
        nargs="+",
        choices=[m.name for m in METRICS],
    ),
    WIDTH_OPTION,
    _LATENESS_OPTION,
    option(
        "--dedup",
        "count a repeated trade once: within the lateness, by an id bitmap or by a Bloom filter",
        choices=("recent", "exact", "approximate"),
    ),
    option(
        "--remember",
        "how long --dedup exact must know an id",
        type=duration_ms,
        default="1d",
    ),
    *_RUN_OPTIONS,
)
def metrics(spark: SparkSession, args: Namespace) -> None:
    """Keep the volume, price, volatility and VWAP tables up to date; exit if any job fails."""
    jobs = metrics_application(
        _open_topics_from_args(spark, args),
        read_symbols(spark, args.symbols),
        open_store_from_args(spark, args).writer(args.checkpoint),
        args.checkpoint,
        args.start,
        [resolve_metric(name) for name in args.metrics] if args.metrics else METRICS,
        WindowConfig(args.width, args.lateness, drop_repeats=args.dedup == "recent"),
        {"exact": IdBitmap(args.remember), "approximate": BloomFilter()}.get(
            args.dedup
        ),
    )
    _run_jobs(args, *jobs)


@command(
    required_option("--source", "the Parquet table of archived trades"),
    *_SUBSCRIPTION_OPTIONS,
    STORE_OPTION,
    WIDTH_OPTION,
    _LATENESS_OPTION,
    *_RUN_OPTIONS,
)
def handover(spark: SparkSession, args: Namespace) -> None:
    """Backfill the four metric tables from archived trades, then stream from the topics."""
    archive_df = Table(spark, args.source, ARCHIVE_SCHEMA).read()
    store = MetricStore(spark, args.store)
    window_config = WindowConfig(args.width, args.lateness)
    _run_jobs(
        args,
        backfill_then_stream_job(
            archive_df,
            _read_trade_stream(spark, args),
            store,
            args.checkpoint,
            window_config,
        ),
    )


@command(
    *_SUBSCRIPTION_OPTIONS,
    _TARGET_OPTION,
    WIDTH_OPTION,
    _LATENESS_OPTION,
    option("--slide", "start a bar this often, so that bars overlap", type=duration_ms),
    option(
        "--closed",
        "write each bar once, when it can no longer change",
        action="store_true",
    ),
    *_RUN_OPTIONS,
)
def bars(spark: SparkSession, args: Namespace) -> None:
    """Append wide bars with all measures to a log, either every revision or only closed bars."""
    job_factory = closed_bars_job if args.closed else revisions_job
    window_config = WindowConfig(args.width, args.lateness, args.slide)
    _run_jobs(
        args,
        job_factory(
            _read_trade_stream(spark, args),
            args.target,
            args.checkpoint,
            windows=window_config,
        ),
    )


@command(*_SUBSCRIPTION_OPTIONS, _TARGET_OPTION, *_RUN_OPTIONS)
def ticker(spark: SparkSession, args: Namespace) -> None:
    """Log each symbol's last trade and running totals whenever they change."""
    _run_jobs(
        args, ticker_job(_read_trade_stream(spark, args), args.target, args.checkpoint)
    )


@command(
    *_SUBSCRIPTION_OPTIONS,
    _TARGET_OPTION,
    option(
        "--percent", "the smallest move that raises an alert", type=float, default=1.0
    ),
    option(
        "--within", "the time in which it must happen", type=duration_ms, default="10m"
    ),
    *_RUN_OPTIONS,
)
def alerts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of alerts for sharp price moves."""
    trades_df = _read_trade_stream(spark, args)
    _run_jobs(
        args,
        alerts_job(trades_df, args.target, args.checkpoint, args.percent, args.within),
    )


@command(
    *_SUBSCRIPTION_OPTIONS,
    _TARGET_OPTION,
    WIDTH_OPTION,
    _LATENESS_OPTION,
    *_RUN_OPTIONS,
)
def lateness(spark: SparkSession, args: Namespace) -> None:
    """Track on-time and late trades for each bar."""
    trades_df = _read_trade_stream(spark, args)
    _run_jobs(
        args,
        lateness_job(
            trades_df, args.target, args.checkpoint, args.lateness, args.width
        ),
    )


@command(*_SUBSCRIPTION_OPTIONS, _TARGET_OPTION, *_RUN_OPTIONS)
def stalls(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of gaps longer than five minutes in each topic's messages."""
    _run_jobs(
        args,
        stalls_job(_read_message_stream(spark, args), args.target, args.checkpoint),
    )


@command(STORE_OPTION, _TARGET_OPTION, *_RUN_OPTIONS)
def current_values(spark: SparkSession, args: Namespace) -> None:
    """Stream the four metric logs and upsert each bar's current value into one table."""
    logs = MetricStore(spark, args.store).follow()
    _run_jobs(args, current_values_job(logs, args.target, args.checkpoint))


@command(
    *_FEED_OPTIONS,
    SYMBOLS_OPTION,
    required_option("--folder", "holds topics, store and checkpoints"),
    OUTPUT_OPTION,
)
def end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Publish available feed data to topics, store its bars and compute each symbol's changes."""
    feed_df = _read_feed_stream(spark, args)
    symbols_df = read_symbols(spark, args.symbols)
    write_result(feed_to_changes(feed_df, symbols_df, args.folder), args.output)


COMMANDS = (
    collect,
    resend,
    ingest,
    metrics,
    handover,
    bars,
    ticker,
    alerts,
    lateness,
    stalls,
    current_values,
    end_to_end,
)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "json":
        return read_feed_stream(spark, args.source)
    return Table(spark, args.source, FEED_SCHEMA).stream()


def _open_topics_from_args(
    spark: SparkSession, args: Namespace, batch_bytes: int | None = None
) -> Topics:
    return open_topics(spark, args.topics, dict(args.kafka_option or ()), batch_bytes)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    symbols_df = read_symbols(spark, args.symbols)
    return _open_topics_from_args(spark, args, args.batch_bytes).subscribe(
        symbols_df, args.checkpoint, args.start
    )


def _read_trade_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return decode_trades(_read_message_stream(spark, args))


def _run_jobs(args: Namespace, *jobs: StreamJob) -> None:
    """Run jobs until one fails or SIGTERM is received; with ``--once``, stop after the backlog."""
    if args.once:
        for job in jobs:
            job.catch_up()
        return
    shutdown_event = threading.Event()
    previous_handler = signal.signal(signal.SIGTERM, lambda *_: shutdown_event.set())
    try:
        run_live(jobs, args.trigger, until=lambda query: shutdown_event.is_set())
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
