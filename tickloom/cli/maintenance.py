"""CLI commands for batch table maintenance jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from tickloom.cli.options import (
    SINCE_OPTION,
    STORE_OPTION,
    WIDTH_OPTION,
    command,
    option,
    required_option,
)
from tickloom.jobs.archive import validated_archive_table, merge_messages, seed_archive
from tickloom.jobs.backfill import (
    backfill_store,
    merge_archive_bars,
    store_current_values,
    value_table,
)
from tickloom.jobs.compaction import compact_store, compact_table
from tickloom.jobs.quarantine import quarantine_table
from tickloom.jobs.rebucket import BucketTable
from tickloom.jobs.retention import RETENTION_DAYS, retire_old_days
from tickloom.sources.dataset import ARCHIVE_SCHEMA
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.table import Table
from tickloom.sources.topics import FolderTopics

_ARCHIVE_OPTION = required_option("--source", "the Parquet table of archived trades")
_TARGET_OPTION = required_option("--target", "the table to keep up to date")


@command(_ARCHIVE_OPTION, STORE_OPTION, WIDTH_OPTION)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the four metric tables from archived trades."""
    archive_df = Table(spark, args.source, ARCHIVE_SCHEMA).read()
    backfill_store(archive_df, MetricStore(spark, args.store), args.width)


@command(
    STORE_OPTION,
    option(
        "--keep-days", "the days left in the logs", type=int, default=RETENTION_DAYS
    ),
    option(
        "--copy-from",
        "first fill the store from these logs, which need not be split by day",
    ),
)
def retire(spark: SparkSession, args: Namespace) -> None:
    """Compact metric log partitions past retention into a history of latest bar revisions."""
    store = MetricStore(spark, args.store)
    if args.copy_from:
        store.copy_from(MetricStore(spark, args.copy_from))
    retire_old_days(store, args.keep_days)


@command(STORE_OPTION, SINCE_OPTION, _TARGET_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the four metric logs into one wide table of current bars, partitioned by day."""
    compact_store(
        MetricStore(spark, args.store, args.since), compact_table(spark, args.target)
    )


@command(STORE_OPTION, SINCE_OPTION, _TARGET_OPTION)
def refresh_buckets(spark: SparkSession, args: Namespace) -> None:
    """Refresh a table of 5-minute, 30-minute and hourly series from the metric store."""
    BucketTable(spark, args.target).catch_up(MetricStore(spark, args.store, args.since))


@command(
    _ARCHIVE_OPTION,
    _TARGET_OPTION,
    option("--store", "first fill the table from this metric store"),
)
def merge_bars(spark: SparkSession, args: Namespace) -> None:
    """Recompute bars from archived trades and merge them into a table of current values."""
    target = value_table(spark, args.target)
    if args.store:
        store_current_values(MetricStore(spark, args.store).revisions(), target)
    merge_archive_bars(Table(spark, args.source, ARCHIVE_SCHEMA).read(), target)


@command(
    required_option("--topics", "a folder of topics"),
    _TARGET_OPTION,
    required_option(
        "--quarantine", "the table for messages that are invalid or lack an id"
    ),
    option(
        "--seed", "an unchecked archive whose valid trades an empty table starts with"
    ),
)
def merge_trades(spark: SparkSession, args: Namespace) -> None:
    """Merge new trades from the topics into a validated archive."""
    target = validated_archive_table(spark, args.target)
    if args.seed:
        seed_archive(Table(spark, args.seed, ARCHIVE_SCHEMA).read(), target)
    messages_df = FolderTopics(spark, args.topics).read()
    merge_messages(messages_df, target, quarantine_table(spark, args.quarantine))


COMMANDS = (backfill, retire, compact, refresh_buckets, merge_bars, merge_trades)
