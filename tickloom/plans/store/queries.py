"""Query plans that backfill bars from the archive and compact, merge and roll up stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.catalog import HOUR_MS, METRICS
from tickloom.jobs.backfill import (
    backfill_store,
    merge_archive_bars,
    store_current_values,
    value_table,
)
from tickloom.jobs.compaction import compact_store, compact_table
from tickloom.jobs.rebucket import BucketTable
from tickloom.jobs.retention import retire_old_days
from tickloom.operators.bars import hourly_bars, trade_bars
from tickloom.operators.revisions import current_bars, metric_values
from tickloom.operators.store_audit import retention_summary
from tickloom.operators.trades import archive_trades
from tickloom.session import scratch_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.metric_store import MetricStore


def trade_bars_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four metric tables from the archive and return the stored one-minute bars."""
    store = MetricStore(spark, scratch_folder(spark, "backfill"))
    return backfill_store(Dataset(spark, data_dir).archive.read(), store)


def trade_bars_unvalidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from all timestamped archive rows to show the impact of incomplete trades."""
    return trade_bars(
        archive_trades(Dataset(spark, data_dir).archive.read(), drop_invalid=False)
    )


def trade_bars_60ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 60 ms bars to show how mistaking milliseconds for seconds affects minute bars."""
    return trade_bars(
        archive_trades(Dataset(spark, data_dir).archive.read()), width_ms=60
    )


def compact_bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the four metric logs into one wide table of current bars, partitioned by day."""
    target = compact_table(spark, scratch_folder(spark, "compact"))
    compact_store(Dataset(spark, data_dir).store, target)
    return target.read()


def metric_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply two-day retention to a copy of the metric logs and reconcile the row counts."""
    source = Dataset(spark, data_dir).store
    store = MetricStore(spark, scratch_folder(spark, "retention"))
    store.copy_from(source)
    retire_old_days(store)
    history = metric_values(
        {metric: store.files(metric).history() for metric in METRICS}
    )
    recent = metric_values({metric: store.files(metric).recent() for metric in METRICS})
    return retention_summary(source.revisions(), history, recent)


def backfill_merge_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archive bars into the current stored bars, recording each row's merge outcome."""
    dataset = Dataset(spark, data_dir)
    target = value_table(spark, scratch_folder(spark, "merge"))
    store_current_values(dataset.store.revisions(), target)
    merge_archive_bars(dataset.archive.read(), target)
    return target.read().drop("bar_date")


def metric_rebucket_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bucket table as of an hour before the last write, then refresh it."""
    revisions = Dataset(spark, data_dir).store.revisions()
    last_write_ms = revisions.agg(F.max("written_ms")).first()[0] or 0
    buckets = BucketTable(spark, scratch_folder(spark, "buckets"))
    buckets.refresh(revisions.filter(col("written_ms") < last_write_ms - HOUR_MS))
    buckets.refresh(revisions)
    return buckets.read().drop("bucket_date")


def hourly_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute bars to hourly bars using sums, weighted averages and pooled statistics."""
    return hourly_bars(current_bars(Dataset(spark, data_dir).store.logs()))
