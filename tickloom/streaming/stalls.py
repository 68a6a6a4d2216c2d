"""Detect stalls: periods in which a topic received no messages.

Each batch is aggregated to the first and last message time per topic and time bucket. The bucket
width equals the stall threshold, so stalls can only occur between buckets. These spans are combined
with each topic's stored state: its first and last message times, and the stalls that end after the
batch's earliest message. This detects stalls that span batches and lets a late message split an
existing stall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lead, lit, stack, unix_millis

from tickloom.catalog import MINUTE_MS
from tickloom.functions.times import floor_to
from tickloom.session import cached
from tickloom.sources.change_log import ChangeLog
from tickloom.sources.files import Folder
from tickloom.streaming.carried import VersionedStateTable
from tickloom.streaming.runner import StreamJob

STALL_THRESHOLD_MS = 5 * MINUTE_MS

_STALL_KEY = ("topic", "last_ms", "resumed_ms")


def stalls_table(spark: SparkSession, path: str) -> ChangeLog:
    """Open the change log of all detected stalls; query it with :func:`feed_stalls`."""
    schema = "topic string, last_ms long, resumed_ms long, withdrawn boolean"
    return ChangeLog(spark, path, schema, _merge_stall_changes)


def stalls_job(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    threshold_ms: int = STALL_THRESHOLD_MS,
) -> StreamJob:
    """Build a job that adds each gap over ``threshold_ms`` to a :func:`stalls_table` as it ends."""
    spark = messages.sparkSession
    stall_log = stalls_table(spark, target)
    first_batch_id = Folder(spark, checkpoint).settled_number(
        "first_batch", stall_log.next_batch
    )
    time_ranges = VersionedStateTable(
        spark, f"{checkpoint}/extents", "topic string, first long, last long"
    )

    def update_stalls(batch_df: DataFrame, batch_id: int) -> None:
        log_batch_id = first_batch_id + batch_id
        previous_ranges = time_ranges.before(batch_id)
        with cached(
            _aggregate_spans(batch_df.groupBy("topic", floor_to("first", threshold_ms)))
        ) as bucket_spans:
            (earliest_ms,) = bucket_spans.agg(F.min("first")).first()
            relevant_changes = stall_log.changes_before(log_batch_id).filter(
                col("resumed_ms") > lit(earliest_ms)
            )
            existing = feed_stalls(_merge_stall_changes(relevant_changes)).select(
                *_STALL_KEY
            )
            detected = _find_stalls(
                _active_spans(previous_ranges, existing).unionByName(bucket_spans),
                threshold_ms,
            )
            stall_log.append(_diff_stalls(existing, detected), log_batch_id)
            time_ranges.save(
                _aggregate_spans(
                    previous_ranges.unionByName(bucket_spans).groupBy("topic")
                ),
                batch_id,
            )

    broker_time_ms = unix_millis("broker_time")
    message_times = messages.select(
        "topic", broker_time_ms.alias("first"), broker_time_ms.alias("last")
    )
    return StreamJob(message_times, update_stalls, checkpoint)


def feed_stalls(stalls: DataFrame) -> DataFrame:
    """Return stalls with their durations, excluding those retracted because of late messages."""
    duration = (col("resumed_ms") - col("last_ms")).alias("stall_ms")
    return stalls.filter(~col("withdrawn")).select(*_STALL_KEY, duration)


def _merge_stall_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_STALL_KEY).agg(bool_or("withdrawn").alias("withdrawn"))


def _aggregate_spans(groups: GroupedData) -> DataFrame:
    spans = groups.agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spans.select("topic", "first", "last")


def _active_spans(time_ranges: DataFrame, stalls: DataFrame) -> DataFrame:
    """Return each topic's active spans by subtracting its stalls from its time range."""
    unbounded = lit(None)
    boundary_gaps = stack(lit(2), unbounded, "first", "last", unbounded).alias(
        "last_ms", "resumed_ms"
    )
    gaps = stalls.unionByName(time_ranges.select("topic", boundary_gaps))
    next_gap_start = lead("last_ms").over(
        Window.partitionBy("topic").orderBy("last_ms")
    )
    return (
        gaps.select("topic", "resumed_ms", next_gap_start)
        .toDF(*time_ranges.columns)
        .dropna()
    )


def _find_stalls(spans: DataFrame, threshold_ms: int) -> DataFrame:
    """Find gaps longer than ``threshold_ms`` between possibly overlapping spans.

    A topic has only a few spans per time bucket, regardless of its message volume.
    """
    topic_window = Window.partitionBy("topic").orderBy("first")
    preceding_rows = topic_window.rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.select("topic", F.max("last").over(preceding_rows), "first").toDF(
        *_STALL_KEY
    )
    return gaps.filter(col("resumed_ms") - col("last_ms") > threshold_ms)


def _diff_stalls(existing: DataFrame, detected: DataFrame) -> DataFrame:
    """Return new stalls, plus retractions (``withdrawn``) for those no longer detected."""
    combined = existing.withColumn("old", lit(True)).union(
        detected.withColumn("old", lit(False))
    )
    counts = combined.groupBy(*_STALL_KEY).agg(
        F.max("old").alias("withdrawn"), count("*").alias("n")
    )
    return counts.filter(col("n") == 1)
