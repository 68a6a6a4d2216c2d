"""Upsert the revision logs into a single table that holds the current value of each bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.revisions import Logs, current_revisions, metric_values
from tickloom.sources.change_log import ChangeLog
from tickloom.sources.files import Folder
from tickloom.streaming.runner import StreamJob

_CURRENT_SCHEMA = "metric string, symbol string, timestamp_ms long, value double, batch_id long, record_id long"


def current_values_table(spark: SparkSession, path: str) -> ChangeLog:
    """Open the table of current values per metric and bar, with their source revision ids."""
    return ChangeLog(spark, path, _CURRENT_SCHEMA, current_revisions)


def current_values_job(logs: Logs, target: str, checkpoint: str) -> StreamJob:
    """Build a job that upserts streamed revisions, writing only the bars affected by each batch.

    Conflicts between stored and incoming rows are resolved by revision id, so stale or replayed
    revisions have no effect and arrival order does not matter.
    """
    revisions = metric_values(logs)
    spark = revisions.sparkSession
    target_table = current_values_table(spark, target)
    first_batch_id = Folder(spark, checkpoint).settled_number(
        "first_batch", target_table.next_batch
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        target_table.append(current_revisions(batch_df), first_batch_id + batch_id)

    return StreamJob(revisions, upsert_batch, checkpoint)
