"""Persist small state between micro-batches as a table, so that it can be used in joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import RunFolderTracker
from tickloom.sources.table import batch_log


class VersionedStateTable:
    """A state table with one version per batch.

    Each batch reads the previous version and writes a new one, so a retried batch sees the same
    input state.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._versions = batch_log(spark, path, schema)
        self._own = RunFolderTracker(spark)

    def before(self, batch_id: int) -> DataFrame:
        """Return the state at the start of ``batch_id``; empty for the first batch."""
        return self._versions.read_partitions([batch_id - 1]).drop("batch_id")

    def save(self, state: DataFrame, batch_id: int) -> None:
        """Save the state at the end of ``batch_id``, unless an earlier attempt already saved it."""
        partition_dir = self._versions.partition(batch_id)
        if not partition_dir.exists():
            self._versions.write_sized(state, batch_id)
            self._own.add_version("state", partition_dir.path)
