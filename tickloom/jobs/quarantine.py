"""Quarantine rejected messages, preserving their raw bytes for inspection and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.catalog import MESSAGE_KEY
from tickloom.sources.table import Table
from tickloom.sources.topics import MESSAGE_SCHEMA


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected messages and their rejection reasons."""
    return Table(spark, path, f"{MESSAGE_SCHEMA}, reason string")


def quarantine_rejected_messages(validated: DataFrame, quarantine: Table) -> None:
    """Insert messages with a non-null ``reason`` into ``quarantine``, skipping duplicates."""
    rejected = validated.filter(col("reason").isNotNull())
    quarantine.insert_missing(
        rejected.select(*quarantine.columns).distinct(), MESSAGE_KEY
    )
