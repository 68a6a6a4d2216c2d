"""Ingest landed feed files into a typed trade table and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tickloom.operators.trades import (
    TRADE_SCHEMA,
    filter_valid_trades,
    validate_feed,
    with_trade_date,
)
from tickloom.session import cached
from tickloom.sources.dataset import FEED_SCHEMA
from tickloom.sources.table import Table, batch_log
from tickloom.streaming.runner import StreamJob

_LINE_SCHEMA = f"{FEED_SCHEMA}, bad_line string"


def read_feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read a directory of JSON Lines files as a stream of feed rows.

    Lines that do not match the schema are preserved in the corrupt record column ``bad_line``.
    """
    reader = spark.readStream.schema(_LINE_SCHEMA)
    return reader.json(
        source, columnNameOfCorruptRecord="bad_line", allowSingleQuotes=False
    )


def feed_quarantine(spark: SparkSession, path: str) -> Table:
    """Open the table of rejected feed rows, with their raw values and rejection reason."""
    return batch_log(spark, path, f"{_LINE_SCHEMA}, reason string")


def ingest_job(
    spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str
) -> StreamJob:
    """Build a job that routes each row to the date-partitioned trade table or the quarantine.

    The checkpoint tracks processed files, so reruns load only new ones.
    """
    schema = f"{TRADE_SCHEMA}, trade_date date, batch_id long"
    trades_table = Table(spark, target, schema, ("trade_date", "batch_id")).create()
    quarantine_table = feed_quarantine(spark, quarantine)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            trades_table.write_batch(
                with_trade_date(filter_valid_trades(batch_df)), batch_id
            )
            raw_columns = {"price": col("price_text"), "quantity": col("quantity_text")}
            rejected = batch_df.filter(col("reason").isNotNull()).withColumns(
                raw_columns
            )
            quarantine_table.write_sized(rejected, batch_id)

    reason = when(col("bad_line").isNotNull(), "malformed").otherwise(col("reason"))
    validated = validate_feed(read_feed_stream(spark, source)).withColumn(
        "reason", reason
    )
    return StreamJob(validated, load_batch, checkpoint, trades_table)
