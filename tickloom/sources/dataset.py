"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tickloom.sources.metric_store import MetricStore
from tickloom.sources.table import Table
from tickloom.sources.topics import FolderTopics

SYMBOLS_SCHEMA = "symbol string"
FEED_SCHEMA = (
    "symbol string, trade_id long, trade_time_ms long, price string, quantity string, "
    "is_buyer_maker boolean, maker boolean, event_time_ms long"
)
ARCHIVE_SCHEMA = (
    "symbol string, trade_id long, trade_time timestamp, price double, quantity double, "
    "is_buyer_maker boolean, maker boolean"
)
REQUEST_SCHEMA = (
    "request_id long, requested_ms long, route string, symbol string, metric string, "
    "interval_name string, last_seen_ms long"
)


@dataclass(frozen=True)
class Dataset:
    """An input directory with one Parquet file or subdirectory per table."""

    spark: SparkSession
    root: str

    @property
    def symbols(self) -> Table:
        """The trading pairs tracked by the jobs."""
        return self._table("tracked_symbols", SYMBOLS_SCHEMA)

    @property
    def feed(self) -> Table:
        """Raw trade events from the exchange, with price and quantity as strings."""
        return self._table("trade_feed", FEED_SCHEMA)

    @property
    def topics(self) -> FolderTopics:
        """Recorded topic messages."""
        return FolderTopics(self.spark, f"{self.root}/trade_messages.parquet")

    @property
    def archive(self) -> Table:
        """Historical trades, typed but not validated."""
        return self._table("trade_archive", ARCHIVE_SCHEMA)

    @property
    def requests(self) -> Table:
        """Dashboard requests with their raw parameters."""
        return self._table("dashboard_requests", REQUEST_SCHEMA)

    @property
    def store(self) -> MetricStore:
        """The metric store containing the four bar revision logs."""
        return MetricStore(self.spark, self.root)

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}.parquet", schema)
