"""Metric stores: one append-only log of bar revisions per metric, in Parquet or via a connector."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Container, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tickloom.catalog import BAR_KEY, DAY_MS, METRICS, Metric
from tickloom.functions.times import to_epoch_day
from tickloom.operators.bars import metric_rows
from tickloom.operators.revisions import metric_values, with_bar_date
from tickloom.session import run_concurrently
from tickloom.sources.files import Folder
from tickloom.sources.metric_log import BACKFILL_RECORDS, MetricLog, log_schema
from tickloom.sources.table import column_names

MetricWriter = Callable[[Metric, DataFrame, int], None]
"""Writes one batch of a metric's bars. May be retried with the same batch ID."""


class Store(ABC):
    """Storage for the four metric logs. Each batch that updates a bar appends a revision of it."""

    spark: SparkSession
    since: date | None

    @abstractmethod
    def create(self) -> Store:
        """Initialize any missing logs as empty so that all logs are readable."""

    @abstractmethod
    def log(self, metric: Metric) -> DataFrame:
        """Read all stored revisions of a metric."""

    @abstractmethod
    def write(self, metric: Metric, bars: DataFrame, batch_id: int) -> None:
        """Write one batch of a metric's bars. A retry leaves the current bars unchanged."""

    @abstractmethod
    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one, or 0 if there is none."""

    def days(self, *metrics: Metric) -> list[int]:
        """Return the epoch days that can be read individually, newest first."""
        return []

    def on_days(self, days: Container[int]) -> Store:
        """Return the store pruned to ``days``. Stores without day partitions still read all rows."""
        return self

    def logs(self, metrics: Iterable[Metric] = METRICS) -> dict[Metric, DataFrame]:
        """Read the log of each given metric."""
        return {metric: self.log(metric) for metric in metrics}

    def revisions(self, *metrics: Metric) -> DataFrame:
        """Return the charted value of every revision of the given metrics (default: all four)."""
        return metric_values(self.logs(metrics or METRICS))

    def writer(self, checkpoint: str) -> MetricWriter:
        """Return the :data:`MetricWriter` for the stream with this checkpoint.

        Batch IDs restart at 0 with each new checkpoint. They are offset by the store's next batch
        ID as of the stream's first start, so its revisions take precedence over existing ones.
        """
        self.create()
        batch_offset = Folder(self.spark, checkpoint).settled_number(
            "first_batch", self.next_batch_id
        )
        return lambda metric, bars, batch_id: self.write(
            metric, bars, batch_offset + batch_id
        )

    def _from_first_day(self, log_df: DataFrame) -> DataFrame:
        if self.since is None:
            return log_df
        return log_df.filter(
            col("timestamp_ms") >= to_epoch_day(self.since.isoformat()) * DAY_MS
        )


@dataclass(frozen=True)
class MetricStore(Store):
    """Parquet logs under one directory. See :mod:`tickloom.sources.metric_log` for the layout.

    Attributes:
        since: The earliest UTC day to read.
        only: If set, the epoch days to read. Files in other partitions are not listed.
    """

    spark: SparkSession
    root: str
    since: date | None = None
    only: Container[int] | None = None

    def files(self, metric: Metric) -> MetricLog:
        """Return a metric's log and history, pruned to the selected days."""
        return MetricLog(self.spark, self.root, metric, self._reads)

    def create(self) -> MetricStore:
        for metric in METRICS:
            self.files(metric).create()
        return self

    def log(self, metric: Metric) -> DataFrame:
        metric_log = self.files(metric)
        if metric_log.is_split():
            return metric_log.read()
        return self._from_first_day(metric_log.table.read().drop("part"))

    def write(self, metric: Metric, bars: DataFrame, batch_id: int) -> None:
        self.files(metric).table.write_batch(
            _as_revisions(metric, bars, batch_id), batch_id
        )

    def next_batch_id(self) -> int:
        return (
            max(MetricLog(self.spark, self.root, m).newest_batch() for m in METRICS) + 1
        )

    def days(self, *metrics: Metric) -> list[int]:
        return sorted(
            {d for m in metrics or METRICS for d in self.files(m).days()}, reverse=True
        )

    def on_days(self, days: Container[int]) -> MetricStore:
        return replace(self, only=days)

    def follow(self) -> dict[Metric, DataFrame]:
        """Return a stream of the rows appended to each metric's log."""
        return {
            metric: self.files(metric).table.stream().drop("part") for metric in METRICS
        }

    def backfill(self, bars: DataFrame) -> range:
        """Backfill wide-format bars, superseding earlier backfills in their date range.

        The bars take precedence over all existing revisions, but not over later batches.
        Returns the range of epoch days covered.
        """
        batch_id = self.create().next_batch_id() - 1

        def backfill_metric(metric: Metric) -> range:
            revisions = _as_revisions(metric, metric_rows(bars, metric), batch_id)
            return MetricLog(self.spark, self.root, metric).add_backfill(revisions)

        return run_concurrently(self.spark, backfill_metric, METRICS)[0]

    def copy_from(self, source: Store) -> None:
        """Copy all revisions from ``source`` unchanged into this store, which must be empty."""

        def copy_metric(metric: Metric) -> None:
            log_df = source.log(metric)
            part = max(log_df.agg(F.max("batch_id")).first()[0] or 0, 0)
            self.files(metric).table.write_batch(
                with_bar_date(log_df), part, regroup=True
            )

        self.create()
        run_concurrently(self.spark, copy_metric, METRICS)

    def superseded(self) -> list[str]:
        """List the obsolete directories for external cleanup."""
        return [path for metric in METRICS for path in self.files(metric).superseded()]

    def _reads(self, day: int) -> bool:
        is_in_range = self.since is None or day >= to_epoch_day(self.since.isoformat())
        return is_in_range and (self.only is None or day in self.only)


@dataclass(frozen=True)
class ConnectorStore(Store):
    """Logs backed by any Spark connector that supports reads and appends, such as JDBC.

    A replayed batch appends duplicate rows. They reuse the IDs of the first attempt, so the
    duplicates are visible only when reading all revisions.

    Attributes:
        options: Connector options. ``{table}`` in a value is replaced by the metric's table name.
        since: The earliest UTC day to read.
    """

    spark: SparkSession
    data_source: str
    options: Mapping[str, str] = field(default_factory=dict)
    since: date | None = None

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "one of the connector's options must name the table as {table}"
            )

    def create(self) -> ConnectorStore:
        def ensure_table_exists(metric: Metric) -> None:
            self._append(
                metric, self.spark.createDataFrame([], log_schema(metric)).limit(0)
            )

        run_concurrently(self.spark, ensure_table_exists, METRICS)
        return self

    def log(self, metric: Metric) -> DataFrame:
        schema = StructType.fromDDL(log_schema(metric))
        reader = self.spark.read.format(self.data_source).options(
            **self._options(metric)
        )
        # Set the schema for file sources only. Databases have their own, and some reject an override.
        df = (reader.schema(schema) if "path" in self.options else reader).load()
        source_cols = {name: col(name) for name in df.columns}
        typed_cols = (
            source_cols.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
        return self._from_first_day(df.select(*typed_cols))

    def write(self, metric: Metric, bars: DataFrame, batch_id: int) -> None:
        self._append(metric, _as_revisions(metric, bars, batch_id))

    def next_batch_id(self) -> int:
        all_revisions = replace(self, since=None).revisions()
        return max(0, all_revisions.agg(F.max("batch_id") + 1).first()[0] or 0)

    def _append(self, metric: Metric, df: DataFrame) -> None:
        df.write.format(self.data_source).options(**self._options(metric)).mode(
            "append"
        ).save()

    def _options(self, metric: Metric) -> dict[str, str]:
        return {
            key: value.replace("{table}", metric.table)
            for key, value in self.options.items()
        }


def open_store(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    since: date | None = None,
) -> Store:
    """Open a connector store for ``connector:NAME``, otherwise a Parquet store at that path."""
    if address.startswith("connector:"):
        return ConnectorStore(
            spark, address.removeprefix("connector:"), options or {}, since
        )
    return MetricStore(spark, address, since)


def _as_revisions(metric: Metric, bars: DataFrame, batch_id: int) -> DataFrame:
    metadata_cols = {
        "batch_id": lit(batch_id).cast("long"),
        "record_id": pmod(xxhash64(*BAR_KEY, lit(batch_id)), lit(BACKFILL_RECORDS)),
        "written_ms": lit(time.time_ns() // 1_000_000),
    }
    return (
        with_bar_date(bars)
        .withColumns(metadata_cols)
        .select(*column_names(log_schema(metric)))
    )
