"""Parquet storage for one metric: a revision log partitioned by day, and a compacted history.

Revisions are stored under ``bar_date=<day>/part=<n>``. Streaming writes use the batch ID as the
part ID. Backfills use -1, -2 and so on, and only a day's latest backfill is active. Compacting
(retiring) a day writes its current bars to the history, with a marker file listing the compacted
parts. Partitions are never modified or deleted: readers skip obsolete ones, and ``superseded``
lists them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tickloom.catalog import BAR_KEY, Metric
from tickloom.functions.times import to_epoch_day
from tickloom.operators.revisions import revision_order, with_symbol
from tickloom.sources.day_table import DayPartitionedTable
from tickloom.sources.files import Folder
from tickloom.sources.table import Table

# Record IDs from this value up are reserved for backfills, so they take precedence over streaming
# records with the same batch ID.
BACKFILL_RECORDS = 1 << 62

# Part IDs keyed by date string.
Parts = dict[str, set[int]]


def bar_schema(measures: Iterable[str]) -> str:
    """Return the DDL schema for bars with the given measures."""
    measure_fields = (
        f"{name} {'long' if name == 'trade_count' else 'double'}" for name in measures
    )
    return ", ".join(["symbol string", "timestamp_ms long", *measure_fields])


def log_schema(metric: Metric) -> str:
    """The columns of a metric's log. ``bar_date`` is null in logs that are not split by day."""
    return (
        f"record_id long, {bar_schema(metric.measures)}, metric string, written_ms long, "
        "batch_id long, bar_date date"
    )


@dataclass(frozen=True)
class MetricLog:
    """A metric's log and history under ``root``, pruned by the day predicate ``wanted``."""

    spark: SparkSession
    root: str
    metric: Metric
    wanted: Callable[[int], bool] = lambda day: True

    @property
    def table(self) -> Table:
        """The table of revisions, including superseded ones."""
        schema = f"{log_schema(self.metric)}, part long"
        return Table(self.spark, self._path("log"), schema, ("bar_date", "part"))

    def create(self) -> None:
        """Create an empty log if none exists, and reject an existing unpartitioned one."""
        log_dir = Folder(self.spark, self._path("log"))
        if log_dir.is_file() or (not self.is_split() and log_dir.find("[!._]*")):
            raise ValueError(
                f"{log_dir.path} is not split by day; copy it to a new store first"
            )
        log_dir.create()

    def is_split(self) -> bool:
        """Return whether the log is partitioned by day. Unpartitioned logs are read-only."""
        return any(
            Folder(self.spark, self._path(kind)).find("*=*")
            for kind in ("log", "history")
        )

    def read(self) -> DataFrame:
        """Read all active rows from the log and the history."""
        return self._with_history(self.recent())

    def recent(self) -> DataFrame:
        """Read the active revisions that have not been compacted."""
        stored = self._stored_parts()
        active = self._live(stored)
        day_paths = [
            f"{self.table.path}/bar_date={d}" for d in active if active[d] == stored[d]
        ]
        part_paths = self._paths(
            {day: active[day] for day in active if active[day] != stored[day]}
        )
        return self.table.read_folders(day_paths + part_paths).drop("part")

    def history(self) -> DataFrame:
        """Read the compacted bars, excluding those from superseded backfills."""
        bars = self._history_table().read_days(self._history_folders())
        days_by_backfill = defaultdict(list)
        for day, parts in self._all_parts().items():
            days_by_backfill[-min(parts)].append(day)
        for backfill_id, days in days_by_backfill.items():
            if backfill_id > 1:
                is_superseded = col("record_id").between(
                    BACKFILL_RECORDS, BACKFILL_RECORDS + backfill_id - 1
                )
                bars = bars.filter(~(is_superseded & col("bar_date").isin(days)))
        return bars

    def folders(self) -> dict[int, list[str]]:
        """Return the active directories by epoch day. A day's rows change only when these do."""
        paths_by_day = defaultdict(list)
        for day, parts in self._live(self._stored_parts()).items():
            paths_by_day[to_epoch_day(day)] += self._paths({day: parts})
        for day, path in self._history_folders().items():
            paths_by_day[to_epoch_day(day)].append(path)
        return dict(paths_by_day)

    def days(self) -> set[int]:
        """Return the epoch days that have partitions, without listing their contents."""
        return {
            to_epoch_day(day)
            for kind in ("log", "history")
            for day in self._day_names(kind)
        }

    def newest_batch(self) -> int:
        """Return the latest stored streaming batch ID, or -1 if there is none."""
        return max([-1, *map(max, self._all_parts().values())])

    def add_backfill(self, revisions: DataFrame) -> range:
        """Write a backfill that supersedes earlier ones across the date range of ``revisions``."""
        previous_backfills = {
            day: -min(parts)
            for day, parts in self._all_parts().items()
            if min(parts) < 0
        }
        backfill_id = max(previous_backfills.values(), default=0) + 1
        backfill_df = revisions.withColumn(
            "record_id", lit(BACKFILL_RECORDS + backfill_id)
        )
        self.table.write_batch(backfill_df, -backfill_id)
        written_days = [
            to_epoch_day(day)
            for day, parts in self._stored_parts().items()
            if -backfill_id in parts
        ]
        day_range = (
            range(min(written_days), max(written_days) + 1)
            if written_days
            else range(0)
        )
        for day in previous_backfills:
            if to_epoch_day(day) in day_range:
                self.table.partition(day).child(f"part={-backfill_id}").create()
        return day_range

    def retire(self) -> None:
        """Compact the log: write the current bars to the history and mark their parts as retired.

        The history is written first, so current bars are duplicated until the marker files exist.
        Readers tolerate these duplicates, and a rerun resolves them.
        """
        active = self._live(self._stored_parts())
        if not active:
            return
        revisions = self._with_history(
            self.table.read_folders(self._paths(active)).drop("part")
        )
        grouped = (
            with_symbol(revisions)
            .filter(col("bar_date").isin(list(active)))
            .groupBy(*BAR_KEY)
        )
        latest_df = grouped.agg(
            max_by(struct(*revisions.columns), revision_order()).alias("row")
        )
        self._history_table().replace_days(latest_df.select("row.*"))
        for day, parts in active.items():
            marker_path = (
                f"{self._path('history')}/bar_date={day}/_retired-{uuid.uuid4().hex}"
            )
            Folder(self.spark, marker_path).write_file(
                "".join(f"{part}\n" for part in parts).encode()
            )

    def superseded(self) -> list[str]:
        """List the obsolete directories for external cleanup."""
        stored = self._stored_parts()
        active = self._live(stored)
        log_paths = self._paths(
            {day: parts - active.get(day, set()) for day, parts in stored.items()}
        )
        return log_paths + (
            self._history_table().superseded() if self._history_folders() else []
        )

    def _with_history(self, revisions: DataFrame) -> DataFrame:
        return (
            revisions.unionByName(self.history())
            if self._history_folders()
            else revisions
        )

    def _live(self, stored: Parts) -> Parts:
        retired, active = self._retired_parts(), {}
        for day, parts in stored.items():
            latest_backfill = min(parts | retired[day])
            if active_parts := {
                p for p in parts - retired[day] if p >= 0 or p == latest_backfill
            }:
                active[day] = active_parts
        return active

    def _all_parts(self) -> Parts:
        """Return all parts ever written, including those deleted after compaction."""
        stored = self._stored_parts()
        retired = self._retired_parts()
        return {
            day: parts
            for day in stored | retired
            if (parts := stored[day] | retired[day])
        }

    def _stored_parts(self) -> Parts:
        parts = defaultdict(set)
        for day, path in self._in_days("log", "part=*"):
            parts[day].add(int(path.rpartition("=")[2]))
        return parts

    def _retired_parts(self) -> Parts:
        parts = defaultdict(set)
        for day, path in self._in_days("history", "_retired-*"):
            # Ignore anything after the last newline, as it comes from an interrupted write.
            parts[day].update(
                map(int, Folder(self.spark, path).read_file().split(b"\n")[:-1])
            )
        return parts

    def _history_folders(self) -> dict[str, str]:
        days = self._day_names("history")
        return self._history_table().current_folders(days) if days else {}

    def _history_table(self) -> DayPartitionedTable:
        return DayPartitionedTable(
            self.spark, self._path("history"), log_schema(self.metric)
        )

    def _in_days(self, kind: str, pattern: str) -> list[tuple[str, str]]:
        """Return ``(day, path)`` for each match of ``pattern`` in the selected day partitions."""
        days = ",".join(self._day_names(kind))
        paths = Folder(self.spark, self._path(kind)).find(
            f"bar_date={{{days}}}/{pattern}"
        )
        return [(path.split("/")[-2].partition("=")[2], path) for path in paths]

    def _day_names(self, kind: str) -> list[str]:
        days = Folder(self.spark, self._path(kind)).values("bar_date")
        return [day for day in days if self.wanted(to_epoch_day(day))]

    def _paths(self, parts: Parts) -> list[str]:
        log_path = self._path("log")
        return sorted(
            f"{log_path}/bar_date={day}/part={part}"
            for day in parts
            for part in parts[day]
        )

    def _path(self, kind: str) -> str:
        return f"{self.root}/{self.metric.table}_{kind}.parquet"
