"""Change log tables for streaming updates, with write cost that scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Folder, RunFolderTracker
from tickloom.sources.table import Table, column_names

_MERGE_EVERY = 8


class ChangeLog:
    """A merge-on-read table of per-batch changes, which ``merge`` reduces to one row per key.

    Compaction is tiered: every 8th batch is merged with the previous 7, every 64th with the
    previous 63, and so on. Write amplification and the number of partitions read therefore grow
    logarithmically with the batch count. A run deletes partitions that it wrote and compacted
    itself at the following compaction; partitions from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = Table(spark, path, f"{schema}, part long", ("part",)).create()
        self._columns = column_names(schema)
        self._folder = Folder(spark, path)
        self._merge = merge
        self._own = RunFolderTracker(spark)
        self._last_merged: list[int] = []

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._merge(self.changes_before(self.next_batch()))

    def changes_before(self, batch_id: int) -> DataFrame:
        """Return the partially compacted changes from all batches before ``batch_id``."""
        return self._read(list(_covering_batches(0, batch_id)))

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append the next batch's changes idempotently, skipping a batch already written."""
        partition = self._table.partition(batch_id)
        if partition.exists():
            return
        rows = changes.select(*self._columns)
        if merge_ids := list(
            _covering_batches(batch_id + 1 - _batch_span(batch_id), batch_id)
        ):
            rows = self._merge(rows.unionByName(self._read(merge_ids)))
        self._table.write_sized(rows, batch_id)
        self._own.add(partition.path)
        if merge_ids:
            self._own.clear(
                self._table.partition(stale_id).path for stale_id in self._last_merged
            )
            self._last_merged = merge_ids

    def next_batch(self) -> int:
        """Return the ID following the last written batch, or 0 if there is none."""
        return max(self._batches(), default=-1) + 1

    def superseded(self) -> list[str]:
        """Return the paths of partitions superseded by compaction, for external cleanup."""
        stale_ids = set(self._batches()) - set(_covering_batches(0, self.next_batch()))
        return [self._table.partition(batch_id).path for batch_id in sorted(stale_ids)]

    def _batches(self) -> list[int]:
        return [int(batch_id) for batch_id in self._folder.values("part")]

    def _read(self, batch_ids: list[int]) -> DataFrame:
        return self._table.read_partitions(batch_ids).drop("part")


def _batch_span(batch_id: int) -> int:
    """Return the number of batches covered by this batch's partition."""
    span = 1
    while (batch_id + 1) % (span * _MERGE_EVERY) == 0:
        span *= _MERGE_EVERY
    return span


def _covering_batches(start: int, end: int) -> Iterator[int]:
    """Yield the IDs of the batches whose partitions together cover ``[start, end)``."""
    while end > start:
        yield end - 1
        end -= _batch_span(end - 1)
