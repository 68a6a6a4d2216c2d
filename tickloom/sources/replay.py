"""Replay a recorded table as a stream, batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.sources.files import Folder
from tickloom.sources.table import Table, schema_ddl


class Replay:
    """Replays a recording in its original arrival order to reproduce late data and revisions.

    The recording is staged once, without a shuffle, partitioned by the integer column
    ``batch_col``. Releasing a batch moves its partition into ``inbox``, the job's streaming source.
    A batch can contain any number of files, so it is read in parallel like any other input.
    """

    def __init__(self, recording: DataFrame, batch_col: str, folder: str) -> None:
        spark = recording.sparkSession
        schema = schema_ddl(
            recording.select(*recording.drop(batch_col).columns, batch_col)
        )
        self.inbox = Table(spark, f"{folder}/inbox", schema, (batch_col,)).create()
        self._portion = batch_col
        self._staged = Folder(spark, f"{folder}/waiting")
        Table(spark, self._staged.path, schema, (batch_col,)).append(recording)
        self.waiting = sorted(map(int, self._staged.values(batch_col)))

    def release(self, count: int | None = None) -> None:
        """Move the next ``count`` batches into the inbox (default: all pending batches)."""
        inbox = Folder(self.inbox.spark, self.inbox.path)
        for batch_id in self.waiting[:count]:
            partition_name = f"{self._portion}={batch_id}"
            self._staged.child(partition_name).move_to(inbox.child(partition_name))
            self.waiting.remove(batch_id)
