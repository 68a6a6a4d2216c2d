"""Run streaming jobs live, over all available input, or against a replay."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.catalog import TRIGGER_INTERVAL_MS
from tickloom.functions.times import format_duration
from tickloom.session import configured
from tickloom.sources.files import Folder
from tickloom.sources.replay import Replay
from tickloom.sources.table import Table, batch_log, schema_ddl

BatchHandler = Callable[[DataFrame, int], None]
OutputMode = Literal["update", "append"]

# By default Spark filters late rows using the previous batch's watermark, so that event-time
# aggregations can be chained. With this disabled, a new watermark applies from the very next batch.
_ALLOW_MULTIPLE_STATEFUL_OPS_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
_NO_DATA_MICRO_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_CHECKPOINT_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

_POLL_SECONDS = 0.1


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start.

    Attributes:
        rows: The streaming DataFrame to process.
        handle: The ``foreachBatch`` handler, called with each micro-batch and its id. After a
            failure the last batch is retried with the same id and rows.
        checkpoint: A directory on shared storage for progress and state. A job restarted with the
            same checkpoint resumes where it stopped.
        output: The job's output table, if it has exactly one.
        mode: The output mode. ``update`` emits an aggregate whenever it changes; ``append`` emits
            it once, after the watermark has passed it.
    """

    rows: DataFrame
    handle: BatchHandler
    checkpoint: str
    output: Table | None = None
    mode: OutputMode = "update"

    @classmethod
    def to_log(
        cls, df: DataFrame, target: str, checkpoint: str, mode: OutputMode = "update"
    ) -> StreamJob:
        """Build a job that writes each batch to an append-only log at ``target``."""
        log_table = batch_log(df.sparkSession, target, schema_ddl(df))
        return cls(df, log_table.write_sized, checkpoint, log_table, mode)

    def start(self, trigger_ms: int = TRIGGER_INTERVAL_MS) -> StreamingQuery:
        """Run a batch every ``trigger_ms`` in the background, until the query is stopped."""
        return self._start(processingTime=format_duration(trigger_ms))

    def catch_up(self) -> StreamingQuery:
        """Process all available input and return the terminated query."""
        with _stop_on_exit(self._start(availableNow=True)) as query:
            query.awaitTermination()
        return query

    def play(self, *replays: Replay, portions: int | None = None) -> StreamingQuery:
        """Process the next ``portions`` chunks of each replay (all by default), one per batch.

        Each chunk is released before the previous batch's handler returns, so the job never reads
        a partial chunk, even on a file system without atomic directory renames.
        """
        remaining = (
            max(len(replay.waiting) for replay in replays)
            if portions is None
            else portions
        )

        def release_next() -> None:
            nonlocal remaining
            if remaining > 0:
                remaining -= 1
                for replay in replays:
                    replay.release(1)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.handle(batch_df, batch_id)
            release_next()

        release_next()
        with _stop_on_exit(
            replace(self, handle=process_batch).start(trigger_ms=0)
        ) as query:
            query.processAllAvailable()
        return query

    def play_live(
        self, replay: Replay, num_releases: int, trigger_ms: int = TRIGGER_INTERVAL_MS
    ) -> None:
        """Replay the remaining chunks in up to ``num_releases`` groups on a processing-time trigger.

        Some input must be available at the start. One group is then released after each batch, and
        the job stops once the batch containing the last group is committed.
        """
        chunks_per_release = math.ceil(len(replay.waiting) / num_releases)
        last_batch_id = math.inf

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_batch_id
            self.handle(batch_df, batch_id)
            if not replay.waiting:
                last_batch_id = batch_id
            replay.release(chunks_per_release)

        def is_finished(query: StreamingQuery) -> bool:
            return (
                last_batch_id < math.inf
                and commits_dir.child(str(last_batch_id)).exists()
            )

        commits_dir = Folder(self.rows.sparkSession, f"{self.checkpoint}/commits")
        if chunks_per_release:
            run_live(
                [replace(self, handle=process_batch)], trigger_ms, until=is_finished
            )

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        self._check_output_is_ours()
        writer = self.rows.writeStream.outputMode(self.mode).foreachBatch(self.handle)
        # The query copies the session config at startup, so it keeps these temporary overrides.
        with configured(self.rows.sparkSession, self._settings()):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _check_output_is_ours(self) -> None:
        """Raise if the checkpoint is new but the output table already contains batches.

        Batch ids restart at 0 with a new checkpoint and would collide with the stored ones.
        """
        spark = self.rows.sparkSession
        if self.output is None or Folder(spark, f"{self.checkpoint}/offsets").exists():
            return
        if Folder(spark, self.output.path).find("*=*"):
            raise ValueError(
                f"{self.output.path} holds batches of a job with another checkpoint"
            )

    def _settings(self) -> dict[str, str]:
        spark = self.rows.sparkSession
        settings = {
            _ALLOW_MULTIPLE_STATEFUL_OPS_KEY: "false",
            _NO_DATA_MICRO_BATCHES_KEY: str(self.mode == "append"),
            # Default to RocksDB: a long backlog opens more bars at once than would fit on the heap.
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_STATE_STORE_PROVIDER
            ),
            _CHANGELOG_CHECKPOINTING_KEY: spark.conf.get(
                _CHANGELOG_CHECKPOINTING_KEY, "true"
            ),
        }
        if Folder(spark, self.checkpoint).is_local():
            # On a local file system, Spark's default manager spawns a process for each file rename.
            settings[_CHECKPOINT_FILE_MANAGER_KEY] = spark.conf.get(
                _CHECKPOINT_FILE_MANAGER_KEY, _FILESYSTEM_CHECKPOINT_FILE_MANAGER
            )
        return settings


def run_live(
    jobs: Sequence[StreamJob],
    trigger_ms: int = TRIGGER_INTERVAL_MS,
    until: Callable[[StreamingQuery], bool] = lambda query: False,
) -> None:
    """Run jobs concurrently until one terminates or ``until`` is true for all, then stop them.

    If a job fails, its exception is re-raised. An interrupted batch is retried on restart.
    """
    with ExitStack() as stack:
        queries = [
            stack.enter_context(_stop_on_exit(job.start(trigger_ms))) for job in jobs
        ]
        while all(query.isActive for query in queries) and not all(map(until, queries)):
            time.sleep(_POLL_SECONDS)
        for query in queries:
            if error := query.exception():
                raise error


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()
