"""Helpers for replaying input to streaming jobs and injecting failures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.builders import messages
from tickloom.operators.messages import decode_trades
from tickloom.sources.replay import Replay
from tickloom.streaming.runner import StreamJob


def create_replay_stream(
    spark: SparkSession, base_dir: str, *deliveries: Sequence[bytes | None]
) -> tuple[Replay, DataFrame]:
    """Return a replay of the deliveries and a streaming DataFrame of its decoded trades."""
    replay = Replay(messages(spark, *deliveries), "delivery_no", f"{base_dir}/replay")
    return replay, decode_trades(replay.inbox.stream())


def get_job_paths(base_dir: str) -> tuple[str, str]:
    """Return a job's target and checkpoint paths."""
    return f"{base_dir}/target", f"{base_dir}/checkpoint"


def crash_before_commit(job: StreamJob) -> None:
    """Process one micro-batch in full, then fail before it is committed to the checkpoint."""

    def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.handle(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, handle=process_then_fail).catch_up()


def replay_with_crash(job: StreamJob, replay: Replay, in_batch: int = 1) -> None:
    """Run a full replay with a crash and restart that reprocesses one micro-batch."""
    job.play(replay, portions=in_batch)
    replay.release(1)
    crash_before_commit(job)
    job.catch_up()
    job.play(replay)
