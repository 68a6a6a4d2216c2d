"""Track late trades per bar.

Spark's watermark drops late rows without reporting which bars they belonged to. This job applies
the same rule explicitly and logs both accepted and dropped totals. Each batch appends only its own
contribution to each bar, so the only state kept between batches is the maximum trade time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.catalog import BAR_KEY, BAR_WIDTH_MS, ALLOWED_LATENESS_MS
from tickloom.functions.numbers import sum_if
from tickloom.functions.times import floor_to
from tickloom.operators.bars import bar_measures
from tickloom.sources.table import Table, batch_log
from tickloom.streaming.runner import StreamJob

_BAR_CONTRIBUTION_SCHEMA = (
    "symbol string, timestamp_ms long, trade_count long, total_trade_volume double, "
    "newest_ms long, too_late boolean"
)


class _LatenessLogWriter:
    """Writes each batch's per-bar contributions, flagging those that arrived too late."""

    def __init__(self, shares: Table, width_ms: int, lateness_ms: int) -> None:
        self._shares = shares
        self._width_ms = width_ms
        self._lateness_ms = lateness_ms
        self._newest_before: dict[int, int] = {}

    def __call__(self, trades: DataFrame, batch_id: int) -> None:
        watermark_ms = self._newest_trade_before(batch_id) - self._lateness_ms
        bar_start = floor_to("trade_time_ms", self._width_ms).alias("timestamp_ms")
        contributions = trades.groupBy("symbol", bar_start).agg(
            *bar_measures(["trade_count", "total_trade_volume"]),
            F.max("trade_time_ms").alias("newest_ms"),
        )
        is_too_late = col("timestamp_ms") + self._width_ms <= watermark_ms
        self._shares.write_sized(
            contributions.withColumn("too_late", is_too_late), batch_id
        )

    def _newest_trade_before(self, batch_id: int) -> int:
        """Return the maximum trade time of the batches before ``batch_id``.

        The value is updated incrementally; the full log is scanned only after a restart.
        """
        cached_max_ms = self._newest_before.get(batch_id - 1)
        if cached_max_ms is None:
            contributions = self._shares.read().filter(col("batch_id") < batch_id)
        else:
            contributions = self._shares.read_partitions([batch_id - 1])
        max_time_ms = max(
            cached_max_ms or 0, contributions.agg(F.max("newest_ms")).first()[0] or 0
        )
        self._newest_before = {batch_id: max_time_ms}
        return max_time_ms


def lateness_job(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    lateness_ms: int = ALLOWED_LATENESS_MS,
    width_ms: int = BAR_WIDTH_MS,
) -> StreamJob:
    """Build a job that logs each batch's contribution to each bar and whether the bar was closed."""
    contribution_log = batch_log(trades.sparkSession, target, _BAR_CONTRIBUTION_SCHEMA)
    projected = trades.select("symbol", "trade_time_ms", "quantity")
    writer = _LatenessLogWriter(contribution_log, width_ms, lateness_ms)
    return StreamJob(projected, writer, checkpoint, contribution_log)


def lateness_totals(shares: DataFrame) -> DataFrame:
    """Aggregate the lateness log into accepted and dropped trade counts and volumes per bar."""
    is_too_late = col("too_late")
    count = col("trade_count")
    volume = col("total_trade_volume")
    return shares.groupBy(*BAR_KEY).agg(
        sum_if(~is_too_late, count).alias("trade_count"),
        sum_if(~is_too_late, volume).alias("total_trade_volume"),
        sum_if(is_too_late, count).alias("dropped_count"),
        sum_if(is_too_late, volume).alias("dropped_volume"),
    )
