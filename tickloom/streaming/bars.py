"""Aggregate a stream of trades into bars.

A single watermark, shared by all symbols, trails the latest trade time by the allowed lateness. A
late trade updates its bar until the watermark reaches the end of the bar. The bar then closes: its
state is evicted and any further trades for it are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tickloom.catalog import (
    BAR_WIDTH_MS,
    ALLOWED_LATENESS_MS,
    MEASURES,
    MESSAGE_KEY,
    METRICS,
    TRADE_KEY,
    Metric,
)
from tickloom.functions.times import format_duration
from tickloom.operators.bars import bar_measures, metric_rows, windowed_bars
from tickloom.session import run_concurrently
from tickloom.sources.metric_store import MetricWriter
from tickloom.sources.table import well_sized
from tickloom.streaming.runner import StreamJob


@dataclass(frozen=True)
class WindowConfig:
    """Window and watermark settings for aggregating a stream into bars.

    Attributes:
        width_ms: The duration of a bar.
        lateness_ms: How long a bar stays open after its end, in event time.
        slide_ms: The slide interval for sliding windows; ``None`` for tumbling windows.
        drop_repeats: Drop duplicate trades that arrive within the allowed lateness. Ids are kept
            in Spark's state store, so the cost of a batch does not depend on how many are stored.
            However, all duplicates of a trade are shuffled to one task, and the row kept within a
            batch is nondeterministic. :mod:`tickloom.streaming.sightings` avoids both problems
            and retains ids for longer.
    """

    width_ms: int = BAR_WIDTH_MS
    lateness_ms: int = ALLOWED_LATENESS_MS
    slide_ms: int | None = None
    drop_repeats: bool = False

    def aggregate(self, trades: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
        """Apply the watermark, optionally deduplicate, and compute ``aggregates`` per bar."""
        watermarked = trades.withWatermark(
            "trade_time", format_duration(self.lateness_ms)
        )
        if self.drop_repeats:
            # Trades without an id can only be deduplicated by their message key.
            fallback_key = when(col("trade_id").isNull(), struct(*MESSAGE_KEY))
            keyed = watermarked.withColumn("message", fallback_key)
            watermarked = keyed.dropDuplicatesWithinWatermark([*TRADE_KEY, "message"])
        return windowed_bars(watermarked, aggregates, self.width_ms, self.slide_ms)


MINUTE_BARS = WindowConfig()


def metrics_job(
    trades: DataFrame,
    writer: MetricWriter,
    checkpoint: str,
    metrics: Sequence[Metric] = METRICS,
    windows: WindowConfig = MINUTE_BARS,
) -> StreamJob:
    """Build a job that appends each batch's updated bars to the tables of ``metrics``.

    The metrics share one read, one shuffle and one state store, so their tables advance together
    and any failed write fails the job. To restart a metric independently, run it in a separate
    job with its own checkpoint.
    """

    def write_tables(bars: DataFrame, batch_id: int) -> None:
        write_metrics(bars, writer, batch_id, metrics)

    measures = bar_measures(name for metric in metrics for name in metric.measures)
    return StreamJob(windows.aggregate(trades, measures), write_tables, checkpoint)


def write_metrics(
    bars: DataFrame,
    writer: MetricWriter,
    batch_id: int,
    metrics: Sequence[Metric] = METRICS,
) -> None:
    """Write a batch of wide-format bars to the tables of ``metrics``, minimising the file count."""
    with well_sized(bars, "timestamp_ms", "symbol") as sized_bars:
        if sized_bars is not None:
            run_concurrently(
                bars.sparkSession,
                lambda metric: writer(
                    metric, metric_rows(sized_bars, metric), batch_id
                ),
                metrics,
            )


def revisions_job(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    measures: Sequence[str] = MEASURES,
    windows: WindowConfig = MINUTE_BARS,
) -> StreamJob:
    """Build a job that logs the running totals and latest delivery number of each updated bar."""
    latest_delivery = F.max("delivery_no").alias("delivery_no")
    bars = windows.aggregate(trades, [*bar_measures(measures), latest_delivery])
    return StreamJob.to_log(bars, target, checkpoint)


def closed_bars_job(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    measures: Sequence[str] = MEASURES,
    windows: WindowConfig = MINUTE_BARS,
) -> StreamJob:
    """Build a job that appends each closed bar once, for readers that cannot handle revisions."""
    bars = windows.aggregate(trades, bar_measures(measures))
    return StreamJob.to_log(bars, target, checkpoint, mode="append")
