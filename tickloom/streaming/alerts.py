"""Alerts on sharp price moves.

A bar's *base* is the earliest bar for the same symbol in the preceding lookback window. A late
trade can revise either bar, so an alert can be raised, updated or retracted while they are open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, first, lit, max_by, struct, when

from tickloom.catalog import BAR_KEY, MINUTE_MS
from tickloom.functions.display import change_direction
from tickloom.functions.numbers import round_for_comparison, percent_change
from tickloom.operators.timeline import over_nearby_bars
from tickloom.session import cached
from tickloom.sources.change_log import ChangeLog
from tickloom.sources.files import Folder
from tickloom.streaming.bars import MINUTE_BARS, WindowConfig
from tickloom.streaming.carried import VersionedStateTable
from tickloom.streaming.runner import StreamJob

_RECENT_SCHEMA = "symbol string, timestamp_ms long, price double, raised boolean"
_ALERT_SCHEMA = (
    "symbol string, timestamp_ms long, base_ms long, price_change double, raised boolean, "
    "batch_id long"
)


def alerts_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the alerts table, with at most one per bar. Read it with :func:`standing_alerts`."""
    return ChangeLog(spark, path, _ALERT_SCHEMA, _get_latest_alert_states)


def alerts_job(
    trades: DataFrame,
    target: str,
    checkpoint: str,
    threshold_percent: float = 1.0,
    lookback_ms: int = 10 * MINUTE_MS,
    window_config: WindowConfig = MINUTE_BARS,
) -> StreamJob:
    """Build a streaming job that maintains the :func:`alerts_table` at ``target``.

    Each micro-batch writes only changed alerts, and retains only open bars and their candidate
    base bars as state for the next batch.
    """
    spark = trades.sparkSession
    alerts = alerts_table(spark, target)
    batch_offset = Folder(spark, checkpoint).settled_number(
        "first_batch", alerts.next_batch
    )
    state = VersionedStateTable(spark, f"{checkpoint}/recent_bars", _RECENT_SCHEMA)
    retention_ms = window_config.lateness_ms + window_config.width_ms + lookback_ms

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_batch_id = batch_offset + batch_id
        bars = _merge_revised_bars(state.before(batch_id), batch_df)
        with cached(
            _evaluate_alerts(bars, threshold_percent, lookback_ms)
        ) as evaluated_df:
            # This consumes the entire batch even on a retry, as stateful streaming requires.
            latest_ms = evaluated_df.agg(F.max("timestamp_ms")).first()[0] or 0
            changes = evaluated_df.filter(
                col("affected") & (col("raised") | col("was_raised"))
            )
            alerts.append(
                changes.withColumn("batch_id", lit(log_batch_id).cast("long")),
                log_batch_id,
            )
            state.save(
                evaluated_df.filter(col("timestamp_ms") >= latest_ms - retention_ms),
                batch_id,
            )

    prices = window_config.aggregate(trades, [avg("price").alias("price")])
    return StreamJob(prices, process_batch, checkpoint)


def standing_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts in the job's table that have not been retracted."""
    direction = change_direction(col("price_change")).alias("direction")
    return alerts.filter("raised").select(
        *BAR_KEY, "base_ms", "price_change", direction
    )


def _get_latest_alert_states(changes: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*changes.columns), "batch_id").alias("newest")
    return changes.groupBy(*BAR_KEY).agg(latest_row).select("newest.*")


def _merge_revised_bars(state_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    combined_df = revised_df.withColumns(
        {"raised": lit(False), "revised": lit(True)}
    ).unionByName(state_df.withColumn("revised", lit(False)))
    return combined_df.groupBy(*BAR_KEY).agg(
        max_by("price", "revised").alias("price"),
        bool_or("revised").alias("revised"),
        bool_or("raised").alias("was_raised"),
    )


def _evaluate_alerts(
    bars: DataFrame, threshold_percent: float, lookback_ms: int
) -> DataFrame:
    """Re-evaluate bars ``affected`` by a revision in their lookback; others keep their status."""

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rangeBetween(-lookback_ms, -1)
        return {
            "base_ms": first("timestamp_ms").over(lookback_window),
            "price_change": percent_change(
                first("price").over(lookback_window), col("price")
            ),
            "affected": bool_or("revised").over(window.rangeBetween(-lookback_ms, 0)),
        }

    meets_threshold = (
        F.abs(round_for_comparison(col("price_change"))) >= threshold_percent
    ).eqNullSafe(True)
    is_raised = when(col("affected"), meets_threshold).otherwise(col("was_raised"))
    return over_nearby_bars(
        bars, build_lookback_columns, before_ms=lookback_ms
    ).withColumn("raised", is_raised)
