"""Data quality checks for the metric store: cross-log consistency and archive reconciliation."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    explode,
    lit,
    max_by,
    timestamp_millis,
    try_divide,
    when,
)

from tickloom.catalog import BAR_KEY, BAR_WIDTH_MS, HOUR_MS, VOLUME
from tickloom.functions.times import floor_to
from tickloom.operators.bars import trade_bars
from tickloom.operators.revisions import (
    VALUE_KEY,
    Logs,
    current_bars,
    current_values,
    in_period,
    union_all,
    with_bar_date,
    with_symbol,
)
from tickloom.operators.series import latest_timestamps
from tickloom.operators.timeline import total_aggregates

# Relative tolerance for floating-point rounding error when comparing two measures.
_FLOAT_TOLERANCE = 1e-9


def inconsistent_bars(logs: Logs) -> DataFrame:
    """Return the bars that are present in some logs but missing from others.

    The cause is ``lost`` if a log that is missing the bar already has later bars, and ``lagging``
    otherwise.
    """
    latest_ms = dict(latest_timestamps(logs).collect())
    metric_names = [metric.name for metric in logs]
    bar_keys = union_all(
        log.select(*BAR_KEY, lit(metric.name).alias("metric"))
        for metric, log in logs.items()
    )
    presence_flags = [
        bool_or(col("metric") == name).alias(f"in_{name}") for name in metric_names
    ]
    bars = with_symbol(bar_keys).groupBy(*BAR_KEY).agg(*presence_flags)

    in_all_logs = reduce(and_, (col(f"in_{name}") for name in metric_names))
    is_lost = reduce(
        or_,
        (
            ~col(f"in_{name}") & (col("timestamp_ms") < latest_ms[name])
            for name in metric_names
        ),
    )
    cause = when(is_lost, "lost").otherwise("lagging")
    return bars.filter(~in_all_logs).withColumn("cause", cause)


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per wide-format bar and consistency ``rule`` that its measures violate.

    The rules hold for any real set of trades, so this detects bars that are present in every log
    but at different revisions. A rule is skipped if any of its measures is null.
    """
    count = col("trade_count")
    volume = col("total_trade_volume")
    price = col("rolling_avg_price")
    price_range = col("price_range")
    tolerance = _FLOAT_TOLERANCE * F.abs(price)
    violations = {
        "sizes_add_up": F.abs(col("avg_trade_size") * count - volume)
        > _FLOAT_TOLERANCE * F.abs(volume),
        "momentum_is_range": F.abs(col("price_momentum") - price_range) > tolerance,
        "one_trade_has_no_range": (count == 1) & (price_range > tolerance),
        "volatility_within_range": col("price_volatility") > price_range + tolerance,
        "vwap_within_range": F.abs(col("vwap") - price) > price_range + tolerance,
    }
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in violations.items())
    )
    return bars.select(*BAR_KEY, explode(violated_rules).alias("rule")).dropna(
        subset="rule"
    )


def write_lag(revisions: DataFrame, width_ms: int = BAR_WIDTH_MS) -> DataFrame:
    """Compute the store's write latency per metric and hour of bar time.

    ``appear_ms`` is the time from a bar's start to its first write, and ``settle_ms`` the time from
    its end to its last write. The latter is negative if the last write came before the bar ended.
    """
    lag_ms = col("written_ms") - col("timestamp_ms")
    bar_lags = (
        with_symbol(revisions)
        .groupBy(*VALUE_KEY)
        .agg(
            F.min(lag_ms).alias("appear_ms"),
            (F.max(lag_ms) - width_ms).alias("settle_ms"),
        )
    )
    return bar_lags.groupBy(
        "metric", floor_to("timestamp_ms", HOUR_MS).alias("hour_ms")
    ).agg(
        F.count("*").alias("bars"),
        avg("appear_ms").alias("avg_appear_ms"),
        F.max("appear_ms").alias("max_appear_ms"),
        avg("settle_ms").alias("avg_settle_ms"),
        F.max("settle_ms").alias("max_settle_ms"),
    )


def reconcile_counts(volume_log: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile stored trade counts with archived trades over the minutes that both cover.

    The overlapping period is computed first, so rows outside it are never shuffled.
    """
    first_ms, last_ms = _common_period(
        with_symbol(volume_log).select(floor_to("timestamp_ms", BAR_WIDTH_MS)),
        trades.select(floor_to("trade_time_ms", BAR_WIDTH_MS)),
    )
    end_ms = last_ms + BAR_WIDTH_MS
    stored_bars = current_bars({VOLUME: in_period(volume_log, first_ms, end_ms - 1)})
    start = timestamp_millis(lit(first_ms))
    end = timestamp_millis(lit(end_ms))
    trades_in_period = trades.filter(
        (col("trade_time") >= start) & (col("trade_time") < end)
    )
    archive_bars = trade_bars(trades_in_period, measures=["trade_count"])

    actual = col("stored_count")
    expected = col("archive_count")
    status = (
        when(actual.isNull(), "missing")
        .when(expected == 0, "unexpected")
        .when(actual == expected, "equal")
        .when(actual < expected, "short")
        .otherwise("over")
    )
    return (
        stored_bars.select(*BAR_KEY, col("trade_count").alias("stored_count"))
        .join(
            archive_bars.withColumnRenamed("trade_count", "archive_count"),
            list(BAR_KEY),
            "full",
        )
        .fillna({"archive_count": 0})
        .withColumn("status", status)
    )


def _common_period(*time_dfs: DataFrame) -> tuple[int, int]:
    """Intersect the time ranges of single-column DataFrames; end < start means no overlap."""
    ranges = union_all(
        df.toDF("ms").agg(F.min("ms"), F.max("ms")) for df in time_dfs
    ).collect()
    starts, ends = zip(*ranges)
    return (0, -BAR_WIDTH_MS) if None in starts else (max(starts), min(ends))


def retention_summary(
    before: DataFrame, history: DataFrame, recent: DataFrame
) -> DataFrame:
    """Summarize a retention run per metric, symbol and day.

    Reports how many revisions were moved to history, kept in the log or deleted, along with the
    count and average value of the current bars.
    """
    sources = {"rows_before": before, "history_rows": history, "log_rows": recent}
    tagged_dfs = [
        df.select(*VALUE_KEY, lit(1).alias(name)) for name, df in sources.items()
    ]
    tagged_dfs.append(
        current_values(history.unionByName(recent)).withColumn("bars", lit(1))
    )
    deleted_count = (
        F.count("rows_before") - F.count("history_rows") - F.count("log_rows")
    )
    grouped = with_bar_date(union_all(tagged_dfs)).groupBy(
        "metric", "symbol", "bar_date"
    )
    return grouped.agg(
        F.count("history_rows").alias("history_rows"),
        F.count("log_rows").alias("log_rows"),
        deleted_count.alias("deleted_rows"),
        F.count("bars").alias("bars"),
        avg("value").alias("avg_value"),
    )


def revision_bias(revisions: DataFrame) -> DataFrame:
    """Count revisions per metric and symbol, and show how superseded ones bias the average."""
    sum_exprs = total_aggregates({"log_rows": F.sum, "total": F.sum, "counted": F.sum})
    batch_stats = (
        with_symbol(revisions)
        .groupBy(*VALUE_KEY, "batch_id")
        .agg(
            F.count("*").alias("log_rows"),
            F.sum("value").alias("total"),
            F.count("value").alias("counted"),
            max_by("value", "record_id").alias("value"),
        )
    )
    bar_stats = batch_stats.groupBy(*VALUE_KEY).agg(
        *sum_exprs,
        F.count("*").alias("batches"),
        max_by("value", "batch_id").alias("value"),
    )
    return bar_stats.groupBy("metric", "symbol").agg(
        F.sum("log_rows").alias("log_rows"),
        F.count("*").alias("bars"),
        (F.sum("log_rows") - F.sum("batches")).alias("repeated_writes"),
        F.max("log_rows").alias("max_revisions"),
        try_divide(F.sum("total"), F.sum("counted")).alias("avg_all"),
        avg("value").alias("avg_current"),
    )
