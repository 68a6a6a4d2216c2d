"""Chart queries: listed symbols, resampled time series and data freshness."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    desc,
    lit,
    row_number,
    try_divide,
)

from tickloom.catalog import (
    CHART_INTERVALS,
    DAY_MS,
    INTERVALS,
    MINUTE_MS,
    SERIES_POINTS,
)
from tickloom.functions.display import chart_title
from tickloom.functions.times import explode_intervals, floor_div, floor_to, format_utc
from tickloom.operators.revisions import Logs, current_values, union_all, with_symbol
from tickloom.operators.timeline import Totals, total_aggregates

SERIES_KEY = ("symbol", "metric", "interval_name")
BUCKET_VALUES = ("avg_value", "max_value", "min_value")

# Partial aggregates used to compute a bucket's mean, maximum and minimum.
VALUE_TOTALS: Totals = {
    "total": F.sum,
    "counted": F.sum,
    "max_value": F.max,
    "min_value": F.min,
}


def listed_symbols(log: DataFrame) -> DataFrame:
    """Return the distinct symbols that have a bar in the log."""
    return with_symbol(log).select("symbol").distinct()


def latest_timestamps(logs: Logs) -> DataFrame:
    """Return the latest bar timestamp of each log, or null if the log is empty."""
    return union_all(
        log.select(
            lit(metric.name).alias("metric"),
            F.max("timestamp_ms").alias("timestamp_ms"),
        )
        for metric, log in logs.items()
    )


def has_newer_bar(latest_ms: Column, last_seen_ms: Column) -> Column:
    """Check for a bar newer than the caller last saw. Revisions of existing bars do not count."""
    return latest_ms.isNotNull() & (last_seen_ms.isNull() | (last_seen_ms < latest_ms))


def as_totals(values: DataFrame) -> DataFrame:
    """Replace each ``value`` with its single-row partial aggregates (:data:`VALUE_TOTALS`)."""
    value = col("value")
    non_null_count = value.isNotNull().cast("long")
    totals = {
        "total": value,
        "counted": non_null_count,
        "max_value": value,
        "min_value": value,
    }
    return values.withColumns(totals).drop("value")


def with_average(totals: DataFrame) -> DataFrame:
    """Finalize :data:`VALUE_TOTALS` into :data:`BUCKET_VALUES`."""
    return totals.withColumn("avg_value", try_divide("total", "counted")).drop(
        "total", "counted"
    )


def group_by_bucket(bars: DataFrame, intervals: Iterable[str]) -> GroupedData:
    """Group bars by series, ``day_ms`` and ``bucket_ms``.

    Every interval divides a day evenly, so bars are shuffled once, by day, before being exploded
    into one row per interval.
    """
    return (
        bars.withColumn("day_ms", floor_to("timestamp_ms", DAY_MS))
        .repartition("symbol", "metric", "day_ms")
        .select("*", explode_intervals(intervals))
        .withColumn("bucket_ms", floor_to("timestamp_ms", col("width_ms")))
        .groupBy(*SERIES_KEY, "day_ms", "bucket_ms")
    )


def rebucket(values: DataFrame, intervals: Iterable[str]) -> DataFrame:
    """Resample bars into buckets with a ``bars`` count and the mean, maximum and minimum value.

    This matches what charts display: volume is averaged rather than summed, VWAP is not
    reweighted, and gaps are not filled.
    """
    buckets = group_by_bucket(values, intervals).agg(
        count("*").alias("bars"),
        avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
    )
    return buckets.drop("day_ms")


def rebucket_revisions(revisions: DataFrame, intervals: Iterable[str]) -> DataFrame:
    """Like :func:`rebucket`, but aggregate all stored revisions, including superseded ones."""
    agg_exprs = total_aggregates({**VALUE_TOTALS, "revisions": F.sum})
    minute = floor_to("timestamp_ms", MINUTE_MS).alias("timestamp_ms")
    partials = as_totals(with_symbol(revisions)).withColumn("revisions", lit(1))
    minute_totals = partials.groupBy("symbol", "metric", minute).agg(*agg_exprs)
    buckets = with_average(group_by_bucket(minute_totals, intervals).agg(*agg_exprs))
    return buckets.select(*SERIES_KEY, "bucket_ms", "revisions", *BUCKET_VALUES)


def newest_points(buckets: DataFrame, points: int = SERIES_POINTS) -> DataFrame:
    """Keep the latest ``points`` buckets per series, numbered chronologically as ``point_no``.

    Spark applies the limit within each task first, which avoids reshuffling the full history.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    ranked = buckets.withColumn(
        "age", row_number().over(series_window.orderBy(desc("bucket_ms")))
    )
    point_no = row_number().over(series_window.orderBy("bucket_ms")).alias("point_no")
    value_cols = buckets.drop(*SERIES_KEY, "bucket_ms").columns
    return ranked.filter(col("age") <= points).select(
        *SERIES_KEY, "bucket_ms", point_no, *value_cols
    )


def non_empty_buckets(revisions: DataFrame, intervals: Iterable[str]) -> DataFrame:
    """Return ``(symbol, metric, bucket_ms)`` for each non-empty bucket of the longest interval."""
    bucket = floor_to("timestamp_ms", max(INTERVALS[name] for name in intervals))
    return (
        with_symbol(revisions)
        .select("symbol", "metric", bucket.alias("bucket_ms"))
        .distinct()
    )


def series_horizons(
    revisions: DataFrame, intervals: Iterable[str], points: int
) -> DataFrame:
    """Return the ``first_ms`` and ``days`` needed for the latest points of each symbol and metric.

    Shorter buckets nest inside longer ones, so the longest interval determines the lookback.
    """
    recency_window = Window.partitionBy("symbol", "metric").orderBy(desc("bucket_ms"))
    ranked = non_empty_buckets(revisions, intervals).withColumn(
        "age", row_number().over(recency_window)
    )
    days = collect_set(floor_div("bucket_ms", DAY_MS)).alias("days")
    latest_buckets = ranked.filter(col("age") <= points).groupBy("symbol", "metric")
    return latest_buckets.agg(F.min("bucket_ms").alias("first_ms"), days)


def recent_revisions(revisions: DataFrame, horizons: DataFrame) -> DataFrame:
    """Keep revisions at or after the :func:`series_horizons` cutoff for their symbol and metric."""
    joined = revisions.join(horizons, ["symbol", "metric"])
    return joined.filter(col("timestamp_ms") >= col("first_ms")).select(
        *revisions.columns
    )


def metric_series(
    revisions: DataFrame,
    intervals: Iterable[str] = CHART_INTERVALS,
    points: int = SERIES_POINTS,
    all_revisions: bool = False,
) -> DataFrame:
    """Return the latest points for each symbol and metric in ``revisions``.

    Only current bars are used by default. Setting ``all_revisions`` adds a ``revisions`` count and
    includes superseded revisions, whose partial totals bias the averages.
    """
    if all_revisions:
        return newest_points(rebucket_revisions(revisions, intervals), points)
    return newest_points(
        rebucket(current_values(revisions), intervals).drop("bars"), points
    )


def chart_points(series: DataFrame) -> DataFrame:
    """Format series points for display with a chart title and a UTC time label."""
    return series.select(
        *SERIES_KEY,
        "point_no",
        chart_title(*map(col, SERIES_KEY)).alias("title"),
        format_utc("bucket_ms").alias("time_label"),
        *BUCKET_VALUES,
    )
