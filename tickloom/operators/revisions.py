"""Deduplicate bar revision logs into current bars.

A bar's *current* revision is the one with the highest ``batch_id``, then ``record_id``. NaN and
infinite measures are treated as null, with no fallback to an older revision. Rows with a null
symbol are ignored. Revisions are selected by aggregation, so a frequently revised bar is reduced
to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tickloom.catalog import BAR_KEY, Metric
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import utc_date

Logs = Mapping[Metric, DataFrame]

VALUE_KEY = ("metric", *BAR_KEY)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def revision_order() -> Column:
    """Return the sort key that orders a bar's revisions from oldest to latest."""
    return struct("batch_id", "record_id")


def metric_values(logs: Logs) -> DataFrame:
    """Union the logs into *revisions*: rows with the metric name and its charted ``value``."""
    return union_all(
        log.select(
            lit(metric.name).alias("metric"),
            *BAR_KEY,
            finite_or_null(col(metric.value)).alias("value"),
            "batch_id",
            "record_id",
            "written_ms",
            "bar_date",
        )
        for metric, log in logs.items()
    )


def with_symbol(df: DataFrame) -> DataFrame:
    """Drop rows with a null symbol."""
    return df.filter(col("symbol").isNotNull())


def with_bar_date(bars: DataFrame) -> DataFrame:
    """Add each bar's UTC date as ``bar_date``."""
    return bars.withColumn("bar_date", utc_date("timestamp_ms"))


def in_period(
    revisions: DataFrame, start_ms: int | None, end_ms: int | None
) -> DataFrame:
    """Filter revisions to bars in ``[start_ms, end_ms]``. A ``None`` bound matches no rows.

    The bounds are pushed down to the scan for partition pruning and row group skipping.
    """
    start = lit(start_ms).cast("long")
    end = lit(end_ms).cast("long")
    bar_date = col("bar_date")
    partition_filter = bar_date.isNull() | bar_date.between(
        utc_date(start), utc_date(end)
    )
    return revisions.filter(col("timestamp_ms").between(start, end) & partition_filter)


def newest_bar_ms(revisions: DataFrame) -> int | None:
    """Collect the latest bar timestamp so that downstream filters can use it as a literal."""
    return revisions.agg(F.max("timestamp_ms")).first()[0]


def current_values(revisions: DataFrame) -> DataFrame:
    """Return the current ``value`` for each bar and metric."""
    # The timestamp comes first because Spark sorts by the grouping key, and it compares fastest.
    by_bar = with_symbol(revisions).groupBy("timestamp_ms", "symbol", "metric")
    return by_bar.agg(max_by("value", revision_order()).alias("value")).select(
        *VALUE_KEY, "value"
    )


def current_revisions(revisions: DataFrame) -> DataFrame:
    """Like :func:`current_values`, but keep the ids for comparison with later revisions."""
    by_bar = with_symbol(revisions).groupBy("timestamp_ms", "symbol", "metric")
    latest = F.max(struct("batch_id", "record_id", "value")).alias("newest")
    return by_bar.agg(latest).select(*VALUE_KEY, "newest.*")


def current_bars(logs: Logs) -> DataFrame:
    """Return one wide row per bar with the current measures from all logs, using one shuffle.

    The current revision is selected per log. If a log has no row for a bar, its measures are null.
    """
    unioned = union_all(
        log.select(*BAR_KEY, _revision(metric).alias(metric.name))
        for metric, log in logs.items()
    )
    latest_revisions = [F.max(metric.name).alias(metric.name) for metric in logs]
    measures = [
        f"{metric.name}.{measure}" for metric in logs for measure in metric.measures
    ]
    bars = with_symbol(unioned).groupBy("timestamp_ms", "symbol").agg(*latest_revisions)
    return bars.select(*BAR_KEY, *measures)


def latest_rows_per_key(log: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest row for each key. Assumes each batch appends at most one row per key."""
    values = struct(*log.drop(*key_cols, "batch_id").columns)
    latest = log.groupBy(*key_cols).agg(max_by(values, "batch_id").alias("newest"))
    return latest.select(*key_cols, "newest.*")


def _revision(metric: Metric) -> Column:
    measures = [
        finite_or_null(col(measure)).alias(measure) for measure in metric.measures
    ]
    return struct("batch_id", "record_id", *measures)
