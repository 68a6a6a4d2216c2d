"""Single and bulk dashboard queries against a metric store.

The underlying operators accept any set of revisions. This module prunes their input to the day
partitions that each query needs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_set, count_if, lit, posexplode

from tickloom.catalog import (
    BOARD_INTERVALS,
    CHART_INTERVALS,
    DAY_MS,
    METRICS,
    PRICE,
    SERIES_POINTS,
    VOLUME,
    Metric,
    resolve_interval,
    resolve_metric,
)
from tickloom.functions.times import format_utc
from tickloom.operators.changes import change_board, look_back_ms, symbol_changes
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.series import (
    SERIES_KEY,
    chart_points,
    non_empty_buckets,
    has_newer_bar,
    latest_timestamps,
    listed_symbols,
    metric_series,
    recent_revisions,
    series_horizons,
)
from tickloom.session import checkpoint_frame
from tickloom.sources.metric_store import Store


@dataclass(frozen=True)
class Dashboard:
    """Query interface for a metric store. Single-request results are sorted in display order.

    Attributes:
        strict: Whether an unknown metric or interval raises an error. If false, unknown metrics
            fall back to ``volume`` and unknown intervals to ``1m``.
    """

    store: Store
    strict: bool = True

    def symbols(self) -> DataFrame:
        """Return the symbols that can be charted."""
        return listed_symbols(self.store.log(VOLUME)).orderBy("symbol")

    def series(
        self,
        symbol: str,
        metric: str,
        interval: str,
        max_points: int = SERIES_POINTS,
        all_revisions: bool = False,
    ) -> DataFrame:
        """Return the latest time buckets for one chart, oldest first."""
        metrics = [resolve_metric(metric, self.strict)]
        intervals = [resolve_interval(interval, self.strict)]
        series_df = self.series_of(
            symbol, metrics, intervals, max_points, all_revisions
        )
        # The limit drops no rows. It lets Spark sort without sampling for range partitioning.
        return series_df.orderBy("bucket_ms").limit(max_points)

    def chart(
        self, symbol: str, metric: str, interval: str, max_points: int = SERIES_POINTS
    ) -> DataFrame:
        """Return :meth:`series` with the chart title, time labels and ``last_updated``."""
        series_df = self.series(symbol, metric, interval, max_points)
        labelled_df = self._labelled(series_df, [resolve_metric(metric, self.strict)])
        return labelled_df.orderBy("point_no").limit(max_points)

    def latest(self, metric: str, last_seen_ms: int | None = None) -> DataFrame:
        """Return a metric's latest bar timestamp and whether it is newer than ``last_seen_ms``."""
        latest_df = self.all_latest([resolve_metric(metric, self.strict)])
        should_reload = has_newer_bar(col("timestamp_ms"), lit(last_seen_ms))
        return latest_df.withColumn("should_reload", should_reload)

    def changes(
        self,
        interval: str,
        as_of_ms: int | None = None,
        sort_by: Literal["price", "volume"] = "price",
        descending: bool = True,
        all_revisions: bool = False,
    ) -> DataFrame:
        """Rank symbols by change for one interval, by default as of the latest price bar."""
        intervals = [resolve_interval(interval, self.strict)]
        changes_df = self.all_changes(intervals, as_of_ms, all_revisions)
        return change_board(changes_df, f"{sort_by}_change", descending).orderBy(
            "place"
        )

    def all_latest(self, metrics: Sequence[Metric] = METRICS) -> DataFrame:
        """Return each metric's latest bar timestamp from its latest non-empty day partition."""
        return latest_timestamps(
            {metric: self._newest_day(metric) for metric in metrics}
        )

    def all_changes(
        self,
        intervals: Sequence[str] = BOARD_INTERVALS,
        as_of_ms: int | None = None,
        all_revisions: bool = False,
    ) -> DataFrame:
        """Compute changes for several intervals, reading only days in the lookback window."""
        if as_of_ms is None:
            as_of_ms = self.all_latest([PRICE]).first().timestamp_ms or 0
        start_ms = as_of_ms - max(map(look_back_ms, intervals))
        pruned_store = self.store.on_days(
            range(start_ms // DAY_MS, as_of_ms // DAY_MS + 1)
        )
        prices_df = pruned_store.revisions(PRICE)
        volumes_df = pruned_store.revisions(VOLUME)
        return symbol_changes(prices_df, volumes_df, intervals, as_of_ms, all_revisions)

    def series_of(
        self,
        symbol: str | None,
        metrics: Sequence[Metric] = METRICS,
        intervals: Sequence[str] = CHART_INTERVALS,
        max_points: int = SERIES_POINTS,
        all_revisions: bool = False,
    ) -> DataFrame:
        """Return a symbol's series, scanning days newest first until enough buckets are found."""

        def read_revisions(days: list[int]) -> DataFrame:
            return (
                self.store.on_days(days)
                .revisions(*metrics)
                .filter(col("symbol") == symbol)
            )

        days = self.store.days(*metrics)
        num_days = 0
        step = 2
        bucket_counts = Counter()
        while num_days < len(days) and any(
            bucket_counts[metric.name] < max_points for metric in metrics
        ):
            if num_days + step < len(days):
                buckets_df = non_empty_buckets(
                    read_revisions(days[num_days : num_days + step]), intervals
                )
                bucket_counts.update(
                    dict(buckets_df.groupBy("metric").count().collect())
                )
            num_days, step = num_days + step, 2 * step
        return metric_series(
            read_revisions(days[:num_days]), intervals, max_points, all_revisions
        )

    def all_series(
        self,
        intervals: Sequence[str] = CHART_INTERVALS,
        max_points: int = SERIES_POINTS,
        all_revisions: bool = False,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Return the series for all ``(symbol, metric)`` pairs, or only those in ``wanted``.

        A first pass over symbols and timestamps finds the days on which any series has a point.
        Values are then read only from those partitions, and only from each series' start time.
        """
        timestamps_df = self.store.revisions()
        if wanted is not None:
            timestamps_df = timestamps_df.join(
                wanted, ["symbol", "metric"], "left_semi"
            )
        horizons_df = checkpoint_frame(
            series_horizons(timestamps_df, intervals, max_points)
        )
        days_df = horizons_df.select(posexplode("days").alias("number", "day"))
        days, horizon_count = days_df.agg(
            collect_set("day"), count_if(col("number") == 0)
        ).first()
        revisions_df = self.store.on_days(set(days)).revisions()
        revisions_df = revisions_df.filter(
            col("timestamp_ms") >= min(days, default=0) * DAY_MS
        )
        recent_df = recent_revisions(
            revisions_df, broadcast_if_small(horizons_df.drop("days"), horizon_count)
        )
        return metric_series(recent_df, intervals, max_points, all_revisions)

    def charts(self, requests_df: DataFrame) -> DataFrame:
        """Return :meth:`chart` for each distinct supported ``(symbol, metric, interval_name)``."""
        keys_df = broadcast_if_small(
            checkpoint_frame(requests_df.select(*SERIES_KEY).distinct())
        )
        series_df = self.all_series(wanted=keys_df).join(
            keys_df, list(SERIES_KEY), "left_semi"
        )
        return self._labelled(series_df, METRICS)

    def _labelled(self, series_df: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
        last_updated = format_utc("timestamp_ms").alias("last_updated")
        last_updated_df = broadcast(
            self.all_latest(metrics).select("metric", last_updated)
        )
        points_df = chart_points(series_df)
        return points_df.join(last_updated_df, "metric").select(
            *points_df.columns, "last_updated"
        )

    def _newest_day(self, metric: Metric) -> DataFrame:
        for day in self.store.days(metric):
            log_df = self.store.on_days([day]).log(metric)
            # The retention job leaves a day empty if all of its rows had a null symbol.
            if not log_df.isEmpty():
                return log_df
        return self.store.log(metric)
