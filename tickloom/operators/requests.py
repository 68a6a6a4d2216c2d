"""Answer logged freshness polls and change requests in bulk, each as of its request time.

Joining requests to all bars visible to them would cost O(requests * bars). Instead, requests are
first deduplicated into distinct queries, and bars are reduced to what those queries need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tickloom.catalog import (
    FALLBACK_INTERVAL,
    FALLBACK_METRIC,
    HOUR_MS,
    INTERVALS,
    METRICS,
    MINUTE_MS,
)
from tickloom.functions.numbers import percent_change, sum_if
from tickloom.functions.times import floor_to, interval_width
from tickloom.operators.changes import LOOK_BACK_WIDTHS, look_back_ms
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.revisions import current_values
from tickloom.operators.series import has_newer_bar
from tickloom.operators.timeline import over_nearby_bars, totals_as_of
from tickloom.session import checkpoint_frame

_METRIC_NAMES = [metric.name for metric in METRICS]
_LONGEST_LOOK_BACK_MS = max(map(look_back_ms, INTERVALS))


def resolve_requests(requests: DataFrame, route: str) -> DataFrame:
    """Filter requests to one route and replace unknown metrics and intervals with the fallbacks."""

    def apply_fallback(col_name: str, allowed: list[str], fallback: str) -> Column:
        return when(col(col_name).isin(allowed), col(col_name)).otherwise(fallback)

    return requests.filter(col("route") == route).withColumns(
        {
            "metric": apply_fallback("metric", _METRIC_NAMES, FALLBACK_METRIC),
            "interval_name": apply_fallback(
                "interval_name", list(INTERVALS), FALLBACK_INTERVAL
            ),
        }
    )


def count_invalid_requests(requests: DataFrame, symbols: DataFrame) -> DataFrame:
    """Count total requests and requests with unknown parameters, per route and hour.

    Such requests fail silently: the caller gets a fallback or an empty chart instead of an error.
    """
    route = col("route")

    def count_unknown(col_name: str, allowed: list[str], *routes: str) -> Column:
        return count_if(
            route.isin(*routes) & ~col(col_name).isin(allowed).eqNullSafe(True)
        )

    hour = floor_to("requested_ms", HOUR_MS).alias("hour_ms")
    symbol_counts = requests.groupBy(route, hour, "symbol").agg(
        count("*").alias("requests"),
        count_unknown("metric", _METRIC_NAMES, "data", "latest").alias(
            "unknown_metrics"
        ),
        count_unknown("interval_name", list(INTERVALS), "data", "changes").alias(
            "unknown_intervals"
        ),
    )
    is_unlisted = (route == "data") & col("listed").isNull()
    return (
        symbol_counts.join(symbols.withColumn("listed", lit(True)), "symbol", "left")
        .groupBy(route, "hour_ms")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("requests", "unknown_metrics", "unknown_intervals")
            ),
            sum_if(is_unlisted, col("requests")).alias("unknown_symbols"),
        )
    )


def answer_polls(requests: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest bar time stored as of each ``latest`` request, and whether to reload."""
    writes = revisions.select(
        "metric",
        col("written_ms").alias("requested_ms"),
        col("timestamp_ms").alias("latest_ms"),
    )
    polls = resolve_requests(requests, "latest")
    return totals_as_of(
        polls, writes, ["metric"], "requested_ms", {"latest_ms": F.max}
    ).select(
        "request_id",
        col("metric").alias("served_metric"),
        "latest_ms",
        has_newer_bar(col("latest_ms"), col("last_seen_ms")).alias("should_reload"),
    )


def answer_change_requests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return symbol, gainer and loser counts and the top gainer for each ``changes`` request."""
    resolved = resolve_requests(requests, "changes").withColumn(
        "to_ms", _canonical_request_time(prices)
    )
    duration_ms = LOOK_BACK_WIDTHS * interval_width(col("interval_name"))
    resolved = resolved.withColumn("from_ms", col("to_ms") - duration_ms)

    change = col("change")
    top_gainer = F.min(
        when(change.isNotNull(), struct((-change).alias("loss"), "symbol", change))
    )
    lookback_ranges = resolved.select("from_ms", "to_ms").distinct()
    change_stats = checkpoint_frame(
        _price_changes(lookback_ranges, current_values(prices))
        .groupBy("from_ms", "to_ms")
        .agg(
            count("*").alias("symbols"),
            count_if(change >= 0).alias("gainers"),
            count_if(change < 0).alias("losers"),
            top_gainer.alias("top"),
        )
    )
    return resolved.join(
        broadcast_if_small(change_stats), ["from_ms", "to_ms"], "left"
    ).select(
        "request_id",
        col("interval_name").alias("served_interval"),
        *(coalesce(c, lit(0)).alias(c) for c in ("symbols", "gainers", "losers")),
        col("top.symbol").alias("top_symbol"),
        col("top.change").alias("top_change"),
    )


def _canonical_request_time(prices: DataFrame) -> Column:
    """Normalize ``requested_ms`` so that requests covering the same bars can be deduplicated.

    Bars start on the minute, so all later timestamps within a minute are equivalent. If some bars
    are not minute-aligned, only timestamps past the largest offset are merged.
    """
    max_offset_ms = prices.agg(F.max(pmod("timestamp_ms", lit(MINUTE_MS)))).scalar()
    return least(
        "requested_ms", floor_to("requested_ms", MINUTE_MS) + max_offset_ms + 1
    )


def _price_changes(lookback_ranges: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each symbol's ``change`` per lookback range from only its first and last bars.

    A bar is the first in ranges that start after the previous bar, and the last in ranges that end
    before the next bar. Both are found with equi-joins on the minute.
    """
    bar_time = col("timestamp_ms")

    def compute_bounds(window: WindowSpec) -> dict[str, Column]:
        return {
            "since_ms": greatest(
                lag(bar_time).over(window) + 1, bar_time - _LONGEST_LOOK_BACK_MS
            ),
            "until_ms": least(
                lead(bar_time).over(window) - 1, bar_time + _LONGEST_LOOK_BACK_MS
            ),
        }

    bars_with_bounds = over_nearby_bars(
        bars, compute_bounds, _LONGEST_LOOK_BACK_MS, _LONGEST_LOOK_BACK_MS
    )

    def get_prices_at(
        endpoint_col: str, lower_col: str, upper_col: str, output_col: str
    ) -> DataFrame:
        minutes = sequence(
            floor_to(lower_col, MINUTE_MS),
            floor_to(upper_col, MINUTE_MS),
            lit(MINUTE_MS),
        )
        return (
            bars_with_bounds.withColumn("minute_ms", explode(minutes))
            .join(
                lookback_ranges.withColumn(
                    "minute_ms", floor_to(endpoint_col, MINUTE_MS)
                ),
                "minute_ms",
            )
            .filter(col(endpoint_col).between(col(lower_col), col(upper_col)))
            .filter(bar_time.between(col("from_ms"), col("to_ms")))
            .select("from_ms", "to_ms", "symbol", col("value").alias(output_col))
        )

    start_prices = get_prices_at("from_ms", "since_ms", "timestamp_ms", "earliest")
    end_prices = get_prices_at("to_ms", "timestamp_ms", "until_ms", "latest")
    price_pairs = start_prices.join(end_prices, ["from_ms", "to_ms", "symbol"])
    return price_pairs.withColumn(
        "change", percent_change(col("earliest"), col("latest"))
    )
