"""Metric, interval and duration definitions shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

BAR_WIDTH_MS = MINUTE_MS
ALLOWED_LATENESS_MS = 5 * MINUTE_MS
TRIGGER_INTERVAL_MS = 10 * SECOND_MS
SERIES_POINTS = 100

BAR_KEY = ("symbol", "timestamp_ms")
TRADE_KEY = ("symbol", "trade_id")
MESSAGE_KEY = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("delivery_no", "broker_time", *MESSAGE_KEY)


@dataclass(frozen=True)
class Metric:
    """A group of related bar measures stored in its own table.

    Attributes:
        name: Identifier used in dashboard queries.
        table: Name of the table that stores the metric's bars.
        tag: Constant value of that table's ``metric`` column.
        label: Display name used in chart titles.
        value: Measure column plotted in charts.
        measures: All measure columns in the table.
    """

    name: str
    table: str
    tag: str
    label: str
    value: str
    measures: tuple[str, ...]


# The names of these four metrics are public; stored tables and dashboards depend on them.
VOLUME = Metric(
    name="volume",
    table="trade_volume",
    tag="trade_volume",
    label="Trade Volume",
    value="total_trade_volume",
    measures=("trade_count", "total_trade_volume", "avg_trade_size"),
)
PRICE = Metric(
    name="price",
    table="price_trends",
    tag="price_trends",
    label="Price",
    value="rolling_avg_price",
    measures=("rolling_avg_price", "price_momentum"),
)
VOLATILITY = Metric(
    name="volatility",
    table="volatility",
    tag="volatility_analysis",
    label="Volatility",
    value="price_volatility",
    measures=("price_volatility", "price_range"),
)
VWAP = Metric(
    name="vwap",
    table="vwap",
    tag="vwap",
    label="VWAP",
    value="vwap",
    measures=("vwap",),
)

METRICS = (VOLUME, PRICE, VOLATILITY, VWAP)
MEASURES = tuple(measure for metric in METRICS for measure in metric.measures)

# Interval durations by name, and the subsets supported by charts and the change board.
INTERVALS = {
    "1m": MINUTE_MS,
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "30m": 30 * MINUTE_MS,
    "1h": HOUR_MS,
}
CHART_INTERVALS = ("1m", "5m", "30m", "1h")
BOARD_INTERVALS = ("5m", "15m", "30m", "1h")

# Defaults for dashboard requests with an unknown metric or interval.
FALLBACK_METRIC = VOLUME.name
FALLBACK_INTERVAL = "1m"


def resolve_metric(name: str | None, strict: bool = True) -> Metric:
    """Look up a metric by name. If unknown, raise when ``strict``, else return the fallback."""
    metrics_by_name = {metric.name: metric for metric in METRICS}
    return _resolve(
        "metric", metrics_by_name, name, None if strict else FALLBACK_METRIC
    )


def resolve_interval(name: str | None, strict: bool = True) -> str:
    """Validate an interval name. If unknown, raise when ``strict``, else return the fallback."""
    valid_intervals = {interval: interval for interval in INTERVALS}
    return _resolve(
        "interval", valid_intervals, name, None if strict else FALLBACK_INTERVAL
    )


def _resolve(
    kind: str, choices: Mapping[str, T], name: str | None, fallback: str | None
) -> T:
    if name in choices:
        return choices[name]
    if fallback is None:
        raise ValueError(f"unknown {kind} {name!r}; choose from {', '.join(choices)}")
    return choices[fallback]
