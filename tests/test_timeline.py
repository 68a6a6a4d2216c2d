"""Tests that block-partitioned computations match a single pass over the full history."""

from __future__ import annotations

import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_df, revisions, collect_sorted_rows
from tickloom.catalog import BAR_KEY, DAY_MS, HOUR_MS, PRICE
from tickloom.operators.gaps import trade_id_gaps
from tickloom.operators.revisions import current_values
from tickloom.operators.smoothing import exponential_averages
from tickloom.operators.timeline import (
    over_nearby_bars,
    over_preceding_bars,
    totals_as_of,
)
from tickloom.plans.market.queries import ema_price_trend
from tickloom.sources.dataset import Dataset


@pytest.fixture(scope="module")
def bars(spark):
    rng = random.Random(2)
    minutes_by_symbol = {
        "BUSY": range(-2_000, 2_000),
        "THIN": range(0, 90_000, 900),
        "ONCE": [0],
    }
    rows = [
        (s, m, rng.randint(1, 99))
        for s, minutes in minutes_by_symbol.items()
        for m in minutes
    ]
    return revisions(spark, rows).select(*BAR_KEY, "value")


def full_history_window():
    return Window.partitionBy("symbol").orderBy("timestamp_ms")


def reference_moving_averages(prices: list[tuple], spans: list[int]) -> list[tuple]:
    rows = []
    for _, history in groupby(prices, key=lambda bar: bar[0]):
        emas = None
        for *bar_key, price in history:
            prev_emas = emas or [price] * len(spans)
            emas = [
                prev + 2 / (span + 1) * (price - prev)
                for prev, span in zip(prev_emas, spans)
            ]
            rows.append(
                (*bar_key, price, *(pytest.approx(ema, rel=1e-10) for ema in emas))
            )
    return rows


def test_range_windows_span_day_boundaries(bars):
    def build_columns(window):
        return {"total": F.sum("value").over(window.rangeBetween(-2 * DAY_MS, HOUR_MS))}

    actual_df = over_nearby_bars(bars, build_columns, 2 * DAY_MS, HOUR_MS)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        bars.withColumns(build_columns(full_history_window()))
    )


def test_row_windows_span_any_number_of_days(bars):
    def build_columns(window):
        return {"total": F.sum("value").over(window.rowsBetween(-10, -1))}

    actual_df = over_preceding_bars(bars, build_columns, 10)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        bars.withColumns(build_columns(full_history_window()))
    )


def test_as_of_totals_include_events_at_same_timestamp(spark):
    rng = random.Random(4)
    key_times = [
        (rng.choice("AB"), rng.randint(-9, 30) * HOUR_MS // 3) for _ in range(200)
    ]
    events = [(*key_time, rng.randint(1, 9)) for key_time in key_times[:60]]
    probes = [*key_times, ("C", 0)]
    totals = totals_as_of(
        create_df(spark, "key string, time long", probes),
        create_df(spark, "key string, time long, amount long", events),
        ["key"],
        "time",
        {"amount": F.sum},
    )
    assert collect_sorted_rows(totals) == [
        (
            key,
            time,
            sum(amount for k, t, amount in events if k == key and t <= time) or None,
        )
        for key, time in sorted(probes)
    ]


@pytest.mark.parametrize("spans", [[12, 26], [2, 3], [2, 5_000]])
def test_exponential_averages_match_reference_recurrence(bars, spans):
    ema_df = exponential_averages(bars, {f"ema_{span}": span for span in spans})
    assert collect_sorted_rows(ema_df) == reference_moving_averages(
        collect_sorted_rows(bars), spans
    )


def test_price_trend_skips_null_prices_and_superseded_revisions(spark, odd_dir):
    prices = current_values(Dataset(spark, odd_dir).store.revisions(PRICE)).dropna()
    expected = reference_moving_averages(
        collect_sorted_rows(prices, *BAR_KEY, "value"), [12, 26]
    )
    assert collect_sorted_rows(ema_price_trend(spark, odd_dir)) == expected


def test_detects_id_gaps_within_bitmap_words_across_blocks_and_at_int64_limits(spark):
    rng = random.Random(6)
    centres = [-(2**63) + 99, -(2**62), -(2**26), 0, 2**26, 2**46, 2**62, 2**63 - 100]
    ids = {centre + rng.randint(-99, 99) for centre in centres for _ in range(150)}
    ids |= {-(2**63), 2**63 - 1}
    rows = [("A", trade_id) for trade_id in ids] * 2 + [
        ("B", 5),
        ("B", None),
        (None, 9),
    ]
    assert collect_sorted_rows(
        trade_id_gaps(create_df(spark, "symbol string, trade_id long", rows))
    ) == [
        ("A", low + 1, high - 1, high - low - 1)
        for low, high in pairwise(sorted(ids))
        if high - low > 1
    ]
