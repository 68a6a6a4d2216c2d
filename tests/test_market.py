"""Tests for market statistics and indicators against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import T0, archive, minute_ms, revisions, collect_sorted_rows
from tickloom.catalog import DAY_MS, MINUTE_MS
from tickloom.operators import indicators, market
from tickloom.operators.changes import change_history
from tickloom.operators.revisions import current_values
from tickloom.operators.trades import archive_trades

NEW_YEAR = date(2024, 1, 1)


def create_trades_df(spark, *rows):
    return archive_trades(archive(spark, rows))


def bars(spark, values_by_minute: dict[int, float | None]):
    return current_values(
        revisions(spark, [("A", *bar) for bar in values_by_minute.items()])
    )


def test_candles_break_ties_by_id_then_price(spark):
    opening_trades = [("A", 0, 7, 1, 1), ("A", 0, 6, 1, None), ("A", 0, 5, 0, None)]
    closing_trades = [
        ("A", 59_999, 9, 1, 2),
        ("A", 59_999, 4, 1, 3),
        ("A", 60_000, 8, 2, 4),
    ]
    candles = market.candles(
        create_trades_df(spark, *opening_trades, *closing_trades), ["1m", "5m"]
    )
    assert collect_sorted_rows(candles) == [
        ("1m", "A", minute_ms(0), 5, 9, 4, 4, 5, 4),
        ("1m", "A", minute_ms(1), 8, 8, 8, 8, 1, 2),
        ("5m", "A", minute_ms(0), 5, 9, 4, 8, 6, 6),
    ]


def test_taker_flow_separates_unknown_side_and_has_null_ratio_at_zero_volume(spark):
    rows = [
        ("A", 0, 10, 1, 1, False),
        ("A", 1, 13, 2, 2, False),
        ("A", 299_999, 8, 1, 3, True),
    ]
    rows += [("A", 2, 99, 5, 4, None), ("A", 300_000, 10, 0, 5, True)]
    assert collect_sorted_rows(market.taker_flow(create_trades_df(spark, *rows))) == [
        ("A", minute_ms(0), 3, 1, 5, 0.75, 12, 8),
        ("A", minute_ms(5), 0, 0, 0, None, None, None),
    ]


def test_daily_ranking_breaks_ties_by_symbol(spark):
    rows = [("B", 0, 2, 1), ("B", DAY_MS - 1, 6, 3), ("C", 0, 5, 0), ("A", 0, 5, 1)]
    assert collect_sorted_rows(
        market.daily_summary(create_trades_df(spark, *rows, ("A", DAY_MS, 1, 0)))
    ) == [
        (NEW_YEAR, "A", 1, 1, 5, 5, 5, 5, 0.2, 2),
        (NEW_YEAR, "B", 2, 4, 20, 5, 6, 2, 0.8, 1),
        (NEW_YEAR, "C", 1, 0, 0, None, 5, 5, 0, 3),
        (date(2024, 1, 2), "A", 1, 0, 0, None, 1, 1, None, 1),
    ]


def test_running_vwap_resets_at_midnight(spark):
    rows = [
        ("A", -1, 99, 1),
        ("A", 0, 7, 0),
        ("A", 60_000, 10, 1),
        ("A", 180_000, 14, 3),
    ]
    assert collect_sorted_rows(
        market.running_daily_vwap(create_trades_df(spark, *rows))
    ) == [
        ("A", minute_ms(-1), 1, 1, 99),
        ("A", minute_ms(0), 1, 0, None),
        ("A", minute_ms(1), 2, 1, 10),
        ("A", minute_ms(3), 3, 4, 13),
    ]


def test_slippage_uses_latest_vwap_within_five_minutes(spark):
    rows = [
        ("A", -MINUTE_MS, 100, 1, 1, False),
        ("A", 0, 100, 0, 2, None),
        ("A", 4 * MINUTE_MS, 125, 1, 3, False),
        ("A", 4 * MINUTE_MS, 150, 1, 4, True),
        ("A", 10 * MINUTE_MS, 999, 1, 5, False),
    ]
    assert collect_sorted_rows(
        market.vwap_slippage(create_trades_df(spark, *rows))
    ) == [
        ("A", minute_ms(-60), 1, 0, None, None),
        ("A", minute_ms(0), 4, 2, -1_250, 2_500),
    ]


def test_largest_trades_break_ties_by_time_then_id(spark):
    rows = [
        ("A", 1, 2, 3, 1),
        ("A", 0, 6, 1, None),
        ("A", 0, 3, 2, 9),
        ("A", 2, 1, 2, 3),
    ]
    assert collect_sorted_rows(
        market.largest_trades(
            create_trades_df(spark, *rows, ("B", 0, 5, 0, 1)), count=3
        )
    ) == [
        ("A", NEW_YEAR, 1, 9, T0, 3, 2, 6, 0.25),
        ("A", NEW_YEAR, 2, None, T0, 6, 1, 6, 0.125),
        ("A", NEW_YEAR, 3, 1, T0 + 1, 2, 3, 6, 0.375),
        ("B", NEW_YEAR, 1, 1, T0, 5, 0, 0, None),
    ]


def test_moving_averages_use_time_based_windows_and_ignore_nulls(spark):
    prices = bars(spark, {-2: 2, 2: 4, 3: 9, 4: None, 28: 11})
    assert collect_sorted_rows(indicators.rolling_trends(prices)) == [
        ("A", minute_ms(-2), 2, 2, 2, None),
        ("A", minute_ms(2), 4, 3, 3, None),
        ("A", minute_ms(3), 9, 6.5, 5, 7),
        ("A", minute_ms(4), None, 6.5, 5, None),
        ("A", minute_ms(28), 11, 11, 8, None),
    ]


def test_fill_gaps_forward_fills_prices_up_to_max_age(spark):
    filled_df = indicators.fill_gaps(
        bars(spark, {-1: 5, 0: None, 4: 7}), minute_ms(5), max_age_minutes=2
    )
    expected = [(-1, 5, 0), (0, 5, 1), (1, 5, 2), (4, 7, 0), (5, 7, 1)]
    assert collect_sorted_rows(filled_df) == [
        ("A", minute_ms(start), *rest) for start, *rest in expected
    ]


def test_volume_spike_requires_five_bars_with_volume_in_preceding_hour(spark):
    at_threshold = {0: 2, 1: 2, 2: 2, 3: None, 4: 2, 5: 2, 60: 10, 61: 17.9}
    too_few_bars = {200: 1, 201: 1, 202: 1, 203: 1, 204: 99}
    zero_baseline = dict.fromkeys(range(400, 405), 0) | {405: 99}
    spikes = indicators.volume_spikes(
        bars(spark, at_threshold | too_few_bars | zero_baseline)
    )
    assert collect_sorted_rows(spikes) == [("A", minute_ms(60), 10, 5, 2, 5)]


def test_realized_volatility_uses_only_returns_between_consecutive_positive_bars(spark):
    prices = bars(spark, {-1: 10, 0: 13, 1: 7.8, 2: 0, 3: 5, 4: None, 59: 4, 60: 4})
    assert collect_sorted_rows(
        indicators.realized_volatility(indicators.minute_returns(prices))
    ) == [
        ("A", minute_ms(0), 2, pytest.approx(0.5), pytest.approx(0.4)),
        ("A", minute_ms(60), 1, 0, 0),
    ]


def test_hourly_change_history_uses_inclusive_lookback_bounds(spark):
    prices = revisions(
        spark, [("A", 0, 4), ("A", 60, 5), ("B", 30, 0), ("C", 1, 8), ("C", 2, 10)]
    )
    volumes = revisions(spark, [("A", 0, 2), ("A", 60, 1)])
    assert collect_sorted_rows(change_history(prices, volumes)) == [
        (minute_ms(0), "A", 0, 0, 1),
        (minute_ms(60), "A", 25, -50, 1),
        (minute_ms(60), "B", None, None, 3),
        (minute_ms(60), "C", 25, None, 2),
        (minute_ms(120), "A", 0, 0, 1),
    ]
