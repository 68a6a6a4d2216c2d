"""Tests for each sigma clipping execution strategy against a pure-Python reference."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean, stdev

import pytest

from tests.builders import archive, collect_sorted_rows
from tickloom.catalog import MINUTE_MS
from tickloom.operators.clipping import clipped_bars
from tickloom.operators.trades import archive_trades
from tickloom.plans.market.queries import outlier_clipped_bars
from tickloom.sources.dataset import Dataset

PRICES = {
    "SINGLE": [5],
    "EQUAL": [0.1] * 50,
    "ONE_WILD": [0.1] * 50 + [1e9],
    "BOTH_SIDES": [100] * 60 + [0, 200],
    "LAYERS": [10, 11] * 20 + [1e2, 1e4, 1e6, 1e8],
    "SCORE_OF_THREE": [10] * 17 + [7, 13],
}


def reference_clipped_bars(trades_df) -> list[tuple]:
    buckets = defaultdict(list)
    for symbol, time_ms, *trade in collect_sorted_rows(
        trades_df, "symbol", "trade_time_ms", "price", "quantity"
    ):
        buckets[symbol, time_ms - time_ms % (5 * MINUTE_MS)].append(trade)
    bars = []
    for bucket_key, inliers in buckets.items():
        trade_counts = [len(inliers)]
        while len(set(prices := [price for price, _ in inliers])) > 1:
            mean, stddev = fmean(prices), stdev(prices)
            inliers = [
                trade
                for trade in inliers
                if round(abs(trade[0] - mean) / stddev, 6) <= 3
            ]
            if len(inliers) == trade_counts[-1]:
                break
            trade_counts.append(len(inliers))
        volume = sum(quantity for _, quantity in inliers)
        vwap = (
            sum(price * quantity for price, quantity in inliers) / volume
            if volume
            else None
        )
        measures = (
            pytest.approx(m) for m in (fmean(prices), max(prices) - min(prices), vwap)
        )
        bars.append(
            (
                *bucket_key,
                len(trade_counts) - 1,
                len(inliers),
                trade_counts[0] - len(inliers),
                *measures,
            )
        )
    return bars


@pytest.mark.parametrize(
    "row_trades", [100_000, 50, 0], ids=["in rows", "mixed", "spread out"]
)
def test_clipping_iterates_until_no_outliers_remain(spark, row_trades):
    rows = [
        (symbol, i, price, i % 3)
        for symbol, prices in PRICES.items()
        for i, price in enumerate(prices)
    ]
    trades_df = archive_trades(archive(spark, rows))
    bars = collect_sorted_rows(clipped_bars(trades_df, row_trades=row_trades))
    assert bars == reference_clipped_bars(trades_df)
    passes_by_symbol = {bar[0]: bar[2] for bar in bars if bar[2]}
    assert passes_by_symbol == {"ONE_WILD": 1, "BOTH_SIDES": 1, "LAYERS": 4}


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
def test_outlier_clipped_bars_match_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    trades_df = archive_trades(Dataset(spark, data_dir).archive.read())
    assert collect_sorted_rows(
        outlier_clipped_bars(spark, data_dir)
    ) == reference_clipped_bars(trades_df)
