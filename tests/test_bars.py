"""Tests for aggregating trades into bars and selecting current bars from revision logs."""

from __future__ import annotations

import math

import pytest

from tests.builders import T0, archive, minute_ms, revisions, collect_sorted_rows
from tests.comparison import assert_same_table
from tickloom.catalog import HOUR_MS
from tickloom.operators.bars import hourly_bars, trade_bars
from tickloom.operators.dedup import deduplicate
from tickloom.operators.revisions import current_values
from tickloom.operators.trades import archive_trades
from tickloom.sources.dataset import Dataset

TRADES = [
    ("AAA", 0, 100, 1),
    ("AAA", 20_000, 104, 3),
    ("AAA", 59_999, 102, 2),
    ("AAA", 60_000, 127.5, 3),
    ("BBB", 10_000, 10, 0),
]


def test_bar_window_includes_start_and_excludes_end(spark):
    assert collect_sorted_rows(trade_bars(archive_trades(archive(spark, TRADES)))) == [
        (
            "AAA",
            minute_ms(0),
            3,
            6,
            2,
            102,
            4,
            pytest.approx(2),
            4,
            pytest.approx(616 / 6),
        ),
        ("AAA", minute_ms(1), 1, 3, 3, 127.5, 0, None, 0, 127.5),
        ("BBB", minute_ms(0), 1, 0, 0, 10, 0, None, 0, None),
    ]


def test_subsecond_bars_are_epoch_aligned(spark):
    bars_df = trade_bars(archive_trades(archive(spark, TRADES)), width_ms=60)
    start_offsets = [
        start - T0 for (start,) in collect_sorted_rows(bars_df, "timestamp_ms")
    ]
    assert start_offsets == [0, 9_960, 19_980, 59_940, 60_000]


def test_rejects_zero_bar_width(spark):
    with pytest.raises(ValueError, match="positive"):
        trade_bars(archive_trades(archive(spark, TRADES)), width_ms=0)


def test_constant_prices_have_exactly_zero_volatility(spark):
    trades_df = archive_trades(
        archive(spark, [("AAA", ms, 0.1, 1) for ms in range(999)])
    )
    assert collect_sorted_rows(
        trade_bars(trades_df.repartition(7)), "price_volatility"
    ) == [(0.0,)]


def test_incomplete_trade_affects_vwap_only_without_validation(spark):
    archive_df = archive(
        spark, [("AAA", 0, 10, 1), ("AAA", 1, math.nan, 3), ("AAA", None, 5, 5)]
    )
    assert collect_sorted_rows(
        trade_bars(archive_trades(archive_df)), "trade_count", "vwap"
    ) == [(1, 10)]
    unvalidated_df = archive_trades(archive_df, drop_invalid=False)
    assert collect_sorted_rows(trade_bars(unvalidated_df), "trade_count", "vwap") == [
        (2, 2.5)
    ]


def test_hourly_rollup_matches_direct_aggregation(spark, odd_dir):
    trades_df = archive_trades(Dataset(spark, odd_dir).archive.read())
    rollup_df = hourly_bars(trade_bars(trades_df))
    expected_df = trade_bars(trades_df, HOUR_MS).withColumnsRenamed(
        {"timestamp_ms": "hour_ms", "rolling_avg_price": "avg_price"}
    )
    assert_same_table(
        rollup_df.toArrow(), expected_df.select(*rollup_df.columns).toArrow()
    )


def test_current_revision_has_highest_batch_id_then_record_id(spark):
    log_rows = [
        ("LATER_BATCH", 0, 2, 5),
        ("LATER_BATCH", 0, 1, 4),
        ("SAME_BATCH", 0, 9, 4),
        ("SAME_BATCH", 0, 3, 4),
        ("NOW_NULL", 0, 7, 1),
        ("NOW_NULL", 0, None, 2),
        (None, 0, 1, 1),
    ]
    values_by_symbol = dict(
        collect_sorted_rows(
            current_values(revisions(spark, log_rows)), "symbol", "value"
        )
    )
    assert values_by_symbol == {"LATER_BATCH": 2, "SAME_BATCH": 3, "NOW_NULL": None}


def test_deduplicate_keeps_first_occurrence_and_all_trades_with_null_id(spark):
    rows = [("A", 5, 1, 1, 7), ("A", 2, 9, 1, 7), ("A", 2, 3, 1, 7), ("B", 0, 4, 1, 7)]
    trades_df = archive_trades(archive(spark, rows + [("A", 0, 8, 1, None)] * 2))
    deduplicated_df = deduplicate(trades_df, ["trade_time", "price"])
    assert collect_sorted_rows(
        deduplicated_df, "symbol", "trade_id", "price", "copies"
    ) == [
        ("A", None, 8, 1),
        ("A", None, 8, 1),
        ("A", 7, 3, 3),
        ("B", 7, 4, 1),
    ]
