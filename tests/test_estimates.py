"""Tests that membership filters and sketches stay within their error bounds of exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.builders import create_df, collect_sorted_rows
from tickloom.catalog import TRADE_KEY
from tickloom.operators.dedup import trades_with_id
from tickloom.operators.membership import BloomFilter, IdBitmap, filter_unseen_trades
from tickloom.operators.messages import decode_trades
from tickloom.operators.sketches import distinct_trade_estimates
from tickloom.operators.trades import archive_trades, with_trade_date
from tickloom.plans.market.queries import approx_trade_size_quantiles
from tickloom.plans.quality.queries import approx_distinct_trades, approx_seen_trades
from tickloom.plans.streams.queries import stream_approx_dedup
from tickloom.session import checkpoint_frame
from tickloom.sources.dataset import Dataset

ID_SCHEMA = "symbol string, trade_id long, trade_time_ms long"


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def create_sequential_trades(spark, start_id: int, end_id: int, symbol: str = "A"):
    columns = {"symbol": lit(symbol), "trade_time_ms": lit(0)}
    return spark.range(start_id, end_id).toDF("trade_id").withColumns(columns)


def read_archived_trades(spark, data_dir: str):
    return with_trade_date(archive_trades(Dataset(spark, data_dir).archive.read()))


def read_received_trades(spark, data_dir: str):
    return trades_with_id(decode_trades(Dataset(spark, data_dir).topics.read()))


def test_bloom_filter_maintains_error_rate_beyond_capacity(spark):
    bloom_filter = BloomFilter(capacity=2_000)
    for start_id, end_id in [
        (0, 1_000),
        (1_000, 2_000),
        (2_000, 10_000),
        (10_000, 100_000),
    ]:
        bloom_filter = bloom_filter.holding(
            checkpoint_frame(
                bloom_filter.add(create_sequential_trades(spark, start_id, end_id))
            )
        )
    assert filter_unseen_trades(
        create_sequential_trades(spark, 0, 100_000), bloom_filter
    ).isEmpty()
    assert (
        filter_unseen_trades(
            create_sequential_trades(spark, 0, 200_000, "B"), bloom_filter
        ).count()
        >= 198_000
    )
    assert bloom_filter.summary.count() < 100_000 / 25
    assert not set(TRADE_KEY) & set(bloom_filter.summary.columns)


@pytest.mark.parametrize(
    "size", [{"capacity": 0}, {"error_rate": 0}, {"error_rate": 1}]
)
def test_bloom_filter_rejects_invalid_capacity_or_error_rate(size):
    with pytest.raises(ValueError):
        BloomFilter(**size)


def test_id_bitmap_membership_is_exact(spark):
    seen_ids = [-(2**63), -65, -1, 0, 63, 64, 2**40, 2**63 - 1]
    unseen_rows = [("A", n, 0) for n in (-64, -2, 1, 62, 127, 2**40 + 64)] + [
        ("B", 0, 0)
    ]
    seen_rows = [("A", n, 0) for n in seen_ids]
    bitmap = IdBitmap.of(create_df(spark, ID_SCHEMA, seen_rows * 2))
    assert (
        collect_sorted_rows(
            filter_unseen_trades(
                create_df(spark, ID_SCHEMA, seen_rows + unseen_rows), bitmap
            )
        )
        == unseen_rows
    )


def test_id_bitmap_evicts_ids_after_retention_period(spark):
    trades = create_df(
        spark, ID_SCHEMA, [("A", 1, 0), ("A", 100, 1), ("A", 200, 1_001)]
    )
    bitmap = IdBitmap(retention_ms=1_000)
    assert collect_sorted_rows(
        filter_unseen_trades(trades, bitmap.holding(bitmap.add(trades)))
    ) == [("A", 1, 0)]


def test_approx_seen_trades_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    archived_keys = set(
        collect_sorted_rows(read_archived_trades(spark, data_dir), *TRADE_KEY)
    )
    incoming_keys = set(
        collect_sorted_rows(read_received_trades(spark, data_dir), *TRADE_KEY)
    )
    results = collect_sorted_rows(approx_seen_trades(spark, data_dir))
    hits = {
        (symbol, trade_id) for symbol, trade_id, maybe_seen in results if maybe_seen
    }
    assert [row[:2] for row in results] == sorted(incoming_keys)
    assert hits >= incoming_keys & archived_keys != set()
    assert len(hits - archived_keys) <= 0.01 * len(incoming_keys - archived_keys)


def test_approx_dedup_keeps_only_first_delivery_with_low_loss_rate(spark, odd_dir):
    first_deliveries = {}
    for *trade_key, delivery_no in collect_sorted_rows(
        read_received_trades(spark, odd_dir), *TRADE_KEY, "delivery_no"
    ):
        first_deliveries.setdefault(tuple(trade_key), delivery_no)
    deduped_rows = collect_sorted_rows(stream_approx_dedup(spark, odd_dir))
    assert len(set(deduped_rows)) == len(deduped_rows) >= 0.99 * len(first_deliveries)
    assert all(
        first_deliveries[symbol, trade_id] == delivery
        for symbol, trade_id, delivery in deduped_rows
    )


def test_distinct_trades_are_estimated_for_every_grouping_set(spark, data_dir):
    groups = defaultdict(list)
    trades = trades_with_id(read_archived_trades(spark, data_dir))
    for symbol, trade_id, day in collect_sorted_rows(trades, *TRADE_KEY, "trade_date"):
        for group_key in [(symbol, day), (symbol, None), (None, day), (None, None)]:
            groups[group_key].append((symbol, trade_id))
    estimates = collect_sorted_rows(approx_distinct_trades(spark, data_dir))
    assert len(estimates) == len(groups)
    for symbol, day, row_count, distinct_count in estimates:
        assert row_count == len(groups[symbol, day])
        assert distinct_count == pytest.approx(len(set(groups[symbol, day])), rel=0.05)


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    trades = create_sequential_trades(spark, 0, 60_000)
    duplicated_trades = trades.union(
        create_sequential_trades(spark, 0, 40_000)
    ).repartition(5)
    expected_df, actual_df = (
        distinct_trade_estimates(df).drop("trade_rows")
        for df in (trades, duplicated_trades)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)


def test_size_quantile_rank_error_is_within_half_percent(spark, data_dir):
    sizes = defaultdict(list)
    for symbol, day, size in collect_sorted_rows(
        read_archived_trades(spark, data_dir), "symbol", "trade_date", "quantity"
    ):
        sizes[symbol, day].append(size)
    estimates = collect_sorted_rows(approx_trade_size_quantiles(spark, data_dir))
    assert len(estimates) == len(sizes)
    for symbol, day, count, *quantiles in estimates:
        sorted_sizes = sizes[symbol, day]
        assert count == len(sorted_sizes)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            assert (
                sorted_sizes[min_rank - 1]
                <= estimate
                <= sorted_sizes[math.ceil((probability + 0.005) * count) - 1]
            )
