"""Tests for dashboard series, changes and freshness: single, bulk and point-in-time queries."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    T0,
    archive,
    create_df,
    minute_ms,
    requests,
    revisions,
    collect_sorted_rows,
)
from tickloom.catalog import DAY_MS, INTERVALS, MINUTE_MS, VOLUME
from tickloom.dashboard import Dashboard
from tickloom.functions.display import format_percent
from tickloom.jobs.backfill import backfill_store
from tickloom.operators import series_history
from tickloom.operators.changes import change_board, symbol_changes
from tickloom.operators.requests import answer_change_requests, answer_polls
from tickloom.operators.revisions import current_values
from tickloom.operators.series import (
    BUCKET_VALUES,
    chart_points,
    metric_series,
    newest_points,
    rebucket,
    rebucket_revisions,
    recent_revisions,
    series_horizons,
)
from tickloom.operators.series_history import answer_series_requests
from tickloom.operators.timeline import totals_as_of
from tickloom.sources.dataset import Dataset
from tickloom.sources.metric_store import MetricStore


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> MetricStore:
    trades = [
        ("OLD", -DAY_MS, 1, 1),
        ("UP", 0, 10, 8),
        ("UP", MINUTE_MS, 15, 2),
        ("DOWN", 0, 10, 1),
        ("DOWN", MINUTE_MS, 9, 3),
    ]
    metric_store = MetricStore(spark, str(tmp_path_factory.mktemp("store")))
    backfill_store(archive(spark, trades), metric_store)
    return metric_store


def test_series_is_sorted_by_time_ascending(store):
    points = (
        Dashboard(store).series("UP", "price", "1m").select("bucket_ms", "avg_value")
    )
    assert points.collect() == [(minute_ms(0), 10), (minute_ms(1), 15)]
    assert Dashboard(store).series("up", "price", "1m").isEmpty()


def test_unknown_metric_or_interval_raises_only_in_strict_mode(store):
    with pytest.raises(ValueError, match="unknown metric 'Price'"):
        Dashboard(store).series("UP", "Price", "1m")
    with pytest.raises(ValueError, match="unknown interval '2m'"):
        Dashboard(store).changes("2m")
    fallback_df = Dashboard(store, strict=False).series("UP", "Price", "2m")
    assert collect_sorted_rows(fallback_df, "metric", "interval_name", "avg_value") == [
        ("volume", "1m", 2),
        ("volume", "1m", 8),
    ]


def test_changes_sort_by_price_or_volume_in_either_direction(store):
    def get_symbols(**sort_options) -> list[str]:
        return [
            row.symbol
            for row in Dashboard(store).changes("5m", **sort_options).collect()
        ]

    assert (
        get_symbols()
        == get_symbols(sort_by="volume", descending=False)
        == ["UP", "DOWN"]
    )
    assert (
        get_symbols(descending=False) == get_symbols(sort_by="volume") == ["DOWN", "UP"]
    )
    assert get_symbols(as_of_ms=T0 - DAY_MS) == ["OLD"]


def test_latest_signals_reload_only_for_newer_bar(store):
    responses = [
        Dashboard(store).latest("vwap", last_seen_ms).first()
        for last_seen_ms in (None, T0, minute_ms(1))
    ]
    assert {response.timestamp_ms for response in responses} == {minute_ms(1)}
    assert [response.should_reload for response in responses] == [True, True, False]


def test_since_date_prunes_earlier_partitions(spark, store, odd_dir):
    recent_store = MetricStore(spark, store.root, since=date(2024, 1, 1))
    assert Dashboard(store).symbols().collect() == [("DOWN",), ("OLD",), ("UP",)]
    assert Dashboard(recent_store).symbols().collect() == [("DOWN",), ("UP",)]
    assert all(
        "bar_date=2024-01-01" in path for path in recent_store.log(VOLUME).inputFiles()
    )

    unpartitioned_store = MetricStore(spark, odd_dir, since=date(2024, 1, 1))
    assert unpartitioned_store.log(VOLUME).agg(F.min("timestamp_ms")).first()[0] == T0


def test_series_includes_superseded_revisions_only_when_enabled(spark):
    log = revisions(spark, [("A", 0, 3, 0), ("A", 0, 5, 1), ("A", 0, 13, 2)])
    assert collect_sorted_rows(metric_series(log, ["1m"]), *BUCKET_VALUES) == [
        (13, 13, 13)
    ]
    all_revisions_df = metric_series(log, ["1m"], all_revisions=True)
    assert collect_sorted_rows(all_revisions_df, "revisions", *BUCKET_VALUES) == [
        (3, 7, 13, 3)
    ]


def test_series_keeps_latest_100_buckets_including_nulls(spark):
    log = revisions(spark, [("A", 30 * n, n if n < 149 else None) for n in range(150)])
    points = collect_sorted_rows(
        metric_series(log, ["5m"]), "point_no", "bucket_ms", "avg_value"
    )
    assert len(points) == 100
    assert (points[0], points[-1]) == (
        (1, minute_ms(30 * 50), 50),
        (100, minute_ms(30 * 149), None),
    )


@pytest.mark.parametrize("all_revisions", [False, True])
def test_pruning_old_revisions_does_not_change_series(spark, odd_dir, all_revisions):
    log = Dataset(spark, odd_dir).store.revisions()
    log = log.unionByName(
        revisions(spark, [("LONG_GONE", -9_000, 1), ("LONG_GONE", -8_000, 2)])
    )
    recent_df = recent_revisions(log, series_horizons(log, INTERVALS, points=3))
    assert recent_df.count() < 0.6 * log.count()
    if all_revisions:
        buckets = rebucket_revisions(log, INTERVALS)
    else:
        buckets = rebucket(current_values(log), INTERVALS).drop("bars")
    series = metric_series(recent_df, INTERVALS, points=3, all_revisions=all_revisions)
    assert collect_sorted_rows(series) == collect_sorted_rows(
        newest_points(buckets, points=3)
    )


def test_chart_points_have_title_and_utc_label(spark):
    series = metric_series(revisions(spark, [("AAA", 7, 1)], VOLUME), ["5m"])
    assert collect_sorted_rows(chart_points(series), "title", "time_label") == [
        ("AAA - Trade Volume (5m)", "2024-01-01 00:05:00")
    ]


def test_changes_handle_window_boundaries_zeros_and_missing_values(spark):
    prices = {
        "EDGE": {-1: 1, 0: 100, 10: 150, 11: 9},
        "FLAT": {5: 7},
        "ZERO": {0: 0, 5: 3},
        "NOVOL": {0: 8, 5: 6},
        "NULLEND": {0: 5, 5: None},
    }
    volumes = {
        "EDGE": {0: 4, 10: 1},
        "FLAT": {5: 2},
        "ZERO": {0: 0, 5: 3},
        "NOPRICE": {0: 1, 5: 2},
        "NULLEND": {0: 1, 5: 2},
    }
    logs = [
        revisions(
            spark,
            [(symbol, *bar) for symbol, bars in log.items() for bar in bars.items()],
        )
        for log in (prices, volumes)
    ]
    ranked_df = change_board(symbol_changes(*logs, ["5m"], as_of_ms=minute_ms(10)))
    assert collect_sorted_rows(
        ranked_df, "place", "symbol", "price_text", "volume_text", "price_direction"
    ) == [
        (1, "EDGE", "50.00%", "-75.00%", "up"),
        (2, "FLAT", "0.00%", "0.00%", "up"),
        (3, "NOVOL", "-25.00%", "N/A", "down"),
        (4, "NULLEND", "N/A", "100.00%", None),
        (5, "ZERO", "N/A", "N/A", None),
    ]


def test_format_percent_omits_separators_and_normalizes_negative_zero(spark):
    changes = create_df(spark, "change double", [(-0.001,), (-0.0,), (1234567.891,)])
    formatted_df = changes.select("change", format_percent(col("change")))
    assert [text for _, text in collect_sorted_rows(formatted_df)] == [
        "-0.00%",
        "0.00%",
        "1234567.89%",
    ]


def test_polls_use_revisions_as_of_request_time(spark):
    log = revisions(
        spark, [("A", 1, 1, 0, 100), ("A", 1, 2, 1, 200), (None, 2, 1, 2, 300)], VOLUME
    )
    polls = [
        (ms, "latest", None, "no such metric", None, minute_ms(1))
        for ms in (99, 200, 300)
    ]
    assert collect_sorted_rows(answer_polls(requests(spark, polls), log)) == [
        (0, "volume", None, False),
        (1, "volume", minute_ms(1), False),
        (2, "volume", minute_ms(2), True),
    ]


@pytest.mark.parametrize("disorder_ms", [2 * MINUTE_MS, 3 * DAY_MS])
def test_series_requests_match_reference_implementation(
    spark, monkeypatch, disorder_ms
):
    monkeypatch.setattr(series_history, "_QUESTIONS_PER_COPY", 7)
    rng, max_points = random.Random(disorder_ms), 4
    starts = [rng.randrange(3) * 1440 + rng.randint(-70, 70) for _ in range(900)]
    log = [
        (rng.choice("AAB"), start, rng.choice([None, *range(9)]), 0, written_ms)
        for start in starts
        for written_ms in [minute_ms(start) + rng.randrange(disorder_ms)]
    ]
    request_rows = [
        (row[4] + rng.randint(-1, 1), "data", rng.choice("ABC"), "price", interval)
        for row in log[:60]
        for interval in INTERVALS
    ]
    request_rows += request_rows[:20]

    expected = []
    for request_id, (requested_ms, _, symbol, _, interval) in enumerate(request_rows):
        buckets = defaultdict(list)
        for bar_symbol, start, value, _, written_ms in log:
            if bar_symbol == symbol and written_ms <= requested_ms:
                buckets[
                    minute_ms(start) - minute_ms(start) % INTERVALS[interval]
                ].append(value)
        for bucket_ms in sorted(buckets)[-max_points:]:
            non_null = [value for value in buckets[bucket_ms] if value is not None]
            stats = (
                (fmean(non_null), max(non_null), min(non_null))
                if non_null
                else (None,) * 3
            )
            expected.append((request_id, bucket_ms, *stats))
    responses_df = answer_series_requests(
        requests(spark, request_rows), revisions(spark, log), max_points
    )
    assert collect_sorted_rows(responses_df) == expected


def test_series_requests_handle_nulls_duplicates_and_empty_results(spark):
    log = [
        ("A", 0, 9, 0, 10),
        ("A", 1, None, 0, 20),
        *[("A", 2, 1, 0, 30)] * 2,
        ("A", 2, 4, 1, 40),
        ("A", 2, 6, 2, 50),
        (None, 2, 7, 0, 10),
        ("", 2, 8, 0, 10),
    ]
    request_params = [(40, "A"), (20, "A"), (9, "A"), (40, None), (40, ""), (40, "B")]
    requests_df = requests(
        spark, [(ms, "data", symbol, "price") for ms, symbol in request_params]
    )
    requests_df = requests_df.union(requests_df.filter("request_id = 0"))
    assert collect_sorted_rows(
        answer_series_requests(requests_df, revisions(spark, log), points=2)
    ) == [
        *[(0, minute_ms(1), None, None, None)] * 2,
        *[(0, minute_ms(2), 2, 4, 1)] * 2,
        (1, minute_ms(0), 9, 9, 9),
        (1, minute_ms(1), None, None, None),
        (4, minute_ms(2), 8, 8, 8),
    ]


def test_partial_bucket_aggregates_only_its_revisions_as_of_request_time(spark):
    log = [
        ("A", 4, 100, 0, 10),
        ("A", 5, 1, 0, 20),
        ("A", 9, 3, 0, 30),
        ("A", 9, None, 1, 40),
        ("A", 5, 8, 2, 50),
        ("A", 9, 100, 3, 60),
        ("A", 10, 7, 0, 10),
        ("B", 5, 100, 0, 10),
        (None, 5, 100, 0, 10),
    ]
    # Shift each bar's start to the last millisecond of its minute.
    shifted_timestamp = col("timestamp_ms") + MINUTE_MS - 1
    requests_df = requests(
        spark, [(ms, "data", "A", "price", "5m") for ms in (29, 30, 49, 50)]
    )
    responses_df = answer_series_requests(
        requests_df, revisions(spark, log).withColumn("timestamp_ms", shifted_timestamp)
    )
    assert collect_sorted_rows(
        responses_df.filter(col("bucket_ms") == minute_ms(5)).drop("bucket_ms")
    ) == [
        (0, 1, 1, 1),
        (1, 2, 3, 1),
        (2, 2, 3, 1),
        (3, 4, 8, 1),
    ]


def test_request_in_partial_hour_uses_single_timeline_timestamp(spark, monkeypatch):
    timelines = []

    def spy_totals_as_of(probes, events, key, time, totals):
        timelines.append(
            probes.select(*key, time).union(events.select(*key, time)).distinct()
        )
        return totals_as_of(probes, events, key, time, totals)

    monkeypatch.setattr(series_history, "totals_as_of", spy_totals_as_of)
    log = [
        ("A", start, start, n, minute_ms(start) + n)
        for start in range(60)
        for n in range(3)
    ]
    requests_df = requests(spark, [(minute_ms(41) - 1, "data", "A", "price", "1h")])
    assert collect_sorted_rows(
        answer_series_requests(requests_df, revisions(spark, log))
    ) == [(0, T0, 20, 40, 0)]
    assert timelines[-1].count() == 1


@pytest.mark.parametrize("shift_ms", [0, 17_000])
def test_change_requests_match_reference_implementation(spark, shift_ms):
    rng = random.Random(5)
    bar_keys = {(rng.choice("ABCD"), rng.randint(-150, 150)) for _ in range(300)}
    log = [
        (symbol, start, rng.choice([None, 0, 1, 2, 4]))
        for symbol, start in sorted(bar_keys)
    ]
    request_rows = [
        (minute_ms(rng.randint(-160, 280)) + offset_ms, "changes", None, None, interval)
        for interval in INTERVALS
        for offset_ms in [0, 1, 16_999, 17_000, 17_001, 59_999] * 5
    ]

    expected = []
    for request_id, (requested_ms, *_, interval) in enumerate(request_rows):
        window_values = defaultdict(list)
        for symbol, start, value in log:
            if (
                0
                <= requested_ms - minute_ms(start) - shift_ms
                <= 2 * INTERVALS[interval]
            ):
                window_values[symbol].append(value)
        endpoints = {
            symbol: (values[0], values[-1]) for symbol, values in window_values.items()
        }
        pct_changes = {
            s: (last - first) / first * 100
            for s, (first, last) in endpoints.items()
            if first and last is not None
        }
        top_symbol = max(pct_changes, key=pct_changes.get, default=None)
        gainers = sum(pct >= 0 for pct in pct_changes.values())
        counts = len(window_values), gainers, len(pct_changes) - gainers
        expected.append(
            (request_id, interval, *counts, top_symbol, pct_changes.get(top_symbol))
        )
    prices = revisions(spark, log).withColumn(
        "timestamp_ms", col("timestamp_ms") + shift_ms
    )
    assert (
        collect_sorted_rows(
            answer_change_requests(requests(spark, request_rows), prices)
        )
        == expected
    )
