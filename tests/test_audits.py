"""Tests for topic, store and request audits against hand-computed results."""

from __future__ import annotations

from pyspark.sql.functions import col

from tests.builders import (
    T0,
    archive,
    feed,
    create_df,
    messages,
    minute_ms,
    payload,
    requests,
    revisions,
    collect_sorted_rows,
    symbols,
)
from tickloom.catalog import HOUR_MS, MEASURES, MINUTE_MS, PRICE, VOLUME
from tickloom.operators import store_audit, topic_audit
from tickloom.operators.dedup import duplicate_report
from tickloom.operators.gaps import bar_gaps
from tickloom.operators.messages import decode_trades
from tickloom.operators.requests import count_invalid_requests
from tickloom.operators.trades import archive_trades
from tickloom.sources.metric_log import bar_schema


def test_reports_gaps_of_at_least_five_minutes_including_trailing_gaps(spark):
    log_df = revisions(
        spark, [("A", 0), ("A", 5), ("A", 11), ("A", 11), ("B", 10), (None, 15)]
    )
    assert collect_sorted_rows(bar_gaps(log_df)) == [
        ("A", minute_ms(6), 5, False),
        ("B", minute_ms(11), 5, True),
    ]


def test_symbol_coverage_is_case_sensitive_and_ignores_invalid_timestamps(spark):
    invalid_offset = 999 * T0
    feed_rows = [
        ("A", 1, 5, "1", "1"),
        ("A", 2, invalid_offset, None, None),
        ("a", 3, -T0 - 1, "1", "0"),
    ]
    assert collect_sorted_rows(
        topic_audit.symbol_coverage(feed(spark, feed_rows), symbols(spark, "A", "B"))
    ) == [
        ("A", "active", 2, T0 + 5),
        ("B", "silent", 0, None),
        ("a", "untracked", 1, None),
    ]


def test_delay_profile_uses_discrete_percentiles_and_allows_negative_delays(spark):
    delays = [-5, 40, 300_000, 300_001]
    payloads = [
        payload(ms=1_000 * offset - delay) for offset, delay in enumerate(delays)
    ]
    profile_df = topic_audit.delay_profile(
        decode_trades(messages(spark, [*payloads, None]))
    )
    assert collect_sorted_rows(profile_df) == [
        ("trades_aaa", 4, -5, 40, 300_001, 300_001, 1)
    ]


def test_throughput_deduplicates_reread_messages_and_reports_earliest_peak(spark):
    messages_df = messages(spark, [None, b"12345", *[b"1"] * 19])
    throughput_df = topic_audit.topic_throughput(
        messages_df.union(messages_df.filter("offset_no = 15"))
    )
    assert collect_sorted_rows(throughput_df) == [("trades_aaa", T0, 21, 24, 5, 10, T0)]


def test_duplicate_report_distinguishes_rereads_resends_and_conflicts(spark):
    trade_ids = [1, 2, 2, 3, 4, None, None]
    messages_df = messages(
        spark, [*(payload(trade_id=n) for n in trade_ids), payload(price=9, trade_id=3)]
    )
    report_df = duplicate_report(
        decode_trades(messages_df.union(messages_df.filter("offset_no = 0")))
    )
    assert collect_sorted_rows(report_df) == [
        ("AAA", 1, 2, 1, 1, 0),
        ("AAA", 2, 2, 2, 1, 1_000),
        ("AAA", 3, 2, 2, 2, 4_000),
    ]


def test_late_trades_are_dropped_once_watermark_reaches_bar_end(spark):
    first_batch = [payload("BBB", ms=2 * MINUTE_MS), payload(ms=-HOUR_MS, quantity=1)]
    second_batch = [
        payload(ms=0, quantity=2),
        payload(ms=MINUTE_MS, quantity=4),
        payload(ms=HOUR_MS),
    ]
    trades_df = decode_trades(messages(spark, first_batch, second_batch))
    losses_df = topic_audit.lateness_losses(trades_df, [0, MINUTE_MS, MINUTE_MS + 1])
    assert collect_sorted_rows(losses_df.filter("symbol = 'AAA'")) == [
        (0, "AAA", 4, 2, 6),
        (MINUTE_MS, "AAA", 4, 1, 2),
        (MINUTE_MS + 1, "AAA", 4, 0, 0),
    ]


def test_trade_is_misrouted_unless_topic_exactly_matches_expected_topic(spark):
    default_topic_df = messages(
        spark, [payload(), payload("aaa"), payload("BBB", 5), payload("BBB", 9)]
    )
    trades_df = decode_trades(
        default_topic_df.union(messages(spark, [payload()], topic="Trades_AAA"))
    )
    assert collect_sorted_rows(
        topic_audit.misrouted(trades_df, symbols(spark, "AAA", "aaa"))
    ) == [
        ("Trades_AAA", "AAA", 1, T0, T0, False),
        ("trades_aaa", "BBB", 2, T0 + 5, T0 + 9, True),
    ]


def test_missing_bar_is_lost_only_if_log_has_advanced_past_it(spark):
    logs = {
        VOLUME: revisions(spark, [("A", 0), ("A", 1), ("B", 2), ("A", 3), (None, 0)]),
        PRICE: revisions(spark, [("A", 0), ("A", 0), (None, 2)]),
    }
    assert collect_sorted_rows(store_audit.inconsistent_bars(logs)) == [
        ("A", minute_ms(1), True, False, "lost"),
        ("A", minute_ms(3), True, False, "lagging"),
        ("B", minute_ms(2), True, False, "lagging"),
    ]


def test_counts_are_reconciled_over_overlapping_time_range(spark):
    log_rows = [
        ("A", -1, 1),
        ("A", 0, 9, 0),
        ("A", 0, 2, 1),
        ("A", 1, 1),
        ("A", 2, 1),
        ("A", 4, 3),
    ]
    log_df = revisions(spark, log_rows).withColumns(
        dict.fromkeys(VOLUME.measures, col("value"))
    )
    trade_rows = [
        ("A", minute * MINUTE_MS + 59_999, 1, 1) for minute in (0, 0, 1, 1, 3, 4, 5)
    ]
    trades_df = archive_trades(
        archive(spark, [*trade_rows, ("A", 2 * MINUTE_MS, -1, 1)])
    )
    assert collect_sorted_rows(store_audit.reconcile_counts(log_df, trades_df)) == [
        ("A", minute_ms(0), 2, 2, "equal"),
        ("A", minute_ms(1), 1, 2, "short"),
        ("A", minute_ms(2), 1, 0, "unexpected"),
        ("A", minute_ms(3), None, 1, "missing"),
        ("A", minute_ms(4), 3, 1, "over"),
    ]


def test_revision_bias_counts_repeated_writes_and_uses_latest_revision_even_if_null(
    spark,
):
    log_rows = [
        ("A", 0, 1, 0),
        ("A", 0, 8, 1),
        ("A", 0, 5, 1),
        ("A", 1, 2, 0),
        ("A", 1, None, 1),
    ]
    bias_df = store_audit.revision_bias(
        revisions(spark, [*log_rows, ("B", 0, None), (None, 0, 1)])
    )
    assert collect_sorted_rows(bias_df) == [
        ("price", "A", 5, 2, 1, 3, 4, 5),
        ("price", "B", 1, 1, 0, 1, None, None),
    ]


def test_each_consistency_rule_detects_its_violation(spark):
    valid_measures = dict(zip(MEASURES, (2, 6, 3, 10, 2, 2, 2, 12)))
    cases = {
        "at_all_limits": {},
        "incomplete": {"price_range": None, "avg_trade_size": None, "vwap": 99},
        "momentum_is_range": {"price_momentum": 3},
        "one_trade_has_no_range": {"trade_count": 1, "avg_trade_size": 6},
        "sizes_add_up": {"total_trade_volume": 7},
        "volatility_within_range": {"price_volatility": 2.1},
        "vwap_within_range": {"vwap": 7.9},
    }
    rows = [
        (name, T0, *(valid_measures | overrides).values())
        for name, overrides in cases.items()
    ]
    violations_df = store_audit.find_rule_violations(
        create_df(spark, bar_schema(MEASURES), rows)
    )
    assert collect_sorted_rows(violations_df) == [
        (rule, T0, rule) for rule in list(cases)[2:]
    ]


def test_write_lag_is_measured_from_bar_start_and_end(spark):
    writes = [
        ("A", 0, 10_000),
        ("A", 0, 90_000),
        ("B", 59, 20_000),
        ("A", 60, 0),
        (None, 0, 0),
    ]
    log_df = revisions(
        spark,
        [
            (symbol, minute, 1, 0, minute_ms(minute) + lag_ms)
            for symbol, minute, lag_ms in writes
        ],
    )
    assert collect_sorted_rows(store_audit.write_lag(log_df)) == [
        ("price", minute_ms(0), 2, 15_000, 20_000, -5_000, 30_000),
        ("price", minute_ms(60), 1, 0, 0, -60_000, -60_000),
    ]


def test_validates_only_parameters_used_by_route(spark):
    request_rows = [
        (T0, "data", "A", "price", "15m"),
        (T0, "data", "a", "Price", "1m"),
        (T0 + HOUR_MS - 1, "data", None, None, None),
        (T0, "latest", "?", " vwap", "?"),
        (T0, "changes", "?", "?", "2m"),
        (T0 + HOUR_MS, "symbols", "?", "?", "?"),
    ]
    assert collect_sorted_rows(
        count_invalid_requests(requests(spark, request_rows), symbols(spark, "A"))
    ) == [
        ("changes", T0, 1, 0, 1, 0),
        ("data", T0, 3, 2, 1, 2),
        ("latest", T0, 1, 1, 0, 0),
        ("symbols", T0 + HOUR_MS, 1, 0, 0, 0),
    ]
