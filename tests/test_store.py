"""Tests for metric stores: date partition pruning, compaction of old days, and connectors."""

from __future__ import annotations

import re

import pytest

from tests.builders import (
    archive,
    create_df,
    minute_ms,
    payload,
    collect_sorted_rows,
    write_batch,
)
from tests.streams import crash_before_commit, create_replay_stream
from tickloom.catalog import DAY_MS, HOUR_MS, MINUTE_MS, PRICE, VOLUME
from tickloom.dashboard import Dashboard
from tickloom.jobs.backfill import backfill_store
from tickloom.jobs.retention import retire_old_days
from tickloom.operators.revisions import current_values
from tickloom.operators.series import metric_series
from tickloom.sources.files import Folder
from tickloom.sources.metric_store import ConnectorStore, MetricStore, Store
from tickloom.streaming.bars import metrics_job

MINUTES_PER_DAY = 1_440


@pytest.fixture(scope="module")
def long_store(spark, tmp_path_factory) -> MetricStore:
    """Build a mostly compacted store of hourly bars: BUSY to 29 February, GONE to 6 January."""
    hour_counts = {"BUSY": 60 * 24, "GONE": 6 * 24}
    trades = [
        (symbol, hour * HOUR_MS, 1 + hour, 1)
        for symbol in hour_counts
        for hour in range(hour_counts[symbol])
    ]
    store = MetricStore(spark, str(tmp_path_factory.mktemp("long")))
    backfill_store(archive(spark, trades), store)
    retire_old_days(store)
    return store


def get_scanned_days(df) -> list[str]:
    return sorted(
        {re.search(r"bar_date=2024-([^/]+)", path)[1] for path in df.inputFiles()}
    )


def collect_query_results(store: Store) -> list[list[tuple]]:
    dashboard = Dashboard(store)
    queries = (
        dashboard.symbols,
        dashboard.all_latest,
        dashboard.all_series,
        dashboard.all_changes,
    )
    return [collect_sorted_rows(query()) for query in queries]


def collect_current_prices(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        current_values(store.revisions(PRICE)), "symbol", "timestamp_ms", "value"
    )


def test_latest_and_changes_scan_only_most_recent_partitions(long_store):
    dashboard = Dashboard(long_store)
    assert dashboard.latest("vwap").first().timestamp_ms == minute_ms(
        60 * MINUTES_PER_DAY - 60
    )
    assert (
        get_scanned_days(dashboard.latest("vwap"))
        == get_scanned_days(dashboard.changes("1h"))
        == ["02-29"]
    )
    assert get_scanned_days(
        dashboard.changes("1h", as_of_ms=minute_ms(31 * MINUTES_PER_DAY))
    ) == ["01-31", "02-01"]


def test_series_scans_only_partitions_needed_for_symbol(long_store):
    active_df, inactive_df = (
        Dashboard(long_store).series(symbol, "price", "1h")
        for symbol in ("BUSY", "GONE")
    )
    assert [point.avg_value for point in active_df.collect()] == list(
        range(1_341, 1_441)
    )
    assert get_scanned_days(active_df) == [f"02-{day}" for day in range(24, 30)]
    assert sum("_history.parquet" in path for path in active_df.inputFiles()) == 4
    assert [point.avg_value for point in inactive_df.collect()] == list(range(45, 145))


def test_all_series_reads_values_only_from_partitions_in_result(long_store):
    series = Dashboard(long_store).all_series()
    assert collect_sorted_rows(series) == collect_sorted_rows(
        metric_series(long_store.revisions())
    )
    january_days = [f"01-0{day}" for day in range(2, 7)]
    assert get_scanned_days(series) == january_days + [
        f"02-{day}" for day in range(25, 30)
    ]


def test_bulk_chart_labels_match_single_chart(spark, long_store):
    single_chart = Dashboard(long_store).chart("BUSY", "vwap", "30m").collect()
    assert [point.point_no for point in single_chart] == list(range(1, 101))
    labels = (
        "BUSY - VWAP (30m)",
        "2024-02-25 20:00:00",
        1_341,
        1_341,
        1_341,
        "2024-02-29 23:00:00",
    )
    assert single_chart[0] == ("BUSY", "vwap", "30m", 1, *labels)
    requests = [("BUSY", "vwap", "30m")] * 2 + [
        ("BUSY", "vwap", "15m"),
        ("GONE", "VWAP", "1m"),
        (),
    ]
    requests_df = create_df(
        spark, "symbol string, metric string, interval_name string", requests
    )
    assert (
        collect_sorted_rows(Dashboard(long_store).charts(requests_df)) == single_chart
    )


def test_compaction_preserves_query_results_on_failure_and_rerun(
    spark, folder, monkeypatch
):
    store = MetricStore(spark, folder).create()
    for metric in (PRICE, VOLUME):
        write_batch(
            store, metric, 3, [("A", 0, 1), (None, 0, 1), ("OLD", MINUTES_PER_DAY, 2)]
        )
        write_batch(
            store,
            metric,
            4,
            [("A", 0, 5), ("A", 2 * MINUTES_PER_DAY, 6), ("A", 3 * MINUTES_PER_DAY, 7)],
        )
    expected = collect_query_results(store)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write_file", lambda *_: 1 / 0)
        retire_old_days(store)
    assert collect_current_prices(store)[0] == ("A", minute_ms(0), 5)

    retire_old_days(store)
    files = set(store.revisions().inputFiles())
    retire_old_days(store)
    assert (
        collect_query_results(store) == expected
        and set(store.revisions().inputFiles()) == files
    )
    history = collect_sorted_rows(
        store.files(PRICE).history(), "symbol", *PRICE.measures, "batch_id"
    )
    assert history == [("A", 5, 5, 4), ("OLD", 2, 2, 3)]
    assert collect_sorted_rows(store.files(PRICE).recent(), PRICE.value) == [(6,), (7,)]
    assert sum("_log.parquet" in path for path in store.superseded()) == 2 * 3


def test_only_newer_revision_supersedes_compacted_bar(spark, folder):
    store = MetricStore(spark, folder).create()
    write_batch(
        store, PRICE, 5, [("A", 0, 1), ("B", 0, 1), ("A", 9 * MINUTES_PER_DAY, 1)]
    )
    retire_old_days(store)
    write_batch(store, PRICE, 6, [("A", 0, 2)])
    write_batch(store, PRICE, 4, [("B", 0, 3), ("C", 0, 4)])
    expected = [("A", minute_ms(0), 2), ("A", minute_ms(9 * MINUTES_PER_DAY), 1)]
    expected += [("B", minute_ms(0), 1), ("C", minute_ms(0), 4)]
    assert collect_current_prices(store) == expected
    retire_old_days(store)
    assert collect_current_prices(store) == expected and store.log(PRICE).count() == 4


def test_backfill_replaces_previously_compacted_backfill(spark, folder):
    store = MetricStore(spark, folder)
    write_batch(
        store, PRICE, 0, [("STREAMED", 0, 9), ("STREAMED", 9 * MINUTES_PER_DAY, 9)]
    )
    backfill_store(archive(spark, [("A", 0, 1, 1), ("A", MINUTE_MS, 1, 1)]), store)
    retire_old_days(store)
    backfill_store(archive(spark, [("A", 0, 2, 1)]), store)
    assert collect_current_prices(store)[:2] == [
        ("A", minute_ms(0), 2),
        ("STREAMED", minute_ms(0), 9),
    ]


def test_unpartitioned_logs_are_read_only(spark, folder):
    store = MetricStore(spark, folder)
    create_df(spark, "symbol string", [("A",)]).write.parquet(
        store.files(VOLUME).table.path
    )
    assert collect_sorted_rows(Dashboard(store).symbols()) == [("A",)]
    with pytest.raises(ValueError, match="not split by day"):
        retire_old_days(store)
    with pytest.raises(ValueError, match="not split by day"):
        store.writer(folder)


def test_connector_store_matches_parquet_store_across_runs(spark, folder):
    json_store = ConnectorStore(spark, "json", {"path": folder + "/{table}"})
    stores = MetricStore(spark, folder), json_store
    first_run = [payload(price=1), payload("BBB", -DAY_MS, 4)]
    second_run = [payload(price=2), payload(ms=MINUTE_MS, price=3)]
    for run, payloads in enumerate([first_run, second_run]):
        replay, trades = create_replay_stream(spark, f"{folder}/{run}", payloads)
        replay.release()
        for store_index, store in enumerate(stores):
            checkpoint = f"{folder}/{run}/{store_index}"
            job = metrics_job(trades, store.writer(checkpoint), checkpoint)
            if run and store_index:
                crash_before_commit(job)
            job.catch_up()
    assert collect_query_results(stores[1]) == collect_query_results(stores[0])
    assert [value for *_, value in collect_current_prices(stores[1])] == [2, 3, 4]


def test_connector_store_requires_table_placeholder(spark, folder):
    with pytest.raises(ValueError, match="{table}"):
        ConnectorStore(spark, "json", {"path": folder})
