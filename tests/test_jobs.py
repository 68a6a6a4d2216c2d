"""Tests that batch jobs are idempotent and modify only the affected data."""

from __future__ import annotations

import random
from datetime import date

import pytest

from tests.builders import (
    archive,
    feed,
    create_df,
    messages,
    minute_ms,
    payload,
    revisions,
    collect_sorted_rows,
    symbols,
    write_batch,
)
from tests.comparison import assert_same_table
from tickloom.catalog import DAY_MS, METRICS, MINUTE_MS, PRICE, VOLUME
from tickloom.jobs.archive import validated_archive_table, merge_messages, seed_archive
from tickloom.jobs.backfill import (
    backfill_store,
    merge_archive_bars,
    store_current_values,
    value_table,
)
from tickloom.jobs.compaction import compact_store, compact_table
from tickloom.jobs.delivery import audit_delivery, resend_table
from tickloom.jobs.quarantine import quarantine_table
from tickloom.jobs.rebucket import BucketTable
from tickloom.operators.bars import trade_bars
from tickloom.operators.revisions import current_bars
from tickloom.operators.trades import archive_trades
from tickloom.sources.dataset import Dataset
from tickloom.sources.day_table import DayPartitionedTable
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.table import Table
from tickloom.sources.topics import open_topics
from tickloom.streaming.collector import collector_job


def test_backfill_replaces_changed_bars_and_is_idempotent(spark, folder):
    store = MetricStore(spark, folder)
    backfill_store(
        archive(spark, [("A", -DAY_MS, 1, 1), ("A", 0, 1, 2), ("B", 0, -1, 1)]), store
    )
    updated_archive = archive(spark, [("A", 0, 1, 2), ("A", 1, 1, 3)])
    backfill_store(updated_archive, store)
    assert collect_sorted_rows(current_bars(store.logs())) == [
        ("A", minute_ms(-1440), 1, 1, 1, 1, 0, None, 0, 1),
        ("A", minute_ms(0), 2, 5, 2.5, 1, 0, 0, 0, 1),
    ]
    rows_before = collect_sorted_rows(store.revisions().drop("record_id", "written_ms"))
    backfill_store(updated_archive, store)
    assert (
        collect_sorted_rows(store.revisions().drop("record_id", "written_ms"))
        == rows_before
    )
    for metric in METRICS:
        assert set(collect_sorted_rows(store.log(metric), "symbol", "metric")) == {
            ("A", metric.tag)
        }


def test_backfill_rerun_matches_full_recompute(spark, folder):
    rng = random.Random(2)
    store = MetricStore(spark, folder)
    offsets_ms = [
        day * DAY_MS + rng.randrange(20 * MINUTE_MS)
        for day in (0, 2)
        for _ in range(150)
    ]
    trades = [(rng.choice("AB"), ms, rng.random(), rng.random()) for ms in offsets_ms]
    isolated_trades = [("C", 0, 1, 1), ("A", DAY_MS, 1, 1)]
    for rows, num_partitions, width_ms in [
        (trades + isolated_trades, 1, MINUTE_MS),
        (trades + isolated_trades, 7, MINUTE_MS),
        (trades + isolated_trades, 2, 5 * MINUTE_MS),
        (trades, 2, 5 * MINUTE_MS),
    ]:
        stored_df = backfill_store(
            archive(spark, rows).repartition(num_partitions), store, width_ms
        )
        expected = trade_bars(archive_trades(archive(spark, rows)), width_ms).toArrow()
        assert_same_table(stored_df.toArrow(), expected)
        assert store.revisions().count() == 4 * len(expected)
        assert sum(
            count for (count,) in collect_sorted_rows(store.log(VOLUME), "trade_count")
        ) == len(rows)


def test_backfill_supersedes_earlier_revisions_but_not_later_ones(spark, folder):
    store = MetricStore(spark, folder)
    write_batch(store, VOLUME, 0, [("A", 0, 1), ("B", 0, 1), ("ONLY_STREAMED", 0, 1)])
    stored_df = backfill_store(archive(spark, [("A", 0, 1, 3), ("B", 0, 1, 3)]), store)
    assert collect_sorted_rows(stored_df, "symbol", VOLUME.value) == [
        ("A", 3),
        ("B", 3),
        ("ONLY_STREAMED", 1),
    ]
    write_batch(store, VOLUME, 1, [("B", 0, 5)])
    assert collect_sorted_rows(current_bars(store.logs()), "symbol", VOLUME.value)[
        :2
    ] == [("A", 3), ("B", 5)]


def test_compaction_is_idempotent(spark, folder, odd_dir):
    store = Dataset(spark, odd_dir).store
    target = compact_table(spark, folder)
    compact_store(store, target)
    rows_before = collect_sorted_rows(target.read())
    compact_store(store, target)
    assert collect_sorted_rows(target.read()) == rows_before != []
    assert all("/bar_date=" in path for path in target.read().inputFiles())


def test_repeated_bar_upsert_leaves_values_unchanged(spark, folder):
    target = value_table(spark, folder)
    store_current_values(
        revisions(spark, [("A", -1, 7), ("A", 0, 8), ("A", 2, 9)], VOLUME), target
    )
    trades = archive(spark, [("A", 0, 1, 2), ("A", 60_000, 1, 3)])
    merge_archive_bars(trades, target)
    volumes = target.read().filter("metric = 'volume'")
    assert collect_sorted_rows(
        volumes, "timestamp_ms", "metric_value", "previous_value", "outcome"
    ) == [
        (minute_ms(-1), 7, 7, "kept"),
        (minute_ms(0), 2, 8, "replaced"),
        (minute_ms(1), 3, None, "inserted"),
        (minute_ms(2), 9, 9, "kept"),
    ]
    rows_before = collect_sorted_rows(
        target.read(), "metric", "timestamp_ms", "metric_value"
    )
    merge_archive_bars(trades, target)
    assert (
        collect_sorted_rows(target.read(), "metric", "timestamp_ms", "metric_value")
        == rows_before
    )


def test_merge_messages_deduplicates_new_trades_and_quarantines_invalid_payloads(
    spark, folder
):
    target = validated_archive_table(spark, f"{folder}/trades")
    quarantine = quarantine_table(spark, f"{folder}/quarantine")
    # The last payload is deliberately invalid UTF-8.
    invalid_payloads = [payload(trade_id=None), b"\xc3("]
    valid_payloads = [
        payload(price=2),
        payload(price=5, trade_id=2),
        payload(price=3, trade_id=2),
    ]
    for _ in range(2):
        seed_archive(archive(spark, [("AAA", -DAY_MS, 1, 1, 1)] * 2), target)
        merge_messages(
            messages(spark, valid_payloads + invalid_payloads), target, quarantine
        )
    assert collect_sorted_rows(target.read(), "trade_id", "price", "origin") == [
        (1, 1, "archive"),
        (1, 1, "archive"),
        (2, 5, "messages"),
    ]
    quarantined_rows = collect_sorted_rows(
        quarantine.read(), "offset_no", "payload", "reason"
    )
    assert quarantined_rows == [
        (3, invalid_payloads[0], "no_id"),
        (4, invalid_payloads[1], "malformed"),
    ]


def test_refresh_rewrites_only_partitions_with_new_revisions(spark, folder):
    old_rows = [
        ("A", -1, 1, 0, 10),
        ("A", 0, 2, 0, 10),
        ("A", 1, 4, 5, 10),
        ("B", 0, 9, 0, 10),
    ]
    new_rows = [("A", 0, 6, 1, 20), ("A", 1, 99, 4, 20), ("A", 60, 7, 1, 20)]
    table = BucketTable(spark, folder, ["1h"])
    table.refresh(revisions(spark, old_rows))
    initial_files = set(table.read().inputFiles())
    table.refresh(revisions(spark, old_rows + new_rows))
    refreshed_files = set(table.read().inputFiles())
    table.refresh(revisions(spark, old_rows + new_rows))

    assert collect_sorted_rows(
        table.read(), "symbol", "bucket_ms", "bars", "avg_value"
    ) == [
        ("A", minute_ms(-60), 1, 1),
        ("A", minute_ms(0), 2, 5),
        ("A", minute_ms(60), 1, 7),
        ("B", minute_ms(0), 1, 9),
    ]
    assert (
        refreshed_files & initial_files
        == {path for path in initial_files if "2023-12-31" in path}
        != set()
    )
    assert set(table.read().inputFiles()) == refreshed_files


@pytest.mark.parametrize("stamp_ms", [5, 10])
def test_refresh_includes_late_committed_revision(spark, folder, stamp_ms):
    table = BucketTable(spark, folder, ["1h"])
    initial_rows = [("A", 0, 2, 7, 10)]
    table.refresh(revisions(spark, initial_rows))
    table.refresh(revisions(spark, [*initial_rows, ("B", 0, 4, 6, stamp_ms)]))
    assert collect_sorted_rows(table.read(), "symbol", "avg_value") == [
        ("A", 2),
        ("B", 4),
    ]


def test_bucket_catch_up_reads_only_changed_partitions(spark, folder, monkeypatch):
    store = MetricStore(spark, folder)
    table = BucketTable(spark, f"{folder}/buckets", ["1h"])
    backfill_store(
        archive(spark, [("A", -1, 1, 1), ("A", 0, 2, 1), ("GONE", 0, 3, 1)]), store
    )
    table.catch_up(store)
    backfill_store(archive(spark, [("A", 0, 4, 1)]), store)
    write_batch(store, PRICE, 0, [("B", 0, 5)])
    refresh_inputs = []
    original_refresh = table.refresh
    monkeypatch.setattr(
        table, "refresh", lambda df: refresh_inputs.append(df) or original_refresh(df)
    )
    for _ in range(2):
        table.catch_up(store)
    prices = table.read().filter("metric = 'price'")
    assert collect_sorted_rows(prices, "symbol", "avg_value") == [
        ("A", 1),
        ("A", 4),
        ("B", 5),
    ]
    assert (
        all("2024-01-01" in path for path in refresh_inputs[0].inputFiles())
        and not refresh_inputs[1].inputFiles()
    )


def test_missing_trades_found_by_delivery_audit_can_be_resent(spark, folder):
    sent_df = feed(
        spark, [("AAA", trade_id, 0, "0.000001", "1") for trade_id in (1, 2, 2)]
    )
    symbols_df = symbols(spark, "AAA")
    received_df = messages(spark, [payload(trade_id=1)])
    resend_queue = resend_table(spark, f"{folder}/resend")
    topics = open_topics(spark, f"{folder}/topics")
    for _ in range(2):
        counts = audit_delivery(sent_df, symbols_df, received_df, resend_queue)
    assert collect_sorted_rows(counts) == [("AAA", minute_ms(0), 2, 1, 1)]
    assert collect_sorted_rows(resend_queue.read(), "trade_id") == [(2,)]

    collector_job(
        resend_queue.stream(), symbols_df, topics, f"{folder}/checkpoint"
    ).catch_up()
    counts = audit_delivery(
        sent_df, symbols_df, received_df.unionByName(topics.read()), resend_queue
    )
    assert collect_sorted_rows(counts, "missing") == [(0,)]


def test_run_cleans_up_only_its_own_versions(spark, folder):
    schema = "value int, day date"
    day = date(2024, 1, 1)
    previous_run, current_run = (
        DayPartitionedTable(spark, folder, schema) for _ in range(2)
    )
    previous_run.replace_days(create_df(spark, schema, [(1, day), (0, None)]))
    snapshot_df = previous_run.read()
    for value in range(2, 6):
        current_run.replace_days(create_df(spark, schema, [(value, day)]))

    assert collect_sorted_rows(current_run.read()) == [(0, None), (5, day)]
    assert collect_sorted_rows(
        current_run.days_of(create_df(spark, schema, [(9, None)]))
    ) == [(0, None)]
    assert collect_sorted_rows(snapshot_df) == [(0, None), (1, day)]
    assert [path.rpartition("/")[2] for path in current_run.superseded()] == [
        "version=1",
        "version=4",
    ]


def test_batch_retry_writes_only_missing_partitions(spark, folder):
    schema = "value int, symbol string"
    table = Table(spark, folder, f"{schema}, batch_id long", ("symbol", "batch_id"))
    table.write_batch(create_df(spark, schema, [(1, "A"), (1, None)]), 7)
    table.write_batch(create_df(spark, schema, [(2, "A"), (2, None), (2, "B")]), 7)
    assert collect_sorted_rows(table.read()) == [(1, None, 7), (1, "A", 7), (2, "B", 7)]
