"""Tests that stateful streaming jobs preserve their state across micro-batches and crashes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_millis

from tests.builders import (
    T0,
    create_df,
    minute_ms,
    payload,
    collect_sorted_rows,
    write_batch,
)
from tests.streams import (
    crash_before_commit,
    get_job_paths,
    replay_with_crash,
    create_replay_stream,
)
from tickloom.catalog import DAY_MS, MINUTE_MS, VWAP
from tickloom.operators.membership import BloomFilter, IdBitmap
from tickloom.operators.revisions import latest_rows_per_key
from tickloom.sources.change_log import ChangeLog
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.replay import Replay
from tickloom.streaming.alerts import alerts_job, alerts_table, standing_alerts
from tickloom.streaming.sightings import deduplicate_trades_job
from tickloom.streaming.stalls import feed_stalls, stalls_job, stalls_table
from tickloom.streaming.ticker import ticker_job
from tickloom.streaming.upsert import current_values_job, current_values_table


def bar_payload(minute: int, price: float, symbol: str = "AAA") -> bytes:
    return payload(symbol, minute * MINUTE_MS, price)


@pytest.mark.parametrize(
    "memory",
    [IdBitmap(retention_ms=DAY_MS), BloomFilter(capacity=2)],
    ids=["exact", "bloom"],
)
def test_dedup_keeps_only_first_occurrence_of_trade(spark, folder, memory):
    replay, trades = create_replay_stream(
        spark,
        folder,
        [payload(price=5), payload(price=1), payload("BBB", price=6)],
        [
            payload(price=2),
            payload(price=7, trade_id=2),
            *[payload(price=8, trade_id=None)] * 2,
        ],
        [None],
        [payload(price=3), payload(price=4, trade_id=2), payload(price=9, trade_id=3)],
    )
    job = deduplicate_trades_job(trades, memory, *get_job_paths(folder))
    replay_with_crash(job, replay)
    output_rows = collect_sorted_rows(job.output.read(), "price", "delivery_no")
    assert output_rows == [(5, 0), (6, 0), (7, 1), (8, 1), (8, 1), (9, 3)]


@pytest.mark.parametrize("memory", [IdBitmap(), BloomFilter()], ids=["exact", "bloom"])
def test_small_batch_writes_only_changed_bitmap_words(spark, folder, memory):
    initial_batch = [payload(trade_id=64 * i) for i in range(2_000)]
    replay, trades = create_replay_stream(
        spark, folder, initial_batch, [payload(trade_id=64), payload(trade_id=65)]
    )
    deduplicate_trades_job(trades, memory, *get_job_paths(folder)).play(replay)
    state_df = spark.read.parquet(f"{folder}/checkpoint/seen")
    rows_per_batch = dict(state_df.groupBy("part").count().collect())
    assert rows_per_batch[0] > 1_500 and rows_per_batch[1] == 1


def test_state_updates_are_computed_from_cached_trades(
    spark, folder, monkeypatch, capsys
):
    monkeypatch.setattr(
        ChangeLog, "append", lambda log, changes, batch_id: changes.explain()
    )
    replay, trades = create_replay_stream(
        spark, folder, [payload(), payload(trade_id=None)]
    )
    deduplicate_trades_job(trades, IdBitmap(), *get_job_paths(folder)).play(replay)
    downstream_plan, cache_scan, _ = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert (
        cache_scan
        and "Scan" not in downstream_plan
        and "Exchange" not in downstream_plan
    )


@pytest.mark.parametrize("memory", [IdBitmap(), BloomFilter()], ids=["exact", "bloom"])
def test_dedup_state_includes_trades_emitted_just_before_crash(
    spark, folder, monkeypatch, memory
):
    def fail_append(*_) -> None:
        raise RuntimeError("power cut")

    ids_per_batch = [[None], [1, 1, None], [1], [1, 2]]
    replay, trades = create_replay_stream(
        spark, folder, *([payload(trade_id=n) for n in ids] for ids in ids_per_batch)
    )
    job = deduplicate_trades_job(trades, memory, *get_job_paths(folder))
    job.play(replay, portions=1)
    replay.release(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(ChangeLog, "append", fail_append)
        job.catch_up()
    job.catch_up()
    job.play(replay)
    output_rows = collect_sorted_rows(job.output.read(), "trade_id", "delivery_no")
    assert output_rows == [(None, 0), (None, 1), (1, 1), (2, 3)]


def test_change_log_compacts_batches_and_deletes_only_its_own_partitions(spark, folder):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def open_log() -> ChangeLog:
        return ChangeLog(spark, folder, "key long, n long", sum_by_key)

    log = open_log()
    for batch_id in [*range(3), *range(2, 17)]:
        log = open_log() if batch_id == 2 else log
        changes = [] if batch_id in (5, 7) else [(batch_id % 2, 1)]
        log.append(create_df(spark, "key long, n long", changes), batch_id)
    assert collect_sorted_rows(log.read()) == [(0, 9), (1, 6)]
    assert {Path(path).parent.name for path in log.read().inputFiles()} == {
        "part=7",
        "part=15",
        "part=16",
    }
    assert [int(path.rpartition("=")[2]) for path in log.superseded()] == [
        0,
        1,
        2,
        *range(8, 15),
    ]


def test_late_trade_updates_ticker_totals_but_not_last_trade(spark, folder):
    replay, trades = create_replay_stream(
        spark,
        folder,
        [payload(ms=9, price=1, trade_id=5)],
        [payload(ms=9, price=2, trade_id=5), payload(ms=9, price=3, trade_id=None)],
        [payload(ms=-DAY_MS, price=4, trade_id=6)],
    )
    job = ticker_job(trades, *get_job_paths(folder))
    replay_with_crash(job, replay)
    assert collect_sorted_rows(latest_rows_per_key(job.output.read(), ["symbol"])) == [
        ("AAA", T0 + 9, 5, 2, 4, 4)
    ]


def test_alerts_compare_across_batches_and_reflect_revisions(spark, folder):
    replay, trades = create_replay_stream(
        spark,
        folder,
        [
            bar_payload(0, 100),
            bar_payload(8, 100, "CALMED"),
            bar_payload(8, 100, "REBASED"),
            bar_payload(9, 100, "REBASED"),
        ],
        [bar_payload(10, 101), bar_payload(11, 101.5), bar_payload(9, 104, "CALMED")],
        [bar_payload(9, 96, "CALMED"), bar_payload(8, 150, "REBASED")],
        [bar_payload(60, 1)],
        [bar_payload(61, 1)],
    )
    target, checkpoint = get_job_paths(folder)
    replay_with_crash(alerts_job(trades, target, checkpoint), replay)
    assert collect_sorted_rows(standing_alerts(alerts_table(spark, target).read())) == [
        ("AAA", minute_ms(10), minute_ms(0), 1, "up"),
        ("REBASED", minute_ms(9), minute_ms(8), -20, "down"),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{target}/part=2"), "symbol") == [
        ("CALMED",),
        ("REBASED",),
    ]


def test_stalls_span_batches_and_are_split_by_late_messages(spark, folder):
    batches = [
        [0, 300_000],
        [600_001, 9 * DAY_MS],
        [DAY_MS],
        [-DAY_MS, 5, 9 * DAY_MS - 1],
    ]
    rows = [
        ("t", ms, batch_id)
        for batch_id, timestamps in enumerate(batches)
        for ms in timestamps
    ]
    messages_df = create_df(
        spark, "topic string, ms long, portion int", [*rows, ("u", 0, 0), ("u", 7, 3)]
    )
    replay = Replay(
        messages_df.withColumn("broker_time", timestamp_millis("ms")), "portion", folder
    )
    target, checkpoint = get_job_paths(folder)
    replay_with_crash(stalls_job(replay.inbox.stream(), target, checkpoint), replay)
    assert collect_sorted_rows(
        feed_stalls(stalls_table(spark, target).read()), "last_ms", "resumed_ms"
    ) == [
        (-DAY_MS, 0),
        (300_000, 600_001),
        (600_001, DAY_MS),
        (DAY_MS, 9 * DAY_MS - 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{target}/part=2").drop("topic")
    ) == [
        (600_001, DAY_MS, False),
        (600_001, 9 * DAY_MS, True),
        (DAY_MS, 9 * DAY_MS, False),
    ]


def test_upsert_ignores_stale_and_replayed_revisions(spark, folder):
    store = MetricStore(spark, f"{folder}/store").create()
    target, checkpoint = get_job_paths(folder)
    job = current_values_job(store.follow(), target, checkpoint)
    table = current_values_table(spark, target)
    write_batch(
        store, VWAP, 5, [("AAA", -1, 1), ("AAA", 0, 2), ("AAA", 1, 3), ("AAA", 9, 9)]
    )
    job.catch_up()
    existing_files = set(table.read().inputFiles())
    write_batch(store, VWAP, 4, [("AAA", 0, 99)])
    write_batch(store, VWAP, 6, [("AAA", 1, float("nan")), ("AAA", 2, 4)])
    crash_before_commit(job)
    job.catch_up()
    assert collect_sorted_rows(table.read(), "timestamp_ms", "value", "batch_id") == [
        (minute_ms(-1), 1, 5),
        (minute_ms(0), 2, 5),
        (minute_ms(1), None, 6),
        (minute_ms(2), 4, 6),
        (minute_ms(9), 9, 5),
    ]
    assert set(table.read().inputFiles()) > existing_files != set()
    assert spark.read.parquet(f"{target}/part=1").count() == 3
