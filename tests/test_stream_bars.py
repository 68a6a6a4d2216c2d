"""Tests for streaming bar aggregation: revisions, late data, restarts and the metric store."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.builders import archive, minute_ms, payload, collect_sorted_rows, symbols
from tests.comparison import run_sql
from tests.streams import (
    crash_before_commit,
    get_job_paths,
    replay_with_crash,
    create_replay_stream,
)
from tickloom.catalog import METRICS, MINUTE_MS, VOLUME, VWAP
from tickloom.operators.membership import IdBitmap
from tickloom.operators.revisions import current_bars
from tickloom.plans.definitions import with_views
from tickloom.plans.streams.queries import stream_live_revisions
from tickloom.session import configured
from tickloom.sources.metric_store import ConnectorStore, MetricStore
from tickloom.sources.topics import FolderTopics
from tickloom.streaming.application import metrics_application
from tickloom.streaming.bars import (
    WindowConfig,
    closed_bars_job,
    metrics_job,
    revisions_job,
)
from tickloom.streaming.handover import backfill_then_stream_job
from tickloom.streaming.lateness import lateness_job, lateness_totals
from tickloom.streaming.runner import run_live

# The second delivery leaves the watermark 1 ms short of closing minute 0; the third closes it.
DELIVERIES = (
    [payload(ms=1_000, quantity=2), payload(ms=20_000, quantity=1), b"{"],
    [payload(ms=50_000, quantity=2), payload(ms=359_999)],
    [payload(ms=30_000, quantity=8), payload(ms=360_000)],
    [payload(ms=40_000, quantity=16), payload(ms=60_000)],
)
# (batch ID, bar start time, trade count, volume)
EXPECTED_REVISIONS = [
    (0, minute_ms(0), 2, 3),
    (1, minute_ms(0), 3, 5),
    (1, minute_ms(5), 1, 1),
    (2, minute_ms(0), 4, 13),
    (2, minute_ms(6), 1, 1),
    (3, minute_ms(1), 1, 1),
]
TOTALS_COLUMNS = ("timestamp_ms", "trade_count", "total_trade_volume")


def test_revisions_are_written_exactly_once_to_all_tables_across_crash(spark, folder):
    replay, trades = create_replay_stream(spark, folder, *DELIVERIES)
    target, checkpoint = get_job_paths(folder)
    store = MetricStore(spark, target)
    replay_with_crash(
        metrics_job(trades, store.writer(checkpoint), checkpoint), replay, in_batch=2
    )
    assert (
        collect_sorted_rows(store.log(VOLUME), "batch_id", *TOTALS_COLUMNS)
        == EXPECTED_REVISIONS
    )
    for metric in METRICS:
        stored_rows = collect_sorted_rows(
            store.log(metric), "batch_id", "timestamp_ms", "metric"
        )
        assert stored_rows == [
            (*revision[:2], metric.tag) for revision in EXPECTED_REVISIONS
        ]


def test_restart_reads_only_new_deliveries_and_preserves_existing_files(spark, folder):
    replay, trades = create_replay_stream(spark, folder, *DELIVERIES)
    job = revisions_job(trades, *get_job_paths(folder))
    job.play(replay, portions=3)
    existing_files = set(job.output.read().inputFiles())
    restarted_query = job.play(replay)
    assert sum(batch.numInputRows for batch in restarted_query.recentProgress) == len(
        DELIVERIES[3]
    )
    assert existing_files < set(job.output.read().inputFiles())
    assert (
        collect_sorted_rows(job.output.read(), "delivery_no", *TOTALS_COLUMNS)
        == EXPECTED_REVISIONS
    )


def test_output_file_count_depends_on_batch_size_not_state_partitions(spark, folder):
    payloads = [payload(f"S{i}", ms) for i in range(300) for ms in (-1, 0)]
    replay, trades = create_replay_stream(spark, folder, payloads)
    store = MetricStore(spark, f"{folder}/store")
    checkpoint = f"{folder}/metrics"
    with configured(spark, {"spark.sql.shuffle.partitions": "64"}):
        query = metrics_job(trades, store.writer(checkpoint), checkpoint).play(replay)
        log_job = revisions_job(trades, *get_job_paths(folder))
        log_job.catch_up()
    assert query.recentProgress[0].stateOperators[0].numShufflePartitions == 64
    assert (store.revisions().count(), len(store.revisions().inputFiles())) == (
        4 * 600,
        4 * 2,
    )
    assert (log_job.output.read().count(), len(log_job.output.read().inputFiles())) == (
        600,
        1,
    )


def test_state_store_uses_rocksdb(spark, folder):
    replay, trades = create_replay_stream(spark, folder, *DELIVERIES)
    job = revisions_job(trades, *get_job_paths(folder))
    (state_operator,) = job.play(replay, portions=1).recentProgress[0].stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    replay_with_crash(job, replay)
    assert (
        collect_sorted_rows(job.output.read(), "delivery_no", *TOTALS_COLUMNS)
        == EXPECTED_REVISIONS
    )


def test_closed_bar_is_emitted_once_and_evicted_from_state(spark, folder):
    replay, trades = create_replay_stream(
        spark, folder, *DELIVERIES, [payload(ms=7 * MINUTE_MS)]
    )
    job = closed_bars_job(trades, *get_job_paths(folder))
    job.play(replay, portions=2)
    assert job.output.read().isEmpty()
    last_batch = job.play(replay).recentProgress[-1]
    assert collect_sorted_rows(job.output.read(), *TOTALS_COLUMNS) == [
        (minute_ms(0), 4, 13),
        (minute_ms(1), 1, 1),
    ]
    assert last_batch.stateOperators[0].numRowsTotal == 3


def test_closed_sliding_windows_are_evicted_from_state(spark, folder):
    later_batch = [payload(ms=60 * MINUTE_MS)]
    replay, trades = create_replay_stream(
        spark, folder, [payload(ms=0)], later_batch, later_batch
    )
    window_config = WindowConfig(width_ms=5 * MINUTE_MS, slide_ms=MINUTE_MS)
    job = revisions_job(trades, *get_job_paths(folder), windows=window_config)
    assert job.play(replay).recentProgress[-1].stateOperators[0].numRowsTotal == 5
    first_batch = job.output.read_partitions([0])
    assert collect_sorted_rows(first_batch, "timestamp_ms") == [
        (minute_ms(start),) for start in range(-4, 1)
    ]


@pytest.mark.parametrize(
    ("lateness_ms", "first_bar"),
    [(5 * MINUTE_MS, (4, 13, 1, 16)), (MINUTE_MS, (3, 5, 2, 24))],
)
def test_late_trades_are_counted_across_crash(spark, folder, lateness_ms, first_bar):
    replay, trades = create_replay_stream(
        spark, folder, *DELIVERIES[:3], [None], DELIVERIES[3]
    )
    job = lateness_job(trades, *get_job_paths(folder), lateness_ms)
    replay_with_crash(job, replay, in_batch=2)
    assert collect_sorted_rows(lateness_totals(job.output.read()))[0] == (
        "AAA",
        minute_ms(0),
        *first_bar,
    )


def test_sink_failure_stops_all_live_jobs(spark, folder):
    def fail_vwap_write(metric, bars, batch_id):
        if metric is VWAP:
            raise OSError("disk full")

    replay, trades = create_replay_stream(spark, folder, DELIVERIES[0])
    replay.release()
    jobs = [
        metrics_job(trades, fail_vwap_write, f"{folder}/{m.name}", [m])
        for m in (VOLUME, VWAP)
    ]
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_live(jobs, trigger_ms=100)
    assert spark.streams.active == []


def test_writes_bars_to_connector_store(spark, folder):
    replay, trades = create_replay_stream(spark, folder, DELIVERIES[0])
    writer = ConnectorStore(spark, "json", {"path": folder + "/{table}"}).writer(folder)
    metrics_job(trades, writer, f"{folder}/checkpoint").play(replay)
    for metric in METRICS:
        (document,) = spark.read.json(f"{folder}/{metric.table}").collect()
        assert (document.metric, document.batch_id) == (metric.tag, 0)
        assert set(metric.measures) < set(document.asDict())


def test_new_checkpoint_continues_from_stored_batch_ids(spark, folder):
    store = MetricStore(spark, f"{folder}/store")
    for run, quantity in enumerate([3, 7]):
        replay, trades = create_replay_stream(
            spark, f"{folder}/{run}", [payload(quantity=quantity)]
        )
        checkpoint = f"{folder}/{run}/checkpoint"
        metrics_job(trades, store.writer(checkpoint), checkpoint, [VOLUME]).play(replay)
    assert collect_sorted_rows(store.log(VOLUME), "batch_id", "total_trade_volume") == [
        (0, 3),
        (1, 7),
    ]


def test_log_rejects_job_with_different_checkpoint(spark, folder):
    replay, trades = create_replay_stream(spark, folder, DELIVERIES[0])
    target, checkpoint = get_job_paths(folder)
    Path(target, "batch_id=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="another checkpoint"):
        revisions_job(trades, target, checkpoint).play(replay)


def test_application_supports_trade_deduplication(spark, folder):
    original = payload(quantity=1)
    duplicate = payload(quantity=50)
    replay, _ = create_replay_stream(
        spark,
        folder,
        [original, duplicate],
        [duplicate, payload(quantity=2, trade_id=2)],
    )
    target, checkpoint = get_job_paths(folder)
    store = MetricStore(spark, target)
    topics = FolderTopics.of(replay.inbox)
    tracked_df = symbols(spark, "AAA")
    writer = store.writer(checkpoint)
    jobs = metrics_application(
        topics, tracked_df, writer, checkpoint, memory=IdBitmap()
    )
    while replay.waiting:
        replay.release(1)
        for job in jobs:
            job.catch_up()
    assert collect_sorted_rows(current_bars(store.logs()), *TOTALS_COLUMNS) == [
        (minute_ms(0), 2, 3)
    ]


def test_stateful_dedup_drops_recent_duplicates_across_crash(spark, folder):
    with_id = payload(quantity=1)
    without_id = payload(quantity=10, trade_id=None)
    replay, trades = create_replay_stream(
        spark, folder, [with_id, with_id, without_id], [without_id], [with_id]
    )
    job = revisions_job(
        trades, *get_job_paths(folder), windows=WindowConfig(drop_repeats=True)
    )
    replay_with_crash(job, replay)
    assert collect_sorted_rows(job.output.read(), *TOTALS_COLUMNS) == [
        (minute_ms(0), 2, 11),
        (minute_ms(0), 3, 21),
    ]


def test_stream_updates_backfilled_bars_across_crash(spark, folder):
    archive_rows = [("AAA", 0, 10, 1, 1), ("AAA", 0, 14, 1, None), ("AAA", 0, -1, 1, 2)]
    archive_rows += [("BBB", 999 * MINUTE_MS, 5, 1, 3)]
    duplicate = payload(ms=MINUTE_MS, price=99)
    new_trade = payload(price=18, quantity=2, trade_id=2)
    later_batch = [
        payload(price=6, quantity=0, trade_id=None),
        *[payload(ms=MINUTE_MS, trade_id=3)] * 2,
    ]
    replay, trades = create_replay_stream(
        spark, folder, [duplicate, new_trade], later_batch
    )
    store = MetricStore(spark, f"{folder}/store")
    checkpoint = f"{folder}/checkpoint"

    def create_job():
        return backfill_then_stream_job(
            archive(spark, archive_rows), trades, store, checkpoint
        )

    job = create_job()
    assert collect_sorted_rows(store.log(VOLUME), "symbol", "trade_count") == [
        ("AAA", 2),
        ("BBB", 1),
    ]
    job.play(replay, portions=1)
    replay.release()
    crash_before_commit(create_job())
    create_job().catch_up()
    assert collect_sorted_rows(current_bars(store.logs())) == [
        ("AAA", minute_ms(0), 4, 4, 1, 12, 12, pytest.approx((80 / 3) ** 0.5), 12, 15),
        ("AAA", minute_ms(1), 2, 2, 1, 10, 0, 0, 0, 10),
        ("BBB", minute_ms(999), 1, 1, 1, 5, 0, None, 0, 5),
    ]


# The first delivery is skipped; the rest arrive in three batches.
LIVE_VOLUMES_SQL = """
WITH deliveries AS (
    SELECT delivery_no, (row_number() OVER (ORDER BY delivery_no) - 2)
        // ceil((count(*) OVER () - 1) / 3)::BIGINT AS lot
    FROM (SELECT DISTINCT delivery_no FROM trade_messages)
    QUALIFY delivery_no > min(delivery_no) OVER ()
),
in_time AS (
    FROM subscribed_trades JOIN deliveries USING (delivery_no)
    WINDOW earlier AS (ORDER BY lot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY (minute_ms + 60000 <= max(trade_time_ms) OVER earlier - 300000) IS NOT TRUE
)
SELECT symbol, minute_ms, sum(quantity) AS volume FROM in_time GROUP BY ALL
"""


def test_live_application_revises_bars_as_deliveries_arrive(
    spark, odd_dir, monkeypatch
):
    trigger_calls = []
    original_trigger = DataStreamWriter.trigger

    def set_fast_trigger(writer, **kwargs):
        trigger_calls.append(kwargs)
        return original_trigger(writer, processingTime="100 milliseconds")

    monkeypatch.setattr(DataStreamWriter, "trigger", set_fast_trigger)
    revisions = collect_sorted_rows(stream_live_revisions(spark, odd_dir))
    assert trigger_calls == [{"processingTime": "10000 milliseconds"}]
    assert {row[0] for row in revisions} == {metric.name for metric in METRICS}
    volumes = [row[1:] for row in revisions if row[0] == "volume"]
    latest_volumes = {(symbol, start): value for symbol, start, _, value in volumes}
    expected = run_sql(with_views(LIVE_VOLUMES_SQL), odd_dir).to_pylist()
    assert latest_volumes == {
        (bar["symbol"], bar["minute_ms"]): bar["volume"] for bar in expected
    }
    assert (
        len(volumes) > len(latest_volumes)
        and len({batch_id for *_, batch_id, _ in volumes}) > 1
    )
