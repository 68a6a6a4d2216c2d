"""Query plans that run a streaming job over recorded input and return its output tables.

Some plans have all input available at startup, so no trade is late. Others replay one delivery
per micro-batch, so bars are revised and finalized and late trades are dropped as in production.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from tickloom.catalog import (
    BAR_KEY,
    METRICS,
    MINUTE_MS,
    PRICE,
    TRADE_KEY,
    VOLATILITY,
    VOLUME,
    VWAP,
    Metric,
)
from tickloom.dashboard import Dashboard
from tickloom.operators.bars import metric_rows
from tickloom.operators.changes import CHANGE_COLUMNS
from tickloom.operators.dedup import trades_with_id
from tickloom.operators.membership import BloomFilter, IdBitmap
from tickloom.operators.messages import decode_trades
from tickloom.operators.revisions import (
    VALUE_KEY,
    current_bars,
    latest_rows_per_key,
    union_all,
)
from tickloom.operators.series import BUCKET_VALUES, SERIES_KEY
from tickloom.session import run_concurrently, scratch_folder
from tickloom.sources.dataset import Dataset
from tickloom.sources.metric_store import ConnectorStore, MetricStore
from tickloom.sources.replay import Replay
from tickloom.sources.topics import FolderTopics
from tickloom.streaming.alerts import alerts_job, alerts_table, standing_alerts
from tickloom.streaming.application import feed_to_changes, metrics_application
from tickloom.streaming.bars import (
    WindowConfig,
    closed_bars_job,
    metrics_job,
    revisions_job,
)
from tickloom.streaming.handover import backfill_then_stream_job
from tickloom.streaming.lateness import lateness_job, lateness_totals
from tickloom.streaming.sightings import deduplicate_trades_job
from tickloom.streaming.stalls import feed_stalls, stalls_job, stalls_table
from tickloom.streaming.ticker import ticker_job
from tickloom.streaming.upsert import current_values_job, current_values_table

_TOTALS = ("trade_count", "total_trade_volume", "rolling_avg_price", "vwap")
_LOG_REPLAY_BATCHES = 3
_LIVE_ARRIVALS = 3


def _stream_topic_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trades(Dataset(spark, data_dir).topics.stream())


def _replayed_trades(spark: SparkSession, data_dir: str) -> tuple[Replay, DataFrame]:
    replay = _create_replay(Dataset(spark, data_dir))
    return replay, decode_trades(replay.inbox.stream())


def _create_replay(data: Dataset) -> Replay:
    return Replay(
        data.topics.read(), "delivery_no", scratch_folder(data.spark, "replay")
    )


def _target_and_checkpoint(spark: SparkSession, label: str) -> tuple[str, str]:
    scratch_dir = scratch_folder(spark, label)
    return f"{scratch_dir}/output", f"{scratch_dir}/progress"


def _streamed_bars(
    spark: SparkSession, data_dir: str, metrics: Sequence[Metric]
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    target, checkpoint = _target_and_checkpoint(spark, "metrics")
    store = MetricStore(spark, target)
    (job,) = metrics_application(
        dataset.topics,
        dataset.symbols.read(),
        store.writer(checkpoint),
        checkpoint,
        "earliest",
        metrics,
    )
    job.catch_up()
    return current_bars(store.logs(metrics))


def stream_trade_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracked topics into all four metric tables, and join their current bars."""
    return _streamed_bars(spark, data_dir, METRICS)


def stream_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracked topics into the volume table (trade count, volume and mean size)."""
    return metric_rows(_streamed_bars(spark, data_dir, [VOLUME]), VOLUME)


def stream_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracked topics into the price table (mean price and momentum)."""
    return metric_rows(_streamed_bars(spark, data_dir, [PRICE]), PRICE)


def stream_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracked topics into the volatility table (price standard deviation and range)."""
    return metric_rows(_streamed_bars(spark, data_dir, [VOLATILITY]), VOLATILITY)


def stream_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the tracked topics into the volume-weighted average price (VWAP) table."""
    return metric_rows(_streamed_bars(spark, data_dir, [VWAP]), VWAP)


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay half of the deliveries, then resume from the checkpoint in a new application."""
    dataset = Dataset(spark, data_dir)
    replay = _create_replay(dataset)
    target, checkpoint = _target_and_checkpoint(spark, "restart")
    store = MetricStore(spark, target)
    topics = FolderTopics.of(replay.inbox)
    for num_batches in (len(replay.waiting) // 2, None):
        (job,) = metrics_application(
            topics,
            dataset.symbols.read(),
            store.writer(checkpoint),
            checkpoint,
            "earliest",
        )
        job.play(replay, portions=num_batches)
    return current_bars(store.logs()).drop(
        "avg_trade_size", "price_momentum", "price_range"
    )


def stream_live_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application with production defaults and return every appended revision.

    The job subscribes after the first delivery, which it therefore skips, and runs on a 10-second
    trigger. The remaining deliveries arrive in three batches while it runs. In production it runs
    indefinitely; here it is stopped once the last batch is committed.
    """
    dataset = Dataset(spark, data_dir)
    replay = _create_replay(dataset)
    target, checkpoint = _target_and_checkpoint(spark, "live")
    store = MetricStore(spark, target)
    topics = FolderTopics.of(replay.inbox)
    replay.release(1)
    (job,) = metrics_application(
        topics, dataset.symbols.read(), store.writer(checkpoint), checkpoint
    )
    job.play_live(replay, _LIVE_ARRIVALS)
    return store.revisions().select(
        *VALUE_KEY, "batch_id", col("value").alias("metric_value")
    )


def archive_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bars from the archive, then stream the tracked topics, counting any overlap once."""
    dataset = Dataset(spark, data_dir)
    target, checkpoint = _target_and_checkpoint(spark, "handover")
    store = MetricStore(spark, target)
    trades = decode_trades(
        dataset.topics.subscribe(dataset.symbols.read(), checkpoint, "earliest")
    )
    backfill_then_stream_job(
        dataset.archive.read(), trades, store, checkpoint
    ).catch_up()
    measures = ("rolling_avg_price", "price_range", "price_volatility", "vwap")
    return current_bars(store.logs()).select(
        *BAR_KEY, "trade_count", VOLUME.value, *measures
    )


def connector_store_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard responses from a JSON store written by two independent runs.

    The first run reads only the earliest delivery. The second reads them all with a new checkpoint.
    """
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "connector")
    store = ConnectorStore(spark, "json", {"path": scratch_dir + "/{table}"})
    (first_delivery,) = dataset.topics.read().agg(F.min("delivery_no")).first()
    messages = dataset.topics.subscribe(dataset.symbols.read(), scratch_dir, "earliest")
    for run_id, source in enumerate(
        [messages.filter(col("delivery_no") == first_delivery), messages]
    ):
        checkpoint = f"{scratch_dir}/run-{run_id}"
        metrics_job(
            decode_trades(source), store.writer(checkpoint), checkpoint
        ).catch_up()

    dashboard = Dashboard(store)
    responses = {
        "symbols": dashboard.symbols(),
        "latest": dashboard.all_latest().withColumnRenamed("timestamp_ms", "time_ms"),
        "data": dashboard.all_series().withColumnRenamed("bucket_ms", "time_ms"),
        "changes": dashboard.all_changes(),
    }
    combined = union_all(
        df.withColumn("route", lit(route)) for route, df in responses.items()
    )
    change_cols = ("price_change", "volume_change")
    return combined.select(
        "route", *SERIES_KEY, "time_ms", *BUCKET_VALUES, *change_cols
    )


def feed_to_symbol_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from feed to topics, stored bars and per-symbol changes."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = scratch_folder(spark, "end-to-end")
    changes = feed_to_changes(
        dataset.feed.stream(), dataset.symbols.read(), scratch_dir
    )
    return changes.select("interval_name", *CHANGE_COLUMNS)


def stream_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's running totals after every delivery that updated it."""
    replay, trades = _replayed_trades(spark, data_dir)
    job = revisions_job(trades, *_target_and_checkpoint(spark, "revisions"), _TOTALS)
    job.play(replay)
    return job.output.read().select("delivery_no", *BAR_KEY, *_TOTALS)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-bar totals of accepted trades and of late trades delivered after it closed."""
    replay, trades = _replayed_trades(spark, data_dir)
    job = lateness_job(trades, *_target_and_checkpoint(spark, "lateness"))
    job.play(replay)
    return lateness_totals(job.output.read())


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized bars, each emitted once."""
    measures = (
        "trade_count",
        "total_trade_volume",
        "rolling_avg_price",
        "price_range",
        "vwap",
    )
    replay, trades = _replayed_trades(spark, data_dir)
    job = closed_bars_job(
        trades, *_target_and_checkpoint(spark, "closed-bars"), measures
    )
    job.play(replay)
    return job.output.read().select(*BAR_KEY, *measures)


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from a deduplicated stream, keeping the first occurrence of each trade."""
    trades = _stream_topic_trades(spark, data_dir)
    dedup_job = deduplicate_trades_job(
        trades, IdBitmap(), *_target_and_checkpoint(spark, "sightings")
    )
    dedup_job.catch_up()
    job = revisions_job(
        dedup_job.output.stream(), *_target_and_checkpoint(spark, "revisions"), _TOTALS
    )
    job.catch_up()
    return latest_rows_per_key(job.output.read().drop("delivery_no"), BAR_KEY)


def stream_approx_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each trade's first occurrence using a Bloom filter; false positives drop new trades."""
    replay, trades = _replayed_trades(spark, data_dir)
    trade_keys = trades_with_id(trades).select(*TRADE_KEY, "delivery_no")
    target, checkpoint = _target_and_checkpoint(spark, "sightings")
    job = deduplicate_trades_job(
        trade_keys, BloomFilter(), target, checkpoint, ["delivery_no"]
    )
    job.play(replay)
    return job.output.read().drop("batch_id")


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the four metric logs, batched by write time, and upsert their current values."""
    store = Dataset(spark, data_dir).store
    first_ms, last_ms = (
        store.revisions().agg(F.min("written_ms"), F.max("written_ms")).first()
    )
    replay_batch = width_bucket(
        "written_ms", lit(first_ms or 0), lit((last_ms or 0) + 1), _LOG_REPLAY_BATCHES
    )

    def create_log_replay(metric: Metric) -> Replay:
        batched_log = store.log(metric).withColumn("portion", replay_batch)
        return Replay(batched_log, "portion", scratch_folder(spark, "replay"))

    replays = run_concurrently(spark, create_log_replay, METRICS)
    logs = {metric: replay.inbox.stream() for metric, replay in zip(METRICS, replays)}
    target, checkpoint = _target_and_checkpoint(spark, "current-values")
    current_values_job(logs, target, checkpoint).play(*replays)
    current = current_values_table(spark, target).read()
    return current.select(*VALUE_KEY, col("value").alias("metric_value"), "batch_id")


def stream_last_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade and running totals for each symbol."""
    job = ticker_job(
        _stream_topic_trades(spark, data_dir), *_target_and_checkpoint(spark, "ticker")
    )
    job.catch_up()
    return latest_rows_per_key(job.output.read(), ["symbol"])


def stream_sliding_price_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price trends over five-minute sliding windows with a one-minute slide."""
    job = revisions_job(
        _stream_topic_trades(spark, data_dir),
        *_target_and_checkpoint(spark, "sliding"),
        measures=("trade_count", "rolling_avg_price", "price_momentum", "vwap"),
        windows=WindowConfig(width_ms=5 * MINUTE_MS, slide_ms=MINUTE_MS),
    )
    job.catch_up()
    trends = latest_rows_per_key(job.output.read().drop("delivery_no"), BAR_KEY)
    return trends.withColumnRenamed("timestamp_ms", "window_start_ms")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bars whose price moved by at least 1% within ten minutes."""
    target, checkpoint = _target_and_checkpoint(spark, "alerts")
    alerts_job(_stream_topic_trades(spark, data_dir), target, checkpoint).catch_up()
    return standing_alerts(alerts_table(spark, target).read())


def stream_feed_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods longer than five minutes in which a topic received no messages."""
    target, checkpoint = _target_and_checkpoint(spark, "stalls")
    stalls_job(Dataset(spark, data_dir).topics.stream(), target, checkpoint).catch_up()
    return feed_stalls(stalls_table(spark, target).read())
