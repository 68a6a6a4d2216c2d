"""Tests for topic publishing, topic subscriptions and landing file ingestion."""

from __future__ import annotations

from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.builders import T0, feed, messages, payload, collect_sorted_rows, symbols
from tests.streams import crash_before_commit, get_job_paths
from tickloom.catalog import MESSAGE_KEY
from tickloom.operators.messages import decode_trades, encode_trades
from tickloom.sources.dataset import FEED_SCHEMA
from tickloom.sources.table import Table
from tickloom.sources.topics import FolderTopics, open_topics
from tickloom.streaming.collector import (
    DeadLetterQueue,
    collector_job,
    replay_dead_letters,
)
from tickloom.streaming.ingest import feed_quarantine, ingest_job
from tickloom.streaming.runner import StreamJob


@dataclass
class FlakyTopics:
    """Test double that fails any batch containing a topic in ``refusing``.

    :meth:`refused` reports those topics only if ``candid`` is set.
    """

    working: FolderTopics
    refusing: set[str]
    candid: bool = False
    attempts: list[int] = field(default_factory=list)

    def publish(self, batch_df: DataFrame, delivery_no: int) -> None:
        self.attempts.append(delivery_no)
        if self.refusing & {row.topic for row in batch_df.collect()}:
            raise OSError("refused")
        self.working.publish(batch_df, delivery_no)

    def refused(self, topic_names: list[str]) -> list[str]:
        return [name for name in topic_names if self.candid and name in self.refusing]

    def next_delivery(self) -> int:
        return self.working.next_delivery()


@pytest.fixture
def landing(spark, folder) -> Table:
    return Table(spark, f"{folder}/feed", FEED_SCHEMA).create()


@pytest.fixture
def topics(spark, folder) -> FolderTopics:
    return open_topics(spark, f"{folder}/topics")


def create_feed_df(spark, *trades: tuple[str, int]) -> DataFrame:
    return feed(spark, [(symbol, trade_id, 0, "1", "1") for symbol, trade_id in trades])


def collect_published_trades(topics: FolderTopics) -> list[tuple]:
    return collect_sorted_rows(decode_trades(topics.read()), "topic", "trade_id")


def test_restarted_collector_does_not_republish_rows(spark, folder, landing, topics):
    job = collector_job(
        landing.stream(), symbols(spark, "A", "B"), topics, f"{folder}/checkpoint"
    )
    landing.append(create_feed_df(spark, ("A", 1), ("A", 1), ("a", 2), ("C", 3)))
    job.catch_up()
    landing.append(create_feed_df(spark, ("A", 4), ("B", 5)))
    crash_before_commit(job)
    files_before_restart = topics.read().inputFiles()
    job.catch_up()
    assert collect_published_trades(topics) == [
        ("trades_a", 1),
        ("trades_a", 1),
        ("trades_a", 4),
        ("trades_b", 5),
    ]
    assert sorted(topics.read().inputFiles()) == sorted(files_before_restart)
    assert len(set(collect_sorted_rows(topics.read(), *MESSAGE_KEY))) == 4
    assert {p.name for p in Path(topics.path).glob("t*")} == {
        "topic=trades_a",
        "topic=trades_b",
    }
    assert not any(path.is_dir() for path in Path(topics.path).glob("topic=*/*"))


def test_collector_with_new_checkpoint_continues_delivery_numbers(
    spark, folder, landing, topics
):
    landing.append(create_feed_df(spark, ("A", 1)))
    for run in ("first", "second"):
        collector_job(
            landing.stream(), symbols(spark, "A"), topics, f"{folder}/{run}"
        ).catch_up()
    assert collect_sorted_rows(topics.read(), "delivery_no") == [(0,), (1,)]


def test_failed_publish_is_logged_and_dead_lettered_without_blocking_other_topics(
    spark, folder, landing, topics, caplog
):
    checkpoint = f"{folder}/checkpoint"
    landing.append(create_feed_df(spark, ("A", 1), ("B", 2), ("C", 3)))
    flaky_topics = FlakyTopics(topics, {"trades_b"})
    collector_job(
        landing.stream(), symbols(spark, *"ABC"), flaky_topics, checkpoint
    ).catch_up()
    assert collect_published_trades(topics) == [("trades_a", 1), ("trades_c", 3)]
    assert "kept the messages for ['trades_b']" in caplog.text

    for _ in range(2):
        assert replay_dead_letters(spark, topics, checkpoint) == []
    assert collect_published_trades(topics) == [
        ("trades_a", 1),
        ("trades_b", 2),
        ("trades_c", 3),
    ]


@pytest.mark.parametrize("failing", [1, 4, 16])
def test_overlong_topic_names_do_not_block_other_topics(
    spark, folder, landing, topics, failing
):
    valid_trades = [(f"s{i:02}", i) for i in range(40)]
    invalid_trades = [(f"s{2 * i:02}".ljust(300, "x"), 100 + i) for i in range(failing)]
    landing.append(create_feed_df(spark, *valid_trades, *invalid_trades))
    symbols_df = symbols(spark, *dict(valid_trades + invalid_trades))
    checkpoint = f"{folder}/checkpoint"
    collector_job(landing.stream(), symbols_df, topics, checkpoint).catch_up()
    assert collect_published_trades(topics) == [
        (f"trades_{name}", trade_id) for name, trade_id in valid_trades
    ]
    dead_letters_df = decode_trades(DeadLetterQueue(spark, checkpoint).read())
    assert collect_sorted_rows(dead_letters_df, "symbol", "trade_id") == invalid_trades


def test_dead_letter_replay_skips_topics_that_still_fail(
    spark, folder, landing, topics
):
    symbol_names = "abcdefgh"
    checkpoint = f"{folder}/checkpoint"
    flaky_topics = FlakyTopics(topics, {f"trades_{name}" for name in "abcde"})
    for trade_id in (1, 2):
        landing.append(
            create_feed_df(spark, *((name, trade_id) for name in symbol_names))
        )
        collector_job(
            landing.stream(), symbols(spark, *symbol_names), flaky_topics, checkpoint
        ).catch_up()
        flaky_topics.candid = True
    assert collect_published_trades(topics) == [
        (f"trades_{name}", n) for name in "fgh" for n in (1, 2)
    ]

    assert replay_dead_letters(
        spark, FlakyTopics(topics, {"trades_c"}, True), checkpoint
    ) == ["trades_c"]
    assert collect_published_trades(topics) == [
        (f"trades_{name}", n) for name in "abdefgh" for n in (1, 2)
    ]
    assert len(set(collect_sorted_rows(topics.read(), *MESSAGE_KEY))) == 14
    dead_letters_df = DeadLetterQueue(spark, checkpoint).read()
    assert collect_sorted_rows(dead_letters_df, "topic", "delivery_no") == [
        ("trades_c", 0),
        ("trades_c", 1),
    ]


def test_publish_raises_if_it_would_hide_externally_written_files(spark, topics):
    messages(spark, [payload()]).write.mode("append").parquet(topics.path)
    with pytest.raises(ValueError, match="would hide"):
        topics.publish(encode_trades(create_feed_df(spark, ("A", 1))), 1)


def test_retry_completes_partially_published_delivery(spark, topics):
    trades = [("A", 1), ("A", 1), ("A", 2), ("B", 3)]
    topics.publish(encode_trades(create_feed_df(spark, *trades[:1])), 0)
    # Simulate task output left behind by a job that crashed before committing.
    topics.read().write.partitionBy("topic").parquet(
        f"{topics.path}/_temporary/0/task_0"
    )
    for _ in range(2):
        topics.publish(encode_trades(create_feed_df(spark, *trades)), 0)
    assert collect_published_trades(topics) == [
        ("trades_a", 1),
        ("trades_a", 1),
        ("trades_a", 2),
        ("trades_b", 3),
    ]
    assert len(set(collect_sorted_rows(topics.read(), *MESSAGE_KEY))) == 4
    assert not Path(topics.path, "_spark_metadata").exists()


def test_publish_rejects_directory_with_streaming_commit_log(spark, topics):
    Path(topics.path, "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="would hide"):
        topics.publish(encode_trades(create_feed_df(spark, ("A", 1))), 0)


def test_collector_detects_outage_by_probing_sink(spark, folder, landing, topics):
    symbol_names = [f"s{i}" for i in range(64)]
    checkpoint = f"{folder}/checkpoint"
    landing.append(create_feed_df(spark, *((name, 1) for name in symbol_names)))
    unavailable_topics = FlakyTopics(
        topics, {f"trades_{name}" for name in symbol_names}, candid=True
    )
    collector_job(
        landing.stream(), symbols(spark, *symbol_names), unavailable_topics, checkpoint
    ).catch_up()
    assert len(unavailable_topics.attempts) == 1
    assert DeadLetterQueue(spark, checkpoint).read().count() == len(symbol_names)


@pytest.mark.parametrize(
    ("start", "read"), [("latest", [2, 4]), ("earliest", [1, 2, 4])]
)
def test_starting_offsets_apply_only_to_first_run(spark, folder, topics, start, read):
    target, checkpoint = get_job_paths(folder)

    def create_subscriber_job() -> StreamJob:
        messages_df = topics.subscribe(symbols(spark, "A"), checkpoint, start)
        return StreamJob.to_log(decode_trades(messages_df), target, checkpoint)

    topics.publish(encode_trades(create_feed_df(spark, ("A", 1))), 0)
    job = create_subscriber_job()
    topics.publish(encode_trades(create_feed_df(spark, ("A", 2), ("B", 3))), 1)
    job.catch_up()
    topics.publish(encode_trades(create_feed_df(spark, ("A", 4))), 2)
    create_subscriber_job().catch_up()
    assert collect_sorted_rows(job.output.read(), "trade_id") == [
        (trade_id,) for trade_id in read
    ]


def test_subscribe_rejects_unknown_starting_offsets(spark, folder, topics):
    with pytest.raises(ValueError, match="latest"):
        topics.subscribe(symbols(spark, "A"), folder, "newest")


def test_kafka_subscribe_sets_options_and_returns_decodable_records(
    spark, folder, monkeypatch
):
    column_mapping = {
        "partition_no": "partition",
        "offset_no": "offset",
        "broker_time": "timestamp",
    }
    records_df = messages(spark, [payload()]).withColumnsRenamed(
        column_mapping | {"payload": "value"}
    )
    reader_options = {}
    monkeypatch.setattr(
        DataStreamReader,
        "options",
        lambda self, **kwargs: reader_options.update(kwargs) or self,
    )
    monkeypatch.setattr(
        DataStreamReader, "load", lambda self: records_df.drop("delivery_no")
    )

    kafka = open_topics(
        spark, "kafka://broker.invalid:9092", {"maxOffsetsPerTrigger": "5"}
    )
    trades_df = decode_trades(
        kafka.subscribe(symbols(spark, "BBB", "AAA", "aaa"), folder)
    )
    assert collect_sorted_rows(trades_df, *MESSAGE_KEY, "symbol") == [
        ("trades_aaa", 0, 0, "AAA")
    ]
    assert reader_options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "trades_aaa,trades_bbb",
        "startingOffsets": "latest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "5",
    }


def test_kafka_publish_writes_topic_and_value_columns(spark, monkeypatch):
    sent_records = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self: sent_records.extend(self._df.collect())
    )
    batch_df = encode_trades(feed(spark, [("AAA", 1, 0, "10", "1")]))
    open_topics(spark, "kafka://broker.invalid:9092").publish(batch_df, 0)
    assert [record.asDict() for record in sent_records] == [
        {"topic": "trades_aaa", "value": payload()}
    ]


def test_kafka_rejects_invalid_names_and_all_topics_if_brokers_are_unreachable(
    spark, monkeypatch
):
    mock_connect = MagicMock(side_effect=[OSError, MagicMock(), OSError, OSError])
    monkeypatch.setattr(
        "tickloom.sources.topics.socket", MagicMock(create_connection=mock_connect)
    )
    kafka = open_topics(spark, "kafka://one.invalid:9092,two.invalid:9092")
    topic_names = ["trades_a", "trades_a b", "x" * 250]
    assert [kafka.refused(topic_names) for _ in range(2)] == [
        topic_names[1:],
        topic_names,
    ]


def test_batch_bytes_splits_backlog_into_micro_batches(spark, folder, topics):
    for delivery_no in range(2):
        topics.publish(encode_trades(create_feed_df(spark, ("A", 1))), delivery_no)
    backlog_df = FolderTopics(spark, topics.path, batch_bytes=1).stream()
    job = StreamJob.to_log(backlog_df, *get_job_paths(folder))
    job.catch_up()
    assert collect_sorted_rows(job.output.read(), "batch_id", "delivery_no") == [
        (0, 0),
        (1, 1),
    ]


def test_ingest_loads_or_quarantines_each_line_exactly_once(spark, tmp_path):
    # Synthetic feed lines, two of which are deliberately corrupted.
    valid_line = f'{{"symbol":"A","trade_time_ms":{T0},"price":" 1e1 ","quantity":"0"}}'
    source, target, quarantine, checkpoint = (str(tmp_path / name) for name in "stqc")
    Path(source).mkdir()
    Path(source, "1.json").write_text(
        "\n".join([valid_line, valid_line.replace("1e1", "1,5"), valid_line[:9]])
    )
    job = ingest_job(spark, source, target, quarantine, checkpoint)
    crash_before_commit(job)
    job.catch_up()
    Path(source, "2.json").write_text(valid_line.replace(str(T0), str(T0 - 1)))
    for _ in range(2):
        job.catch_up()

    loaded_rows = collect_sorted_rows(job.output.read(), "trade_date", "price")
    assert [(str(day), price) for day, price in loaded_rows] == [
        ("2023-12-31", 10),
        ("2024-01-01", 10),
    ]
    assert collect_sorted_rows(
        feed_quarantine(spark, quarantine).read(), "reason", "price", "bad_line"
    ) == [
        ("bad_price", " 1,5 ", None),
        ("malformed", None, valid_line[:9]),
    ]
