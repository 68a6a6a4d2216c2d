"""Tests for the CLI, run in-process on the shared test SparkSession."""

from __future__ import annotations

import json
import os
import signal
import threading
import time
from argparse import ArgumentTypeError
from pathlib import Path

import pytest

from tests.builders import T0, archive, feed, minute_ms
from tickloom.catalog import MINUTE_MS
from tickloom.cli import main
from tickloom.cli.options import duration_ms, instant_ms

FEED = [
    ("AAA", 1, 0, "10", "4"),
    ("AAA", 1, 0, "10", "4"),
    ("AAA", 2, MINUTE_MS, "12", "1"),
    ("BBB", 1, 0, "5", "1"),
    ("UNTRACKED", 1, 0, "5", "1"),
]
SUBSCRIPTION = "--topics ~/topics --symbols AAA,BBB --start earliest --once"


@pytest.fixture
def cli(spark, folder, capsys):
    """Return a CLI runner that expands ``~`` to the test directory and parses the JSON output."""

    def run(command: str) -> list[dict]:
        main([arg.replace("~", folder) for arg in command.split()])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


@pytest.fixture
def collected(spark, folder, cli):
    feed(spark, FEED).write.parquet(f"{folder}/feed")
    cli(
        "collect --source ~/feed --topics ~/topics --symbols AAA,BBB --checkpoint ~/collect --once"
    )


def test_feed_to_dashboard_end_to_end(cli, collected):
    cli("resend --topics ~/topics --checkpoint ~/collect")
    cli(f"metrics {SUBSCRIPTION} --store ~/store --checkpoint ~/metrics --dedup exact")
    assert cli("symbols --store ~/store") == [{"symbol": "AAA"}, {"symbol": "BBB"}]
    assert [
        point["avg_value"] for point in cli("series AAA volume 1m --store ~/store")
    ] == [4, 1]
    assert cli(f"latest price --store ~/store --last-seen {minute_ms(1)}") == [
        {"metric": "price", "timestamp_ms": minute_ms(1), "should_reload": False}
    ]
    changes = cli("changes 5m --store ~/store --ascending --as-of 2024-01-01T00:10")
    assert [row["price_text"] for row in changes] == ["0.00%", "20.00%"]
    assert cli("changes 5m --store ~/store --as-of now") == []
    (point,) = cli("chart BBB price 5m --store ~/store")
    assert (point["title"], point["last_updated"]) == (
        "BBB - Price (5m)",
        "2024-01-01 00:01:00",
    )

    cli("current-values --store ~/store --target ~/values --checkpoint ~/upsert --once")
    assert len(cli("report current-values ~/values")) == 4 * 3


def test_writes_and_queries_connector_store(cli, collected):
    store_options = "--store connector:json --connector-option path=~/documents/{table}"
    cli(f"metrics {SUBSCRIPTION} {store_options} --checkpoint ~/metrics")
    assert [
        point["avg_value"] for point in cli(f"series AAA volume 1m {store_options}")
    ] == [8, 1]


def test_archive_handover_and_partition_retention(
    spark, folder, cli, collected, capsys
):
    trades_df = archive(
        spark, [("AAA", -9 * 1440 * MINUTE_MS, 1, 7, 0), ("AAA", 0, 1, 2, 1)]
    )
    trades_df.write.parquet(f"{folder}/archive")
    cli(
        f"handover --source ~/archive {SUBSCRIPTION} --store ~/store --checkpoint ~/handover"
    )
    cli("retire --store ~/store --keep-days 3")
    assert [
        row["avg_value"] for row in cli("series AAA volume 1m --store ~/store")
    ] == [7, 2, 1]
    main(["superseded", "store", f"{folder}/store"])
    assert (
        capsys.readouterr().out.count("_log.parquet/bar_date=2023-12-23/part=-1\n") == 4
    )


@pytest.mark.parametrize(
    ("job", "options", "column", "values"),
    [
        ("bars", "--width 2m --slide 1m", "trade_count", [1, 1, 1, 2, 3]),
        ("ticker", "", "last_price", [5, 12]),
        ("alerts", "--percent 15", "price_change", [20]),
        ("lateness", "--lateness 1m", "dropped_count", [0, 0, 0]),
        ("stalls", "", "stall_ms", []),
    ],
)
def test_report_returns_streaming_job_output(
    cli, collected, job, options, column, values
):
    cli(f"{job} {SUBSCRIPTION} {options} --target ~/table --checkpoint ~/job")
    assert sorted(row[column] for row in cli(f"report {job} ~/table")) == values


def test_ingest_and_end_to_end_commands_accept_json(spark, folder, cli):
    feed(spark, FEED).write.json(f"{folder}/feed")
    cli(
        "ingest --source ~/feed --target ~/trades --quarantine ~/bad --checkpoint ~/ingest --once"
    )
    assert spark.read.parquet(f"{folder}/trades").count() == len(FEED)
    changes = cli(
        "end-to-end --source ~/feed --format json --symbols AAA --folder ~/all"
    )
    assert {(row["symbol"], row["price_change"]) for row in changes} == {("AAA", 20)}


def test_batch_maintenance(spark, folder, cli, collected, capsys):
    trades_df = archive(spark, [("AAA", 0, 1, 2, 1), ("AAA", MINUTE_MS, 1, 3, 9)])
    trades_df.write.parquet(f"{folder}/archive")
    cli("backfill --source ~/archive --store ~/store --width 5m")
    cli("compact --store ~/store --since 2024-01-01 --target ~/compact")
    cli("refresh-buckets --store ~/store --target ~/series")
    cli("merge-bars --source ~/archive --store ~/store --target ~/values")
    cli(
        "merge-trades --topics ~/topics --seed ~/archive --target ~/trades --quarantine ~/bad"
    )
    assert [bar["total_trade_volume"] for bar in cli("report compact ~/compact")] == [5]
    assert len(cli("report refresh-buckets ~/series")) == 4 * 3
    assert len(cli("report merge-bars ~/values")) == 4 * 2
    assert spark.read.parquet(f"{folder}/trades").count() == 4
    main(["superseded", "merge-bars", f"{folder}/values"])
    assert capsys.readouterr().out.endswith("/values/bar_date=2024-01-01/version=1\n")


def test_run_command_writes_plan_result(spark, folder, cli, odd_dir):
    cli(f"run latest_timestamps --data {odd_dir} --output ~/result")
    assert spark.read.parquet(f"{folder}/result").count() == 4


def test_streaming_job_shuts_down_gracefully_on_sigterm(spark, folder, cli):
    def terminate_after_first_batch() -> None:
        while not Path(folder, "live/commits/0").exists():
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    feed(spark, FEED).write.parquet(f"{folder}/feed")
    threading.Thread(target=terminate_after_first_batch, daemon=True).start()
    cli(
        "collect --source ~/feed --topics ~/topics --symbols @~/feed --checkpoint ~/live"
    )
    assert spark.streams.active == []
    assert spark.read.parquet(f"{folder}/topics").count() == len(FEED)


def test_parses_timestamps_and_durations():
    assert [duration_ms(text) for text in ("60ms", "10s", "5m")] == [
        60,
        10_000,
        300_000,
    ]
    assert {
        instant_ms(text) for text in (str(T0), "2024-01-01", "2024-01-01T01:00+01:00")
    } == {T0}
    with pytest.raises(ArgumentTypeError):
        duration_ms("5")
