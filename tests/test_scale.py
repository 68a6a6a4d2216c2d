"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import create_df, collect_sorted_rows, symbols
from tickloom.dashboard import Dashboard
from tickloom.operators.dedup import deduplicate_trades
from tickloom.operators.joins import BROADCAST_ROWS, KeySalter, join_groups
from tickloom.operators.membership import BloomFilter, IdBitmap, filter_unseen_trades
from tickloom.operators.messages import decode_trades
from tickloom.operators.trades import filter_tracked
from tickloom.plans.index import all_plans
from tickloom.session import configured, materialise
from tickloom.sources.dataset import Dataset

PLANS = all_plans()
ANALYSES = [
    name
    for name, plan in PLANS.items()
    if plan.__module__.split(".")[-2] in ("dashboard", "market", "quality")
]
ID_SCHEMA = "symbol string, trade_id long, trade_time_ms long"
SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def physical_plan(result: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain("formatted")
    return buffer.getvalue()


def operators(result: DataFrame) -> list[str]:
    """Return the physical plan's operator names bottom-up, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(result), re.MULTILINE)


def get_shuffled_columns(result: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", physical_plan(result), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]


@pytest.mark.parametrize("name", ANALYSES)
def test_analyses_avoid_cross_joins_python_udfs_and_unpartitioned_windows(
    spark, odd_dir, monkeypatch, name
):
    captured_dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    captured_dfs.append(PLANS[name](spark, odd_dir))
    for plan in map(physical_plan, captured_dfs):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        assert not re.search(
            r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindow)", plan
        )


def test_bars_prune_columns_and_pre_aggregate_before_single_shuffle(spark, odd_dir):
    bars = PLANS["trade_bars_60ms"](spark, odd_dir)
    nodes = [
        node for node in operators(bars) if node.endswith(("Aggregate", "Exchange"))
    ]
    assert nodes == ["HashAggregate", "Exchange", "HashAggregate"]
    columns = "symbol:string,trade_time:timestamp,price:double,quantity:double"
    assert f"ReadSchema: struct<{columns}>" in physical_plan(bars)


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_trade_report",
        "hourly_bar_rollup",
        "largest_trades",
        "metric_series",
        "metric_series_all_revisions",
        "ohlc_candles",
        "topic_throughput",
        "trade_dedup",
        "trade_vwap_slippage",
    ],
)
def test_skewed_groups_are_reduced_before_first_shuffle(spark, odd_dir, name):
    nodes = operators(PLANS[name](spark, odd_dir))
    assert nodes[nodes.index("Exchange") - 1].endswith(
        ("Aggregate", "WindowGroupLimit")
    )


def test_pages_are_not_reshuffled_per_request(spark, odd_dir, monkeypatch):
    captured_dfs, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    captured_dfs.append(PLANS["series_requests"](spark, odd_dir))
    shuffles = [columns for df in captured_dfs for columns in get_shuffled_columns(df)]
    page_shuffles = [columns for columns in shuffles if "buckets" in columns]
    assert page_shuffles and not any(
        "request_ids" in columns for columns in page_shuffles
    )


@pytest.mark.parametrize("memory", [IdBitmap(), BloomFilter()], ids=["exact", "bloom"])
def test_membership_lookup_does_not_reshuffle_trade_ids(spark, memory):
    deltas = [
        memory.changes(create_df(spark, ID_SCHEMA, [("A", n, 0)])) for n in (1, 2)
    ]
    seen_ids = memory.holding(
        materialise(deltas[0].union(deltas[1]), "words"), in_pieces=True
    )
    trades = create_df(
        spark, ID_SCHEMA, [("A", n, ms) for n in (None, 1, 2, 3) for ms in (6, 5)]
    )
    unseen_df = filter_unseen_trades(
        deduplicate_trades(trades, ["trade_time_ms"]), seen_ids
    )
    assert (
        sum("trade_id" in columns for columns in get_shuffled_columns(unseen_df)) == 1
    )
    assert collect_sorted_rows(unseen_df) == [("A", 3, 5, 2)]


@pytest.mark.parametrize("memory", [IdBitmap(), BloomFilter()], ids=["exact", "bloom"])
def test_membership_lookup_is_skipped_when_state_is_empty(spark, memory):
    rows = [(None, 1, 0), ("A", 1, 0), ("A", 1, 0)]
    seen_ids = memory.holding(
        materialise(create_df(spark, memory.schema, []), "words"), in_pieces=True
    )
    unseen_df = filter_unseen_trades(create_df(spark, ID_SCHEMA, rows), seen_ids)
    assert not any(node.endswith(("Join", "Exchange")) for node in operators(unseen_df))
    assert collect_sorted_rows(unseen_df) == rows


def test_payload_is_parsed_at_most_twice(spark, odd_dir):
    trades = decode_trades(Dataset(spark, odd_dir).topics.read()).where("price > 1")
    assert physical_plan(trades).count("from_json(") == 2


def test_messages_are_decoded_without_shuffle(spark, large_sample_dir):
    assert "Exchange" not in operators(PLANS["trade_decode"](spark, large_sample_dir))


def test_dashboard_filters_are_pushed_down_to_scan(spark, odd_dir):
    dashboard = Dashboard(Dataset(spark, odd_dir).store)
    assert "EqualTo(symbol,HOT)" in physical_plan(dashboard.series("HOT", "vwap", "1h"))
    changes_plan = physical_plan(dashboard.changes("5m", as_of_ms=1_000_000))
    assert changes_plan.count("GreaterThanOrEqual(timestamp_ms,400000)") == 2


def test_symbol_list_is_broadcast_only_within_row_threshold(spark):
    df = symbols(spark, "1", "x")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for count, expect_broadcast in [
            (BROADCAST_ROWS, True),
            (BROADCAST_ROWS + 1, False),
        ]:
            tracked_df = spark.range(count).select(
                col("id").cast("string").alias("symbol")
            )
            filtered_df = filter_tracked(df, tracked_df)
            assert ("BroadcastHashJoin" in operators(filtered_df)) == expect_broadcast
            assert filtered_df.collect() == [("1",)]


def test_skewed_group_stays_evenly_partitioned_without_aqe(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    skewed_df = spark.range(0, 9_000, 1, 6).withColumn("key", key)
    counts_df = materialise(skewed_df.groupBy("key").count(), "groups")
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined_df = join_groups(skewed_df, counts_df, "key", "count")
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(joined_pdf.id) == list(range(9_000))
    assert (
        joined_pdf[joined_pdf["count"] == 3_000].task.value_counts().tolist()
        == [500] * 6
    )


def test_salting_distributes_hot_key_without_changing_join_result(spark):
    key = when(col("id") % 3 == 0, -1).when(col("id") % 30 > 1, col("id"))
    skewed_df = spark.range(60_000).withColumn("key", key)
    # The lookup table uses a different join key type and contains the hot key twice.
    lookup_ids = spark.range(-1, 30_000).union(spark.range(-1, 0))
    lookup_df = lookup_ids.select(col("id").cast("int").alias("key"))
    salter = KeySalter.of_rows(skewed_df, "key")
    with configured(spark, SHUFFLE_JOIN_CONF):
        joined_pdf = (
            salter.join(skewed_df, lookup_df, "id")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf.id) == sorted(
        skewed_df.join(lookup_df, "key").toPandas().id
    )
    assert (
        joined_pdf[joined_pdf.key == -1].task.value_counts(normalize=True).max() < 0.35
    )
    assert salter.repeat(lookup_df).count() == 30_000 + 2 * 20
