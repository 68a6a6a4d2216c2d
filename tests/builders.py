"""Builders for small synthetic test inputs, with timestamps relative to ``T0``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.catalog import MINUTE_MS, PRICE, Metric
from tickloom.sources.dataset import FEED_SCHEMA, REQUEST_SCHEMA
from tickloom.sources.metric_store import Store

# 2024-01-01 00:00:00 UTC.
T0 = 1_704_067_200_000


def minute_ms(minutes: int) -> int:
    return T0 + minutes * MINUTE_MS


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, padding rows shorter than the schema with trailing nulls."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def symbols(spark: SparkSession, *names: str) -> DataFrame:
    return create_df(spark, "symbol string", [(name,) for name in names])


def archive(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of archived trades.

    Each row is ``(symbol, ms after T0, price, quantity[, trade_id[, is_buyer_maker]])``.
    """
    schema = (
        "symbol string, ms long, price double, quantity double, trade_id long, "
        "is_buyer_maker boolean, maker boolean"
    )
    trade_time = timestamp_millis(col("ms") + T0)
    return (
        create_df(spark, schema, rows).withColumn("trade_time", trade_time).drop("ms")
    )


def feed(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a trade feed from ``(symbol, trade_id, ms after T0, price text, quantity text)``."""
    feed_rows = [
        (s, i, T0 + ms, price, quantity, False, True)
        for s, i, ms, price, quantity in rows
    ]
    return create_df(spark, FEED_SCHEMA, feed_rows)


def payload(symbol="AAA", ms=0, price="10", quantity="1", trade_id=1) -> bytes:
    fields = {
        "tradeTime": T0 + ms,
        "symbol": symbol,
        "price": str(price),
        "quantity": str(quantity),
        "isBuyerMaker": False,
        "maker": True,
        "tradeId": trade_id,
    }
    return json.dumps(fields, separators=(",", ":")).encode()


def messages(
    spark: SparkSession, *deliveries: Sequence[bytes | None], topic: str = "trades_aaa"
) -> DataFrame:
    """Build broker messages from one list of payloads per delivery.

    Messages have increasing offsets and broker timestamps one second apart.
    """
    indexed_payloads = [
        (delivery_no, body)
        for delivery_no, bodies in enumerate(deliveries)
        for body in bodies
    ]
    rows = [
        (topic, 0, offset, *message) for offset, message in enumerate(indexed_payloads)
    ]
    schema = "topic string, partition_no int, offset_no long, delivery_no int, payload binary"
    broker_time = timestamp_millis(T0 + 1000 * col("offset_no"))
    return create_df(spark, schema, rows).withColumn("broker_time", broker_time)


def revisions(
    spark: SparkSession, rows: Iterable[Sequence], metric: Metric = PRICE
) -> DataFrame:
    """Build a DataFrame of metric revisions from rows given in write order.

    Each row is ``(symbol, minutes after T0, value[, batch_id[, written_ms]])``.
    """
    schema = (
        "record_id long, symbol string, timestamp_ms long, value double, batch_id long, "
        "written_ms long, bar_date date"
    )
    indexed_rows = [
        (i, symbol, minute_ms(m), *rest) for i, (symbol, m, *rest) in enumerate(rows)
    ]
    revisions_df = create_df(spark, schema, indexed_rows).fillna(
        {"batch_id": 0, "written_ms": 0}
    )
    return revisions_df.withColumn("metric", lit(metric.name))


def write_batch(
    store: Store, metric: Metric, batch_id: int, rows: Iterable[Sequence]
) -> None:
    """Write ``(symbol, minutes after T0, value)`` rows, using ``value`` for each measure."""
    bars = create_df(
        store.spark, "symbol string, start long, value double", rows
    ).coalesce(1)
    measures = dict.fromkeys(metric.measures, col("value"))
    measures["trade_count"] = lit(1).cast("long")
    keys = {"timestamp_ms": T0 + col("start") * MINUTE_MS, "metric": lit(metric.tag)}
    store.write(metric, bars.withColumns(measures | keys), batch_id)


def requests(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of requests with sequential IDs.

    Each row is ``(requested_ms, route[, symbol[, metric[, interval[, last_seen_ms]]]])``.
    """
    return create_df(
        spark,
        REQUEST_SCHEMA,
        [(request_id, *row) for request_id, row in enumerate(rows)],
    )
