"""Generate a small random dataset with a high proportion of edge cases.

All values are synthetic, and payloads and numbers are deliberately corrupted. The data is skewed,
with over a third of the rows on one symbol, and timestamps cross several day boundaries. Prices
and quantities are multiples of 1/4, so floating-point sums and ties are exact.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import T0
from tickloom.catalog import DAY_MS, INTERVALS, METRICS, MINUTE_MS, Metric
from tickloom.sources.dataset import (
    ARCHIVE_SCHEMA,
    FEED_SCHEMA,
    REQUEST_SCHEMA,
    SYMBOLS_SCHEMA,
)
from tickloom.sources.metric_log import log_schema
from tickloom.sources.topics import MESSAGE_SCHEMA

TRACKED_SYMBOLS = ["HOT", "AAA", "BBB", "bbb", "ÄÖ/Ü=%", "SILENT"]
SYMBOLS = (
    ["HOT"] * 9 + ["AAA"] * 4 + ["BBB"] * 3 + ["bbb", "AAA ", "ÄÖ/Ü=%", "𝔸", "ＺＺ", ""]
)
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, -2.5, 0.0, 4096.0]
BAD_TEXTS = [
    None,
    "",
    " 2.5 ",
    "25e-1",
    "+.5",
    "3.",
    "NaN",
    "Infinity",
    "1,5",
    "1d",
    "0x1p3",
    "-1",
]
BAD_TIMES = [None, -1, T0 * 1000]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class EdgeCaseRowGenerator(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def minute_ms(self) -> int:
        return T0 + self.choice([0, 1, 3]) * DAY_MS + self.randint(-45, 45) * MINUTE_MS

    def time_ms(self) -> int:
        return self.minute_ms() + self.choice([0, 1, 30_000, 59_999])

    def trade(self) -> dict:
        return {
            "symbol": self.choice(SYMBOLS),
            "trade_id": self.mostly(
                self.randint(-70, 900), [None, 7, 7, 7, 2**40, 2**62], 0.3
            ),
            "price": self.randint(390, 410) / 4,
            "quantity": self.randint(0, 12) / 4,
            "is_buyer_maker": self.choice([True, True, False, False, None]),
            "maker": self.choice([True, False, None]),
        }

    def archive_row(self) -> dict:
        row = self.trade()
        time_us = self.time_ms() * 1000 + self.choice([0, 0, 999])
        return row | {
            "symbol": self.mostly(row["symbol"], [None]),
            "trade_time": self.mostly(time_us, [None, -1, 0]),
            "price": self.mostly(row["price"], BAD_NUMBERS),
            "quantity": self.mostly(row["quantity"], BAD_NUMBERS),
        }

    def feed_row(self, time_ms: int) -> dict:
        row = self.trade()
        return row | {
            "trade_time_ms": self.mostly(time_ms, BAD_TIMES, 0.03),
            "price": self.mostly(f"{row['price']:.8f}", BAD_TEXTS),
            "quantity": self.mostly(
                f"{row['quantity']:.8f}", [*BAD_TEXTS, 'say "1"\\\n']
            ),
            "event_time_ms": self.mostly(time_ms, [None]),
        }

    def payload(self, time_ms: int) -> bytes | None:
        row = self.feed_row(time_ms)
        fields = {
            "tradeTime": self.mostly(
                row["trade_time_ms"], [str(time_ms), float(time_ms)], 0.03
            ),
            "symbol": self.mostly(row["symbol"], [None, 5, True, ["HOT"]], 0.03),
            "price": self.mostly(row["price"], [100, 99.75, True, {"a": 1}]),
            "quantity": row["quantity"],
            "isBuyerMaker": self.mostly(row["is_buyer_maker"], ["true", 1]),
            "maker": row["maker"],
            "tradeId": self.mostly(row["trade_id"], ["12", 1.5, 2**63, [1]], 0.03),
        }
        encoded = json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()
        nested_json = json.dumps(
            {"route": {"symbol": "X"}, **dict(reversed(fields.items()))}, indent=1
        )
        malformed = [
            encoded[:-1],
            encoded + b"x",
            encoded + encoded,
            b"[%s]" % encoded,
            encoded.replace(b"O", b"\xff"),
        ]
        return self.mostly(
            encoded,
            [None, b"", b" ", b"null", b"{}", nested_json.encode(), *malformed],
            0.15,
        )

    def messages(self, count: int) -> list[dict]:
        rows = []
        for offset, broker_time_ms in enumerate(
            sorted(self.time_ms() for _ in range(count))
        ):
            delay_ms = self.mostly(0, [-2_000, 299_000, 300_000, 360_000, DAY_MS], 0.3)
            row = {
                "topic": self.mostly(
                    f"trades_{self.choice(SYMBOLS).lower()}", ["Trades_HOT"]
                ),
                "partition_no": self.randint(0, 1),
                "offset_no": offset,
                "broker_time": broker_time_ms * 1000 + self.choice([0, 999]),
                "delivery_no": [-2, 3, 9, 10, 11][offset * 5 // count],
                "payload": self.payload(broker_time_ms - delay_ms),
            }
            rows += [row] * self.mostly(1, [2, 3])
        return rows

    def log(self, metric: Metric, count: int) -> list[dict]:
        rows = []
        for record_id in self.sample(range(-count, count), count):
            start_ms = self.minute_ms()
            row = {
                "record_id": record_id,
                "symbol": self.mostly(self.choice(SYMBOLS), [None], 0.03),
                "timestamp_ms": start_ms,
                "metric": metric.tag,
                "batch_id": self.randint(0, 3),
                "written_ms": start_ms
                + self.mostly(self.randint(0, 9) * 10_000, [2 * DAY_MS]),
            }
            values = {
                m: self.mostly(self.randint(1, 40) / 4, BAD_NUMBERS)
                for m in metric.measures
            }
            rows.append(row | values | {"trade_count": self.randint(0, 9)})
        return rows

    def request(self, request_id: int) -> dict:
        return {
            "request_id": request_id,
            "requested_ms": self.mostly(
                self.time_ms(), [0, T0, T0, T0 + 9 * DAY_MS], 0.3
            ),
            "route": self.mostly(
                self.choice(["symbols", "data", "latest", "changes"]), ["Data"]
            ),
            "symbol": self.mostly(self.choice(SYMBOLS), [None, "SILENT"]),
            "metric": self.mostly(
                self.choice(METRICS).name, [None, "Price", " vwap"], 0.2
            ),
            "interval_name": self.mostly(
                self.choice(list(INTERVALS)), [None, "1H", "2m"], 0.2
            ),
            "last_seen_ms": self.mostly(self.minute_ms(), [None, 0], 0.3),
        }


def write_edge_case_dataset(output_dir: Path, rows: int = 2_500, seed: int = 1) -> str:
    """Write all tables as Parquet, with about ``rows`` rows in each large table."""
    generator = EdgeCaseRowGenerator(seed)
    tables = {
        "tracked_symbols": (
            SYMBOLS_SCHEMA,
            [{"symbol": symbol} for symbol in TRACKED_SYMBOLS],
        ),
        "trade_feed": (
            FEED_SCHEMA,
            [generator.feed_row(generator.time_ms()) for _ in range(rows)],
        ),
        "trade_messages": (MESSAGE_SCHEMA, generator.messages(rows)),
        "trade_archive": (
            ARCHIVE_SCHEMA,
            [generator.archive_row() for _ in range(rows)],
        ),
        "dashboard_requests": (
            REQUEST_SCHEMA,
            [generator.request(i) for i in range(rows // 5)],
        ),
        **{f"{m.table}_log": (log_schema(m), generator.log(m, rows)) for m in METRICS},
    }
    for name, (schema, table_rows) in tables.items():
        fields = (field.split() for field in schema.split(","))
        arrow_fields = [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in fields
            if column != "bar_date"
        ]
        generator.shuffle(table_rows)
        table = pa.Table.from_pylist(table_rows, pa.schema(arrow_fields))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
