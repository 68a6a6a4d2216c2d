"""Shared CLI helpers for command declaration, common options and output."""

from __future__ import annotations

import re
import time
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from tickloom.catalog import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tickloom.sources.dataset import SYMBOLS_SCHEMA
from tickloom.sources.metric_store import Store, open_store
from tickloom.sources.table import Table, create_table

CommandHandler = Callable[[SparkSession, Namespace], None]

_UNITS_MS = {"ms": 1, "s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}


class Option(NamedTuple):
    """A CLI argument name and its keyword arguments for ``add_argument``."""

    name: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A CLI subcommand definition."""

    name: str
    help: str
    options: tuple[Option, ...]
    run: CommandHandler


def option(name: str, help_text: str, **kwargs: Any) -> Option:
    """Define a CLI argument, appending its default value, if any, to the help text."""
    if "default" in kwargs:
        help_text = f"{help_text} (default: {kwargs['default']})"
    return Option(name, {"help": help_text, **kwargs})


def required_option(name: str, help_text: str) -> Option:
    """Define a required option."""
    return option(name, help_text, required=True)


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Turn a function into a subcommand named after it, with its docstring as the help text."""
    return lambda handler: Command(
        handler.__name__.replace("_", "-"), handler.__doc__, options, handler
    )


def duration_ms(text: str) -> int:
    """Parse a duration such as ``60ms``, ``10s`` or ``5m`` into milliseconds."""
    match = re.fullmatch(r"(\d+)([a-z]+)", text)
    if not match or match[2] not in _UNITS_MS:
        raise ArgumentTypeError(f"expected a number followed by {', '.join(_UNITS_MS)}")
    return int(match[1]) * _UNITS_MS[match[2]]


def instant_ms(text: str) -> int:
    """Parse ``now``, epoch milliseconds or an ISO timestamp into epoch milliseconds.

    ISO timestamps without an offset are interpreted as UTC.
    """
    if text == "now":
        return time.time_ns() // 1_000_000
    if text.isdigit():
        return int(text)
    instant = datetime.fromisoformat(text)
    return round(
        instant.replace(tzinfo=instant.tzinfo or timezone.utc).timestamp() * SECOND_MS
    )


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


def settings(name: str, help_text: str) -> Option:
    """Define a repeatable ``KEY=VALUE`` option."""
    return option(name, help_text, type=setting, action="append", metavar="KEY=VALUE")


SYMBOLS_OPTION = required_option(
    "--symbols", "the tracked symbols, as AAA,BBB or as @PATH of a Parquet table"
)
STORE_OPTION = required_option("--store", "the folder of the metric store")
STORE_OR_CONNECTOR_OPTIONS = (
    required_option(
        "--store",
        "the folder of the metric store, or connector:NAME for a Spark connector",
    ),
    settings(
        "--connector-option",
        "an option of the connector; {table} is the metric's table",
    ),
)
SINCE_OPTION = option(
    "--since", "read only bars from this UTC day on", type=date.fromisoformat
)
WIDTH_OPTION = option("--width", "the length of a bar", type=duration_ms, default="1m")
OUTPUT_OPTION = option(
    "--output", "write the result to this new Parquet table instead of printing it"
)


def read_symbols(spark: SparkSession, text: str) -> DataFrame:
    """Load the symbols specified by :data:`SYMBOLS_OPTION`."""
    if text.startswith("@"):
        return Table(spark, text.removeprefix("@"), SYMBOLS_SCHEMA).read()
    return spark.tvf.explode(lit(text.split(","))).toDF("symbol")


def open_store_from_args(
    spark: SparkSession, args: Namespace, since: date | None = None
) -> Store:
    """Open the store specified by :data:`STORE_OR_CONNECTOR_OPTIONS`."""
    return open_store(spark, args.store, dict(args.connector_option or ()), since)


def write_result(result_df: DataFrame, output_path: str | None) -> None:
    """Write a result to ``output_path``, or print it as JSON lines, one partition at a time."""
    if output_path:
        create_table(result_df, output_path)
        return
    json_df = result_df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)
