"""Maintain a validated trade archive, partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tickloom.jobs.quarantine import quarantine_rejected_messages
from tickloom.operators.dedup import deduplicate_trades, trades_with_id
from tickloom.operators.membership import IdBitmap, filter_unseen_trades
from tickloom.operators.messages import validate_messages
from tickloom.operators.trades import (
    TRADE_SCHEMA,
    filter_valid_trades,
    archive_trades,
    with_trade_date,
)
from tickloom.session import cached
from tickloom.sources.table import Table


def validated_archive_table(spark: SparkSession, path: str) -> Table:
    """Return the table of valid trades, whose ``origin`` is ``archive`` or ``messages``."""
    return Table(
        spark, path, f"{TRADE_SCHEMA}, origin string, trade_date date", ("trade_date",)
    )


def seed_archive(raw_archive: DataFrame, target: Table) -> None:
    """Seed ``target`` with the valid trades from an unvalidated archive, only if it is empty."""
    if target.create().read().isEmpty():
        target.append(
            _with_origin("archive", archive_trades(raw_archive)), regroup=True
        )


def merge_messages(messages: DataFrame, target: Table, quarantine: Table) -> None:
    """Insert the first occurrence of each new trade into ``target``; never update existing rows.

    Invalid messages are quarantined, as are those without a trade id, which could not be
    deduplicated on a rerun. On the archive side, only a bitmap of trade ids is shuffled.
    """
    reason = coalesce("reason", when(col("trade_id").isNull(), "no_id"))
    validated = validate_messages(messages).withColumns(
        {"reason": reason, "payload": when(reason.isNotNull(), col("payload"))}
    )
    with cached(validated):
        quarantine_rejected_messages(validated, quarantine)
        deduplicated = deduplicate_trades(
            filter_valid_trades(validated).drop("payload", "trade_time")
        )
        new_trades = filter_unseen_trades(
            deduplicated, IdBitmap.of(trades_with_id(target.create().read()))
        )
        target.append(_with_origin("messages", new_trades), regroup=True)


def _with_origin(origin: str, trades: DataFrame) -> DataFrame:
    return with_trade_date(trades).withColumn("origin", lit(origin))
