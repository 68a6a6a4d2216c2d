"""Deduplicate a stream, keeping the first occurrence of each trade.

Streaming ``dropDuplicates`` keeps an arbitrary row within a batch, shuffles all duplicates of a
trade to one task and stores a state row per id. This job uses an aggregation to select the first
occurrence in arrival order, and tracks seen ids in a compact bit-based index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.catalog import ARRIVAL_ORDER
from tickloom.operators.dedup import (
    deduplicate_trades,
    trades_with_id,
    trades_without_id,
)
from tickloom.operators.membership import SeenTradeIndex, filter_unseen_trades
from tickloom.session import cached
from tickloom.sources.change_log import ChangeLog
from tickloom.sources.table import batch_log, schema_ddl, well_sized
from tickloom.streaming.runner import StreamJob


def deduplicate_trades_job(
    trades: DataFrame,
    seen_index: SeenTradeIndex,
    target: str,
    checkpoint: str,
    order_by: Sequence[str] = ARRIVAL_ORDER,
) -> StreamJob:
    """Build a job that appends each trade's first occurrence to a table other jobs can stream.

    Trades without an id are always kept. Duplicates are detected across batches and restarts,
    exactly or approximately depending on ``seen_index``. Each batch writes only the bitmap words
    of the index that it changes.
    """
    spark = trades.sparkSession
    output_table = batch_log(spark, target, schema_ddl(trades))
    index_log = ChangeLog(
        spark, f"{checkpoint}/seen", seen_index.schema, seen_index.merged
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_index = seen_index.holding(
            index_log.changes_before(batch_id), in_pieces=True
        )
        with cached(batch_df):
            # Materialise the cache first, or both sides of the union would decode the batch at once.
            batch_df.count()
            unseen_trades = filter_unseen_trades(
                deduplicate_trades(batch_df, order_by), previous_index
            ).drop("copies")
            output_trades = unseen_trades.unionByName(trades_without_id(batch_df))
            # A retry sees the same batch and index state, so both tables get the same trades.
            with well_sized(output_trades) as sized_trades:
                if sized_trades is not None:
                    # With fewer partitions, more ids per bitmap word are combined before the shuffle.
                    output_trades = sized_trades
                    output_table.write_batch(output_trades, batch_id)
                index_log.append(
                    previous_index.changes(trades_with_id(output_trades)), batch_id
                )

    return StreamJob(trades, deduplicate_batch, checkpoint, output_table)
