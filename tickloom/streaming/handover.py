"""Backfill the metric tables from the archive, then keep them updated from the topics.

Where the sources overlap, a message may duplicate an archived trade and a bar may contain trades
from both. The backfill therefore writes two tables under the stream's checkpoint: a bitmap of the
archived trade ids, and the *moments* of the archived bars. Unlike the final measures, moments are
partial aggregates that can be merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.catalog import BAR_KEY
from tickloom.operators.bars import (
    MOMENTS_SCHEMA,
    bar_moments,
    group_by_bar,
    measures_from_moments,
    merge_moments,
)
from tickloom.operators.dedup import trades_with_id
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.membership import IdBitmap, filter_unseen_trades
from tickloom.operators.revisions import with_bar_date
from tickloom.operators.trades import archive_trades
from tickloom.session import cached
from tickloom.sources.day_table import DayPartitionedTable
from tickloom.sources.files import Folder
from tickloom.sources.metric_store import MetricStore
from tickloom.sources.table import batch_log
from tickloom.streaming.bars import MINUTE_BARS, WindowConfig, write_metrics
from tickloom.streaming.runner import StreamJob


def backfill_then_stream_job(
    archive: DataFrame,
    trades: DataFrame,
    store: MetricStore,
    checkpoint: str,
    windows: WindowConfig = MINUTE_BARS,
) -> StreamJob:
    """Backfill bars from the archive and return a job that merges streamed ``trades`` into them.

    A streamed trade is skipped if the archive has a valid trade with the same symbol and id. Only
    the stream advances the watermark, so newer archive data cannot make a trade late. The backfill
    runs once per checkpoint; a restart resumes the stream.
    """
    spark = store.spark
    archived_ids = batch_log(spark, f"{checkpoint}/archived_ids", IdBitmap.schema)
    archived_moments = DayPartitionedTable(
        spark, f"{checkpoint}/archived_bars", f"{MOMENTS_SCHEMA}, bar_date date"
    )
    backfill_marker = Folder(spark, f"{checkpoint}/archive_loaded")
    if not backfill_marker.exists():
        historical_trades = archive_trades(archive)
        archived_ids.write_batch(IdBitmap().add(trades_with_id(historical_trades)), 0)
        archived_moments.replace_days(
            with_bar_date(
                group_by_bar(historical_trades, windows.width_ms).agg(*bar_moments())
            )
        )
        store.backfill(measures_from_moments(archived_moments.read()))
        backfill_marker.create()
    writer = store.writer(checkpoint)

    def merge_batch(stream_moments: DataFrame, batch_id: int) -> None:
        with cached(stream_moments):
            matching_moments = archived_moments.days_of(with_bar_date(stream_moments))
            matching_moments = matching_moments.join(
                broadcast_if_small(stream_moments), list(BAR_KEY), "left_semi"
            )
            write_metrics(
                measures_from_moments(merge_moments(stream_moments, matching_moments)),
                writer,
                batch_id,
            )

    unseen_trades = filter_unseen_trades(
        trades, IdBitmap().holding(broadcast_if_small(archived_ids.read()))
    )
    return StreamJob(
        windows.aggregate(unseen_trades, bar_moments()),
        merge_batch,
        f"{checkpoint}/metrics",
    )
