"""Build the change board: symbols ranked by price and volume change over a look-back window.

An interval's look-back window spans twice its width, ends at an as-of time and includes both
bounds. A change compares the first and last current bar in the window. Volume changes also compare
two individual bars, not totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    desc_nulls_last,
    explode,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tickloom.catalog import BOARD_INTERVALS, HOUR_MS, INTERVALS, resolve_interval
from tickloom.functions.display import change_direction, format_percent
from tickloom.functions.numbers import percent_change
from tickloom.functions.times import ceil_to, explode_intervals, floor_to
from tickloom.operators.revisions import in_period, newest_bar_ms, with_symbol

LOOK_BACK_WIDTHS = 2
CHANGE_COLUMNS = ("symbol", "price_change", "volume_change")


def look_back_ms(interval: str) -> int:
    """Return the length of an interval's look-back window in milliseconds."""
    return LOOK_BACK_WIDTHS * INTERVALS[resolve_interval(interval)]


def period_endpoints(
    revisions: DataFrame, period: str, name: str, all_revisions: bool = False
) -> DataFrame:
    """Return each symbol's first and last current value per period.

    The output columns are ``earliest_<name>`` and ``latest_<name>``. Including the revision ids in
    the sort key avoids a separate shuffle to select current bars. With ``all_revisions``, the first
    value comes from the first bar's oldest revision instead.
    """
    last_key = struct("timestamp_ms", "batch_id", "record_id")
    # Invert the ids so that the newest revision of the first bar sorts first.
    newest_first = struct(
        "timestamp_ms", bitwise_not("batch_id"), bitwise_not("record_id")
    )
    first_key = last_key if all_revisions else newest_first
    return (
        with_symbol(revisions)
        .groupBy(period, "symbol")
        .agg(
            min_by("value", first_key).alias(f"earliest_{name}"),
            max_by("value", last_key).alias(f"latest_{name}"),
        )
    )


def changes_by_period(
    prices: DataFrame, volumes: DataFrame, period: str, all_revisions: bool = False
) -> DataFrame:
    """Compute endpoints and percentage changes for each period and symbol with a price bar."""
    endpoints = period_endpoints(prices, period, "price", all_revisions).join(
        period_endpoints(volumes, period, "volume", all_revisions),
        [period, "symbol"],
        "left",
    )
    return endpoints.withColumns(
        {
            f"{name}_change": percent_change(
                col(f"earliest_{name}"), col(f"latest_{name}")
            )
            for name in ("price", "volume")
        }
    )


def symbol_changes(
    prices: DataFrame,
    volumes: DataFrame,
    intervals: Sequence[str] = BOARD_INTERVALS,
    as_of_ms: int | None = None,
    all_revisions: bool = False,
) -> DataFrame:
    """Compute changes per interval at ``as_of_ms``, which defaults to the latest price bar's time.

    Only price and volume revisions within the longest look-back window are read. ``all_revisions``
    includes superseded revisions, so a change may start from a bar's partial totals.
    """
    if as_of_ms is None:
        as_of_ms = newest_bar_ms(prices) or 0
    start_ms = as_of_ms - max(map(look_back_ms, intervals))
    in_look_back = col("timestamp_ms") + LOOK_BACK_WIDTHS * col("width_ms") >= as_of_ms

    def assign_intervals(revisions: DataFrame) -> DataFrame:
        recent = in_period(revisions, start_ms, as_of_ms)
        return recent.select("*", explode_intervals(intervals)).filter(in_look_back)

    return changes_by_period(
        assign_intervals(prices),
        assign_intervals(volumes),
        "interval_name",
        all_revisions,
    )


def rank_by_change(
    change_col: str, descending: bool = True, period: str = "interval_name"
) -> Column:
    """Rank rows within each period, nulls last. Expects one row per symbol and period."""
    order = desc_nulls_last(change_col) if descending else asc_nulls_last(change_col)
    return row_number().over(Window.partitionBy(period).orderBy(order, "symbol"))


def rank_movers(changes: DataFrame) -> DataFrame:
    """Rank each symbol by price change and by volume change, both descending and ascending."""
    ranks = {
        f"{name}_{order}_place": rank_by_change(
            f"{name}_change", descending=order == "desc"
        )
        for name in ("price", "volume")
        for order in ("desc", "asc")
    }
    return changes.select("interval_name", *CHANGE_COLUMNS).withColumns(ranks)


def change_board(
    changes: DataFrame, sort_by: str = "price_change", descending: bool = True
) -> DataFrame:
    """Prepare changes for display with a rank, formatted percentages and up/down directions."""
    price_change = col("price_change")
    volume_change = col("volume_change")
    return changes.select(
        "interval_name",
        "symbol",
        rank_by_change(sort_by, descending).alias("place"),
        price_change,
        volume_change,
        format_percent(price_change).alias("price_text"),
        format_percent(volume_change).alias("volume_text"),
        change_direction(price_change).alias("price_direction"),
        change_direction(volume_change).alias("volume_direction"),
    )


def change_history(
    prices: DataFrame, volumes: DataFrame, interval: str = "30m", step_ms: int = HOUR_MS
) -> DataFrame:
    """Compute a snapshot of the ranked changes at every multiple of ``step_ms``.

    Each revision is exploded into the few look-back windows that contain it, avoiding a range join.
    """
    first = ceil_to("timestamp_ms", step_ms)
    last = floor_to(col("timestamp_ms") + look_back_ms(interval), step_ms)
    as_of_ms = explode(when(first <= last, sequence(first, last, lit(step_ms))))
    changes = changes_by_period(
        prices.withColumn("as_of_ms", as_of_ms),
        volumes.withColumn("as_of_ms", as_of_ms),
        "as_of_ms",
    )
    rank = rank_by_change("price_change", period="as_of_ms").alias("place")
    return changes.select("as_of_ms", *CHANGE_COLUMNS, rank)
