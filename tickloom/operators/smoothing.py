"""Exponential moving averages (EMAs) over a symbol's full history, computed in parallel.

The history is split into segments. With decay ``d``, the EMA after ``k`` prices of a segment is

    d**k * (initial + (1 - d) * sum(price[j] / d**j for j in 1..k))

where ``initial`` is the EMA before the segment. The sum is a plain running total, so all segments
are computed in parallel. Only one summary row per segment is then folded sequentially, to give
each segment its initial EMA. Every price contributes until its weight underflows to zero.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    first,
    min_by,
    row_number,
    struct,
)

from tickloom.catalog import BAR_KEY, DAY_MS
from tickloom.functions.times import floor_div, floor_to

DEFAULT_SPANS = {"ema_fast": 12, "ema_slow": 26}

# A segment is one day, or shorter if ``1 / d**k`` would exceed this bound and risk overflow.
_MAX_WEIGHT = 1e120
_SEGMENT_KEY = ("symbol", "day_ms", "part")


def exponential_averages(
    prices: DataFrame, spans: Mapping[str, int] = DEFAULT_SPANS
) -> DataFrame:
    """Return each non-null ``price`` with one EMA per named span, seeded with the first price.

    A span of ``N`` gives the latest price a weight of ``2 / (N + 1)``. Time gaps add no decay.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must cover at least two bars")
    decays = {name: (span - 1) / (span + 1) for name, span in spans.items()}
    max_steps = int(math.log(_MAX_WEIGHT) / -math.log(min(decays.values())))

    daily_window = Window.partitionBy("symbol", "day_ms").orderBy("timestamp_ms")
    row_index = col("place")
    step = col("step")
    price = col("value")
    bars = (
        prices.filter(price.isNotNull())
        .withColumn("day_ms", floor_to("timestamp_ms", DAY_MS))
        .withColumn("place", row_number().over(daily_window) - 1)
        .withColumns(
            {"part": floor_div(row_index, max_steps), "step": row_index % max_steps + 1}
        )
        .withColumns(
            {name: (1 - d) * price / F.pow(d, step) for name, d in decays.items()}
        )
    )
    segment_window = Window.partitionBy(*_SEGMENT_KEY).orderBy("step")
    running_sums = bars.withColumns(
        {name: F.sum(name).over(segment_window) for name in decays}
    )
    ema_columns = (
        (F.pow(d, step) * (col(f"{name}_opening") + col(name))).alias(name)
        for name, d in decays.items()
    )
    seeded = running_sums.join(
        _segment_initial_averages(bars, decays, max_steps), list(_SEGMENT_KEY), "left"
    )
    return seeded.select(*BAR_KEY, price.alias("price"), *ema_columns)


def _segment_initial_averages(
    bars: DataFrame, decays: Mapping[str, float], max_steps: int
) -> DataFrame:
    """Compute each segment's initial EMAs from the summaries of the symbol's earlier segments."""
    segments = bars.groupBy(*_SEGMENT_KEY).agg(
        min_by("value", "step").alias("first_price"),
        struct(
            F.max("step").alias("steps"), *(F.sum(n).alias(n) for n in decays)
        ).alias("sums"),
    )
    symbol_window = Window.partitionBy("symbol")
    cumulative_steps = F.sum("sums.steps").over(symbol_window.orderBy("day_ms", "part"))
    # Prices more than this many steps back have a weight that underflows to 0 as a double.
    lookback = (
        math.ceil(math.log(math.ulp(0.0)) / math.log(max(decays.values()))) + max_steps
    )
    step_window = symbol_window.orderBy("steps_so_far")
    histories = segments.withColumn("steps_so_far", cumulative_steps).select(
        *_SEGMENT_KEY,
        first("first_price").over(step_window.rangeBetween(-lookback, 0)).alias("seed"),
        collect_list("sums")
        .over(step_window.rangeBetween(-lookback, -1))
        .alias("earlier"),
    )

    def compute_initial_ema(name: str) -> Column:
        def update_ema(ema: Column, summary: Column) -> Column:
            return F.pow(decays[name], summary["steps"]) * (ema + summary[name])

        return aggregate("earlier", "seed", update_ema).alias(f"{name}_opening")

    return histories.select(*_SEGMENT_KEY, *map(compute_initial_ema, decays))
