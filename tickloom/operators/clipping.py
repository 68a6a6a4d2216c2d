"""Build bars that are robust to price outliers using iterative sigma clipping.

Each pass removes trades priced too many standard deviations from the mean of the remaining trades
in their bucket, until a pass removes nothing. The result is exact for any bucket size:

* A bucket whose minimum and maximum are both within the threshold needs only the first aggregation.
* A bucket that fits in one row is collected into an array and clipped within that row.
* A larger bucket stays distributed and requires one aggregation per pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    stddev_samp,
    struct,
    when,
)

from tickloom.catalog import MINUTE_MS
from tickloom.functions.binding import let
from tickloom.functions.times import floor_to
from tickloom.operators.bars import bar_measures
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.revisions import union_all
from tickloom.session import checkpoint_frame

_BUCKET = ["symbol", "bucket_ms"]
_MEASURES = ("rolling_avg_price", "price_range", "vwap")

# Z-scores are compared at six decimals, so an outlier must exceed the limit by at least this much.
_HALF_UNIT = 5e-7


def clipped_bars(
    trades: DataFrame,
    width_ms: int = 5 * MINUTE_MS,
    max_z_score: float = 3.0,
    row_trades: int = 100_000,
) -> DataFrame:
    """Compute mean price, range and VWAP per symbol and bucket after sigma clipping.

    The ``rounds`` column counts the passes that removed at least one trade. ``row_trades`` is the
    maximum bucket size to collect into a single row; it does not affect the result.
    """
    if max_z_score < 1:
        raise ValueError(
            "a limit below one standard deviation could remove every trade"
        )
    threshold = max_z_score + _HALF_UNIT
    bucket = floor_to("trade_time_ms", width_ms).alias("bucket_ms")
    bucketed = trades.select("symbol", bucket, "price", "quantity")
    has_outliers = col("has_outliers")
    fits_row = col("all_trades") <= row_trades

    initial_stats = _summarise(bucketed.withColumn("rounds", lit(0)), threshold)
    stats = checkpoint_frame(initial_stats.withColumn("all_trades", col("kept_trades")))
    converged = [stats.filter(~has_outliers)]
    if (
        small := _join_bucket_summaries(bucketed, stats.filter(has_outliers & fits_row))
    ) is not None:
        converged.append(_summarise(_clip_as_arrays(small, threshold), threshold))

    while (
        large := _join_bucket_summaries(
            bucketed, stats.filter(has_outliers & ~fits_row)
        )
    ) is not None:
        inliers = checkpoint_frame(_clip_once(large))
        bucketed = inliers.select(*bucketed.columns)
        stats = checkpoint_frame(_summarise(inliers, threshold))
        converged.append(stats.filter(~has_outliers))

    removed_count = (col("all_trades") - col("kept_trades")).alias("removed_trades")
    return union_all(converged).select(
        *_BUCKET, "rounds", "kept_trades", removed_count, *_MEASURES
    )


def _is_outlier(price: Column, mean: Column, cutoff: Column) -> Column:
    return (cutoff > 0) & (F.abs(price - mean) >= cutoff)


def _summarise(trades: DataFrame, threshold: float) -> DataFrame:
    """Compute each bucket's measures and next deviation cutoff (``reach``), preserving counters."""
    mean = avg("price")
    cutoff = threshold * stddev_samp("price")
    min_price = F.min("price")
    max_price = F.max("price")
    out_of_bounds = _is_outlier(min_price, mean, cutoff) | _is_outlier(
        max_price, mean, cutoff
    )
    counter_cols = trades.drop(*_BUCKET, "price", "quantity").columns
    return trades.groupBy(*_BUCKET).agg(
        *(F.max(name).alias(name) for name in counter_cols),
        *bar_measures(_MEASURES),
        F.count("*").alias("kept_trades"),
        cutoff.alias("reach"),
        ((min_price < max_price) & out_of_bounds).alias("has_outliers"),
    )


def _join_bucket_summaries(trades: DataFrame, summaries: DataFrame) -> DataFrame | None:
    """Inner-join trades to their bucket summaries, or return ``None`` if ``summaries`` is empty."""
    count = summaries.count()
    return trades.join(broadcast_if_small(summaries, count), _BUCKET) if count else None


def _clip_once(trades: DataFrame) -> DataFrame:
    """Run one clipping pass and return the remaining trades."""
    is_outlier = _is_outlier(col("price"), col("rolling_avg_price"), col("reach"))
    rounds = (col("rounds") + 1).alias("rounds")
    return trades.filter(~is_outlier).select(
        *_BUCKET, "all_trades", rounds, "price", "quantity"
    )


def _clip_as_arrays(trades: DataFrame, threshold: float) -> DataFrame:
    """Clip to convergence using one array per bucket and return the remaining trades.

    The inliers are always the trades within a price range, so each pass only narrows its bounds.
    """

    def make_state(prices: Column, passes: Column, done: Column) -> Column:
        bounds = array_min(prices).alias("low"), array_max(prices).alias("high")
        return struct(*bounds, passes.alias("passes"), done.alias("done"))

    def run_pass(state: Column, _: Column) -> Column:
        def update_state(clipped: Column) -> Column:
            converged = (array_min(clipped) == state["low"]) & (
                array_max(clipped) == state["high"]
            )
            return make_state(clipped, state["passes"] + 1, converged)

        remaining = F.filter(
            "prices", lambda price: price.between(state["low"], state["high"])
        )
        inliers = let(remaining, lambda prices: _inliers(prices, threshold))
        return when(state["done"], state).otherwise(let(inliers, update_state))

    collected = trades.groupBy(*_BUCKET).agg(
        collect_list(struct("price", "quantity")).alias("trades"),
        F.count("*").alias("all_trades"),
    )
    # The trade count bounds the number of passes. The last pass removes nothing and is not counted.
    final_state = aggregate(
        "prices", make_state(col("prices"), lit(-1), lit(False)), run_pass
    )
    return (
        collected.withColumn("prices", col("trades.price"))
        .withColumn("final", final_state)
        .select(*_BUCKET, "all_trades", "final", inline("trades"))
        .filter(col("price").between(col("final.low"), col("final.high")))
        .withColumn("rounds", col("final.passes"))
        .drop("final")
    )


def _inliers(prices: Column, threshold: float) -> Column:
    """Run one clipping pass over an array of prices and return the inliers."""
    count, zero = size(prices), lit(0.0)

    def drop_outliers(mean: Column) -> Column:
        sum_sq = aggregate(prices, zero, lambda acc, price: acc + (price - mean) ** 2)
        cutoff_expr = threshold * sqrt(sum_sq / greatest(count - 1, lit(1)))
        return let(
            cutoff_expr,
            lambda cutoff: F.filter(prices, lambda p: ~_is_outlier(p, mean, cutoff)),
        )

    return let(
        aggregate(prices, zero, lambda acc, price: acc + price) / count, drop_outliers
    )
