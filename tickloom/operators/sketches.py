"""Approximate trade statistics using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tickloom.catalog import TRADE_KEY
from tickloom.operators.dedup import trades_with_id
from tickloom.operators.trades import with_trade_date


def distinct_trade_estimates(trades: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Count rows and estimate distinct trades per symbol and day, with subtotals and a grand total.

    Trades are sketched once, and the totals are unions of those sketches. A theta sketch keeps
    the ``2 ** sketch_bits`` smallest hashes, so duplicates and row order do not affect an estimate;
    it is exact up to that size and has a standard error of about 1.6% at the default.
    """
    sketch = theta_sketch_agg(xxhash64(*TRADE_KEY), sketch_bits)
    daily_sketches = (
        with_trade_date(trades_with_id(trades))
        .groupBy("symbol", "trade_date")
        .agg(count("*").alias("trade_rows"), sketch.alias("sketch"))
    )
    return daily_sketches.cube("symbol", "trade_date").agg(
        F.sum("trade_rows").alias("trade_rows"),
        theta_sketch_estimate(theta_union_agg("sketch", sketch_bits)).alias(
            "distinct_trades"
        ),
    )


def trade_size_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantity quantiles per symbol and day, with rank error at most ``1 / accuracy``."""
    quantiles = percentile_approx(
        "quantity", [percent / 100 for percent in percentiles], accuracy
    )
    estimates = (
        quantiles[i].alias(f"p{percent}_quantity")
        for i, percent in enumerate(percentiles)
    )
    grouped = with_trade_date(trades).groupBy("symbol", "trade_date")
    return grouped.agg(count("*").alias("trade_count"), *estimates)
