"""Market regimes: k-means clusters of minute bars by activity, turnover and price range.

MLlib's k-means uses random initial centroids that depend on how the input is partitioned. Here the
clusters are initialised from turnover quantiles and then refined by Lloyd's algorithm, with one
aggregation per iteration. The regimes are therefore deterministic, numbered roughly from low to
high activity, and fit no worse than grouping by turnover alone.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    percentile_approx,
    stddev,
    struct,
    try_divide,
    when,
)

from tickloom.catalog import BAR_KEY
from tickloom.functions.numbers import BASIS_POINTS, finite_or_null
from tickloom.session import checkpoint_frame

FEATURES = ("log_trades", "log_turnover", "log_range")

Point = tuple[float, ...]


@dataclass(frozen=True)
class Regimes:
    """Bars labelled with their ``regime``, plus each regime's centroid and size."""

    bars: DataFrame
    centres: dict[int, Point]
    sizes: dict[int, int]

    def report(self) -> DataFrame:
        """Return one row per regime with its size and centroid."""
        rows = sorted(
            (regime, size, *self.centres[regime]) for regime, size in self.sizes.items()
        )
        schema = ", ".join(
            ["regime int", "bars long", *(f"{name} double" for name in FEATURES)]
        )
        return self.bars.sparkSession.createDataFrame(rows, schema).coalesce(1)


def regime_features(bars: DataFrame) -> DataFrame:
    """Compute features for wide bars with positive trades, volume and price, and a range >= 0."""
    trade_count = col("trade_count")
    volume = col("total_trade_volume")
    price = col("rolling_avg_price")
    price_range = col("price_momentum")
    # If the ratio overflows, compute it in log space instead.
    log_range = coalesce(
        finite_or_null(log1p(BASIS_POINTS * (price_range / price))),
        math.log(BASIS_POINTS) + log(price_range) - log(price),
    )
    return bars.filter(
        (trade_count > 0) & (volume > 0) & (price > 0) & (price_range >= 0)
    ).select(
        *BAR_KEY,
        log(trade_count).alias("log_trades"),
        (log(volume) + log(price)).alias("log_turnover"),
        log_range.alias("log_range"),
    )


def find_regimes(
    bars: DataFrame, n_clusters: int = 4, tolerance: float = 0.02
) -> Regimes:
    """Cluster wide bars, with each feature scaled to a standard deviation of 1.

    Iteration stops once the fraction of reassigned bars is at most ``tolerance``. Convergence is
    guaranteed, as every iteration that reassigns a bar reduces the within-cluster variance.
    """
    features = checkpoint_frame(regime_features(bars))
    quantiles = percentile_approx(
        "log_turnover", [i / n_clusters for i in range(1, n_clusters)]
    )
    *scales, thresholds = features.agg(*map(_scale_factor, FEATURES), quantiles).first()
    above_threshold = (
        (col("log_turnover") > threshold).cast("int") for threshold in thresholds or ()
    )
    regime = previous_regime = sum(above_threshold, lit(0))

    for iteration in itertools.count():
        clusters = _summarise_clusters(features, regime, previous_regime)
        centroids = {c.regime: tuple(c[name] for name in FEATURES) for c in clusters}
        sizes = {c.regime: c.size for c in clusters}
        result = Regimes(features.withColumn("regime", regime), centroids, sizes)
        next_centroids = _reseed_empty_clusters(features, centroids, scales, n_clusters)
        converged = sum(c.moved for c in clusters) <= tolerance * sum(sizes.values())
        if not next_centroids or (
            iteration and converged and next_centroids == centroids
        ):
            break
        previous_regime = regime
        regime = _nearest_centroid(next_centroids, scales)["regime"]
    return result


def _scale_factor(feature: str) -> Column:
    """Return the factor that standardises a feature, or 0 so that a constant one is ignored."""
    has_variance = F.max(feature) > F.min(feature)
    return coalesce(when(has_variance, try_divide(lit(1.0), stddev(feature))), lit(0.0))


def _summarise_clusters(
    features: DataFrame, regime: Column, previous_regime: Column
) -> list[Row]:
    """Collect one row per regime with its size, centroid and number of newly assigned bars."""
    assigned = features.withColumns({"regime": regime, "previous": previous_regime})
    clusters = assigned.groupBy("regime").agg(
        count("*").alias("size"),
        count_if(col("regime") != col("previous")).alias("moved"),
        *(avg(name).alias(name) for name in FEATURES),
    )
    return clusters.collect()


def _nearest_centroid(centroids: dict[int, Point], scales: list[float]) -> Column:
    """Return each bar's nearest centroid as ``(distance, regime)``, using squared distance."""

    def build_candidate(regime: int, centroid: Point) -> Column:
        deltas = (
            (col(name) - coord) * scale
            for name, coord, scale in zip(FEATURES, centroid, scales)
        )
        distance = sum(delta * delta for delta in deltas)
        return struct(distance.alias("distance"), lit(regime).alias("regime"))

    return array_min(array(*(build_candidate(*item) for item in centroids.items())))


def _reseed_empty_clusters(
    features: DataFrame,
    centroids: dict[int, Point],
    scales: list[float],
    n_clusters: int,
) -> dict[int, Point]:
    """Reseed each empty cluster with the bar farthest from its nearest centroid.

    Stops early if every bar already coincides with a centroid.
    """
    next_centroids = dict(centroids)
    for regime in range(n_clusters):
        if next_centroids and regime not in next_centroids:
            distance = _nearest_centroid(next_centroids, scales)["distance"]
            max_distance, *point = features.agg(
                F.max(struct(distance, *FEATURES))
            ).first()[0]
            if max_distance < 1e-18:
                break
            next_centroids[regime] = tuple(point)
    return next_centroids
