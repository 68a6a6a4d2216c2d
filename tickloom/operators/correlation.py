"""Compute pairwise Pearson correlations of symbol returns using tiled matrix multiplication.

A self-join on minute would emit a row for every pair of symbols in every minute. Instead, symbols
are hashed into *bands* and time is split into *periods*. A *tile* covers two bands over one period,
so its size is bounded, and a few matrix products give the moments of all its symbol pairs. One task
merges all tiles of a band pair sequentially, so symbol pairs are never shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tickloom.catalog import DAY_MS
from tickloom.functions.batches import rebatch_by_key
from tickloom.functions.numbers import round_for_comparison
from tickloom.functions.times import floor_div
from tickloom.operators.components import connected_components
from tickloom.operators.joins import broadcast_if_small
from tickloom.session import checkpoint_frame

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_SCHEMA = (
    "symbol_a string, symbol_b string, common_minutes long, correlation double"
)
_BAND_PAIRS_PER_TASK = 4
_MAX_VALUES_PER_CHUNK = 1 << 20

# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def return_correlations(
    returns: DataFrame,
    min_minutes: int = 3,
    band_size: int = 256,
    period_ms: int = 7 * DAY_MS,
) -> DataFrame:
    """Compute the correlation of each symbol pair over the minutes in which both have a return.

    Pairs with fewer than ``min_minutes`` common minutes are omitted. The correlation is null if
    either symbol's returns are constant or overflow when squared. ``band_size`` and ``period_ms``
    only affect task size.
    """
    series = checkpoint_frame(
        returns.groupBy(
            "symbol", floor_div("timestamp_ms", period_ms).alias("period")
        ).agg(collect_list(struct("timestamp_ms", "return")).alias("returns"))
    )
    symbol_stats = series.groupBy("symbol").agg(
        F.sum(size("returns")).alias("minutes"),
        F.min("period").alias("first"),
        F.max("period").alias("last"),
    )
    eligible = symbol_stats.filter(col("minutes") >= min_minutes)
    num_symbols, first, last = eligible.agg(
        count("*"), F.min("first"), F.max("last")
    ).first()
    num_periods = last - first + 1 if num_symbols else 1
    num_cores = returns.sparkSession.sparkContext.defaultParallelism
    # Use smaller bands if there would otherwise be too few band pairs to keep every core busy.
    num_bands = max(
        math.ceil(num_symbols / band_size), math.ceil(math.sqrt(2 * num_cores))
    )

    band = col("band")
    other_band = col("other_band")
    slot = row_number().over(Window.partitionBy(band).orderBy("symbol")) - 1
    banded = eligible.select(
        "symbol", pmod(xxhash64("symbol"), lit(num_bands)).alias("band")
    )
    symbol_slots = banded.withColumns(
        {"slot": slot, "slots": count("*").over(Window.partitionBy(band))}
    )
    pairs = (
        series.join(broadcast_if_small(symbol_slots, num_symbols), "symbol")
        .withColumn("other_band", explode(sequence(lit(0), lit(num_bands - 1))))
        .withColumn(
            "bands", least(band, other_band) * num_bands + greatest(band, other_band)
        )
        .withColumn("tile", col("bands") * num_periods + col("period") - (first or 0))
        .repartition(
            max(num_cores, num_bands * (num_bands + 1) // (2 * _BAND_PAIRS_PER_TASK)),
            "bands",
        )
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_correlate, min_minutes=min_minutes), _PAIR_SCHEMA)
    )
    pair_cols = "symbol_a", "symbol_b"
    return pairs.withColumns(
        {"symbol_a": least(*pair_cols), "symbol_b": greatest(*pair_cols)}
    )


def comoving_groups(
    symbols: DataFrame, correlations: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Group ``symbols`` into connected components linked by correlations of at least ``threshold``.

    A group is identified by its smallest symbol, and ``links`` is a symbol's degree in the graph.
    """
    correlated = correlations.filter(
        round_for_comparison(col("correlation")) >= threshold
    )
    edges = checkpoint_frame(correlated.select("symbol_a", "symbol_b"))
    endpoints = edges.select(explode(array("symbol_a", "symbol_b")).alias("symbol"))
    members = connected_components(edges).toDF("symbol", "group_symbol")
    sizes = members.groupBy("group_symbol").agg(count("*").alias("group_size"))
    linked = members.join(sizes, "group_symbol").join(
        endpoints.groupBy("symbol").count(), "symbol"
    )
    return symbols.join(linked, "symbol", "left").select(
        "symbol",
        coalesce("group_symbol", "symbol").alias("group_symbol"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("count", lit(0)).alias("links"),
    )


def _correlate(
    batches: Iterator[pa.RecordBatch], min_minutes: int
) -> Iterator[pa.RecordBatch]:
    for _, tiles in groupby(_iter_tiles(batches), lambda tile: tile["bands"][0]):
        with np.errstate(all="ignore"):
            pairs = _correlate_bands(tiles, min_minutes)
        yield pairs


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for rows in rebatch_by_key(batches, "tile"):
        offsets = np.unique(rows["tile"].to_numpy(), return_index=True)[1]
        yield from (rows[start:end] for start, end in pairwise([*offsets, len(rows)]))


def _correlate_bands(tiles: Iterable[pa.Table], min_minutes: int) -> pa.RecordBatch:
    """Correlate two bands by merging their tiles' moments into matrices indexed by ``slot``."""
    names = np.empty((2, 0), object)
    counts = np.zeros((0, 0))
    moments = np.zeros((5, 0, 0))
    for tile in tiles:
        padding = (0, max(pc.max(tile["slots"]).as_py() - len(counts), 0))
        names = np.pad(names, [(0, 0), padding])
        counts = np.pad(counts, padding)
        moments = np.pad(moments, [(0, 0), padding, padding])

        band, other_band, slots, symbols = (
            tile[name].to_numpy() for name in ("band", "other_band", "slot", "symbol")
        )
        left = band <= other_band
        right = band >= other_band
        names[0, slots[left]], names[1, slots[right]] = symbols[left], symbols[right]
        values, mask = _pivot_by_minute(tile["returns"].combine_chunks())
        new_counts, new_moments = _pair_moments(
            values[left], mask[left], values[right], mask[right]
        )
        rows, cols = np.ix_(slots[left], slots[right])
        # Within a single band, keep only the upper triangle to exclude duplicates and self-pairs.
        new_counts *= (band[0] != other_band[0]) | (rows < cols)
        acc = counts[rows, cols], moments[:, rows, cols]
        counts[rows, cols], moments[:, rows, cols] = _merge_moments(
            *acc, new_counts, new_moments
        )

    a, b = np.nonzero(counts >= max(min_minutes, 1))
    sum_sq_a, sum_sq_b, sum_products = moments[2:, a, b]
    denominator = np.sqrt(sum_sq_a) * np.sqrt(sum_sq_b)
    undefined = ~np.isfinite([denominator, sum_products / denominator]).all(axis=0)
    return pa.record_batch(
        {
            "symbol_a": pa.array(names[0, a], pa.string()),
            "symbol_b": pa.array(names[1, b], pa.string()),
            "common_minutes": counts[a, b].astype(np.int64),
            "correlation": pa.array(
                np.clip(sum_products / denominator, -1, 1), mask=undefined
            ),
        }
    )


def _pivot_by_minute(returns: pa.ListArray) -> np.ndarray:
    """Pivot returns into two symbol-by-minute matrices: the values and a presence mask."""
    points = returns.flatten()
    rows = pc.list_parent_indices(returns).to_numpy()
    timestamps, cols = np.unique(
        points.field("timestamp_ms").to_numpy(), return_inverse=True
    )
    matrices = np.zeros((2, len(returns), len(timestamps)))
    matrices[0, rows, cols], matrices[1, rows, cols] = (
        points.field("return").to_numpy(),
        1.0,
    )
    return matrices


def _merge_moments(
    counts: np.ndarray,
    moments: np.ndarray,
    new_counts: np.ndarray,
    new_moments: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge two periods' counts and moments, combining within- and between-period variation."""
    total = counts + new_counts
    weight = new_counts / total
    delta = new_moments[:2] - moments[:2]
    correction = counts * weight * delta[[0, 1, 0]] * delta[[0, 1, 1]]
    merged = np.concatenate(
        [moments[:2] + weight * delta, moments[2:] + new_moments[2:] + correction]
    )
    return total, np.where(new_counts > 0, merged, moments)


def _pair_moments(
    x: np.ndarray, has_x: np.ndarray, y: np.ndarray, has_y: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute counts and moments for each pair of ``x`` and ``y`` rows over their shared columns.

    The moments are both means, both sums of squared deviations, and the sum of deviation products.
    """
    counts = has_x @ has_y.T
    n = np.maximum(counts, 1)
    mean_x, mean_y = x @ has_y.T / n, has_x @ y.T / n
    raw_sq_x = x**2 @ has_y.T
    raw_sq_y = has_x @ (y**2).T
    sum_sq_x = raw_sq_x - n * mean_x**2
    sum_sq_y = raw_sq_y - n * mean_y**2
    moments = np.stack(
        [mean_x, mean_y, sum_sq_x, sum_sq_y, x @ y.T - n * mean_x * mean_y]
    )

    # Recompute near-constant returns by centring before multiplying, which avoids cancellation.
    # This also fixes pairs corrupted by an overflow in a minute that they do not share.
    unstable = (sum_sq_x < _CANCELLATION_THRESHOLD * raw_sq_x) | (
        sum_sq_y < _CANCELLATION_THRESHOLD * raw_sq_y
    )
    unstable = (unstable & (counts > 1)) | ~np.isfinite(moments).all(axis=0)
    unstable_pairs = np.argwhere(unstable & (counts > 0))
    chunk_size = math.ceil(_MAX_VALUES_PER_CHUNK / x.shape[1])
    for start in range(0, len(unstable_pairs), chunk_size):
        i, j = unstable_pairs[start : start + chunk_size].T
        moments[:, i, j] = _centred_moments(
            np.stack([x[i], y[j]]), has_x[i] * has_y[j] > 0
        )
    return counts, moments


def _centred_moments(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute moments of corresponding rows of ``values[0]`` and ``values[1]`` within ``mask``."""
    origin = values[:, np.arange(len(mask)), mask.argmax(axis=1), None]
    shifted_mean = (values - origin).mean(axis=2, where=mask, keepdims=True)
    deviations = np.where(mask, values - origin - shifted_mean, 0)
    sums = (deviations[[0, 1, 0]] * deviations[[0, 1, 1]]).sum(axis=2)
    return np.concatenate([(origin + shifted_mean)[..., 0], sums])
