"""Compact membership indexes (bitmap and Bloom filter) for deduplicating trades.

An index is stored as a summary table of 64-bit words. Inserts are a ``bit_or`` aggregation and
lookups are an equi-join, so the table can be far larger than a single machine's memory.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright, xxhash64

from tickloom.catalog import TRADE_KEY
from tickloom.functions.bits import WORD_BITS, WORD_SHIFT, has_bit, bit_mask, word_start
from tickloom.operators.joins import broadcast_if_small

_WORD_KEY = ["symbol", "first_id"]
_BLOCK_WORDS = tuple(f"word_{i}" for i in range(8))
_LAYER_GROWTH = 4


@dataclass(frozen=True, kw_only=True)
class SeenTradeIndex(ABC):
    """Base class for indexes of previously seen trades. Every trade must have an id.

    Attributes:
        summary: The stored table of words, or ``None`` for an empty index.
        in_pieces: Whether the summary consists of unmerged deltas from :meth:`changes`.
    """

    summary: DataFrame | None = None
    in_pieces: bool = False

    schema: ClassVar[str]

    @abstractmethod
    def changes(self, trades: DataFrame) -> DataFrame:
        """Return the delta for ``trades``: the affected words, with only those trades' bits set."""

    @abstractmethod
    def merged(self, partials: DataFrame) -> DataFrame:
        """Merge summary and delta rows into a single summary for storage."""

    @abstractmethod
    def mark(self, trades: DataFrame) -> DataFrame:
        """Add a ``seen`` column that is true for trades found in the index."""

    def holding(self, summary: DataFrame, in_pieces: bool = False) -> SeenTradeIndex:
        """Return a copy of this index backed by the given stored summary."""
        return replace(self, summary=summary, in_pieces=in_pieces)

    def add(self, trades: DataFrame) -> DataFrame:
        """Return a new summary for storage that covers the indexed trades and ``trades``."""
        delta = self.changes(trades)
        return self.merged(
            delta if self.summary is None else delta.unionByName(self.summary)
        )


@dataclass(frozen=True)
class IdBitmap(SeenTradeIndex):
    """An exact index with one bit per id. Ids are sequential, so a row covers up to 64 trades.

    Attributes:
        retention_ms: A merge evicts words whose last trade is more than this much older than the
            latest trade overall. ``None`` disables eviction.
    """

    retention_ms: int | None = None

    schema: ClassVar[str] = "symbol string, first_id long, ids long, newest_ms long"

    @classmethod
    def of(cls, trades: DataFrame) -> IdBitmap:
        """Build an index containing exactly these trades."""
        return cls(summary=cls().add(trades))

    def changes(self, trades: DataFrame) -> DataFrame:
        words = trades.select(
            "symbol",
            word_start(col("trade_id")).alias("first_id"),
            bit_mask(col("trade_id")).alias("ids"),
            col("trade_time_ms").alias("newest_ms"),
        )
        return _merge_bitmap_words(words)

    def merged(self, partials: DataFrame) -> DataFrame:
        words = _merge_bitmap_words(partials)
        if self.retention_ms is None:
            return words
        latest_ms = partials.agg(F.max("newest_ms")).scalar()
        return words.filter(col("newest_ms") >= latest_ms - self.retention_ms)

    def mark(self, trades: DataFrame) -> DataFrame:
        if self.summary is None or (self.in_pieces and self.summary.isEmpty()):
            return trades.withColumn("seen", lit(False))
        keyed_trades = trades.withColumn("first_id", word_start(col("trade_id")))
        words = self.summary
        if self.in_pieces:
            words = _merge_bitmap_words(_prune_summary(keyed_trades, words, _WORD_KEY))
        seen = has_bit(col("ids"), col("trade_id")).eqNullSafe(True).alias("seen")
        return keyed_trades.join(words, _WORD_KEY, "left").select(*trades.columns, seen)


def _merge_bitmap_words(words: DataFrame) -> DataFrame:
    by_word = words.groupBy(_WORD_KEY)
    return by_word.agg(
        bit_or("ids").alias("ids"), F.max("newest_ms").alias("newest_ms")
    )


def _prune_summary(
    trades: DataFrame, summary: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Filter the summary to the keys in ``trades``, so a small batch shuffles only matching rows.

    Duplicate trades do not affect the distinct keys, so Spark computes those without running any
    upstream deduplication of ``trades``.
    """
    return summary.join(
        broadcast_if_small(trades.select(join_keys).distinct()), join_keys, "left_semi"
    )


def filter_unseen_trades(trades: DataFrame, index: SeenTradeIndex) -> DataFrame:
    """Return the trades that are not in ``index``."""
    return index.mark(trades).filter(~col("seen")).drop("seen")


class _BloomLayer(NamedTuple):
    layer: int
    capacity: int
    blocks: int
    ids: int = 0

    def block(self) -> Column:
        """Return the block that a trade hashes to in this layer."""
        return pmod(xxhash64(lit(-1 - self.layer), *TRADE_KEY), lit(self.blocks))

    def positions(self) -> dict[str, Column]:
        """Return a trade's bit position in each word of its block, all derived from one hash."""
        key_hash = xxhash64(lit(self.layer), *TRADE_KEY)
        return {
            word: shiftright(key_hash, WORD_SHIFT * i)
            for i, word in enumerate(_BLOCK_WORDS)
        }


@dataclass(frozen=True)
class BloomFilter(SeenTradeIndex):
    """A scalable blocked Bloom filter that uses about 12 bits per trade and stores no ids.

    It has no false negatives, and its false positive rate is at most ``error_rate``.

    A trade sets one bit in each of the eight words of one block, so a lookup reads a single row
    (Putze, Sanders and Singler, 2007). When the filter is full, a larger layer with half the error
    rate is added, which bounds the overall rate at any size (Almeida et al., 2007).
    """

    capacity: int = 1_000_000
    error_rate: float = 0.01

    schema: ClassVar[str] = (
        "layer int, capacity long, blocks long, block long, ids long, "
        + (", ".join(f"{word} long" for word in _BLOCK_WORDS))
    )

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 < self.error_rate < 1:
            raise ValueError(
                "the capacity must be positive and the error rate between 0 and 1"
            )

    def changes(self, trades: DataFrame) -> DataFrame:
        """Return the delta for ``trades``. Runs a count first to size the filter."""
        layer = self._layer_for(trades.count())
        trade_masks = trades.select(
            lit(layer.layer).alias("layer"),
            lit(layer.capacity).cast("long").alias("capacity"),
            lit(layer.blocks).cast("long").alias("blocks"),
            layer.block().alias("block"),
            lit(1).alias("ids"),
            *(
                bit_mask(position).alias(word)
                for word, position in layer.positions().items()
            ),
        )
        return self.merged(trade_masks)

    def merged(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy("layer", "capacity", "blocks", "block").agg(
            F.sum("ids").alias("ids"),
            *(bit_or(word).alias(word) for word in _BLOCK_WORDS),
        )

    def mark(self, trades: DataFrame) -> DataFrame:
        marked = trades.withColumn("seen", lit(False))
        for layer in self._layers:
            blocks = self.summary.filter(col("layer") == layer.layer)
            if self.in_pieces:
                keyed_trades = trades.withColumn("block", layer.block())
                blocks = self.merged(_prune_summary(keyed_trades, blocks, ["block"]))
            hits = (
                has_bit(col(word), position)
                for word, position in layer.positions().items()
            )
            seen = col("seen") | reduce(and_, hits).eqNullSafe(True)
            marked = (
                marked.withColumn("block", layer.block())
                .join(blocks.select("block", *_BLOCK_WORDS), "block", "left")
                .select(*trades.columns, seen.alias("seen"))
            )
        return marked

    @cached_property
    def _layers(self) -> list[_BloomLayer]:
        """Collect each layer's metadata. The layer count is logarithmic in the trades added."""
        if self.summary is None:
            return []
        layer_stats = self.summary.groupBy("layer", "capacity", "blocks").agg(
            F.sum("ids")
        )
        return sorted(_BloomLayer(*row) for row in layer_stats.collect())

    def _layer_for(self, n_new_ids: int) -> _BloomLayer:
        layers = self._layers
        if layers and layers[-1].ids + n_new_ids <= layers[-1].capacity:
            return layers[-1]
        capacity = max(
            n_new_ids, layers[-1].capacity * _LAYER_GROWTH if layers else self.capacity
        )
        load = _ids_per_block(self.error_rate / 2 ** (len(layers) + 1))
        return _BloomLayer(len(layers), capacity, math.ceil(capacity / load))


def _ids_per_block(error_rate: float) -> float:
    """Return the highest mean block load that keeps false positives within ``error_rate``."""

    def false_positive_rate(mean_load: float) -> float:
        probability, rate = math.exp(-mean_load), 0.0
        for load in range(1, 8 * WORD_BITS):
            probability *= mean_load / load
            rate += probability * (1 - (1 - 1 / WORD_BITS) ** load) ** len(_BLOCK_WORDS)
        return rate

    mean_load = 2.0 * WORD_BITS
    while false_positive_rate(mean_load) > error_rate:
        mean_load *= 0.98
    return mean_load
