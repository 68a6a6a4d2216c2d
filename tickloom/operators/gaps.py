"""Detect gaps in sequences: missing trade ids, minutes without a bar, and stalled topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    lag,
    lit,
    sequence,
    shiftright,
    try_subtract,
)

from tickloom.catalog import MINUTE_MS
from tickloom.functions.bits import (
    WORD_SHIFT,
    highest_set_bit,
    lowest_set_bit,
    bit_mask,
    word_start,
)
from tickloom.functions.times import floor_div
from tickloom.operators.dedup import trades_with_id
from tickloom.operators.revisions import union_all, with_symbol
from tickloom.session import checkpoint_frame

# Window partitions in this module hold at most 2 ** _LEVEL_BITS rows, regardless of skew.
_LEVEL_BITS = 20


def gaps_between(spans: DataFrame, key: str, block_bits: Sequence[int]) -> DataFrame:
    """Pair consecutive disjoint ``(first, last)`` spans for each key.

    Returns the end of the earlier span as ``before`` and the start of the later one as ``after``.
    Spans are compared within blocks of ``2 ** bits`` values. Each block is then merged into one
    span at the next level, so only the small top level is partitioned by key alone.
    """
    levels = [[key, shiftright("first", bits)] for bits in block_bits] + [[key]]
    pairs = []
    for block_key in levels:
        previous_end = lag("last").over(Window.partitionBy(*block_key).orderBy("first"))
        paired = spans.withColumn("before", previous_end)
        pairs.append(paired.select(key, "before", col("first").alias("after")))
        spans = spans.groupBy(*block_key).agg(
            F.min("first").alias("low"), F.max("last").alias("high")
        )
        spans = spans.select(key, col("low").alias("first"), col("high").alias("last"))
    return union_all(pairs).filter(col("before").isNotNull())


def missing_runs(df: DataFrame, key: str, seq_num: Column, levels: int) -> DataFrame:
    """Find each maximal range ``(first, last)`` missing between a key's ``seq_num`` values.

    Values are packed into 64-bit bitmap words before the shuffle. Gaps within a word are found from
    its bits, and gaps between words by comparing spans across ``levels`` levels of blocks.
    """
    by_word = df.groupBy(key, word_start(seq_num).alias("base"))
    words = checkpoint_frame(by_word.agg(bit_or(bit_mask(seq_num)).alias("bits")))
    base = col("base")
    bits = col("bits")
    bit_index = col("place")
    low = lowest_set_bit(bits)
    high = highest_set_bit(bits)

    higher_bits = call_function("shiftrightunsigned", bits, bit_index + 1)
    intra_word_pairs = (
        words.filter(bit_count(bits) <= high - low)
        .withColumn("place", explode(sequence(low, high - 1)))
        .filter(bit_get(bits, bit_index) == 1)
        .select(
            key,
            (base + bit_index).alias("before"),
            (base + bit_index + 1 + lowest_set_bit(higher_bits)).alias("after"),
        )
    )
    spans = words.select(key, (base + low).alias("first"), (base + high).alias("last"))
    block_bits = [WORD_SHIFT + _LEVEL_BITS * level for level in range(1, levels + 1)]
    adjacent_pairs = intra_word_pairs.unionByName(gaps_between(spans, key, block_bits))
    gap_start = col("before") + 1
    gap_end = col("after") - 1
    return adjacent_pairs.filter(gap_start < col("after")).select(
        key, gap_start.alias("first"), gap_end.alias("last")
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find the ranges of missing ids between each symbol's minimum and maximum trade id."""
    gaps = missing_runs(
        trades_with_id(with_symbol(trades)), "symbol", col("trade_id"), levels=2
    )
    return gaps.select(
        "symbol",
        col("first").alias("first_missing_id"),
        col("last").alias("last_missing_id"),
        try_subtract("last", col("first") - 1).alias("missing_trades"),
    )


def bar_gaps(log: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Find each symbol's ranges of minutes without a bar, up to the log's last minute.

    A gap that includes the last minute is marked ``still_open``, meaning the symbol is stale.
    """
    minute = floor_div("timestamp_ms", MINUTE_MS)
    last_minute = lit(log.agg(F.max(minute)).first()[0]).cast("long")
    # Add a sentinel minute after the end of the log so that trailing gaps are detected.
    covered = with_symbol(log).withColumn(
        "minute", explode(array(minute, last_minute + 1))
    )
    gaps = missing_runs(covered, "symbol", col("minute"), levels=1).select(
        "symbol",
        (col("first") * MINUTE_MS).alias("gap_start_ms"),
        (col("last") - col("first") + 1).alias("missing_minutes"),
        (col("last") == last_minute).alias("still_open"),
    )
    return gaps.filter(col("missing_minutes") >= min_minutes)
