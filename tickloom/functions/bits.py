"""Bitmap helpers that represent sets of integers as 64-bit words.

Trade ids and minutes are sequential, so 64 consecutive values share a word. Grouping by word with
``bit_or`` deduplicates the values and reduces shuffle size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    length,
    lit,
    try_subtract,
)

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT


def word_start(value: Column) -> Column:
    """Return the smallest integer in the same word as ``value``."""
    return value.bitwiseAND(-WORD_BITS)


def bit_mask(value: Column) -> Column:
    """Return a word with only the bit for ``value`` set."""
    position = value.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def has_bit(word: Column, value: Column) -> Column:
    """Return whether the bit for ``value`` is set in ``word``."""
    return word.bitwiseAND(bit_mask(value)) != 0


def lowest_set_bit(word: Column) -> Column:
    """Return the position of the lowest set bit in a nonzero word."""
    trailing_zeros_mask = bitwise_not(word).bitwiseAND(try_subtract(word, lit(1)))
    return coalesce(bit_count(trailing_zeros_mask), lit(WORD_BITS - 1))


def highest_set_bit(word: Column) -> Column:
    """Return the position of the highest set bit in a nonzero word."""
    return length(F.bin(word)) - 1
