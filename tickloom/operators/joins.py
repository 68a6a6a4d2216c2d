"""Join helpers for large lookup tables and skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

# Broadcast threshold. Lookup rows hold a key and a few numbers, so this is tens of megabytes.
BROADCAST_ROWS = 200_000

# Both the row count a hot key must exceed and the maximum number of keys treated as hot.
HOT_GROUPS = 1_000

# Enough salts to keep each under 0.1% of the rows, even if all rows share one key.
MAX_SALTS = 1_024


def broadcast_if_small(rows: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. Runs a count unless ``count`` is given.

    Broadcasting avoids shuffling the other side of the join, regardless of skew. Above the
    threshold both sides are shuffled and adaptive query execution splits skewed partitions. That
    only works if ``rows`` is stored or checkpointed, not directly aggregated by the join key.
    """
    count = rows.count() if count is None else count
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join ``rows`` to materialized ``groups``, which has one narrow row per key with its ``size``.

    Hot keys use a broadcast join, so their rows are not shuffled. Every other group is either
    small or holds at most 0.1% of the rows.
    """
    largest_groups = groups.filter(col(size) > HOT_GROUPS).orderBy(desc(size), key)
    hot_groups = broadcast(largest_groups.limit(HOT_GROUPS))
    return (
        rows.join(hot_groups, key, "left_anti")
        .join(groups, key)
        .union(rows.join(hot_groups, key))
    )


@dataclass(frozen=True)
class KeySalter:
    """Salts the hot keys of a join whose lookup table is too large to broadcast.

    A hot key gets one ``salt`` per thousand rows, up to ``MAX_SALTS``; all other keys use salt 0.
    Each input row is assigned one of its key's salts and lookup rows are replicated for each salt,
    so joining on key and salt is equivalent to joining on the key. Only the hashes of the hot keys
    (at most ``HOT_GROUPS``) are broadcast.
    """

    key: StructType
    hot: DataFrame

    @classmethod
    def of_rows(cls, rows: DataFrame, *key: str) -> KeySalter:
        """Build a salter from the ``key`` columns of materialized ``rows``."""
        return cls.of_counts(rows.groupBy(*key).count())

    @classmethod
    def of_counts(cls, key_counts: DataFrame) -> KeySalter:
        """Build a salter from a materialized table of key columns and their ``count``."""
        key_schema = key_counts.drop("count").schema
        hashed = key_counts.select(
            xxhash64(*key_schema.names).alias("key_hash"), "count"
        )
        hot_keys = hashed.filter(col("count") > HOT_GROUPS).orderBy(
            desc("count"), "key_hash"
        )
        n_salts = least(ceil(F.max("count") / HOT_GROUPS), lit(MAX_SALTS))
        return cls(
            key_schema,
            hot_keys.limit(HOT_GROUPS)
            .groupBy("key_hash")
            .agg(n_salts.alias("n_salts")),
        )

    def deal(self, rows: DataFrame, *salt_cols: str) -> DataFrame:
        """Assign each row one of its key's ``salt`` values by hashing ``salt_cols``."""
        salt = pmod(xxhash64(*salt_cols), col("n_salts"))
        return self._with_number(rows).withColumn("salt", salt).drop("n_salts")

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``salt`` of its key."""
        salt = explode(sequence(lit(0), col("n_salts") - 1))
        return self._with_number(lookup).withColumn("salt", salt).drop("n_salts")

    def join(self, rows: DataFrame, lookup: DataFrame, *salt_cols: str) -> DataFrame:
        """Run a salted inner join on the key. ``salt_cols`` should vary within a hot key."""
        join_keys = [*self.key.names, "salt"]
        return (
            self.deal(rows, *salt_cols)
            .join(self.repeat(lookup), join_keys)
            .drop("salt")
        )

    def _with_number(self, rows: DataFrame) -> DataFrame:
        # Cast to the key schema first: equal values of different types can hash differently.
        key_hash = xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self.key)
        )
        joined = rows.join(broadcast(self.hot), key_hash == col("key_hash"), "left")
        return joined.withColumn("n_salts", coalesce("n_salts", lit(1))).drop(
            "key_hash"
        )
