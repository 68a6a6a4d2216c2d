"""Count the keys in a corpus, such as words or byte n-grams, and sum their values per document.

Key cardinality is unbounded. The most frequent keys, up to a fixed size in bytes, are broadcast
for a map-side lookup. The remaining keys are resolved with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
)

from tickloom.llm.blocks import (
    HASH_INCREMENT,
    rebatch_by_size,
    lengths_to_offsets,
    reduce_lists,
    hash_spans,
)
from tickloom.llm.documents import DOC_FIELD
from tickloom.session import configured, materialise

# Maps texts to a flat array of keys (long or binary) and each text's offsets into that array.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

BROADCAST_BYTES = 16 << 20

_COUNT_BLOCK_BYTES = 2 << 20
_KEYS_PER_TASK = 600_000

# Keep batches small: these tasks hold large tables plus several JVM and Python copies of a batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class _KeyIndex:
    """Lookup table sorted by key hash and indexed by the leading bits of the hash."""

    def __init__(self, table: pa.Table) -> None:
        hashes = _hashes(table["key"].combine_chunks())
        order = hashes.argsort()
        slot_bits = len(hashes).bit_length() + 1
        self.table = table.take(order)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._keys = pa.concat_arrays(
            [*self.table["key"].chunks, pa.nulls(1, table["key"].type)]
        )
        self._shift = np.uint64(64 - slot_bits)
        slot_counts = np.bincount(self._slots(hashes), minlength=1 << slot_bits)
        self._firsts = lengths_to_offsets(slot_counts).astype(np.int32)

    def find(self, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key, or the table length on a miss.

        If hashes collide, only the first key with that hash is found.
        """
        hashes = _hashes(keys)
        row_indices = self._firsts[self._slots(hashes)].astype(np.intp)
        pending = np.flatnonzero(self._hashes[row_indices] < hashes)
        while len(pending):
            row_indices[pending] += 1
            pending = pending[self._hashes[row_indices[pending]] < hashes[pending]]
        is_match = pc.equal(self._keys.take(row_indices), keys).fill_null(False)
        row_indices[~is_match.to_numpy(zero_copy_only=False)] = len(self.table)
        return row_indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return ``(key, trained, seen)``: each key's count in ``training`` rows and in all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.Table] = []
        for block in rebatch_by_size(batches, _COUNT_BLOCK_BYTES):
            for is_training in block["training"].unique():
                texts = block["text"].filter(pc.equal(block["training"], is_training))
                keys, key_counts = _count_by_key(extract_keys(texts)[0])
                train_counts = pc.multiply(key_counts, int(is_training.as_py()))
                buffered.append(
                    pa.table({"key": keys, "trained": train_counts, "seen": key_counts})
                )
            if sum(map(len, buffered)) > 2 * _KEYS_PER_TASK:
                buffered = [_merge_counts(buffered)]
                if len(buffered[0]) > _KEYS_PER_TASK:
                    yield from buffered.pop().to_batches()
        if buffered:
            yield from _merge_counts(buffered).to_batches()

    schema = f"key {key_type}, trained long, seen long"
    by_key = (
        docs.select("text", "training")
        .mapInArrow(count_partition, schema)
        .groupBy("key")
    )
    counts = by_key.agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
    with configured(docs.sparkSession, _SMALL_BATCH_CONF):
        return materialise(counts, "counts")


def sum_values(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    table: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per ``doc`` with ``n_keys`` and each value column summed over its keys.

    ``table`` must have ``key``, ``seen`` and the value columns for every key in ``docs``.
    """
    value_cols = table.drop("key", "seen").columns
    frequent_keys = docs.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(table, broadcast_bytes)
    )

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = _KeyIndex(frequent_keys.value)
        values = {
            name: np.append(index.table[name].to_numpy(), 0) for name in value_cols
        }
        for block in rebatch_by_size(batches):
            keys, offsets = extract_keys(block["text"])
            row_indices = index.find(keys)
            sums = {
                name: reduce_lists(np.add, values[name][row_indices], offsets)
                for name in value_cols
            }
            missing = np.flatnonzero(row_indices == len(index.table))
            rare_keys = pa.ListArray.from_arrays(
                np.searchsorted(missing, offsets), keys.take(missing)
            )
            columns = {
                "doc": block["doc"],
                "n_keys": np.diff(offsets),
                "rare": rare_keys,
            }
            yield pa.record_batch(columns | sums)

    fields = [DOC_FIELD, "n_keys long", f"rare array<{dict(table.dtypes)['key']}>"]
    schema = ", ".join(fields + [f"{name} double" for name in value_cols])
    frequent_sums = docs.select("doc", "text").mapInArrow(sum_frequent_values, schema)
    with configured(docs.sparkSession, _SMALL_BATCH_CONF):
        partial_sums = materialise(
            frequent_sums.withColumn("row_no", monotonically_increasing_id()), "sums"
        )
    frequent_keys.unpersist()

    rare_values = partial_sums.select("row_no", explode("rare").alias("key")).join(
        table, "key"
    )
    rare_sums = rare_values.groupBy("row_no").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in value_cols)
    )
    totals = [
        (col(name) + coalesce(f"rare_{name}", lit(0))).alias(name)
        for name in value_cols
    ]
    doc_sums = partial_sums.join(rare_sums, "row_no", "left").select(
        "doc", "n_keys", *totals
    )
    return doc_sums.dropDuplicates(["doc"])


def _collect_most_frequent(table: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the keys and values of the top frequency buckets that fully fit in ``max_bytes``."""
    frequency_bucket = floor(4 * log2("seen"))
    content_bytes = length("key") if ("key", "binary") in table.dtypes else lit(0)
    row_bytes = content_bytes + 8 * (len(table.columns) - 1)
    bucket_sizes = sorted(
        table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    )
    totals = accumulate(size for _, size in bucket_sizes)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(bucket_sizes, totals)
            if total > max_bytes
        ),
        -1,
    )
    return (
        table.filter(frequency_bucket > cutoff).drop("seen").toArrow().combine_chunks()
    )


def _hashes(keys: pa.Array) -> np.ndarray:
    if pa.types.is_integer(keys.type):
        return keys.to_numpy().view(np.uint64) * HASH_INCREMENT
    offsets = lengths_to_offsets(pc.binary_length(keys).to_numpy())
    return hash_spans(
        np.frombuffer(keys.buffers()[2], np.uint8), offsets[:-1], offsets[1:]
    )


def _count_by_key(keys: pa.Array) -> list[pa.Array]:
    """Return the distinct keys and their counts.

    Integer keys are counted by sorting, which is several times faster than hashing them.
    """
    if pa.types.is_integer(keys.type):
        return [
            pa.array(column)
            for column in np.unique(keys.to_numpy(), return_counts=True)
        ]
    return pc.value_counts(keys).flatten()


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(partial_counts)
    keys, indices = _dictionary_encode(combined["key"].combine_chunks())
    sums = {
        name: np.bincount(indices, combined[name]).astype(np.int64)
        for name in ("trained", "seen")
    }
    # Arrow's pool would otherwise retain its hash table memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    return pa.table({"key": keys} | sums)


def _dictionary_encode(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct keys and each input key's index into it."""
    if pa.types.is_integer(keys.type):
        distinct_keys = _count_by_key(keys)[0]
        return distinct_keys, np.searchsorted(distinct_keys, keys)
    encoded = keys.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()
