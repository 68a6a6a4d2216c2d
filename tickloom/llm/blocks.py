"""Vectorized NumPy helpers for processing text in Arrow batches.

Per-text lists are stored as one flat array plus *offsets*: the elements of text ``i`` run from
``offsets[i]`` up to, but not including, ``offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list to a double with ``ufunc``, returning 0 for empty lists."""
    is_nonempty = np.diff(offsets) > 0
    results = np.zeros(len(is_nonempty))
    results[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return results


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def count_values_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values, their counts and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = run_start_mask(values)
    is_run_start[offsets[offsets < len(values)]] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts],
        np.diff(run_starts, append=len(values)),
        np.searchsorted(run_starts, offsets),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading the entire span in eight-byte chunks."""
    uint64_view = sliding_uint64(data)
    lengths = ends - starts

    def read_chunks(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return (
            uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(limits - positions, 8)]
        )

    hashes = mix64(read_chunks(starts, ends) + lengths.view(np.uint64) * HASH_INCREMENT)
    long_spans = np.flatnonzero(lengths > 8)
    parent_indices, chunk_indices = explode_indices((lengths[long_spans] - 1) // 8)
    span_indices = long_spans[parent_indices]
    chunk_offsets = 8 * (chunk_indices + 1)
    chunk_hashes = mix64(
        read_chunks(starts[span_indices] + chunk_offsets, ends[span_indices])
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(chunk_hashes + chunk_offsets.view(np.uint64) * HASH_INCREMENT),
    )
    return hashes


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Slice ``texts`` into blocks of about ``block_bytes`` without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    boundaries = np.flatnonzero(run_start_mask(starts // block_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(texts)]))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``block_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


class TextBlock:
    """A UTF-8 buffer of non-null texts, each newline-terminated, with their word boundaries."""

    def __init__(self, texts: pa.Array) -> None:
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        self.byte_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.bytes = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.byte_offsets[-1]
        )
        self.is_space = (self.bytes == 0x20) | (
            (self.bytes >= 0x09) & (self.bytes <= 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self.is_space, prepend=True))
        self.word_starts = boundaries[0::2]
        self.word_ends = boundaries[1::2]
        self.word_offsets = np.searchsorted(boundaries, self.byte_offsets) // 2
        self.word_counts = np.diff(self.word_offsets)

    def words(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        lengths = self.word_ends - self.word_starts
        return to_binary_array(self.bytes[~self.is_space], lengths_to_offsets(lengths))

    def word_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.bytes, self.word_starts, self.word_ends)

    def windows(
        self, word_hashes: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and their per-text offsets."""
        rolling_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
        for shift in range(ngram_size):
            rolling_hashes *= HASH_INCREMENT
            rolling_hashes += word_hashes[shift : shift + len(rolling_hashes)]
        counts = np.maximum(self.word_counts - ngram_size + 1, 0)
        offsets = lengths_to_offsets(counts)
        starts = np.arange(offsets[-1]) + np.repeat(
            (self.word_offsets - offsets)[:-1], counts
        )
        return mix64(rolling_hashes[starts]), offsets
