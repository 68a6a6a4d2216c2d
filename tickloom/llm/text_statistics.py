"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tickloom.llm.blocks import TextBlock, reduce_lists, count_values_per_list

# Byte categories whose shares are measured. All other bytes, mostly symbols, form an extra one.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\n\v\f\r",
    "stop": b".,;:",
    "exclamation": b"!?",
    "bracket": b"()[]{}<>",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_KIND_OF_BYTE = np.full(256, len(_BYTE_KINDS), np.uint8)
for _kind, _members in enumerate(_BYTE_KINDS.values()):
    _KIND_OF_BYTE[list(_members)] = _kind

STATISTICS = (
    *(f"{kind}_share" for kind in (*_BYTE_KINDS, "symbol")),
    "n_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "capitalised_word_share",
    "symbol_ended_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. 0/0 is treated as 0, so all values are finite."""
    block = TextBlock(texts)
    word_hashes = block.word_hashes()
    repetition = *_repetition_stats(
        word_hashes, block.word_offsets
    ), *_repetition_stats(*block.windows(word_hashes, 3))
    return np.column_stack(
        [_byte_shares(block), *_word_shape_stats(block), *repetition]
    )


def _byte_shares(block: TextBlock) -> np.ndarray:
    n_kinds = len(_BYTE_KINDS) + 1
    sizes = np.diff(block.byte_offsets)
    bin_indices = (
        np.repeat(np.arange(len(sizes)) * n_kinds, sizes) + _KIND_OF_BYTE[block.bytes]
    )
    return (
        np.bincount(bin_indices, minlength=len(sizes) * n_kinds).reshape(-1, n_kinds)
        / sizes[:, None]
    )


def _word_shape_stats(block: TextBlock) -> list[np.ndarray]:
    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_lists(np.add, values, block.word_offsets) / np.maximum(
            block.word_counts, 1
        )

    lengths = block.word_ends - block.word_starts
    first_bytes = block.bytes[block.word_starts]
    last_bytes = block.bytes[block.word_ends - 1]
    return [
        block.word_counts,
        mean_per_text(lengths),
        reduce_lists(np.maximum, lengths, block.word_offsets),
        mean_per_text((lengths > 1) & (lengths <= 3)),
        mean_per_text((first_bytes >= ord("A")) & (first_bytes <= ord("Z"))),
        mean_per_text(_KIND_OF_BYTE[last_bytes] == len(_BYTE_KINDS)),
    ]


def _repetition_stats(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each text's distinct-value ratio and the share of its most frequent value."""
    totals = np.maximum(np.diff(offsets), 1)
    _, counts, distinct_offsets = count_values_per_list(hashes, offsets)
    return [
        np.diff(distinct_offsets) / totals,
        reduce_lists(np.maximum, counts, distinct_offsets) / totals,
    ]
