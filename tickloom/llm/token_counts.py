"""Token counts for every prefix of a text, for truncation and budgeting without re-encoding.

A text's *prefix table* maps each prefix length, from 0 characters to the full text, to the token
count of that prefix encoded on its own. Counts are not monotonic, as a longer word may need fewer
tokens. A special token such as ``<|endoftext|>`` counts as one token and cannot be split, nor can a
character be split from the combining marks that normalisation merges into it. Prefixes that end at
such positions have no entry.

Only ``tokenizers`` JSON files for byte-level BPE with end-of-word markers are supported; others are
rejected. The file is read on the driver.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    get,
    least,
    left,
    lit,
    make_valid_utf8,
    size,
    transform,
    when,
)

from tickloom.llm.blocks import block_slices, lengths_to_offsets
from tickloom.llm.documents import text_or_empty, with_struct_fields
from tickloom.llm.prefix_encoder import INDIVISIBLE, PrefixEncoder, validate_tokenizer

# Each distinct word is encoded once per block of this many bytes.
_SHARING_BYTES = 32 << 20


def count_tokens(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars``, the length of the longest prefix within ``budget``.

    Both are derived from the prefix tables, which are then discarded. No BOS or EOS token is added,
    so null, empty and blank texts have no tokens. Each row is counted independently and in full,
    including duplicates. Existing columns with these names are replaced, and empty input gives
    empty output.
    """
    if budget < 0:
        raise ValueError("the budget cannot be negative")
    definition = _read_tokenizer_definition(tokenizer_path)

    @arrow_udf("n_tokens long, fit_chars long")
    def compute_token_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(definition)
        for texts in batches:
            n_tokens, fit_chars = [], []
            for counts, offsets in build_prefix_tables(encoder, texts):
                within_budget = np.flatnonzero(
                    (counts <= budget) & (counts != INDIVISIBLE)
                )
                n_tokens.append(counts[offsets[1:] - 1].astype(np.int64))
                fit_chars.append(
                    within_budget[np.searchsorted(within_budget, offsets[1:]) - 1]
                    - offsets[:-1]
                )
            fields = [np.concatenate(n_tokens), np.concatenate(fit_chars)]
            yield pa.StructArray.from_arrays(fields, ["n_tokens", "fit_chars"])

    return with_struct_fields(
        docs,
        compute_token_stats(make_valid_utf8(text_or_empty())),
        ["n_tokens", "fit_chars"],
    )


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add the prefix table as ``prefix_tokens``, which is ``[0]`` for a null or empty text.

    Once it is stored, ``tokens_in_prefix`` and ``truncate_to_budget`` handle any budget in plain SQL.
    """
    definition = _read_tokenizer_definition(tokenizer_path)

    @arrow_udf("array<int>")
    def compute_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixEncoder(definition)
        for texts in batches:
            yield pa.concat_arrays(
                pa.ListArray.from_arrays(
                    offsets, pa.array(counts, mask=counts == INDIVISIBLE)
                )
                for counts, offsets in build_prefix_tables(encoder, texts)
            )

    return docs.withColumn(
        "prefix_tokens", compute_prefix_tokens(make_valid_utf8(text_or_empty()))
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count in ``prefix_tokens`` at ``n_chars``, capped at the text length."""
    return get(
        "prefix_tokens", least(lit(n_chars), size("prefix_tokens") - 1).cast("int")
    )


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` within ``budget`` tokens, using ``prefix_tokens``."""
    valid_lengths = transform(
        "prefix_tokens", lambda n_tokens, length: when(n_tokens <= budget, length)
    )
    return left("text", array_max(valid_lengths))


def build_prefix_tables(
    encoder: PrefixEncoder, texts: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the flattened prefix tables and their offsets for each block of ``texts``."""
    for rows in block_slices(texts, _SHARING_BYTES):
        words = pc.split_pattern(
            pc.replace_substring_regex(texts[rows], r"[\t-\r]", " "), " "
        )
        dict_encoded = words.values.dictionary_encode()
        tables, table_indices = _build_word_prefix_tables(
            encoder, dict_encoded.dictionary
        )
        word_ids = dict_encoded.indices.to_numpy()
        word_offsets = words.offsets.to_numpy()
        for block in block_slices(texts[rows]):
            offsets = word_offsets[block.start : block.stop + 1]
            yield _concat_prefix_tables(
                tables.take(table_indices[word_ids[offsets[0] : offsets[-1]]]),
                offsets - offsets[0],
            )


def _build_word_prefix_tables(
    encoder: PrefixEncoder, words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return per-word prefix tables, sorted to group shared prefixes, and each word's table index."""
    order = pc.sort_indices(pc.utf8_lower(words)).to_numpy()
    words = words.take(order)
    counts = array("i")
    for rows in block_slices(words):
        for word in words[rows].to_pylist():
            counts.append(0)
            counts.fromlist(encoder.counts(word))
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    return (
        pa.LargeListArray.from_arrays(offsets, np.frombuffer(counts, np.int32)),
        order.argsort(),
    )


def _concat_prefix_tables(
    tables: pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Combine per-word tables into per-text ones. A word's entry 0 covers the preceding space."""
    local_counts = tables.values.to_numpy()
    table_offsets = tables.offsets.to_numpy()
    preceding_tokens = lengths_to_offsets(local_counts[table_offsets[1:] - 1])[
        :-1
    ].astype(np.int32)
    for start, end in pairwise(word_offsets.tolist()):
        preceding_tokens[start:end] -= preceding_tokens[start]
    counts = local_counts + np.repeat(preceding_tokens, np.diff(table_offsets))
    counts[local_counts == INDIVISIBLE] = INDIVISIBLE
    return counts, table_offsets[word_offsets]


def _read_tokenizer_definition(tokenizer_path: str) -> str:
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer(definition)
    return definition
