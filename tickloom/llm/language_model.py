"""Score texts with a byte-level context-tree weighting model trained on the corpus itself.

The corpus is aggregated into byte n-gram counts, partitioned by the three most recent context
bytes. Each task weights its own subtrees, and only the top levels are weighted on the driver. The
alphabet bounds both sizes regardless of corpus size: 255 trees of 65,536 leaves for the top levels,
and 256 ** 3 n-grams per subtree at the default depth. Real text needs a small fraction of that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, zeroifnull

from tickloom.functions.batches import rebatch_by_key
from tickloom.llm.blocks import (
    TextBlock,
    to_binary_array,
    sliding_uint64,
    lengths_to_offsets,
)
from tickloom.llm.context_tree import (
    TreeLevel,
    build_ancestor_levels,
    aggregate_children,
    leaves,
    predictions,
    build_weighted_level,
)
from tickloom.llm.documents import join_on_document_key, document_key, text_or_empty
from tickloom.llm.key_counts import BROADCAST_BYTES, count_keys, sum_values
from tickloom.session import materialise

CONTEXT_BYTES = 5

_TOP_TREE_DEPTH = 2
_SPACE, _END = 0x20, 0x0A


def score_texts(
    docs: DataFrame,
    training: Column,
    depth: int = CONTEXT_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Train on the rows where ``training`` is true and add score columns to all rows.

    Each text is normalised to its ASCII-lowercased words, each followed by a space, and terminated
    with an end-of-text marker.

    - ``score`` is the text's log10 probability under the model, which mixes contexts of up to
      ``depth`` bytes. ``bits_per_byte`` is its code length per byte.
    - ``base_score`` is a unigram baseline: the log10 probability of the tokens (words and the end
      marker) from training counts with add-0.5 smoothing. ``n_tokens`` counts the text's tokens,
      ``n_known`` those seen in training, and ``train_tokens`` all tokens in the training set.

    A null, empty or blank text contains only the end marker. Duplicate rows each count in training.
    With no training rows, each byte costs eight bits. Existing score columns are overwritten, and
    empty input gives empty output. ``broadcast_bytes`` does not affect the result.
    """
    if not _TOP_TREE_DEPTH < depth < 7:
        raise ValueError("depth must be from 3 to 6 bytes")
    texts = docs.select(
        document_key(), text_or_empty(), training.eqNullSafe(True).alias("training")
    )
    baseline = _baseline_scores(texts, broadcast_bytes)

    extract_ngrams = partial(_extract_ngrams, depth=depth)
    model = _ngram_scores(count_keys(texts, extract_ngrams, "long"), depth)
    bits_per_byte = (-col("score") / math.log10(2) / col("n_keys")).alias(
        "bits_per_byte"
    )
    scores = sum_values(texts, extract_ngrams, model, broadcast_bytes).select(
        "doc", "score", bits_per_byte
    )
    return join_on_document_key(
        docs, materialise(baseline.join(scores, "doc"), "scores")
    )


def _baseline_scores(texts: DataFrame, broadcast_bytes: int) -> DataFrame:
    counts = count_keys(texts, _tokenize, "binary")
    is_known = col("trained") > 0
    n_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("trained")), count_if(is_known)
    ).first()
    probability = (col("trained") + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))
    value_cols = is_known.cast("int").alias("n_known"), log10(probability).alias(
        "base_score"
    )
    sums = sum_values(
        texts, _tokenize, counts.select("key", "seen", *value_cols), broadcast_bytes
    )
    return sums.select(
        "doc",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score",
    )


def _ngram_scores(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``(key, seen, score)`` per n-gram, where ``score`` is log10 P(byte | context)."""
    subtree_height = depth - _TOP_TREE_DEPTH - 1
    subtree_key = shiftright("key", 8 * subtree_height).bitwiseAND(0xFFFFFF)
    partitioned = (
        counts.withColumn("stem", subtree_key)
        .repartition("stem")
        .sortWithinPartitions("stem")
    )

    def build_subtrees(ngrams: pa.Table) -> tuple[list[TreeLevel], np.ndarray]:
        leaf_level, cell_indices = leaves(
            ngrams["key"].to_numpy(), ngrams["trained"].to_numpy(), depth
        )
        return build_ancestor_levels(leaf_level, subtree_height), cell_indices

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in rebatch_by_key(batches, "stem"):
            keys, totals, log_children = aggregate_children(
                build_subtrees(ngrams)[0][-1]
            )
            yield pa.record_batch(
                [keys, *totals.T, log_children], ["key", "zeros", "ones", "log"]
            )

    partial_sums = partitioned.mapInArrow(
        aggregate_subtrees, "key long, zeros double, ones double, log double"
    )
    sums = (
        partial_sums.groupBy("key").sum("zeros", "ones", "log").toArrow().sort_by("key")
    )
    keys, zeros, ones, log_children = (column.to_numpy() for column in sums.columns)
    upper_levels = build_ancestor_levels(
        build_weighted_level(keys, np.column_stack([zeros, ones]), log_children),
        _TOP_TREE_DEPTH,
    )
    broadcast_levels = counts.sparkSession.sparkContext.broadcast(
        [vars(level) for level in upper_levels]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_levels = [TreeLevel(**fields) for fields in broadcast_levels.value]
        for ngrams in rebatch_by_key(batches, "stem"):
            subtree_levels, cell_indices = build_subtrees(ngrams)
            scores = (
                np.log10(predictions(subtree_levels + top_levels))
                .ravel()[cell_indices]
                .sum(axis=1)
            )
            yield from ngrams.select(["key", "seen"]).append_column(
                "score", [scores]
            ).to_batches()

    model = materialise(
        partitioned.mapInArrow(score_partition, "key long, seen long, score double"),
        "gram-scores",
    )
    broadcast_levels.unpersist()
    return model


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words and append an empty end-of-text token."""
    block = TextBlock(pc.ascii_lower(texts))
    lengths = np.insert(block.word_ends - block.word_starts, block.word_offsets[1:], 0)
    tokens = to_binary_array(block.bytes[~block.is_space], lengths_to_offsets(lengths))
    return tokens, lengths_to_offsets(block.word_counts + 1)


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Extract one n-gram per byte of normalised text, left-padding each text with end markers."""
    block = TextBlock(pc.ascii_lower(texts))
    normalised = block.bytes.copy()
    keep_mask = ~block.is_space
    normalised[block.word_ends], keep_mask[block.word_ends] = _SPACE, True
    text_offsets = lengths_to_offsets(block.word_ends - block.word_starts + 1)[
        block.word_offsets
    ]
    stream = np.insert(normalised[keep_mask], np.repeat(text_offsets, depth), _END)

    # Only the first end marker after a text is scored; the rest pad the next text's context.
    end_positions = text_offsets[1:] + depth * np.arange(len(texts))
    is_ngram = np.ones(len(stream) - depth, bool)
    is_ngram[end_positions[:, None] + np.arange(1, depth)] = False
    ngrams = sliding_uint64(stream)[: len(is_ngram)][is_ngram].view(np.int64)
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return pa.array(ngrams), text_offsets + np.arange(len(text_offsets))
