"""Remove passages duplicated from earlier documents, using De Bruijn graph compaction.

Each document is a walk in the corpus's De Bruijn graph, whose edges are word k-grams.
``edge_census`` finds the edges it shares with an earlier document, its *source*. Edges that are
consecutive in both walks form a *path*, which joins compact to its two endpoints. Each path is then
verified as a whole against the words at its source position, so the work after ``edge_census``
scales with the number of repeated passages rather than their length. That number still grows with
the corpus, so the passages are never broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    sha2,
    shiftleft,
    size,
    split,
    stack,
    struct,
    transform,
    unhex,
    when,
)

from tickloom.functions.binding import let
from tickloom.functions.bits import WORD_BITS, bit_mask, word_start
from tickloom.llm.blocks import (
    HASH_INCREMENT,
    TextBlock,
    to_binary_array,
    block_slices,
    lengths_to_offsets,
    explode_indices,
)
from tickloom.llm.documents import (
    SPANS_TYPE,
    join_on_document_key,
    document_key,
    temp_column_name,
    text_or_empty,
    words,
)
from tickloom.llm.edge_census import (
    FINGERPRINT_BITS,
    first_occurrences,
    find_repeated_edges,
)
from tickloom.session import materialise

WINDOW_WORDS = 13

# A document, its source and the offset between their positions, which is constant along a path.
_ALIGNMENT_KEY = ["doc_id", "source_id", "shift"]


def remove_repeated_spans(
    docs: DataFrame, k: int = WINDOW_WORDS, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Remove from ``text`` every ``k``-word sequence that also occurs under a smaller ``doc_id``.

    Words are split on whitespace and compared exactly, always against the original input. Each
    word is removed along with its trailing whitespace. Adds ``removed_spans``, the
    ``(start, length)`` in words of each removed span, and ``n_removed``, replacing any existing
    columns with those names.

    Texts without a match are unchanged, as are null texts and those shorter than ``k`` words. Rows
    with the same id are not deduplicated against each other, and rows with a null id are excluded
    from matching. Long texts are searched in full, and empty input gives empty output. Setting
    ``fingerprint_bits`` below 32 only adds false positives to resolve; the result is the same.
    """
    texts = docs.select(document_key(), text_or_empty()).select("doc.doc_id", "*")
    texts = texts.filter(isnotnull("doc_id"))
    paths = materialise(
        compact_paths(find_repeated_edges(texts, k, fingerprint_bits)), "paths"
    )
    runs_col = temp_column_name()
    result_col = temp_column_name()
    by_doc = _verify_paths(paths, texts, k).groupBy("doc")
    repeats = materialise(
        by_doc.agg(collect_set(struct("start", "length")).alias(runs_col)), "repeats"
    )

    docs_with_runs = join_on_document_key(docs, repeats.hint("shuffle_hash"))
    return (
        docs_with_runs.withColumn(result_col, _remove_edge_runs(col(runs_col), k))
        .withColumn(
            "text", when(isnull(runs_col), col("text")).otherwise(col(result_col).text)
        )
        .withColumns(
            {name: col(result_col)[name] for name in ("removed_spans", "n_removed")}
        )
        .drop(runs_col, result_col)
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Merge edges consecutive in both walks into their first edge plus a ``length`` in edges."""
    segments = materialise(_edge_runs_per_tile(edges), "path-pieces")
    starts, ends = (
        segments.select(*_ALIGNMENT_KEY, col(side).alias("node"))
        for side in ("start", "end")
    )
    window = Window.partitionBy(*_ALIGNMENT_KEY).orderBy("node")

    def find_endpoints(
        nodes: DataFrame, opposite_nodes: DataFrame, output_col: str
    ) -> DataFrame:
        boundary_nodes = opposite_nodes.filter(col("node") % WORD_BITS == 0)
        unmatched = nodes.join(boundary_nodes, [*_ALIGNMENT_KEY, "node"], "left_anti")
        path_no = row_number().over(window).alias("path_no")
        return unmatched.select(*_ALIGNMENT_KEY, path_no, col("node").alias(output_col))

    path_starts = find_endpoints(starts, ends, "start")
    path_ends = find_endpoints(ends, starts, "end")
    return path_starts.join(path_ends, [*_ALIGNMENT_KEY, "path_no"]).select(
        "doc_id",
        "start",
        "source_id",
        (col("start") + col("shift")).alias("source_start"),
        (col("end") - col("start")).alias("length"),
    )


def _edge_runs_per_tile(edges: DataFrame) -> DataFrame:
    """Find runs of consecutive edges by aggregating each 64-position tile into a bitmask."""
    shift = (col("source_start") - col("start")).alias("shift")
    by_tile = edges.groupBy(
        "doc_id", "source_id", shift, word_start(col("start")).alias("tile")
    )
    tiles = by_tile.agg(bit_or(bit_mask(col("start"))).alias("bits"))

    def build_segments(transitions: Column) -> Column:
        def build_segment(index: Column) -> Column:
            start = col("tile") + get(transitions, index)
            end = col("tile") + coalesce(get(transitions, index + 1), lit(WORD_BITS))
            return struct(start.alias("start"), end.alias("end"))

        return transform(sequence(lit(0), size(transitions) - 1, lit(2)), build_segment)

    transition_mask = col("bits").bitwiseXOR(shiftleft("bits", 1))
    bit_positions = sequence(lit(0), lit(WORD_BITS - 1))
    transitions = F.filter(
        bit_positions, lambda position: bit_get(transition_mask, position) == 1
    )
    return tiles.select(*_ALIGNMENT_KEY, inline(let(transitions, build_segments)))


def _verify_paths(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Return ``(doc, start, length)`` for edge runs confirmed to occur under a smaller id."""
    passages = _extract_passages(_path_occurrences(paths), texts, k)
    digests = passages.drop("passage").distinct()
    source_digests = digests.select("doc_id", "start", "length", "digest").toDF(
        "source_id", "source_start", "length", "source_digest"
    )
    compared = (
        paths.join(digests, ["doc_id", "start", "length"])
        .join(source_digests, ["source_id", "source_start", "length"])
        .withColumn("same", col("digest") == col("source_digest"))
    )
    checked = materialise(compared.drop("digest", "source_digest"), "checked-paths")
    confirmed = checked.filter(col("same") & (col("source_id") < col("doc_id")))

    # A fingerprint collision can mask the true source, whose own match is then a false positive
    # too. Rematch the edges on both sides (document and source) of each failed path by their words.
    mismatched_spans = _path_occurrences(checked.filter(~col("same"))).hint(
        "shuffle_hash"
    )
    mismatched_passages = passages.join(
        mismatched_spans, ["doc_id", "start", "length"], "left_semi"
    )
    return confirmed.select("doc", "start", "length").union(
        _match_by_words(mismatched_passages, k)
    )


def _path_occurrences(paths: DataFrame) -> DataFrame:
    occurrences = stack(lit(2), "doc_id", "start", "source_id", "source_start")
    return paths.select(occurrences.alias("doc_id", "start"), "length")


def _extract_passages(spans: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Extract each distinct span's words as ``passage``, with their SHA-256 as ``digest``."""
    runs_by_doc = spans.groupBy("doc_id").agg(
        collect_set(struct("start", "length")).alias("runs")
    )
    texts_with_runs = texts.join(runs_by_doc.hint("shuffle_hash"), "doc_id")
    tokenized = texts_with_runs.select("doc_id", "doc", "runs", words().alias("words"))
    passage = array_join(F.slice("words", col("start") + 1, col("length") + k - 1), " ")
    passages = (
        tokenized.select("*", inline("runs"))
        .withColumn("passage", passage)
        .drop("runs", "words")
    )
    return materialise(
        passages.withColumn("digest", unhex(sha2("passage", 256))), "passages"
    )


def _match_by_words(passages: DataFrame, k: int) -> DataFrame:
    """Return the individual edges whose exact words also occur in a passage with a smaller id."""
    tokenized = passages.withColumn("words", split("passage", " "))
    exploded = tokenized.select(
        "*", explode(sequence(lit(0), col("length") - 1)).alias("step")
    )
    edge = array_join(F.slice("words", col("step") + 1, k), " ").alias("edge")
    edges = exploded.select(
        "doc_id", "doc", (col("start") + col("step")).alias("start"), edge
    )
    edges = materialise(edges, "doubtful-edges")
    min_doc_ids = edges.groupBy("edge").agg(F.min("doc_id").alias("doc_id"))
    return edges.join(min_doc_ids, ["edge", "doc_id"], "left_anti").select(
        "doc", "start", lit(1)
    )


def _remove_edge_runs(runs: Column, k: int) -> Column:
    """Remove from ``text`` the words covered by any occurrence of the edges in ``runs``."""

    @arrow_udf(f"text string, removed_spans {SPANS_TYPE}, n_removed long")
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        results = []
        for rows in block_slices(texts):
            block = TextBlock(texts[rows])
            results.append(_cut_spans(block, *_covered_spans(block, runs[rows], k)))
        return pa.concat_arrays(results)

    return remove_runs(when(runs.isNotNull(), col("text")).otherwise(""), runs)


def _covered_spans(
    block: TextBlock, runs: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block-relative start and exclusive end word indices of the spans to remove."""
    hashes, offsets = block.windows(block.word_hashes(), k)
    text_indices, starts = explode_indices(np.diff(offsets))
    run_starts, run_lengths = (field.to_numpy() for field in runs.flatten().flatten())
    run_indices, offsets_in_run = explode_indices(run_lengths)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        (offsets[runs.value_parent_indices().to_numpy()] + run_starts)[run_indices]
        + offsets_in_run
    ] = True

    edge_starts = block.word_offsets[text_indices] + starts
    first_indices = first_occurrences(
        hashes + text_indices.view(np.uint64) * HASH_INCREMENT
    )
    candidates = np.flatnonzero(is_repeated[first_indices] & ~is_repeated)
    if len(candidates):
        word_ids = block.words().dictionary_encode().indices.to_numpy()
        edges = np.lib.stride_tricks.sliding_window_view(word_ids, k)
        is_repeated[candidates] = (
            edges[edge_starts[candidates]]
            == edges[edge_starts[first_indices[candidates]]]
        ).all(1)

    positions = edge_starts[is_repeated]
    text_indices = text_indices[is_repeated]
    is_span_start = (np.diff(positions, prepend=0) > k) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    return positions[is_span_start], positions[np.roll(is_span_start, -1)] + k


def _cut_spans(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove word spans ``[starts, ends)``; return each text, its spans and their total length."""
    span_offsets = np.searchsorted(starts, block.word_offsets)
    text_indices = explode_indices(np.diff(span_offsets))[0]
    text_ends = block.byte_offsets[1:] - 1
    byte_starts = block.word_starts[starts]
    byte_ends = np.minimum(
        np.append(block.word_starts, len(block.bytes))[ends], text_ends[text_indices]
    )
    keep_mask = np.ones(len(block.bytes), bool)
    keep_mask[text_ends] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False
    cumulative_removed = lengths_to_offsets(byte_ends - byte_starts)[
        span_offsets
    ] + np.arange(len(span_offsets))
    texts = to_binary_array(
        block.bytes[keep_mask], block.byte_offsets - cumulative_removed
    ).view(pa.string())

    span_fields = np.array(
        [starts - block.word_offsets[text_indices], ends - starts], np.int32
    )
    spans = pa.StructArray.from_arrays(list(span_fields), ["start", "length"])
    n_removed = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
    fields = [texts, pa.ListArray.from_arrays(span_offsets, spans), n_removed]
    return pa.StructArray.from_arrays(fields, ["text", "removed_spans", "n_removed"])
