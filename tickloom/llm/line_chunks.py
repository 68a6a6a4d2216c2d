"""Remove multi-line passages repeated across the corpus, such as menus, footers and licences.

Texts are split with content-defined chunking. Boundaries fall at local minima of a rolling hash
over the line hashes, and every two lines in runs of identical lines, where the hashes tie. A
boundary depends only on nearby lines or the start of its run, not on its position in the text.

Chunks are first grouped by 64-bit hash. Those with a repeated hash are then searched for at every
line, because a short passage can be chunked differently depending on its neighbours. Finally, the
occurrences are compared byte by byte.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.functions.binding import let
from tickloom.llm.documents import (
    SPANS_TYPE,
    WORD_PATTERN,
    join_on_document_key,
    broadcast_if_short,
    document_key,
    document_sort_key,
    text_or_empty,
    remove_spans,
)
from tickloom.operators.joins import broadcast_if_small
from tickloom.session import materialise


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove all but the first occurrence of each chunk from ``text``.

    Once chunking yields the same chunk at two locations, it is matched wherever its lines appear,
    even across other chunk boundaries. The first occurrence has the smallest id (nulls last), then
    the earliest line. Repeats within a document are also removed. An occurrence that overlaps a
    first occurrence is kept, so that the first stays intact.

    Adds ``n_lines``, ``n_removed`` (in lines) and ``removed_chunks``, the removed
    ``(start, length)`` line spans with overlaps merged. Lines are split on line feeds, and a null
    or empty text has none. A text with nothing removed is unchanged, and one with every line
    removed becomes empty. Duplicate rows do not count as repeats of each other. Long texts are not
    truncated, existing output columns are overwritten, and empty input gives empty output.
    """
    repeated_chunks = materialise(
        _find_repeated_chunks(line_chunks(docs, window, radius)), "repeated-hashes"
    )
    occurrences = materialise(_find_chunk_occurrences(docs, repeated_chunks), "chunks")
    spans = sort_array(collect_set(struct("start", "length"))).alias("removed_chunks")
    spans_by_doc = materialise(
        _merge_overlapping_spans(_find_removable_spans(occurrences))
        .groupBy("doc")
        .agg(spans),
        "removed-chunks",
    )

    removed = coalesce("removed_chunks", array().cast(SPANS_TYPE))
    cleaned_text = array_join(remove_spans(_split_lines(), removed), "\n")
    return join_on_document_key(
        docs, broadcast_if_short(spans_by_doc, "removed_chunks")
    ).withColumns(
        {
            "text": when(size(removed) > 0, cleaned_text).otherwise(col("text")),
            "removed_chunks": removed,
            "n_lines": when(text_or_empty() != "", size(_split_lines()))
            .otherwise(0)
            .cast("long"),
            "n_removed": aggregate(
                removed, lit(0), lambda acc, span: acc + span.length
            ).cast("long"),
        }
    )


def line_chunks(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Return ``(doc, start, length, chunk)`` for every non-blank, multi-line chunk.

    The rolling hash covers ``window`` lines. A chunk starts where the hash is the minimum within
    ``radius`` lines on either side, giving an average chunk length of ``2 * radius + 1`` lines.
    Where the hash is constant across consecutive lines, a chunk starts every two lines.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be at least 1")

    def build_chunks(lines: Column) -> Column:
        line_hashes = transform(lines, lambda line: xxhash64(line))
        rolling_hashes = let(line_hashes, lambda bound: _rolling_hashes(bound, window))
        starts = let(rolling_hashes, lambda bound: _chunk_starts(lines, bound, radius))
        return let(starts, lambda bound: _split_into_chunks(lines, bound))

    chunks = docs.select(document_key(), _split_lines().alias("lines"))
    chunks = chunks.select("doc", inline(let(col("lines"), build_chunks)))
    return chunks.filter((col("length") > 1) & col("chunk").rlike(WORD_PATTERN))


def _find_repeated_chunks(chunks: DataFrame) -> DataFrame:
    """Return ``(hash, length, anchor, lead)`` for chunks found at more than one location.

    ``anchor`` is the hash of the chunk's first two adjacent lines that are not both blank, and
    ``lead`` is their offset. A blank anchor would yield a candidate at each line of every blank run.
    """
    leading_blanks = regexp_count(regexp_extract("chunk", r"^\s*", 0), lit("\n"))
    anchor_offset = least(leading_blanks, col("length") - 2)
    hashed_chunks = chunks.withColumn("lead", anchor_offset).withColumns(
        {
            "hash": xxhash64("chunk"),
            "anchor": _anchor_hash(split("chunk", "\n"), col("lead")),
        }
    )
    location_hash = xxhash64("doc", "start")
    is_repeated = (F.min(location_hash) != F.max(location_hash)).alias("several")
    groups = hashed_chunks.groupBy("hash", "length", "anchor", "lead").agg(is_repeated)
    return groups.filter("several").drop("several")


def _find_chunk_occurrences(docs: DataFrame, repeated_chunks: DataFrame) -> DataFrame:
    """Return ``(doc, start, length, chunk, hash)`` for spans matching a repeated chunk's hash."""
    # One row per anchor avoids join fan-out: a line checks each distinct (lead, length) only once.
    shapes = collect_set(struct("lead", "length")).alias("shapes")
    anchors = materialise(repeated_chunks.groupBy("anchor").agg(shapes), "anchors")

    pair_hashes = let(
        _split_lines(),
        lambda lines: transform(lines, lambda _, index: _anchor_hash(lines, index)),
    )
    texts = docs.select(document_key(), text_or_empty())
    matches = texts.select("doc", posexplode(pair_hashes).alias("line", "anchor"))
    matches = matches.join(broadcast_if_short(anchors, "shapes"), "anchor")
    locations = matches.select("doc", "line", inline("shapes")).filter(
        col("line") >= col("lead")
    )
    span = struct((col("line") - col("lead")).alias("start"), "length")
    candidate_spans = materialise(
        locations.groupBy("doc").agg(collect_set(span).alias("spans")), "tries"
    )

    def extract_candidates(lines: Column) -> Column:
        valid_spans = F.filter(
            "spans", lambda span: span.start + span.length <= size(lines)
        )
        return transform(
            valid_spans, lambda span: _chunk_struct(lines, span.start, span.length)
        )

    # The spans grow with the corpus and quickly become too large to broadcast.
    # A shuffle hash join avoids sorting the texts.
    candidates = texts.join(candidate_spans.hint("shuffle_hash"), "doc")
    candidates = candidates.select(
        "doc", inline(let(_split_lines(), extract_candidates))
    )
    repeated_hashes = broadcast_if_small(repeated_chunks.select("hash"))
    return candidates.withColumn("hash", xxhash64("chunk")).join(
        repeated_hashes, "hash", "left_semi"
    )


def _find_removable_spans(occurrences: DataFrame) -> DataFrame:
    """Return ``(doc, start, length)`` for spans that overlap no chunk's first occurrence."""
    span_cols = ["doc", "start", "length"]
    # Avoid skew: partial aggregation reduces a frequent chunk to one row per task,
    # and the join is on the span, which is never a hot key.
    first_span = F.min(document_sort_key("start", "length")).alias("first")
    first_occurrences = (
        occurrences.groupBy("hash", "chunk").agg(first_span).select("first.*")
    )
    first_occurrences = first_occurrences.select(*span_cols, lit(True).alias("kept"))
    flagged = (
        occurrences.select(*span_cols)
        .distinct()
        .join(first_occurrences, span_cols, "left")
    )

    start = col("start")
    end = col("start") + col("length")
    is_first = col("kept")
    doc_window = Window.partitionBy("doc")
    overlaps_previous = (
        F.max(when(is_first, end)).over(doc_window.orderBy(start)) > start
    )
    overlaps_next = (
        F.min(when(is_first, start)).over(doc_window.orderBy(start.desc())) < end
    )
    overlaps_first = coalesce(overlaps_previous | overlaps_next, lit(False))
    return (
        flagged.withColumn("stays", overlaps_first)
        .filter(~col("stays"))
        .select(*span_cols)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping ``(doc, start, length)`` spans within each document."""
    start = col("start")
    end = col("start") + col("length")
    doc_window = Window.partitionBy("doc").orderBy("start", "length")
    max_previous_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("opens", start >= coalesce(max_previous_end, lit(0)))
    group_start = F.max(when(col("opens"), start)).over(doc_window)
    grouped = flagged.select(
        "doc", group_start.alias("start"), end.alias("end")
    ).groupBy("doc", "start")
    return grouped.agg((F.max("end") - start).alias("length"))


def _anchor_hash(lines: Column, index: Column) -> Column:
    return xxhash64(F.slice(lines, index + 1, 2))


def _chunk_struct(lines: Column, start: Column, length: Column) -> Column:
    content = array_join(F.slice(lines, start + 1, length), "\n")
    return struct(start.alias("start"), length.alias("length"), content.alias("chunk"))


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _rolling_hashes(line_hashes: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash over the ``window`` line hashes ending at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = coalesce(get(line_hashes, index - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(current_hash: Column, index: Column) -> Column:
        previous_hashes = (rotate_lagged_hash(index, lag) for lag in range(1, window))
        return reduce(
            lambda acc, value: acc.bitwiseXOR(value), previous_hashes, current_hash
        )

    return transform(line_hashes, hash_window)


def _chunk_starts(lines: Column, rolling_hashes: Column, radius: int) -> Column:
    """Return the chunk start indices: line 0, local minima and boundaries within runs.

    Boundaries that would split off a single line are skipped.
    """

    def is_local_minimum(index: Column) -> Column:
        nearby = {
            offset: get(rolling_hashes, index + offset)
            for offset in range(-radius, radius + 1)
        }
        # Allow non-adjacent ties, or lines that alternate within the radius would never be split.
        is_lowest = nearby[0] == least(*nearby.values())
        return (nearby[0] < least(nearby[-1], nearby[1])) & is_lowest

    def is_run_start(index: Column) -> Column:
        return ~get(rolling_hashes, index).eqNullSafe(get(rolling_hashes, index - 1))

    indices = sequence(lit(0), size(rolling_hashes) - 1)
    run_boundaries = let(
        F.filter(indices, is_run_start), lambda bound: _boundaries_in_runs(lines, bound)
    )
    boundaries = sort_array(concat(F.filter(indices, is_local_minimum), run_boundaries))
    return array_prepend(
        F.filter(boundaries, lambda index: index.between(2, size(rolling_hashes) - 2)),
        0,
    )


def _boundaries_in_runs(lines: Column, run_starts: Column) -> Column:
    """Return a boundary at every second line within each run of equal rolling hashes.

    Boundaries stay two lines away from the minima next to a run, and blank runs are not split from
    their neighbours, because a blank or single-line chunk would never be removed.
    """

    def split_run(start: Column, index: Column) -> Column:
        end = coalesce(get(run_starts, index + 1), size(lines))
        is_splittable = (end - start > 2) & get(lines, start).rlike(WORD_PATTERN)
        return when(is_splittable, sequence(start + 1, end - 2, lit(2))).otherwise(
            array()
        )

    return flatten(transform(run_starts, split_run))


def _split_into_chunks(lines: Column, starts: Column) -> Column:
    def build_chunk(start: Column, index: Column) -> Column:
        length = coalesce(get(starts, index + 1), size(lines)) - start
        return _chunk_struct(lines, start, length)

    return transform(starts, build_chunk)
