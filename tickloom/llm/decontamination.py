"""Find benchmark passages in training documents, and remove the passages or the documents.

Texts are compared as words of digits, letters and non-ASCII characters, with A to Z lower-cased,
so case, punctuation and layout do not hide a passage. The corpus is scanned where it lies, against
two broadcast sets of hashes of bounded size. The first picks the places whose *opening* words may
begin a benchmark window, and the second tests the whole windows there. Only the few that pass both
are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.bits import bit_mask
from tickloom.llm.documents import (
    SPANS_TYPE,
    ascii_lower,
    join_on_document_key,
    broadcast_if_short,
    covered_positions,
    document_key,
    text_or_empty,
    remove_spans,
)
from tickloom.operators.joins import KeySalter, broadcast_if_small
from tickloom.session import materialise

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

# The ASCII characters that are neither digits nor letters. Java tests a list of single characters
# with one look-up, and several ranges one after another.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"

_PREFIX_WORDS = 4

# Each set of hashes has at most this many slots, which bounds its broadcast for any benchmark.
HASH_SLOTS = 1 << 21

# A window sets four of its slot's 64 bits, which these places in its hash choose. With ten million
# windows in the set, about one other window in a hundred passes.
_BLOOM_HASH_SHIFTS = (32, 40, 48, 56)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` to ``docs``.

    A *window* is ``width`` consecutive words of a ``benchmark`` item ``(item_id, text)``, or all
    words of a shorter item. ``hit_spans`` are the ``(start, length)`` in words of every occurrence
    of a window, and ``n_hit`` counts the words inside them. ``item_ids`` lists the items found, as
    sorted strings. Null and empty texts have no words and no windows. Items that share an id are
    listed once; one without an id causes hits but is not listed. Long texts are scanned whole,
    repeated rows get equal results, and columns with the new names are replaced. If either table
    is empty there are no hits.
    """
    counted = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD)).cast("long")
    )
    hits = broadcast_if_short(
        _find_hits(docs, benchmark, width), "hit_spans", "item_ids"
    )
    spans = coalesce("hit_spans", array().cast(SPANS_TYPE))
    return join_on_document_key(counted, hits).withColumns(
        {
            "hit_spans": spans,
            "item_ids": coalesce("item_ids", array().cast("array<string>")),
            "n_hit": F.size(covered_positions(spans)).cast("long"),
        }
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """As ``mark_contamination``, with each hit word and the gap after it cut from ``text``.

    Texts without a hit, null ones too, stay exactly as they are.
    """
    pieces = regexp_extract_all("text", lit(_WORD + _GAP), 0)
    rest = array_join(remove_spans(pieces, col("hit_spans")), "")
    cleaned = concat(regexp_extract("text", f"^{_GAP}", 0), rest)
    text = when(F.size("hit_spans") > 0, cleaned).otherwise(col("text"))
    return mark_contamination(docs, benchmark, width).withColumn("text", text)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs`` in which no window occurs, unchanged. Null and empty texts stay."""
    contaminated = _find_hits(docs, benchmark, width).select("doc")
    return join_on_document_key(docs, broadcast_if_small(contaminated), "left_anti")


def find_candidate_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``(doc, start, words)`` for all occurrences of the stored ``windows``' ``words``.

    A few other runs of words come too, and a row may be repeated. No document is shuffled.
    """
    window_hash = xxhash64("words")
    slot = window_hash.bitwiseAND(HASH_SLOTS - 1).alias("slot")
    each_bit = (
        bit_mask(shiftrightunsigned(window_hash, place)) for place in _BLOOM_HASH_SHIFTS
    )
    bits = reduce(lambda chosen, bit: chosen.bitwiseOR(bit), each_bit)
    hash_set = windows.groupBy(slot).agg(bit_or(bits).alias("set_bits"))
    tested = (
        _match_window_prefixes(docs, windows)
        .select("*", slot)
        .join(broadcast(hash_set), "slot")
    )
    return tested.filter(col("set_bits").bitwiseAND(bits) == bits).select(
        "doc", "start", "words"
    )


def _match_window_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """The runs of words in ``docs`` that have the length and the opening slot of a window.

    A very short item is its own opening, and does not shorten those of the other windows.
    """
    size = least(F.size("words"), lit(_PREFIX_WORDS))
    sizes = sorted(windows.agg(collect_set(size)).first()[0]) or [_PREFIX_WORDS]
    own = coalesce(*(when(size == n, _opening(lit(0), n)) for n in sizes)).alias(
        "opening"
    )
    openings = windows.groupBy(own).agg(collect_set(F.size("words")).alias("lengths"))
    each = explode_outer(array(*(_opening(col("start"), n) for n in sizes)))
    return (
        _explode_word_positions(docs, document_key())
        .withColumn("opening", each)
        .join(broadcast(openings), "opening")
        .withColumn("length", explode("lengths"))
        .select(
            "doc", "start", F.slice("words", col("start") + 1, "length").alias("words")
        )
    )


def _find_hits(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """``(doc, hit_spans, item_ids)`` for the documents in which a window occurs."""
    windows = materialise(
        _build_benchmark_windows(benchmark, width), "benchmark-windows"
    )
    row_bytes = (
        octet_length(concat_ws(" ", "words", "item_id")) + 16 * F.size("words") + 64
    )
    suspects = find_candidate_windows(docs, windows)
    if (windows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        found = suspects.join(broadcast(windows), "words")
    else:
        suspects = materialise(suspects, "suspects")
        found = KeySalter.of_rows(suspects, "words").join(
            suspects, windows, "doc", "start"
        )
    span = struct("start", F.size("words").alias("length"))
    spans = sort_array(collect_set(span))
    item_ids = sort_array(collect_set("item_id"))
    hits = found.groupBy("doc").agg(
        spans.alias("hit_spans"), item_ids.alias("item_ids")
    )
    return materialise(hits, "hits")


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The distinct ``(item_id, words)`` of the benchmark's windows."""
    places = _explode_word_positions(benchmark, col("item_id").cast("string"))
    fitting = places.filter(col("start") <= greatest(F.size("words") - width, lit(0)))
    window = F.slice("words", col("start") + 1, width)
    return fitting.select("item_id", window.alias("words")).distinct()


def _explode_word_positions(rows: DataFrame, key: Column) -> DataFrame:
    """A row for each word's position ``start``. Generated code shares ``words`` among them."""
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(_WORD), 0)
    # An inner generator would make Catalyst split each text again, to test for emptiness.
    each = posexplode_outer("words").alias("start", "word")
    return rows.select(key, words.alias("words")).select("*", each).drop("word")


def _opening(start: Column, n_words: int) -> Column:
    """The slot of the ``n_words`` words from ``start`` on."""
    opening = xxhash64(*(get("words", start + step) for step in range(n_words)))
    return opening.bitwiseAND(HASH_SLOTS - 1)
