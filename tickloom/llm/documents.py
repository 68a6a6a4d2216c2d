"""Column expressions and joins shared by all corpus operators.

Operators work on narrow tables keyed by a ``doc`` column and join only their results back to the
input. This keeps text out of most shuffles and avoids collisions with the caller's column names.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    coalesce,
    col,
    flatten,
    get,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from tickloom.functions.binding import let
from tickloom.operators.joins import broadcast_if_small

WHITE_SPACE = " \t\n\v\f\r"
# Java regexes treat exactly the six characters above as whitespace.
WORD_PATTERN = r"\S+"
DOC_TYPE = "struct<doc_id: long, text_hash: long>"
DOC_FIELD = f"doc {DOC_TYPE}"
SPANS_TYPE = "array<struct<start: int, length: int>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> Column:
    """Return a null-safe join key that identifies documents even with missing or reused ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("doc")


def document_sort_key(*tiebreakers: Column | str) -> Column:
    """Return a struct that sorts documents by id, nulls last, and includes the ``doc`` field."""
    return F.struct(isnull("doc.doc_id").alias("unnamed"), "doc", *tiebreakers)


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words() -> Column:
    """Split the ``text`` column into words on whitespace."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def covered_positions(spans: Column) -> Column:
    """Return the distinct positions covered by ``(start, length)`` spans, which may overlap."""
    ranges = transform(
        spans, lambda span: sequence(span.start, span.start + span.length - 1)
    )
    return array_distinct(flatten(ranges))


def remove_spans(tokens: Column, spans: Column) -> Column:
    """Remove the elements covered by ``spans`` from a non-empty array. Positions are 0-based."""

    def select_uncovered(array: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(array) - 1), covered_positions(spans)
        )
        return transform(kept_positions, lambda position: get(array, position))

    return let(tokens, select_uncovered)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Evaluate ``struct`` once per row and add the named fields as columns."""
    temp_col = temp_column_name()
    columns = {name: col(temp_col)[name] for name in names}
    return df.withColumn(temp_col, struct).withColumns(columns).drop(temp_col)


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``results``, which must have at most one row per ``doc``."""
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, document_key()).drop(
        *results.drop("doc").columns
    )
    return keyed_docs.join(
        results.withColumnRenamed("doc", join_key), join_key, how
    ).drop(join_key)


def broadcast_if_short(df: DataFrame, *array_cols: str) -> DataFrame:
    """Add a broadcast hint to a materialised ``df`` if ``array_cols`` hold few elements in total."""
    n_elements = df.agg(F.sum(sum(size(name) for name in array_cols))).first()[0]
    return broadcast_if_small(df, n_elements or 0)


def deduplicate_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document kept by the materialised ``decisions`` ``(doc, kept, n_rows)``.

    If a document has multiple rows, keep the one that sorts first when cast to a string.
    """
    has_duplicates = col("n_rows") > 1
    excluded_keys = decisions.filter(~col("kept") | has_duplicates).select("doc")
    unique_docs = join_on_document_key(
        docs, broadcast_if_small(excluded_keys), "left_anti"
    )
    duplicate_keys = decisions.filter(col("kept") & has_duplicates).select("doc")
    n_duplicate_keys = duplicate_keys.count()
    if not n_duplicate_keys:
        return unique_docs
    duplicates = join_on_document_key(
        docs, broadcast_if_small(duplicate_keys, n_duplicate_keys), "left_semi"
    )
    rank_col = temp_column_name()
    window = Window.partitionBy(document_key()).orderBy(F.struct("*").cast("string"))
    deduplicated = duplicates.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return unique_docs.union(deduplicated.drop(rank_col))
