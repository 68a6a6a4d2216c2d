"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
)

from tickloom.llm.documents import (
    DOC_TYPE,
    WHITE_SPACE,
    document_key,
    deduplicate_kept_documents,
    document_sort_key,
    text_or_empty,
)
from tickloom.operators.joins import join_groups
from tickloom.session import scratch_folder, materialise
from tickloom.sources.files import Folder


def text_digest() -> Column:
    """Return the lower-case hex SHA-256 of the ``text`` column with whitespace removed."""
    text = text_or_empty()
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return sha2(text, 256)


@dataclass(frozen=True)
class DigestIndex:
    """Persistent mapping from the digest of each ingested text to its canonical document.

    The index is a Parquet table under ``path``, bucketed and sorted by digest, so new data is
    merge-joined without shuffling the index. ``buckets`` applies only when the index is created,
    and defaults to the session's shuffle partitions. Concurrent writers are not supported.

    Comparison ignores whitespace, so null, empty and blank texts are equal. An already indexed
    text keeps its existing document. Otherwise the row with the most characters is kept, with ties
    broken by smallest id, nulls last. Only one copy of a duplicated row is kept. Ingestion is
    idempotent: replaying rows, e.g. after a crash, adds nothing and yields the same decisions.
    """

    spark: SparkSession
    path: str
    buckets: int | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index in shared scratch storage that lasts until the application ends."""
        return cls(spark, scratch_folder(spark, "digest-index"))

    def admit(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in ``docs`` and return a deduplication decision for each row.

        The columns are ``doc_id``, ``keep_id`` (the canonical document), ``group_size`` (the number
        of rows in ``docs`` with this text), ``kept`` and ``text_sha256`` (over the full text). Extra
        input columns are ignored, and an empty input gives an empty result.
        """
        keep_id = col("keeper.doc_id").alias("keep_id")
        return self._decide(docs).select(
            "doc.doc_id", keep_id, "group_size", "kept", "text_sha256"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index the new texts in ``docs`` and return the kept rows with all their columns."""
        by_document = self._decide(docs).groupBy("doc")
        decisions = by_document.agg(
            F.max("kept").alias("kept"), count("*").alias("n_rows")
        )
        return deduplicate_kept_documents(docs, materialise(decisions, "verdicts"))

    def _decide(self, docs: DataFrame) -> DataFrame:
        digests = docs.select(
            document_key(),
            text_digest().alias("text_sha256"),
            length(text_or_empty()).alias("n_chars"),
            monotonically_increasing_id().alias("row_no"),
        )
        digest_rows = materialise(digests, "digests")
        best_row = F.min(
            struct(-col("n_chars"), document_sort_key("row_no").alias("row"))
        ).row
        by_digest = digest_rows.groupBy("text_sha256")
        groups = materialise(
            by_digest.agg(best_row.alias("best"), count("*").alias("group_size")),
            "texts",
        )
        with self._table() as table:
            new_groups = groups.join(
                self.spark.table(table).hint("merge"), "text_sha256", "left_anti"
            )
            new_groups.select("text_sha256", "best.doc").write.insertInto(table)
            indexed_groups = groups.join(
                self.spark.table(table).hint("merge"), "text_sha256"
            )
            canonical_docs = materialise(indexed_groups, "keepers")
        is_kept = (col("doc") == col("keeper")) & (col("row_no") == col("best.row_no"))
        return join_groups(
            digest_rows, canonical_docs, "text_sha256", "group_size"
        ).withColumn("kept", is_kept)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the index in the catalog, Spark's only source of bucket metadata."""
        folder = Folder(self.spark, self.path)
        requested_buckets = self.buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        buckets = folder.settled_number("buckets", lambda: requested_buckets)
        data_folder = folder.child("digests")
        data_folder.create()
        location = folder.find("digests")[0].replace("\\", "\\\\").replace("'", "\\'")
        table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} (text_sha256 string, keeper {DOC_TYPE}) USING parquet"
            " CLUSTERED BY (text_sha256) SORTED BY (text_sha256)"
            f" INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE {table}")
