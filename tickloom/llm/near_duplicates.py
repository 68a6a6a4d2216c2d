"""Cluster near-duplicate documents.

Two documents are linked if the weighted Jaccard similarity of their word shingles meets a
threshold, and clusters are the connected components. LSH banding of DartMinHash signatures puts
similar texts into the same buckets; ``bucket_links`` then verifies candidates on the actual texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
)

from tickloom.llm.blocks import TextBlock, rebatch_by_size, lengths_to_offsets
from tickloom.llm.bucket_links import SimilarityConfig, connect_buckets
from tickloom.llm.darts import WeightedSets, band_hashes, dart_signatures
from tickloom.llm.documents import (
    DOC_FIELD,
    document_key,
    deduplicate_kept_documents,
    document_sort_key,
    text_or_empty,
)
from tickloom.operators.joins import broadcast_if_small, join_groups
from tickloom.session import materialise


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size, kept)`` for each row of ``docs``.

    ``class_id`` is the smallest id in the cluster (nulls last), and that document is marked
    ``kept``. ``class_size`` is the cluster's row count. Words are split on whitespace and
    ASCII-lowercased. Texts with the same word sequence always share a cluster, so null, empty and
    blank texts form one. A text shorter than a shingle is clustered only with such exact
    duplicates, and long texts are not truncated. Duplicate rows get identical results. Other
    columns are not read, and empty input gives empty output.
    """
    cluster_id = col("first.doc_id").alias("class_id")
    return _assign_clusters(docs, config).select(
        "doc.doc_id", cluster_id, "class_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per ``cluster_near_duplicates`` cluster, even with duplicate rows."""
    keep_flags = (
        _assign_clusters(docs, config)
        .groupBy("doc", "kept")
        .agg(count("*").alias("n_rows"))
    )
    return deduplicate_kept_documents(docs, materialise(keep_flags, "verdicts"))


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select(document_key(), text_or_empty())
    signatures = materialise(_compute_signatures(texts, config), "signatures")

    # Collapse documents with the same word sequence into a single graph node.
    deduplicated = signatures.groupBy("digest").agg(
        F.min(document_sort_key()).doc.alias("doc"),
        count("*").alias("n_rows"),
        first("buckets").alias("buckets"),
    )
    nodes = materialise(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members = _find_shared_buckets(nodes)
    roots = connect_buckets(members, _get_member_texts(members, nodes, texts), config)

    node_roots = nodes.drop("buckets").join(roots, "node", "left")
    node_roots = materialise(
        node_roots.withColumn("root", coalesce("root", "node")), "rooted"
    )
    aggregations = F.min(document_sort_key()).doc.alias("first"), F.sum("n_rows").alias(
        "class_size"
    )
    clusters = materialise(node_roots.groupBy("root").agg(*aggregations), "classes")
    doc_roots = join_groups(
        signatures, node_roots.select("digest", "root", "n_rows"), "digest", "n_rows"
    )
    clustered = join_groups(doc_roots, clusters, "root", "class_size")
    return clustered.withColumn("kept", col("doc") == col("first"))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's 128-bit word ``digest`` and LSH ``buckets`` (empty without shingles)."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            block = TextBlock(pc.ascii_lower(batch["text"]))
            word_hashes = block.word_hashes()
            digests = [
                xxhash.xxh3_128_digest(word_hashes[start:end])
                for start, end in pairwise(block.word_offsets)
            ]
            shingle_sets = WeightedSets.of_occurrences(
                *block.windows(word_hashes, config.shingle_words)
            )
            signatures = dart_signatures(
                shingle_sets, config.n_bands * config.band_size
            )
            has_shingles = block.word_counts >= config.shingle_words
            bands = band_hashes(signatures, config.n_bands)[has_shingles].ravel()
            buckets = pa.ListArray.from_arrays(
                lengths_to_offsets(has_shingles * config.n_bands), bands
            )
            yield pa.record_batch(
                {"doc": batch["doc"], "digest": digests, "buckets": buckets}
            )

    return texts.mapInArrow(
        hash_partition, f"{DOC_FIELD}, digest binary, buckets array<long>"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size)`` for buckets with more than one node."""
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = materialise(bucket_sizes.filter(col("size") > 1), "buckets")
    return materialise(
        join_groups(members, shared_buckets, "bucket", "size"), "members"
    )


def _get_member_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``(node, centrality, text)`` for each node in a shared bucket.

    ``centrality`` sums the node's bucket sizes, as the original of many variants has the largest.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    member_docs = materialise(
        centrality.join(nodes.select("node", "doc"), "node"), "centrality"
    )
    member_texts = texts.join(broadcast_if_small(member_docs), "doc").select(
        "node", "centrality", "text"
    )
    return materialise(member_texts.dropDuplicates(["node"]), "member-texts")
