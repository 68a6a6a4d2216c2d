"""Link all similar texts within LSH buckets without an all-pairs comparison.

Each text is first compared with the most central member of a few of its buckets. This resolves
two-member buckets and any number of variants of a single original. Unresolved buckets then get an
exact search with prefix filtering: two texts can only be similar if they share one of their rarest
shingles, which rules out texts that merely quote the same passage.

A *label* is a node that a text is known to be connected to. Texts with the same label are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    max_by,
    mode,
    row_number,
    struct,
    when,
)

from tickloom.llm.blocks import (
    TextBlock,
    block_slices,
    rebatch_by_size,
    explode_indices,
)
from tickloom.llm.darts import WeightedSets, weighted_jaccard_similarities
from tickloom.operators.components import connected_components
from tickloom.operators.joins import join_groups
from tickloom.session import materialise

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** band_size) ** n_bands``: by default 6 in 100,000 at 0.8, and 3 in 10 million at
    0.85. ``first_challengers`` only limits the probes per shingle in the exact search's first pass.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6
    first_challengers: int = 32

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return the weighted shingle set of each text."""
        block = TextBlock(pc.ascii_lower(texts))
        return WeightedSets.of_occurrences(
            *block.windows(block.word_hashes(), self.shingle_words)
        )

    def suffices(self, overlap: Column, total: Column, other_total: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for texts with these total weights."""
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            total + other_total - overlap
        )


def connect_buckets(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for linked nodes; similar nodes sharing a bucket get the same root.

    ``members`` has columns ``(bucket, node, size)`` and ``texts`` has ``(node, centrality, text)``.
    """
    nodes = texts.select("node", "centrality")
    edges = _verify_pairs(_initial_candidate_pairs(members, nodes), texts, config)
    postings = _prefix_filter_postings(
        _get_unresolved_texts(members, texts, edges), config
    )

    # Each pass probes and removes some postings of every unresolved shingle, doubling the limit.
    probe_limit = config.first_challengers
    roots = None
    while True:
        ranked = _select_probe_texts(postings, probe_limit + 1, config)
        probes = ranked.filter(col("turn") <= probe_limit)
        new_edges = _verify_pairs(
            _probe_candidate_pairs(probes, postings, config), texts, config
        )
        if roots is None or not new_edges.isEmpty():
            roots = connected_components(edges.union(new_edges))
            edges = roots.filter(col("node") != col("root"))
        pending_shingles = ranked.filter(col("turn") > probe_limit).select("shingle")
        if pending_shingles.isEmpty():
            return roots
        remaining = postings.join(pending_shingles, "shingle", "left_semi")
        remaining = remaining.join(probes, ["shingle", "node"], "left_anti").join(
            roots, "node", "left"
        )
        postings = materialise(
            remaining.withColumn("label", coalesce("root", "node")).drop("root"), "rest"
        )
        probe_limit *= 2


def _initial_candidate_pairs(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pair each node with its most frequent, most central and two-member bucket centres."""
    aggs = F.max(struct("centrality", "node")).alias("centre"), count("*").alias("size")
    centres = materialise(
        members.join(nodes, "node").groupBy("bucket").agg(*aggs), "centres"
    )
    with_centres = join_groups(members.drop("size"), centres, "bucket", "size")
    pair_centres = collect_set(when(col("size") == 2, col("centre.node")))
    candidates = array_union(
        array(mode("centre.node"), F.max("centre").node), pair_centres
    )
    by_node = with_centres.filter(col("node") != col("centre.node")).groupBy("node")
    return by_node.agg(candidates.alias("others")).select(
        "node", explode("others").alias("other")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs whose full texts meet the similarity threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            for row_slice in block_slices(block["other_text"]):
                rows = block[row_slice]
                shingle_sets = (
                    config.shingles(rows[name]) for name in ("text", "other_text")
                )
                is_similar = (
                    weighted_jaccard_similarities(*shingle_sets)
                    >= config.threshold - _ROUNDING_TOLERANCE
                )
                yield rows.select(["node", "other"]).filter(is_similar)

    node_texts = texts.select("node", "text")
    text_pairs = pairs.join(node_texts, "node").join(
        node_texts.toDF("other", "other_text"), "other"
    )
    return materialise(text_pairs.mapInArrow(verify, "node long, other long"), "links")


def _get_unresolved_texts(
    members: DataFrame, texts: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the ``texts``, with a ``label``, from buckets that still have multiple labels."""
    neighbours = edges.join(
        texts.select(col("node").alias("other"), "centrality"), "other"
    )
    most_central = F.max(struct("centrality", "other")).other
    labels = neighbours.groupBy("node").agg(most_central.alias("label"))
    large_buckets = members.filter(col("size") > 2).join(
        labels.hint("shuffle_hash"), "node", "left"
    )
    labelled = materialise(
        large_buckets.withColumn("label", coalesce("label", "node")), "labels"
    )
    unresolved = materialise(_find_multi_label_keys(labelled, "bucket"), "divided")
    nodes = join_groups(labelled, unresolved, "bucket", "n_rows").select(
        "node", "label"
    )
    return texts.join(nodes.dropDuplicates(["node"]), "node")


def _find_multi_label_keys(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Return the keys that have more than one label, with ``n_rows`` and the extra ``aggs``."""
    is_multi_label = (F.min("label") != F.max("label")).alias("divided")
    keys = df.groupBy(key).agg(is_multi_label, count("*").alias("n_rows"), *aggs)
    return keys.filter("divided").drop("divided")


def _prefix_filter_postings(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a posting for each shingle that could be the rarest one shared with a similar text.

    ``reach`` is an upper bound on their overlap: the weight of that shingle and all commoner ones.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            sets = config.shingles(block["text"])
            row_idx = explode_indices(np.diff(sets.offsets))[0]
            node_columns = {
                name: block[name].take(row_idx)
                for name in ("node", "label", "centrality")
            }
            weights = {"total": sets.totals()[row_idx], "weight": sets.weights}
            yield pa.record_batch(
                node_columns | weights | {"shingle": sets.elements.view(np.int64)}
            )

    schema = "node long, label long, centrality long, total double, weight double, shingle long"
    shingles = materialise(texts.mapInArrow(explode_shingles, schema), "shingles")
    frequencies = materialise(
        shingles.groupBy("shingle").count().filter(col("count") > 1), "frequencies"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = join_groups(shingles, frequencies, "shingle", "count").withColumn(
        "reach", max_overlap
    )
    can_match = config.suffices(col("reach"), col("total"), col("reach"))
    return materialise(
        ranked.filter(can_match).drop("weight", "count"), "rare-shingles"
    )


def _select_probe_texts(
    postings: DataFrame, limit: int, config: SimilarityConfig
) -> DataFrame:
    """Select up to ``limit`` texts per shingle that are outside its main label and could match."""
    aggs = max_by("label", "centrality").alias("main"), F.min("total").alias("lightest")
    unresolved = materialise(
        _find_multi_label_keys(postings, "shingle", *aggs), "divided"
    )
    can_match = config.suffices(col("reach"), col("total"), col("lightest"))
    unresolved_postings = join_groups(postings, unresolved, "shingle", "n_rows")
    candidates = unresolved_postings.filter((col("label") != col("main")) & can_match)
    rank = row_number().over(
        Window.partitionBy("shingle").orderBy(desc("centrality"), "node")
    )
    return materialise(
        candidates.withColumn("turn", rank).filter(col("turn") <= limit), "challengers"
    )


def _probe_candidate_pairs(
    probes: DataFrame, postings: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair probes with differently labelled texts on a shared shingle, pruning by overlap bound."""
    joined = probes.alias("one").join(postings.alias("other"), "shingle")
    max_overlap = least("one.reach", "other.reach")
    can_match = config.suffices(max_overlap, col("one.total"), col("other.total"))
    endpoints = least("one.node", "other.node"), greatest("one.node", "other.node")
    pairs = joined.filter((col("one.label") != col("other.label")) & can_match).select(
        *endpoints
    )
    return pairs.toDF("node", "other").distinct()
