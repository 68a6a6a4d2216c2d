"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a salted join. The number of edges never grows, and the number of
iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    stack,
    when,
    xxhash64,
)

from tickloom.operators.joins import MAX_SALTS
from tickloom.session import checkpoint_frame


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node in a two-column edge list without self-loops.

    The root is the smallest node in the component.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(_large_star(edges)))
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "root")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's ``smallest`` neighbour to its edges, salting to spread high-degree nodes."""
    salted = edges.withColumn("salt", pmod(xxhash64("neighbour"), lit(MAX_SALTS)))
    min_neighbour = F.min("neighbour").alias("smallest")
    salts = collect_set("salt")
    nodes = salted.groupBy("node").agg(min_neighbour, explode(salts).alias("salt"))
    return salted.join(nodes.hint("shuffle_hash"), ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return (
        larger.select("neighbour", least("node", "smallest"))
        .toDF("high", "low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    smaller = _with_min_neighbour(edges.toDF("node", "neighbour"))
    neighbour = col("neighbour")
    source = when(neighbour == col("smallest"), col("node")).otherwise(neighbour)
    return smaller.select(source, "smallest").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    by_node = _symmetrise_edges(edges).groupBy("node")
    degrees = by_node.agg(
        count("*").alias("degree"), F.min("neighbour").alias("smallest")
    )
    return degrees.filter(
        (col("smallest") < col("node")) & (col("degree") > 1)
    ).isEmpty()
