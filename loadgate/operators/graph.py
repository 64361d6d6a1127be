"""Graph algorithms whose iteration count grows logarithmically with path length.

Each iteration is checkpointed to shared storage, which truncates lineage and lets a job survive
executor loss. High-degree nodes can skew the join keys, so all joins use ``lookup``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from loadgate.operators.joins import lookup
from loadgate.sources.scratch import SizedDataFrame, snapshot


def find_roots(edges_df: DataFrame) -> SizedDataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` in a forest.

    The input has ``node`` and ``parent``, which is null for roots. Uses pointer jumping: each
    iteration points a node to its ancestor's ancestor, until it points to a root.
    """
    is_root = col("parent").isNull()
    pointers = snapshot(
        edges_df.select(
            "node",
            coalesce("parent", "node").alias("root"),
            when(is_root, 0).otherwise(1).alias("depth"),
            is_root.alias("is_final"),
        )
    )
    while not (unresolved_df := pointers.rows.where(~col("is_final"))).isEmpty():
        ancestors = pointers.rows.toDF(
            "root", "next_root", "next_depth", "next_is_final"
        )
        updated_df = lookup(
            unresolved_df, pointers.bounding(ancestors), ["root"]
        ).select("node", "next_root", col("depth") + col("next_depth"), "next_is_final")
        pointers = snapshot(pointers.rows.where("is_final").union(updated_df))
    return pointers.bounding(pointers.rows.drop("is_final"))


def _large_star(edges: SizedDataFrame) -> SizedDataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.rows.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined_df = lookup(edges.rows, edges.bounding(min_neighbours), ["low"], "left")
    return edges.bounding(
        joined_df.select("high", coalesce("least", "low").alias("low"))
    )


def _small_star(edges: SizedDataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.rows.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = lookup(edges.rows, edges.bounding(min_neighbours), ["high"])
    return joined_df.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True if every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("all"), F.sum("is_high").alias("lesser")
    )
    return degrees.where((col("lesser") > 0) & (col("all") > 1)).isEmpty()


def connected_components(edges_df: DataFrame) -> SizedDataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``a`` and ``b``.

    A component is identified by its minimum node, which has no row of its own. Uses the
    alternating large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014).
    """
    directed_edges = edges_df.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = snapshot(directed_edges.where(col("high") != col("low")).distinct())
    while not _is_star_forest(edges.rows):
        edges = snapshot(_small_star(_large_star(edges)))
    return edges.bounding(edges.rows.toDF("node", "component"))
