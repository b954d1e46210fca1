"""Connected components of a large undirected graph, as DataFrame rounds.

Alternating *large-star* and *small-star* rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) turn every component into a star
around its smallest node in O(log² n) rounds. Each round is a few
aggregates and joins over the edge table; nothing is collected, and no
component is ever gathered into one task: a hub's neighbours are reduced by
partial aggregation, and the minimum per node is stored before it is joined
back, so that both sides of that join are plain exchanges, which adaptive
execution can split at a hub.
Edges are checkpointed every round to keep lineage short, in the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressledger.session import checkpoint_dir


def _normalise(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a < b, no loops, no repeats."""
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    low = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint(eager=True)
    return _normalise(adj.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = adj.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    joined = adj.join(low, "u")
    moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return _normalise(moved)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node.

    That holds when no node is both a centre (smaller end) and a leaf
    (larger end) and no leaf hangs off two centres.
    """
    shared_leaf = edges.groupBy("b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.col("b").alias("n"))
    centre_and_leaf = edges.select(F.col("a").alias("n")).join(edges.select(F.col("b").alias("n")), "n", "left_semi")
    return shared_leaf.unionByName(centre_and_leaf).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b`` (node ids of
    one orderable type). Returns ``node``, ``component``.
    """
    checkpoint_dir(edges.sparkSession)
    current = _normalise(edges).checkpoint(eager=True)
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    labelled = nodes.select("node").distinct().join(leaves, "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))
