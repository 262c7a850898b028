"""Connected components of an undirected graph held as DataFrames.

Alternating *large-star* and *small-star* steps (Kiveris, Lattanzi,
Mirrokni, Rastogi, Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) turn every component into a star around its smallest
node in O(log^2 n) rounds. Each step is one aggregate and one join over the
edge list; nothing is collected, and no group has to fit in one task beyond
the neighbour minimum, which is a combinable aggregate.

The edge list is written to the checkpoint folder after every round (one
large-star and one small-star step), so the lineage stays one round long
however many rounds the graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcube.session import materialize


def _both_ways(pairs: DataFrame) -> DataFrame:
    """``src, dst`` in both directions, without self-loops or repeats."""
    fwd = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    rev = pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    return fwd.unionByName(rev).where(F.col("src") != F.col("dst")).distinct()


def _per_node(mins: DataFrame, small: bool) -> DataFrame:
    """One row per node. Star centres gather many edges, so joining edges to
    this table on the node would pile a large component into one task; when
    the node count is known to be small the table is broadcast instead."""
    return F.broadcast(mins) if small else mins


def _large_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link every neighbour larger than a node to the node's neighbourhood minimum."""
    mins = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = edges.where(F.col("dst") > F.col("src")).join(_per_node(mins, small), "src")
    return _both_ways(out.select(F.col("dst").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, small: bool) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to their minimum."""
    lower = edges.where(F.col("dst") < F.col("src"))
    mins = lower.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = lower.join(_per_node(mins, small), "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    self_to_min = mins.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return _both_ways(to_min.unionByName(self_to_min))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every component is a star around its smallest node.

    That holds when no node has two smaller neighbours, or both a smaller
    and a larger one; a node's only smaller neighbour is then its component.
    """
    lower, higher = F.count_if(F.col("dst") < F.col("src")), F.count_if(F.col("dst") > F.col("src"))
    ends = edges.groupBy("src").agg(lower.alias("lower"), higher.alias("higher"))
    return ends.where("lower > 1 or (lower = 1 and higher > 0)").isEmpty()


# Per-node tables of at most this many rows (about 16 bytes each) are broadcast.
BROADCAST_MAX_NODES = 2_000_000


def connected_components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``id, component``: each node with the smallest id of its component.

    ``nodes`` has a long ``id``; ``pairs`` has ``a, b`` (undirected edges
    between node ids). Isolated nodes form their own component. The nodes
    are counted once: below :data:`BROADCAST_MAX_NODES` the per-node minima
    are broadcast; above it the joins are shuffled and adaptive execution
    splits skewed partitions.
    """
    small = nodes.count() <= BROADCAST_MAX_NODES
    edges = materialize(_both_ways(pairs))
    while not _all_stars(edges):
        edges = materialize(_small_star(_large_star(edges, small), small))
    label = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return (nodes.select("id").join(label.withColumnRenamed("src", "id"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
