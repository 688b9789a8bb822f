"""Graph traversals over the route network, as iterated DataFrame joins.

The only pass over the flights is the one that reduces them to distinct edges (an
aggregation with a partial step); the route network itself is bounded by the number of
airport pairs, whatever the flight volume. Each iteration is checkpointed to the session's
reliable checkpoint folder, so lineage stays one step deep and a lost executor recomputes
one iteration, not the whole loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.workspace import shared_dir


def _checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) pairs in both directions, self loops removed."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connects every larger neighbour of u to the smallest vertex of u's closed neighbourhood."""
    both = _undirected(edges)
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.join(lowest, "u").where(F.col("v") > F.col("u"))
    return linked.select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connects u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()
    lowest = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(lowest, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = lowest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex of an undirected graph: the smallest vertex connected to it.

    ``edges`` has string columns ``src`` and ``dst``. Uses alternating large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and Beyond"), which
    converge in O(log^2 n) rounds, each a few joins and aggregations over the edge list.
    Returns ``vertex``, ``component`` and ``size`` (vertices in the component).
    """
    links = _checkpointed(edges.select("src", "dst").distinct())
    vertices = links.select(F.col("src").alias("vertex")).unionByName(links.select(F.col("dst").alias("vertex"))).distinct()
    current = links.where(F.col("src") != F.col("dst"))
    while True:
        nxt = _checkpointed(_small_star(_large_star(current)))
        if _same_edges(nxt, current):
            current = nxt
            break
        current = nxt
    both = _undirected(current)
    labels = both.groupBy(F.col("u").alias("vertex")).agg(F.least(F.min("v"), F.col("vertex")).alias("component"))
    labelled = vertices.join(labels, "vertex", "left").select(
        "vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("vertex", "component", "size")


def bfs_hops(edges: DataFrame, source: str) -> DataFrame:
    """Least number of directed edges from ``source`` to every vertex it reaches (``vertex``, ``hops``).

    Breadth-first: each round joins the current frontier with the edge list and keeps the
    vertices not reached before, so every vertex is expanded once.
    """
    spark = edges.sparkSession
    links = _checkpointed(edges.select("src", "dst").distinct())
    reached = spark.createDataFrame([(source, 0)], "vertex string, hops int")
    frontier = reached.select("vertex")
    for level in count(1):
        step = frontier.join(links, frontier["vertex"] == links["src"]).select(F.col("dst").alias("vertex")).distinct()
        fresh = _checkpointed(step.join(reached, "vertex", "left_anti"))
        if fresh.isEmpty():
            return reached
        reached = _checkpointed(reached.unionByName(fresh.withColumn("hops", F.lit(level))))
        frontier = fresh
