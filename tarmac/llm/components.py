"""Connected components over integer vertices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.workspace import shared_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex of the undirected ``links`` (columns a, b).

    Every round hangs each vertex below the smallest root among its neighbours and then halves
    the paths to the roots, until no link joins two roots. Rounds grow with the logarithm of a
    component's size. Each ends in a checkpoint, so a lost executor repeats one round at most.
    Returns ``vertex`` and ``root``.
    """
    shared_dir(links.sparkSession)
    root = (
        links.select(F.explode(F.array("a", "b")).alias("vertex")).distinct().withColumn("root", F.col("vertex")).checkpoint()
    )
    open_links = links.select("a", "b").where("a <> b").distinct().checkpoint()
    while not open_links.isEmpty():
        # Each root takes the smallest root it is linked to, if that is smaller than itself.
        parents = (
            open_links.select(F.greatest("a", "b").alias("root"), F.least("a", "b").alias("parent"))
            .groupBy("root")
            .agg(F.min("parent").alias("parent"))
            .checkpoint()
        )
        while True:
            above = parents.select(F.col("root").alias("parent"), F.col("parent").alias("next"))
            shorter = parents.join(above, "parent", "left").select(
                "root", F.coalesce("next", "parent").alias("parent"), F.col("next").isNotNull().alias("moved")
            ).checkpoint()
            parents = shorter.select("root", "parent")
            if shorter.where("moved").isEmpty():
                break
        root = root.join(parents, "root", "left").select("vertex", F.coalesce("parent", "root").alias("root")).checkpoint()
        for end in ("a", "b"):
            open_links = open_links.join(parents.withColumnRenamed("root", end), end, "left").withColumn(
                end, F.coalesce("parent", end)
            ).drop("parent")
        open_links = open_links.where("a <> b").distinct().checkpoint()
    return root
