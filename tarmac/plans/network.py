"""The flown route network: connected airport groups and hop distances from the busiest hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.graph import bfs_hops, connected_components
from tarmac.sources.readers import raw_table
from tarmac.sources.workspace import shared_dir


def flown_routes(raw_flights: DataFrame) -> DataFrame:
    """Distinct (src, dst) airport pairs of legs that were not cancelled."""
    flown = raw_flights.where(F.col("Cancelled") == 0)
    return flown.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).distinct()


def route_network_components(raw_flights: DataFrame) -> DataFrame:
    """Every airport of the flown network with its component (smallest connected code) and component size."""
    parts = connected_components(flown_routes(raw_flights))
    return parts.select(F.col("vertex").alias("airport"), "component", "size")


def route_legs(raw_flights: DataFrame) -> DataFrame:
    """Flown legs per (src, dst) airport pair, checkpointed: one pass over the flights feeds the whole search."""
    flown = raw_flights.where(F.col("Cancelled") == 0)
    legs = flown.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(F.count(F.lit(1)).alias("legs"))
    shared_dir(raw_flights.sparkSession)
    return legs.checkpoint(eager=True)


def busiest_hub(routes: DataFrame) -> str | None:
    """The origin with the most flown legs, ties to the smallest code (``routes`` from ``route_legs``); None without legs."""
    counts = routes.groupBy("src").agg(F.sum("legs").alias("legs"))
    top = counts.orderBy(F.col("legs").desc(), F.col("src").asc()).limit(1).collect()
    return top[0]["src"] if top else None


def hub_hop_distance(raw_flights: DataFrame) -> DataFrame:
    """Least number of flown legs from the busiest hub to every airport it reaches, the hub at 0.

    Without flown legs there is no hub and no row.
    """
    routes = route_legs(raw_flights)
    hub = busiest_hub(routes)
    if hub is None:
        return raw_flights.sparkSession.createDataFrame([], "airport string, hub string, hops int")
    hops = bfs_hops(routes.select("src", "dst"), hub)
    return hops.select(F.col("vertex").alias("airport"), F.lit(hub).alias("hub"), F.col("hops").cast("int").alias("hops"))


def run_route_network_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    return route_network_components(raw_table(spark, raw_dir, "flight_legs"))


def run_hub_hop_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    return hub_hop_distance(raw_table(spark, raw_dir, "flight_legs"))


# DuckDB SQL over the raw tables stating both results with recursive queries; the tests compare
# the iterative Spark jobs with it.
ROUTE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE
edges AS (
    SELECT DISTINCT Origin AS x, Dest AS y FROM flight_legs WHERE Cancelled = 0
    UNION SELECT DISTINCT Dest, Origin FROM flight_legs WHERE Cancelled = 0
),
vertices AS (SELECT DISTINCT x AS v FROM edges),
reach(a, b) AS (
    SELECT v, v FROM vertices
    UNION
    SELECT r.a, e.y FROM reach r JOIN edges e ON e.x = r.b
),
labels AS (SELECT a AS airport, min(b) AS component FROM reach GROUP BY a)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS size FROM labels
"""

HUB_HOP_DISTANCE_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT Origin AS x, Dest AS y FROM flight_legs WHERE Cancelled = 0),
hub AS (
    SELECT Origin AS code FROM flight_legs WHERE Cancelled = 0
    GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1
),
bfs(airport, hops) AS (
    SELECT code, 0 FROM hub
    UNION
    SELECT e.y, b.hops + 1 FROM bfs b JOIN edges e ON e.x = b.airport
    WHERE b.hops < (SELECT count(*) FROM (SELECT x FROM edges UNION SELECT y FROM edges))
)
SELECT airport, (SELECT code FROM hub) AS hub, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY airport
"""
