import pytest
from pyspark.sql import functions as F

from tarmac.operators.graph import bfs_hops, connected_components
from tarmac.plans import network
from tarmac.sources import raw_table
from tests.helpers import assert_same_rows


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def test_components_brute_force_on_chain_and_islands(spark):
    # a long chain, a star, an isolated self loop and a two-node island
    pairs = [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)] + [("S0", f"S{i}") for i in range(1, 6)]
    pairs += [("Z9", "Z9"), ("B2", "A1")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r["vertex"]: (r["component"], r["size"]) for r in connected_components(edges).collect()}
    want = _union_find(pairs)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_route_components_match_union_find(spark, request, folder):
    raw = network.raw_table(spark, request.getfixturevalue(folder), "flight_legs")
    pairs = [tuple(r) for r in network.flown_routes(raw).collect()]
    got = {r["airport"]: (r["component"], r["size"]) for r in network.route_network_components(raw).collect()}
    assert got == _union_find(pairs)


def test_route_components_match_sql(spark, sf001, duck_sf001):
    assert_same_rows(network.run_route_network_components(spark, sf001), duck_sf001, network.ROUTE_NETWORK_COMPONENTS_SQL)


def test_hub_hops_match_sql(spark, sf001, duck_sf001):
    assert_same_rows(network.run_hub_hop_distance(spark, sf001), duck_sf001, network.HUB_HOP_DISTANCE_SQL)


def test_bfs_small_graph(spark):
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("E", "A")], "src string, dst string")
    got = {r["vertex"]: r["hops"] for r in bfs_hops(edges, "A").collect()}
    assert got == {"A": 0, "B": 1, "C": 1, "D": 2}
    assert bfs_hops(edges.where(F.lit(False)), "A").count() == 1


def test_without_flown_legs_there_is_no_hub(spark, sf0001):
    grounded = raw_table(spark, sf0001, "flight_legs").where("Cancelled = 1")
    assert network.hub_hop_distance(grounded).count() == 0
