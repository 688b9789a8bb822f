"""Finds the vectors of largest inner product with hierarchical small-world graphs.

Vectors are dealt to shards of bounded size by their hash. Each shard is a graph: every vector is linked
to near ones that lie in different directions, and a sixteenth of each level's vectors form the next,
coarser level. A search walks down from the top and explores the lowest level along the best vectors
found so far. Each block of queries searches every shard, and the shards' results are merged.

One more coordinate gives all of a shard's vectors the same length, so that the largest inner product
is also the nearest vector. Equal vectors are one vertex, which keeps the smallest ids it can need.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.sources.workspace import shared_dir

NEIGHBOURS = 20
SHARD_ROWS = 8192
QUERY_ROWS = 1024
LINKS = 16
CANDIDATES = 48
LEVEL_SHARE = 16
BEAM = 128
EXPAND = 4


def _nearest(vectors: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's nearest other members and their inner products, best first."""
    k = min(CANDIDATES, len(members) - 1)
    near, close = np.zeros((len(members), k), np.int64), np.zeros((len(members), k), np.float32)
    own = vectors[members]
    for at in range(0, len(members), 512):
        products = own[at : at + 512] @ own.T
        rows = np.arange(len(products))
        products[rows, at + rows] = -np.inf
        best = np.argpartition(-products, k - 1, axis=1)[:, :k]
        value = np.take_along_axis(products, best, 1)
        order = np.argsort(-value, axis=1)
        near[at : at + 512] = np.take_along_axis(best, order, 1)
        close[at : at + 512] = np.take_along_axis(value, order, 1)
    return near, close


def _level(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Neighbours of each member within one level, as vector numbers, -1 where there are fewer."""
    width = 2 * LINKS
    links = np.full((len(members), width), -1, np.int32)
    if len(members) < 2:
        return links
    near, close = _nearest(vectors, members)
    own, chosen = vectors[members], np.zeros(near.shape, bool)
    for at in range(0, len(members), 256):
        candidates, value = own[near[at : at + 256]], close[at : at + 256]
        between = candidates @ candidates.transpose(0, 2, 1)
        keep = np.zeros(value.shape, bool)
        for j in range(value.shape[1]):
            # A candidate that is nearer to a chosen one is reached through it.
            hidden = (keep & (between[:, j] > value[:, j, None])).any(1)
            keep[:, j] = ~hidden & (keep.sum(1) < LINKS)
        chosen[at : at + 256] = keep
    source, j = np.nonzero(chosen)
    target, value = near[source, j], close[source, j]
    # Links lead both ways; the nearest are kept where a vertex gets too many.
    pairs = np.unique(np.concatenate((source * len(members) + target, target * len(members) + source)), return_index=True)
    a, b = pairs[0] // len(members), pairs[0] % len(members)
    value = np.concatenate((value, value))[pairs[1]]
    order = np.lexsort((-value, a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    fits = place < width
    links[a[fits], place[fits]] = members[b[fits]]
    return links


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Lengthened vectors, and the neighbour array of each level, lowest first.

    Level l holds the first n / LEVEL_SHARE ** l vectors, which is a random choice if their order is.
    """
    squares = (vectors.astype(float) ** 2).sum(1)
    last = np.sqrt(np.maximum(squares.max() - squares, 0))
    long = np.concatenate((vectors, last[:, None]), axis=1).astype(np.float32)
    levels, n = [], len(vectors)
    while n > 1 or not levels:
        levels.append(_level(long, np.arange(n)))
        n //= LEVEL_SHARE
    return long, levels


def search_graph(long: np.ndarray, levels: list[np.ndarray], queries: np.ndarray, beam: int) -> np.ndarray:
    """Numbers of the best vectors found for each query, best first, -1 where there are fewer."""
    asked = np.concatenate((queries, np.zeros((len(queries), 1))), axis=1).astype(np.float32)
    found = np.zeros((len(asked), 1), np.int64)
    rows = np.arange(len(asked))[:, None]
    for level in range(len(levels) - 1, -1, -1):
        links, size = levels[level], beam if level == 0 else 8
        seen = np.zeros((len(asked), len(links) + 1), bool)
        seen[:, -1] = True
        best = np.where(found < 0, len(links), found)
        seen[rows, best] = True
        value = np.where(found < 0, -np.inf, np.einsum("qkd,qd->qk", long[found], asked))
        done = found < 0
        while not done.all():
            # The best vertices not expanded yet, a few at a time.
            next_ = np.argsort(np.where(done, np.inf, -value), axis=1)[:, :EXPAND]
            open_ = ~np.take_along_axis(done, next_, 1)
            np.put_along_axis(done, next_, True, 1)
            reached = np.where(open_[:, :, None], links[np.minimum(np.take_along_axis(best, next_, 1), len(links) - 1)], -1)
            reached = np.sort(reached.reshape(len(asked), -1), axis=1)
            fresh = (reached >= 0) & ~seen[rows, reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            at = np.nonzero(fresh)
            seen[at[0], reached[at]] = True
            products = np.full(reached.shape, -np.inf, np.float32)
            products[at] = np.einsum("nd,nd->n", long[reached[at]], asked[at[0]])
            best = np.concatenate((best, np.where(fresh, reached, len(links))), axis=1)
            value = np.concatenate((value, products), axis=1)
            done = np.concatenate((done, ~fresh), axis=1)
            keep = np.argsort(-value, axis=1)[:, :size]
            best, value, done = (np.take_along_axis(x, keep, 1) for x in (best, value, done))
        found = np.where(np.isfinite(value), best, -1)
    return found


def _build(part: pd.DataFrame) -> pd.DataFrame:
    part = part.sort_values("order")
    vectors = np.stack(part["embedding"].to_numpy()).astype(np.float64)
    _, levels = build_graph(vectors)
    return pd.DataFrame(
        {
            "shard": [part["shard"].iloc[0]],
            "vectors": [vectors.tobytes()],
            "ids": [np.concatenate(part["ids"].to_numpy()).astype(np.int64).tobytes()],
            "n_ids": [part["ids"].map(len).to_numpy(np.int64).tobytes()],
            "links": [[level.tobytes() for level in levels]],
        }
    )


def _searcher(k: int):
    def search(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or shard.empty:
            return pd.DataFrame({c: [] for c in columns})
        stored = shard.iloc[0]
        n_ids = np.frombuffer(stored["n_ids"], np.int64)
        vectors = np.frombuffer(stored["vectors"], np.float64).reshape(len(n_ids), -1)
        ids, first = np.frombuffer(stored["ids"], np.int64), np.concatenate(([0], np.cumsum(n_ids)))
        levels = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in stored["links"]]
        squares = (vectors**2).sum(1)
        long = np.concatenate((vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]), axis=1).astype(np.float32)
        asked, asking = np.stack(queries["embedding"].to_numpy()).astype(np.float64), queries["vec_id"].tolist()
        out = []
        for at in range(0, len(asked), 256):
            found = search_graph(long, levels, asked[at : at + 256], max(BEAM, 2 * k))
            for query, vector, own in zip(asking[at : at + 256], asked[at : at + 256], found):
                own = own[own >= 0]
                score = vectors[own] @ vector
                each = np.concatenate([ids[first[v] : first[v + 1]] for v in own])
                score = np.repeat(score, n_ids[own])
                other = each != query
                best = np.lexsort((each[other], -score[other]))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": each[other][best], "score": score[other][best]}))
        return pd.concat(out, ignore_index=True)

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, itself excepted.

    ``vectors`` has ``vec_id`` and ``embedding`` (arrays of one length); other columns are ignored. Rows where
    ``is_query`` holds are searched for among all rows. Missing and zero vectors, and those with missing or
    infinite components, take no part. Returns ``query_id``, ``rank`` (from 1; ties go to the smaller id),
    ``vec_id`` and ``score``. The graphs are approximate: they may miss a few of the nearest.
    """
    shared_dir(vectors.sparkSession)
    usable = (
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select("vec_id", "embedding").where(usable)
    # More than k + 1 equal vectors can never all be among a query's results.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (
        rows.withColumn("n", F.row_number().over(same))
        .where(F.col("n") <= k + 1)
        .groupBy("embedding")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .checkpoint()
    )
    queries = rows.where(is_query)
    n_shards, n_blocks = -(-distinct.count() // SHARD_ROWS), -(-queries.count() // QUERY_ROWS)
    order = F.xxhash64("embedding")
    graphs = (
        distinct.select("embedding", "ids", order.alias("order"), F.pmod(order, F.lit(n_shards)).alias("shard"))
        .repartition(max(1, 2 * n_shards), "shard")
        .groupBy("shard")
        .applyInPandas(_build, "shard long, vectors binary, ids binary, n_ids binary, links array<binary>")
        .checkpoint()
    )
    tasks = max(1, 2 * n_shards * n_blocks)
    blocks = F.explode(F.array(*[F.lit(i).cast("long") for i in range(n_blocks)])) if n_blocks else F.lit(0).cast("long")
    held = graphs.withColumn("block", blocks).repartition(tasks, "shard", "block").groupBy("shard", "block")
    asked = queries.select(
        "vec_id",
        "embedding",
        F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_blocks))).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, n_shards - 1)).cast("long"))).alias("shard"),
    )
    found = (
        asked.repartition(tasks, "shard", "block")
        .groupBy("shard", "block")
        .cogroup(held)
        .applyInPandas(_searcher(k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Searches the whole ``embeddings`` table for the vectors whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
