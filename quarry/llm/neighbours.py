"""Approximate nearest neighbours by NN-descent and greedy graph search.

Vectors are dealt into shards.  A neighbour graph grows in each: a neighbour of
a neighbour is likely a neighbour, so joining the graph with itself yields
candidates, and the nearest of them form the next graph.  A query walks each
shard's graph from a few random places towards ever nearer vectors; links back
and random links lead it into groups that only point at themselves.  Equal
vectors are one node.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.workspace import durable


def inner(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors give equal results."""
    return (a * b).sum(axis=-1)


def start_graph(degree: int, seed: int):
    def draw(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        ids, rng = shard["id"].to_numpy(), np.random.default_rng(seed)
        picks = rng.integers(0, len(ids), (len(ids), degree))
        near = [np.unique(ids[p[p != i]]) for i, p in enumerate(picks)]
        return pd.DataFrame({"shard": shard["shard"], "id": ids, "near": near})

    return draw


def nearest_candidates(degree: int):
    def choose(vectors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values("id")
        ids, points = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()) if len(vectors) else None
        near = []
        for own, found in zip(candidates["id"], candidates["found"]):
            at = np.searchsorted(ids, np.sort(found))
            score = inner(points[at], points[np.searchsorted(ids, own)])
            near.append(ids[at[np.argsort(-score, kind="stable")[:degree]]])
        return pd.DataFrame({"shard": candidates["shard"], "id": candidates["id"], "near": near})

    return choose


def build_graph(vectors: DataFrame, degree: int, rounds: int, seed: int) -> DataFrame:
    """(``shard``, ``id``, ``near``) after ``rounds`` of NN-descent over (``shard``, ``id``, ``vector``)."""
    schema = "shard long, id long, near array<long>"
    graph = durable(vectors.select("shard", "id").groupBy("shard").applyInPandas(start_graph(degree, seed), schema))
    for _ in range(rounds):
        edges = graph.select("shard", "id", F.explode("near").alias("via"))
        back = edges.select("shard", F.col("via").alias("id"), F.col("id").alias("other"))
        ahead = edges.union(back.select("shard", "id", "other"))
        second = ahead.join(graph.select(F.col("shard").alias("s"), F.col("id").alias("via"), F.explode("near").alias("other")), "via")
        found = edges.select("shard", "id", F.col("via").alias("other")).union(back).union(second.select("shard", "id", "other"))
        found = found.where("id != other").groupBy("shard", "id").agg(F.collect_set("other").alias("found"))
        graph = durable(vectors.groupBy("shard").cogroup(found.groupBy("shard")).applyInPandas(nearest_candidates(degree), schema))
    return graph


def link_rows(near: list[np.ndarray], long_links: int, seed: int) -> np.ndarray:
    """Each node's links, padded with -1: its neighbours, nodes that have it as a neighbour
    (of very many a random choice, twice the neighbours) and ``long_links`` random nodes."""
    n, sizes, rng = len(near), np.array([len(x) for x in near]), np.random.default_rng(seed)
    width = max(1, sizes.max())
    source, target = np.repeat(np.arange(n), sizes), np.concatenate(near).astype(int)
    place = lambda own: np.arange(len(own)) - np.searchsorted(own, own)
    links = np.full((n, 3 * width + long_links), -1)
    links[source, place(source)] = target
    order = rng.permutation(len(target))
    order = order[np.argsort(target[order], kind="stable")]
    at = place(target[order])
    order, at = order[at < 2 * width], at[at < 2 * width]
    links[target[order], width + at] = source[order]
    links[:, 3 * width :] = rng.integers(0, n, (n, long_links))
    links.sort(axis=1)
    again = links[:, 1:] == links[:, :-1]
    links[:, 1:][again] = -1
    return links


def greedy_search(ids: np.ndarray, points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int, seed: int, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """(rows of ``points``, scores) of the ``beam`` best found for each query, -1 where fewer.

    ``links`` has the neighbours' rows, padded with -1.  In each step every query
    opens the ``width`` best vectors in its beam that it hasn't opened yet.  If all
    vectors fit into the beam, all are compared.
    """
    n, every = len(ids), np.arange(len(queries))[:, None]
    beam = min(beam, n)
    width = min(width, beam)
    start = np.random.default_rng(seed).permutation(n)[: n if n <= beam else max(1, beam // 4)]
    seen = np.zeros((len(queries), n), bool)
    seen[:, start] = True
    best = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -np.inf)
    best[:, : len(start)] = start
    for j, s in enumerate(start):
        score[:, j] = inner(queries, points[s])
    opened = best < 0
    while not opened.all():
        waiting = np.where(opened, np.inf, -score)
        at = np.argpartition(waiting, width - 1, axis=1)[:, :width]
        near = np.where(opened[every, at][:, :, None], -1, links[best[every, at]]).reshape(len(queries), -1)
        opened[every, at] = True
        near[seen[every, near]] = -1
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        q, j = np.nonzero(near >= 0)
        seen[q, near[q, j]] = True
        gained = np.full(near.shape, -np.inf)
        gained[q, j] = inner(points[near[q, j]], queries[q])
        every_score = np.hstack([score, gained])
        keep = np.argpartition(-every_score, beam - 1, axis=1)[:, :beam]
        score = np.take_along_axis(every_score, keep, 1)
        best = np.where(np.isneginf(score), -1, np.take_along_axis(np.hstack([best, near]), keep, 1))
        opened = np.take_along_axis(np.hstack([opened, near < 0]), keep, 1) | (best < 0)
    return best, score


def search_shard(k: int, beam: int, long_links: int, seed: int, block: int = 50):
    def search(key: tuple, shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(shard) and len(queries):
            shard = shard.sort_values("id")
            ids, points = shard["id"].to_numpy(), np.stack(shard["vector"].to_numpy()).astype(float)
            near = [np.searchsorted(ids, x) if x is not None else np.zeros(0, int) for x in shard["near"]]
            links = link_rows(near, long_links, seed)
            for first in range(0, len(queries), block):
                some = queries.iloc[first : first + block]
                best, score = greedy_search(ids, points, links, np.stack(some["vector"].to_numpy()).astype(float), beam, seed)
                rows = pd.DataFrame({"query_id": np.repeat(some["id"].to_numpy(), best.shape[1]), "vec_id": ids[best.ravel()], "score": score.ravel()})
                rows = rows[best.ravel() >= 0]
                found.append(rows.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k))
        return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64", "score": float})

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    degree: int = 12,
    rounds: int = 4,
    beam: int = 250,
    shard_rows: int = 5_000,
    query_rows: int = 20_000,
    long_links: int = 8,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` largest inner products found for each query, without its own id.

    Both inputs have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, ties to the smaller id.  Null, zero or
    non-finite vectors and null ids take no part; a repeated id counts once.
    Every distinct vector is indexed; a task holds one shard and one block of queries.
    """

    def usable(rows: DataFrame) -> DataFrame:
        kept = rows.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector")).where(
            "id is not null and exists(vector, x -> x != 0)"
            " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        )
        return kept.groupBy("id").agg(F.min("vector").alias("vector"))

    # of equal vectors, no query can need more than the first k and itself
    same = Window.partitionBy("vector").orderBy("id")
    copies = usable(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    copies = durable(copies.withColumn("node", F.first("id").over(same)))
    points = copies.where("copy = 1").select("id", "vector")
    shards = points.count() // shard_rows + 1
    points = durable(points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))))
    graph = build_graph(points, degree, rounds, seed)
    asked = durable(usable(queries))
    blocks = asked.count() // query_rows + 1
    nodes = points.join(graph.select("id", "near"), "id", "left").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )
    found = (
        nodes.groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInPandas(search_shard(k + 1, beam, long_links, seed), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nodes = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    found = nodes.select("query_id", F.col("vec_id").alias("node"), "score").join(copies.select("node", F.col("id").alias("vec_id")), "node")
    found = found.where("query_id != vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
