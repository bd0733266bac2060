"""Approximate neighbours: recall against brute force, and odd vectors made up for the test."""

import os

import numpy as np

from quarry.llm import neighbours
from quarry.llm.neighbours import embedding_neighbours, nearest_neighbours
from quarry.sources.tables import read_table


def test_recall_over_stored_embeddings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = read_table(spark, root, "embeddings").select("vec_id", "embedding").collect()
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    got = embedding_neighbours(spark, root).toPandas().sort_values(["query_id", "rank"])
    hits = total = 0
    for query, own in got.groupby("query_id"):
        scores = points @ points[ids == query][0]
        scores[ids == query] = -np.inf
        assert np.allclose(own["score"], [scores[ids == v][0] for v in own["vec_id"]])
        assert list(own["rank"]) == list(range(1, 21)) and own["score"].is_monotonic_decreasing
        hits += len(set(own["vec_id"]) & set(ids[np.argsort(-scores)[:20]]))
        total += 20
    assert total == 20 * sum(ids % 20 == 0) and hits / total >= 0.95


def test_odd_vectors(spark):
    rows = [(i, [1.0, float(i)]) for i in range(8)] + [(8, None), (9, [0.0, 0.0]), (10, [float("nan"), 1.0]), (11, [None, 1.0])]
    rows += [(None, [1.0, 1.0]), (3, [1.0, 3.0]), (12, [1.0, 7.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(frame, frame.where("vec_id in (0, 1, 8)"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (1, 1, 7, 8.0), (1, 2, 12, 8.0), (1, 3, 6, 7.0)]
    assert nearest_neighbours(frame.limit(0), frame).count() == 0


def test_recall_in_tight_groups(spark):
    # made-up vectors: 200 groups of 20, and 30 copies of one vector
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(200, 16)), 20, axis=0)
    points += 0.01 * rng.normal(size=points.shape)
    points = np.vstack([points, np.repeat(rng.normal(size=(1, 16)), 30, axis=0)])
    points /= np.linalg.norm(points, axis=1)[:, None]
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, frame.where("vec_id % 20 = 7")).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        scores = (points * points[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(-scores, kind="stable")[:20]))
    assert hits / (20 * 202) >= 0.95
    assert sorted(got[got["query_id"] == 4027]["vec_id"]) == list(range(4000, 4020))


def test_few_vectors_are_all_found(spark):
    rows = [(i, [float(i // 9), 1.0 + i % 2]) for i in range(18)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert nearest_neighbours(frame, frame).count() == 18 * 17


def test_search_opens_several_vectors_in_a_step(monkeypatch):
    # made-up vectors, linked to their 12 nearest
    points = np.random.default_rng(3).normal(size=(3000, 16))
    scores = points @ points.T
    links = neighbours.link_rows(list(np.argsort(-scores, axis=1)[:, :12]), 8, 0)
    calls = []
    compare = neighbours.inner
    monkeypatch.setattr(neighbours, "inner", lambda a, b: calls.append(1) or compare(a, b))
    best, found = neighbours.greedy_search(np.arange(3000), points, links, points[:40], 200, 0)
    hits = sum(len(set(b[np.argsort(-f)[:20]]) & set(np.argsort(-s)[:20])) for b, f, s in zip(best, found, scores))
    assert hits / (20 * 40) >= 0.95
    assert len(calls) < 200
