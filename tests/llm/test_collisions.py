"""Collision counting against a comparison of all vectors, which are made up for the test."""

import math

import numpy as np

from rankfactor.llm import collisions


def brute_force(rows, query_id, query, k):
    found = sorted((math.dist(query, v), i) for i, v in rows if i != query_id)
    return found[:k]


def test_recall_over_several_blocks(spark, monkeypatch):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 24))
    vectors = np.concatenate([r.normal(size=(600, 24)), np.repeat(centres, 30, axis=0) + 0.1 * r.normal(size=(1200, 24)), np.repeat(centres[:1], 200, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(collisions, "ROW_NUMBERS", 24 * 500)
    monkeypatch.setattr(collisions, "QUERY_NUMBERS", 24 * 15)
    got = {}
    for x in collisions.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append(x)
    hits = 0
    for query_id, found in got.items():
        want = brute_force(rows, query_id, rows[query_id][1], 10)
        hits += len({i for _, i in want} & {x.vec_id for x in found})
        assert [x["rank"] for x in found] == list(range(1, 11))
        assert all(math.isclose(x.score, math.dist(rows[query_id][1], rows[x.vec_id][1]), abs_tol=1e-12) for x in found)
    assert len(got) == 40 and hits >= 0.97 * 400


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [math.nan, 1.0]), (7, [math.inf, 1.0]),
            (8, [1.0]), (9, []), (None, [1.0, 1.0]), (10, [1e200, 0.0]), (100, [5.0, 5.0])]
    table = spark.createDataFrame([(*x, "extra") for x in rows], "vec_id long, embedding array<double>, rank string")
    got = collisions.nearest_neighbours(table, table.filter("vec_id in (0, 3, 4, 100)"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(x)[:3] for x in got] == [(0, 1, 1), (0, 2, 2), (0, 3, 8), (100, 1, 0), (100, 2, 1), (100, 3, 2)]
    assert [x.score for x in got][:3] == [0.0, 0.0, 2.0]
    assert collisions.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0
    assert len(collisions.nearest_neighbours(table, table.filter("vec_id = 0"), k=50).collect()) == 5
