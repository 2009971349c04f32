import hashlib

import numpy as np
import pytest
from rankfactor.operators import graph as G
from rankfactor.operators import ranking as R
from rankfactor.operators import scoring as S


def vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<double>")


def best_by_hand(left, right, barred, n):
    out = set()
    for a, v in left:
        scored = sorted(((-sum(x * y for x, y in zip(v, w)), -b) for b, w in right if (a, b) not in barred))
        out |= {(a, i + 1, -b) for i, (_, b) in enumerate(scored[:n])}
    return out


def test_best_partners_match_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    left = [(i, rng.integers(0, 4, 3).astype(float).tolist()) for i in range(1, 60)]
    right = [(-i, rng.integers(0, 4, 3).astype(float).tolist()) for i in range(1, 50)]
    barred = [(int(a), -int(b)) for a, b in rng.integers(1, 70, (600, 2))] + [(1, b) for b, _ in right[3:]]
    pairs = spark.createDataFrame(barred + barred[:5], "src long, dst long")
    found = S.best_partners(vectors(spark, left), vectors(spark, right), pairs, n=4, block_rows=16)
    got = {(r.src, r.position, r.dst) for r in found.collect()}
    assert got == best_by_hand(left, right, set(barred), 4)
    assert S.best_partners(vectors(spark, left), vectors(spark, right).limit(0), pairs).count() == 0


def test_similar_items_leave_out_zeros_and_themselves(spark):
    items = vectors(spark, [(-1, [1.0, 0.0]), (-2, [3.0, 0.0]), (-3, [1.0, 1.0]), (-4, [0.0, 0.0])])
    got = {(r.id, r.position): (r.neighbor, r.similarity) for r in S.similar_items(items, 2).collect()}
    assert {k: v[0] for k, v in got.items()} == {(-1, 1): -2, (-1, 2): -3, (-2, 1): -1, (-2, 2): -3, (-3, 1): -1, (-3, 2): -2}
    assert got[-1, 1][1] == pytest.approx(1.0) and got[-3, 1][1] == pytest.approx(0.5**0.5)


def test_personal_ranks_start_and_return_at_the_seeds(spark):
    pairs = [(1, 2), (1, 2), (2, 3), (3, 1), (4, 1), (5, 5)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    ids = [1, 2, 3, 4, 5]

    def by_hand(seeds):
        x = {v: float(v in seeds) for v in ids}
        for _ in range(100):
            sent = {v: sum(x[a] / sum(s == a for s, _ in pairs) for a, b in pairs if b == v) for v in ids}
            new = {v: 0.85 * sent[v] + 0.15 * sum(x.values()) / len(seeds) * (v in seeds) for v in ids}
            change, x = sum(abs(new[v] - x[v]) for v in ids), new
            if change < 1e-4:
                break
        return [x[v] / sum(x.values()) for v in ids]

    listed = spark.createDataFrame([(2,), (2,), (4,), (99,)], "id long")
    got = dict(R.pagerank(edges, seeds=listed).ranks.collect())
    assert [got[v] for v in ids] == pytest.approx(by_hand({2, 4}), abs=1e-12)
    assert got[5] == 0.0
    assert R.pagerank(edges, seeds=listed.filter("id = 99")).ranks.count() == 0


def test_a_source_with_most_edges_is_spread(spark):
    edges = spark.range(400).selectExpr("if(id < 300, 1L, id) as src", "id as dst")
    got = {(r.src, r.dst): r.weight for r in G.transition_weights(edges).collect()}
    assert len(got) == 400
    assert all(w == pytest.approx(1 / 300 if a == 1 else 1.0) for (a, _), w in got.items())
