import pytest
from pyspark.sql import functions as F

from rankfactor.operators import graph as G
from rankfactor.operators import ranking as R

CASES = {
    # name: (edges, steps, final ranks in id order)
    "cycle": ([(1, 2), (2, 3), (3, 1)], 1, [1 / 3, 1 / 3, 1 / 3]),
    "no_in_edges": ([(1, 2), (1, 3), (2, 3), (3, 1), (4, 3)], 21,
                    [0.3725314891, 0.1958258829, 0.3941426280, 0.0375]),
    "dangling": ([(1, 2), (1, 3), (2, 3)], 14, [0.1141250457, 0.2248382745, 0.6610366797]),
    "duplicate_and_self_loop": ([(1, 2), (1, 2), (1, 3), (2, 1), (3, 3), (3, 1)], 32,
                                [0.4190640902, 0.2874789081, 0.2934570018]),
}


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


@pytest.mark.parametrize("name", sorted(CASES))
def test_pagerank_small_graphs(spark, name):
    pairs, steps, ranks = CASES[name]
    result = R.pagerank(edges(spark, pairs))
    got = sorted((r.id, r.rank) for r in result.ranks.collect())
    assert result.run.steps == steps
    assert [g for _, g in got] == pytest.approx(ranks, abs=1e-9)


def test_dangling_rank_is_lost_not_redistributed(spark):
    result = R.pagerank(edges(spark, CASES["dangling"][0]), max_iter=2, tol=0.0)
    second = [t for t in result.run.trace][1]
    assert second[2] == pytest.approx(0.1075 + 0.17125 + 0.66)


def test_hot_source_split_gives_same_ranks(spark):
    pairs = [(1, d) for d in range(2, 40)] + [(d, 1) for d in range(2, 40, 3)] + [(5, 7), (7, 5)]
    plain = dict(R.pagerank(edges(spark, pairs)).ranks.collect())
    split = dict(R.pagerank(edges(spark, pairs), hot_rows=1).ranks.collect())
    assert plain.keys() == split.keys()
    for k in plain:
        assert split[k] == pytest.approx(plain[k], abs=1e-12)


def test_pagerank_matches_dense_power_iteration(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 30, size=(120, 2))]
    result = R.pagerank(edges(spark, pairs), max_iter=15, tol=0.0)
    ids = sorted({v for p in pairs for v in p})
    index = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for a, _ in pairs:
        out[index[a]] += 1
    x = np.ones(len(ids))
    for _ in range(15):
        new = np.zeros(len(ids))
        for a, b in pairs:
            new[index[b]] += x[index[a]] / out[index[a]]
        x = 0.85 * new + 0.15 * x.mean()
    want = x / x.sum()
    got = dict(result.ranks.collect())
    assert [got[v] for v in ids] == pytest.approx(list(want), abs=1e-12)


def test_step_law_and_normalize(spark):
    pairs = CASES["dangling"][0] + [(4, 1)]
    e = edges(spark, pairs)
    start = G.vertices(e).select("id", F.lit(1.0).alias("x"))
    step = R.pagerank_step(G.folded_transitions(e), start)
    values = dict(step.collect())
    dangling = 1
    assert sum(values.values()) == pytest.approx(len(values) - 0.85 * dangling)
    assert values[4] == pytest.approx(0.15)
    ranks = dict(R.normalize_ranks(step, "value").collect())
    assert sum(ranks.values()) == pytest.approx(1.0)


def test_empty_graph_gives_no_rows(spark):
    result = R.pagerank(spark.createDataFrame([], "src long, dst long"))
    assert result.ranks.count() == 0
    assert result.run.steps == 0


def test_propagate_with_custom_callbacks(spark):
    e = edges(spark, [(1, 2), (1, 3), (2, 3)])
    start = G.vertices(e).select("id", F.lit(1.0).alias("x"))
    run = R.propagate(
        G.folded_transitions(e), start, reset_prob=0.0, max_iter=1, tol=0.0,
        combine=F.max, update=lambda old, msg, tp: F.coalesce(msg, old),
    )
    got = dict(run.scores.collect())
    assert got == {1: 1.0, 2: 0.5, 3: 1.0}


def test_rank_distance_and_summary(spark):
    a = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.0)], "id long, rank double")
    b = spark.createDataFrame([(1, 0.25), (2, 0.75)], "id long, rank double")
    row = R.rank_distance(a, b).first()
    assert row["vertices"] == 2 and row["distance"] == pytest.approx(0.5)
    s = R.rank_summary(a, "rank").first()
    assert (s["vertices"], s["total"]) == (3, 1.0)


def test_degrees_and_dangling(spark):
    e = edges(spark, [(1, 2), (1, 2), (2, 2), (3, 1), (4, 5)])
    deg = {r.id: (r.out_degree, r.in_degree) for r in G.degrees(e).collect()}
    assert deg == {1: (2, 1), 2: (1, 3), 3: (1, 0), 4: (1, 0), 5: (0, 1)}
    assert dict(G.dangling_vertices(e).collect()) == {5: 1}
    w = G.transition_weights(e).collect()
    assert sorted((r.src, r.dst, r.weight) for r in w)[:2] == [(1, 2, 0.5), (1, 2, 0.5)]


def test_aggregate_and_update_vertices(spark):
    e = edges(spark, [(1, 2), (1, 3), (2, 3)])
    state = spark.createDataFrame([(1, 2.0), (2, 4.0), (3, 8.0)], "id long, value double")
    msgs = dict(G.aggregate_neighbors(e, state, lambda t: t["src_value"], to="dst").collect())
    assert msgs == {2: 2.0, 3: 6.0}
    vec_state = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [0.0, 0.0])], "id long, value array<double>")
    vec = dict(G.aggregate_neighbors(e, vec_state, lambda t: t["src_value"], to="dst", dim=2).collect())
    assert vec == {2: [1.0, 2.0], 3: [4.0, 6.0]}
    m = spark.createDataFrame([(2, 10.0)], "id long, msg double")
    kept = dict(G.update_vertices(state, m, lambda v, msg: v + msg).collect())
    assert kept == {1: 2.0, 2: 14.0, 3: 8.0}
    nulls = dict(G.update_vertices(state, m, lambda v, msg: F.coalesce(msg, F.lit(0.0)), missing="null").collect())
    assert nulls == {1: 0.0, 2: 10.0, 3: 0.0}


def test_strongest_share_ignores_how_often_a_link_was_seen(spark, scratch):
    from rankfactor.plans.link_analysis import strongest_endorsement

    seen = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 1), (3, None)], "src long, dst long")
    seen.coalesce(2).write.parquet(f"{scratch}/links.parquet")
    once = dict(strongest_endorsement(spark, scratch).collect())
    assert once[2] == once[3]


def test_edges_with_a_null_end_are_no_vertices(spark):
    got = R.pagerank(spark.createDataFrame([(1, 2), (None, 2), (2, None)], "src long, dst long")).ranks.collect()
    assert sorted(r["id"] for r in got) == [1, 2]
