"""Components, regions, distances, hubs and two-way messages against plain Python on small graphs."""

import random

import pytest
from pyspark.sql import functions as F
from rankfactor.operators import ranking, reach
from rankfactor.operators.graph import exchange, update_vertices
from rankfactor.operators.skew import LANES, heavy_keys, join_spread


def reachable(start, links):
    seen, todo = set(start), list(start)
    while todo:
        for v in links.get(todo.pop(), ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def regions(edges):
    edges = [(a, b) for a, b in edges if b is not None]
    down, up = {}, {}
    for a, b in edges:
        down.setdefault(a, set()).add(b)
        up.setdefault(b, set()).add(a)
    pages = {v for e in edges for v in e}
    component = {v: frozenset(reachable([v], down) & reachable([v], up)) for v in pages}
    core = min(component.values(), key=lambda c: (-len(c), min(c)), default=frozenset())
    out, into = reachable(core, down), reachable(core, up)
    place = lambda v: "core" if v in core else "out" if v in out else "in" if v in into else "other"
    return {v: (min(component[v]), len(component[v]), place(v)) for v in pages}


def graphs():
    r = random.Random(2)
    ring = [(i, i % 9 + 1) for i in range(1, 10)]
    chains = [(20 + i, 21 + i) for i in range(6)] + [(26, 3), (5, 40), (40, 41), (41, 40), (41, 42), (23, 60), (70, 71), (71, 70)]
    yield ring + chains + ring[:3] + [(80, 80), (81, None)]
    yield [(r.randrange(60), r.randrange(60)) for _ in range(75)]


@pytest.mark.parametrize("edges", list(graphs()))
def test_bow_tie(spark, edges):
    frame = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: tuple(r)[1:] for r in reach.bow_tie(frame).collect()}
    assert got == regions(edges)
    turned = frame.dropna().select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    swap = {"in": "out", "out": "in"}
    assert {r.id: tuple(r)[1:] for r in reach.bow_tie(turned).collect()} == {k: (c, n, swap.get(g, g)) for k, (c, n, g) in got.items()}


def test_bow_tie_without_edges(spark):
    assert reach.bow_tie(spark.createDataFrame([(1, None)], "src long, dst long")).count() == 0


def test_click_depth(spark):
    edges = [(1, 2), (2, 3), (3, 4), (9, 4), (5, 2), (4, 4), (7, 8), (1, 2)]
    got = reach.click_depth(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(5,), (1,), (1,), (9,), (99,)], "id long"))
    want = {1: (0, 1), 2: (1, 1), 3: (2, 1), 4: (1, 9), 5: (0, 5), 7: (None, None), 8: (None, None), 9: (0, 9)}
    assert {r.id: (r.depth, r.seed) for r in got.collect()} == want


def test_hubs_and_authorities(spark):
    r = random.Random(5)
    edges = [(r.randrange(12), r.randrange(4, 16)) for _ in range(50)] + [(1, 5), (1, 5), (20, 20)]
    pages = sorted({v for e in edges for v in e})
    a = h = {v: 1 / len(pages) for v in pages}
    share = lambda x: {v: y / sum(x.values()) for v, y in x.items()}
    for _ in range(100):
        new_a = share({v: sum(h[x] for x, y in edges if y == v) for v in pages})
        new_h = share({v: sum(new_a[y] for x, y in edges if x == v) for v in pages})
        moved = sum(abs(new_a[v] - a[v]) + abs(new_h[v] - h[v]) for v in pages)
        a, h = new_a, new_h
        if moved < 1e-4:
            break
    got = {x.id: x for x in ranking.hubs_and_authorities(spark.createDataFrame([*edges, (3, None)], "src long, dst long")).collect()}
    assert sorted(got) == pages
    assert all(abs(got[v].authority - a[v]) < 1e-12 and abs(got[v].hub - h[v]) < 1e-12 for v in pages)


def test_messages_go_to_either_end_and_see_both(spark):
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src long, dst long")
    state = spark.createDataFrame([(1, 1.0), (2, 10.0), (3, 100.0)], "id long, value double")
    got = exchange(edges, state, to_src=lambda src, dst: dst - src, to_dst=lambda src, dst: F.when(src < 5, src * dst))
    assert {r.id: r.msg for r in got.collect()} == {1: 9.0 + 99.0, 2: 90.0 + 10.0, 3: 100.0}
    moved = ranking.propagate(edges.withColumn("weight", F.lit(1.0)), state.withColumnRenamed("value", "x"), reset_prob=0.0, max_iter=1,
                              to_src=lambda src, dst: dst - src, update=lambda old, msg, _: old + F.coalesce(msg, F.lit(0.0)))
    assert {r.id: r.x for r in moved.scores.collect()} == {1: 109.0, 2: 100.0, 3: 100.0}


def test_one_key_on_half_the_rows_is_split_by_its_share(spark):
    n, parts = 40_000, 16
    rows = spark.range(n).select(F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")).alias("key"), F.col("id").alias("other"))
    heavy = heavy_keys(rows, "key", parts)
    assert heavy == [(-1, LANES * parts // 2)]
    table = rows.select("key").distinct().withColumn("value", F.col("key") * 2)
    joined = join_spread(rows, table, "key", "key", "other", {"value": "value"}, heavy)
    assert joined.filter("value = key * 2").count() == n
    lane = F.when(F.col("key") == -1, F.pmod(F.xxhash64("other"), F.lit(heavy[0][1]))).otherwise(0)
    tasks = rows.repartition(parts, "key", lane.cast("int")).groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in tasks) <= 2 * n / parts
