"""Communities and co-rated items on small made-up graphs and logs."""

import random

from rankfactor.operators.co_rating import co_rated_items
from rankfactor.operators.communities import communities


def test_planted_communities_are_found(spark):
    r = random.Random(4)
    group = lambda v: v // 12
    pairs = [(a, b) for a in range(60) for b in range(60) if a != b and r.random() < (0.4 if group(a) == group(b) else 0.01)]
    rows = [*pairs, *pairs[:20], (100, 100), (101, None), (200, 201)]
    got = {x.id: (x.community, x.community_size) for x in communities(spark.createDataFrame(rows, "src long, dst long")).collect()}
    want = {v: (group(v) * 12, 12) for v in range(60)}
    assert got == want | {100: (100, 1), 200: (200, 2), 201: (200, 2)}


def test_no_links_no_communities(spark):
    assert communities(spark.createDataFrame([(1, None)], "src long, dst long")).count() == 0
    assert communities(spark.createDataFrame([(1, 1)], "src long, dst long").limit(1)).first()["community"] == 1


def test_long_lists_meet_in_chunks(spark):
    r = random.Random(5)
    rows = [(1, i) for i in range(40)] + [(u, r.randrange(40)) for u in range(2, 30) for _ in range(6)] + [(0, 1), (0, 2), (None, 3), (5, None)]
    log = spark.createDataFrame(rows, "src long, dst long")
    whole, dealt = (sorted(map(tuple, co_rated_items(log, chunk=size).collect())) for size in (1000, 3))
    assert len(whole) == 400 and whole == dealt
