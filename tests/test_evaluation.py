"""Time splits, offsets, list evaluation and monthly ranks against plain Python.

Ratings, vectors and links are made up for the tests.
"""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict

import pytest

from rankfactor.operators import offsets, scoring
from rankfactor.plans import link_analysis, rating_log

T = dt.datetime(2026, 1, 1)


def test_latest_ratings_are_held_back(spark, scratch):
    r = random.Random(3)
    log = [(r.randint(1, 9), -r.randint(1, 7), r.choice([0.1, 1 / 3, None, float("inf")]), r.choice([None, T + dt.timedelta(days=r.randint(0, 4))]), T + dt.timedelta(days=r.randint(5, 8)), "train") for _ in range(70)]
    log += [(50, -1, 0.5, T, T, "test"), (50, -2, 0.5, T, T, "test")]
    schema = "src long, dst long, weight double, rated_at timestamp, received_at timestamp, dataset string"
    frame = spark.createDataFrame(log + log[:9], schema)
    frame.write.parquet(f"{scratch}/ratings.parquet")
    users = defaultdict(list)
    for x in rating_log.L.current_ratings(frame).collect():
        if x.weight is not None and math.isfinite(x.weight):
            users[x.src].append(x)
    want = set()
    for rows in users.values():
        rows.sort(key=lambda x: (x.rated_at or dt.datetime.min, x.received_at, x.dst), reverse=True)
        names = ["test", "validation"] if len(rows) > 2 else []
        want |= {(x.src, x.dst, x.weight, names[i] if i < len(names) else "train") for i, x in enumerate(rows)}
    got = rating_log.split_ratings_by_time(spark, scratch, f"{scratch}/out").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sorted(os.listdir(f"{scratch}/out/ratings")) == ["test", "train", "validation"]


def test_offsets(spark):
    r = random.Random(4)
    cells = [(r.randint(1, 6), r.choice([-1, -1, -2, -3, 1]), r.random()) for _ in range(60)]
    test = [(1, -1, 0.5), (99, -2, 0.1), (2, -99, 0.7)]
    mean, b, c = sum(d for *_, d in cells) / len(cells), defaultdict(float), defaultdict(float)
    users, items = Counter(i for i, *_ in cells), Counter(j for _, j, _ in cells)
    for _ in range(2):
        b.update({i: sum(d - mean - c[y] for x, y, d in cells if x == i) / (users[i] + 0.1) for i in users})
        c.update({j: sum(d - mean - b[x] for x, y, d in cells if y == j) / (items[j] + 0.1) for j in items})
    schema = "src long, dst long, weight double"
    fitted = offsets.fit_offsets(spark.createDataFrame([*cells, (1, -1, None)], schema), rounds=2)
    assert {x.id: x.offset for x in fitted.users.df.collect()} == pytest.approx({i: b[i] for i in users}, abs=1e-12)
    assert {x.id: (x.cells, pytest.approx(c[x.id], abs=1e-12)) for x in fitted.items.df.collect()} == {x.id: (items[x.id], x.offset) for x in fitted.items.df.collect()}
    got = {(x.src, x.dst): x.residual for x in offsets.offset_residuals(spark.createDataFrame(test, schema), fitted).collect()}
    assert got == pytest.approx({(i, j): mean + b.get(i, 0) + c.get(j, 0) - d for i, j, d in test}, abs=1e-12)


def test_top_lists(spark):
    r = random.Random(5)
    w, h = ({s * i: [r.random(), r.random()] for i in range(1, n)} for s, n in ((1, 9), (-1, 30)))
    pair = lambda: (r.randint(1, 10), -r.randint(1, 32))
    known, held = [pair() for _ in range(60)], [pair() for _ in range(60)]
    rows = []
    for user, a in w.items():
        able = [i for i in h if (user, i) not in known]
        relevant = {i for i in able if (user, i) in held}
        best = sorted(able, key=lambda i: (-(a[0] * h[i][0] + a[1] * h[i][1]), -i))
        if relevant:
            rows.append((len(relevant), [p for p, i in enumerate(best[:10], 1) if i in relevant]))
    model = spark.createDataFrame([(i, side, v) for side, m in (("W", w), ("H", h)) for i, v in m.items()], "id long, side string, features array<double>")
    frames = [spark.createDataFrame(x, "src long, dst long") for x in (known, held)]
    got = scoring.top_list_quality(model, *frames, block_rows=7).orderBy("list_length").collect()
    gain = lambda places: sum(1 / math.log2(p + 1) for p in places)
    for length, row in enumerate(got, 1):
        hits = [(n, [p for p in places if p <= length]) for n, places in rows]
        want = [sum(x) / len(rows) for x in zip(*((len(p) / length, len(p) / n, gain(p) / gain(range(1, min(n, length) + 1))) for n, p in hits))]
        assert (row.list_length, row.users) == (length, len(rows)) and tuple(row)[2:] == pytest.approx(want)
    none = scoring.top_list_quality(model, frames[0], frames[1].limit(0)).collect()
    assert len(got) == len(none) == 10 and all(x.users == 0 and x.ndcg is None for x in none)


def test_monthly_ranks(spark, scratch, monkeypatch):
    monkeypatch.setattr(link_analysis, "MAX_ITER", 2)
    day = lambda month, d: dt.datetime(2025 + month // 12, month % 12 + 1, d)
    links = [(1, 2, day(11, 31)), (2, 1, day(11, 2)), (3, 1, day(11, 9)), (1, 3, day(12, 1)), (3, 4, day(12, 1)), (4, 1, day(14, 5)), (5, None, day(12, 1)), (5, 6, None)]
    spark.createDataFrame(links, "src long, dst long, seen_at timestamp").write.parquet(f"{scratch}/links.parquet")
    got = {(r.month, r.id): r for r in link_analysis.monthly_rank_history(spark, scratch, f"{scratch}/out").collect()}
    dec, jan, mar = dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert sorted(got) == [(dec, 1), (dec, 2), (dec, 3), (jan, 1), (jan, 3), (jan, 4), (mar, 1), (mar, 4)]
    for month in (dec, jan, mar):
        ranks = [r["rank"] for (m, _), r in got.items() if m == month]
        assert sum(ranks) == pytest.approx(1)
        folder, lines = f"{scratch}/out/ranks/month={month}", []
        for name in sorted(x for x in os.listdir(folder) if x.startswith("part-")):
            with open(f"{folder}/{name}") as file:
                lines += [float(line.strip()[1:-1].split(",")[1]) for line in file]
        assert lines == sorted(ranks, reverse=True)
    assert got[jan, 1].previous_rank == got[dec, 1]["rank"] and got[jan, 4].previous_rank is None and got[mar, 1].previous_rank is None
