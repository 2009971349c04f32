import datetime as dt

from rankfactor.operators import rating_log as L

SCHEMA = "src long, dst long, weight double, rated_at timestamp, received_at timestamp, dataset string"


def ts(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


# Rows made up for the test: re-ratings, a duplicate delivery, a null time and odd labels.
ROWS = [
    (1, -1, 0.2, ts(1), ts(1, 1), "train"),
    (1, -1, 0.8, ts(2), ts(2, 1), " TRAIN"),
    (1, -1, 0.8, ts(2), ts(2, 1), " TRAIN"),
    (2, -1, None, None, ts(3), "test "),
    (2, -1, 0.4, None, ts(3), "test"),
    (3, -2, 1.0, ts(1), ts(5), "validation"),
]


def test_current_ratings_latest_wins(spark):
    log = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.src, r.dst): r for r in L.current_ratings(log).collect()}
    assert got[(1, -1)].weight == 0.8 and got[(1, -1)].dataset == "train" and got[(1, -1)].versions == 3
    assert got[(2, -1)].weight == 0.4 and got[(2, -1)].versions == 2


def test_merge_matches_one_pass(spark):
    log = spark.createDataFrame(ROWS, SCHEMA)
    first = spark.createDataFrame(ROWS[:3], SCHEMA)
    rest = spark.createDataFrame(ROWS[3:], SCHEMA)
    merged = L.merge_current_ratings(L.current_ratings(first), rest)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, L.current_ratings(log).collect()))


def test_dedupe_and_late_report(spark):
    log = spark.createDataFrame(ROWS, SCHEMA)
    copies = {tuple(r[:6]): r.copies for r in L.dedupe_deliveries(log).collect()}
    assert len(copies) == 5 and max(copies.values()) == 2
    late = {r.day: r for r in L.late_report(log).collect()}
    assert late[dt.date(2026, 1, 5)].late == 1 and late[dt.date(2026, 1, 5)].max_delay_seconds == 4 * 86400
    assert late[dt.date(2026, 1, 3)].undated == 2 and late[dt.date(2026, 1, 3)].max_delay_seconds is None


def test_approx_raters_exact_when_small(spark):
    log = spark.createDataFrame(ROWS, SCHEMA)
    assert dict(L.approx_raters(log).collect()) == {-1: 2, -2: 1}
