import numpy as np
import pytest
from rankfactor.operators import scoring as S

CELLS = [(1, -1, 1.0), (1, -2, 0.5), (2, -1, 0.2)]
START = [(1, [0.5, 0.5]), (2, [1.0, 0.0]), (-1, [1.0, 0.5]), (-2, [0.5, 1.0])]
AFTER_ONE = {
    1: [0.5075, 0.4825],
    2: [0.91, 0.0],
    -1: [0.9381409375, 0.5071228125],
    -2: [0.4830103125, 0.9786009375],
}


def frames(spark, cells, start):
    c = spark.createDataFrame(cells, "src long, dst long, weight double")
    s = spark.createDataFrame(start, "id long, features array<double>")
    return c, s


def as_dict(df):
    return {r.id: list(r.features) for r in df.collect()}


def test_evaluation_fixture(spark):
    model = spark.createDataFrame([(i, "W" if i > 0 else "H", f) for i, f in START],
                                  "id long, side string, features array<double>")
    test = spark.createDataFrame([(1, -1, 1.0), (1, -2, 0.5), (2, -1, 0.2), (2, -2, 0.8), (9, -1, 0.4)],
                                 "src long, dst long, weight double")
    res = S.residuals(test, model, 2)
    assert res.count() == 4
    row = S.error_summary(res, scale=5.0).first()
    assert row["n"] == 4
    assert row["sum_residual"] == pytest.approx(0.5)
    assert row["rmse"] == pytest.approx(2.3116552511)
    assert row["signed_root"] == pytest.approx(1.7677669530)
    assert (row["max_residual"], row["min_residual"]) == pytest.approx((0.8, -0.3))
    first = S.error_summary(res.filter("src = 1 and dst = -1")).first()
    assert first["signed_root"] is None
    empty = S.error_summary(res.limit(0)).first()
    assert empty["n"] == 0 and empty["rmse"] is None


def test_typed_ids_do_not_collide(spark):
    model = spark.createDataFrame([(1, "W", [1.0]), (12, "W", [2.0]), (23, "H", [3.0]), (3, "H", [5.0])],
                                  "id long, side string, features array<double>")
    cells = spark.createDataFrame([(1, 23, 0.0), (12, 3, 0.0)], "src long, dst long, weight double")
    got = {(r.src, r.dst): r.prediction for r in S.residuals(cells, model, 1).collect()}
    assert got == {(1, 23): 3.0, (12, 3): 10.0}


def test_reconstruct_and_recommend(spark):
    model = spark.createDataFrame(
        [(1, "W", [1.0, 0.0]), (2, "W", [0.0, 1.0]), (-1, "H", [0.9, 0.1]), (-2, "H", [0.2, 0.8]), (-3, "H", [0.5, 0.5])],
        "id long, side string, features array<double>")
    pairs = S.reconstruct(model, 2)
    assert pairs.count() == 6
    rated = spark.createDataFrame([(1, -1)], "src long, dst long")
    rec = S.recommend_top_items(model, rated, n=2, block_rows=1)
    got = sorted((r.src, r.position, r.dst) for r in rec.collect())
    assert got == [(1, 1, -3), (1, 2, -2), (2, 1, -2), (2, 2, -3)]


@pytest.mark.parametrize("k", [20, 129])
def test_vectors_of_another_length_fail(spark, k):
    from rankfactor.functions.vectors import dot

    rows = spark.createDataFrame([([1.0] * (k + 1), [1.0] * k)], "a array<double>, b array<double>")
    with pytest.raises(Exception, match=f"length {k}"):
        rows.select(dot("a", "b", k)).collect()
