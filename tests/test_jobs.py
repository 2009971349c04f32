import os

import pytest

from rankfactor.plans import jobs
from rankfactor.sources import read_factors


def write_lines(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(rows) + "\n")


def read_in_order(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out.extend(line.rstrip("\n") for line in fh)
    return out


def test_train_evaluate_resume_export(spark, scratch):
    train = os.path.join(scratch, "ratings", "train")
    test = os.path.join(scratch, "ratings", "test")
    write_lines(train, "part-00000", ["user item rating", "1 -1 1.0", "1 -2 0.5", "2 -1 0.2", "0 -1 0.4", "2 -2 four"])
    write_lines(test, "part-00000", ["1 -1 0.8", "2 -2 0.6", "9 -1 0.4"])
    prefix = os.path.join(scratch, "model-")
    jobs.train_rating_files(spark, train, prefix, k=2, max_iter=3)
    model, bad = read_factors(spark, prefix, k=2)
    assert bad.count() == 0
    assert sorted(r.id for r in model.collect()) == [-2, -1, 1, 2]
    report = jobs.evaluate_model_files(spark, prefix, test, validation_path=train, k=2).collect()
    by_set = {r.dataset: r for r in report}
    assert by_set["test"].n == 2 and by_set["validation"].n == 3
    resumed = os.path.join(scratch, "resumed-")
    jobs.train_rating_files(spark, train, resumed, k=2, max_iter=1, init_prefix=prefix)
    assert read_factors(spark, resumed, k=2)[0].count() == 4
    jobs.export_predictions(spark, prefix, os.path.join(scratch, "out-"), k=2)
    lines = read_in_order(os.path.join(scratch, "out-product"))
    assert len(lines) == 4 and all(len(x.split(" ")) == 3 for x in lines)


def test_merge_ratings_table_is_idempotent(spark, scratch):
    import datetime as dt

    schema = "src long, dst long, weight double, rated_at timestamp, received_at timestamp, dataset string"
    t = dt.datetime(2026, 1, 1)
    a = spark.createDataFrame([(1, -1, 0.2, t, t, "train")], schema)
    b = spark.createDataFrame([(1, -1, 0.8, t + dt.timedelta(days=1), t + dt.timedelta(days=1), "TRAIN ")], schema)
    path = os.path.join(scratch, "current")
    jobs.merge_ratings_table(spark, path, a, "batch-1")
    once = jobs.merge_ratings_table(spark, path, b, "batch-2").collect()
    again = jobs.merge_ratings_table(spark, path, b, "batch-2").collect()
    assert once == again
    assert once[0].weight == 0.8 and once[0].versions == 2 and once[0].dataset == "train"
    assert jobs.merge_ratings_table(spark, path, b, "the same rows again").collect() == once


def test_merge_that_stopped_before_its_commit_can_be_repeated(spark, scratch, monkeypatch):
    rows = spark.sql("select 1L src, -1L dst, 0.2D weight, timestamp'2026-01-01' rated_at, timestamp'2026-01-01' received_at, 'train' dataset")
    path = os.path.join(scratch, "current")
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), "createDataFrame", lambda self, data, schema: 1 / 0 if data else spark.sql("select '' batch_id, '' content, 0L version, '' snapshot where false"))
        with pytest.raises(ZeroDivisionError):
            jobs.merge_ratings_table(spark, path, rows, "batch-1")
    assert [r.versions for r in jobs.merge_ratings_table(spark, path, rows, "batch-1").collect()] == [1]
