"""Jobs that write their results and rejected lines, and the ratings table across batches and restarts.

Ratings and links are made up for the tests.
"""

import datetime as dt
import os

import pytest

from rankfactor.operators import rating_log as L
from rankfactor.plans import rating_log
from rankfactor.plans.ratings_table import merge_rating_files, merge_sources
from rankfactor.streaming import current_ratings as stream

LOG = "src long, dst long, weight double, rated_at timestamp, received_at timestamp, dataset string"
T = dt.datetime(2026, 1, 1)


def rating(src, dst, weight, day, dataset="train"):
    return src, dst, weight, None if day is None else T + dt.timedelta(days=day), T + dt.timedelta(days=day or 0), dataset


PARTS = [
    [rating(1, -1, 0.2, 0), rating(1, -1, 0.2, 0), rating(2, -1, None, 3)],
    [rating(1, -1, 0.8, 5, " TEST"), rating(2, -1, 0.4, None)],
    [rating(1, -1, 0.2, 0), rating(3, -2, 1.0, 1)],
]


def write_log(spark, folder, parts):
    for i in parts:
        rows = spark.createDataFrame(PARTS[i], LOG).coalesce(1)
        rows.write.mode("append").parquet(f"{folder}/ratings.parquet")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_files_merge_once_in_any_batches(spark, scratch):
    write_log(spark, scratch, [0, 1, 2])
    log = spark.read.parquet(f"{scratch}/ratings.parquet")
    files = log.inputFiles()
    want = rows(L.current_ratings(log))
    table = f"{scratch}/current"
    for some in (files[:1], files[1:], files, files[:2]):
        got = merge_rating_files(spark, table, spark.read.parquet(*some))
    assert rows(got) == want and {r[6] for r in want} == {4, 2, 1}
    assert rows(rating_log.current_ratings(spark, scratch, f"{scratch}/other")) == want


def test_ratings_stream_counts_each_delivery_once(spark, scratch):
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    write_log(spark, scratch, [0, 1])
    stream.start_current_ratings(spark, scratch, table, checkpoint, max_files=1)
    stream.start_current_ratings(spark, scratch, table, checkpoint)  # a restart finds nothing new
    write_log(spark, scratch, [2])
    stream.start_current_ratings(spark, scratch, table, checkpoint)
    want = rows(L.current_ratings(spark.read.parquet(f"{scratch}/ratings.parquet")))
    assert rows(stream.current_ratings_table(spark, table)) == want
    batch = spark.createDataFrame(PARTS[0], LOG)
    again = merge_sources(spark, table, [f"{checkpoint}#0"], lambda _: batch)  # a batch that is run again
    assert rows(again) == want
