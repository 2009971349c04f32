import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rankfactor.streaming import item_daily, link_sightings


def write_links(folder, name, rows):
    table = pa.table({"src": [r[0] for r in rows], "dst": [r[1] for r in rows],
                      "seen_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC"))})
    pq.write_table(table, os.path.join(folder, name))


def test_sightings_survive_restart_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(os.path.join(src, "links.parquet"))
    t = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    write_links(src, "links.parquet/part-1.parquet", [(1, 2, t), (1, 2, None), (1, None, t), (3, 4, t)])
    out, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    link_sightings.start_link_sightings(spark, src, out, cp)
    link_sightings.start_link_sightings(spark, src, out, cp)  # restart: nothing new, nothing twice
    write_links(src, "links.parquet/part-2.parquet", [(1, 2, t + dt.timedelta(days=3))])
    link_sightings.start_link_sightings(spark, src, out, cp)
    got = {(r.src, r.dst): (r.sightings, r.first_seen, r.last_seen)
           for r in link_sightings.link_sightings_table(spark, out).collect()}
    assert got[(1, 2)][0] == 3 and got[(3, 4)][0] == 1 and len(got) == 2
    assert got[(1, 2)][2] > got[(1, 2)][1]


def test_item_daily_matches_batch_rule(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = item_daily.stream_item_daily_ratings(spark, folder)
    log = spark.read.parquet(f"{folder}/ratings.parquet").filter(F.col("rated_at").isNotNull())
    day = F.to_date(F.col("rated_at"))
    on_time = log.filter(F.col("received_at") <= F.to_timestamp(F.date_add(day, 3)))
    want = on_time.groupBy("dst", day.alias("day")).agg(F.count(F.lit(1)).alias("ratings"))
    a = sorted((r.dst, r.day, r.ratings) for r in got.collect())
    b = sorted((r.dst, r.day, r.ratings) for r in want.collect())
    assert a == b


def test_each_closed_window_is_written_once(spark, scratch):
    at = lambda *day: dt.datetime(2026, *day, 12, tzinfo=dt.timezone.utc)
    schema = "src long, dst long, weight double, rated_at timestamp, received_at timestamp, dataset string"
    batches = [
        [(1, 7, 2.0, at(1, 1), at(1, 1), "a"), (2, 7, 4.0, at(1, 1), at(1, 3), "a"), (2, 7, 1.0, at(1, 2), at(1, 4), "a")],
        [(3, 7, 5.0, at(1, 2), at(1, 4), "a"), (3, 8, None, at(1, 5), at(1, 7), "a"), (4, 7, 1.0, at(1, 1), at(1, 7), "a")],
        [(5, 8, 3.0, at(1, 5), at(1, 7), "a")],
    ]
    table, written = f"{scratch}/table", []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/ratings.parquet")
        item_daily.start_item_daily(spark, scratch, table, f"{scratch}/checkpoint")
        written.append(sorted((r.dst, r.day.day, r.ratings, r.mean_weight) for r in item_daily.closed_daily_ratings(spark, table).collect()))
    assert written == [[(7, 1, 2, 3.0)], [(7, 1, 2, 3.0), (7, 2, 2, 3.0)], [(7, 1, 2, 3.0), (7, 2, 2, 3.0)]]
    assert {(r.dst, r.day.day): r.ratings for r in item_daily.daily_ratings(spark, table).collect()} == {(7, 1): 2, (7, 2): 2, (8, 5): 2}


def test_stream_reads_a_folder_of_part_files_and_no_other_table(spark, data_dir, scratch):
    links = spark.read.parquet(f"{data_dir}/sf0.001/links.parquet")
    links.repartition(3).write.parquet(f"{scratch}/links.parquet")
    links.limit(50).withColumn("src", -links["src"]).write.parquet(f"{scratch}/links_old.parquet")
    rows = lambda folder: sorted(map(tuple, link_sightings.stream_link_sightings(spark, folder).select("src", "dst", "sightings").collect()))
    assert rows(scratch) == rows(f"{data_dir}/sf0.001") != []
