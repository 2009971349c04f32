"""Streaming per-item daily rating counts by event time, with late rows set aside.

Event time is ``rated_at``; windows are UTC calendar days ``[day, day+1)``.
A row is *late* when it arrives (``received_at``) more than two days after
its window ends.  Lateness depends only on those two columns, never on batch
boundaries, so late rows are decided per row and written to a side table
with all their columns.  On-time rows are folded into per-batch partial
counts; the daily table merges them.

A window is *closed* once the latest arrival seen is past its deadline
(window end plus two days): as long as batches come in order of arrival, no
on-time row can still come for it.  Windows close day by day, so each batch
writes the counts of the days it closes, once, to a table of final windows that
others may read as a stream.  :func:`daily_ratings` counts the open windows as
well, and on-time rows of batches out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfactor.operators.rating_log import MICROS_PER_DAY, utc_day
from rankfactor.session import scratch_path
from rankfactor.streaming.common import read_epochs, run_batches, table_stream, write_epoch

ALLOWED_LATENESS_DAYS = 2

PARTIAL_SCHEMA = T.StructType([
    T.StructField("dst", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("weight_sum", T.DoubleType()),
    T.StructField("weights", T.LongType()),
])
ARRIVAL_SCHEMA = T.StructType([T.StructField("max_received_at", T.TimestampType()), T.StructField("epoch", T.LongType())])
WINDOW_SCHEMA = T.StructType([
    T.StructField("dst", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("ratings", T.LongType()), T.StructField("mean_weight", T.DoubleType()),
])


def deadline(day: Column) -> Column:
    """End of the day's window plus the allowed lateness."""
    return F.timestamp_micros((F.unix_date(day) + F.lit(1 + ALLOWED_LATENESS_DAYS)).cast("long") * F.lit(MICROS_PER_DAY))


def _classify(batch: DataFrame) -> DataFrame:
    dated = batch.filter(F.col("rated_at").isNotNull()).withColumn("day", utc_day("rated_at"))
    return dated.withColumn("_late", F.col("received_at") > deadline(F.col("day")))


def start_item_daily(spark: SparkSession, folder: str, table_path: str, checkpoint: str, until_done: bool = True, max_files: int | None = None):
    """Run the daily-count stream over table ``ratings`` in ``folder`` into ``table_path``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = _classify(batch).persist()
        try:
            late = rows.filter("_late").drop("_late", "day")
            write_epoch(late, f"{table_path}/late", epoch_id)
            partial = rows.filter(~F.col("_late")).groupBy("dst", "day").agg(
                F.count(F.lit(1)).alias("rows"), F.sum("weight").alias("weight_sum"),
                F.count("weight").alias("weights"),
            )
            write_epoch(partial, f"{table_path}/partials", epoch_id)
            write_epoch(batch.agg(F.max("received_at").alias("max_received_at")), f"{table_path}/arrivals", epoch_id)
            _emit_closed(spark, table_path, epoch_id)
        finally:
            rows.unpersist()

    return run_batches(table_stream(spark, folder, "ratings", max_files), handle, checkpoint, until_done)


def daily_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """``(dst, day, ratings, mean_weight)`` over all on-time rows committed so far."""
    p = read_epochs(spark, f"{table_path}/partials", PARTIAL_SCHEMA)
    g = p.groupBy("dst", "day").agg(
        F.sum("rows").cast("bigint").alias("ratings"), F.sum("weight_sum").alias("_ws"), F.sum("weights").alias("_wn")
    )
    return g.select("dst", "day", "ratings", F.when(F.col("_wn") > 0, F.col("_ws") / F.col("_wn")).alias("mean_weight"))


def _emit_closed(spark: SparkSession, table_path: str, epoch_id: int) -> None:
    """Write the windows that batch ``epoch_id`` closed; the same ones if it runs again."""
    arrivals = read_epochs(spark, f"{table_path}/arrivals", ARRIVAL_SCHEMA).filter(F.col("epoch") <= epoch_id)
    # The last day whose deadline lies before the latest arrival.
    closed = lambda latest: F.date_from_unix_date((F.ceil(F.unix_micros(latest) / MICROS_PER_DAY) - 2 - ALLOWED_LATENESS_DAYS).cast("int"))
    before = F.max(F.when(F.col("epoch") < epoch_id, F.col("max_received_at")))
    start, end = arrivals.agg(closed(before), closed(F.max("max_received_at"))).first()
    days = F.lit(False) if end is None else F.col("day") <= F.lit(end)
    if start is not None:
        days = days & (F.col("day") > F.lit(start))
    write_epoch(daily_ratings(spark, table_path).filter(days), f"{table_path}/windows", epoch_id)


def closed_daily_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """The final windows written so far."""
    return read_epochs(spark, f"{table_path}/windows", WINDOW_SCHEMA).select(WINDOW_SCHEMA.names)


def late_ratings(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The rows set aside as late, with all their columns."""
    return read_epochs(spark, f"{table_path}/late", schema)


def stream_item_daily_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the whole ``ratings`` table and return the daily counts."""
    root = scratch_path(spark, "item_daily")
    start_item_daily(spark, folder, f"{root}/table", f"{root}/checkpoint")
    return daily_ratings(spark, f"{root}/table")
