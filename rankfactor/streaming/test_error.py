"""Streaming hold-out monitor: error of a fixed model on test ratings, per arrival day.

The model is loaded once and stored as a table, so every micro-batch joins
the same static vectors.  A batch scores its test rows (split ``test``,
weight present, both ids with a vector) and writes per-day partial sums:
row count, sum of squared residuals, largest and smallest residual.  The
daily report merges them; no row is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfactor.operators.rating_log import split_label, utc_day
from rankfactor.operators.scoring import residuals
from rankfactor.session import scratch_path, store
from rankfactor.sources.factors import factor_model
from rankfactor.sources.tables import lines_table
from rankfactor.streaming.common import read_epochs, run_batches, table_stream, write_epoch

PARTIAL_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("n", T.LongType()),
    T.StructField("sq_sum", T.DoubleType()), T.StructField("max_residual", T.DoubleType()),
    T.StructField("min_residual", T.DoubleType()),
])


def start_test_error(spark: SparkSession, folder: str, model: DataFrame, table_path: str, checkpoint: str,
                     k: int = 20, until_done: bool = True):
    """Score the ``ratings`` stream of ``folder`` against ``model (id, features)``."""
    vectors = model.select("id", "features")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        cells = batch.filter((split_label() == "test") & F.col("weight").isNotNull()).select(
            "src", "dst", "weight", "received_at"
        )
        res = residuals(cells, vectors, k)
        partial = res.groupBy(utc_day("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.col("residual") * F.col("residual")).alias("sq_sum"),
            F.max("residual").alias("max_residual"), F.min("residual").alias("min_residual"),
        )
        write_epoch(partial, f"{table_path}/partials", epoch_id)

    return run_batches(table_stream(spark, folder, "ratings"), handle, checkpoint, until_done)


def daily_test_error(spark: SparkSession, table_path: str) -> DataFrame:
    """``(day, n, rmse, max_residual, min_residual)`` over the batches committed so far."""
    p = read_epochs(spark, f"{table_path}/partials", PARTIAL_SCHEMA)
    g = p.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("sq_sum").alias("_sq"),
        F.max("max_residual").alias("max_residual"), F.min("min_residual").alias("min_residual"),
    )
    return g.select("day", "n", F.sqrt(F.col("_sq") / F.col("n")).alias("rmse"), "max_residual", "min_residual")


def stream_daily_test_error(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitor over the whole ``ratings`` table with the saved model of ``folder``."""
    root = scratch_path(spark, "test_error")
    model = store(factor_model(lines_table(spark, folder, "user_factor_lines"),
                               lines_table(spark, folder, "item_factor_lines")), "monitor_model")
    start_test_error(spark, folder, model.df, f"{root}/table", f"{root}/checkpoint")
    return daily_test_error(spark, f"{root}/table")
