"""The current-ratings table kept up to date from the rating log read as a stream.

Each micro-batch is merged by user and item and committed under its number, so
a batch that is run again after a stop finds itself in the ledger and changes
nothing.  Rows never count as late: an older rating only adds to ``versions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfactor.plans.ratings_table import merge_sources
from rankfactor.session import scratch_path
from rankfactor.streaming.common import run_batches, table_stream


def start_current_ratings(spark: SparkSession, folder: str, table_path: str, checkpoint: str, until_done: bool = True, max_files: int | None = None):
    """Merge the ``ratings`` stream of ``folder`` into ``table_path``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_sources(spark, table_path, [f"{checkpoint}#{epoch_id}"], lambda _: batch)

    return run_batches(table_stream(spark, folder, "ratings", max_files), handle, checkpoint, until_done)


def current_ratings_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as of the last committed batch."""
    return merge_sources(spark, table_path, [], lambda _: spark.createDataFrame([], "src long, dst long, weight double, rated_at timestamp, received_at timestamp, dataset string"))


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the whole ``ratings`` table and return the current ratings."""
    root = scratch_path(spark, "current_ratings")
    start_current_ratings(spark, folder, f"{root}/table", f"{root}/checkpoint")
    return current_ratings_table(spark, f"{root}/table")
