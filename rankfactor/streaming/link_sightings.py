"""Streaming dedupe of crawled links into distinct edges with sighting counts.

Every micro-batch folds its resolved links into ``(src, dst, sightings,
first_seen, last_seen)`` and merges them into the distinct-edge table (sum of
sightings, earliest and latest crawl time).  The merge is committed under the
batch's number, so a batch that is run again after a stop changes nothing.  No
row is dropped as late: a link seen again much later only moves ``last_seen``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.plans.ratings_table import merge_sources
from rankfactor.session import scratch_path
from rankfactor.streaming.common import run_batches, table_stream

LINKS = "src long, dst long, seen_at timestamp"


def _fold(links: DataFrame) -> DataFrame:
    return links.filter(F.col("dst").isNotNull()).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("sightings"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )


def _merge(table: DataFrame | None, links: DataFrame) -> DataFrame:
    new = _fold(links)
    both = table.unionByName(new) if table else new
    return both.groupBy("src", "dst").agg(
        F.sum("sightings").cast("bigint").alias("sightings"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    )


def start_link_sightings(spark: SparkSession, folder: str, table_path: str, checkpoint: str, until_done: bool = True, max_files: int | None = None):
    """Run the dedupe stream over table ``links`` in ``folder`` into ``table_path``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        merge_sources(spark, table_path, [f"{checkpoint}#{epoch_id}"], lambda _: batch, merge=_merge)

    return run_batches(table_stream(spark, folder, "links", max_files), handle, checkpoint, until_done)


def link_sightings_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The distinct-edge table as of the last committed batch."""
    return merge_sources(spark, table_path, [], lambda _: spark.createDataFrame([], LINKS), merge=_merge)


def stream_link_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over the whole ``links`` table and return the distinct-edge table."""
    root = scratch_path(spark, "link_sightings")
    start_link_sightings(spark, folder, f"{root}/table", f"{root}/checkpoint")
    return link_sightings_table(spark, f"{root}/table")
