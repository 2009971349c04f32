"""Typed tables of a data folder, and the views the jobs build on them.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
The helpers select only the columns a job needs, so the Parquet scan reads
just those columns and receives the filters as pushed predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.functions.text import trimmed_lower


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def link_edges_table(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved links as ``(src, dst)``: one edge per row with a non-null ``dst``."""
    return table(spark, folder, "links").select("src", "dst").filter(F.col("dst").isNotNull())


def ratings_split(spark: SparkSession, folder: str, split: str, columns=("src", "dst", "weight")) -> DataFrame:
    """Rows of the rating log in one split (label trimmed, case ignored) with a weight."""
    log = table(spark, folder, "ratings")
    return log.filter(
        (trimmed_lower("dataset") == F.lit(split)) & F.col("weight").isNotNull()
    ).select(*columns)


def lines_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return table(spark, folder, name).select("path", "line_no", "line")


def set_aside(bad: DataFrame, output: str) -> None:
    """Write lines that no reader could take, with their path, number and text, beside a job's output."""
    bad.select("path", "line_no", "line").write.mode("errorifexists").parquet(f"{output}/rejects")
