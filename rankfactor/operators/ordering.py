"""Global order and positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  :func:`with_position` instead sorts with Spark's range-partitioned
sort, tags each row with its partition and offset, and adds the number of
rows in earlier partitions, taken from a table with one row per partition.
The sorted rows are checkpointed first so both passes see the same range
boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.session import cut_lineage

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add a 1-based ``position`` column following ``order`` over the whole frame."""
    tagged = cut_lineage(df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    per_part = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first")
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per partition of the sorted table: bounded by the task count.
    joined = tagged.join(F.broadcast(per_part), part == F.col("_part"))
    pos = (F.col("_before") + F.col("_row_id") - F.col("_first") + 1).alias(name)
    return joined.select(*df.columns, pos)


def top_rows(df: DataFrame, n: int, *order: Column, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition, so only those rows meet in
    one task.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(*df.columns, F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(name))
