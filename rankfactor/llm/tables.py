"""Small table helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written

# A group table up to this many rows goes to every task; a larger one is shuffled.
BROADCAST_GROUPS = 20_000
_SPREAD = 32


def words_of(text: Column | str) -> Column:
    """Words of a text: what stands between spaces and the characters tab to carriage return."""
    return F.array_remove(F.split(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")


def group_key(*columns: Column | str) -> Column:
    """One non-null string for a combination of values, null included."""
    parts = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("\x1f", *[F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("")) for c in parts])


def with_groups(rows: DataFrame, groups: DataFrame, key: str, broadcast_rows: int = BROADCAST_GROUPS) -> DataFrame:
    """Left-join a table with one row per ``key`` to rows of which one key may hold a large share.

    ``groups`` must be a stored table.  It is counted first: up to
    ``broadcast_rows`` rows are broadcast.  Beyond that each group row is
    repeated for a few lanes, and the rows of a key spread over them.
    """
    if groups.count() <= broadcast_rows:
        return rows.join(F.broadcast(groups), key, "left")
    lanes = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1)))
    spread = rows.withColumn("_lane", F.pmod(F.xxhash64(*[c for c, t in rows.dtypes if not t.startswith("map")]), F.lit(_SPREAD)).cast("int"))
    return spread.join(groups.withColumn("_lane", lanes), [key, "_lane"], "left").drop("_lane")


def running_sum(rows: DataFrame, value: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``value`` up to and including each row in a global order.

    Rows are range-partitioned by ``order`` and stored; the totals of earlier
    ranges (one number per range) are added to sums within each range, so no
    task sees more than one range.  Rows alike in ``order`` share one sum.
    """
    ranges = written(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    totals = ranges.groupBy("_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(before), "_range").withColumn(name, F.col("_before") + within).drop("_range", "_before")
