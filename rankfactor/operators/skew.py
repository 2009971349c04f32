"""Hot-key handling for joins against a table with one row per key.

Rating and link tables are skewed: one item, page or user can hold a large
share of all rows.  A shuffle join sends every row of a key to one task, so
such a key turns one task into the whole job.  The split used here is exact
and bounded:

* a key is *hot* when it holds at least ``max(rows / (2 * partitions),
  min_rows)`` rows, so there are at most ``2 * partitions`` hot keys;
* rows with a hot key join a broadcast copy of the dimension rows of the hot
  keys (at most that many rows, so the broadcast has a proven bound);
* all other rows use an ordinary shuffle join, where no key exceeds half of
  a fair partition.

:func:`join_spread` serves joins that run once.  It finds the heavy keys with
mergeable sketches in one pass over the key column and spreads each over as
many tasks as its share of the rows asks for; the rows of all other keys meet
one copy of their dimension row.

Aggregations need none of this unless they group by the key just joined on:
Spark combines partial sums on the map side before the shuffle, so a hot group
costs one row per map task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.session import default_partitions

# Only a key's share of the rows decides, so small and large tables get the same plan.
MIN_HOT_ROWS = 1
# Lanes that the rows of one task's fair share are dealt into; keys with up to HEAVY lanes stay whole.
LANES = 16
HEAVY = 4
# Keys are sketched in so many groups, each of which tracks and reports a bounded number of keys.
SKETCHES, TRACKED, REPORTED = 64, 4096, 1024


def hot_threshold(rows: int, partitions: int, min_rows: int = MIN_HOT_ROWS) -> int:
    return max(int(math.ceil(rows / (2.0 * max(partitions, 1)))), int(min_rows), 1)


def hot_keys(counts: DataFrame, key: str, count_col: str, threshold: int) -> DataFrame:
    """Keys whose row count reaches ``threshold``, as a one-column ``hot_id`` table."""
    return counts.filter(F.col(count_col) >= threshold).select(F.col(key).alias("hot_id"))


def flag_hot(df: DataFrame, key: str, hot: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[key]`` is a hot key (broadcast semi-lookup)."""
    marks = hot.select(F.col("hot_id").alias(f"_{flag}_id"), F.lit(True).alias(flag))
    out = df.join(F.broadcast(marks), df[key] == marks[f"_{flag}_id"], "left")
    return out.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def heavy_keys(rows: DataFrame, key: str, partitions: int | None = None) -> list[tuple[int, int]]:
    """Keys that hold over a quarter of a task's fair share of ``rows``, each with its number of lanes.

    At most ``SKETCHES * REPORTED`` pairs come back, whatever the size of the table.
    """
    n = partitions or default_partitions(rows.sparkSession)
    keys = rows.select(F.col(key).alias("_key")).filter(F.col("_key").isNotNull())
    sketch = F.expr(f"approx_top_k(_key, {REPORTED}, {TRACKED})")
    groups = keys.groupBy(F.pmod(F.xxhash64("_key"), F.lit(SKETCHES)).alias("_group")).agg(sketch.alias("_top"), F.count("_key").alias("_rows"))
    total = F.sum("_rows").over(Window.partitionBy(F.lit(0)))  # one row for each sketch
    found = groups.withColumn("_total", total).select("_total", F.explode("_top").alias("_top"))
    lanes = F.ceil(F.col("_top.count") * F.lit(LANES * n) / F.col("_total")).cast("int")
    return [tuple(r) for r in found.select("_top.item", lanes.alias("lanes")).filter(F.col("lanes") > HEAVY).collect()]


def join_spread(rows: DataFrame, table: DataFrame, key: str, table_key: str, by: str, columns: dict[str, str], heavy: list[tuple[int, int]] | None = None) -> DataFrame:
    """Inner-join ``rows`` to ``table`` (one row per ``table_key``) and add ``columns``.

    ``columns`` maps output names to column names of ``table``.  The rows of a
    heavy key spread over its lanes by the hash of ``by``, and only its row of
    ``table`` is repeated, once for each lane.  ``heavy`` gives the result of
    :func:`heavy_keys` where it is known already.
    """
    heavy = heavy_keys(rows, key) if heavy is None else heavy
    picked = table.select(F.col(table_key).alias("_key"), *[F.col(c).alias(n) for n, c in columns.items()])
    if not heavy:
        return rows.join(picked, F.col(key) == F.col("_key")).select(*rows.columns, *columns)
    marks = F.broadcast(rows.sparkSession.createDataFrame(heavy, "_heavy long, _lanes int"))
    dealt = rows.join(marks, F.col(key) == F.col("_heavy"), "left")
    dealt = dealt.select(*rows.columns, F.coalesce(F.pmod(F.xxhash64(F.col(by)), F.col("_lanes")), F.lit(0)).alias("_lane"))
    copies = picked.join(marks, F.col("_key") == F.col("_heavy"), "left")
    copies = copies.select(*picked.columns, F.explode(F.sequence(F.lit(0), F.coalesce("_lanes", F.lit(1)) - 1)).alias("_copy"))
    return dealt.join(copies, (F.col(key) == F.col("_key")) & (F.col("_lane") == F.col("_copy"))).select(*rows.columns, *columns)
