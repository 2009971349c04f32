"""Items that share their raters.

All items of one user meet each other, which grows with the square of what the
user rated.  Long lists are therefore dealt into chunks, and any two chunks of a
user meet in a task of their own; the pairs are counted before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.operators.skew import join_spread
from rankfactor.session import store

# Items of one user that are handled together, on average.
CHUNK = 256


def co_rated_items(log: DataFrame, k: int = 10, chunk: int = CHUNK) -> DataFrame:
    """For each item the ``k`` others that most share its raters: ``(id, position, neighbor, common, similarity)``.

    ``log`` has a row ``(src, dst)`` for each rating; only users above 0 count, each
    once for an item.  Similarity is the number of common raters divided by that of
    users who rated either; ties go by common raters, then by the larger id.
    """
    rated = store(log.select("src", "dst").filter("src > 0 and dst is not null").distinct(), "raters")
    raters = rated.df.groupBy("dst").agg(F.count(F.lit(1)).alias("raters"))
    lists = rated.df.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / chunk).alias("chunks"))
    known = join_spread(rated.df, raters, "dst", "dst", "src", {"raters": "raters"})
    known = join_spread(known, lists, "src", "src", "dst", {"chunks": "chunks"})
    dealt = known.groupBy("src", "chunks", F.pmod(F.xxhash64("dst"), F.col("chunks")).alias("chunk")).agg(F.collect_list(F.struct(F.col("dst").alias("id"), "raters")).alias("items"))
    chunks = store(dealt, "rated_chunks")
    rated.drop()

    asking = chunks.df.select("src", F.col("items").alias("left"), "chunk", F.explode(F.sequence("chunk", F.col("chunks") - 1)).alias("other"))
    asked = chunks.df.select("src", F.col("chunk").alias("other"), F.col("items").alias("right"))
    met = asking.join(asked, ["src", "other"]).select("right", (F.col("chunk") == F.col("other")).alias("same"), F.explode("left").alias("a"))
    met = met.select("same", "a", F.explode("right").alias("b")).filter("not same or a.id < b.id")
    common = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("common"))

    either = F.col("a.raters") + F.col("b.raters") - F.col("common")
    ends = F.explode(F.array(*[F.struct(F.col(f"{x}.id").alias("id"), F.col(f"{y}.id").alias("neighbor")) for x, y in ("ab", "ba")]))
    scored = common.select("common", (F.col("common") / either).alias("similarity"), ends.alias("ends")).select("ends.*", "common", "similarity")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), F.desc("common"), F.desc("neighbor"))
    top = scored.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
    return top.select("id", F.col("position").cast("long").alias("position"), "neighbor", "common", "similarity")
