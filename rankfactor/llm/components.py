"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour, or to itself if it is smaller."""
    both = links.union(links.select("b", "a"))
    least = written(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "star-least")
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = written(down.groupBy("a").agg(F.min("b").alias("low")), "star-least")
    return down.join(least, "a").select("b", "low").toDF("a", "b").union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: ``(a, b)`` links in, ``(node, root)`` out.

    Alternates large-star and small-star steps, each a grouped minimum and a
    join, until every component is a star around its smallest node.  No step
    holds a component in one place; each is written to shared storage.  Nodes
    without a link to another node are not in the result.
    """
    stars = written(links.toDF("a", "b").filter("a <> b").distinct(), "links")
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or not state[0]:
            return stars.toDF("node", "root")
        seen = state
        stars = written(_large_star(stars).filter("a <> b").distinct(), "large-star")
        stars = written(_small_star(stars).filter("a <> b").distinct(), "small-star")
