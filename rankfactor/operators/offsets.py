"""Baseline of a rating matrix: how far each user and item lastingly rates off the mean.

Offsets are fitted in turns: users against the items' offsets, then items
against the users' new ones.  Repeated cells are folded and stored twice, by item
and by user, so that in every turn only the sums of what an id receives are
shuffled, combined before they move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.operators.ranking import StoredEdges, sent_values, store_edges
from rankfactor.operators.skew import join_spread
from rankfactor.session import StoredTable, default_partitions, store


@dataclass
class Offsets:
    """``mean`` of all cells and the stored offsets of each side: ``(id, cells, offset)``."""

    mean: float | None
    users: StoredTable
    items: StoredTable


def fit_offsets(cells: DataFrame, rounds: int = 40, damping: float = 0.1) -> Offsets:
    """Fit offsets to ``cells (src, dst, weight)``; cells with a null do not count.

    An offset is the sum of what its cells leave over after the mean and the other
    side's offset, divided by the number of cells plus ``damping``.
    """
    n = default_partitions(cells.sparkSession)
    folded = cells.select("src", "dst", "weight").dropna().groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("cells"), F.sum("weight").alias("total"))
    pairs = store(folded, "rated_pairs")
    mean = pairs.df.agg(F.sum("total") / F.sum("cells")).first()[0]

    def side(key: str) -> StoredTable:
        sums = pairs.df.groupBy(F.col(key).alias("id")).agg(F.sum("cells").alias("cells"), (F.sum("total") - F.lit(mean) * F.sum("cells")).alias("over"))
        return store(sums.withColumn("offset", F.lit(0.0)).repartition(n, "id"), "offsets", bucket_by="id", buckets=n)

    def links(sender: str, receiver: str) -> StoredEdges:
        return store_edges(pairs.df.select(F.col(sender).alias("src"), F.col(receiver).alias("dst"), F.col("cells").alias("weight")), n)

    def turn(mine: DataFrame, theirs: DataFrame, graph: StoredEdges) -> DataFrame:
        sent = sent_values(graph, theirs.select(F.col("id").alias("_sid"), "offset"), (F.col("offset") * F.col("weight")).alias("_m"))
        sums = sent.groupBy("dst").agg(F.sum("_m").alias("_sum"))
        offset = ((F.col("over") - F.coalesce("_sum", F.lit(0.0))) / (F.col("cells") + damping)).alias("offset")
        return mine.join(sums, F.col("id") == F.col("dst"), "left").select("id", "cells", "over", offset)

    def kept(offsets: DataFrame, old: StoredTable) -> StoredTable:
        new = store(offsets, "offsets", bucket_by="id", buckets=n)
        old.drop()
        return new

    users, items = side("src"), side("dst")
    to_users, to_items = links("dst", "src"), links("src", "dst")
    # Users' offsets follow from the items' alone, so both turns of a round are one job and only the last are stored.
    for left in reversed(range(rounds if mean is not None else 0)):
        of_users = turn(users.df, items.df, to_users)
        if not left:
            users = kept(of_users, users)
            of_users = users.df
        items = kept(turn(items.df, of_users, to_items), items)
    for t in (pairs, to_users, to_items):
        t.drop()
    return Offsets(mean, users, items)


def offset_residuals(cells: DataFrame, fitted: Offsets) -> DataFrame:
    """Cells with ``residual``: mean plus both offsets, minus the weight; an id without an offset counts as 0."""
    scored = cells
    for key, other, table in (("src", "dst", fitted.users), ("dst", "src", fitted.items)):
        known = table.df.select(F.col("id").alias("_id"), "offset")
        met = cells.select(key).distinct().join(known, F.col(key) == F.col("_id"), "left").select(key, F.coalesce("offset", F.lit(0.0)).alias("offset"))
        scored = join_spread(scored, met, key, key, other, {f"{key}_offset": "offset"})
    return scored.select(*cells.columns, (F.lit(fitted.mean) + F.col("src_offset") + F.col("dst_offset") - F.col("weight")).alias("residual"))
