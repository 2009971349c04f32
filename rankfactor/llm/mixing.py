"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the number of its source's words up to and including it, divided by
the source's target.  Taking documents by finish time from all queues until
the budget is used up gives each source its share, whatever its size.  A queue
that runs dry starts again, up to a set number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.llm.tables import group_key, running_sum, with_groups


def share_out(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Split the total ``source_size`` among sources by ``weight``; none gets over ``most`` times its size.

    What a capped source cannot take is shared again among the others by
    weight, until none is above its cap.  ``sources`` must be a stored table;
    each pass reads one row of sums.  Sources without words, and those whose
    weight is null or not positive, get 0.
    """
    cap = F.col("source_size") * F.lit(most)
    usable = (F.col("weight") > 0) & (F.col("source_size") > 0)
    budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        over = usable & (F.col("weight") * F.lit(level) > cap)
        full, free, n = sources.agg(
            F.sum(F.when(over, cap).otherwise(0.0)), F.sum(F.when(usable & ~over, F.col("weight")).otherwise(0.0)), F.count_if(over)
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (budget - full) / free
    target = F.when(usable, F.least(F.col("weight") * F.lit(level), cap)).otherwise(0.0)
    return sources.withColumn("target", target.cast("double"))


def ticket(*columns: str, seed: int = 0) -> Column:
    """A document's place in the shuffled order of its source, the same in every run."""
    return F.xxhash64(F.lit(seed), *columns)


def mix_sources(docs: DataFrame, targets: DataFrame, size: str = "size", source: str = "source", passes: int = 3, seed: int = 0, identity: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Add ``copies``: how often the mix takes each document, 0 to ``passes`` times.

    ``targets`` has ``source`` and ``target`` (words wanted).  Documents are
    taken whole, so a source ends within about one document of its target.
    Null is a source like any other; sources without a target give nothing;
    documents that are alike in ``identity`` share a place in the order.  The
    decision is one cut point per source, so texts are never shuffled.  A column
    of ``docs`` named ``copies`` is replaced.
    """
    docs = docs.drop("copies")
    place = ticket(*identity, seed=seed)
    rows = docs.select(group_key(source).alias("_source"), place.alias("_ticket"), F.col(size).cast("long").alias("_size")).fillna(0, "_size")
    goals = targets.filter(F.col("target") > 0).select(group_key(source).alias("_source"), F.col("target").cast("double").alias("_target"))
    queued = running_sum(rows, "_size", ["_source", "_ticket"], "_total")
    bounds = queued.groupBy("_source").agg(F.sum("_size").alias("_words"), F.max("_total").alias("_end"))
    queues = written(bounds.join(goals, "_source").withColumn("_start", F.col("_end") - F.col("_words")), "mix-queues")
    budget = queues.agg(F.sum("_target")).first()[0] or 0.0
    turns = with_groups(queued, queues, "_source").filter(F.col("_target").isNotNull()).withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    finish = (F.col("_pass") * F.col("_words") + F.col("_total") - F.col("_start")) / F.col("_target")
    served = running_sum(turns.select("_source", "_pass", "_ticket", "_size", finish.alias("_finish")), "_size", ["_finish", "_source", "_pass", "_ticket"], "_served")
    last = served.filter(F.col("_served") <= F.lit(budget)).groupBy("_source").agg(F.max(F.struct("_pass", "_ticket")).alias("_last"))
    decided = with_groups(docs.withColumn("_source", group_key(source)), written(last, "mix-cuts"), "_source")
    copies = F.coalesce(F.col("_last._pass") + (place <= F.col("_last._ticket")).cast("int"), F.lit(0))
    return decided.select(*docs.columns, copies.cast("int").alias("copies"))
