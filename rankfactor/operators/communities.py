"""Communities of a graph: groups of vertices with more links inside than chance would give.

Vertices move to the neighbouring community that raises the modularity most.
When few still move, each community becomes one vertex of a smaller graph, and
the same goes on there.  In each sweep a random half of the vertices may move, so
that neighbours do not swap places forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.operators.graph import triplets, vertices
from rankfactor.operators.skew import heavy_keys, join_spread
from rankfactor.session import StoredTable, store

# Vertices move in at most so many sweeps before communities are joined to vertices.
SWEEPS = 8
# A sweep that moves a smaller share of the vertices is the last.
LEAST_MOVED = 0.01


def _with_volume(places: DataFrame) -> StoredTable:
    """``places (id, degree, label)`` with the summed degree of each label as ``volume``."""
    placed = store(places, "places")
    volumes = placed.df.groupBy("label").agg(F.sum("degree").alias("volume"))
    full = store(join_spread(placed.df, volumes, "label", "label", "id", {"volume": "volume"}), "communities")
    placed.drop()
    return full


def _moved(state: DataFrame, arcs: DataFrame, heavy: dict, total: float, turn: int) -> DataFrame:
    """``(id, degree, label, moved)`` after one sweep."""
    here = state.select("id", F.struct("label", "volume", "degree").alias("place"))
    met = triplets(arcs, here, value="place", heavy=heavy)
    ties = met.groupBy("src", F.col("dst_place.label").alias("to")).agg(F.sum("weight").alias("tie"), F.first("dst_place.volume").alias("volume"), F.first("src_place").alias("own"))
    # Links to the community beyond those that its size alone would bring.
    others = F.col("volume") - F.when(F.col("to") == F.col("own.label"), F.col("own.degree")).otherwise(0.0)
    ties = ties.select("src", "to", (F.col("to") == F.col("own.label")).alias("stays"), (F.col("tie") - F.col("own.degree") * others / total).alias("gain"))
    best = ties.groupBy("src").agg(F.max(F.struct("gain", (-F.col("to")).alias("to"))).alias("best"), F.max(F.when(F.col("stays"), F.col("gain"))).alias("stay"))
    joined = state.join(best, F.col("id") == F.col("src"), "left")
    stay = F.coalesce("stay", -F.col("degree") * (F.col("volume") - F.col("degree")) / total)
    moves = F.coalesce((F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0) & (F.col("best.gain") > stay + 1e-9), F.lit(False))
    return joined.select("id", "degree", F.when(moves, -F.col("best.to")).otherwise(F.col("label")).alias("label"), moves.alias("moved"))


def communities(edges: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """``(id, community, community_size)`` of every vertex of ``edges (src, dst)``, followed in both directions.

    A community is named after its smallest id.  Repeated links add weight; loops
    and links with a null end do not count, but a vertex with loops alone is a
    community of its own.
    """
    links = edges.select("src", "dst").dropna()
    both = links.filter("src <> dst").select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*")
    arcs = store(both.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")), "arcs")
    total = arcs.df.agg(F.sum("weight")).first()[0]
    pages = store(vertices(links).select("id", F.col("id").alias("label")), "pages")
    degrees = arcs.df.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree"))
    state = _with_volume(degrees.select("id", "degree", F.col("id").alias("label"))) if total else None
    turn = 0
    while state:
        heavy = {side: heavy_keys(arcs.df, side) for side in ("src", "dst")}
        merged = False
        for _ in range(sweeps):
            turn += 1
            after = store(_moved(state.df, arcs.df, heavy, total, turn), "moves")
            share = after.df.agg(F.mean(F.col("moved").cast("double"))).first()[0]
            state.drop()
            state = _with_volume(after.df.drop("moved"))
            after.drop()
            merged = merged or share > 0
            if share < LEAST_MOVED:
                break
        if not merged:
            break
        # Pages whose vertex has no links to others keep their label.
        named = join_spread(pages.df.withColumnRenamed("label", "_old"), _all_labels(pages.df, state.df), "_old", "id", "id", {"label": "label"})
        joined = triplets(arcs.df, state.df.select("id", "label"), value="label", heavy=heavy).filter("src_label <> dst_label")
        smaller = store(joined.groupBy(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).agg(F.sum("weight").alias("weight")), "arcs")
        renamed = store(named.select("id", "label"), "pages")
        joint = _with_volume(state.df.groupBy("label").agg(F.sum("degree").alias("degree")).select(F.col("label").alias("id"), "degree", "label"))
        for table in (pages, arcs, state):
            table.drop()
        pages, arcs, state = renamed, smaller, joint
    sizes = pages.df.groupBy("label").agg(F.min("id").alias("community"), F.count(F.lit(1)).alias("community_size"))
    return join_spread(pages.df, sizes, "label", "label", "id", {"community": "community", "community_size": "community_size"}).drop("label")


def _all_labels(pages: DataFrame, state: DataFrame) -> DataFrame:
    """``(id, label)`` of every vertex that pages belong to, with or without links."""
    used = pages.select(F.col("label").alias("id")).distinct()
    known = state.select(F.col("id").alias("_id"), "label")
    return used.join(known, F.col("id") == F.col("_id"), "left").select("id", F.coalesce("label", "id").alias("label"))
