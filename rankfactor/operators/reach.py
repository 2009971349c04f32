"""What can be reached along links: strong components, the bow tie, and distances from seeds.

All of these spread a smallest value along edges until nothing changes.  The
edges are stored once for each direction and stay in place; a step joins the
labels to them, keeps the least value for each vertex before the shuffle, and
writes the new labels, which are partitioned alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rankfactor.operators.graph import degrees, triplets, vertices
from rankfactor.operators.ranking import StoredEdges, sent_values, store_edges
from rankfactor.operators.skew import join_spread
from rankfactor.session import StoredTable, default_partitions, store


def _directed(edges: DataFrame, forward: bool) -> StoredEdges:
    ends = ("src", "dst") if forward else ("dst", "src")
    turned = edges.select(F.col(ends[0]).alias("src"), F.col(ends[1]).alias("dst"), F.lit(1.0).alias("weight"))
    return store_edges(turned, default_partitions(edges.sparkSession))


def spread_least(labels: DataFrame, edges: dict[str, StoredEdges], along: Callable[[Column], Column] = lambda x: x) -> StoredTable:
    """Give every vertex the least label that reaches it, in each column of ``edges`` along its own edges.

    ``labels`` is ``(id, <columns>)``.  A label turns into ``along(label)`` on each
    edge; null reaches nobody.  Returns the stored labels once a step changes none.
    """
    n, columns = default_partitions(labels.sparkSession), list(edges)
    kinds = {name: labels.schema[name].dataType for name in columns}
    state = store(labels.select("id", *columns).repartition(n, "id"), "labels", bucket_by="id", buckets=n)
    while True:
        senders = state.df.withColumnRenamed("id", "_sid")
        sent = None
        for name, graph in edges.items():
            others = [(along(F.col(c)) if c == name else F.lit(None).cast(kinds[c])).alias(f"_{c}") for c in columns]
            part = sent_values(graph, senders.filter(F.col(name).isNotNull()), *others)
            sent = part if sent is None else sent.unionByName(part)
        least = sent.groupBy("dst").agg(*[F.min(f"_{c}").alias(f"_{c}") for c in columns])
        joined = state.df.join(least, F.col("id") == F.col("dst"), "left")
        changed = Observation("changed")
        moved = [F.least(c, f"_{c}").alias(c) for c in columns]
        differs = F.lit(False)
        for c in columns:
            differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        new = joined.select("id", *moved, *[F.col(c).alias(f"_old_{c}") for c in columns]).observe(changed, F.count_if(differs).alias("n"))
        new = store(new.select("id", *columns), "labels", bucket_by="id", buckets=n)
        state.drop()
        state = new
        if not changed.get["n"]:
            return state


def strong_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every vertex: the smallest id of its strongly connected component.

    Each round spreads vertices, best linked first, forward and backward.  All
    pages of a component end with the same pair of labels, so edges between
    different pairs go.  Where both labels are one vertex, it reaches the page and
    the page reaches it: these pages are a component.  The best linked page
    settles in each round, and with it the largest component as a rule.
    """
    every = store(vertices(edges.dropna()), "vertices")
    left = store(edges.select("src", "dst").filter("src <> dst").distinct(), "links")
    settled: list[StoredTable] = []
    while left.df.limit(1).count():
        linked = F.least("out_degree", "in_degree")
        start = degrees(left.df).select("id", F.struct((-linked).alias("rank"), F.col("id").alias("page")).alias("down")).withColumn("up", F.col("down"))
        graphs = {"down": _directed(left.df, True), "up": _directed(left.df, False)}
        labels = spread_least(start, graphs)
        found = labels.df.filter("down = up").select("id", F.col("down.page").alias("page"))
        settled.append(store(found, "components"))
        open_ = labels.df.select("id", F.when(F.col("down") != F.col("up"), F.struct("down", "up")).alias("pair"))
        inside = triplets(left.df, open_, value="pair").filter("src_pair = dst_pair").select("src", "dst")
        rest = store(inside, "links")
        for table in (labels, left, *graphs.values()):
            table.drop()
        left = rest
    left.drop()
    if not settled:
        return every.df.select("id", F.col("id").alias("component"))
    pages = settled[0].df
    for table in settled[1:]:
        pages = pages.unionByName(table.df)
    smallest = pages.groupBy("page").agg(F.min("id").alias("component"))
    known = join_spread(pages, smallest, "page", "page", "id", {"component": "component"}).select(F.col("id").alias("_id"), "component")
    return every.df.join(known, F.col("id") == F.col("_id"), "left").select("id", F.coalesce("component", "id").alias("component"))


def bow_tie(edges: DataFrame) -> DataFrame:
    """``(id, component, component_size, region)`` of every vertex.

    The core is the largest strong component (ties: the one with the smallest id).
    Regions are ``core``, ``out`` for pages it reaches, ``in`` for pages that reach it
    and ``other``.  No edges: no rows.
    """
    edges = edges.select("src", "dst").dropna()
    pages = store(strong_components(edges), "components")
    sizes = store(pages.df.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "sizes")
    core = sizes.df.agg(F.max_by("component", F.struct("component_size", -F.col("component")))).first()[0]
    links = edges.filter("src <> dst").distinct()
    mark = F.when(F.col("component") == F.lit(core), 1)
    graphs = {"reached": _directed(links, True), "reaches": _directed(links, False)}
    marks = spread_least(pages.df.select("id", mark.alias("reached"), mark.alias("reaches")), graphs)
    region = F.when(F.col("reached").isNotNull() & F.col("reaches").isNotNull(), "core").when(F.col("reached").isNotNull(), "out")
    regions = marks.df.select(F.col("id").alias("_id"), region.when(F.col("reaches").isNotNull(), "in").otherwise("other").alias("region"))
    sized = join_spread(pages.df, sizes.df, "component", "component", "id", {"component_size": "component_size"})
    out = store(sized.join(regions, F.col("id") == F.col("_id")).select("id", "component", "component_size", "region"), "bow_tie")
    for table in (pages, sizes, marks, *graphs.values()):
        table.drop()
    return out.df


def click_depth(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(id, depth, seed)``: how many links each vertex is away from the nearest of ``seeds (id)``.

    Ties go to the smallest seed; both are null for vertices that no seed leads
    to.  Repeated seeds and those that are no vertices change nothing.
    """
    edges = edges.select("src", "dst").dropna()
    marks = seeds.select(F.col("id").alias("_seed")).distinct()
    start = vertices(edges).join(marks, F.col("id") == F.col("_seed"), "left")
    start = start.select("id", F.when(F.col("_seed").isNotNull(), F.struct(F.lit(0).cast("long").alias("depth"), F.col("_seed").alias("seed"))).alias("near"))
    graph = _directed(edges.filter("src <> dst").distinct(), True)
    found = spread_least(start, {"near": graph}, lambda x: F.struct((x["depth"] + 1).alias("depth"), x["seed"].alias("seed")))
    graph.drop()
    return found.df.select("id", "near.depth", "near.seed")
