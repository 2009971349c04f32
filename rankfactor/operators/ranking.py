"""Link analysis: damped score propagation and PageRank.

With teleport probability ``p`` and N vertices, one step of the recurrence is

    x'(v) = (1 - p) * sum over edges u->v of x(u) * w(u, v)  +  p * sum(x) / N

with ``w(u, v) = 1 / out_degree(u)`` for PageRank.  Rank held by a vertex
without out-edges is *not* handed back: it is simply lost, and the teleport
share uses the current, shrinking mean.  The loop stops after the first step
whose L1 change ``sum |x' - x|`` is below ``tol``, or after ``max_iter``
steps; PageRank then divides by the total once.

The recurrence itself runs over packed blocks of vertices and links
(``operators.packed``).  With messages, sums or updates of the caller's own, one
step is planned like this (see :func:`propagate`):

* the transition table is written once, bucketed by ``src``, and the score
  table is kept bucketed by ``id`` with the same width, so joining scores to
  edges moves neither table;
* sources with very many out-edges are split off (``operators.skew``): their
  edges are spread evenly and meet a broadcast copy of the few hot scores;
* messages are summed per target with map-side partial sums, then joined
  back to the score table, which is co-partitioned with them;
* the new score table keeps the old value in the same row, so the L1 change
  and the new total come from one aggregate, the only value read back by
  the driver each step;
* every step writes its score table bucketed by ``id`` to the shared
  checkpoint folder; the next step reads it back, so lineage stays one step
  long and the bucketing tells the planner the table is already partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rankfactor.ledger import StepLedger
from rankfactor.operators.graph import exchange, folded_transitions, vertices
from rankfactor.operators.packed import ROUNDING, block_count, damped_step, only_scaled, pack_graph, packed_scores, steps_taken, unpacked
from rankfactor.operators.skew import MIN_HOT_ROWS, flag_hot, heavy_keys, hot_keys, hot_threshold
from rankfactor.session import StoredTable, default_partitions, store

MessageFn = Callable[[Column, Column], Column]
UpdateFn = Callable[[Column, Column, Column], Column]

# Steps of the damped recurrence between two writes of the scores; with a ledger each step is written.
STEPS_PER_JOB = 10


class RankLostError(ArithmeticError):
    """The score vector's total reached zero, so ranks cannot be normalized."""


@dataclass
class Propagation:
    """Result of a propagation run.

    ``scores`` is ``(id, x)``, the last unnormalized vector; ``trace`` holds
    one ``(step, l1_change, total, mean)`` tuple per step taken.
    """

    scores: DataFrame
    vertices: int
    steps: int
    total: float | None
    trace: list[tuple[int, float, float, float]] = field(default_factory=list)
    stored: StoredTable | None = None

    def drop(self) -> None:
        """Delete the stored score table once the caller is done with ``scores``."""
        if self.stored is not None:
            self.stored.drop()


@dataclass
class StoredEdges:
    """Edges stored for sending values from their sources, step after step."""

    cold: StoredTable  # transitions of ordinary sources, bucketed by src
    hot: StoredTable | None  # transitions of hot sources, spread evenly
    hot_ids: StoredTable | None  # the hot sources (at most 2 * partitions rows)
    partitions: int

    def drop(self) -> None:
        for t in (self.cold, self.hot, self.hot_ids):
            if t is not None:
                t.drop()


def store_edges(transitions: DataFrame, partitions: int, hot_rows: int = MIN_HOT_ROWS) -> StoredEdges:
    """Store ``transitions (src, dst, weight)`` by source, those of hot sources apart."""
    t = transitions.select("src", "dst", "weight")
    per_src = t.groupBy("src").agg(F.count(F.lit(1)).alias("_rows"))
    stats = per_src.agg(F.sum("_rows").alias("rows"), F.max("_rows").alias("top")).first()
    threshold = hot_threshold(int(stats["rows"] or 0), partitions, hot_rows)
    if (stats["top"] or 0) < threshold:
        cold = store(t.repartition(partitions, "src"), "edges", bucket_by="src", buckets=partitions)
        return StoredEdges(cold, None, None, partitions)
    hot_ids = store(hot_keys(per_src, "src", "_rows", threshold).coalesce(1), "hot_sources")
    flagged = flag_hot(t, "src", hot_ids.df, "_hot")
    cold = store(flagged.filter(~F.col("_hot")).drop("_hot").repartition(partitions, "src"),
                 "edges", bucket_by="src", buckets=partitions)
    hot = store(flagged.filter(F.col("_hot")).drop("_hot").repartition(partitions), "hot_edges")
    return StoredEdges(cold, hot, hot_ids, partitions)


def _default_message(x: Column, weight: Column) -> Column:
    return x * weight


def _damped_update(reset_prob: float) -> UpdateFn:
    def update(x_old: Column, msg: Column, teleport: Column) -> Column:
        return F.lit(1.0 - reset_prob) * F.coalesce(msg, F.lit(0.0)) + teleport

    return update


def sent_values(graph: StoredEdges, state: DataFrame, *values: Column) -> DataFrame:
    """``dst`` and what each edge carries there.

    ``values`` are expressions over the edge's ``weight`` and the columns of its
    source's row in ``state``, whose key is ``_sid``.
    """
    edges = graph.cold.df
    sent = edges.join(state, edges["src"] == state["_sid"]).select("dst", *values)
    if graph.hot is None:
        return sent
    hot_ids, hot_edges = graph.hot_ids.df, graph.hot.df
    hot_state = state.join(F.broadcast(hot_ids), state["_sid"] == hot_ids["hot_id"], "left_semi")
    return sent.unionByName(hot_edges.join(F.broadcast(hot_state), hot_edges["src"] == hot_state["_sid"]).select("dst", *values))


def _messages(graph: StoredEdges, state: DataFrame, message: MessageFn, combine: Callable[[Column], Column]) -> DataFrame:
    """``(id, msg)``: what each vertex receives along its in-edges."""
    s = state.select(F.col("id").alias("_sid"), F.col("x").alias("_sx"))
    sent = sent_values(graph, s, message(F.col("_sx"), F.col("weight")).alias("_m"))
    return sent.filter(F.col("_m").isNotNull()).groupBy(F.col("dst").alias("id")).agg(combine(F.col("_m")).alias("msg"))


def _updated(state: DataFrame, messages: DataFrame, teleport: Column, update: UpdateFn) -> DataFrame:
    """``(id, x_old, x)`` for every vertex of ``state``."""
    msgs = messages.select(F.col("id").alias("_mid"), F.col("msg").alias("_msg"))
    joined = state.join(msgs, state["id"] == msgs["_mid"], "left")
    seeded = ["seed"] if "seed" in state.columns else []
    if seeded:
        teleport = F.when(F.col("seed"), teleport).otherwise(F.lit(0.0))
    return joined.select(
        "id", F.col("x").alias("x_old"), update(F.col("x"), F.col("_msg"), teleport).alias("x"), *seeded
    )


def propagate(
    transitions: DataFrame,
    start: DataFrame,
    reset_prob: float = 0.15,
    max_iter: int = 100,
    tol: float = 1e-4,
    message: MessageFn | None = None,
    combine: Callable[[Column], Column] = F.sum,
    update: UpdateFn | None = None,
    partitions: int | None = None,
    hot_rows: int = MIN_HOT_ROWS,
    to_dst: Callable[[Column, Column], Column] | None = None,
    to_src: Callable[[Column, Column], Column] | None = None,
    ledger: StepLedger | None = None,
) -> Propagation:
    """Spread scores from ``start (id, x)`` along ``transitions (src, dst, weight)``.

    ``message(x_src, weight)`` builds the value an edge sends (null sends
    nothing), ``combine`` merges the values a vertex receives, and
    ``update(x_old, msg, teleport)`` gives the new score, where ``msg`` is
    null for a vertex that received nothing and ``teleport`` is
    ``reset_prob * mean(x_old)``.  The defaults give the damped recurrence
    of the module docstring.  The result is not normalized.

    ``to_dst`` and ``to_src`` take the place of ``message`` where messages depend on
    both ends of an edge or go to its source (see :func:`graph.exchange`).

    With a boolean column ``seed`` in ``start`` the teleport share goes to the
    vertices where it is true, in equal parts; without any there are no scores.

    Each step writes the new score table, bucketed by id, under the
    checkpoint root and reads it back; the L1 change and total are observed
    metrics of that write, so a step is a single Spark action.  With a
    ``ledger`` a run that was stopped goes on after its last finished step.
    """
    if not 0.0 <= reset_prob <= 1.0:
        raise ValueError("reset_prob must lie in [0, 1]")
    if tol < 0:
        raise ValueError("tol must be >= 0")
    spark = start.sparkSession
    n_parts = partitions or default_partitions(spark)
    if combine is F.sum and not (message or update or to_dst or to_src):
        return _propagate_packed(transitions, start, reset_prob, max_iter, tol, partitions, ledger)
    message = message or _default_message
    update = update or _damped_update(reset_prob)

    seeded = ["seed"] if "seed" in start.columns else []
    trace: list[tuple[int, float, float, float]] = []
    job = f"propagate reset_prob={reset_prob}"
    finished = ledger.last(job) if ledger else None
    if finished:
        state, (n, shares, steps) = finished
        trace, n_parts = [tuple(s) for s in steps], state.buckets
        total = trace[-1][2]
    else:
        start_obs = Observation("start")
        receivers = F.count_if("seed") if seeded else F.count(F.lit(1))
        state = store(
            start.select("id", F.col("x").cast("double").alias("x"), *seeded).repartition(n_parts, "id")
            .observe(start_obs, F.count(F.lit(1)).alias("n"), F.sum("x").alias("total"), receivers.alias("receivers")),
            "scores", bucket_by="id", buckets=n_parts,
        )
        n, total, shares = (start_obs.get[x] for x in ("n", "total", "receivers"))
    if not shares:
        return Propagation(state.df.select("id", "x").limit(0), n, 0, None, [], state)
    if to_dst or to_src:
        graph = store(transitions, "edges")
        heavy = {side: heavy_keys(graph.df, side, n_parts) for side in ("src", "dst")}
    else:
        graph = store_edges(transitions, n_parts, hot_rows)

    def received(scores: DataFrame) -> DataFrame:
        if to_dst or to_src:
            return exchange(graph.df, scores, to_dst, to_src, combine, value="x", heavy=heavy)
        return _messages(graph, scores, message, combine)

    try:
        for step in range(len(trace) + 1, max_iter + 1):
            if trace and trace[-1][1] < tol:
                break
            teleport = F.lit(reset_prob * (total / shares))
            obs = Observation(f"step{step}")
            nxt = _updated(state.df, received(state.df), teleport, update).observe(
                obs, F.sum(F.abs(F.col("x") - F.col("x_old"))).alias("l1"), F.sum("x").alias("total")
            )
            new = store(nxt.select("id", "x", *seeded), "scores", bucket_by="id", buckets=n_parts)
            l1, total = float(obs.get["l1"]), float(obs.get["total"])
            trace.append((step, l1, total, total / n))
            if ledger:
                ledger.finish(job, step, new, (n, shares, trace))
            state.drop()
            state = new
    finally:
        graph.drop()
    state.keep_files = state.keep_files or ledger is not None
    return Propagation(state.df.select("id", "x"), n, len(trace), total, trace, state)


def _propagate_packed(
    transitions: DataFrame, start: DataFrame, reset_prob: float, max_iter: int, tol: float, partitions: int | None, ledger: StepLedger | None
) -> Propagation:
    """:func:`propagate` by the damped recurrence itself, over packed blocks (``operators.packed``)."""
    seed = F.coalesce("seed", F.lit(False)) if "seed" in start.columns else F.lit(True)
    begun = store(start.select("id", F.coalesce(F.col("x").cast("double"), F.lit(0.0)).alias("x"), seed.alias("seed")), "start")
    n, total, shares = begun.df.agg(F.count(F.lit(1)), F.sum("x"), F.count_if("seed")).first()
    if not shares:
        return Propagation(begun.df.select("id", "x").limit(0), n, 0, None, [], begun)
    trace: list[tuple[int, float, float, float]] = []
    job = f"propagate in blocks with ratios reset_prob={reset_prob}"
    finished = ledger.last(job) if ledger else None
    if finished:
        state, steps = finished
        trace = [tuple(s) for s in steps]
        total = trace[-1][2]
    graph = pack_graph(transitions, begun.df, state.buckets if finished else block_count(start, n, partitions))
    begun.drop()
    scale = 1.0
    try:
        state = state if finished else packed_scores(graph)
        while len(trace) < max_iter and not (trace and trace[-1][1] < tol):
            steps = 1 if ledger else min(STEPS_PER_JOB, max_iter - len(trace))
            new = store(damped_step(graph, state.df, reset_prob, reset_prob * total / shares, tol, steps), "scores", bucket_by="block", buckets=graph.blocks)
            for l1, total in steps_taken(new.df):
                trace.append((len(trace) + 1, l1, total, total / n))
            if ledger:
                ledger.finish(job, len(trace), new, trace)
            state.drop()
            state = new
            totals = [t for _, _, t, _ in trace[-3:]]
            factors = [b / a for a, b in zip(totals, totals[1:]) if a]
            if len(factors) == 2 and abs(factors[1] - factors[0]) <= ROUNDING and only_scaled(state.df, factors[1]):
                # No later step needs the links: each multiplies scores, change and total by the same factor.
                while len(trace) < max_iter and trace[-1][1] >= tol:
                    step, l1, total, _ = trace[-1]
                    scale, total = scale * factors[1], total * factors[1]
                    trace.append((step + 1, l1 * factors[1], total, total / n))
                break
        scores = store(unpacked(graph, state.df).select("id", (F.col("x") * scale).alias("x")), "scores")
        state.keep_files = state.keep_files or ledger is not None
        state.drop()
    finally:
        graph.drop()
    return Propagation(scores.df, n, len(trace), total, trace, scores)


@dataclass
class PageRank:
    """``ranks (id, rank)`` sum to 1; ``run`` is the underlying propagation."""

    ranks: DataFrame
    run: Propagation


def pagerank(
    edges: DataFrame,
    max_iter: int = 100,
    reset_prob: float = 0.15,
    tol: float = 1e-4,
    vertex_ids: DataFrame | None = None,
    seeds: DataFrame | None = None,
    partitions: int | None = None,
    hot_rows: int = MIN_HOT_ROWS,
    ledger: StepLedger | None = None,
) -> PageRank:
    """PageRank by damped power iteration from the all-ones vector.

    ``edges`` is ``(src, dst)``; repeats add weight, self-loops count and
    edges with a null end do not.  ``vertex_ids (id)`` may add vertices that are on no edge.  An empty
    graph gives an empty table.

    ``seeds (id)`` makes the ranking personal: it starts from these vertices and
    teleports to them alone, so what they do not lead to has rank 0.  Repeats
    and ids that are no vertices do not count; without any seed no row returns.

    With a ``ledger`` a run that was stopped goes on after its last finished step.
    """
    # The input is read once: every later pass works from the stored transitions.
    transitions = store(folded_transitions(edges.select("src", "dst").dropna()), "transitions")
    try:
        verts = vertices(transitions.df)
        if vertex_ids is not None:
            verts = verts.unionByName(vertex_ids.select("id")).distinct()
        start = verts.select("id", F.lit(1.0).alias("x"))
        if seeds is not None:
            marks = seeds.select(F.col("id").alias("_seed")).distinct()
            start = verts.join(marks, F.col("id") == F.col("_seed"), "left").select("id", F.col("_seed").isNotNull().alias("seed"))
            start = start.withColumn("x", F.col("seed").cast("double"))
        run = propagate(
            transitions.df, start,
            reset_prob=reset_prob, max_iter=max_iter, tol=tol, partitions=partitions, hot_rows=hot_rows, ledger=ledger,
        )
    finally:
        transitions.drop()
    return PageRank(normalize_ranks(run.scores, "x", total=run.total), run)


def pagerank_by_group(edges: DataFrame, max_iter: int = 100, reset_prob: float = 0.15, tol: float = 1e-4, ledger: StepLedger | None = None) -> DataFrame:
    """``(group, id, rank)``: :func:`pagerank` of many graphs at once, each on its own.

    ``edges`` is ``(group, src, dst)`` with 64-bit integers; rows with a null do not
    count.  All graphs take their steps together, and each stops by its own change;
    so the number of steps is that of the slowest graph.  The driver holds a few
    figures for each group, of which there should be thousands at most.
    """
    spark = edges.sparkSession
    n = default_partitions(spark)
    page = {end: F.struct("group", F.col(end).alias("id")).alias(end) for end in ("src", "dst")}
    links = edges.select("group", "src", "dst").dropna().select(page["src"], page["dst"])
    links = store(links.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")), "links")
    graph = store_edges(links.df, n)
    job = f"pagerank_by_group reset_prob={reset_prob} tol={tol}"
    finished = ledger.last(job) if ledger else None
    if finished:
        state, (done, groups) = finished
    else:
        ends = links.df.select(F.col("src").alias("id"), "weight").unionByName(links.df.select(F.col("dst").alias("id"), F.lit(0.0).alias("weight")))
        pages = ends.groupBy("id").agg(F.sum("weight").alias("out_degree")).select("id", "out_degree", F.lit(1.0).alias("old_x"), F.lit(1.0).alias("x"))
        state, done = store(pages.repartition(n, "id"), "scores", bucket_by="id", buckets=n), 0
        # group, vertices, total, and whether it still moves
        groups = [(r["group"], r["count"], float(r["count"]), True) for r in state.df.groupBy("id.group").count().collect()]
    for step in range(done + 1, max_iter + 1):
        moving = {g: reset_prob * total / size for g, size, total, moves in groups if moves}
        if not moving:
            break
        shares = F.map_from_arrays(F.lit(list(moving)).cast("array<bigint>"), F.lit(list(moving.values())))
        now = state.df.withColumn("_teleport", F.try_element_at(shares, F.col("id.group")))
        senders = now.filter("_teleport is not null and out_degree > 0").select(F.col("id").alias("_sid"), (F.col("x") / F.col("out_degree")).alias("_share"))
        sums = sent_values(graph, senders, (F.col("_share") * F.col("weight")).alias("_m")).groupBy("dst").agg(F.sum("_m").alias("_sum"))
        x = F.lit(1.0 - reset_prob) * F.coalesce("_sum", F.lit(0.0)) + F.col("_teleport")
        new = now.join(sums, F.col("id") == F.col("dst"), "left").select("id", "out_degree", F.col("x").alias("old_x"), F.coalesce(x, F.col("x")).alias("x"))
        new = store(new, "scores", bucket_by="id", buckets=n)
        figures = new.df.groupBy("id.group").agg(F.count(F.lit(1)), F.sum("x"), F.sum(F.abs(F.col("x") - F.col("old_x")))).collect()
        groups = [(g, size, total, change >= tol) for g, size, total, change in figures]
        if ledger:
            ledger.finish(job, step, new, (step, groups))
        state.drop()
        state = new
    links.drop()
    graph.drop()
    state.keep_files = state.keep_files or ledger is not None
    totals = F.broadcast(spark.createDataFrame([(g, total) for g, _, total, _ in groups], "_group long, _total double"))
    return state.df.join(totals, F.col("id.group") == F.col("_group")).select("id.group", "id.id", (F.col("x") / F.col("_total")).alias("rank"))


def pagerank_step(
    transitions: DataFrame,
    scores: DataFrame,
    reset_prob: float = 0.15,
    partitions: int | None = None,
    hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """One unnormalized step from ``scores (id, x)``: ``(id, value)``.

    A vertex with no in-edges gets the teleport share only.
    """
    n_parts = partitions or default_partitions(scores.sparkSession)
    agg = scores.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("t")).first()
    if not agg["n"]:
        return scores.select("id", F.col("x").alias("value")).limit(0)
    graph = store_edges(transitions, n_parts, hot_rows)
    state = scores.select("id", F.col("x").cast("double").alias("x")).repartition(n_parts, "id")
    teleport = F.lit(reset_prob * agg["t"] / agg["n"])
    out = _updated(state, _messages(graph, state, _default_message, F.sum), teleport, _damped_update(reset_prob))
    return out.select("id", F.col("x").alias("value"))


def hubs_and_authorities(edges: DataFrame, max_iter: int = 100, tol: float = 1e-4) -> DataFrame:
    """``(id, authority, hub)``: an authority is linked to by good hubs, a hub links to good authorities.

    Both start equal for all vertices.  A step sums the hubs of the pages that
    link to each page, then the new authorities of the pages it links to, each
    divided by its total.  It stops after the first step that changes both by
    less than ``tol`` together.  Repeated edges add weight, self-loops count, and
    edges with a null end do not.  No edges: no rows.
    """
    spark = edges.sparkSession
    n = default_partitions(spark)
    links = edges.select("src", "dst").dropna().groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    links = store(links, "links")
    back = links.df.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    to_dst, to_src = store_edges(links.df, n), store_edges(back, n)
    pages = vertices(links.df)
    size = pages.count()
    even = F.lit(1.0 / max(size, 1))
    # "authority" and "hub" hold the sums; a step divides by the totals of the step before.
    state = store(pages.select("id", even.alias("authority"), even.alias("hub")).repartition(n, "id"), "scores", bucket_by="id", buckets=n)
    totals = (1.0, 1.0)

    def received(graph: StoredEdges, scores: DataFrame, value: str, name: str) -> DataFrame:
        sent = sent_values(graph, scores.select(F.col("id").alias("_sid"), value), (F.col(value) * F.col("weight")).alias("_m"))
        sums = sent.groupBy("dst").agg(F.sum("_m").alias("_sum"))
        return scores.join(sums, F.col("id") == F.col("dst"), "left").select(*scores.columns, F.coalesce("_sum", F.lit(0.0)).alias(name))

    for _ in range(max_iter if size else 0):
        old = state.df.select("id", (F.col("authority") / totals[0]).alias("old_authority"), (F.col("hub") / totals[1]).alias("old_hub"))
        new = received(to_src, received(to_dst, old, "old_hub", "authority"), "authority", "hub")
        seen = Observation("totals")
        new = store(new.observe(seen, F.sum("authority").alias("authority"), F.sum("hub").alias("hub")), "scores", bucket_by="id", buckets=n)
        state.drop()
        state, totals = new, (seen.get["authority"], seen.get["hub"])
        moved = [F.sum(F.abs(F.col(c) / total - F.col(f"old_{c}"))) for c, total in zip(("authority", "hub"), totals)]
        if state.df.agg(moved[0] + moved[1]).first()[0] < tol:
            break
    for t in (links, to_dst, to_src):
        t.drop()
    return state.df.select("id", (F.col("authority") / totals[0]).alias("authority"), (F.col("hub") / totals[1]).alias("hub"))


def normalize_ranks(scores: DataFrame, value: str = "value", total: float | None = None) -> DataFrame:
    """``(id, rank)`` with ``rank = value / sum(value)``.

    The total is one number, read back once and applied as a literal.
    """
    if total is None:
        total = scores.agg(F.sum(value)).first()[0]
    if total is None:
        return scores.select("id", F.col(value).alias("rank"))
    if total == 0:
        raise RankLostError("total score is 0; the ranks cannot be normalized")
    return scores.select("id", (F.col(value) / F.lit(float(total))).alias("rank"))


def rank_summary(scores: DataFrame, value: str = "x") -> DataFrame:
    """One row: ``vertices``, ``total`` and ``mean`` of a score vector."""
    return scores.agg(
        F.count(F.lit(1)).alias("vertices"), F.sum(value).alias("total"), F.mean(value).alias("mean")
    )


def rank_distance(new: DataFrame, old: DataFrame, value: str = "rank") -> DataFrame:
    """One row: ``vertices`` shared by both tables and the L1 ``distance`` over them."""
    a = new.select("id", F.col(value).alias("_a"))
    b = old.select(F.col("id").alias("_bid"), F.col(value).alias("_b"))
    j = a.join(b, a["id"] == b["_bid"])
    return j.agg(
        F.count(F.lit(1)).alias("vertices"), F.sum(F.abs(F.col("_a") - F.col("_b"))).alias("distance")
    )


def order_ranks(ranks: DataFrame) -> DataFrame:
    """Ranks highest first, ties broken by id."""
    return ranks.orderBy(F.col("rank").desc(), F.col("id").asc())
