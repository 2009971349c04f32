"""Link-graph queries over a data folder (tables ``links`` and ``link_lines``).

Each function takes the session and the folder holding the Parquet tables
and returns a DataFrame.  Edges of the crawled graph are the rows of
``links`` with a resolved ``dst``; repeats and self-loops count, and the
vertices are all endpoints of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfactor.ledger import StepLedger
from rankfactor.operators import graph as G
from rankfactor.operators import ranking as R
from rankfactor.operators import reach
from rankfactor.operators.communities import communities
from rankfactor.operators.rating_log import utc_day
from rankfactor.operators.ordering import top_rows, with_position
from rankfactor.session import scratch_path, store
from rankfactor.sources.links import link_edges, malformed_link_lines as bad_link_lines, parse_link_lines, read_ranks
from rankfactor.sources.tables import link_edges_table, lines_table, set_aside, table
from rankfactor.sources.writers import write_monthly_ranks, write_ranks

# Damped power iteration defaults of the ranking job.
RESET_PROB = 0.15
MAX_ITER = 100
TOL = 1e-4


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return link_edges_table(spark, folder)


def link_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every page that is the source or target of a resolved link."""
    return G.vertices(_edges(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree of every page, 0 for pages that only receive links."""
    return G.out_degrees(_edges(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In-degree of every page that receives at least one link."""
    return G.in_degrees(_edges(spark, folder))


def dangling_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that receive links but link nowhere, with their in-degree."""
    return G.dangling_vertices(_edges(spark, folder))


def transition_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge with weight ``1 / out_degree(src)``."""
    return G.transition_weights(_edges(spark, folder))


def link_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: rows, unresolved rows, edges, distinct links, self-loops, pages, dangling pages, repeated rows."""
    links = table(spark, folder, "links").select("src", "dst", "seen_at")
    row_stats = links.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("dst").isNull(), 1)).alias("unresolved"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    ).first()
    edges = links.filter(F.col("dst").isNotNull()).select("src", "dst")
    distinct_edges = edges.groupBy("src", "dst").agg(F.lit(1)).count()
    deg = G.degrees(edges).agg(
        F.count(F.lit(1)).alias("vertices"), F.count(F.when(F.col("out_degree") == 0, 1)).alias("dangling")
    ).first()
    distinct_rows = links.groupBy("src", "dst", "seen_at").agg(F.lit(1)).count()
    rows = int(row_stats["rows"])
    values = [(
        rows, int(row_stats["unresolved"]), rows - int(row_stats["unresolved"]), int(distinct_edges),
        int(row_stats["self_loops"]), int(deg["vertices"]), int(deg["dangling"]), rows - int(distinct_rows),
    )]
    schema = "rows bigint, unresolved bigint, edges bigint, distinct_edges bigint, self_loops bigint, vertices bigint, dangling bigint, repeated_rows bigint"
    return spark.createDataFrame(values, schema)


def out_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of out-degrees over all pages, including pages with none."""
    return G.out_degrees(_edges(spark, folder)).groupBy("out_degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_linked_pages(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` pages with the most in-links, ties by id."""
    deg = G.in_degrees(_edges(spark, folder))
    out = top_rows(deg, n, F.col("in_degree").desc(), F.col("id").asc())
    return out.select("position", "id", "in_degree")


def approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct pages, from a mergeable HLL sketch (about 1% error)."""
    e = _edges(spark, folder)
    ids = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id")))
    return ids.agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)).cast("bigint").alias("pages"))


def _pagerank(spark: SparkSession, folder: str, max_iter: int = MAX_ITER, tol: float = TOL) -> R.PageRank:
    return R.pagerank(_edges(spark, folder), max_iter=max_iter, reset_prob=RESET_PROB, tol=tol)


def pagerank_links(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of every page by damped power iteration; they sum to one."""
    return _pagerank(spark, folder).ranks


def pagerank_personalized(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks as seen from the trusted pages of ``seed_pages``, to which alone the teleport share goes."""
    seeds = table(spark, folder, "seed_pages")
    return R.pagerank(_edges(spark, folder), max_iter=MAX_ITER, reset_prob=RESET_PROB, tol=TOL, seeds=seeds).ranks


def pagerank_ten_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks after exactly ten steps, without the early stop."""
    return _pagerank(spark, folder, max_iter=10, tol=0.0).ranks


def pagerank_step(spark: SparkSession, folder: str) -> DataFrame:
    """One unnormalized step from the all-ones vector: ``(id, value)``."""
    e = _edges(spark, folder)
    start = G.vertices(e).select("id", F.lit(1.0).alias("x"))
    return R.pagerank_step(G.folded_transitions(e), start, reset_prob=RESET_PROB)


def normalize_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """The one-step scores divided by their total."""
    return R.normalize_ranks(pagerank_step(spark, folder), "value")


def rank_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and mean of the final unnormalized vector, and the steps taken."""
    run = _pagerank(spark, folder).run
    summary = R.rank_summary(run.scores, "x")
    return summary.select("vertices", "total", "mean", F.lit(run.steps).cast("bigint").alias("steps"))


def rank_distance(spark: SparkSession, folder: str) -> DataFrame:
    """L1 distance between the ten-step ranking and the converged ranking."""
    return R.rank_distance(pagerank_ten_steps(spark, folder), pagerank_links(spark, folder))


def top_ranked_pages(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-ranked pages, ties by id."""
    out = top_rows(pagerank_links(spark, folder), n, F.col("rank").desc(), F.col("id").asc())
    return out.select("position", "id", "rank")


def pagerank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """One row per step: L1 change, total and mean of the unnormalized vector."""
    run = _pagerank(spark, folder).run
    schema = T.StructType([
        T.StructField("step", T.LongType()), T.StructField("l1_change", T.DoubleType()),
        T.StructField("total", T.DoubleType()), T.StructField("mean", T.DoubleType()),
    ])
    return spark.createDataFrame(run.trace, schema)


def propagate_from_in_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Damped propagation started from each page's in-degree, unnormalized."""
    e = _edges(spark, folder)
    start = G.degrees(e).select("id", F.col("in_degree").cast("double").alias("x"))
    transitions = store(G.folded_transitions(e), "transitions")
    run = R.propagate(transitions.df, start, reset_prob=RESET_PROB, max_iter=MAX_ITER, tol=TOL)
    transitions.drop()
    return run.scores.select("id", F.col("x").alias("score"))


def strongest_endorsement(spark: SparkSession, folder: str) -> DataFrame:
    """Propagation with caller-chosen callbacks: each page keeps only its strongest incoming share.

    Messages are ``x(src) / out_degree(src)``, combined with ``max`` instead
    of ``sum``; the damped update and the mean teleport are unchanged.
    """
    transitions = store(G.transition_weights(_edges(spark, folder)), "transitions")
    start = G.vertices(transitions.df).select("id", F.lit(1.0).alias("x"))
    run = R.propagate(
        transitions.df, start, reset_prob=RESET_PROB, max_iter=MAX_ITER, tol=TOL,
        message=lambda x, w: x * w, combine=F.max,
        update=lambda old, msg, teleport: F.lit(1.0 - RESET_PROB) * F.coalesce(msg, F.lit(0.0)) + teleport,
    )
    transitions.drop()
    return run.scores.select("id", F.col("x").alias("score"))


def _saved_ranks(spark: SparkSession, ranks: DataFrame, output: str) -> DataFrame:
    """Save ranks as text lines, read them back and number them: ``(position, id, rank, line)``."""
    write_ranks(ranks, f"{output}/ranks")
    return with_position(read_ranks(spark, f"{output}/ranks"), F.col("rank").desc(), F.col("id").asc())


def rank_lines_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ``(id,rank)`` lines of the ranking, saved under ``output`` (or scratch), which must not hold any yet."""
    saved = _saved_ranks(spark, pagerank_links(spark, folder), output or scratch_path(spark, "rank_lines"))
    return saved.select("position", "id", "rank", "line")


def monthly_rank_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ranking of each month's crawl, with every page's rank in the month before.

    Saves the ranks of each UTC month as text under ``ranks/month=...`` of ``output`` (or
    scratch) and notes finished steps under ``steps``: a job that was stopped goes on
    after the last one when it is started again with the same ``output``.
    """
    output = output or scratch_path(spark, "rank_history")
    day = utc_day("seen_at")
    links = table(spark, folder, "links").filter("seen_at is not null").select((F.year(day) * 12 + F.month(day) - 1).cast("long").alias("group"), "src", "dst")
    ranks = R.pagerank_by_group(links, MAX_ITER, RESET_PROB, TOL, StepLedger(spark, f"{output}/steps"))
    month = F.make_date(F.floor(F.col("group") / 12).cast("int"), (F.col("group") % 12 + 1).cast("int"), F.lit(1))
    write_monthly_ranks(ranks.select(month.alias("month"), "id", "rank"), f"{output}/ranks")
    saved = read_ranks(spark, f"{output}/ranks").select(F.col("month").cast("date").alias("month"), "id", "rank")
    before = saved.select(F.add_months("month", 1).alias("month"), "id", F.col("rank").alias("previous_rank"))
    return saved.join(before, ["month", "id"], "left")


def _parsed_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_link_lines(lines_table(spark, folder, "link_lines"))


def read_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed edges of the well-formed link lines, with their file and line."""
    return link_edges(_parsed_link_lines(spark, folder))


def malformed_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Link lines that are not two 64-bit integer ids."""
    return bad_link_lines(_parsed_link_lines(spark, folder))


def link_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per link file: lines, well-formed edges, malformed lines, self-loops and distinct edges."""
    parsed = _parsed_link_lines(spark, folder)
    per_file = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("well_formed"), 1)).alias("edges"),
        F.count(F.when(F.col("well_formed") & (F.col("src") == F.col("dst")), 1)).alias("self_loops"),
    )
    distinct = (parsed.filter("well_formed").groupBy("path", "src", "dst").agg(F.lit(1))
                .groupBy(F.col("path").alias("_p")).agg(F.count(F.lit(1)).alias("distinct_edges")))
    j = per_file.join(distinct, per_file["path"] == distinct["_p"], "left")
    return j.select(
        "path", "lines", "edges", (F.col("lines") - F.col("edges")).alias("malformed"), "self_loops",
        F.coalesce(F.col("distinct_edges"), F.lit(0)).cast("bigint").alias("distinct_edges"),
    )


def link_lines_pagerank_ten_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Ten damped steps over the edges parsed from the link lines."""
    edges = read_link_lines(spark, folder).select("src", "dst")
    return R.pagerank(edges, max_iter=10, reset_prob=RESET_PROB, tol=0.0).ranks


def rank_pages_from_link_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The ranking job over the link lines: ``(id, rank, position)``, highest first.

    Saves ``ranks`` as text and the malformed lines as ``rejects`` under ``output`` (or scratch).
    """
    output = output or scratch_path(spark, "page_ranks")
    parsed = _parsed_link_lines(spark, folder)
    set_aside(bad_link_lines(parsed), output)
    ranks = R.pagerank(link_edges(parsed).select("src", "dst"), max_iter=MAX_ITER, reset_prob=RESET_PROB, tol=TOL).ranks
    return _saved_ranks(spark, ranks, output).select("id", "rank", "position")


def rank_deciles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Deciles of the rank distribution from a quantile summary (0.1% rank error)."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return _quantiles(pagerank_links(spark, folder), "rank", qs, "rank_value", "double")


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and upper quantiles of out-degree from a quantile summary (0.1% rank error)."""
    return _quantiles(out_degrees(spark, folder), "out_degree", [0.5, 0.9, 0.99, 0.999], "out_degree", "bigint")


def _quantiles(df: DataFrame, col: str, qs: list[float], name: str, dtype: str) -> DataFrame:
    est = df.agg(F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), 1000).alias("_v"))
    rows = est.select(F.posexplode("_v").alias("_i", "_x"))
    q_of = F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1)
    return rows.select(q_of.alias("q"), F.col("_x").cast(dtype).alias(name))


def incoming_transition_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbor aggregation: per page, the sum of ``1 / out_degree`` over its in-links."""
    e = _edges(spark, folder)
    state = G.out_degrees(e).select("id", F.col("out_degree").cast("double").alias("value"))
    return G.aggregate_neighbors(e, state, lambda t: F.lit(1.0) / F.col("src_value"), to="dst", agg="sum", sides=("src",))


def damped_incoming_mass(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex update: every page gets ``0.85 * incoming mass + 0.15``, pages without in-links 0.15."""
    e = _edges(spark, folder)
    state = G.vertices(e, F.lit(1.0))
    msgs = incoming_transition_mass(spark, folder)
    return G.update_vertices(
        state, msgs, lambda value, msg: F.lit(1.0 - RESET_PROB) * F.coalesce(msg, F.lit(0.0)) + F.lit(RESET_PROB) * value,
        missing="null",
    )


def link_bow_tie(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's strong component and whether it is in the core, leads to it or is led to by it."""
    return reach.bow_tie(_edges(spark, folder))


def seed_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How many clicks each page is away from the trusted pages of ``seed_pages``, and which is nearest."""
    return reach.click_depth(_edges(spark, folder), table(spark, folder, "seed_pages"))


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as an authority that good hubs link to and as a hub that links to good authorities."""
    return R.hubs_and_authorities(_edges(spark, folder))


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's community: pages that link more among themselves than to the rest."""
    return communities(_edges(spark, folder))
