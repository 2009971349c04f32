"""Graph tables over an edge list.

A graph is an edge table ``(src, dst[, weight])`` whose rows form a bag:
repeated edges and self-loops count.  The vertex set is every endpoint.
These operators are the table-level forms of the usual graph primitives:
vertex listing, degrees, endpoint attachment (triplets), neighbor
aggregation and vertex update.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.functions.vectors import sum_vectors
from rankfactor.operators.skew import heavy_keys, join_spread


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    """``(id, out, inc)``: one row per edge end, 1 marking the side it is on."""
    out_side = edges.select(F.col("src").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("inc"))
    in_side = edges.select(F.col("dst").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("inc"))
    return out_side.unionByName(in_side)


def vertices(edges: DataFrame, value: Column | None = None) -> DataFrame:
    """Distinct endpoints as ``id``, optionally with a starting ``value``."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    return ids if value is None else ids.select("id", value.alias("value"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every vertex, in one aggregation.

    Every edge contributes one row per endpoint, so vertices without
    out-edges get ``out_degree`` 0 without any join.
    """
    return _endpoint_rows(edges).groupBy("id").agg(
        F.sum("out").cast("bigint").alias("out_degree"), F.sum("inc").cast("bigint").alias("in_degree")
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, out_degree)`` for every vertex, 0 when it has no out-edge."""
    return degrees(edges).select("id", "out_degree")


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` for vertices with at least one in-edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """``(id, in_degree)`` of vertices that receive edges but send none."""
    d = degrees(edges)
    return d.filter((F.col("out_degree") == 0) & (F.col("in_degree") > 0)).select("id", "in_degree")


def transition_weights(edges: DataFrame) -> DataFrame:
    """One row per edge with ``weight = 1 / out_degree(src)``; any input weight is replaced."""
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    edges = edges.select("src", "dst")
    return join_spread(edges, deg, "src", "src", "dst", {"_deg": "_deg"}).select(
        "src", "dst", (F.lit(1.0) / F.col("_deg")).alias("weight")
    )


def folded_transitions(edges: DataFrame) -> DataFrame:
    """Transitions with repeated edges folded: ``(src, dst, weight = copies / out_degree)``.

    Summing ``x(src) * weight`` over these rows equals summing over the
    original bag, with fewer rows to join each step.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_copies"))
    deg = pairs.groupBy("src").agg(F.sum("_copies").alias("_deg"))
    return join_spread(pairs, deg, "src", "src", "dst", {"_deg": "_deg"}, heavy_keys(edges, "src")).select(
        "src", "dst", (F.col("_copies") / F.col("_deg")).cast("double").alias("weight")
    )


def triplets(edges: DataFrame, state: DataFrame, sides=("src", "dst"), value: str = "value", heavy: dict | None = None) -> DataFrame:
    """Edges with the endpoint values attached as ``src_<value>`` / ``dst_<value>``.

    ``state`` is ``(id, <value>)``.  Edges whose requested endpoint has no
    state row drop out (inner join).  ``heavy`` gives the heavy keys of each side
    (``skew.heavy_keys``) where the same edges are joined again and again.
    """
    heavy = heavy or {side: heavy_keys(edges, side) for side in sides}
    out = edges
    for side in sides:
        out = join_spread(out, state, side, "id", "dst" if side == "src" else "src", {f"{side}_{value}": value}, heavy[side])
    return out


_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "count": F.count,
    "mean": F.mean,
}


def aggregate_neighbors(
    edges: DataFrame,
    state: DataFrame,
    message: Callable[[DataFrame], Column],
    to: str = "dst",
    agg: str | Callable[[Column], Column] = "sum",
    dim: int | None = None,
    value: str = "value",
    sides=("src", "dst"),
) -> DataFrame:
    """Evaluate ``message`` per edge and combine it at the ``to`` endpoint.

    ``message`` receives the triplet frame (edge columns plus
    ``src_<value>``/``dst_<value>``) and returns a Column; a null message
    sends nothing.  For vector messages give ``dim`` and the vectors are
    summed component by component.  Vertices that receive nothing get no
    row.  Output: ``(id, msg)``.
    """
    t = triplets(edges, state, sides=sides, value=value)
    # Null messages are dropped after the aggregate, not by a filter: a filter
    # on the message could be pushed below the join and evaluate it for
    # vertices that send nothing.
    t = t.select(F.col(to).alias("id"), message(t).alias("_msg"))
    fn = _AGGREGATES[agg] if isinstance(agg, str) else agg
    combined = sum_vectors(lambda i: F.col("_msg")[i], dim) if dim is not None else fn(F.col("_msg"))
    g = t.groupBy("id").agg(combined.alias("msg"), F.count("_msg").alias("_sent"))
    return g.filter(F.col("_sent") > 0).select("id", "msg")


def exchange(
    edges: DataFrame,
    state: DataFrame,
    to_dst: Callable[[Column, Column], Column] | None = None,
    to_src: Callable[[Column, Column], Column] | None = None,
    combine: Callable[[Column], Column] = F.sum,
    value: str = "value",
    heavy: dict | None = None,
) -> DataFrame:
    """One round of messages that see both ends of their edge and may go to either: ``(id, msg)``.

    ``to_dst`` and ``to_src`` take the values of ``src`` and ``dst`` and may use the
    edge's own columns; a null message sends nothing.  What a vertex receives,
    from both directions together, is merged by ``combine``.  Vertices that
    receive nothing get no row.
    """
    t = triplets(edges, state, value=value, heavy=heavy)
    ends = F.col(f"src_{value}"), F.col(f"dst_{value}")
    sent = [F.struct(F.col(end).alias("id"), fn(*ends).alias("_msg")) for end, fn in (("dst", to_dst), ("src", to_src)) if fn]
    received = t.select(F.explode(F.array(*sent)).alias("_sent")).select("_sent.*").groupBy("id")
    return received.agg(combine(F.col("_msg")).alias("msg"), F.count("_msg").alias("_n")).filter(F.col("_n") > 0).select("id", "msg")


def update_vertices(
    state: DataFrame,
    messages: DataFrame,
    update: Callable[[Column, Column], Column],
    missing: str = "keep",
    value: str = "value",
) -> DataFrame:
    """Merge ``messages (id, msg)`` into ``state (id, <value>)``.

    ``missing="keep"`` leaves vertices without a message unchanged;
    ``missing="null"`` calls ``update`` with a null message for them.
    """
    if missing not in ("keep", "null"):
        raise ValueError("missing must be 'keep' or 'null'")
    m = messages.select(F.col("id").alias("_mid"), F.col("msg").alias("_msg"))
    j = state.join(m, state["id"] == m["_mid"], "left")
    new = update(F.col(value), F.col("_msg"))
    if missing == "keep":
        new = F.when(F.col("_mid").isNull(), F.col(value)).otherwise(new)
    others = [c for c in state.columns if c not in ("id", value)]
    return j.select("id", *others, new.alias(value))
