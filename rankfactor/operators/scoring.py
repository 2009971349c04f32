"""Scoring a factor model: predictions, residuals, error summaries, recommendations.

A model is ``(id, side, features)``: user vectors (side ``W``, positive ids)
and item vectors (side ``H``, negative ids).  Cells are scored by joining
their two ids to the model as typed integers; a cell with an id that has no
vector drops out.  Residuals here are **predicted minus actual**.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.functions.vectors import dot
from rankfactor.operators.skew import heavy_keys, join_spread

# Vectors of each side that one task scores against each other.
BLOCK_ROWS = 4096


def with_vectors(cells: DataFrame, model: DataFrame) -> DataFrame:
    """Cells with ``src_features`` and ``dst_features`` attached (inner joins).

    One item can hold a large share of all cells, so the cells of an id spread
    over several tasks.
    """
    heavy = {side: heavy_keys(cells, side) for side in ("src", "dst")}
    t = join_spread(cells, model, "src", "id", "dst", {"src_features": "features"}, heavy["src"])
    return join_spread(t, model, "dst", "id", "src", {"dst_features": "features"}, heavy["dst"])


def residuals(cells: DataFrame, model: DataFrame, k: int = 20) -> DataFrame:
    """Cells with ``prediction = w.h`` and ``residual = prediction - weight``."""
    t = with_vectors(cells, model)
    pred = dot("src_features", "dst_features", k)
    t = t.select(*cells.columns, pred.alias("prediction"))
    return t.withColumn("residual", F.col("prediction") - F.col("weight"))


def error_summary(res: DataFrame, scale: float = 1.0, count: int | None = None) -> DataFrame:
    """One row: ``n, sum_residual, rmse, signed_root, max_residual, min_residual``.

    ``rmse = scale * sqrt(mean(r^2))``; ``signed_root = scale * sqrt(sum(r) /
    (count or n))``, null when the sum is negative.  With no rows ``n`` is 0
    and the rest are null.
    """
    agg = res.agg(
        F.count(F.lit(1)).alias("n"), F.sum("residual").alias("sum_residual"),
        F.mean(F.col("residual") * F.col("residual")).alias("_ms"),
        F.max("residual").alias("max_residual"), F.min("residual").alias("min_residual"),
    )
    denom = F.lit(float(count)) if count else F.col("n").cast("double")
    signed = F.when(F.col("sum_residual") >= 0, F.lit(scale) * F.sqrt(F.col("sum_residual") / denom))
    return agg.select(
        "n", "sum_residual", (F.lit(scale) * F.sqrt("_ms")).alias("rmse"), signed.alias("signed_root"),
        "max_residual", "min_residual",
    )


def reconstruct(model: DataFrame, k: int = 20) -> DataFrame:
    """``(src, dst, prediction)`` for every pair of a W vector and an H vector.

    The output is the full user-by-item product, so its size is quadratic by
    definition; it is meant for exporting a model, not for scoring cells.
    """
    w = model.filter(F.col("side") == "W").select(F.col("id").alias("src"), F.col("features").alias("_w"))
    h = model.filter(F.col("side") == "H").select(F.col("id").alias("dst"), F.col("features").alias("_h"))
    return w.crossJoin(h).select("src", "dst", dot("_w", "_h", k).alias("prediction"))


def best_partners(left: DataFrame, right: DataFrame, barred: DataFrame, n: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every ``left`` vector the ``n`` ``right`` vectors with the highest inner product: ``(src, position, dst, score)``.

    ``left`` and ``right`` are ``(id, features)`` and ``barred (src, dst)`` lists pairs
    that do not count.  Ties go to the larger id.  Vectors are dealt into blocks
    of about ``block_rows``; a task scores one block of each side, leaves out the
    barred pairs between them and passes on ``n`` rows for each left vector.
    """
    rows, columns = (max(1, math.ceil(side.count() / block_rows)) for side in (left, right))

    def block(name: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = left.select(block("id", rows).alias("row"), every(columns).alias("column"), F.col("id").alias("src"), F.lit(None).cast("long").alias("dst"), "features")
    without = barred.select("src", "dst").distinct().select(block("src", rows).alias("row"), block("dst", columns).alias("column"), "src", "dst", F.lit(None).cast("array<double>").alias("features"))
    offered = right.select(every(rows).alias("row"), block("id", columns).alias("column"), "id", "features")

    def score(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        vectors, pairs = ours.filter(pc.is_valid(ours["features"])).sort_by("src"), ours.filter(pc.is_null(ours["features"]))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if vectors.num_rows and theirs.num_rows:
            theirs = theirs.sort_by([("id", "descending")])
            ids, others = vectors["src"].to_numpy(), theirs["id"].to_numpy()
            w = np.stack(vectors["features"].to_numpy())
            h = np.stack(theirs["features"].to_numpy())
            a, b = pairs["src"].to_numpy(), pairs["dst"].to_numpy()
            known = np.isin(a, ids) & np.isin(b, others)
            a, b = np.searchsorted(ids, a[known]), len(others) - 1 - np.searchsorted(others[::-1], b[known])
            for start in range(0, len(ids), 256):
                part = w[start : start + 256]
                scores = np.zeros((len(part), len(others)))
                for x, y in zip(part.T, h.T):  # term by term, so that equal vectors get equal scores
                    scores += x[:, None] * y
                here = (a >= start) & (a < start + 256)
                scores[a[here] - start, b[here]] = -np.inf
                least = np.partition(scores, -min(n, len(others)), axis=1)[:, -min(n, len(others))]
                row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                order = np.lexsort((column, -scores[row, column], row))
                row, column = row[order], column[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < n
                found.append((ids[row[best] + start], others[column[best]], scores[row[best], column[best]]))
        return pa.table(dict(zip(("src", "dst", "score"), map(np.concatenate, zip(*found)))))

    pairs = asked.unionByName(without).groupBy("row", "column").cogroup(offered.groupBy("row", "column"))
    best = pairs.applyInArrow(score, "src long, dst long, score double")
    place = F.row_number().over(Window.partitionBy("src").orderBy(F.col("score").desc(), F.col("dst").desc()))
    return best.withColumn("position", place).filter(F.col("position") <= n).select("src", F.col("position").cast("bigint"), "dst", "score")


def recommend_top_items(model: DataFrame, rated: DataFrame, n: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For every user, the ``n`` best-scoring items it has not rated: ``(src, position, dst, score)``."""
    users, items = (model.filter(F.col("side") == side).select("id", "features") for side in ("W", "H"))
    return best_partners(users, items, rated, n, block_rows)


def top_list_quality(model: DataFrame, known: DataFrame, held: DataFrame, n: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How many held-out items the recommendations hold, for each ``list_length`` from 1 to ``n``.

    ``known`` and ``held`` are ``(src, dst)``; known items are not recommended.  Relevant
    are a user's held-out items that could be recommended; ``users`` counts users
    that have any, and ``precision``, ``recall`` and ``ndcg`` are means over them,
    null without any.
    """
    users, items = (model.filter(F.col("side") == side) for side in ("W", "H"))
    pairs = held.select("src", "dst").distinct().join(known.select("src", "dst").distinct(), ["src", "dst"], "left_anti")
    relevant = join_spread(join_spread(pairs, users, "src", "id", "dst", {}), items, "dst", "id", "src", {})
    per_user = relevant.groupBy("src").agg(F.count(F.lit(1)).alias("relevant"))
    # A column of its own, as both sides of the search come from one model.
    asked = users.join(per_user, F.col("id") == F.col("src"), "left_semi").select("id", F.transform("features", lambda x: x).alias("features"))
    found = best_partners(asked, items.select("id", "features"), known, n, block_rows).join(relevant, ["src", "dst"], "left_semi")
    places = found.groupBy("src").agg(F.collect_list("position").alias("places"))  # at most n
    scored = per_user.join(places, "src", "left").withColumn("places", F.coalesce("places", F.array().cast("array<bigint>")))
    means = []
    for length in range(1, n + 1):
        hits = F.filter("places", lambda p: p <= length)
        gain = F.aggregate(hits, F.lit(0.0), lambda total, p: total + 1 / F.log2(p + 1))
        best = F.element_at(F.array(*[F.lit(sum(1 / math.log2(p + 1) for p in range(1, m + 1))) for m in range(1, length + 1)]), F.least("relevant", F.lit(length)).cast("int"))
        means.append(F.struct(
            F.lit(length).alias("list_length"), F.count(F.lit(1)).alias("users"), F.mean(F.size(hits) / length).alias("precision"),
            F.mean(F.size(hits) / F.col("relevant")).alias("recall"), F.mean(gain / best).alias("ndcg"),
        ))
    return scored.agg(F.array(*means).alias("_rows")).select(F.inline("_rows"))


def similar_items(items: DataFrame, n: int = 10) -> DataFrame:
    """For every item vector, the ``n`` others at the smallest angle: ``(id, position, neighbor, similarity)``.

    Vectors of zeros have no direction and take no part.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = items.withColumn("_length", length).filter("_length > 0").select("id", F.transform("features", lambda x: x / F.col("_length")).alias("features"))
    found = best_partners(unit, unit, unit.select(F.col("id").alias("src"), F.col("id").alias("dst")), n)
    return found.toDF("id", "position", "neighbor", "similarity")
