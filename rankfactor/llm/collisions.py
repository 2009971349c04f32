"""Approximate nearest neighbours by counting collisions on single projections.

A block of vectors is projected onto random directions, and each direction's
values are kept as one sorted array.  A query looks at a window around its own
value in every array.  Vectors that lie in enough of these windows are compared
with the query exactly.  While the k-th best distance is larger than the half
width of the windows, they grow; what they covered before is not counted again.

A vector at a distance of the half width lies in each window with a probability
of 0.68, so all but one in a hundred such vectors collide often enough, and
nearer ones more surely still.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written

# Directions, and in how many of their windows a vector must lie to be compared.
PROJECTIONS, COLLISIONS = 48, 26
# Numbers in the vectors of one block of rows and of one block of queries.
ROW_NUMBERS, QUERY_NUMBERS = 2 << 20, 1 << 20
_SEED = 12


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows of one array; missing last components are 0."""
    column = column.combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions))
    row = np.repeat(np.arange(len(column)), lengths)
    out[row, np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class SortedProjections:
    """The index of one block of vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        with np.errstate(over="ignore"):
            self.squares = np.einsum("ij,ij->i", rows, rows)
        self.directions = np.random.default_rng(_SEED).standard_normal((rows.shape[1], PROJECTIONS))
        values = (rows @ self.directions).T
        self.order = np.argsort(values, axis=1).astype(np.int32)
        self.values = np.take_along_axis(values, self.order, axis=1)
        # The first windows are narrow, but wide enough for rounding.
        self.narrow = max(float(np.ptp(values, axis=1).mean()) / 64, 1e-9 * float(np.abs(values).max()), 1e-300)

    def _closest(self, found: np.ndarray, query: np.ndarray, products: np.ndarray, k: int) -> np.ndarray:
        """Those of many found rows that can be among the ``k`` nearest, from products good to a few digits less."""
        if len(found) <= k:
            return found
        with np.errstate(invalid="ignore", over="ignore"):
            rough = self.squares[found] - 2 * products[found]
            slack = 1e-12 * (self.squares[found].max() + query @ query)
            return found[~(rough > np.partition(rough, k - 1)[k - 1] + slack)]

    def nearest(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, nearest first, ties to smaller ids."""
        centre = query @ self.directions
        low = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre)])
        high, half = low, self.narrow
        products = self.rows @ query
        counts = np.zeros(len(self.ids), np.int64)
        waiting = self.ids != query_id
        ids, distances = np.zeros(0, np.int64), np.zeros(0)
        while waiting.any():
            new_low = np.minimum(low, [np.searchsorted(v, c - half) for v, c in zip(self.values, centre)])
            new_high = np.maximum(high, [np.searchsorted(v, c + half, side="right") for v, c in zip(self.values, centre)])
            added = [o[a:b] for o, a, b in zip(self.order, new_low, low)] + [o[a:b] for o, a, b in zip(self.order, high, new_high)]
            counts += np.bincount(np.concatenate(added), minlength=len(counts))
            low, high = new_low, new_high
            found = np.flatnonzero(waiting & (counts >= COLLISIONS))
            waiting[found] = False
            found = self._closest(found, query, products, k)
            away = self.rows[found] - query
            ids = np.concatenate([ids, self.ids[found]])
            distances = np.concatenate([distances, np.sqrt(np.einsum("ij,ij->i", away, away))])
            best = np.lexsort((ids, distances))[:k]
            ids, distances = ids[best], distances[best]
            last = distances[-1] if len(ids) == k else math.inf
            if last <= half:
                break
            half = min(2 * half, last)
        return ids, distances


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by Euclidean distance, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance; ties go to the smaller id.  Rows with a null id or a vector that is
    null, zero or holds null or non-finite components take no part.  A shorter
    vector counts as ended by zeros.  Repeated rows count once; of query rows with
    one id the smallest vector counts.

    Every block of queries meets every block of vectors in a task of its own, and
    a block answers with ``k`` rows for each query.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))

    def sound(df: DataFrame) -> DataFrame:
        used = df.filter(F.col(vec_id).isNotNull() & finite & F.exists(F.col(vector), lambda x: x != 0))
        return used.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))

    rows = written(sound(vectors).distinct(), "vectors")
    asked = written(sound(queries).groupBy("id").agg(F.min("v").alias("v")), "queries")
    (n, wide), (m, wider) = (t.agg(F.count(F.lit(1)), F.max(F.size("v"))).first() for t in (rows, asked))
    dimensions = max(1, wide or 0, wider or 0)
    row_blocks, query_blocks = max(1, math.ceil(n * dimensions / ROW_NUMBERS)), max(1, math.ceil(m * dimensions / QUERY_NUMBERS))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if ours.num_rows and theirs.num_rows:
            index = SortedProjections(theirs["id"].to_numpy(), _matrix(theirs["v"], dimensions))
            for query_id, query in zip(ours["id"].to_pylist(), _matrix(ours["v"], dimensions)):
                ids, distances = index.nearest(query_id, query, k)
                found.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    left = asked.select(own(query_blocks).alias("a"), every(row_blocks).alias("b"), "id", "v").groupBy("a", "b")
    right = rows.select(every(query_blocks).alias("a"), own(row_blocks).alias("b"), "id", "v").groupBy("a", "b")
    near = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
