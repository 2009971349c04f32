"""Exact top-k search by inner product, with branch and bound over dimension blocks.

Vectors lie column by column.  Scores grow one block of dimensions at a time;
what the other blocks can still add is at most the product of the two
remaining norms.  Vectors that can no longer reach any query's k-th best
score are dropped before the next block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.session import scratch_path

# Queries go to all tasks in blocks of at most about this many numbers (32 MB).
QUERY_NUMBERS = 4 << 20
_QUERIES, _ROWS, _DIMENSIONS = 256, 4096, 16


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as columns of one array; missing last components are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((dimensions, len(column)))
    vector = np.repeat(np.arange(len(column)), lengths)
    out[np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths), vector] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _rest(matrix: np.ndarray) -> np.ndarray:
    """Norm of what follows each dimension block, a little enlarged against rounding."""
    squares = np.add.reduceat(matrix**2, np.arange(0, len(matrix), _DIMENSIONS), axis=0)
    after = np.cumsum(squares[::-1], axis=0)[::-1][1:]
    return np.vstack([np.sqrt(after) * (1 + 1e-9), np.zeros((1, matrix.shape[1]))])


def best_matches(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query places, ids and scores that can be among the k best; raises ``floor``, each query's k-th best so far."""
    own = np.searchsorted(query_ids, ids)
    own = np.where(query_ids[np.minimum(own, len(query_ids) - 1)] == ids, own, -1)
    query_rest, row_rest = _rest(queries), _rest(rows)
    scores, left = np.zeros((queries.shape[1], rows.shape[1])), np.arange(rows.shape[1])
    for block, start in enumerate(range(0, len(rows), _DIMENSIONS)):
        part = slice(start, start + _DIMENSIONS)
        scores += queries[part].T @ rows[part][:, left]
        if np.isfinite(floor).any() and start + _DIMENSIONS < len(rows):
            open_ = (scores + query_rest[block][:, None] * row_rest[block][left] >= floor[:, None]).any(axis=0)
            if open_.mean() < 0.7:
                scores, left = scores[:, open_], left[open_]
    self_row = np.flatnonzero(own[left] >= 0)
    scores[own[left][self_row], self_row] = -np.inf
    if scores.shape[1] >= k:
        np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k], out=floor)
    query, row = np.nonzero((scores >= floor[:, None]) & np.isfinite(scores))
    return query, ids[left[row]], scores[query, row]


def _keep_best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of each query, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[rank < k], scores[rank < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, its own id left out.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id.  Rows with a null id or a vector that is null or holds null
    or non-finite components take no part.  A shorter vector counts as ended by
    zeros.  Repeated candidate rows stay; of query rows with one id the
    smallest vector counts.  Scores are exact while they stay below 2**53.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))

    def sound(df: DataFrame) -> DataFrame:
        return df.filter(F.col(vec_id).isNotNull() & finite).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))

    rows = sound(vectors)
    asked = written(sound(queries).groupBy("id").agg(F.min("v").alias("v")), "queries")
    n, widest = asked.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    dimensions = max(1, widest or 0, rows.agg(F.max(F.size("v"))).first()[0] or 0)
    blocks = max(1, math.ceil(n * dimensions / QUERY_NUMBERS))
    shared = rows.sparkSession.sparkContext.broadcast

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, matrix = block.value
            floor = np.full(len(query_ids), -np.inf)
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))] * math.ceil(len(query_ids) / _QUERIES)
            for batch in batches:
                for start in range(0, batch.num_rows if len(query_ids) else 0, _ROWS):
                    piece = batch.slice(start, _ROWS)
                    ids, columns = piece["id"].to_numpy(), _matrix(piece["v"], dimensions)
                    for i in range(len(best)):
                        part = slice(i * _QUERIES, (i + 1) * _QUERIES)
                        found = best_matches(matrix[:, part], query_ids[part], columns, ids, floor[part], k)
                        best[i] = _keep_best(*[np.concatenate(x) for x in zip(best[i], found)], k)
            for i, (query, ids, scores) in enumerate(best):
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query + i * _QUERIES]), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

        return rows.mapInArrow(run, "query_id long, vec_id long, score double")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    path = scratch_path(rows.sparkSession, "matches")
    # One block after the other: the driver and the tasks never hold more than one.
    for number in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().sort_by("id")
        column = part["v"].combine_chunks()
        matrix = _matrix(column if isinstance(column, pa.Array) else pa.array([], pa.list_(pa.float64())), dimensions)
        block = shared((part["id"].to_numpy(), matrix))
        ranked = search(block).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        matches = ranked.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
        matches.write.mode("append").parquet(path)
        block.destroy()
    return rows.sparkSession.read.schema(matches.schema).parquet(path)
