"""Exact questions about all texts, asked by blocks of documents.

Operators that look for repeats need to know, for each of billions of small
values (hashes of windows), whether it also occurs elsewhere.  Carrying the
place of each value through a shuffle would cost many times the text itself.
Here documents are dealt into blocks of bounded size.  A block sends each of
its distinct values once, packed into one binary per *part* (a range of hash
space); the task of a part counts its values over all blocks and answers each
block with one bit per value.  A value that fills a third of the corpus
reaches its part once per block, so no task holds more than its share.

The shuffled documents feed both the asking and the answering side; Spark
reuses that exchange, so the text is shuffled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.session import scratch_path

BLOCK_BYTES = 4 << 20
PART_BYTES = 24 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared scratch folder and read back: rows stay put and lineage ends."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_size(docs: DataFrame, text: str = "text") -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def parts_for(size: int) -> int:
    """How many parts share the values of a corpus of ``size`` bytes."""
    return max(1, math.ceil(size / PART_BYTES))


def text_blocks(docs: DataFrame, size: int, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(block, doc_id, text)``, dealt out by ``block``; a block holds about ``block_bytes`` of text."""
    n = max(1, math.ceil(size / block_bytes))
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return named.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).alias("block"), "doc_id", "text").repartition("block")


def _part_cuts(values: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of hash space begins and ends in sorted ``values``."""
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(values, starts), len(values))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in sorted ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of hash space that each hash belongs to."""
    starts = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return (np.searchsorted(starts, hashes, side="right") - 1).astype(np.int32)


def distinct_hashes(blocks: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray], parts: int) -> DataFrame:
    """``(block, part, hashes, twice)``: the sorted distinct hashes of each block by part, and which it has twice or more."""

    def send(table: pa.Table) -> pa.Table:
        values, counts = np.unique(hashes_of(table), return_counts=True)
        cuts = _part_cuts(values, parts)
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(filled), pa.int64()),
            "part": pa.array(filled, pa.int32()),
            "hashes": pa.array([values[cuts[i] : cuts[i + 1]].tobytes() for i in filled], pa.binary()),
            "twice": pa.array([np.packbits(counts[cuts[i] : cuts[i + 1]] > 1).tobytes() for i in filled], pa.binary()),
        })

    return blocks.groupBy("block").applyInArrow(send, "block long, part int, hashes binary, twice binary")


def find_repeats(blocks: DataFrame, hashes_of: Callable[[pa.Table], np.ndarray], parts: int) -> DataFrame:
    """Mark the hashes that occur more than once among all blocks, or within one.

    ``hashes_of`` gives all hashes of one block.  The result has a row
    ``(block, part, bits)`` for each part a block sent to; :func:`repeated`
    reads it.
    """

    def answer(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["hashes"]]
        twice = [x[unpack(t, len(x))] for x, t in zip(sent, table["twice"])]
        every = np.sort(np.concatenate(sent))
        again = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *twice]))
        bits = pa.array([np.packbits(is_in(x, again)).tobytes() for x in sent], pa.binary())
        return pa.table({"block": table["block"], "part": table["part"], "bits": bits})

    return distinct_hashes(blocks, hashes_of, parts).groupBy("part").applyInArrow(answer, "block long, part int, bits binary")


def unpack(bits: pa.Scalar, n: int) -> np.ndarray:
    """The first ``n`` flags of a packed binary."""
    return np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=n).view(bool)


def repeated(hashes: np.ndarray, answers: pa.Table, parts: int) -> np.ndarray:
    """Which of a block's hashes occur more than once, from the block's rows of :func:`find_repeats`."""
    values, places = np.unique(hashes, return_inverse=True)
    cuts = _part_cuts(values, parts)
    flags = np.zeros(len(values), bool)
    for part, bits in zip(answers["part"].to_pylist(), answers["bits"]):
        flags[cuts[part] : cuts[part + 1]] = unpack(bits, cuts[part + 1] - cuts[part])
    return flags[places]
