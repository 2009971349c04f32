"""Damped scores over packed blocks of a graph.

The vertices are dealt into blocks by the hash of their id and numbered within
them.  A block's scores are one binary value, and so are the links from one
block to another.  In a step each block adds up what its vertices send to every
other block, so a vertex gets one number from each block that links to it, and
neither ids nor links are sorted or moved again.  Blocks also tell each other how
much their scores changed, so that one Spark job can take several steps.

A block holds up to about ``BLOCK_VERTICES`` vertices and the links that leave
them; more vertices make more blocks, not larger ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rankfactor.operators.graph import triplets
from rankfactor.session import StoredTable, default_partitions, store

BLOCK_VERTICES = 1 << 20
SLOT_BITS = 32
# Factors of one step that differ by less, as a share of what the step takes away, count as equal.
ROUNDING = 1e-12


def block_count(start: DataFrame, vertices: int, partitions: int | None = None, block_vertices: int = BLOCK_VERTICES) -> int:
    """A multiple of the tasks that run at a time, so that all of them have as much to do."""
    spark = start.sparkSession
    tasks = partitions or max(1, min(default_partitions(spark), spark.sparkContext.defaultParallelism))
    return tasks * max(1, math.ceil(vertices / (tasks * block_vertices)))


def even_labels(spark: SparkSession, blocks: int, tasks: int) -> DataFrame:
    """``(number, block)``: a label for each block number, chosen so that every task gets as many blocks as the others."""
    labels = spark.range(32 * (blocks + tasks)).select(F.col("id").cast("int").alias("block")).withColumn("task", F.pmod(F.hash("block"), F.lit(tasks)))
    place = F.row_number().over(Window.partitionBy("task").orderBy("block")) - 1
    return labels.select((place * tasks + F.col("task")).alias("number"), "block").filter(F.col("number") < blocks)


@dataclass
class PackedGraph:
    """Where each vertex is, and the links between blocks."""

    places: StoredTable  # (id, x, seed, block, slot), bucketed by block
    links: StoredTable  # (block, target, senders, receivers, starts, weights), bucketed by block
    labels: list[int]

    @property
    def blocks(self) -> int:
        return len(self.labels)

    def drop(self) -> None:
        self.places.drop()
        self.links.drop()


def _pack_links(key: tuple, links: pa.Table) -> pa.Table:
    """The links that leave a block, as one row for each block they lead to."""
    to, sender = links["dst_place"].to_numpy(), links["src_place"].to_numpy() & ((1 << SLOT_BITS) - 1)
    order = np.argsort(to, kind="stable")
    to, sender, weight = to[order], sender[order].astype(np.int32), links["weight"].to_numpy()[order]
    target, receiver = to >> SLOT_BITS, (to & ((1 << SLOT_BITS) - 1)).astype(np.int32)
    rows = []
    for part in np.split(np.arange(len(to)), np.flatnonzero(np.diff(target)) + 1):
        a, b = part[0], part[-1] + 1
        starts = np.flatnonzero(np.diff(to[a:b], prepend=-1))
        rows.append((key[0].as_py(), target[a], sender[a:b].tobytes(), receiver[a:b][starts].tobytes(), starts.astype(np.int32).tobytes(), weight[a:b].tobytes()))
    kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 4)
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["block", "target", "senders", "receivers", "starts", "weights"])


def deal_vertices(start: DataFrame, blocks: int, *order: str) -> tuple[StoredTable, list[int]]:
    """Deal the rows of ``start`` into blocks by the hash of their ``id`` and number them there in ``order``; also the blocks' labels."""
    labels = [r["block"] for r in even_labels(start.sparkSession, blocks, blocks).orderBy("number").collect()]
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int") + 1
    dealt = start.withColumn("block", F.element_at(F.lit(labels), number)).repartition(blocks, "block")
    slot = F.row_number().over(Window.partitionBy("block").orderBy(*order)) - 1
    return store(dealt.withColumn("slot", slot), "places", bucket_by="block", buckets=blocks), labels


def pack_graph(transitions: DataFrame, start: DataFrame, blocks: int) -> PackedGraph:
    """Number the vertices of ``start (id, x, seed)`` and pack ``transitions (src, dst, weight)`` between them."""
    places, labels = deal_vertices(start, blocks, "id", "x")
    place = (F.shiftleft(F.col("block").cast("long"), SLOT_BITS) + F.col("slot")).alias("place")
    ends = triplets(transitions.select("src", "dst", "weight").dropna(), places.df.select("id", place), value="place")
    by_block = ends.select("src_place", "dst_place", "weight").groupBy(F.shiftright("src_place", SLOT_BITS).cast("int").alias("block"))
    packed = by_block.applyInArrow(_pack_links, "block int, target int, senders binary, receivers binary, starts binary, weights binary")
    return PackedGraph(places, store(packed, "packed_links", bucket_by="block", buckets=blocks), labels)


def _to_bytes(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then their second bytes and so on, which compresses better."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _to_numbers(data: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.float64).ravel()


def _pack_scores(key: tuple, places: pa.Table) -> pa.Table:
    places = places.sort_by("slot")
    seeds = np.packbits(places["seed"].to_numpy())
    x = places["x"].to_numpy()
    return _state(key[0].as_py(), seeds.tobytes(), x, math.inf, (0.0, math.inf), b"")


def _state(block: int, seeds: bytes, x: np.ndarray, change: float, ratios: tuple[float, float], history: bytes) -> pa.Table:
    return pa.table({"block": pa.array([block], pa.int32()), "seeds": [seeds], "x": [_to_bytes(x)], "change": [change], "total": [float(x.sum())],
                     "least_ratio": [ratios[0]], "most_ratio": [ratios[1]], "history": [history]})


def _ratios(new: np.ndarray, old: np.ndarray) -> tuple[float, float]:
    """The least and the greatest factor between the old and new scores; scores that stay 0 do not count."""
    if (old < 0).any() or new[old == 0].any():
        return 0.0, math.inf
    factors = new[old > 0] / old[old > 0]
    return float(factors.min(initial=math.inf)), float(factors.max(initial=0.0))


# ``history`` holds the change and total of all vertices before each step of the job that wrote the scores.
SCORES = "block int, seeds binary, x binary, change double, total double, least_ratio double, most_ratio double, history binary"
# A block sends one row to every block, itself included, which also gets the block's scores.
SENT = f"{SCORES}, reached binary, sums binary"


def packed_scores(graph: PackedGraph) -> StoredTable:
    """The starting scores, one row for each block."""
    return store(graph.places.df.groupBy("block").applyInArrow(_pack_scores, SCORES), "scores", bucket_by="block", buckets=graph.blocks)


def _send(scores: pa.Table, links: pa.Table, labels: list[int]) -> pa.Table:
    """What a block sends: for each block a bit for every vertex that gets something, the sums, and the block's change and total."""
    state = scores.to_pylist()[0]
    x = _to_numbers(state["x"])
    sums_to = {}
    for row in links.to_batches(max_chunksize=1):
        senders, receivers, starts = (np.frombuffer(row[c][0].as_buffer(), np.int32) for c in ("senders", "receivers", "starts"))
        sums = np.add.reduceat(x[senders] * np.frombuffer(row["weights"][0].as_buffer()), starts)
        hit = np.flatnonzero(sums)
        reached = np.zeros(receivers[-1] + 1, bool)
        reached[receivers[hit]] = True
        sums_to[row["target"][0].as_py()] = (np.packbits(reached).tobytes(), _to_bytes(sums[hit]))
    kept = (state["seeds"], state["x"], state["history"])
    rows = []
    for label in labels:
        seeds, old, history = kept if label == state["block"] else (None, None, None)
        figures = (state[c] for c in ("change", "total", "least_ratio", "most_ratio"))
        rows.append((label, seeds, old, *figures, history, *sums_to.get(label, (None, None))))
    kinds = (pa.int32(), pa.binary(), pa.binary(), *[pa.float64()] * 4, pa.binary(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [*scores.column_names, "reached", "sums"])


def _receive(sent: pa.Table, kept: float, teleport: float, tol: float) -> pa.Table | None:
    """New scores of a block; the old ones if the step before changed all scores by less than ``tol`` together."""
    own = sent.filter(pc.is_valid(sent["x"]))
    if not own.num_rows:
        return None  # a label without vertices
    # Exact sums do not depend on the order of the rows, so that all blocks stop at the same step.
    change, total = math.fsum(sent["change"].to_pylist()), math.fsum(sent["total"].to_pylist())
    if change < tol:
        return own.drop_columns(["reached", "sums"])
    state = own.to_pylist()[0]
    history = state["history"] + np.array([change, total]).tobytes()
    first = np.frombuffer(history)[1]
    old = _to_numbers(state["x"])
    got = np.zeros(len(old))
    for row in sent.filter(pc.is_valid(sent["sums"])).to_batches(max_chunksize=1):
        reached = np.unpackbits(np.frombuffer(row["reached"][0].as_buffer(), np.uint8))
        got[np.flatnonzero(reached)] += _to_numbers(row["sums"][0].as_buffer())
    share = teleport * (total / first) if first else 0.0
    new = kept * got + share * np.unpackbits(np.frombuffer(state["seeds"], np.uint8), count=len(old))
    return _state(state["block"], state["seeds"], new, float(np.abs(new - old).sum()), _ratios(new, old), history)


def damped_step(graph: PackedGraph, scores: DataFrame, reset_prob: float, teleport: float, tol: float = 0.0, steps: int = 1) -> DataFrame:
    """Scores after one step or, in the same job, after several.

    ``teleport`` is the share of each vertex whose ``seed`` is true in the first step;
    in later ones it follows the total of the scores.  Blocks send their change and
    total along, so steps after the first that changes less than ``tol`` do nothing.
    """
    labels, kept = graph.labels, 1.0 - reset_prob
    empty = pa.table({"block": pa.array([], pa.int32())} | {c: pa.array([], pa.binary()) for c in ("seeds", "x")}
                     | {c: pa.array([], pa.float64()) for c in ("change", "total", "least_ratio", "most_ratio")} | {"history": pa.array([], pa.binary())})
    nothing = empty.append_column("reached", pa.array([], pa.binary())).append_column("sums", pa.array([], pa.binary()))

    def begin(scores: pa.Table, links: pa.Table) -> pa.Table:
        return _send(scores, links, labels) if scores.num_rows else nothing

    def go_on(sent: pa.Table, links: pa.Table) -> pa.Table:
        new = _receive(sent, kept, teleport, tol) if sent.num_rows else None
        if new is None:
            return nothing
        settled = math.fsum(sent["change"].to_pylist()) < tol
        return _send(new, links.slice(0, 0) if settled else links, labels)

    def end(sent: pa.Table) -> pa.Table:
        new = _receive(sent, kept, teleport, tol)
        return empty if new is None else new

    links = graph.links.df
    sent = scores.withColumn("history", F.lit(b"")).groupBy("block").cogroup(links.groupBy("block")).applyInArrow(begin, SENT)
    for _ in range(steps - 1):
        sent = sent.groupBy("block").cogroup(links.groupBy("block")).applyInArrow(go_on, SENT)
    return sent.repartition(graph.blocks, "block").groupBy("block").applyInArrow(end, SCORES)


def steps_taken(scores: DataFrame) -> list[tuple[float, float]]:
    """Change and total of all vertices after each step of the job that wrote ``scores``."""
    rows = scores.select("change", "total", "history").collect()  # one row for each block
    before = np.frombuffer(rows[0]["history"]).reshape(-1, 2)[1:].tolist()
    return [*map(tuple, before), (math.fsum(r["change"] for r in rows), math.fsum(r["total"] for r in rows))]


def only_scaled(scores: DataFrame, factor: float) -> bool:
    """Whether the last step multiplied all scores by ``factor``, but for rounding.

    Then every later step does the same: a step is linear and its weights are not
    negative, so bounds on the factors of one step hold for the next one too.
    """
    least, most = scores.agg(F.min("least_ratio"), F.max("most_ratio")).first()
    return 0 < least <= most and most - least <= ROUNDING * abs(1 - factor)


def unpacked(graph: PackedGraph, scores: DataFrame) -> DataFrame:
    """``(id, x)`` for every vertex."""
    places = graph.places.df.select("block", "slot", "id")

    def run(places: pa.Table, scores: pa.Table) -> pa.Table:
        x = _to_numbers(scores["x"][0].as_buffer())
        return pa.table({"id": places["id"], "x": x[places["slot"].to_numpy()]})

    kind = places.schema["id"].dataType.simpleString()
    return places.groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(run, f"id {kind}, x double")
