"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's 64-bit fingerprint has a bit for each hash bit that most of its word
shingles set.  Fingerprints close in Hamming distance are found with a
vantage-point tree: a node splits its fingerprints into those within a radius
of a vantage fingerprint and the rest.  By the triangle inequality only the
fingerprints near that radius can have a partner across it, so only they are
also sent to the other side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.llm.components import connected_components

# The tree that deals fingerprints to tasks is fitted on a sample of at most
# this many; every fingerprint is then searched.
TREE_SAMPLE = 100_000
SHARD_PRINTS = 20_000
# A branch is compared directly once it has at most this many pairs.
_COMPARE = 1 << 24


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, print)`` for each row, the fingerprint as a signed 64-bit number."""
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "print"])

    return named.mapInArrow(run, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, print long")


@dataclass
class Node:
    """An inner node has a vantage fingerprint, a radius and two branches; a leaf has a shard number."""

    vantage: np.uint64 = np.uint64(0)
    radius: int = 0
    inside: Node | None = None
    outside: Node | None = None
    shard: int = -1


def _split(prints: np.ndarray) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage fingerprint, a radius near the median distance, and the distances; None if they cannot be parted."""
    for vantage in prints[:: max(1, len(prints) // 4)][:4]:
        far = np.bitwise_count(prints ^ vantage)
        radius = int(np.median(far))
        radius -= radius == far.max()
        if 0.1 < np.mean(far <= radius) < 0.9:
            return vantage, radius, far
    return None


def build_tree(prints: np.ndarray, leaf: int) -> tuple[Node, int]:
    """A vantage-point tree over sample fingerprints, with about ``leaf`` of them in each shard, and its shard count."""
    shards = 0

    def grow(part: np.ndarray) -> Node:
        nonlocal shards
        split = _split(part) if len(part) > leaf else None
        if split is None:
            shards += 1
            return Node(shard=shards - 1)
        vantage, radius, far = split
        return Node(vantage, radius, grow(part[far <= radius]), grow(part[far > radius]))

    return grow(prints), shards


def _sides(far: np.ndarray, radius: int, guests: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Who goes inside, who goes outside, and who of the latter is a guest there.

    Owners live on one side; those inside whose partners may lie outside also
    visit there as guests.  Guests go wherever an owner may be close enough.
    """
    inside = np.where(guests, far <= radius + bits, far <= radius)
    outside = far > radius - bits
    return inside, outside, guests | (far <= radius)


def deal(prints: np.ndarray, tree: Node, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard number, fingerprints and guest flags for every shard that fingerprints go to."""
    waiting = [(tree, prints, np.zeros(len(prints), bool))]
    while waiting:
        node, here, guests = waiting.pop()
        if not len(here):
            continue
        if node.inside is None:
            yield node.shard, here, guests
            continue
        inside, outside, visiting = _sides(np.bitwise_count(here ^ node.vantage), node.radius, guests, bits)
        waiting.append((node.inside, here[inside], guests[inside]))
        waiting.append((node.outside, here[outside], visiting[outside]))


def close_pairs(prints: np.ndarray, guests: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs within ``bits`` of each other of which one at least is no guest, by the same splits."""
    waiting = [(np.arange(len(prints)), guests)]
    while waiting:
        places, visiting = waiting.pop()
        if visiting.all():
            continue
        here, owners = prints[places], np.flatnonzero(~visiting)
        # Owners alone decide the split: each branch has fewer of them, however many guests come along.
        split = _split(here[owners]) if len(owners) * len(here) > _COMPARE else None
        if split is None:
            for start in range(0, len(owners), 1024):
                rows = owners[start : start + 1024]
                for column in range(0, len(here), 1 << 14):
                    near = np.bitwise_count(here[rows, None] ^ here[None, column : column + (1 << 14)]) <= bits
                    a, b = np.nonzero(near)
                    yield places[rows[a]], places[b + column]
            continue
        vantage, radius, _ = split
        inside, outside, then = _sides(np.bitwise_count(here ^ vantage), radius, visiting, bits)
        waiting += [(places[inside], visiting[inside]), (places[outside], then[outside])]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of linked places; every place is labelled with the smallest one of its group.

    Only the labels of whole groups are lowered, so earlier links stay.
    """
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def group_labels(prints: np.ndarray, guests: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint of a shard, the first place of the group that its close pairs connect it to."""
    labels = np.arange(len(prints))
    for a, b in close_pairs(prints, guests, bits):
        join_labels(labels, a, b)
    return labels


def near_links(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``bits`` of each other.

    ``prints`` is a stored table of distinct fingerprints.  Each shard reports
    a spanning forest of the pairs it finds, at most one link a fingerprint, so a
    dense group never yields all its pairs.
    """
    n = prints.count()
    share = min(1.0, TREE_SAMPLE / max(n, 1))
    picked = prints.filter(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * TREE_SAMPLE)
    sample = np.sort(np.array([r[0] for r in picked.collect()], np.int64)).view(np.uint64)
    sample = sample[np.argsort(sample * np.uint64(0x9E3779B97F4A7C15))]
    tree, _ = build_tree(sample, max(16, int(SHARD_PRINTS * share)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, here, guests in deal(batch["print"].to_numpy().view(np.uint64), tree, bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(here), shard, np.int32)), pa.array(here.view(np.int64)), pa.array(guests)], ["shard", "print", "guest"])

    def search(table: pa.Table) -> pa.Table:
        here = table["print"].to_numpy().view(np.uint64)
        labels = group_labels(here, table["guest"].to_numpy(), bits)
        linked = np.flatnonzero(labels != np.arange(len(here)))
        return pa.table({"a": here[linked].view(np.int64), "b": here[labels[linked]].view(np.int64)})

    return prints.select("print").mapInArrow(send, "shard int, print long, guest boolean").groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group.  Null and empty texts have fingerprint 0,
    which links like any other; a null id is never the smallest.  ``doc_id`` may
    be of any type that has an order.
    """
    marked = written(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    prints = written(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-prints")
    roots = connected_components(near_links(prints, bits))
    joined = prints.join(roots, prints["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = written(joined.groupBy("root").agg(F.min("first").alias("component_id")), "component-ids")
    groups = written(joined.join(lowest, "root").select("print", "component_id"), "print-groups")
    hexed = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return marked.join(groups, "print").select("doc_id", hexed.alias("fingerprint"), "component_id")
