"""Removal of long byte strings that occur more than once in a corpus, by suffix sorting.

Sorting every suffix of a corpus would take many times its size.  But two equal
strings of ``length`` bytes have the same *anchor*: the short piece inside them
with the smallest hash.  So each text falls into stretches of string starts that
share an anchor, and only stretches whose anchor occurs again can hold a repeat.
Those, each distinct one once a block, go to the shard of their anchor.  There
all their suffixes are sorted, and neighbours with a common prefix of ``length``
bytes are repeats.

A common phrase can be the anchor of more text than a task can sort.  Strings
around such an anchor are told apart by their own hashes instead, which spread
over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankfactor.llm import blocks
from rankfactor.llm.arrays import covered, mix, runs, span_hashes, text_bytes
from rankfactor.llm.suffixes import sort_suffixes

ANCHOR = 32
# Text for each block and for each shard; a task needs up to about 100 times the bytes it sorts at once.
BLOCK_BYTES = 2 << 20
SHARD_BYTES = 1 << 20
# What a block learns about an anchor: it occurs again, or has more text around it than a shard should hold.
_AGAIN, _CROWDED = 1, 2


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, end of starts and anchor hash of each stretch of string starts with one anchor."""
    anchor = min(ANCHOR, length)
    starts = np.arange(len(data) - length + 1)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    first = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(data, first, first + anchor)
    # Hash above, place below: the minimum is the leftmost smallest anchor.
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    least, width, step = (hashes & ~low) | first.astype(np.uint64), length - anchor + 1, 1
    while 2 * step <= width:
        least = np.minimum(least[: len(least) - step], least[step:])
        step *= 2
    least = np.minimum(least[: len(starts)], least[width - step :][: len(starts)])
    inside = starts + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(starts)]
    starts, places = starts[inside], (least[inside] & low).astype(np.int64)
    new = np.flatnonzero(np.diff(places, prepend=-1))
    ends = np.append(new[1:], len(starts)) - 1
    return starts[new], starts[ends] + 1 if len(new) else starts[new], mix(hashes[places[new]])  # spread again: minima are small


def grade_anchors(dealt: DataFrame, anchors_of: Callable[[pa.Table], np.ndarray], parts: int, most: int) -> DataFrame:
    """``(block, part, grades)``: how common each distinct anchor of a block is; more than ``most`` stretches are a crowd."""

    def send(table: pa.Table) -> pa.Table:
        anchors, counts = np.unique(anchors_of(table), return_counts=True)
        part = blocks.part_of(anchors, parts)
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        spans = list(zip(cuts, [*cuts[1:], len(part)]))
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(cuts), pa.int64()), "part": pa.array(part[cuts], pa.int32()),
            "anchors": pa.array([anchors[a:b].tobytes() for a, b in spans], pa.binary()),
            "counts": pa.array([counts[a:b].astype(np.int32).tobytes() for a, b in spans], pa.binary()),
        })

    def grade(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["anchors"]]
        _, places = np.unique(np.concatenate(sent), return_inverse=True)
        total = np.bincount(places, np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table["counts"]]))
        grades = np.where(total > most, _CROWDED, np.where(total > 1, _AGAIN, 0)).astype(np.uint8)[places]
        ends = np.cumsum([len(x) for x in sent])
        return pa.table({"block": table["block"], "part": table["part"], "grades": pa.array([grades[b - len(x) : b].tobytes() for x, b in zip(sent, ends)], pa.binary())})

    sent = dealt.groupBy("block").applyInArrow(send, "block long, part int, anchors binary, counts binary")
    return sent.groupBy("part").applyInArrow(grade, "block long, part int, grades binary")


def grades_of(anchors: np.ndarray, found: pa.Table) -> np.ndarray:
    """The grade of each anchor of a block, from the block's rows of :func:`grade_anchors`."""
    _, places = np.unique(anchors, return_inverse=True)
    grades = b"".join(found.sort_by("part")["grades"].to_pylist())
    return np.frombuffer(grades, np.uint8)[places]


def string_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All string starts of some stretches, and the hash of the string at each."""
    sizes = last - first
    starts = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return starts, span_hashes(data, starts, starts + length)


def repeated_starts(pieces: list[bytes], often: np.ndarray, length: int) -> list[np.ndarray]:
    """For each distinct piece, which string starts in it occur again; ``often`` marks pieces that occur twice or more.

    A piece holds one stretch: its last start is ``length`` bytes before its end.
    """
    sizes = np.array([len(p) + 1 for p in pieces])
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.uint16) + 1
    ends = np.cumsum(sizes)
    text[ends - 1] = 0  # no letter: keeps pieces apart
    order, shared = sort_suffixes(text, length)
    piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    valid = np.arange(len(text)) + length < ends[piece]
    group = np.cumsum(shared < length, dtype=np.int32)
    weight = np.where(valid[order], 1 + often[piece[order]], 0)
    again = np.zeros(len(text), bool)
    again[order] = (np.bincount(group, weight)[group] > 1) & valid[order]
    return [again[a : b - length] for a, b in zip(ends - sizes, ends)]


def remove_repeated_strings(docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes and matches never cross them.  Returns one row per
    document: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal runs of
    byte positions, end excluded) and ``kept`` (the remaining bytes, which may
    begin or end inside a letter).  Strings are judged on the input, so every
    copy of a passage goes.  Null and empty texts and those shorter than
    ``length`` lose nothing; repeated rows count as separate documents.
    """
    size = blocks.text_size(docs, text)
    parts, shards = blocks.parts_for(size // 8), max(1, math.ceil(size / SHARD_BYTES))
    dealt = blocks.text_blocks(docs, size, doc_id, text, BLOCK_BYTES)
    id_type = dealt.schema["doc_id"].dataType.simpleString()

    def parse(table: pa.Table):
        data, offsets = text_bytes(table["text"])
        return data, offsets, *stretches(data, offsets, length)

    graded = grade_anchors(dealt, lambda table: parse(table)[-1], parts, max(1, SHARD_BYTES // (2 * length)))

    def send(table: pa.Table, found: pa.Table) -> pa.Table:
        data, _, first, last, anchors = parse(table)
        grades = grades_of(anchors, found)
        some, crowded = np.flatnonzero(grades == _AGAIN), grades == _CROWDED
        names = span_hashes(data, first[some], last[some] + length - 1)
        names, one, counts = np.unique(names, return_index=True, return_counts=True)
        some = some[one]
        shard = blocks.part_of(anchors[some], shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
        groups = [order[a:b] for a, b in zip(cuts, [*cuts[1:], len(order)])]
        whole = data.tobytes()
        spans = list(zip(first[some].tolist(), (last[some] + length - 1).tolist()))
        pieces = pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(groups), pa.int64()),
            "shard": pa.array([int(shard[g[0]]) for g in groups], pa.int32()),
            "names": pa.array([names[g].tobytes() for g in groups], pa.binary()),
            "anchors": pa.array([anchors[some[g]].tobytes() for g in groups], pa.binary()),
            "sizes": pa.array([(last[some[g]] - first[some[g]]).astype(np.int32).tobytes() for g in groups], pa.binary()),
            "twice": pa.array([np.packbits(counts[g] > 1).tobytes() for g in groups], pa.binary()),
            "pieces": pa.array([b"".join([whole[a:b] for a, b in map(spans.__getitem__, g.tolist())]) for g in groups], pa.large_binary()).cast(pa.binary()),
        })
        # Crowded strings go as hashes alone: rows without pieces, with the anchors that are crowded.
        names, counts = np.unique(string_hashes(data, first[crowded], last[crowded], length)[1], return_counts=True)
        shard = blocks.part_of(names, shards)
        cuts = np.flatnonzero(np.diff(shard, prepend=-1))
        spans = list(zip(cuts, [*cuts[1:], len(shard)]))
        empty = pa.array([None] * len(cuts), pa.binary())
        strings = pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(cuts), pa.int64()), "shard": pa.array(shard[cuts], pa.int32()),
            "names": pa.array([names[a:b].tobytes() for a, b in spans], pa.binary()),
            "anchors": pa.array([np.unique(anchors[crowded]).tobytes() if i == 0 else b"" for i in range(len(cuts))], pa.binary()), "sizes": empty,
            "twice": pa.array([np.packbits(counts[a:b] > 1).tobytes() for a, b in spans], pa.binary()), "pieces": empty,
        })
        return pa.concat_tables([pieces, strings])

    def answer(table: pa.Table) -> pa.Table:
        whole = table["pieces"].is_valid()
        return pa.concat_tables([sort(table.filter(whole)), compare(table.filter(pc.invert(whole)))])

    def compare(table: pa.Table) -> pa.Table:
        """Of the crowded strings, each block gets back the hashes of those that occur again, and its anchors in place of sizes."""
        sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["names"]]
        names, places = np.unique(np.concatenate([np.zeros(0, np.uint64), *sent]), return_inverse=True)
        weights = [1 + blocks.unpack(t, len(x)) for x, t in zip(sent, table["twice"])]
        again = np.bincount(places, np.concatenate([np.zeros(0), *weights]), len(names)) > 1
        known = [x[again[places[b - len(x) : b]]].tobytes() for x, b in zip(sent, np.cumsum([len(x) for x in sent]))]
        return pa.table({"block": table["block"], "names": pa.array(known, pa.binary()), "sizes": table["anchors"], "bits": pa.array([None] * len(sent), pa.binary())})

    def sort(table: pa.Table) -> pa.Table:
        pieces: dict[int, bytes] = {}
        often: dict[int, bool] = {}
        alike: dict[int, list[int]] = {}
        named = []
        for names, anchors, sizes, twice, packed in zip(*[table[c] for c in ("names", "anchors", "sizes", "twice", "pieces")]):
            names = np.frombuffer(names.as_buffer(), np.uint64).tolist()
            ends = np.cumsum(np.frombuffer(sizes.as_buffer(), np.int32) + length - 1).tolist()
            packed = packed.as_py()
            named.append(names)
            anchors = np.frombuffer(anchors.as_buffer(), np.uint64).tolist()
            for name, anchor, a, b, more in zip(names, anchors, [0, *ends[:-1]], ends, blocks.unpack(twice, len(names)).tolist()):
                often[name] = more or name in pieces
                if name not in pieces:
                    pieces[name] = packed[a:b]
                    alike.setdefault(anchor, []).append(name)
        # The only piece with its anchor can match nothing but its own copies.
        flags = {n: np.full(len(pieces[n]) - length + 1, often[n]) for (n, *more) in alike.values() if not more}
        several = [n for same in alike.values() if len(same) > 1 for n in same]
        if several:
            flags.update(zip(several, repeated_starts([pieces[n] for n in several], np.array([often[n] for n in several]), length)))
        bits = [np.packbits(np.concatenate([flags[n] for n in names])).tobytes() for names in named]
        return pa.table({"block": table["block"], "names": table["names"], "sizes": table["sizes"], "bits": pa.array(bits, pa.binary())})

    sent = dealt.groupBy("block").cogroup(graded.groupBy("block")).applyInArrow(send, "block long, shard int, names binary, anchors binary, sizes binary, twice binary, pieces binary")
    answers = sent.groupBy("shard").applyInArrow(answer, "block long, names binary, sizes binary, bits binary")

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        data, offsets, first, last, anchors = parse(table)
        flags, strings, crowds = {}, [], []
        for names, sizes, bits in zip(*[found[c] for c in ("names", "sizes", "bits")]):
            if not bits.is_valid:
                strings.append(np.frombuffer(names.as_buffer(), np.uint64))
                crowds.append(np.frombuffer(sizes.as_buffer(), np.uint64))
                continue
            sizes = np.frombuffer(sizes.as_buffer(), np.int32)
            again = blocks.unpack(bits, int(sizes.sum()))
            ends = np.cumsum(sizes)
            flags.update((n, again[a:b]) for n, a, b in zip(np.frombuffer(names.as_buffer(), np.uint64).tolist(), ends - sizes, ends))
        names = span_hashes(data, first, last + length - 1).tolist() if flags else []
        hits = [start + np.flatnonzero(flags[name]) for name, start in zip(names, first.tolist()) if name in flags]
        if any(map(len, strings)):
            crowded = blocks.is_in(anchors, np.sort(np.concatenate(crowds)))
            starts, hashes = string_hashes(data, first[crowded], last[crowded], length)
            hits.append(starts[blocks.is_in(hashes, np.sort(np.concatenate(strings)))])
        gone = covered(np.concatenate(hits), length, len(data)) if hits else np.zeros(len(data), bool)
        removed, kept = [], []
        for a, b in zip(offsets[:-1], offsets[1:]):
            here = gone[a:b]
            cut = bool(here.any())
            removed.append([{"start": int(x), "end": int(y)} for x, y in zip(*runs(here))] if cut else [])
            kept.append((data[a:b][~here] if cut else data[a:b]).tobytes())
        sums = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "doc_id": table["doc_id"], "n_bytes": pa.array(np.diff(offsets)), "n_removed": pa.array(sums[offsets[1:]] - sums[offsets[:-1]], pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary()),
        })

    schema = f"doc_id {id_type}, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
