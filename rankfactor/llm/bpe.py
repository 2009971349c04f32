"""Byte-level BPE encoding and decoding with a public tokenizer file.

Texts are cut into words as the file's pre-tokenizer does.  Each distinct
word of a batch is encoded once: the symbols of all new words lie in one flat
numpy array, and each round merges the lowest-ranked pair of every word at
the same time, found by binary search over the sorted pair keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split of byte-level BPE: letters, digits or other signs with at most one
# leading space, contractions, then white space.
WORD_PATTERN = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NO_RANK = np.int64(1 << 40)
# Known words of one worker take about this much memory; beyond it they are forgotten and learned again.
CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 250


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, and its byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for one tokenizer file; made from the file's text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        letters = _byte_letters()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces: dict[int, bytes] = {i: bytes(letters[c] for c in piece) for piece, i in vocabulary.items() if piece not in self.added}
        self.pieces |= {i: piece.encode() for piece, i in self.added.items()}
        self.loose_space = regex.compile(r" (?:\s|$)").search
        self.symbol = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.symbol[byte] = vocabulary[letter]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        self.held = 0
        self.split = regex.compile(WORD_PATTERN).findall
        self.parts = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")").split if self.added else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, by binary search; ``_NO_RANK`` where the pair never merges."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NO_RANK)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Packed ids of many words, merged together in rounds."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw], np.int64)
        symbols = self.symbol[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.append(self._rank(symbols[:-1], symbols[1:]), _NO_RANK)
        rank[:-1][word[:-1] != word[1:]] = _NO_RANK
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            active = lowest < _NO_RANK
            if not active.all():  # finished words leave the flat array
                rest = np.repeat(active, sizes)
                done.append((word[~rest], symbols[~rest]))
                symbols, word, rank = symbols[rest], word[rest], rank[rest]
                lowest, sizes = lowest[active], sizes[active]
                if not len(symbols):
                    break
            hit = rank == np.repeat(lowest, sizes)
            at = np.flatnonzero(hit)
            # In a run such as "aaaa" every second pair merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep)[at] - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            for left in (moved, moved[moved > 0] - 1):  # only pairs beside a merge change
                right = np.minimum(left + 1, len(symbols) - 1)
                rank[left] = np.where((word[left] == word[right]) & (right > left), self._rank(symbols[left], symbols[right]), _NO_RANK)
        if not done:
            return [b""] * len(words)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        cuts = (4 * np.searchsorted(word[order], np.arange(len(words) + 1))).tolist()
        ids = symbols[order].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _keep(self, known: dict[str, bytes], words: list[str], ids: list[bytes]) -> None:
        """Remember the ids of words and count the memory they take."""
        known.update(zip(words, ids))
        self.held += _ENTRY_BYTES * len(words) + sum(map(len, words)) + sum(map(len, ids))

    def _learn(self, words: set[str]) -> None:
        """Put the ids of words that are not known yet into ``words``."""
        new = list(words.difference(self.words))
        self._keep(self.words, new, self.merge_words(new))

    def _cut(self, text: str) -> list[str]:
        """Words of a text; each string of an added token is a word of its own."""
        if not any(t in text for t in self.added):
            return self.split(text)
        return [w for i, part in enumerate(self.parts(text)) for w in ([part] if i % 2 else self.split(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit numbers; strings of added tokens become their own id.

        A single space before anything but white space always begins a word.
        So what stands between such spaces is looked up as a whole, and only
        texts with other white space are cut word by word.
        """
        if self.held > CACHE_BYTES:
            self.words, self.spaced, self.held = {}, {}, 0
        self.words.update((t, np.uint32(i).astype("<u4").tobytes()) for t, i in self.added.items())
        simple = [self.loose_space(t) is None and not any(a in t for a in self.added) for t in texts]
        pieces = [t.split(" ") if plain else self._cut(t) for t, plain in zip(texts, simple)]
        new = {w for p, plain in zip(pieces, simple) if plain for w in p[1:]}.difference(self.spaced)
        cut = [(w, self.split(" " + w)) for w in new]
        heads = [self.split(p[0]) if plain else p for p, plain in zip(pieces, simple)]
        self._learn({w for _, words in cut for w in words}.union(*heads))
        known, spaced = self.words, self.spaced
        self._keep(spaced, [w for w, _ in cut], [b"".join([known[x] for x in words]) for _, words in cut])
        return [b"".join([*map(known.__getitem__, head), *(map(spaced.__getitem__, p[1:]) if plain else ())]) for head, p, plain in zip(heads, pieces, simple)]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _coder(definition: str) -> ByteBpe:
    """The coder of a tokenizer file; later tasks of a worker go on with the words it knows."""
    return ByteBpe(definition)


def read_definition(path: str) -> str:
    """Text of a tokenizer file, read on the driver; the file has a fixed, small size."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _batches(table: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about ``most`` bytes of ``column`` each."""
    sizes = np.cumsum([len(x.as_buffer() or b"") if x.is_valid else 0 for x in table[column]])
    start = 0
    while start < table.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + most)))
        yield table.slice(start, end - start)
        start = end


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids", count: str = "n_tokens") -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit numbers in one binary) and ``n_tokens`` to each row.

    A null text counts as empty and has no ids.  Columns of ``docs`` that bear
    the new names are replaced.  Documents never meet, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kept = [f for f in docs.schema.fields if f.name.lower() not in (ids.lower(), count.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for whole in batches:
            for batch in _batches(whole, text):
                found = coder.encode([t or "" for t in batch[text].to_pylist()])
                columns = [batch[f.name] for f in kept] + [pa.array(found, pa.binary()), pa.array([len(x) // 4 for x in found], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [ids, count])

    return _typed(docs, run, kept, [(ids, "binary"), (count, "long")])


def decode_ids(coded: DataFrame, definition: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add ``text``, decoded from the packed ``ids`` of each row; null ids give an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(definition)
    kept = [f for f in coded.schema.fields if f.name.lower() != text.lower()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for whole in batches:
            for batch in _batches(whole, ids):
                texts = [coder.decode(x.as_py()) if x.is_valid else "" for x in batch[ids]]
                yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + [pa.array(texts, pa.string())], [f.name for f in kept] + [text])

    return _typed(coded, run, kept, [(text, "string")])


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids", count: str = "n_tokens", decoded: str = "decoded") -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``decoded``, the text that the ids stand for, in one pass.

    Gives what :func:`encode_texts` and then :func:`decode_ids` give, but a task
    needs only one coder in memory.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    added = [(ids, "binary"), (count, "long"), (decoded, "string")]
    kept = [f for f in docs.schema.fields if f.name.lower() not in {name.lower() for name, _ in added}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for whole in batches:
            for batch in _batches(whole, text):
                found = coder.encode([t or "" for t in batch[text].to_pylist()])
                new = [pa.array(found, pa.binary()), pa.array([len(x) // 4 for x in found], pa.int64()), pa.array(map(coder.decode, found), pa.string())]
                yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + new, [f.name for f in kept] + [name for name, _ in added])

    return _typed(docs, run, kept, added)


def _typed(df: DataFrame, run, kept, added: list[tuple[str, str]]) -> DataFrame:
    from pyspark.sql.types import StructType

    schema = StructType(list(kept))
    for name, kind in added:
        schema = schema.add(name, kind)
    return df.mapInArrow(run, schema)
