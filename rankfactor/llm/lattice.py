"""Language-model scores from all segmentations of a text into vocabulary pieces.

A word can be read as one piece, with the score of its training count, or be
spelled with the subword pieces of an existing tokenizer file, whose scores are
fitted to the training words by expectation maximisation.  The probability of a
word sums over every segmentation: a forward recursion in log space covers the
spellings, and the whole word is one more path.  Whole words have scores for
each class of documents (their language); a text's probability is the sum over
classes.  Pieces never cross words, so each distinct word is spelled once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfactor.llm import blocks
from rankfactor.llm.arrays import span_hashes, text_bytes, word_spans
from rankfactor.llm.tables import group_key

WORD_START = "▁"
# Closes a word in an array of many; words never hold a line break.
_END = "\n"
# Expectation steps over the training words; further ones hardly change held-out scores.
FIT_STEPS = 4
# Document classes with word scores of their own; all others share one.
MOST_CLASSES = 8
_COUNT_WORDS = 500_000


def read_pieces(path: str) -> list[str]:
    """Pieces of a sentencepiece file, the 256 byte pieces ``<0x00>`` to ``<0xFF>`` among them.

    Their scores are left out: in a file of merges these are the ranks of the merges, no log probabilities.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_unknown(i)]


class PieceLattice:
    """Pieces with their log probabilities; reads many words at the same time.

    All words lie in one flat array of letters, each closed by an end mark.  The
    pieces form a tree of letters, kept as sorted keys: a step down the tree is a
    binary search, made for the same letter of every word at once.
    """

    def __init__(self, pieces: list[str], log_probs: np.ndarray):
        self.logs = np.asarray(log_probs, float)
        number = {piece: i for i, piece in enumerate(pieces)}
        self.byte = np.array([number[f"<0x{b:02X}>"] for b in range(256)])
        nodes: dict[int, int] = {}
        ends: dict[int, int] = {}
        for piece, i in number.items():
            node = 0
            for letter in piece:
                node = nodes.setdefault(node << 21 | ord(letter), len(nodes) + 1)
            ends[node] = i
        self.keys = np.array(sorted(nodes), np.int64)
        self.child = np.array([nodes[k] for k in self.keys.tolist()], np.int64)
        self.piece = np.full(len(nodes) + 1, -1)
        self.piece[list(ends)] = list(ends.values())

    def _down(self, node: np.ndarray | int, letters: np.ndarray) -> np.ndarray:
        """The node below each node for a letter, or 0."""
        wanted = node << 21 | letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.child[at], 0)

    def _read(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, ...]], list[np.ndarray]]:
        """Places where words begin and end, all steps through them, and the bytes of letters without a piece.

        A step has the places it leads from and to, its piece and its log
        probability, for many words; steps come in the order of their beginnings.
        Letters without a piece are spelled in bytes and numbered after the pieces.
        """
        text = "".join([f"{WORD_START}{w}{_END}" for w in words])
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.flatnonzero(letters == ord(_END))
        starts = np.concatenate([[0], ends[:-1] + 1])
        known, place = np.unique(letters, return_inverse=True)
        first = self._down(0, known)
        alone = self.piece[first] * (first > 0) - (first == 0)
        bare = np.flatnonzero(alone < 0)
        spelled = [self.byte[list(chr(known[i]).encode())] for i in bare]
        alone[bare] = len(self.logs) + np.arange(len(bare))
        logs = np.concatenate([self.logs, [self.logs[x].sum() for x in spelled]])

        steps, here = [], starts
        while len(here):
            piece = alone[place[here]]
            steps.append((here, here + 1, piece, logs[piece]))
            origin, node, end = here, first[place[here]], here + 1
            while len(origin):
                node = self._down(node, letters[end]) * (node > 0)
                on = node > 0
                origin, node, end = origin[on], node[on], end[on] + 1
                piece = self.piece[node]
                whole = piece >= 0
                if whole.any():
                    steps.append((origin[whole], end[whole], piece[whole], logs[piece[whole]]))
            here = here[letters[here + 1] != ord(_END)] + 1
        return starts, ends, steps, spelled

    @staticmethod
    def _forward(starts: np.ndarray, size: int, steps: list[tuple[np.ndarray, ...]]) -> np.ndarray:
        """Log probability of all ways from the beginning of its word to each place."""
        total = np.full(size, -np.inf)
        total[starts] = 0.0
        for origin, end, _, log in steps:
            total[end] = np.logaddexp(total[end], total[origin] + log)
        return total

    def score(self, words: list[str]) -> np.ndarray:
        """Natural log of the probability of each word, summed over all its segmentations."""
        if not words:
            return np.zeros(0)
        starts, ends, steps, _ = self._read(words)
        return self._forward(starts, ends[-1] + 1, steps)[ends]

    def expected(self, words: list[str]) -> np.ndarray:
        """How often each piece is expected in one copy of each word."""
        if not words:
            return np.zeros(len(self.logs))
        starts, ends, steps, spelled = self._read(words)
        size = ends[-1] + 1
        ahead = self._forward(starts, size, steps)
        behind = self._forward(ends, size, [(end, origin, piece, log) for origin, end, piece, log in reversed(steps)])
        whole = np.repeat(ahead[ends], ends - starts + 1)
        origin, end, piece, log = (np.concatenate(x) for x in zip(*steps))
        times = np.bincount(piece, np.exp(ahead[origin] + log + behind[end] - whole[origin]), len(self.logs) + len(spelled))
        out = times[: len(self.logs)]
        for parts, n in zip(spelled, times[len(out) :]):
            np.add.at(out, parts, n)
        return out


def count_words(docs: DataFrame, group: Column, groups: int, text: str = "text") -> DataFrame:
    """``(word, counts)``: how often each group of documents has each word, A-Z lower-cased.

    ``group`` is a number below ``groups``, or null for texts that only add their words to the list.
    """
    named = docs.select(F.col(text).alias("text"), group.cast("int").alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int | None, Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for group, found in counts.items():
                words = pa.array(list(found), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([words, pa.array([group] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["word", "group", "count"])
            counts.clear()

        for batch in batches:
            for text, group in zip(batch["text"], batch["group"].to_pylist()):
                counts[group].update((text.as_py() or "").encode().lower().split())
                if sum(map(len, counts.values())) > _COUNT_WORDS:
                    yield from flush()
        yield from flush()

    found = named.mapInArrow(run, "word string, group int, count long")
    each = [F.coalesce(F.sum(F.when(F.col("group") == i, F.col("count"))), F.lit(0)) for i in range(groups)]
    return found.groupBy("word").agg(F.array(*each).alias("counts"))


def fit_pieces(words: DataFrame, pieces: list[str], steps: int = FIT_STEPS) -> np.ndarray:
    """Log probability of each piece in spellings of the training words, each distinct word counted once.

    Starts from the order of the file, where earlier pieces are more frequent.
    The driver reads one number for each piece of the vocabulary.
    """
    weights = 1.0 / (np.arange(len(pieces)) + 100.0)
    logs = np.log(weights / weights.sum())
    for _ in range(steps):
        model = words.sparkSession.sparkContext.broadcast((pieces, logs))

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            lattice = PieceLattice(*model.value)
            total = np.zeros(len(lattice.logs))
            for batch in batches:
                total += lattice.expected(batch["word"].to_pylist())
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["piece", "expected"])

        seen = words.filter(F.exists("counts", lambda x: x > 0)).select("word")
        found = seen.mapInArrow(expect, "piece long, expected double").groupBy("piece").agg(F.sum("expected")).toArrow()
        expected = np.full(len(pieces), 0.1)
        expected[found[0].to_numpy()] += found[1].to_numpy()
        logs = np.log(expected / expected.sum())
    return logs


def _classes(docs: DataFrame, learned: Column, column: str | None) -> tuple[Column, np.ndarray]:
    """Class number of each training document (null for others), and how many documents each class has."""
    if column is None:
        return F.when(learned, F.lit(0)), np.array([docs.filter(learned).count()])
    key = group_key(column)
    largest = docs.filter(learned).groupBy(key.alias("k")).count().orderBy(F.desc("count"), "k").limit(MOST_CLASSES).collect()
    rest = docs.filter(learned).count() - sum(r["count"] for r in largest)
    number = F.lit(len(largest))
    for i, r in enumerate(largest):
        number = F.when(key == r["k"], F.lit(i)).otherwise(number)
    return F.when(learned, number), np.array([r["count"] for r in largest] + [rest])


def score_texts(docs: DataFrame, pieces: list[str], training: Column, doc_id: str = "doc_id", text: str = "text", classes: str | None = None) -> DataFrame:
    """Score whole texts with the piece lattice and, for comparison, with smoothed word counts.

    A text's tokens are its words (A-Z lower-cased) and one end.  Both models
    learn from the rows where ``training`` is true.  ``classes`` names a column
    of document classes; the largest ``MOST_CLASSES`` of them get word scores of
    their own, the rest share one.  Returns ``doc_id``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 with
    add-one word counts) and ``score`` (log10 of the text's marginal
    probability).  A null or empty text is just its end.
    """
    learned = F.coalesce(training, F.lit(False))
    group, members = _classes(docs, learned, classes)
    words = blocks.written(count_words(docs, group, len(members), text), "word-counts")
    each = [F.col("counts")[i] for i in range(len(members))]
    every = sum(each[1:], each[0])
    sums = words.agg(F.count_if(every > 0), F.count_if(every == 1), F.count_if(every == 2), *[F.coalesce(F.sum(c), F.lit(0)) for c in each], *[F.count_if(c > 0) for c in each]).first()
    known_words, once, twice = sums[:3]
    totals, types = np.array(sums[3 : 3 + len(each)], float), np.array(sums[3 + len(each) :], float)
    ends = int(members.sum())
    train_tokens, train_types = int(totals.sum()) + ends, known_words + (ends > 0)

    # Absolute discounting: what is taken off each word's count pays for spelled words.
    discount = once / (once + 2 * twice) if once and twice else 0.5
    spelled = np.where(totals > 0, discount * types / np.maximum(totals, 1), 1.0)
    end = (members + 0.5) / (totals + members + 1)
    prior = np.log((members + 0.01) / (members + 0.01).sum())

    size = blocks.text_size(docs, text)
    parts = blocks.parts_for(size)
    model = docs.sparkSession.sparkContext.broadcast((pieces, fit_pieces(words, pieces)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = PieceLattice(*model.value)
        for batch in batches:
            data, offsets = text_bytes(batch["word"])
            hashes = span_hashes(data, offsets[:-1], offsets[1:])
            scores = lattice.score(batch["word"].to_pylist()).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(blocks.part_of(hashes, parts)), pa.array(hashes.view(np.int64)), batch["counts"], pa.array(scores)], ["part", "hash", "counts", "log"])

    scored = words.mapInArrow(score, "part int, hash long, counts array<long>, log float")
    dealt = blocks.text_blocks(docs, size, doc_id, text)
    id_type = dealt.schema["doc_id"].dataType.simpleString()

    def tokenize(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(table["text"])
        starts, ends, doc = word_spans(data, offsets)
        upper = (data >= 65) & (data <= 90)
        return span_hashes(data + upper.astype(np.uint8) * 32, starts, ends), doc

    def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
        hashes = known["hash"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        hashes, logs = hashes[order], known["log"].to_numpy()[order]
        counts = known["counts"].combine_chunks().flatten().to_numpy().reshape(-1, len(members))[order]
        at = [np.searchsorted(hashes, np.frombuffer(x.as_buffer(), np.uint64)) for x in asked["hashes"]]
        return pa.table({
            "block": asked["block"], "part": asked["part"],
            "counts": pa.array([counts[i].tobytes() for i in at], pa.binary()), "logs": pa.array([logs[i].tobytes() for i in at], pa.binary()),
        })

    asked = blocks.distinct_hashes(dealt, lambda table: tokenize(table)[0], parts)
    answers = asked.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(look_up, "block long, part int, counts binary, logs binary")

    def add_up(table: pa.Table, found: pa.Table) -> pa.Table:
        hashes, doc = tokenize(table)
        _, places = np.unique(hashes, return_inverse=True)
        order = np.argsort(found["part"].to_numpy())
        gather = lambda name, kind: np.frombuffer(b"".join(found[name][int(i)].as_py() for i in order), kind)
        counts, logs = gather("counts", np.int64).reshape(-1, len(members)), gather("logs", np.float32).astype(float)
        seen = counts.sum(axis=1)
        add = lambda x: np.bincount(doc, x[places], table.num_rows)
        n = np.bincount(doc, minlength=table.num_rows)
        by_class = []
        for i in range(len(members)):
            whole = np.maximum(counts[:, i] - discount, 0) / max(totals[i], 1)
            word = np.logaddexp(np.log(whole, out=np.full(len(whole), -np.inf), where=whole > 0), logs + math.log(spelled[i]))
            by_class.append(prior[i] + math.log(end[i]) + add(word + math.log1p(-end[i])))
        unit = math.log10(train_tokens + train_types + 1)
        return pa.table({
            "doc_id": table["doc_id"],
            "n_tokens": pa.array(n + 1, pa.int64()),
            "n_known": pa.array(add((seen > 0).astype(float)).astype(np.int64) + (ends > 0)),
            "train_tokens": pa.array(np.full(table.num_rows, train_tokens, np.int64)),
            "base_score": pa.array(add(np.log10(seen + 1.0) - unit) + math.log10(ends + 1) - unit),
            "score": pa.array(np.logaddexp.reduce(by_class, axis=0) / math.log(10)),
        })

    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)
