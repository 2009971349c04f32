"""Suffix order with common-prefix lengths, by induced sorting through disk-backed queues.

The suffixes that begin a rising stretch of text are named and sorted first, by
recursion on the string of their names.  Their order then induces that of all
others: whenever a suffix is taken from the queues in order, the one that
starts a place earlier is put into the queue of its first letter, together with
the length of the prefix it shares with the last one put there.  Queues are read
and written in whole runs and go to a temporary file beyond a memory bound.
"""

from __future__ import annotations

import tempfile

import numpy as np

from rankfactor.llm.arrays import mix

QUEUE_BYTES = 64 << 20
_BASE = 0x9E3779B97F4A7C15


class LetterQueues:
    """A first-in, first-out queue of (place, common prefix) runs for each letter, spilled to disk beyond a bound."""

    def __init__(self, limit: int = QUEUE_BYTES):
        self.limit, self.held = limit, 0
        self.runs: dict[int, list] = {}
        self.file = None

    def push(self, letters: np.ndarray, places: np.ndarray, shared: np.ndarray) -> None:
        """Append entries; ``letters`` is sorted."""
        places, shared = places.astype(np.int32), shared.astype(np.int32)
        cuts = np.flatnonzero(np.diff(letters, prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(letters)]):
            self.runs.setdefault(int(letters[a]), []).append((places[a:b], shared[a:b]))
        self.held += places.nbytes + shared.nbytes
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for letter, runs in self.runs.items():
            for i, run in enumerate(runs):
                if isinstance(run[0], np.ndarray):
                    at = self.file.tell()
                    self.file.write(run[0].tobytes() + run[1].tobytes())
                    runs[i] = (at, len(run[0]))
        self.held = 0

    def pop(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Everything in the queue of a letter, in order."""
        out = []
        for first, second in self.runs.pop(letter, []):
            if not isinstance(first, np.ndarray):
                self.file.seek(first)
                first, second = np.frombuffer(self.file.read(8 * second), np.int32).reshape(2, -1)
            out.append((first, second))
        if not out:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        return tuple(np.concatenate(x) for x in zip(*out))


class _Induction:
    """One pass that puts the left neighbours of scanned suffixes into the queues of their letters."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, limit: int):
        self.text, self.wanted, self.limit = text, wanted, limit
        self.queues = LetterQueues()
        # Smallest common prefix scanned since a letter's queue got its last entry.
        self.since = np.full(int(text.max()) + 1 if limit else 1, -1, np.int64)

    def scan(self, places: np.ndarray, shared: np.ndarray, letter: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Scan suffixes in order; returns entries for the queue of ``letter``, which is being read."""
        before = places - 1
        pick = np.flatnonzero((before >= 0) & self.wanted[before])
        letters = self.text[before[pick]].astype(np.int64)
        order = np.argsort(letters.astype(np.int32), kind="stable")
        pick, letters = pick[order], letters[order]
        common = self._common(pick, letters, shared) if self.limit else np.zeros(len(pick), np.int64)
        same = letters == letter
        self.queues.push(letters[~same], before[pick[~same]], common[~same])
        return before[pick[same]], common[same]

    def _common(self, pick: np.ndarray, letters: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Prefix that each new entry shares with the one before it in its queue: one more than the scanned minimum."""
        if not len(shared):
            return np.zeros(0, np.int64)
        padded = np.append(shared, self.limit)
        overall = shared.min()
        new = np.diff(letters, prepend=-1) != 0
        begin = np.where(new, 0, np.roll(pick, 1) + 1)
        low = np.minimum.reduceat(padded, np.column_stack([begin, pick + 1]).ravel())[::2] if len(pick) else np.zeros(0, np.int64)
        low = np.where(new, np.minimum(low, self.since[letters]), low)
        np.minimum(self.since, overall, out=self.since)
        last = np.flatnonzero(np.append(new[1:], True)) if len(pick) else pick
        after = np.minimum.accumulate(padded[::-1])[::-1]
        self.since[letters[last]] = after[pick[last] + 1]
        return np.minimum(low + 1, self.limit)


def _refine(rank: np.ndarray, some: np.ndarray, key: np.ndarray) -> None:
    """Split groups of equal rank by ``key``; a rank is the place of its group in sorted order."""
    order = np.lexsort((key, rank[some]))
    old, key = rank[some][order], key[order]
    place = np.arange(len(some))
    group = np.diff(old, prepend=-1) != 0
    fresh = group | np.concatenate([[True], key[1:] != key[:-1]])
    start = np.maximum.accumulate(np.where(group, place, 0))
    rank[some[order]] = old + np.maximum.accumulate(np.where(fresh, place, 0)) - start


def _tied(rank: np.ndarray) -> np.ndarray:
    """Places whose rank is not theirs alone."""
    return np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (the end counts as smallest)."""
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    up = np.append(text[change[:-1]] < text[change[:-1] + 1], False)
    return np.repeat(up, np.diff(change, prepend=-1))


def _name(text: np.ndarray, rising: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Rank of the stretch from each start to the next one, both letters included."""
    code = np.append(2 * text.astype(np.int64) + rising + 1, 0)
    bits = int(code.max()).bit_length()
    width = 62 // bits
    lengths = np.append(starts[1:], len(text)) - starts + 1
    rank, some, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(some):
        key = np.zeros(len(some), np.int64)
        for i in range(at, at + width):
            key = key << bits | np.where(i < lengths[some], code[np.minimum(starts[some] + i, len(text))], 0)
        _refine(rank, some, key)
        at += width
        some = some[lengths[some] > at]
    return rank


def _order(rank: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of ranks."""
    tied = _tied(rank)
    if not len(tied):
        return np.argsort(rank)
    names, text = np.unique(rank, return_inverse=True)
    if len(text) > 64 * len(names):  # well-filled queues: induce again
        return sort_suffixes(text, 0)[0]
    step = 1
    rank = rank.copy()
    while len(tied):  # sparse ones: compare twice as many names each time
        follow = tied + step
        key = np.where(follow < len(rank), rank[np.minimum(follow, len(rank) - 1)], -1)
        _refine(rank, tied, key)
        tied, step = tied[np.isin(tied, _tied(rank), assume_unique=True)], 2 * step
    return np.argsort(rank)


class _Prefixes:
    """Common prefix of two places, up to a limit, by comparing hashes of halving lengths."""

    def __init__(self, text: np.ndarray, limit: int):
        steps = np.full(len(text) + 1, _BASE, np.uint64)
        steps[0] = 1
        self.power, self.limit, self.n = np.cumprod(steps), limit, len(text)
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(mix(text.astype(np.uint64) + np.uint64(1)) * self.power[:-1], out=self.sums[1:])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = np.minimum(a, b), np.maximum(a, b)
        found = np.zeros(len(a), np.int64)
        shift = self.power[b - a]
        for step in reversed([1 << i for i in range(self.limit.bit_length())]):
            end = found + step
            ok = (end <= self.limit) & (b + end <= self.n)
            end = np.where(ok, end, 0)
            ok &= (self.sums[a + end] - self.sums[a]) * shift == self.sums[b + end] - self.sums[b]
            found = np.where(ok, end, found)
        return found


def sort_suffixes(text: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of ``text`` (under 2**31 letters) in ascending order, and the prefix each shares with the one before, up to ``limit``.

    With ``limit`` 0 only the order is worked out.
    """
    n = len(text)
    if n < 2:
        return np.arange(n), np.zeros(n, np.int64)
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds):
        seeds = seeds[_order(_name(text, rising, seeds))]
    prefixes = _Prefixes(text, limit) if limit else None

    def common(a, b) -> np.ndarray:
        return (prefixes.common(a, b) if limit else np.zeros(len(a))).astype(np.int32)

    seed_shared = np.concatenate([[0], common(seeds[:-1], seeds[1:])]).astype(np.int32)[: len(seeds)]
    letters = np.unique(text)
    cuts = np.searchsorted(text[seeds], letters)

    def bucket(step: _Induction, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Read a letter's queue to its end, with what is added while reading."""
        done, run = [], step.queues.pop(letter)
        while len(run[0]):
            done.append(run)
            run = tuple(x.astype(np.int32) for x in step.scan(*run, letter))
        return tuple(np.concatenate(x) for x in zip(*done)) if done else run

    falling: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    step = _Induction(text, ~rising, limit)
    step.queues.push(text[-1:].astype(np.int64), np.array([n - 1]), np.zeros(1, np.int64))  # the last letter follows the end
    if limit:
        step.since[text[-1]] = limit
    for letter, a, b in zip(letters.tolist(), cuts, [*cuts[1:], len(seeds)]):
        places, shared = falling[letter] = bucket(step, letter)
        if b > a:
            first = common(places[-1:], seeds[a : a + 1]) if len(places) else np.zeros(1, np.int32)
            step.scan(seeds[a:b], np.concatenate([first, seed_shared[a + 1 : b]]))

    order, lengths = [], []
    step = _Induction(text, rising, limit)
    for letter in letters[::-1].tolist():
        places, shared = bucket(step, letter)
        below, below_shared = falling.pop(letter)
        if len(below):  # now downwards: each shares with the one after it
            first = common(places[-1:], below[-1:]) if len(places) else np.zeros(1, np.int32)
            down = below[::-1], np.concatenate([first, below_shared[:0:-1]])
            step.scan(*down)
            places, shared = np.concatenate([places, down[0]]), np.concatenate([shared, down[1]])
        order.append(places)
        shared[:1] = 0
        lengths.append(shared)
    order, lengths = np.concatenate(order)[::-1], np.concatenate(lengths)[::-1]
    lengths = np.roll(lengths, 1)
    lengths[0] = 0
    return order, lengths
