"""Numpy helpers over Arrow text columns: byte buffers, word spans and rolling hashes.

Everything here works on one batch of texts inside a task.  Texts are handled
as one flat byte array plus offsets, so no step loops over words in Python.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Word separators: space and the control characters tab to carriage return.
SEPARATORS = b" \t\n\x0b\x0c\r"

_IS_SEPARATOR = np.isin(np.arange(256), np.frombuffer(SEPARATORS, np.uint8))
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 18
_powers: dict[int, np.ndarray] = {}


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts (or binaries) of a column as one byte array and ``len + 1`` offsets; null is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    if not chunks:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.large_binary() if pa.types.is_binary(chunks[0].type) else pa.large_string()
    joined = pa.concat_arrays([pc.fill_null(c.cast(wide), pa.scalar("" if wide == pa.large_string() else b"", wide)) for c in chunks])
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = joined.buffers()[2]
    flat = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word; words never cross from one text to the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = ~_IS_SEPARATOR[data]
    before = np.concatenate([[False], inside[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate([inside[1:], [False]])
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _CHUNK + 1024), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for spans whose starts and ends both ascend.

    Prefix sums of ``value * base**i`` give the hash of any span with one
    subtraction; multiplying by the inverse power makes it independent of
    the span's place.  Sums run over bounded chunks, whatever the length.
    """
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    inverse = pow(_BASE, -1, 1 << 64)
    cuts = np.unique(np.searchsorted(starts, np.arange(starts[0], starts[-1] + 1, _CHUNK)))
    for a, b in zip(cuts, [*cuts[1:], len(starts)]):
        lo, hi = starts[a], ends[b - 1]
        prefix = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum((values[lo:hi].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, hi - lo), out=prefix[1:])
        first = starts[a:b] - lo
        out[a:b] = mix((prefix[ends[a:b] - lo] - prefix[first]) * _power_table(inverse, hi - lo + 1)[first])
    return out


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in a window of ``width`` places that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + width, n), -1)
    return np.cumsum(edges[:-1]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]
