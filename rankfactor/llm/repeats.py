"""Removal of word windows that occur more than once in a corpus.

Every run of ``window`` consecutive words is hashed with a Rabin-Karp rolling
hash, the hashes are counted over all documents in Spark, and windows that
occur again merge into maximal intervals of words to remove.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankfactor.llm import blocks
from rankfactor.llm.arrays import covered, runs, span_hashes, text_bytes, word_spans


def _windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of each window of a block's texts, and the text number of each word."""
    data, offsets = text_bytes(table["text"])
    starts, ends, doc = word_spans(data, offsets)
    if len(starts) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), doc
    words = span_hashes(data, starts, ends)
    first = np.flatnonzero(doc[: len(doc) - window + 1] == doc[window - 1 :])
    return first, span_hashes(words, first, first + window), doc


def remove_repeated_windows(docs: DataFrame, window: int = 35, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word covered by a window of words that also starts anywhere else.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (maximal intervals of word positions, end excluded) and
    ``kept`` (the remaining words joined by one space).  Windows are judged
    on the input, so every copy of a passage goes.  A null or empty text has
    no words and an empty ``kept``; texts shorter than a window stay whole;
    repeated rows count as separate documents.  Words are compared by 64-bit
    hashes of the window.
    """
    size = blocks.text_size(docs, text)
    parts = blocks.parts_for(size * 2)
    dealt = blocks.text_blocks(docs, size, doc_id, text)
    answers = blocks.find_repeats(dealt, lambda table: _windows(table, window)[1], parts)
    id_type = dealt.schema["doc_id"].dataType.simpleString()

    def remove(table: pa.Table, found: pa.Table) -> pa.Table:
        first, hashes, doc = _windows(table, window)
        gone = covered(first[blocks.repeated(hashes, found, parts)], window, len(doc))
        bounds = np.searchsorted(doc, np.arange(table.num_rows + 1))
        removed, kept = [], []
        for text, a, b in zip(table["text"], bounds[:-1], bounds[1:]):
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            here = gone[a:b]
            removed.append([{"start": int(x), "end": int(y)} for x, y in zip(*runs(here))] if here.any() else [])
            kept.append(b" ".join(compress(words, ~here) if removed[-1] else words))
        sums = np.concatenate([[0], np.cumsum(gone)])
        return pa.table({
            "doc_id": table["doc_id"],
            "n_words": pa.array(np.diff(bounds), pa.int64()),
            "n_removed": pa.array(sums[bounds[1:]] - sums[bounds[:-1]], pa.int64()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    schema = f"doc_id {id_type}, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept string"
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, schema)
