"""Passages that repeat in a corpus: every word in a window of ``size`` words found elsewhere.

Fingerprints of all windows would be one for each word.  So an operator first
names *anchors*: short stretches that any two copies of a window must share.
A window with an anchor that the corpus holds once can't repeat.  Only the
windows that remain are fingerprinted whole, and counted.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm import blocks
from adlens.llm.words import chunks, covered, split_words, windows


class Anchors(NamedTuple):
    """Names of stretches, and the words [low, high) that settle each name wherever they occur."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


# (word fingerprints, first word of each text, window size) -> anchors
FindAnchors = Callable[[np.ndarray, np.ndarray, int], Anchors]


def _open_windows(words, size: int, find: FindAnchors, shared: np.ndarray):
    """Start words and fingerprints of the windows all of whose anchors occur at least twice."""
    starts, prints = windows(words.prints, words.first, size)
    names, low, high = find(words.prints, words.first, size)
    once = ~blocks.holds(shared, names) & (high - low <= size)
    ruled_out = covered(len(words.prints) + 1, np.maximum(high[once] - size, 0), np.maximum(low[once] + 1, 0))
    left = ~ruled_out[starts]
    return starts[left], prints[left]


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, size: int, find: FindAnchors) -> DataFrame:
    """Mark the words of repeated passages in every document.

    Returns one row per input row: ``id``, ``n_words``, ``n_removed`` (words in
    a window of ``size`` words whose sequence also starts anywhere else, the
    same document included), ``passages`` (array of start and end word of each
    repeated stretch) and ``kept`` (the other words, joined by one space).
    Windows are judged on the input, so all copies of a passage are marked.
    Words are parted by ASCII white space.  A null or empty text has no words
    and an empty ``kept``; rows with a null or repeated id are kept as they are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows, ranges = blocks.in_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    by_block = rows.groupBy("block")

    def ask(table: pa.Table, pick) -> pa.Table:
        found = [pick(split_words(table["text"].slice(a, b - a))) for a, b in chunks(table["text"])]
        keys, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
        return blocks.requests(table["block"][0].as_py() if len(table) else 0, keys, [times], ranges)

    def ask_anchors(table: pa.Table) -> pa.Table:
        def names(words):
            anchors = find(words.prints, words.first, size)
            return anchors.names[anchors.high - anchors.low <= size]

        return ask(table, names)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared = blocks.read_repeated(answers)
        return ask(table, lambda words: _open_windows(words, size, find, shared)[1])

    def mark(table: pa.Table, answers: pa.Table) -> pa.Table:
        twice = blocks.read_repeated(answers)
        parts = [_marked(table.slice(a, b - a), size, twice) for a, b in chunks(table["text"])]
        return pa.concat_tables(parts) if parts else _marked(table, size, twice)

    shared = blocks.repeated(by_block.applyInArrow(ask_anchors, blocks.REQUEST))
    asked = by_block.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, blocks.REQUEST)
    schema = f"id {id_type}, n_words long, n_removed long, passages array<struct<start: long, end: long>>, kept string"
    return by_block.cogroup(blocks.repeated(asked).groupBy("block")).applyInArrow(mark, schema)


def _marked(table: pa.Table, size: int, twice: np.ndarray) -> pa.Table:
    words = split_words(table["text"])
    starts, prints = windows(words.prints, words.first, size)
    starts = starts[blocks.holds(twice, prints)]
    gone = covered(len(words.prints), starts, starts + size)
    # A passage ends where its text does, even if the next text begins with another one.
    edge = np.zeros(len(gone) + 1, bool)
    edge[words.first] = True
    before = np.concatenate([[False], gone])
    after = np.concatenate([gone, [False]])
    begins = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    n_gone = np.concatenate([[0], np.cumsum(gone)])[words.first]
    kept = []
    for text, a, b, lost in zip(table["text"], words.first, words.first[1:], np.diff(n_gone)):
        own = (text.as_py() or "").encode().split()
        kept.append(b" ".join(compress(own, ~gone[a:b]) if lost else own).decode())
    first = np.searchsorted(begins, words.first)
    origin = words.first[np.searchsorted(first, np.arange(len(begins)), "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(begins - origin), pa.array(ends - origin)], ["start", "end"])
    return pa.table(
        {
            "id": table["id"],
            "n_words": np.diff(words.first),
            "n_removed": np.diff(n_gone),
            "passages": pa.ListArray.from_arrays(first.astype(np.int32), spans),
            "kept": pa.array(kept, pa.string()),
        }
    )
