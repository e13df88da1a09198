"""Repeated passages found with a sparse suffix array.

A suffix array of a corpus sorts the text from every word on.  It suffices to
keep the suffixes at *minimisers*: positions whose next few words have the
smallest fingerprint among some neighbours.  The choice depends on the words
alone, so copies of a passage keep the same suffixes.  These are sorted by the
fingerprint of their opening words, in ranges over the cluster, and each is
compared with its neighbours in that order.

Where neighbours agree, the match is extended to the left and right: all
windows around the suffix are compared whole (see :mod:`adlens.llm.passages`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from adlens.llm.passages import Anchors, repeated_passages
from adlens.llm.words import text_ends, window_prints

# Words whose fingerprint ranks a position, and the neighbouring positions it is ranked among.
RANKED_WORDS = 3
NEIGHBOURS = 16


def minimisers(ranks: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """For each run of ``neighbours`` ranks, the position of the smallest, the first if several are."""
    at, length = np.arange(len(ranks)), 1
    while length < neighbours:
        step = min(length, neighbours - length)
        left, right = at[:-step], at[step:]
        at = np.where(ranks[left] <= ranks[right], left, right)
        length += step
    return at


def suffix_anchors(prints: np.ndarray, first: np.ndarray, size: int) -> Anchors:
    """Opening words of the suffixes at minimisers.

    The first positions of a window choose its minimiser, and the window holds
    all the opening words from there on.
    """
    neighbours = min(NEIGHBOURS, size - RANKED_WORDS + 1)
    opening = size - neighbours + 1
    if len(prints) < size:
        return Anchors(np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
    chosen = minimisers(window_prints(prints, RANKED_WORDS), neighbours)[: len(prints) - size + 1]
    # Neighbouring windows with one minimiser share its suffix.
    start = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(start[1:], len(chosen)) - 1
    at = chosen[start]
    inside = at + opening <= text_ends(first)[at]
    anchors = Anchors(window_prints(prints, opening)[at], last, start + size)
    return Anchors(*(x[inside] for x in anchors))


def repeated_text(docs: DataFrame, id_col: str, text_col: str, size: int = 50) -> DataFrame:
    """Mark passages of at least ``size`` words that occur more than once.

    ``size`` is 3 at least.  For the columns returned, and for null, empty and
    repeated rows, see :func:`adlens.llm.passages.repeated_passages`.
    """
    if size < RANKED_WORDS:
        raise ValueError(f"size must be at least {RANKED_WORDS}")
    return repeated_passages(docs, id_col, text_col, size, suffix_anchors)
