"""Long repeats found by recompression.

Recompression shortens all texts together by rounds.  A round gives each run
of one symbol a new name, then each pair of neighbours whose first symbol is
of the left and second of the right half of the alphabet.  Names are
fingerprints of what they stand for, so equal stretches get equal names in all
documents, on any machine, without a shared table of names.  Copies of a long
passage thus agree on its inner symbols, whatever stands around them.

Symbols that occur once rule out the windows around them; the windows left are
compared whole (see :mod:`adlens.llm.passages`).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from adlens.llm.passages import Anchors, repeated_passages
from adlens.llm.words import join_prints, text_index

# Rounds of naming; a symbol then stands for about four words.
ROUNDS = 5


class Symbols(NamedTuple):
    """Symbols in text order.

    Each stands for the words ``start`` to ``end`` of a ``text``; wherever the
    words ``low`` to ``high`` occur together, the same symbol does.
    """

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def _beside(symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What settles each symbol's neighbours: low and high of the left one, then of the right one.

    Where a text ends there is no neighbour, and copies elsewhere may have
    one: the word beyond the edge stands for that.
    """
    same = symbols.text[1:] == symbols.text[:-1]
    has_left, has_right = np.concatenate([[False], same]), np.concatenate([same, [False]])
    return (
        np.where(has_left, np.roll(symbols.low, 1), symbols.start - 1),
        np.where(has_left, np.roll(symbols.high, 1), symbols.end),
        np.where(has_right, np.roll(symbols.low, -1), symbols.start),
        np.where(has_right, np.roll(symbols.high, -1), symbols.end + 1),
    )


def name_runs(symbols: Symbols, prints: np.ndarray) -> Symbols:
    """Name each longest run of one symbol by the symbol and the run's length."""
    name, text = symbols.name, symbols.text
    at = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])]))
    length = np.diff(np.append(at, len(name)))
    last = at + length - 1
    runs = Symbols(
        np.where(length > 1, join_prints(name[at], length.astype(np.uint64)), name[at]),
        symbols.start[at],
        symbols.end[last],
        np.minimum.reduceat(symbols.low, at),
        np.maximum.reduceat(symbols.high, at),
        text[at],
    )
    # A run ends where the next symbol differs.  Mostly the nearest word shows
    # that; else it takes all that settles the neighbour.
    left_low, left_high, right_low, right_high = _beside(runs)
    inner_left, inner_right = runs.start > 0, runs.end < len(prints)
    shown_left = inner_left & (prints[runs.start - 1] != prints[symbols.end[at] - 1])
    shown_right = inner_right & (prints[np.minimum(runs.end, len(prints) - 1)] != prints[symbols.start[last]])
    low = np.minimum(runs.low, np.where(shown_left, runs.start - 1, left_low))
    high = np.maximum(runs.high, np.where(shown_right, runs.end + 1, right_high))
    low = np.minimum(low, np.where(shown_right, low, right_low))
    high = np.maximum(high, np.where(shown_left, high, left_high))
    return runs._replace(low=low, high=high)


def name_pairs(symbols: Symbols, round_: int) -> Symbols:
    """Name each pair of a left and a right symbol; a bit of its name tells a symbol's side."""
    is_left = (join_prints(symbols.name, np.full(1, round_, np.uint64)) >> np.uint64(63)).astype(bool)
    opens = np.zeros(len(is_left), bool)
    opens[:-1] = is_left[:-1] & ~is_left[1:] & (symbols.text[1:] == symbols.text[:-1])
    closes = np.roll(opens, 1)
    # A symbol left alone was so because of the neighbour it might have joined.
    left_low, left_high, right_low, right_high = _beside(symbols)
    alone = ~opens & ~closes
    low = np.where(alone, np.minimum(symbols.low, np.where(is_left, right_low, left_low)), symbols.low)
    high = np.where(alone, np.maximum(symbols.high, np.where(is_left, right_high, left_high)), symbols.high)
    at = np.flatnonzero(~closes)
    mate = at + opens[at]
    return Symbols(
        np.where(opens[at], join_prints(symbols.name[at], symbols.name[mate]), symbols.name[at]),
        symbols.start[at],
        symbols.end[mate],
        np.minimum(low[at], low[mate]),
        np.maximum(high[at], high[mate]),
        symbols.text[at],
    )


def recompress(prints: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> Symbols:
    """Symbols of all texts after some rounds, from the fingerprints of their words."""
    at = np.arange(len(prints))
    symbols = Symbols(prints, at, at + 1, at, at + 1, text_index(first))
    for round_ in range(rounds if len(prints) else 0):
        symbols = name_pairs(name_runs(symbols, prints), round_)
    return symbols


def symbol_anchors(prints: np.ndarray, first: np.ndarray, size: int) -> Anchors:
    """Recompression symbols as anchors for repeated windows."""
    symbols = recompress(prints, first)
    return Anchors(symbols.name, symbols.low, symbols.high)


def remove_long_repeats(docs: DataFrame, id_col: str, text_col: str, size: int = 35) -> DataFrame:
    """Remove every word in a window of ``size`` words that occurs more than once.

    For the columns returned, and for null, empty and repeated rows, see
    :func:`adlens.llm.passages.repeated_passages`.
    """
    return repeated_passages(docs, id_col, text_col, size, symbol_anchors)
