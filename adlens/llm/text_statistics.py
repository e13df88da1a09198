"""Counts that describe the quality of a text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from adlens.llm.words import (
    NOT_ALPHANUMERIC, WHITE_SPACE, chunks, covered, fingerprints, split_words, text_buffers, text_index, windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_capitals", "n_listed_words",
)


def _again(owner: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of their text, and which equal an earlier one."""
    order = np.lexsort((prints, owner))
    same = (np.diff(prints[order]) == 0) & (np.diff(owner[order]) == 0)
    any_, later = np.zeros(len(prints), bool), np.zeros(len(prints), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def count_texts(texts: pa.Array | pa.ChunkedArray, listed: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text; ``listed`` holds the sorted fingerprints of listed words."""
    data, bounds = text_buffers(texts)

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[bounds])

    words = split_words(texts)
    owner = text_index(words.first)
    n_words = np.diff(words.first)
    white, symbol = np.zeros((2, 256), bool)
    white[list(WHITE_SPACE)] = symbol[list(SYMBOLS)] = True

    lines = split_words(texts, b"\n")
    words_before = np.searchsorted(words.starts, np.stack([lines.starts, lines.ends]))
    spoken = words_before[0] < words_before[1]
    line_owner = text_index(lines.first)[spoken]
    later_line = _again(line_owner, lines.prints[spoken])[1]

    starts, prints = windows(words.prints, words.first, REPEAT_WORDS)
    starts = starts[_again(owner[starts], prints)[0]]
    repeated = covered(len(owner), starts, starts + REPEAT_WORDS)

    plain = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    at_list = np.isin(plain.prints, listed)

    def per_owner(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(n_words))

    return {
        "n_words": n_words,
        "word_chars": per_text(~white[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(symbol[data]),
        "n_dup_lines": per_owner(line_owner[later_line]),
        "n_repeat_words": per_owner(owner[repeated]),
        "n_distinct_words": per_owner(owner[~_again(owner, words.prints)[1]]),
        "n_capitals": per_text((data >= ord("A")) & (data <= ord("Z"))),
        "n_listed_words": per_owner(text_index(plain.first)[at_list]),
    }


def text_counts(docs: DataFrame, text_col: str, listed_words: Sequence[str] = ()) -> DataFrame:
    """The other columns of ``docs`` with the counts of its text.

    Words are parted by ASCII white space.  ``word_chars`` is code points in
    words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with
    a word that equal an earlier line, ``n_repeat_words`` words in 8-word
    windows found twice or more in the text, ``n_capitals`` letters A-Z, and
    ``n_listed_words`` occurrences of ``listed_words`` in any case, beside
    punctuation too.  A null or empty text has zeros.  Columns named like a count
    are replaced.
    """
    encoded = [w.encode() for w in listed_words]
    ends = np.cumsum([0, *map(len, encoded)], dtype=np.int64)
    listed = np.sort(fingerprints(np.frombuffer(b"".join(encoded), np.uint8), ends[:-1], ends[1:]))
    rest = [c for c in docs.columns if c != text_col and c not in COUNTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column(text_col)):
                part = batch.slice(a, b - a)
                counts = count_texts(part.column(text_col), listed)
                columns = [*part.columns[:-1], *(pa.array(counts[c], pa.int64()) for c in COUNTS)]
                yield pa.RecordBatch.from_arrays(columns, [*rest, *COUNTS])

    schema = StructType([docs.schema[c] for c in rest] + [StructField(c, LongType()) for c in COUNTS])
    return docs.select(*rest, text_col).mapInArrow(count, schema)
