"""Words of text columns as NumPy arrays.

Operators that look at every word of a large corpus run inside Spark tasks on
Arrow columns.  This module finds the words of a whole column at once, gives
each a 64-bit fingerprint, and combines fingerprints of consecutive words into
fingerprints of windows.  Equal words or windows always have equal
fingerprints; among ``n`` different ones about ``n * n / 2**65`` pairs collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
# ASCII without digits and lower-case letters: what parts words when punctuation is ignored.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isdigit() and not "a" <= chr(b) <= "z")

# Text handled at once, in bytes; a longer single text is handled on its own.
CHUNK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of several texts, in order.

    ``first`` has one entry more than there are texts: text ``i`` owns the
    words ``first[i]`` to ``first[i + 1]``.  ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    prints: np.ndarray


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and text boundaries (one more than texts) of a string column; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]) if texts.num_chunks else pa.array([], pa.large_string())
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``size`` bytes, or one longer text."""
    _, bounds = text_buffers(texts)
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1)
        yield start, stop
        start = stop


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _MIX
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(29)
    return x


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the byte strings ``data[starts:ends]``."""
    whole = np.zeros((len(data) // 8 + 3) * 8, np.uint8)
    whole[: len(data)] = data
    blocks = whole.view("<u8")
    out = (ends - starts).astype(np.uint64) * _ODD
    left, at, which = ends - starts, starts, slice(None)
    while len(at):
        shift = ((at & 7) << 3).astype(np.uint64)
        block = blocks[at >> 3] >> shift
        # Shifting twice keeps the shift below 64 when a word starts on a block.
        block |= (blocks[(at >> 3) + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        spare = np.maximum(0, 8 - left).astype(np.uint64) << np.uint64(3)
        block = (block << spare) >> spare
        out[which] = _mix(out[which] ^ block)
        more = np.flatnonzero(left > 8)
        which = more if isinstance(which, slice) else which[more]
        left, at = left[more] - 8, at[more] + 8
    return out


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Words of each text: the longest runs without a separator byte; ``lower`` folds A-Z first."""
    data, bounds = text_buffers(texts)
    if lower:
        data = _LOWER[data]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    # A mark before each byte and at the end; texts part words as separators do.
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return Words(data, starts, ends, np.searchsorted(starts, bounds), fingerprints(data, starts, ends))


def text_ends(first: np.ndarray) -> np.ndarray:
    """For each word, the index after the last word of its text."""
    return np.repeat(first[1:], np.diff(first))


def text_index(first: np.ndarray) -> np.ndarray:
    """For each word, the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def join_prints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of pairs, which depend on the order."""
    return _mix(left * _ODD + (right ^ (right >> np.uint64(31))))


def window_prints(prints: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of each run of ``size`` neighbouring words, across texts too.

    Entry ``i`` is for the words ``i`` to ``i + size``; built from runs of
    doubling length, so the cost grows with the logarithm of ``size``.
    """
    n = len(prints) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, run, length = None, 0, prints, 1
    while True:
        if size & length:
            out = run[:n] if out is None else join_prints(out, run[done : done + n])
            done += length
        if done == size:
            return out
        run = join_prints(run[:-length], run[length:])
        length *= 2


def windows(prints: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words and fingerprints of all windows of ``size`` words that lie in one text."""
    found = window_prints(prints, size)
    starts = np.flatnonzero(np.arange(len(found)) + size <= text_ends(first)[: len(found)])
    return starts, found[starts]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and fingerprint of every ``size``-word shingle.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    starts, found = windows(words.prints, words.first, size)
    owner = text_index(words.first)[starts]
    counts = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            found = np.concatenate([found, window_prints(words.prints, n)[words.first[short]]])
            owner = np.concatenate([owner, short])
    return owner, found


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each of ``length`` positions that some interval [start, end) holds."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(steps[:length]) > 0
