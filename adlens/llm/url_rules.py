"""URL filter that follows all its wildcard patterns at once.

A pattern holds literal characters, ``*`` for any characters but ``/``, and
``**`` for any characters.  Each literal of each pattern is one bit of a wide
word.  For every character of a URL, a shift moves all patterns on, a mask
keeps those whose next literal it is, and a second mask keeps those that wait
at a wildcard.  So the cost doesn't grow with the number of patterns that
could match, and no pattern needs backtracking.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import text_buffers

# Bytes of automaton state held at once.
_STATE_BYTES = 16 << 20


class Rule(NamedTuple):
    """A host with all its subdomains, and the start of the path, such as ``example.com/de/``."""

    text: str
    verdict: str


class Patterns(NamedTuple):
    """Bit masks, one row of 64-bit words for each byte value, and each pattern's first and last bit."""

    step: np.ndarray
    wait: np.ndarray
    first: np.ndarray
    last: np.ndarray


def pack_patterns(patterns: Sequence[str]) -> Patterns:
    """Lay patterns side by side in wide words; each has a bit for its start, then one for each literal byte."""
    step: list[tuple[int, int]] = []
    wait: list[tuple[int, bool]] = []
    first, last, bit = [], [], -1
    for pattern in patterns:
        bit += 1
        first.append(bit)
        for part in re.findall(r"\*\*|\*|[^*]+", pattern):
            if part[0] == "*":
                wait.append((bit, part == "**"))
            else:
                for byte in part.encode():
                    bit += 1
                    step.append((byte, bit))
        last.append(bit)
    width = bit // 64 + 1
    steps, waits = np.zeros((2, 256, width), np.uint64)
    for byte, at in step:
        steps[byte, at // 64] |= np.uint64(1 << at % 64)
    for at, any_byte in wait:
        mask = waits[:, at // 64]
        slash = mask[ord("/")]
        mask |= np.uint64(1 << at % 64)
        if not any_byte:
            mask[ord("/")] = slash
    return Patterns(steps, waits, np.array(first, np.int64), np.array(last, np.int64))


def _bits(state: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (state[:, at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def match(texts: pa.Array, patterns: Patterns) -> np.ndarray:
    """Whether each text, whole, fits each pattern."""
    data, bounds = text_buffers(texts)
    width = patterns.step.shape[1]
    start = np.zeros(width, np.uint64)
    np.bitwise_or.at(start, patterns.first // 64, np.uint64(1) << (patterns.first % 64).astype(np.uint64))
    out = np.zeros((len(texts), len(patterns.last)), bool)
    rows = max(1, _STATE_BYTES // (8 * width))
    for low in range(0, len(texts), rows):
        at, end = bounds[low : low + rows + 1][:-1], bounds[low + 1 : low + rows + 1]
        state = np.tile(start, (len(at), 1))
        open_, offset = np.flatnonzero(at < end), 0
        while len(open_):
            byte = data[at[open_] + offset]
            now = state[open_]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[open_] = moved & patterns.step[byte] | now & patterns.wait[byte]
            offset += 1
            open_ = open_[at[open_] + offset < end[open_]]
        out[low : low + rows] = _bits(state, patterns.last)
    return out


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def judge_urls(
    pages: DataFrame, id_col: str, url_col: str, rules: Sequence[Rule], blocked: Sequence[str] = ()
) -> DataFrame:
    """Allow or block each URL.

    The longest of the ``rules`` that fits decides, the first of equally long
    ones.  Where none fits, a URL is blocked if host and path fit one of the
    ``blocked`` patterns, else allowed.  Returns ``id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``.  A null URL, or one without
    ``://``, has an empty host and path.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    globs = [prefix + r.text + "**" for r in ranked for prefix in ("", "*.")]
    patterns = pack_patterns([*globs, *blocked])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = match(batch.column("url"), patterns)
            by_rule = fits[:, : len(globs)].reshape(len(fits), len(ranked), 2).any(axis=2)
            best = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1) if ranked else 0, -1)
            spam = fits[:, len(globs) :].any(axis=1)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "host": batch.column("host"),
                    "path": batch.column("path"),
                    "rule": pa.array([ranked[b].text if b >= 0 else None for b in best], pa.string()),
                    "verdict": pa.array(
                        [ranked[b].verdict if b >= 0 else "block" if s else "allow" for b, s in zip(best, spam)], pa.string()
                    ),
                }
            )

    id_type = pages.schema[id_col].dataType.simpleString()
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    return parts.withColumn("url", F.concat("host", "path")).mapInArrow(
        judge, f"id {id_type}, host string, path string, rule string, verdict string"
    )
