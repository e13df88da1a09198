"""Counts of fingerprints over a whole corpus, asked for by blocks of documents.

A table of all n-grams or windows of a corpus is too large to broadcast, and a
row per word is costly to shuffle.  Here documents are dealt into blocks of a
few megabytes.  Each block sends the fingerprints it holds, once each with
their number, as sorted byte strings: one for each of many ranges of
fingerprints.  Each range adds up the numbers and answers every block that
asked.  A very frequent fingerprint costs a range one entry per block, and a
large group of copies is spread over all blocks, so no task gathers a group.

Blocks and ranges have bounded sizes, and their number follows the corpus.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
RANGE_BYTES = 12 << 20

REQUEST = "block long, range long, keys binary, times binary"
ANSWER = "block long, range long, answer binary"


class Blocks(NamedTuple):
    """Documents with a ``block`` column, and the number of fingerprint ranges to use."""

    rows: DataFrame
    ranges: int


def in_blocks(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Deal documents into blocks of about ``block_bytes`` of the column ``text``.

    A document longer than that lies in one block whole.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    block = F.pmod(F.xxhash64(*docs.columns), F.lit(size // block_bytes + 1))
    return Blocks(docs.withColumn("block", block), size // RANGE_BYTES + 1)


def requests(block: int, keys: np.ndarray, times: list[np.ndarray], ranges: int) -> pa.Table:
    """Rows asking for the totals of sorted, distinct ``keys``; ``times`` holds their numbers here."""
    bounds = np.searchsorted(keys, np.arange(1, ranges).astype(np.uint64) * np.uint64((2**64 - 1) // ranges))
    bounds = np.concatenate([[0], bounds, [len(keys)]])
    used = np.flatnonzero(np.diff(bounds))
    numbers = np.stack(times).astype("<i8")
    return pa.table(
        {
            "block": pa.array(np.full(len(used), block), pa.int64()),
            "range": pa.array(used, pa.int64()),
            "keys": pa.array([pack_keys(keys[bounds[r] : bounds[r + 1]]) for r in used], pa.binary()),
            "times": pa.array([pack(numbers[:, bounds[r] : bounds[r + 1]]) for r in used], pa.binary()),
        }
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted fingerprints as the first one and the steps between them, after one byte that tells the steps' width."""
    steps = np.diff(keys)
    width = max(1, -(-int(steps.max()).bit_length() // 8)) if len(steps) else 1
    return bytes([width]) + keys[:1].tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    """Fingerprints from :func:`pack_keys`."""
    steps = np.frombuffer(data, np.uint8, offset=9).reshape(-1, data[0])
    keys = np.zeros((len(steps) + 1, 8), np.uint8)
    keys[1:, : data[0]] = steps
    keys[0] = np.frombuffer(data, np.uint8, 8, offset=1)
    return np.cumsum(keys.view("<u8").ravel(), dtype=np.uint64)


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed, after one byte that tells their width; bytes of the same weight stand together."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not numbers.size or numbers.max() < 1 << (8 * w - 1))
    weights = numbers.astype(f"<i{width}").reshape(-1, 1).view(np.uint8).T
    return bytes([width]) + zlib.compress(weights.tobytes(), 1)


def unpack(data: bytes, rows: int) -> np.ndarray:
    """Numbers from :func:`pack`, in ``rows`` rows."""
    weights = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(weights.T).view(f"<i{data[0]}").reshape(rows, -1)


def _sorted_totals(table: pa.Table, kinds: int):
    """Requests of one range: bounds of each, order of their keys, number of each key, its totals."""
    keys = [unpack_keys(k.as_py()) for k in table["keys"]]
    bounds = np.cumsum([0, *map(len, keys)])
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    times = np.concatenate([unpack(t.as_py(), kinds) for t in table["times"]], axis=1)
    totals = np.add.reduceat(times[:, order], np.flatnonzero(new), axis=1, dtype=np.int64)
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return bounds, which, totals


def totals(asked: DataFrame, kinds: int = 1) -> DataFrame:
    """Answer each request with the totals of its keys over all blocks, in the order asked."""

    def add_up(table: pa.Table) -> pa.Table:
        bounds, which, sums = _sorted_totals(table, kinds)
        answers = [pack(sums[:, which[a:b]]) for a, b in zip(bounds, bounds[1:])]
        return pa.table([table["block"], table["range"], pa.array(answers, pa.binary())], ["block", "range", "answer"])

    return asked.groupBy("range").applyInArrow(add_up, ANSWER)


def read_totals(answers: pa.Table, kinds: int = 1) -> np.ndarray:
    """Totals for a block's sorted keys, one row for each kind of number."""
    parts = [unpack(a.as_py(), kinds) for a in answers.sort_by("range")["answer"]]
    return np.concatenate(parts, axis=1).astype(np.int64) if parts else np.zeros((kinds, 0), np.int64)


def repeated(asked: DataFrame) -> DataFrame:
    """Answer each request with those of its keys that occur at least twice in all blocks together."""

    def find(table: pa.Table) -> pa.Table:
        bounds, which, sums = _sorted_totals(table, 1)
        often = sums[0] > 1
        answers = [
            unpack_keys(k.as_py())[often[which[a:b]]].tobytes()
            for k, a, b in zip(table["keys"], bounds, bounds[1:])
        ]
        return pa.table([table["block"], table["range"], pa.array(answers, pa.binary())], ["block", "range", "answer"])

    return asked.groupBy("range").applyInArrow(find, ANSWER)


def read_repeated(answers: pa.Table) -> np.ndarray:
    """Sorted keys of a block that occur at least twice in the corpus."""
    parts = [np.frombuffer(a.as_buffer(), "<u8") for a in answers.sort_by("range")["answer"]]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def holds(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each of ``wanted``, whether the sorted ``keys`` hold it."""
    if not len(keys):
        return np.zeros(len(wanted), bool)
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted
