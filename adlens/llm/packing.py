"""Pack tokenised documents into sequences of a fixed length.

Documents of one length are alike to a packer, so the plan is made for the
number of pieces of each length: at most as many numbers as a sequence has
tokens, whatever the size of the corpus.  Lengths are placed from the longest
down, each where it leaves the least room.  Sequences with the same content
are planned together, as a run of neighbouring numbers.  The pieces of a length
then take the places planned for it in the order of their ranks.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.ranks import ranked
from adlens.llm.word_tokens import WordTokens
from adlens.llm.words import chunks

ID_BYTES = 4


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordTokens:
    """Kept by the Python process, so that its next tasks know the words of those before."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return WordTokens(tokenizer)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """(id, piece, start, length, ids) for each document, cut into pieces of ``size`` tokens, of which the last may be shorter.

    ``tokenizer`` is the JSON text of a tokenizer that never joins tokens across
    spaces and line ends, so each word is encoded once.  ``end_id`` follows the
    tokens of every document; a null or empty text has no others.  ``ids`` are
    little-endian unsigned 32-bit numbers, and ``start`` counts the document's
    tokens before the piece.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                texts = pc.replace_substring(pc.fill_null(part.column("text"), ""), "\n", " ")
                tokens, first = encoder.ids(pc.split_pattern(texts, " "))
                tokens = np.insert(tokens, first[1:], end_id)
                first = first + np.arange(len(first))
                pieces = -(-np.diff(first) // size)
                owners = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                bounds = np.append(first[owners] + piece * size, len(tokens))
                buffers = [None, pa.py_buffer(bounds * ID_BYTES), pa.py_buffer(tokens.astype("<u4"))]
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owners), buffers).cast(pa.binary())
                columns = [part.column("id").take(pa.array(owners)), piece.astype(np.int32), piece * size, np.diff(bounds), ids]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary")


class Places(NamedTuple):
    """Pieces of one length, ranked ``first_rank`` and on, go to as many neighbouring sequences, all at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    offset: int


def plan(counts: dict[int, int], size: int) -> list[Places]:
    """Best-fit plan for ``counts`` pieces of each length in sequences of ``size`` tokens."""
    planned: list[Places] = []
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: first sequence and number of alike ones
    rooms: list[int] = []
    used = 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            if not open_runs[room]:
                heapq.heappush(rooms, room)
            open_runs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        # The lengths still to come are no longer than this one, so runs with too little room wait for them.
        tight = []
        while left:
            while rooms and (rooms[0] < length or not open_runs[rooms[0]]):
                room = heapq.heappop(rooms)
                if open_runs[room]:
                    tight.append(room)
            if rooms:
                room = rooms[0]
                first, number = open_runs[room].pop()
            else:
                room, first = size, used
                number = -(-left // (size // length))
                used += number
            # The tightest sequence stays the tightest until it is full, so it takes all it can.
            each = room // length
            full = min(number, left // each)
            some = min(left - full * each, each) if full < number else 0
            for at in range(each):
                takers = full + (at < some)
                if takers:
                    planned.append(Places(length, rank, takers, first, size - room + at * length))
                    rank += takers
                    left -= takers
            leave(room - each * length, first, full)
            if full < number:
                leave(room - some * length, first + full, 1)
                leave(room, first + full + 1, number - full - 1)
        for room in tight:
            heapq.heappush(rooms, room)
    return planned


def pack(pieces: DataFrame, length_col: str, order: list[str], size: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of ``size`` tokens as best fit gives, without gaps.

    Lengths lie between 1 and ``size``.  ``order`` are columns that rank pieces
    of one length; equal ones are taken in any order.  Columns named like the
    new ones are replaced.
    """
    spark = pieces.sparkSession
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    keys = {f"_key{n}": F.col(c) for n, c in enumerate(order)}
    rows = pieces.select(F.struct(*kept).alias("_row"), F.col(length_col).cast("long").alias("_length"), *[c.alias(k) for k, c in keys.items()])
    ranks = ranked(rows, ["_length"], list(keys))
    # One row for each length: no more than a sequence has tokens.
    counts = {r["_length"]: r["group_size"] for r in ranks.filter("rank = 0").select("_length", "group_size").collect()}
    if any(length is None or not 1 <= length <= size for length in counts):
        raise ValueError(f"pieces must have 1 to {size} tokens")
    schema = "_length long, _first long, _pieces long, _sequence long, offset long"
    places = F.broadcast(spark.createDataFrame(plan(counts, size), schema))
    taken = ranks.join(places, "_length").filter("rank >= _first AND rank < _first + _pieces")
    return taken.select("_row.*", (F.col("_sequence") + F.col("rank") - F.col("_first")).alias("sequence_id"), "offset")
