"""Benchmark passages in documents, by a prefix-filtered join.

A benchmark item is cut into windows of some words; a shorter item is one
window.  A document can hold a window only if it holds the window's rarest
word, so that word alone is joined.  Where it stands in the window gives the
one place in the document where the window would begin; the place must lie in
the document, window and all, and the words there are compared whole.

The items are the query side: their windows are taken in blocks of bounded
size, and all documents are read for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import NOT_ALPHANUMERIC, chunks, covered, split_words, text_ends, text_index, window_prints
from adlens.session import shared_root

# Windows sent to every task at once; 2 million take about 250 MB.
BLOCK_WINDOWS = 500_000

_ITEM_WINDOWS = "item_id {}, window long, size long, words array<long>"


def _item_windows(size: int):
    """Windows of items, each with its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), NOT_ALPHANUMERIC, lower=True)
            rows = []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first, words.first[1:]):
                width = min(size, b - a)
                if width:
                    prints = window_prints(words.prints[a:b], width).view(np.int64)
                    own = words.prints[a:b].view(np.int64)
                    rows += [(item, int(p), int(width), own[i : i + width].tolist()) for i, p in enumerate(prints)]
            columns = list(zip(*rows)) or [[], [], [], []]
            types = [batch.schema.field("item_id").type, pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "window", "size", "words"])

    return cut


def _word_counts(vocabulary: np.ndarray):
    """How often each word of the sorted ``vocabulary`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                prints = split_words(batch.column("text").slice(a, b - a), NOT_ALPHANUMERIC, lower=True).prints
                at = np.minimum(np.searchsorted(vocabulary, prints), len(vocabulary) - 1)
                times += np.bincount(at[vocabulary[at] == prints], minlength=len(vocabulary))
        seen = np.flatnonzero(times)
        yield pa.record_batch({"word": vocabulary[seen].view(np.int64), "times": times[seen]})

    return count


def _prefixes(windows: pd.DataFrame, times: dict[int, int]) -> np.ndarray:
    """Rarest word, its place, size, fingerprint and number of each window whose words all occur.

    Sorted by the word.
    """
    rows = []
    for number, window, size, words in zip(windows["number"], windows["window"], windows["size"], windows["words"]):
        count, word, place = min((times.get(w, 0), w, i) for i, w in enumerate(words.tolist()))
        if count:
            rows.append((word, place, size, window, number))
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.argsort(table[:, 0].astype(np.uint64))]


def _find(prefixes: np.ndarray, items: pa.Array):
    """Hit words and items of each document; ``items`` has the id of each window's number."""
    anchors, place, sizes, wanted, number = (np.ascontiguousarray(c) for c in prefixes.T)
    anchors, wanted = anchors.view(np.uint64), wanted.view(np.uint64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                words = split_words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                low = np.searchsorted(anchors, words.prints, "left")
                many = np.searchsorted(anchors, words.prints, "right") - low
                at = np.repeat(np.arange(len(many)), many)
                which = np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many) + low[at]
                start, end = at - place[which], at - place[which] + sizes[which]
                owner = text_index(words.first)
                fits = (start >= words.first[owner[at]]) & (end <= text_ends(words.first)[at])
                start, end, which = start[fits], end[fits], which[fits]
                same = np.zeros(len(start), bool)
                for size in np.unique(sizes[which]):
                    of_size = np.flatnonzero(sizes[which] == size)
                    same[of_size] = window_prints(words.prints, size)[start[of_size]] == wanted[which[of_size]]
                start, end, which = start[same], end[same], which[same]
                hit = covered(len(words.prints), start, end)
                found = np.unique(np.stack([owner[start], number[which]]), axis=1)
                ids = items.take(pa.array(found[1]))
                bounds = np.searchsorted(found[0], np.arange(b - a + 1)).astype(np.int32)
                places = np.flatnonzero(hit)
                hits = pa.ListArray.from_arrays(
                    np.searchsorted(places, words.first).astype(np.int32),
                    pa.array(places - words.first[owner[places]]),
                )
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "text_key": part.column("text_key"),
                        "n_words": np.diff(words.first),
                        "hits": hits,
                        "items": pa.ListArray.from_arrays(bounds, ids),
                    }
                )

    return find


def benchmark_overlap(
    docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str, size: int = 10
) -> DataFrame:
    """Words of each document that lie in a window of ``size`` words of a benchmark item.

    Words are in lower case and hold ASCII letters and digits and all other
    characters beyond ASCII; an item of fewer words is one window.  Returns
    ``id``, ``n_words``, ``hits`` (places of hit words, from 0) and ``items``
    (distinct ids of items with an occurring window).  A null or empty text has
    no words and no hits.  Rows that repeat both id and text are returned once.
    An item with a null id marks words but isn't listed.
    """
    shared_root(docs.sparkSession)
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    windows = (
        items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
        .mapInArrow(_item_windows(size), _ITEM_WINDOWS.format(item_type))
        .checkpoint()
    )
    blocks = windows.count() // BLOCK_WINDOWS + 1
    schema = f"id {id_type}, text_key long, n_words long, hits array<long>, items array<{item_type}>"
    found = []
    for block in range(blocks):
        # Bounded by BLOCK_WINDOWS, give or take the spread of a hash.
        own = windows.filter(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block).toArrow()
        frame = own.select(["window", "size", "words"]).to_pandas()
        frame["number"] = np.arange(len(frame))
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *frame["words"]]).view(np.uint64))
        times = {}
        if len(vocabulary):
            counts = texts.select("text").mapInArrow(_word_counts(vocabulary), "word long, times long")
            times = {r["word"]: r["times"] for r in counts.groupBy("word").agg(F.sum("times").alias("times")).collect()}
        ids = pa.concat_arrays([c for c in own["item_id"].chunks]) if own.num_rows else pa.array([], own.schema.field("item_id").type)
        found.append(texts.mapInArrow(_find(_prefixes(frame, times), ids), schema))
    return (
        reduce(DataFrame.union, found)
        .groupBy("id", "text_key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_compact(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .drop("text_key")
    )
