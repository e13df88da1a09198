"""Near-duplicate documents by MinHash with one permutation.

A document's word shingles are hashed once.  The hash range is cut into bins,
and the smallest hash in each bin is kept; an empty bin copies a filled one,
chosen by a fixed order of attempts for each bin, so two documents agree on a
bin as often as their shingle sets overlap.  Bins are joined into bands, and
documents that agree on a band share a bucket.

Within a bucket, documents are not paired with each other but with five hubs:
the one that shares most buckets with others, as the common source of a group
does, the shortest and the longest, and two that differ from band to band.  So
candidates grow with the number of documents, also in a group of thousands.
Equal sets count as one from the start, and each candidate is confirmed on the
full sets.

In a large group whose members mostly miss the threshold with each other, a
member may link only to a few that are never its hub.  So members of a bucket
that are still apart are compared by an exact join: two sets that share enough
shingles share one among their rarest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.words import chunks, join_prints, shingles, split_words
from adlens.operators.graph import connected_components
from adlens.session import shared_root

# 32 bands of 4 bins miss a pair that shares 85 % of its shingles once in 10**10, and one of 80 % once in 10**7.
BINS = 128
BAND_BINS = 4
_SEED = 20


def distinct_shingles(texts: pa.Array | pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and fingerprint of each text's distinct shingles, in this order."""
    owner, prints = shingles(split_words(texts, lower=True), size)
    order = np.lexsort((prints, owner))
    owner, prints = owner[order], prints[order]
    new = np.ones(len(prints), bool)
    new[1:] = (prints[1:] != prints[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], prints[new]


def signatures(owner: np.ndarray, prints: np.ndarray, texts: int) -> np.ndarray:
    """Smallest print in each bin of each text, empty bins filled from others; zeros for empty texts."""
    bins = (prints >> np.uint64(64 - int(np.log2(BINS)))).astype(np.int64)
    new = np.ones(len(bins), bool)
    new[1:] = (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1])
    least = np.zeros((texts, BINS), np.uint64)
    filled = np.zeros((texts, BINS), bool)
    least[owner[new], bins[new]] = prints[new]
    filled[owner[new], bins[new]] = True
    row, gap = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    rng = np.random.default_rng(_SEED)
    while len(row):
        source = rng.integers(0, BINS, BINS)[gap]
        found = filled[row, source]
        least[row[found], gap[found]] = least[row[found], source[found]]
        row, gap = row[~found], gap[~found]
    return least


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                owner, prints = distinct_shingles(part.column("text"), size)
                counts = np.bincount(owner, minlength=b - a)
                node = np.zeros(b - a, np.uint64)
                np.add.at(node, owner, join_prints(prints, prints))
                bins = signatures(owner, prints, b - a)
                bands = np.broadcast_to(np.arange(BINS // BAND_BINS, dtype=np.uint64), (b - a, BINS // BAND_BINS))
                for i in range(BAND_BINS):
                    bands = join_prints(bands, bins[:, i::BAND_BINS])
                yield pa.record_batch(
                    {
                        "id": part.column("id"),
                        "text_key": part.column("text_key"),
                        "n": pa.array(counts, pa.int64()),
                        "node": pa.array(node.view(np.int64)),
                        "bands": pa.FixedSizeListArray.from_arrays(
                            pa.array(bands.ravel().view(np.int64)), BINS // BAND_BINS
                        ).cast(pa.list_(pa.int64())),
                    }
                )

    return sketch


def _confirm(size: int, percent: int):
    """Keep the pairs of texts whose shared shingles are at least ``percent`` of all their shingles."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("left")):
                part = batch.slice(a, b - a)
                (left, x), (right, y) = (distinct_shingles(part.column(c), size) for c in ("left", "right"))
                owner, prints = np.concatenate([left, right]), np.concatenate([x, y])
                order = np.lexsort((prints, owner))
                owner, prints = owner[order], prints[order]
                both = (prints[1:] == prints[:-1]) & (owner[1:] == owner[:-1])
                shared = np.bincount(owner[1:][both], minlength=b - a)
                union = np.bincount(owner, minlength=b - a) - shared
                linked = np.flatnonzero(100 * shared >= percent * union)
                yield part.select(["src", "dst"]).take(pa.array(linked))

    return confirm


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents that are linked by near-equal sets of word shingles.

    Two documents are linked if the ``size``-word shingles they share are at
    least ``percent`` of those that either has.  Words are in lower case and
    parted by ASCII white space; a text of fewer words is one shingle.

    Returns one row per input row: ``id``, ``n_shingles`` (distinct ones) and
    ``component`` (the smallest id that links lead to, itself included).  A
    null or empty text has no shingles and is linked with nothing.  Rows may
    repeat; a null id never names a component that has another.
    """
    shared_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    sketches = texts.mapInArrow(
        _sketch(size), f"id {id_type}, text_key long, n long, node long, bands array<long>"
    ).checkpoint()

    # One node for each distinct set, with one text to stand for it.
    nodes = sketches.filter("n > 0").groupBy("node").agg(
        F.min(F.struct("text_key", "n", "bands")).alias("as"), F.min("id").alias("id")
    )
    banded = nodes.select(
        F.explode("as.bands").alias("band"), F.struct(F.col("as.n").alias("n"), "node", F.col("as.text_key")).alias("doc")
    )
    sizes = banded.groupBy("band").agg(F.count("*").alias("members")).filter("members > 1")
    shared = banded.join(sizes, "band").checkpoint()
    links = _links(texts, shared, size, percent).checkpoint()

    named = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(docs.sparkSession, named, links).select(F.col("id").alias("node"), "component").checkpoint()
    missed = _missed_links(texts, shared, groups, size, percent).checkpoint()
    if not missed.isEmpty():
        links = groups.filter("node != component").toDF("src", "dst").union(missed)
        named = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
        groups = connected_components(docs.sparkSession, named, links).select(F.col("id").alias("node"), "component").checkpoint()
    first = (
        groups.join(nodes.select("node", "id"), "node").groupBy("component").agg(F.min("id").alias("first"))
    )
    label = groups.join(first, "component").select("node", "first")
    alike = nodes.select("node", F.col("id").alias("same")).join(label, "node", "left")
    return sketches.join(alike, "node", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("first", "same")).otherwise(F.col("id")).alias("component"),
    )


def _links(texts: DataFrame, shared: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (src, dst) between the members of each band's bucket and its hubs."""
    weights = shared.groupBy(F.col("doc.node").alias("node")).agg(F.sum("members").alias("weight"))
    weighed = shared.withColumn("node", F.col("doc.node")).join(weights, "node")
    mixed = F.xxhash64("doc.node", "band")
    hubs = weighed.groupBy("band").agg(
        F.max_by("doc", F.struct("weight", "doc")).alias("central"),
        F.min("doc").alias("shortest"),
        F.max("doc").alias("longest"),
        F.min_by("doc", mixed).alias("one"),
        F.max_by("doc", mixed).alias("other"),
    )
    stars = F.explode(F.array_distinct(F.array("central", "shortest", "longest", "one", "other")))
    pairs = (
        shared.join(hubs, "band")
        .select("doc", stars.alias("hub"))
        .filter("doc.node != hub.node")
        .filter(100 * F.least("doc.n", "hub.n") >= percent * F.greatest("doc.n", "hub.n"))
        .select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b"))
        .distinct()
        .checkpoint()
    )
    return _confirmed(texts, pairs, size, percent)


def _confirmed(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (src, dst) of the ``pairs`` (a, b) whose full sets are similar enough."""
    ends = pairs.select(F.col("a.text_key").alias("text_key")).union(pairs.select("b.text_key")).distinct()
    chosen = texts.join(ends, "text_key").groupBy("text_key").agg(F.any_value("text").alias("text")).checkpoint()
    left = chosen.select(F.col("text_key").alias("left_key"), F.col("text").alias("left"))
    right = chosen.select(F.col("text_key").alias("right_key"), F.col("text").alias("right"))
    return (
        pairs.join(left, F.col("a.text_key") == F.col("left_key"))
        .join(right, F.col("b.text_key") == F.col("right_key"))
        .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"), "left", "right")
        .mapInArrow(_confirm(size, percent), "src long, dst long")
    )


def _spread(size: int):
    """One row for each distinct shingle of each text."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                owner, prints = distinct_shingles(part.column("text"), size)
                rows = part.select(["node", "text_key", "component", "n"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(prints.view(np.int64))], [*rows.schema.names, "print"])

    return rows_of


def _missed_links(texts: DataFrame, shared: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (src, dst) between members of a bucket that ``groups`` leaves in different components."""
    # The hubs of a bucket of two are its members, so their pair is settled.
    members = shared.filter("members > 2").select("band", "doc.*").join(groups, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    apart = members.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y").select("band")
    left = members.join(apart, "band", "left_semi").select("node", "text_key", "component", "n").distinct().checkpoint()
    chosen = texts.join(left.select("text_key"), "text_key", "left_semi").groupBy("text_key").agg(F.any_value("text").alias("text"))
    spread = (
        left.join(chosen, "text_key")
        .select("node", "text_key", "component", "n", "text")
        .mapInArrow(_spread(size), "node long, text_key long, component long, n long, print long")
        .checkpoint()
    )
    counts = spread.groupBy("print").agg(F.count("*").alias("texts"))
    order = Window.partitionBy("node").orderBy("texts", "print")
    # A partner shares at least percent of this text's shingles, so one of the others is left to differ.
    prefixes = (
        spread.join(counts, "print")
        .withColumn("at", F.row_number().over(order) - 1)
        .filter(f"texts > 1 AND at * 100 <= (100 - {percent}) * n")
        .select("print", "component", "n", "at", F.struct("node", "text_key").alias("doc"))
        .checkpoint()
    )
    # At the first shingle they share, both texts must have enough shingles left.
    enough = f"least(a.n - a.at, b.n - b.at) * {100 + percent} >= {percent} * (a.n + b.n)"
    pairs = (
        prefixes.alias("a")
        .join(prefixes.alias("b"), F.expr(f"a.print = b.print AND a.doc.node < b.doc.node AND a.component != b.component AND {enough}"))
        .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b"))
        .distinct()
        .checkpoint()
    )
    return _confirmed(texts, pairs, size, percent)
