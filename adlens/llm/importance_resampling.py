"""Quality sampling by importance weights of hashed n-grams.

Two generative models, each a table of hashed n-gram shares, describe the raw
corpus and a target of good texts.  A text weighs as much as it is likelier
under the target model; it is drawn without replacement with that weight by
adding Gumbel noise to the logarithm and taking the highest sums.

N-grams are words and marks of punctuation, in lower case, and neighbouring
pairs of each kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.words import NOT_ALPHANUMERIC, chunks, join_prints, split_words, text_index
from adlens.session import shared_root

BUCKET_BITS = 18
# The target model is fitted on at most so many texts, chosen by a hash of their id.
MAX_TARGET = 10_000

_NOT_PUNCTUATION = bytes(b for b in range(256) if b > 127 or chr(b).isalnum() or b <= 32 or b == 127)


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every n-gram."""
    owners, found = [], []
    for separators in (NOT_ALPHANUMERIC, _NOT_PUNCTUATION):
        words = split_words(texts, separators, lower=True)
        owner = text_index(words.first)
        paired = np.flatnonzero(owner[1:] == owner[:-1])
        owners += [owner, owner[paired]]
        found += [words.prints, join_prints(words.prints[paired], words.prints[paired + 1])]
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for a, b in chunks(batch.column("text")):
            owner, bucket = hashed_ngrams(batch.column("text").slice(a, b - a))
            is_target = batch.column("target").slice(a, b - a).to_numpy(zero_copy_only=False)
            raw += np.bincount(bucket, minlength=len(raw))
            target += np.bincount(bucket[is_target[owner]], minlength=len(raw))
    seen = np.flatnonzero(raw)
    yield pa.record_batch({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of each bucket's share in the target over its share in the raw corpus, smoothed by one."""
    return np.log((target + 1) / (target.sum() + len(target))) - np.log((raw + 1) / (raw.sum() + len(raw)))


def _weigh(ratios: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in chunks(batch.column("text")):
                part = batch.slice(a, b - a)
                owner, bucket = hashed_ngrams(part.column("text"))
                n = np.bincount(owner, minlength=b - a)
                weight = np.bincount(owner, ratios[bucket], b - a)
                weight[n == 0] = -np.inf
                yield pa.record_batch({"id": part.column("id"), "noise": part.column("noise"), "log_weight": weight})

    return weigh


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest finite value, found by counting ever narrower ranges."""
    left = values.filter(F.col(column) > float("-inf"))
    low, high = left.agg(F.min(column), F.max(column)).first()
    while low < high:
        cell = F.floor((F.col(column) - low) / (high - low) * 1000)
        cells = left.groupBy(cell.alias("cell")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(cells.collect(), key=lambda r: -r["cell"]):
            if row["n"] >= k:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        left = left.filter(F.col(column).between(low, high))
    return low


def resample(docs: DataFrame, id_col: str, text_col: str, good: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Draw a ``share`` of the texts, likelier the more they resemble the ``good`` ones.

    ``good`` has one column, the ids of good texts; at most ``MAX_TARGET`` of
    them are used.  Returns ``id`` and ``log_weight`` of the drawn rows.  Texts
    without n-grams (null, empty, white space) are never drawn.  Rows that
    repeat id and text are drawn together or not at all, so the number of rows
    may exceed the share by the copies of one row.
    """
    shared_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    target = good.toDF("good_id").dropna().distinct().orderBy(F.xxhash64("good_id"), "good_id").limit(MAX_TARGET)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    flagged = texts.join(F.broadcast(target), F.col("id") == F.col("good_id"), "left")
    counts = (
        flagged.select("text", F.col("good_id").isNotNull().alias("target"))
        .mapInArrow(_count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw, of_target = np.zeros((2, 1 << BUCKET_BITS))
    bucket = counts["bucket"].to_numpy()
    raw[bucket], of_target[bucket] = counts["raw"].to_numpy(), counts["target"].to_numpy()

    uniform = (F.pmod(F.xxhash64("id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = (
        texts.withColumn("noise", -F.log(-F.log(uniform)))
        .mapInArrow(_weigh(log_ratios(raw, of_target)), f"id {id_type}, noise double, log_weight double")
        .withColumn("key", F.col("log_weight") + F.col("noise"))
        .checkpoint()
    )
    rows, usable = weighed.agg(F.count("*"), F.count_if(F.col("key") > float("-inf"))).first()
    k = min(round(share * rows), usable)
    drawn = weighed.filter(F.col("key") >= kth_largest(weighed, "key", k)) if k else weighed.limit(0)
    return drawn.select("id", "log_weight")
