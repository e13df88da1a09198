"""A bigram language model by deleted interpolation.

The probability of a word after another mixes three estimates: the share of
the pair among the first word's occurrences, the word's share of all tokens,
and an even share for every word of the vocabulary and one unknown.  How far
the pair can be trusted depends on how often its first word was seen, so each
bucket of such frequencies has its own mixture weights.  They are learned by
expectation-maximisation on documents deleted from the counts; the final
scores use all training documents.

Counts are exact and cover the whole corpus; see :mod:`adlens.llm.blocks` for
how each document gets the counts of its own words and pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm import blocks
from adlens.llm.words import chunks, join_prints, split_words
from adlens.session import shared_root

# Ends a text, and stands before its first word.
END = np.uint64(1)

# Larger blocks repeat more of their pairs, so they ask for fewer counts.
BLOCK_BYTES = 10 << 20

# Roles of documents: counted, deleted to learn the weights, only scored.
COUNTED, DELETED, HELD_OUT = 0, 1, 2
DELETED_SHARE = 10  # one in so many training documents

# Context frequencies fall into buckets by powers of two.
BUCKETS = 48
EM_ROUNDS = 60
# Estimates are grouped by steps of a quarter of a power of two while weights are learned.
STEPS = 4


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed UTF-8, null as empty: they take a third less room in a shuffle than in Spark's own compression."""
    for batch in batches:
        texts = [zlib.compress(t or b"", 1) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _texts(table: pa.Table) -> pa.Array:
    return pa.array([zlib.decompress(t.as_py()) for t in table["text"]], pa.large_binary()).view(pa.large_string())


def _tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens, pairs with the token before, and first token of each text; every text ends with END."""
    tokens, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    texts = _texts(table)
    for a, b in chunks(texts):
        words = split_words(texts.slice(a, b - a), lower=True)
        tokens.append(np.insert(words.prints, words.first[1:], END))
        lengths.append(np.diff(words.first) + 1)
    tokens = np.concatenate(tokens)
    return tokens, join_prints(np.roll(tokens, 1), tokens), np.cumsum([0, *np.concatenate(lengths)])


def _ask(table: pa.Table, ranges: int) -> pa.Table:
    tokens, pairs, first = _tokens(table)
    role = np.repeat(table["role"].to_numpy(), np.diff(first))
    keys = np.concatenate([tokens, pairs])
    order = np.argsort(keys)
    keys = keys[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = [np.add.reduceat(np.tile(role == r, 2)[order], start, dtype=np.int64) for r in (COUNTED, DELETED)]
    return blocks.requests(table["block"][0].as_py(), keys[start], times, ranges)


def _count(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Counts of each document's tokens and pairs, and of training tokens the share of their kind."""
    tokens, pairs, first = _tokens(table)
    keys = np.unique(np.concatenate([tokens, pairs]))
    totals = blocks.read_totals(answers, 2)
    at = np.stack([np.searchsorted(keys, tokens), np.searchsorted(keys, pairs)])
    counted, trained = totals[COUNTED][at], totals.sum(axis=0)[at]
    roles = table["role"].to_pylist()
    rows = list(zip(roles, first, first[1:]))
    return pa.table(
        {
            "id": table["id"],
            "role": table["role"],
            "tokens": np.diff(first),
            "kinds": [0.0 if r == HELD_OUT else float(np.sum(1 / trained[0, a:b])) for r, a, b in rows],
            "trained": pa.array([blocks.pack(trained[:, a:b]) for _, a, b in rows], pa.binary()),
            "counted": pa.array(
                [blocks.pack(counted[:, a:b]) if r == DELETED else None for r, a, b in rows],
                pa.binary(),
            ),
        }
    )


def _estimates(counts: bytes, all_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a text: its count, its bucket, the pair's estimate and the word's."""
    words, pairs = blocks.unpack(counts, 2).astype(np.float64)
    context = np.roll(words, 1)  # the first word follows an END, as the last token is
    bucket = np.minimum(np.frexp(context)[1], BUCKETS - 1)
    return words, bucket, pairs / np.maximum(context, 1), words / max(all_tokens, 1)


def _cells(all_tokens: int):
    """Number the deleted tokens by bucket and rounded estimates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for counts in batch.column("counted"):
                _, bucket, pair, word = _estimates(counts.as_py(), all_tokens)
                steps = [np.rint(-STEPS * np.log2(np.maximum(p, 2.0**-60))) for p in (pair, word)]
                cells = np.stack([bucket, *steps]).astype(np.int64)
                found.append((cells[0] * 1000 + cells[1]) * 1000 + cells[2])
            cell, times = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.record_batch({"cell": cell, "times": times})

    return count


def learn_weights(cells: np.ndarray, times: np.ndarray, uniform: float) -> np.ndarray:
    """Mixture weights (pair, word, even share) for each bucket, by expectation-maximisation."""
    bucket = cells // 1_000_000
    steps = np.stack([cells // 1000 % 1000, cells % 1000])
    # Estimates that were zero stand at the last step.
    parts = np.vstack([np.where(steps < 60 * STEPS, 2.0 ** (-steps / STEPS), 0), np.full(len(cells), uniform)])
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(EM_ROUNDS):
        share = weights[bucket].T * parts
        share *= times / np.maximum(share.sum(axis=0), 1e-300)
        # One more token, split evenly, keeps each weight above zero where little was seen.
        sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in share], axis=1) + 1 / 3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, id_col: str, text_col: str, held_out: Column) -> DataFrame:
    """Score every text with a model learned from the rows that are not ``held_out``.

    Returns one row per input row: ``id``, ``held_out``, ``n_tokens`` (words in
    lower case, parted by ASCII white space, and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed word counts alone) and ``score`` (by the model).  A null or empty
    text is one end.  Without training rows every word is unknown.
    """
    shared_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    deleted = F.pmod(F.xxhash64(id_col, text_col), F.lit(DELETED_SHARE)) == 0
    role = F.when(held_out, HELD_OUT).when(deleted, DELETED).otherwise(COUNTED)
    rows, ranges = blocks.in_blocks(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), role.alias("role")), "text", BLOCK_BYTES
    )
    by_block = rows.mapInArrow(_compressed, f"id {id_type}, text binary, role int, block long").groupBy("block")
    answers = blocks.totals(by_block.applyInArrow(lambda table: _ask(table, ranges), blocks.REQUEST), kinds=2)
    schema = f"id {id_type}, role int, tokens long, kinds double, trained binary, counted binary"
    counted = by_block.cogroup(answers.groupBy("block")).applyInArrow(_count, schema).checkpoint()

    sums = {r["role"]: r for r in counted.groupBy("role").agg(F.sum("tokens").alias("n"), F.sum("kinds").alias("v")).collect()}
    n = {r: sums[r]["n"] if r in sums else 0 for r in (COUNTED, DELETED)}
    # Each kind of token adds up to one over its occurrences.
    kinds = round(sum(sums[r]["v"] for r in n if r in sums))
    cells = (
        counted.filter(F.col("role") == DELETED)
        .select("counted")
        .mapInArrow(_cells(n[COUNTED]), "cell long, times long")
        .groupBy("cell")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["times"].to_numpy(np.int64), 1 / (kinds + 1))
    return counted.select("id", "role", "tokens", "trained").mapInArrow(
        _score(sum(n.values()), kinds, weights),
        f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def _score(all_tokens: int, kinds: int, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, base, scores = [], [], []
            for counts in batch.column("trained"):
                words, bucket, pair, word = _estimates(counts.as_py(), all_tokens)
                mix = weights[bucket]
                known.append(int(np.count_nonzero(words)))
                base.append(float(np.sum(np.log10((words + 0.5) / (all_tokens + 0.5 * (kinds + 1))))))
                scores.append(float(np.sum(np.log10(mix[:, 0] * pair + mix[:, 1] * word + mix[:, 2] / (kinds + 1)))))
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "held_out": pa.array([r == HELD_OUT for r in batch.column("role").to_pylist()], pa.bool_()),
                    "n_tokens": batch.column("tokens"),
                    "n_known": pa.array(known, pa.int64()),
                    "train_tokens": pa.array([all_tokens] * len(known), pa.int64()),
                    "base_score": pa.array(base, pa.float64()),
                    "score": pa.array(scores, pa.float64()),
                }
            )

    return score
