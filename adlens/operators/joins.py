"""Joins to side inputs.

Side inputs such as the app dictionary, the stop-word list or the business
area cache are usually small, but nothing bounds them by construction.  A
side is broadcast only after its size was summed and found small.  Beyond the
bound the join shuffles, and :func:`lookup_join` then handles keys that very
many rows share apart from the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of text, that is broadcast to every executor, and what a row takes besides its text.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64

# A key is frequent if over one in so many rows has it, so there are never more frequent keys than this.
FREQUENT_SHARE = 1000
# Tasks that the rows of a frequent key are spread over.
_SPREAD = 1000


def small_enough(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` holds at most ``max_bytes``; each task sends only a sum."""
    text = F.concat_ws("", *[df[c].cast("string") for c in df.columns])
    size = df.agg(F.sum(F.octet_length(text) + _ROW_BYTES)).first()[0]
    return (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its size is within ``max_bytes``."""
    return F.broadcast(df) if small_enough(df, max_bytes) else df


def lookup_join(rows: DataFrame, side: DataFrame, key: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``rows`` with the columns of ``side``, which has at most one row per ``key``; NULL where it has none.

    A side too large to broadcast is shuffled with the rows.  The entries of
    frequent keys, at most ``FREQUENT_SHARE``, are then broadcast, and their
    rows are spread over all tasks, as are rows without a key.
    """
    if small_enough(side, max_bytes):
        return rows.join(F.broadcast(side), key, "left")
    values = [c for c in side.columns if c != key]
    least = rows.count() / FREQUENT_SHARE
    frequent = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > least).select(key)
    known = frequent.join(side, key, "left").select(key, F.struct(F.lit(True), *values).alias("_frequent"))
    spread = F.when(F.col("_frequent").isNotNull() | F.col(key).isNull(), 1 + F.monotonically_increasing_id() % _SPREAD)
    marked = rows.join(F.broadcast(known), key, "left").withColumn("_part", F.coalesce(spread, F.lit(0)))
    rest = side.select(key, F.lit(0).cast("long").alias("_part"), *[F.col(c).alias(f"_rest_{c}") for c in values])
    joined = marked.join(rest, [key, "_part"], "left")
    found = [F.coalesce(F.col("_frequent")[c], F.col(f"_rest_{c}")).alias(c) for c in values]
    return joined.select(key, *[c for c in rows.columns if c != key], *found)
