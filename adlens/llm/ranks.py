"""Rank rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import shared_root

# monotonically_increasing_id() holds the partition above these bits.
_PARTITION_SHIFT = 33


def ranked(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 0 in the given ``order``, and ``group_size``; ties in any order, nulls first.

    A window would send a whole group to one task.  Here all rows are sorted
    over all tasks, so that a large group spans several, and each task's share
    of a group starts after those of the tasks before it.  Equal rows are
    spread too.
    """
    shared_root(rows.sparkSession)
    # Stored first, since sorting over all tasks reads its input twice.
    stored = rows.withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    keys = [*group, *order, "_tie"]
    placed = stored.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie")
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumn("_task", F.shiftright("_at", _PARTITION_SHIFT))
    shares = placed.groupBy(*group, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(
        *[F.col(c).alias(f"_of_{c}") for c in group],
        F.col("_task").alias("_of_task"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("group_size"),
    )
    same = F.col("_task") == F.col("_of_task")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    found = placed.join(shares, same).withColumn("rank", F.col("_at") + F.col("_shift"))
    return found.select(*rows.columns, "rank", "group_size")
