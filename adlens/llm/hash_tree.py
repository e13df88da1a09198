"""Manifest of a dataset as a tree of hashes, with a proof for each row.

Neighbouring nodes are hashed together, three at a time, until one is left.
Rows lie in the order of their leaves, in blocks of a fixed number of rows.
The node over a run of rows stands in the first of them, so on every level its
siblings and children lie a fixed number of rows away: lag and lead columns,
masked by the node's slot in its run and by the run's length, give them.  The
nodes over whole blocks are the rows of the next round, so no task needs more
than a block of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adlens.llm.ranks import ranked

RUN = 3
# Levels within a block, which has RUN ** LEVELS rows.
LEVELS = 7
BLOCK = RUN**LEVELS

STEPS = "array<struct<left:string,right:string>>"


def digest(*columns: Column) -> Column:
    """SHA-256, as lower-case hex, of the columns' values: for each its length in bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All siblings in a proof as one text, from the leaf's to the root's, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _in_block() -> WindowSpec:
    return Window.partitionBy("_group", "_block").orderBy("_at")


def _slot(level: int) -> Column:
    return F.floor(F.col("_at") / RUN**level) % RUN


def _is_node(level: int) -> Column:
    """True where a node of ``level`` stands that has to be hashed with its run."""
    return (F.col("_at") % RUN**level == 0) & (F.col("_size") > RUN**level)


def _climbed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the siblings of the nodes over them on each level, and ``_node`` over the block in its first row."""
    nodes = nodes.withColumn("_block", F.floor(F.col("_at") / BLOCK))
    for level in range(LEVELS):
        step, slot = RUN**level, _slot(level)
        # Nodes in this run: the last one of a level may have fewer.
        run = F.least(F.lit(RUN), F.ceil(F.col("_size") / step) - F.floor(F.col("_at") / step) + slot)
        left = [F.when(slot >= n, F.lag("_node", n * step).over(_in_block())).otherwise("") for n in range(RUN - 1, 0, -1)]
        right = [F.when(slot + n < run, F.lead("_node", n * step).over(_in_block())).otherwise("") for n in range(1, RUN)]
        own = F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))
        nodes = nodes.withColumn(f"_step{level}", F.when(_is_node(level), own))
        parent = F.sha2(F.concat("_node", F.col(f"_step{level}.right")), 256)
        nodes = nodes.withColumn("_node", F.when(slot == 0, F.when(_is_node(level), parent).otherwise(F.col("_node"))))
    return nodes


def _descended(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``_proof``: their own steps, then those in ``_above``, which belong to the whole block."""
    none = F.array().cast(STEPS)
    nodes = nodes.withColumn("_proof", none)
    for level in reversed(range(LEVELS)):
        of_parent = F.col("_proof")
        for n in range(1, RUN):
            of_parent = F.when(_slot(level) == n, F.lag("_proof", n * RUN**level).over(_in_block())).otherwise(of_parent)
        own = F.when(_is_node(level), F.array(f"_step{level}")).otherwise(none)
        nodes = nodes.withColumn("_proof", F.when(F.col("_at") % RUN**level == 0, F.concat(own, of_parent)))
    return nodes.withColumn("_proof", F.concat("_proof", "_above"))


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The climbed rows of each round, the last of which has one block for each group."""
    rounds = [_climbed(nodes).checkpoint()]
    largest = nodes.agg(F.max("_size")).first()[0] or 0
    while largest > BLOCK:
        blocks = rounds[-1].filter(F.col("_at") % BLOCK == 0)
        blocks = blocks.select("_group", F.col("_block").alias("_at"), F.ceil(F.col("_size") / BLOCK).alias("_size"), "_node")
        rounds.append(_climbed(blocks).checkpoint())
        largest = -(-largest // BLOCK)
    return rounds


def _proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Rows of the first round with their proofs; ``tops`` has the columns ``_above`` and others for each group."""
    above = tops.withColumn("_block", F.lit(0).cast("long"))
    for climbed in reversed(rounds):
        found = _descended(climbed.join(above, ["_group", "_block"]))
        above = found.select("_group", F.col("_at").alias("_block"), F.col("_proof").alias("_above"), *[c for c in tops.columns if c not in ("_group", "_above")])
    return found


def manifest(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    The digests in ``leaf`` are hashed together in the given ``order``, first
    within each value of ``group``, which gives its subroot, then the subroots
    in the order of their groups, null first.  ``proof`` lists for each level
    the siblings to the ``left`` and ``right`` of the node over the row; see
    :func:`folded`.  Rows that tie in ``order`` are taken by their leaves;
    columns named like the new ones are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    keys = [F.col(c).alias(f"_key{n}") for n, c in enumerate([*order, leaf])]
    # Sorts as the group does, with null first, but is never null.
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("_group")
    nodes = rows.select(F.struct(*kept).alias("_row"), named, F.col(leaf).alias("_node"), *keys)
    rounds = _rounds(_placed(nodes, [f"_key{n}" for n in range(len(keys))]))
    subroots = rounds[-1].filter("_at = 0").select(F.lit("").alias("_group"), F.col("_group").alias("_of"), F.col("_node").alias("subroot"), "_node")
    crown = _rounds(_placed(subroots.withColumn("_key0", F.col("_of")), ["_key0"]))
    root = crown[-1].filter("_at = 0").select("_group", F.col("_node").alias("root"), F.array().cast(STEPS).alias("_above"))
    tops = _proofs(crown, root).select(F.col("_of").alias("_group"), "subroot", "root", F.col("_proof").alias("_above"))
    return _proofs(rounds, tops).select("_row.*", "subroot", "root", F.col("_proof").alias("proof"))


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their place ``_at`` in their group and its ``_size``."""
    return ranked(nodes, ["_group"], order).drop(*order).withColumnsRenamed({"rank": "_at", "group_size": "_size"})
