"""Connected components of an undirected graph, as DataFrame operations.

The algorithm alternates the *large-star* and *small-star* steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converges in O(log^2 n) rounds instead of the graph diameter that
plain minimum-label propagation needs, so long chains stay cheap.

* large-star: every node links each larger neighbour to the smallest node
  of its closed neighbourhood;
* small-star: every node links itself and each smaller neighbour to the
  smallest of them.

String ids are first replaced by long ids that keep their order (a range
partitioning sorted within partitions, numbered by
``monotonically_increasing_id`` and checkpointed so the numbering is fixed),
so every round shuffles pairs of longs; the labels are mapped back at the
end.  Each step is a min-aggregate per node and a join back to the edges.  The
aggregate is partial before the shuffle and is checkpointed before the join:
adaptive execution splits a join for a node with a huge degree (a placeholder
id shared by many devices) only where neither side is an aggregate of the same
stage.  So no node's neighbour list is ever gathered in one place.  Edge
tables are checkpointed every round to cut the lineage, so a lost executor
recomputes at most one round.  The loop stops when the edges form a forest
of stars whose centres are the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import shared_root

DEFAULT_MAX_ROUNDS = 64


def _both_ways(edges: DataFrame) -> DataFrame:
    """Directed pairs (u, v) for both directions of every undirected edge."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(pairs: DataFrame) -> DataFrame:
    """Undirected edges as (a, b) with a > b, without self loops or repeats."""
    return (
        pairs.filter(F.col("x") != F.col("y"))
        .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # Every output (v, m) has v > u >= m, so it is already oriented and free of
    # self loops; repeats are left for the small-star step, which removes them.
    d = _both_ways(edges)
    low = d.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    larger = d.filter(F.col("v") > F.col("u"))
    return larger.join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    # With edges stored as (a, b), a > b, the smaller neighbours of a are the b's.
    low = edges.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    joined = edges.join(low, "a")
    neighbours = joined.select(F.col("b").alias("x"), F.col("m").alias("y"))
    selves = low.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return _canonical(neighbours.unionByName(selves))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node is a leaf with one smaller centre, or a centre only."""
    as_leaf = edges.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    as_centre = edges.select(F.col("b").alias("n"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    per_node = as_leaf.unionByName(as_centre).groupBy("n").agg(
        F.sum("up").alias("ups"), F.max("down").alias("downs")
    )
    bad = per_node.filter((F.col("ups") > 1) | ((F.col("ups") > 0) & (F.col("downs") > 0)))
    return bad.limit(1).count() == 0


def _encode(vertices: DataFrame, edges: DataFrame, partitions: int):
    """Order-preserving long ids for string vertices, and the (a, b) edges in those ids."""
    ids = (
        vertices.select("id")
        .unionByName(edges.select(F.col("a").alias("id")))
        .unionByName(edges.select(F.col("b").alias("id")))
        .distinct()
    )
    mapping = (
        ids.repartitionByRange(partitions, "id")
        .sortWithinPartitions("id")
        .withColumn("vid", F.monotonically_increasing_id())
        .checkpoint()
    )
    big = mapping.select(F.col("id").alias("a"), F.col("vid").alias("a_vid"))
    small = mapping.select(F.col("id").alias("b"), F.col("vid").alias("b_vid"))
    coded = edges.join(big, "a").join(small, "b").select(F.col("a_vid").alias("a"), F.col("b_vid").alias("b"))
    return mapping, coded.checkpoint()


def _components(vertices: DataFrame, current: DataFrame, max_rounds: int) -> DataFrame:
    """Labels from canonical, checkpointed edges (a, b), a > b."""
    for _ in range(max_rounds):
        if _is_star_forest(current):
            break
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
    else:
        if not _is_star_forest(current):
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centres = current.select(F.col("a").alias("id"), F.col("b").alias("_centre"))
    labelled = vertices.select("id").distinct().join(centres, "id", "left")
    return labelled.select("id", F.coalesce("_centre", "id").alias("component"))


def connected_components(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """(id, component) for every vertex: the smallest id connected to it.

    ``vertices`` has an ``id`` column; ``edges`` has ``src`` and ``dst``
    columns of the same type, read as undirected.  Ids compare with their
    natural order (code-point order for strings).  Raises ``RuntimeError``
    when ``max_rounds`` rounds do not converge.
    """
    shared_root(spark)
    current = _canonical(edges.select(F.col("src").alias("x"), F.col("dst").alias("y"))).checkpoint()
    if vertices.schema["id"].dataType.simpleString() != "string":
        return _components(vertices, current, max_rounds)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mapping, coded = _encode(vertices, current, partitions)
    coded_vertices = vertices.select("id").join(mapping, "id").select(F.col("vid").alias("id"))
    labels = _components(coded_vertices, coded, max_rounds)
    names = mapping.select(F.col("vid").alias("id"), F.col("id").alias("_name"))
    comps = mapping.select(F.col("vid").alias("component"), F.col("id").alias("_component_name"))
    return (
        labels.join(names, "id")
        .join(comps, "component")
        .select(F.col("_name").alias("id"), F.col("_component_name").alias("component"))
    )
