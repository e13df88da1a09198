"""Identity resolution: link the device ids that share log rows into persons.

Every id string of a row's all-ids list is a vertex, and each row links its
first id to each of its ids.  Connected components of that graph are
persons; a component is named by its smallest id string.  A row's tags,
plus its ids at weight 0, belong to the component of its first id.

Payloads are summed per first id before the join to the component labels,
so the join carries one row per (id, tag) rather than one per log row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import ALL_USER_IDS_SQL, all_user_ids, first_user_id, id_candidates
from adlens.operators import profiles as P
from adlens.operators import tags as T
from adlens.operators.graph import connected_components
from adlens.session import shared_root


def _ids_long(log: DataFrame) -> DataFrame:
    """(first_id, id) for every id of every row that has one.

    Ids of one row are distinct strings (each column has its own prefix), so
    ``id == first_id`` marks the row's first id.
    """
    staged = log.select(first_user_id().alias("first_id"), F.array(*id_candidates()).alias("_ids"))
    return staged.select("first_id", F.explode("_ids").alias("id")).filter(F.col("id").isNotNull())


def identity_edges(log: DataFrame) -> DataFrame:
    """Distinct (src, dst): each row's first id to each of its ids, itself included."""
    return _ids_long(log).select(F.col("first_id").alias("src"), F.col("id").alias("dst")).distinct()


def identity_vertices(log: DataFrame) -> DataFrame:
    """(id, payload_rows): every id with the number of rows it is first in."""
    pairs = _ids_long(log)
    return pairs.groupBy("id").agg(F.count(F.when(F.col("id") == F.col("first_id"), F.lit(1))).alias("payload_rows"))


def identity_components(spark: SparkSession, log: DataFrame) -> DataFrame:
    """(id, component) for every id of the identity graph.

    The distinct edge table is checkpointed once: it feeds both the rounds
    and the vertex list, and is far smaller than the log it comes from.
    """
    shared_root(spark)
    edges = identity_edges(log).checkpoint()
    vertices = edges.select(F.col("dst").alias("id"))
    return connected_components(spark, vertices, edges)


def component_members(components: DataFrame) -> DataFrame:
    """(component, members) with the distinct member ids sorted.

    The member list of a component is gathered in one row, as the output
    shape asks; :func:`component_sizes` sizes components without doing so.
    """
    return components.groupBy("component").agg(F.array_sort(F.collect_list("id")).alias("members"))


def component_sizes(components: DataFrame, log: DataFrame) -> DataFrame:
    """(component, ids, log_rows): distinct ids and rows whose first id is in it."""
    firsts = (
        log.select(first_user_id().alias("id"))
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    joined = components.join(firsts, "id", "left")
    return joined.groupBy("component").agg(
        F.count(F.lit(1)).alias("ids"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("log_rows")
    )


def unified_profiles(
    spark: SparkSession,
    log: DataFrame,
    app_dict: DataFrame,
    stop_words: DataFrame,
    area_cells: DataFrame,
    custom: Sequence[T.Tagger] = (),
    components: DataFrame | None = None,
) -> DataFrame:
    """(component, tag, weight): the summed tags of every person.

    Each row adds its tags at weight 1 and its ids at weight 0 to the
    component of its first id; member ids therefore appear as tags of weight
    0.  Every row counts once, repeats included.
    """
    shared_root(spark)
    if components is None:
        components = identity_components(spark, log)
    tags = P.tagged_rows(log, app_dict, area_cells, custom, with_ids=True)
    kept = T.drop_stop_words(tags, stop_words, word="word")
    per_first = kept.groupBy("first_id", "tag").agg(F.sum("weight").alias("weight"))
    # Checkpointed, so that adaptive execution can split the join for an id with very many tags.
    labels = components.select(F.col("id").alias("first_id"), "component").checkpoint()
    labelled = per_first.join(labels, "first_id")
    return labelled.groupBy("component", "tag").agg(F.sum("weight").cast("long").alias("weight"))


# Reference SQL (DuckDB) over a view named bid_log.
_ROWS_WITH_IDS_SQL = f"SELECT * FROM ({ALL_USER_IDS_SQL}) WHERE len(ids) > 0"

IDENTITY_EDGES_SQL = f"SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM ({_ROWS_WITH_IDS_SQL})"

IDENTITY_VERTICES_SQL = f"""
SELECT id, count(*) FILTER (WHERE pos = 1)::BIGINT AS payload_rows
FROM (SELECT unnest(ids) AS id, unnest(range(1, len(ids) + 1)) AS pos FROM ({_ROWS_WITH_IDS_SQL}))
GROUP BY id
"""

# Reachability by a recursive walk over both directions of every edge.
CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM ({IDENTITY_EDGES_SQL})
  UNION SELECT dst, src FROM ({IDENTITY_EDGES_SQL})
),
walk(id, reach) AS (
  SELECT a, a FROM e
  UNION SELECT w.id, e.b FROM walk w JOIN e ON w.reach = e.a
)
SELECT id, min(reach) AS component FROM walk GROUP BY id
"""

COMPONENT_MEMBERS_SQL = f"""
SELECT component, list_sort(list(id)) AS members FROM ({CONNECTED_COMPONENTS_SQL}) GROUP BY component
"""

COMPONENT_SIZE_SQL = f"""
SELECT c.component, count(*)::BIGINT AS ids, coalesce(sum(f.n), 0)::BIGINT AS log_rows
FROM ({CONNECTED_COMPONENTS_SQL}) c
LEFT JOIN (SELECT ids[1] AS id, count(*) AS n FROM ({_ROWS_WITH_IDS_SQL}) GROUP BY 1) f USING (id)
GROUP BY c.component
"""
