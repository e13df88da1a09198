"""Row tags and user profiles.

``row_tags`` applies every tagger to each log row that carries a device id
and emits one long-form row per (log row, tag).  Profiles sum the weights per
(user, tag) with a partial aggregate before the shuffle, so a user with very
many rows -- such as a placeholder id shared by many devices -- costs one
partial row per task and tag, never a list of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import ID_COLUMN_NAMES, first_user_id, has_user_id, id_candidates, primary_user_id
from adlens.operators import tags as T
from adlens.operators.geo import with_geo_cell
from adlens.operators.joins import FREQUENT_SHARE
from adlens.sinks.keyed import upsert_keyed_table
from adlens.session import read_if_exists

# The daily profile table; ``day`` is its partition column.
PROFILE_TABLE_SCHEMA = "user_id string, tags array<struct<tag:string,weight:bigint>>, day string"


def _with_custom_tags(rows: DataFrame, custom: Sequence[T.Tagger]) -> DataFrame:
    """``rows`` with ``_rules``, the tags of all user rules.

    Each rule is applied by itself: the columns of its side input are gone
    before the next one, and where it gives null it adds nothing.
    """
    none = F.array().cast(T.TAG_TYPE)
    rows = rows.withColumn("_rules", none)
    for tagger in custom:
        columns = [F.col(c) for c in rows.columns if c != "_rules"]
        prepared = tagger.prepare(rows) if tagger.prepare is not None else rows
        tags = F.coalesce(tagger.tags().cast(T.TAG_TYPE), none)
        rows = prepared.select(*columns, F.concat("_rules", tags).alias("_rules"))
    return rows


def tagged_rows(
    log: DataFrame,
    app_dict: DataFrame,
    area_cells: DataFrame,
    custom: Sequence[T.Tagger] = (),
    with_ids: bool = False,
    by_user: bool = False,
) -> DataFrame:
    """Rows with a device id, one output row per candidate tag.

    Columns: ``sessionid``, ``user_id``, ``first_id`` (first of the row's
    all-ids list), ``tag``, ``weight`` and ``word`` (the raw piece for
    keyword tags, NULL otherwise, for the stop-word check).

    Side inputs are attached by left joins, then every candidate of a row --
    the fixed-slot tags, the cell's areas, the raw keyword pieces and, with
    ``with_ids``, the row's ids at weight 0 -- is laid out in one string
    array and emitted by a single ``posexplode``.  Positions tell the parts
    apart, so no per-element lambda runs and the projection stays in
    generated code.

    ``by_user`` brings each user's rows together before they are spread out
    into tags, so that what is then grouped by user needs no other shuffle.
    """
    rows = log.filter(has_user_id()).withColumn("user_id", primary_user_id())
    rows = with_geo_cell(rows, "_cell")
    rows = T.attach_side_inputs(rows, app_dict, area_cells, cell_column="_cell")
    rows = _with_custom_tags(rows, custom)
    parts = {
        "_fixed": F.array(*T.fixed_candidates()),
        "_areas": T.business_area_tags(),
        "_words": T.keyword_pieces(),
        "_ids": F.array(*id_candidates()) if with_ids else F.array().cast("array<string>"),
    }
    custom_weights = F.array().cast("array<int>")
    if custom:
        parts["_custom"] = F.transform("_rules", lambda x: x["tag"])
        custom_weights = F.transform("_rules", lambda x: x["weight"])
    laid_out = rows.select(
        "sessionid",
        "user_id",
        *[c.alias(n) for n, c in parts.items()],
        custom_weights.alias("_custom_weights"),
        *[F.col(name) for name in ID_COLUMN_NAMES] if with_ids else [],
    )
    if by_user:
        laid_out = laid_out.repartition("user_id")
    n_fixed = F.size("_fixed")
    staged = laid_out.select(
        "sessionid",
        "user_id",
        (first_user_id() if with_ids else F.lit(None).cast("string")).alias("first_id"),
        (n_fixed + F.size("_areas")).alias("_kw_from"),
        (n_fixed + F.size("_areas") + F.size("_words")).alias("_kw_to"),
        (n_fixed + F.size("_areas") + F.size("_words") + F.size("_ids")).alias("_ids_to"),
        "_custom_weights",
        # A rule that gives null on a row adds no tags there.
        F.posexplode(F.concat(*[F.coalesce(F.col(n), F.array().cast("array<string>")) for n in parts])).alias("_pos", "_tag"),
    )
    is_kw = (F.col("_pos") >= F.col("_kw_from")) & (F.col("_pos") < F.col("_kw_to"))
    kept = staged.filter(F.col("_tag").isNotNull() & (~is_kw | T.keyword_length_ok(F.col("_tag"))))
    weight = (
        F.when(F.col("_pos") < F.col("_kw_to"), F.lit(1))
        .when(F.col("_pos") < F.col("_ids_to"), F.lit(0))
        .otherwise(F.element_at("_custom_weights", (F.col("_pos") - F.col("_ids_to") + 1).cast("int")))
    )
    return kept.select(
        "sessionid",
        "user_id",
        "first_id",
        F.when(is_kw, F.concat(F.lit("K"), F.col("_tag"))).otherwise(F.col("_tag")).alias("tag"),
        weight.cast("int").alias("weight"),
        F.when(is_kw, F.col("_tag")).alias("word"),
    )


def row_tags(
    log: DataFrame,
    app_dict: DataFrame,
    stop_words: DataFrame,
    area_cells: DataFrame,
    custom: Sequence[T.Tagger] = (),
    by_user: bool = False,
) -> DataFrame:
    """(sessionid, user_id, tag, weight) for every tag of every row with a device id.

    ``app_dict`` holds one name per appid, ``area_cells`` one (geohash,
    areas array) row per cell.  Repeated rows and repeated tags repeat.
    ``by_user`` as in :func:`tagged_rows`.
    """
    tags = tagged_rows(log, app_dict, area_cells, custom, by_user=by_user)
    kept = T.drop_stop_words(tags, stop_words, word="word")
    return kept.select("sessionid", "user_id", "tag", "weight")


def frequent_users(log: DataFrame) -> list[str]:
    """Users that over one in ``FREQUENT_SHARE`` log rows belong to, so never more than that many."""
    rows = log.groupBy(primary_user_id().alias("user_id")).agg(F.count(F.lit(1)).alias("rows"))
    found = rows.filter(F.col("user_id").isNotNull() & (F.col("rows") > log.count() / FREQUENT_SHARE))
    return [r["user_id"] for r in found.select("user_id").collect()]


def sum_profiles(tags: DataFrame, user: str = "user_id") -> DataFrame:
    """(user, tag, weight) with the weights summed per user and tag."""
    return tags.groupBy(user, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def profile_arrays(profiles: DataFrame, user: str = "user_id") -> DataFrame:
    """(user, tags) with tags as ``array<struct<tag, weight>>`` sorted by tag.

    Each array holds one entry per distinct tag of the user, gathered after
    the per-tag sums, so its size is bounded by the tag vocabulary.
    """
    return profiles.groupBy(user).agg(
        F.array_sort(F.collect_list(F.struct("tag", F.col("weight").cast("long").alias("weight")))).alias("tags")
    )


def profile_text(arrays: DataFrame, user: str = "user_id") -> DataFrame:
    """(user, tags) with the profile rendered as ``tag,weight,tag,weight,...``.

    Commas inside tags are not escaped.
    """
    text = F.array_join(
        F.transform("tags", lambda t: F.concat(t["tag"], F.lit(","), t["weight"].cast("string"))), ","
    )
    return arrays.select(user, text.alias("tags"))


def upsert_daily_profiles(
    spark: SparkSession,
    arrays: DataFrame,
    day: str,
    table_path: str,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Upsert one day's profiles into the daily profile table and return the table.

    The table has (user_id, day, tags) and is partitioned by ``day``.  When it
    does not exist it is created, from ``seed`` (earlier stored profiles) when
    given.  On ``day`` each user with a new profile holds exactly it; that
    day's rows of other users and all other days stay.
    """
    if read_if_exists(spark, table_path) is None and seed is not None:
        upsert_keyed_table(spark, seed.select("user_id", "day", "tags"), table_path, ["user_id", "day"], partition_by=["day"])
    rows = arrays.select("user_id", F.lit(day).alias("day"), "tags")
    upsert_keyed_table(spark, rows, table_path, ["user_id", "day"], partition_by=["day"])
    return spark.read.schema(PROFILE_TABLE_SCHEMA).parquet(table_path).select("user_id", "day", "tags")
