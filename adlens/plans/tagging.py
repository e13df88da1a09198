"""Tagging jobs: one tag family at a time, or all of them per row.

Single-family jobs emit (sessionid, tag) for every log row; the combined
``row_tags`` job applies every tagger to rows that carry a device id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import has_user_id, primary_user_id
from adlens.operators import profiles as P
from adlens.operators import tags as T
from adlens.operators.geo import business_area_tags_long
from adlens.session import read_table
from adlens.sources.app_dict import latest_app_dict, load_app_dict, load_stop_words


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_log")


def app_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app dictionary reduced to one name per id."""
    return latest_app_dict(load_app_dict(read_table(spark, data_dir, "app_catalog")))


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop words."""
    return load_stop_words(read_table(spark, data_dir, "stop_words"))


def area_cells_as_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored business-area cache as (geohash, areas array), not refreshed."""
    return T.parse_area_cache(read_table(spark, data_dir, "area_cache"))


def _explode(log: DataFrame, candidates: list[Column]) -> DataFrame:
    """(sessionid, tag) for each non-NULL candidate tag of each row."""
    exploded = log.select("sessionid", F.explode(F.array(*candidates)).alias("tag"))
    return exploded.filter(F.col("tag").isNotNull())


def tag_ad_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad slot type and slot name tags per log row."""
    return _explode(_log(spark, data_dir), T.ad_slot_candidates())


def tag_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App name tags per log row, blank names filled from the dictionary."""
    log = T.attach_side_inputs(_log(spark, data_dir), app_dict=app_dictionary(spark, data_dir))
    return _explode(log, [T.app_candidate()])


def tag_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform channel tags per log row."""
    return _explode(_log(spark, data_dir), [T.channel_candidate()])


def tag_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-system code tag per log row."""
    return _explode(_log(spark, data_dir), T.device_code_candidates()[:1])


def tag_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network-type code tag per log row."""
    return _explode(_log(spark, data_dir), T.device_code_candidates()[1:2])


def tag_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier code tag per log row."""
    return _explode(_log(spark, data_dir), T.device_code_candidates()[2:])


def tag_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tags per log row."""
    return _explode(_log(spark, data_dir), T.region_candidates())


def tag_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword tags per log row, stop words removed."""
    pieces = _log(spark, data_dir).select("sessionid", F.explode(T.keyword_pieces()).alias("_word"))
    pieces = pieces.filter(T.keyword_length_ok(F.col("_word")))
    kept = T.drop_stop_words(pieces, stop_word_list(spark, data_dir), word="_word")
    return kept.select("sessionid", F.concat(F.lit("K"), F.col("_word")).alias("tag"))


def tag_business_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area tags of located rows from the stored cache, without a refresh."""
    tags = business_area_tags_long(_log(spark, data_dir), area_cells_as_given(spark, data_dir))
    return tags.select("sessionid", "tag")


def user_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids of the log rows that carry at least one usable device id."""
    return _log(spark, data_dir).filter(has_user_id()).select("sessionid")


def primary_user_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's primary user id (NULL when it has no device id)."""
    return _log(spark, data_dir).select("sessionid", primary_user_id().alias("user_id"))


def all_user_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's non-blank device ids in priority order."""
    from adlens.functions.ids import all_user_ids

    return _log(spark, data_dir).select("sessionid", all_user_ids().alias("ids"))


def region_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province and city tag counts per user."""
    log = _log(spark, data_dir).withColumn("user_id", primary_user_id()).filter(F.col("user_id").isNotNull())
    tags = log.select("user_id", F.explode(F.array(*T.region_candidates())).alias("tag"), F.lit(1).alias("weight"))
    tags = tags.filter(F.col("tag").isNotNull())
    return P.sum_profiles(tags)


def row_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every built-in tag of every row that carries a device id, with the row's user id."""
    return P.row_tags(
        _log(spark, data_dir),
        app_dictionary(spark, data_dir),
        stop_word_list(spark, data_dir),
        area_cells_as_given(spark, data_dir),
    )


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed tags per user over the whole log."""
    return P.sum_profiles(row_tags(spark, data_dir))


def hour_of_day_tagger() -> T.Tagger:
    """An example user rule: tag each row with the hour of its request time.

    ``requestdate`` is ``yyyy-MM-dd HH:mm:ss`` text; rows whose time does not
    parse get no tag.  The tag is ``HR`` + two-digit hour, weight 1.
    """

    def tags() -> Column:
        hour = F.substring(F.col("requestdate"), 12, 2)
        tag = F.when(hour.rlike(r"^[0-2][0-9]$"), F.concat(F.lit("HR"), hour))
        entry = F.when(tag.isNotNull(), F.struct(tag.alias("tag"), F.lit(1).alias("weight")))
        return F.array_compact(F.array(entry)).cast(T.TAG_TYPE)

    return T.Tagger(name="hour_of_day", tags=tags)


def custom_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row tags with a user-supplied rule added to the built-in taggers."""
    return P.row_tags(
        _log(spark, data_dir),
        app_dictionary(spark, data_dir),
        stop_word_list(spark, data_dir),
        area_cells_as_given(spark, data_dir),
        custom=[hour_of_day_tagger()],
    )


# Reference SQL (DuckDB) for the per-user region tags, over a view named bid_log.
def _region_user_tags_sql() -> str:
    from adlens.functions.ids import PRIMARY_USER_ID_SQL

    tags = T.TAG_REGION_SQL.replace("FROM bid_log", "FROM (SELECT l.*, u.user_id FROM bid_log l POSITIONAL JOIN (" + PRIMARY_USER_ID_SQL + ") u)")
    tags = tags.replace("SELECT sessionid, tag FROM (SELECT sessionid,", "SELECT user_id, tag FROM (SELECT user_id,")
    return f"SELECT user_id, tag, count(*)::BIGINT AS weight FROM ({tags}) WHERE user_id IS NOT NULL GROUP BY ALL"


REGION_USER_TAGS_SQL = _region_user_tags_sql()
