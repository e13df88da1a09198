"""App dictionary and stop-word jobs, and tagging against the published dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.operators import tags as T
from adlens.sinks.keyed import read_keyed_table, upsert_keyed_table
from adlens.session import new_work_path, read_table
from adlens.sources.app_dict import (
    APP_DICT_LATEST_SQL,
    latest_app_dict,
    load_app_dict,
    load_app_dict_regex,
    load_stop_words,
)

def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_catalog")


def app_dict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """(appid, name) per dictionary line with at least five fields."""
    return load_app_dict(_catalog(spark, data_dir))


def app_dict_regex_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """(appid, name) with the id picked by the dotted-identifier pattern."""
    return load_app_dict_regex(_catalog(spark, data_dir))


def app_dict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name per app id."""
    return latest_app_dict(load_app_dict(_catalog(spark, data_dir)))


def stopwords_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct stop words."""
    return load_stop_words(read_table(spark, data_dir, "stop_words"))


def publish_app_dict(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Upsert the reduced dictionary into the keyed table at ``table_path``; return the table."""
    upsert_keyed_table(spark, app_dict_latest(spark, data_dir), table_path, ["appid"])
    return read_keyed_table(spark, table_path, "appid string, name string")


def app_dict_publish(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The published dictionary table after an upsert (created when absent)."""
    return publish_app_dict(spark, data_dir, table_path or new_work_path(spark, "app-dict"))


def stored_dict_app_tags(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """App tags per row with a user id, looked up in the published dictionary table.

    A blank published name counts as a miss and gives ``APP其他``.
    """
    published = app_dict_publish(spark, data_dir, table_path)
    log = read_table(spark, data_dir, "bid_log").withColumn("user_id", primary_user_id())
    log = log.filter(F.col("user_id").isNotNull())
    joined = T.attach_side_inputs(log, app_dict=published)
    return joined.select("sessionid", "user_id", F.explode(T.app_tags(blank_name_is_other=True)).alias("tag"))


# Reference SQL (DuckDB) over views named bid_log and app_catalog.
def _stored_dict_app_tags_sql() -> str:
    from adlens.functions.ids import PRIMARY_USER_ID_SQL
    from adlens.functions.text import nonblank_sql
    users = f"SELECT l.*, u.user_id FROM bid_log l POSITIONAL JOIN ({PRIMARY_USER_ID_SQL}) u"
    stored = f"CASE WHEN {nonblank_sql('d.name')} THEN d.name END"
    tag = (
        f"CASE WHEN {nonblank_sql('t.appname')} THEN 'APP' || t.appname "
        f"WHEN {nonblank_sql('t.appid')} THEN 'APP' || coalesce({stored}, '{T.OTHER}') END"
    )
    return (
        f"SELECT sessionid, user_id, tag FROM (SELECT t.sessionid, t.user_id, {tag} AS tag "
        f"FROM ({users}) t LEFT JOIN ({APP_DICT_LATEST_SQL}) d ON t.appid = d.appid) "
        "WHERE user_id IS NOT NULL AND tag IS NOT NULL"
    )


STORED_DICT_APP_TAGS_SQL = _stored_dict_app_tags_sql()

# Publishing into a new table gives the reduced dictionary itself.
APP_DICT_PUBLISH_SQL = APP_DICT_LATEST_SQL
