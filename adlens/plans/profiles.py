"""Daily profile jobs: build one day's user profiles and upsert them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.ids import primary_user_id
from adlens.operators import profiles as P
from adlens.plans.geo import refreshed_area_cells
from adlens.plans.tagging import app_dictionary, stop_word_list
from adlens.session import new_work_path, read_table

# The day label of the stored profiles that the jobs write by default.
DEFAULT_DAY = "20260307"


def new_profiles(
    spark: SparkSession, data_dir: str, log: DataFrame | None = None, cache_path: str | None = None
) -> DataFrame:
    """(user_id, tags array) from the whole log, with a refreshed area cache.

    ``cache_path`` is the persistent business-area cache table (a fresh one
    seeded from the folder's ``area_cache`` when not given).

    Log rows are shuffled once, by user, before they are spread out into tags.
    The rows of a frequent user would all meet in one task, so their tags are
    summed where they are first, and only the sums are shuffled.
    """
    log = log if log is not None else read_table(spark, data_dir, "bid_log")
    cells = refreshed_area_cells(spark, data_dir, cache_path=cache_path, log=log)
    sides = app_dictionary(spark, data_dir), stop_word_list(spark, data_dir), cells
    frequent = P.frequent_users(log)
    is_frequent = primary_user_id().isin(frequent)
    profiles = P.profile_arrays(P.sum_profiles(P.row_tags(log.filter(~is_frequent), *sides, by_user=True)))
    if frequent:
        tags = P.row_tags(log.filter(is_frequent), *sides)
        profiles = profiles.unionByName(P.profile_arrays(P.sum_profiles(tags)))
    return profiles


def profile_text_export(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Each user's new profile rendered as ``tag,weight,...`` text."""
    return P.profile_text(new_profiles(spark, data_dir, cache_path=cache_path))


def daily_profile_job(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    table_path: str | None = None,
    export_path: str | None = None,
    log: DataFrame | None = None,
    cache_path: str | None = None,
) -> DataFrame:
    """Build the day's profiles, upsert them into the profile table, export the text form.

    The profile table at ``table_path`` (partitioned by day) is created from
    the stored ``user_tag_days`` rows when it does not exist.  The text form
    of the new profiles replaces what is at ``export_path``; the area cache lives
    at ``cache_path``.  Returns the table after the upsert.
    """
    table_path = table_path or new_work_path(spark, "user-tag-days")
    export_path = export_path or new_work_path(spark, "profile-text")
    arrays = new_profiles(spark, data_dir, log, cache_path).checkpoint()
    P.profile_text(arrays).write.mode("overwrite").parquet(export_path)
    seed = read_table(spark, data_dir, "user_tag_days")
    return P.upsert_daily_profiles(spark, arrays, day, table_path, seed=seed)
