"""Location jobs: bounds, cells, the business-area cache and geocoder replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import primary_user_id
from adlens.operators import geo as G
from adlens.operators import profiles as P
from adlens.operators.joins import lookup_join
from adlens.session import new_work_path, read_table
from adlens.sources import geocode as J


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_log")


def geo_bounds_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows inside the national bounding box with their parsed point."""
    return G.geo_bounds_filter(_log(spark, data_dir))


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located log rows with their 8-character geohash cell."""
    return G.geo_cells(_log(spark, data_dir))


def refreshed_area_cells(
    spark: SparkSession,
    data_dir: str,
    cache_path: str | None = None,
    log: DataFrame | None = None,
    resolver: G.Resolver | None = None,
    questions_path: str | None = None,
) -> DataFrame:
    """Refresh the business-area cache; return (geohash, areas).

    The cache table lives at ``cache_path`` (a fresh path under the shared
    working folder when not given) and is seeded from the stored
    ``area_cache`` table when it does not exist yet.  The cells needed are
    those of ``log`` (the folder's ``bid_log`` when not given).  ``resolver``
    answers for missing cells, by default from the stored ``geo_replies``.
    """
    cache_path = cache_path or new_work_path(spark, "area-cache")
    return G.refresh_area_cache(
        spark,
        log if log is not None else _log(spark, data_dir),
        read_table(spark, data_dir, "area_cache"),
        resolver or G.stored_replies(read_table(spark, data_dir, "geo_replies")),
        cache_path,
        questions_path,
    )


def geo_cache_refresh(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """The business-area cache after resolving missing cells from stored replies."""
    return refreshed_area_cells(spark, data_dir, cache_path)


def area_resolver_job(
    spark: SparkSession, data_dir: str, resolver: G.Resolver | None = None, cache_path: str | None = None
) -> DataFrame:
    """Refresh the cache twice and list every question that the resolver was asked, with its answer.

    The second refresh starts from the saved table, so it only asks again for
    cells that the first found no areas for.
    """
    cache_path = cache_path or new_work_path(spark, "area-cache")
    runs = []
    for run in (1, 2):
        path = new_work_path(spark, "questions")
        refreshed_area_cells(spark, data_dir, cache_path, resolver=resolver, questions_path=path)
        runs.append(spark.read.schema(G.QUESTIONS_SCHEMA).parquet(path).select(F.lit(run).alias("run"), "*"))
    return runs[0].unionByName(runs[1])


def geo_area_tagging_job(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Refresh the cache, then tag located rows with their cell's areas."""
    cells = refreshed_area_cells(spark, data_dir, cache_path)
    return G.business_area_tags_long(_log(spark, data_dir), cells)


def business_area_profiles(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Business-area tag counts per user, after a cache refresh."""
    cells = refreshed_area_cells(spark, data_dir, cache_path)
    log = _log(spark, data_dir).withColumn("user_id", primary_user_id()).filter(F.col("user_id").isNotNull())
    located = G.with_geo_cell(log.select("user_id", "long", "lat"), "geohash").filter(F.col("geohash").isNotNull())
    joined = lookup_join(located, cells, "geohash")
    tags = joined.select("user_id", F.explode("areas").alias("tag"), F.lit(1).alias("weight"))
    return P.sum_profiles(tags)


def geocode_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored geocoder replies parsed into a usable flag, POIs and area names."""
    return J.parse_geocode_replies(read_table(spark, data_dir, "geo_replies"))


def business_area_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business-area names of each usable stored reply."""
    return J.business_area_extract(read_table(spark, data_dir, "geo_replies"))


def poi_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of business-area and category tokens of points of interest."""
    return J.poi_token_report(read_table(spark, data_dir, "geo_replies"))


def poi_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of business-area tokens of points of interest."""
    report = poi_token_report(spark, data_dir)
    return report.filter(F.col("kind") == "area").select("token", "count")


def poi_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of category tokens of points of interest."""
    report = poi_token_report(spark, data_dir)
    return report.filter(F.col("kind") == "type").select("token", "count")
