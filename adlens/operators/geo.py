"""Location enrichment: bounds filter, geohash cells and the business-area cache.

Log rows carry their point as text.  A row is *located* when the parsed
point lies inside the national bounding box; a located row belongs to the
8-character geohash cell of its point.  Business areas are cached per cell;
a refresh resolves each cell that is needed but absent (or empty) once and
upserts the result into the cache table.  Who answers is up to the caller: a
table of stored reverse-geocoder replies, or a function that asks a service in
batches.  Tagging itself is a join -- no per-row lookups and no network calls.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.geohash import GEOHASH_ALPHABET, geohash
from adlens.functions.text import lenient_double, lenient_double_sql
from adlens.operators.joins import lookup_join
from adlens.operators.tags import parse_area_cache
from adlens.session import drop_work_path, new_work_path
from adlens.sinks.keyed import bucket_count, read_keyed_table, upsert_keyed_table
from adlens.sources.geocode import parse_geocode_replies

# The national bounding box, bounds included.
MIN_LONG, MAX_LONG = 73.0, 135.0
MIN_LAT, MAX_LAT = 3.0, 54.0

CELL_PRECISION = 8


def parsed_point(log: DataFrame) -> DataFrame:
    """``log`` with its point parsed into ``_long`` and ``_lat`` doubles."""
    return log.withColumn("_long", lenient_double("long")).withColumn("_lat", lenient_double("lat"))


def in_bounds(long: Column, lat: Column) -> Column:
    """True when the point lies inside the bounding box."""
    return long.between(MIN_LONG, MAX_LONG) & lat.between(MIN_LAT, MAX_LAT)


def geo_bounds_filter(log: DataFrame) -> DataFrame:
    """Located rows: sessionid with the parsed long and lat."""
    p = parsed_point(log)
    return p.filter(in_bounds(F.col("_long"), F.col("_lat"))).select(
        "sessionid", F.col("_long").alias("long"), F.col("_lat").alias("lat")
    )


def geo_cells(log: DataFrame) -> DataFrame:
    """Located rows with their 8-character geohash cell."""
    located = geo_bounds_filter(log)
    return located.select("sessionid", geohash("lat", "long", CELL_PRECISION).alias("geohash"))


def with_geo_cell(log: DataFrame, column: str = "geohash") -> DataFrame:
    """``log`` plus the row's cell, NULL for rows outside the bounding box.

    The point is parsed in its own projection, so the parse runs once per row
    however often the bounds test and the cell read it.
    """
    p = parsed_point(log)
    long, lat = F.col("_long"), F.col("_lat")
    cell = F.when(in_bounds(long, lat), geohash(lat, long, CELL_PRECISION))
    return p.withColumn(column, cell).drop("_long", "_lat")


def needed_cells(log: DataFrame) -> DataFrame:
    """One row per cell of the located log rows with the cell's smallest point.

    The smallest point by (lat, long) is the one asked when the cell must be
    resolved, so every refresh asks the same point for the same data.
    """
    p = parsed_point(log).filter(in_bounds(F.col("_long"), F.col("_lat")))
    cells = p.select(
        geohash("_lat", "_long", CELL_PRECISION).alias("geohash"),
        F.struct(F.col("_lat").alias("lat"), F.col("_long").alias("long")).alias("_pt"),
    )
    return cells.groupBy("geohash").agg(F.min("_pt").alias("_pt")).select(
        "geohash", F.col("_pt.lat").alias("lat"), F.col("_pt.long").alias("long")
    )


def split_names(names: Column) -> Column:
    """Area names split at commas, dropping empty and ``null`` pieces."""
    pieces = F.flatten(F.transform(names, lambda n: F.split(n, ",", -1)))
    return F.filter(pieces, lambda p: (p != F.lit("")) & (p != F.lit("null")))


def resolve_cells(cells: DataFrame, replies: DataFrame) -> DataFrame:
    """Areas for cells from stored replies: (geohash, areas) for cells with a reply.

    ``cells`` has (geohash, lat, long).  A reply answers a cell when its
    parsed lon and lat equal the cell's point; the latest fetch wins, then
    the greatest body.  Replies are parsed only after this join, so JSON work
    grows with the cells asked, not with the reply archive.
    """
    points = replies.select(
        lenient_double("lon").alias("_rlon"),
        lenient_double("lat").alias("_rlat"),
        "lon", "lat", "fetched_at", "body",
    )
    matched = cells.join(
        points,
        (cells["long"] == points["_rlon"]) & (cells["lat"] == points["_rlat"]),
        "inner",
    ).select("geohash", "fetched_at", "body", points["lon"], points["lat"])
    best = matched.groupBy("geohash").agg(
        F.max_by(F.struct("body", "lon", "lat", "fetched_at"), F.struct("fetched_at", "body")).alias("_r")
    )
    parsed = parse_geocode_replies(best.select("geohash", "_r.*"), keep=["geohash"])
    areas = F.when(F.col("ok"), split_names(F.col("areas"))).otherwise(F.array().cast("array<string>"))
    return parsed.select("geohash", areas.alias("areas"))


# A resolver takes cells (geohash, lat, long) and gives (geohash, areas) for those it has an answer to.
Resolver = Callable[[DataFrame], DataFrame]


def stored_replies(replies: DataFrame) -> Resolver:
    """A resolver that answers from a table of reverse-geocoder replies."""
    return lambda cells: resolve_cells(cells, replies)


def batch_resolver(
    ask: Callable[[list[tuple[float, float]]], Sequence[list[str] | None]], tasks: int = 8, batch_size: int = 100
) -> Resolver:
    """A resolver that calls ``ask`` with up to ``batch_size`` points (long, lat) at a time.

    ``ask`` gives the area names of each point, an empty list where there are
    none and None where it has no answer.  It runs inside Spark tasks, at most
    ``tasks`` at once, so it and what it refers to must be picklable.  A task
    that fails is run again and asks again.
    """

    def answers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), batch_size):
                part = frame.iloc[at : at + batch_size]
                yield pd.DataFrame({"geohash": part["geohash"], "areas": list(ask(list(zip(part["long"], part["lat"]))))})

    def resolve(cells: DataFrame) -> DataFrame:
        asked = cells.select("geohash", "long", "lat").repartition(tasks)
        return asked.mapInPandas(answers, "geohash string, areas array<string>")

    return resolve


# Read with its schema, so that an empty cache is a table too.
AREA_CACHE_SCHEMA = "geohash string, areas string"
QUESTIONS_SCHEMA = "geohash string, long double, lat double, areas array<string>"


def refresh_area_cache(
    spark: SparkSession,
    log: DataFrame,
    cache: DataFrame,
    resolver: Resolver,
    cache_path: str,
    questions_path: str | None = None,
) -> DataFrame:
    """Resolve needed cells that are absent or empty and upsert them into the cache table.

    ``cache`` is the raw cache (geohash, comma-joined areas text); it seeds
    the table at ``cache_path`` when that table does not exist yet.  Cells
    without an answer stay as they were; a second refresh asks only for
    cells that still have no areas.  Returns the cache afterwards as
    (geohash, areas array).

    Every question is stored with its answer before anything else reads it, so
    no cell is asked twice: (geohash, long, lat, areas) in a new table at
    ``questions_path``, which is kept if given.
    """
    if bucket_count(spark, cache_path) is None:
        upsert_keyed_table(spark, cache.select("geohash", "areas"), cache_path, ["geohash"])
    stored = parse_area_cache(read_keyed_table(spark, cache_path, AREA_CACHE_SCHEMA))
    filled = stored.filter(F.size("areas") > 0).select("geohash")
    missing, questions = new_work_path(spark, "missing-cells"), questions_path or new_work_path(spark, "questions")
    needed_cells(log).join(filled, "geohash", "left_anti").write.parquet(missing)
    cells = spark.read.schema("geohash string, lat double, long double").parquet(missing)
    answers = resolver(cells).select("geohash", split_names(F.col("areas")).alias("areas"))
    cells.join(answers, "geohash", "left").select("geohash", "long", "lat", "areas").write.parquet(questions)
    answered = spark.read.schema(QUESTIONS_SCHEMA).parquet(questions).filter(F.col("areas").isNotNull())
    upsert_keyed_table(
        spark, answered.select("geohash", F.array_join("areas", ",").alias("areas")), cache_path, ["geohash"]
    )
    drop_work_path(spark, missing)
    if questions_path is None:
        drop_work_path(spark, questions)
    return parse_area_cache(read_keyed_table(spark, cache_path, AREA_CACHE_SCHEMA))


def business_area_tags_long(log: DataFrame, area_cells: DataFrame) -> DataFrame:
    """(sessionid, geohash, tag) per located row and area of its cell."""
    cells = geo_cells(log)
    joined = lookup_join(cells, area_cells.select("geohash", "areas"), "geohash")
    return joined.select("sessionid", "geohash", F.explode("areas").alias("tag"))


# Reference SQL (DuckDB) over views named bid_log and area_cache.
def _geohash_sql(lat: str, long: str) -> str:
    bits = CELL_PRECISION * 5 // 2
    scale = float(1 << bits)


    def axis(value: str, low: float, span: float) -> str:
        cell = f"floor(({value} + {-low}) / {span} * {scale})::BIGINT"
        cell = f"({cell} - ({value} < {cell} * {span} / {scale} + {low})::BIGINT)"
        return f"least(greatest({cell}, 0), {(1 << bits) - 1})"

    x, y = axis(long, -180.0, 360.0), axis(lat, -90.0, 180.0)
    code = (
        f"list_sum(list_transform(range({bits}), lambda i: "
        f"((({x} >> i) & 1) << (2 * i + 1)) | ((({y} >> i) & 1) << (2 * i))))"
    )
    total = CELL_PRECISION * 5
    return (
        f"array_to_string(list_transform(range({CELL_PRECISION}), lambda k: "
        f"substr('{GEOHASH_ALPHABET}', ((({code}) >> ({total - 5} - 5 * k)) & 31)::INT + 1, 1)), '')"
    )


_PARSED_POINTS_SQL = f"""
SELECT sessionid, {lenient_double_sql('long')} AS long, {lenient_double_sql('lat')} AS lat FROM bid_log
"""

GEO_BOUNDS_SQL = f"""
SELECT sessionid, long, lat FROM ({_PARSED_POINTS_SQL})
WHERE long BETWEEN {MIN_LONG} AND {MAX_LONG} AND lat BETWEEN {MIN_LAT} AND {MAX_LAT}
"""

GEO_CELLS_SQL = f"SELECT sessionid, {_geohash_sql('lat', 'long')} AS geohash FROM ({GEO_BOUNDS_SQL})"

TAG_BUSINESS_AREA_SQL = f"""
SELECT sessionid, tag FROM (
  SELECT c.sessionid, unnest(list_filter(string_split(a.areas, ','), lambda p: p <> '' AND p <> 'null')) AS tag
  FROM ({GEO_CELLS_SQL}) c JOIN area_cache a USING (geohash))
"""
