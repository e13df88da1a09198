"""Stored reverse-geocoder replies.

Each reply body is one JSON document.  A reply is *usable* when the body is a
JSON object, its ``status`` (text or number) reads as a non-zero integer and
its ``regeocode`` is a non-empty object.  Replies are dirty: arrays mix
objects with ``[]``, fields that should be text are sometimes arrays, and
some bodies are truncated.  Bodies are parsed into Spark's VARIANT type,
which keeps the JSON type of every value, so "skip non-objects" and "only
text counts" are exact type tests rather than guesses on raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POI_TYPE = "array<struct<businessarea:string,type:string>>"


def _kind(v: Column) -> Column:
    """The JSON kind of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, ..."""
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return F.coalesce(_kind(v).startswith("OBJECT<"), F.lit(False))


def _text(v: Column, path: str) -> Column:
    """The text at ``path`` when it is a JSON string, else NULL."""
    item = F.try_variant_get(v, path, "variant")
    return F.when(_kind(item) == F.lit("STRING"), F.try_variant_get(item, "$", "string"))


def _objects(v: Column, path: str) -> Column:
    """Object elements of the array at ``path``; empty when it is not an array."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.filter(F.coalesce(arr, F.array().cast("array<variant>")), _is_object)


def usable(doc: Column) -> Column:
    """True for a parsed body with a non-zero integer status and a non-empty regeocode."""
    status = F.try_variant_get(doc, "$.status", "string")
    status_ok = status.rlike(r"^[+-]?[0-9]+\z") & (status.try_cast("long") != 0)
    regeo = F.try_variant_get(doc, "$.regeocode", "variant")
    regeo_ok = _is_object(regeo) & (_kind(regeo) != F.lit("OBJECT<>"))
    return F.coalesce(_is_object(doc) & status_ok & regeo_ok, F.lit(False))


def business_area_names(doc: Column) -> Column:
    """Text ``name`` of each object in regeocode.addressComponent.businessAreas, in order."""
    areas = _objects(doc, "$.regeocode.addressComponent.businessAreas")
    names = F.transform(areas, lambda a: _text(a, "$.name"))
    return F.filter(names, lambda n: n.isNotNull())


def poi_entries(doc: Column) -> Column:
    """Object elements of regeocode.pois with their text businessarea and type."""
    pois = _objects(doc, "$.regeocode.pois")
    return F.transform(
        pois,
        lambda p: F.struct(_text(p, "$.businessarea").alias("businessarea"), _text(p, "$.type").alias("type")),
    ).cast(POI_TYPE)


def parse_geocode_replies(replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(lon, lat, fetched_at, ok, pois, areas) per reply, refetches included.

    ``pois`` and ``areas`` are NULL for unusable replies, including bodies
    that are not valid JSON.  ``keep`` names extra columns to carry through.
    """
    keep = keep or []
    doc = F.try_parse_json(F.col("body"))
    staged = replies.select(*keep, "lon", "lat", "fetched_at", doc.alias("_doc"))
    ok = usable(F.col("_doc"))
    return staged.select(
        *keep,
        "lon",
        "lat",
        "fetched_at",
        ok.alias("ok"),
        F.when(ok, poi_entries(F.col("_doc"))).alias("pois"),
        F.when(ok, business_area_names(F.col("_doc"))).alias("areas"),
    )


def business_area_extract(replies: DataFrame) -> DataFrame:
    """(lon, lat, fetched_at, areas) for each usable reply."""
    parsed = parse_geocode_replies(replies)
    return parsed.filter("ok").select("lon", "lat", "fetched_at", "areas")


def poi_tokens(replies: DataFrame) -> DataFrame:
    """(kind, token) occurrences from the points of interest of usable replies.

    A text businessarea splits at commas into ``area`` tokens and a text type
    at semicolons into ``type`` tokens; empty tokens are dropped and tokens
    are kept verbatim.
    """
    parsed = parse_geocode_replies(replies).filter("ok")
    pois = parsed.select(F.explode("pois").alias("p"))
    tokens = F.concat(
        F.transform(
            F.coalesce(F.split("p.businessarea", ",", -1), F.array().cast("array<string>")),
            lambda t: F.struct(F.lit("area").alias("kind"), t.alias("token")),
        ),
        F.transform(
            F.coalesce(F.split("p.type", ";", -1), F.array().cast("array<string>")),
            lambda t: F.struct(F.lit("type").alias("kind"), t.alias("token")),
        ),
    )
    return pois.select(F.inline(tokens)).filter(F.col("token") != F.lit(""))


def poi_token_report(replies: DataFrame) -> DataFrame:
    """Occurrences per (kind, token) over usable replies."""
    return poi_tokens(replies).groupBy("kind", "token").agg(F.count(F.lit(1)).alias("count"))
