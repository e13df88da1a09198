"""Row taggers: rules that turn a log row into weighted tags.

A tagger is a Column expression that yields ``array<struct<tag, weight>>``
for the current row.  Taggers that need side inputs (the app dictionary,
the business-area cache, the stop-word list) read columns that a left join
attached beforehand, so the whole tag set of a row is one projection over a
single scan of the log -- never one scan per tagger.

Built-in rules (every tag has weight 1):

* ad slot: ``LC`` + slot type zero-padded to two digits (types <= 0 give
  none) and ``LN`` + slot type name when not blank;
* app: ``APP`` + logged name, else the dictionary name of a non-blank id,
  else ``APP其他``;
* channel: ``CN`` + platform id when it is at least 100000;
* OS, network and carrier: one fixed device code each, with a leading space;
* keywords: ``K`` + each ``|``-separated piece of 3 to 8 UTF-16 units that
  is not a stop word;
* region: ``ZP`` + province and ``ZC`` + city when not blank;
* business area: one unprefixed tag per area of the row's geohash cell.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import nonblank, nonblank_sql, utf16_length, utf16_length_sql
from adlens.sources.app_dict import APP_DICT_LATEST_SQL
from adlens.operators.joins import broadcast_if_small, lookup_join

OTHER = "其他"  # "other": the app tag of an unknown app id

# Device codes.  Each starts with one space, which is part of the stored tag.
OS_CODES = {1: " D00010001", 2: " D00010002", 3: " D00010003"}
OS_OTHER = " D00010004"
NETWORK_CODES = {"WIFI": " D00020001", "4G": " D00020002", "3G": " D00020003", "2G": " D00020004"}
NETWORK_OTHER = " D00020005"
CARRIER_CODES = {"移动": " D00030001", "联通": " D00030002", "电信": " D00030003"}
CARRIER_OTHER = " D00030004"

CHANNEL_MIN_ID = 100000
KEYWORD_MIN_UNITS = 3
KEYWORD_MAX_UNITS = 8

# Columns that the side-input joins attach.
DICT_NAME = "_dict_name"
CELL_AREAS = "_cell_areas"

TAG_TYPE = "array<struct<tag:string,weight:int>>"


def _tags(*candidates: Column) -> Column:
    """Weight-1 tags from nullable tag texts; NULL candidates give no tag."""
    return F.array_compact(F.array(*candidates)).cast("array<string>")


def weighted(tags: Column, weight: int = 1) -> Column:
    """Turn ``array<string>`` into ``array<struct<tag, weight>>``."""
    return F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(weight).alias("weight")))


def ad_slot_candidates() -> list[Column]:
    """Slot type and slot name tags; a NULL entry means no tag."""
    slot = F.col("adspacetype")
    name = F.col("adspacetypename")
    return [
        F.when(slot > 0, F.format_string("LC%02d", slot)),
        F.when(nonblank(name), F.concat(F.lit("LN"), name)),
    ]


def ad_slot_tags() -> Column:
    return _tags(*ad_slot_candidates())


def app_tags(dict_name: Column | None = None, blank_name_is_other: bool = False) -> Column:
    """App tag; ``dict_name`` is the dictionary name attached by a left join.

    With ``blank_name_is_other`` a blank dictionary name also gives
    ``APP其他`` (the rule for the published dictionary table).
    """
    return _tags(app_candidate(dict_name, blank_name_is_other))


def app_candidate(dict_name: Column | None = None, blank_name_is_other: bool = False) -> Column:
    """The app tag of :func:`app_tags` as one nullable value."""
    name, appid = F.col("appname"), F.col("appid")
    looked_up = F.col(DICT_NAME) if dict_name is None else dict_name
    if blank_name_is_other:
        looked_up = F.when(nonblank(looked_up), looked_up)
    fallback = F.concat(F.lit("APP"), F.coalesce(looked_up, F.lit(OTHER)))
    return F.when(nonblank(name), F.concat(F.lit("APP"), name)).when(nonblank(appid), fallback)


def channel_candidate() -> Column:
    cid = F.col("adplatformproviderid")
    return F.when(cid >= CHANNEL_MIN_ID, F.concat(F.lit("CN"), cid.cast("string")))


def channel_tags() -> Column:
    return _tags(channel_candidate())


def _code(column: str, codes: dict, other: str) -> Column:
    c = F.col(column)
    expr = None
    for value, code in codes.items():
        expr = F.when(c == F.lit(value), F.lit(code)) if expr is None else expr.when(c == F.lit(value), F.lit(code))
    return expr.otherwise(F.lit(other))


def os_tags() -> Column:
    return _tags(_code("client", OS_CODES, OS_OTHER))


def network_tags() -> Column:
    return _tags(_code("networkmannername", NETWORK_CODES, NETWORK_OTHER))


def carrier_tags() -> Column:
    return _tags(_code("ispname", CARRIER_CODES, CARRIER_OTHER))


def region_candidates() -> list[Column]:
    prov, city = F.col("provincename"), F.col("cityname")
    return [
        F.when(nonblank(prov), F.concat(F.lit("ZP"), prov)),
        F.when(nonblank(city), F.concat(F.lit("ZC"), city)),
    ]


def region_tags() -> Column:
    return _tags(*region_candidates())


def device_code_candidates() -> list[Column]:
    """The OS, network and carrier codes (never NULL)."""
    return [
        _code("client", OS_CODES, OS_OTHER),
        _code("networkmannername", NETWORK_CODES, NETWORK_OTHER),
        _code("ispname", CARRIER_CODES, CARRIER_OTHER),
    ]


def fixed_candidates(with_app: bool = True) -> list[Column]:
    """Every built-in tag that takes one fixed slot per row, NULL where absent."""
    cands = ad_slot_candidates()
    if with_app:
        cands.append(app_candidate())
    return cands + [channel_candidate(), *device_code_candidates(), *region_candidates()]


def keyword_pieces() -> Column:
    """All ``|``-separated pieces of ``keywords``, empty ones kept; empty for NULL."""
    return F.coalesce(F.split(F.col("keywords"), r"\|", -1), F.array().cast("array<string>"))


def keyword_length_ok(piece: Column) -> Column:
    """True for pieces of 3 to 8 UTF-16 units."""
    return utf16_length(piece).between(KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS)


def business_area_tags(areas: Column | None = None) -> Column:
    """One tag per business area of the row's cell (attached by a left join)."""
    areas = F.col(CELL_AREAS) if areas is None else areas
    return F.coalesce(areas, F.array().cast("array<string>"))


@dataclass(frozen=True)
class Tagger:
    """A user rule that turns a row, plus side inputs, into weighted tags.

    ``tags`` builds an ``array<struct<tag:string, weight:int>>`` Column from
    the log columns and any columns that ``prepare`` attaches.  ``prepare``
    takes the log and returns it with extra columns, typically by a left join
    to a side table that holds at most one row per key; it must keep every
    log row exactly once.
    """

    name: str
    tags: Callable[[], Column]
    prepare: Callable[[DataFrame], DataFrame] | None = None


def parse_area_cache(cache: DataFrame) -> DataFrame:
    """(geohash, areas array) from the comma-joined cache text.

    Empty pieces and the text ``null`` are dropped, so ``''`` and ``null``
    values give an empty list.
    """
    pieces = F.split(F.col("areas"), ",", -1)
    kept = F.filter(pieces, lambda p: (p != F.lit("")) & (p != F.lit("null")))
    return cache.select("geohash", kept.alias("areas"))


def attach_side_inputs(
    log: DataFrame,
    app_dict: DataFrame | None = None,
    area_cells: DataFrame | None = None,
    cell_column: str = "geohash",
) -> DataFrame:
    """Left-join the dictionary name and the cell's areas onto each log row.

    ``app_dict`` must hold one row per appid and ``area_cells`` one row per
    geohash (``geohash``, ``areas`` array), so no log row is duplicated.
    """
    if app_dict is not None:
        log = lookup_join(log, app_dict.select("appid", F.col("name").alias(DICT_NAME)), "appid")
    if area_cells is not None:
        cells = area_cells.select(F.col("geohash").alias(cell_column), F.col("areas").alias(CELL_AREAS))
        log = lookup_join(log, cells, cell_column)
    return log


def drop_stop_words(tags: DataFrame, stop_words: DataFrame, word: str = "_word") -> DataFrame:
    """Remove keyword candidates (non-NULL ``word``) that equal a stop word."""
    stops = broadcast_if_small(stop_words.select(F.col("word").alias("_stop")))
    return tags.join(stops, F.col(word) == F.col("_stop"), "left_anti")


# Reference SQL (DuckDB) for the single-family taggers, over a view named bid_log.
def _tag_sql(*tag_exprs: str, source: str = "bid_log") -> str:
    items = ", ".join(tag_exprs)
    return (
        f"SELECT sessionid, tag FROM (SELECT sessionid, unnest([{items}]) AS tag FROM {source}) "
        "WHERE tag IS NOT NULL"
    )


def _code_sql(column: str, codes: dict, other: str) -> str:
    whens = " ".join(f"WHEN {column} = {value!r} THEN '{code}'" for value, code in codes.items())
    return f"CASE {whens} ELSE '{other}' END"


TAG_AD_SLOT_SQL = _tag_sql(
    "CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END",
    f"CASE WHEN {nonblank_sql('adspacetypename')} THEN 'LN' || adspacetypename END",
)

TAG_CHANNEL_SQL = _tag_sql(
    f"CASE WHEN adplatformproviderid >= {CHANNEL_MIN_ID} THEN 'CN' || adplatformproviderid::VARCHAR END"
)

TAG_OS_SQL = _tag_sql(_code_sql("client", OS_CODES, OS_OTHER))

TAG_NETWORK_SQL = _tag_sql(_code_sql("networkmannername", NETWORK_CODES, NETWORK_OTHER))

TAG_CARRIER_SQL = _tag_sql(_code_sql("ispname", CARRIER_CODES, CARRIER_OTHER))

TAG_REGION_SQL = _tag_sql(
    f"CASE WHEN {nonblank_sql('provincename')} THEN 'ZP' || provincename END",
    f"CASE WHEN {nonblank_sql('cityname')} THEN 'ZC' || cityname END",
)

_APP_TAG_SQL = (
    f"CASE WHEN {nonblank_sql('appname')} THEN 'APP' || appname "
    f"WHEN {nonblank_sql('appid')} THEN 'APP' || coalesce(d.name, '{OTHER}') END"
)

TAG_APP_SQL = f"""
SELECT sessionid, {_APP_TAG_SQL} AS tag
FROM bid_log l LEFT JOIN ({APP_DICT_LATEST_SQL}) d USING (appid)
WHERE {_APP_TAG_SQL} IS NOT NULL
"""

TAG_KEYWORDS_SQL = f"""
SELECT sessionid, 'K' || w AS tag
FROM (SELECT sessionid, unnest(string_split(keywords, '|')) AS w FROM bid_log)
WHERE {utf16_length_sql('w')} BETWEEN {KEYWORD_MIN_UNITS} AND {KEYWORD_MAX_UNITS}
  AND w NOT IN (SELECT word FROM stop_words)
"""

_AREA_CACHE_SQL = """
SELECT geohash, list_filter(string_split(areas, ','), lambda p: p <> '' AND p <> 'null') AS areas FROM area_cache
"""
