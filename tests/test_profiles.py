"""Tagging and profile rules on small hand-made rows, and the laws between jobs."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from adlens.functions.ids import all_user_ids, primary_user_id
from adlens.functions.text import lenient_double, lenient_int, nonblank
from adlens.operators import identity as I
from adlens.operators import profiles as P
from adlens.operators import tags as T
from adlens.plans import geo as geo_jobs
from adlens.plans import identity as identity_jobs
from adlens.plans import profiles as profile_jobs
from adlens.plans import tagging
from adlens.sources.ad_log import AD_LOG_COLUMNS, AD_LOG_SCHEMA, parse_ad_log_lines
from adlens.sources.app_dict import latest_app_dict, load_app_dict


def log_rows(spark, rows: list[dict]):
    """Ad-log rows with every column defaulted the way ingest fills it."""
    defaults = {name: ("" if kind == "s" else 0 if kind == "i" else 0.0) for name, kind in AD_LOG_COLUMNS}
    data = [tuple({**defaults, **r}[name] for name, _ in AD_LOG_COLUMNS) for r in rows]
    return spark.createDataFrame(data, AD_LOG_SCHEMA)


def test_lenient_numbers(spark):
    ints = ["", " 1", "+1", "007", "1.5", "2147483648"]
    doubles = ["", " 1.5 ", "1.5d", "1e3", "inf", "NaN"]
    df = spark.createDataFrame([(a, b) for a, b in zip(ints, doubles)], "i string, d string")
    got = df.select(lenient_int("i").alias("i"), lenient_double("d").alias("d")).collect()
    assert [r.i for r in got] == [0, 0, 1, 7, 0, 0]
    assert [r.d for r in got][:5] == [0.0, 1.5, 1.5, 1000.0, 0.0]
    assert got[5].d != got[5].d  # NaN


def test_ingest_field_counts(spark):
    line85 = ",".join(["s1"] + ["1"] * 84)
    lines = [
        ",".join(["s0"] + ["1"] * 83),  # 84 fields
        line85,
        line85 + ",extra",
        "," * 84,  # 85 empty fields, but only 84 characters
        line85 + "\r",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = parse_ad_log_lines(df).collect()
    assert [r.sessionid for r in got] == ["s1", "s1", "s1"]
    assert got[2].mediatype == 0  # '1\r' is not an int


def test_ids_priority_and_blanks(spark):
    # made-up device ids for the test
    df = log_rows(spark, [{"imei": "\t", "mac": "m", "idfa": "f"}, {"imei": "　"}, {"idfasha1": "h"}])
    got = df.select(primary_user_id().alias("u"), all_user_ids().alias("ids"), nonblank("imei").alias("nb")).collect()
    assert got[0].u == "MA: m" and got[0].ids == ["MC: m", "ID: f"]
    assert got[1].u is None and got[1].ids == []
    assert got[2].u == "IDS: h"


def test_tag_rules(spark):
    df = log_rows(
        spark,
        [
            {"adspacetype": 0, "adplatformproviderid": 99999, "networkmannername": "WIFI"},
            {"adspacetype": 9, "adplatformproviderid": 100000, "networkmannername": "Wifi"},
            {"adspacetype": 10, "adspacetypename": "banner"},
            {"adspacetype": 123},
        ],
    )
    got = df.select(
        T.ad_slot_tags().alias("slot"), T.channel_tags().alias("cn"), T.network_tags().alias("net")
    ).collect()
    assert [r.slot for r in got] == [[], ["LC09"], ["LC10", "LNbanner"], ["LC123"]]
    assert [r.cn for r in got][:2] == [[], ["CN100000"]]
    assert [r.net for r in got][:2] == [[" D00020001"], [" D00020005"]]


def test_app_tag_rules(spark):
    df = log_rows(spark, [{"appid": "a1"}, {"appid": "a2"}, {"appid": "zz"}, {"appname": "X", "appid": "a1"}, {}])
    app_dict = spark.createDataFrame([("a1", ""), ("a2", "Two")], "appid string, name string")
    joined = T.attach_side_inputs(df, app_dict=app_dict)
    got = [r.t for r in joined.select(T.app_tags().alias("t")).collect()]
    assert sorted(map(tuple, got)) == sorted([("APP",), ("APPTwo",), ("APP其他",), ("APPX",), ()])
    stored = [r.t for r in joined.select(T.app_tags(blank_name_is_other=True).alias("t")).collect()]
    assert ("APP其他",) in [tuple(x) for x in stored] and ("APP",) not in [tuple(x) for x in stored]


def test_keywords_and_profile_sums(spark):
    df = log_rows(spark, [{"imei": "i1", "keywords": "ab|abc|abc|abcdefgh|abcdefghi|stop|😀ab|"}])
    stops = spark.createDataFrame([("stop",)], "word string")
    cells = spark.createDataFrame([], "geohash string, areas array<string>")
    app_dict = spark.createDataFrame([], "appid string, name string")
    tags = P.row_tags(df, app_dict, stops, cells)
    prof = {r.tag: r.weight for r in P.sum_profiles(tags).collect() if r.tag.startswith("K")}
    assert prof == {"Kabc": 2, "Kabcdefgh": 1, "K😀ab": 1}


def test_unified_hand_case(spark):
    # made-up ids: a links b, b links c
    df = log_rows(
        spark,
        [
            {"imei": "a", "mac": "b", "cityname": "X"},
            {"mac": "b", "idfa": "c", "cityname": "X"},
            {"idfa": "c", "cityname": "X"},
        ],
    )
    empty_dict = spark.createDataFrame([], "appid string, name string")
    stops = spark.createDataFrame([], "word string")
    cells = spark.createDataFrame([], "geohash string, areas array<string>")
    got = {(r.component, r.tag): r.weight for r in I.unified_profiles(spark, df, empty_dict, stops, cells).collect()}
    assert got[("ID: c", "ZCX")] == 3
    assert got[("ID: c", "IM: a")] == 0 and got[("ID: c", "MC: b")] == 0 and got[("ID: c", "ID: c")] == 0


def test_weight_laws(spark, sf001):
    rows = tagging.row_tags(spark, sf001)
    profiles = tagging.user_profiles(spark, sf001)
    assert profiles.agg(F.sum("weight")).first()[0] == rows.count()
    daily = profile_jobs.new_profiles(spark, sf001)
    daily_total = daily.select(F.explode("tags").alias("t")).agg(F.sum("t.weight")).first()[0]
    unified = identity_jobs.unified_profile_job(spark, sf001)
    assert unified.agg(F.sum("weight")).first()[0] == daily_total
    sizes = identity_jobs.component_size_report(spark, sf001)
    assert sizes.agg(F.sum("log_rows")).first()[0] == tagging.user_id_filter(spark, sf001).count()


def test_rules_with_side_inputs_of_their_own(spark):
    df = log_rows(spark, [{"imei": "i1", "cityname": "X", "client": 1}, {"imei": "i2", "cityname": "Y", "client": 2}])
    sides = {"cityname": [("X", 5)], "client": [(2, 7)]}

    def rule(key):
        # Both side inputs name their column alike; each lacks one of the rows.
        side = spark.createDataFrame(sides[key], f"{key} {df.schema[key].dataType.simpleString()}, bonus int")
        entry = F.struct(F.concat(F.lit(f"{key} "), F.col(key)).alias("tag"), F.col("bonus").alias("weight"))
        return T.Tagger(key, lambda: F.when(F.col("bonus").isNotNull(), F.array(entry)), lambda log: log.join(side, key, "left"))

    stops = spark.createDataFrame([], "word string")
    cells = spark.createDataFrame([], "geohash string, areas array<string>")
    app_dict = spark.createDataFrame([], "appid string, name string")
    plain = P.row_tags(df, app_dict, stops, cells).collect()
    ruled = P.row_tags(df, app_dict, stops, cells, custom=[rule("cityname"), rule("client")]).collect()
    extra = [("IM: i1", "cityname X", 5), ("IM: i2", "client 2", 7)]
    assert sorted((r.user_id, r.tag, r.weight) for r in ruled) == sorted([(r.user_id, r.tag, r.weight) for r in plain] + extra)


@pytest.fixture(scope="module")
def tagged(spark, data_root):
    """Log rows of the odd tables with their plain-Python tags, from a refreshed area cache."""
    data_dir = f"{data_root}/odd"
    names = {r.appid: r.name for r in latest_app_dict(load_app_dict(spark.read.parquet(f"{data_dir}/app_catalog.parquet"))).collect()}
    stops = set(pd.read_parquet(f"{data_dir}/stop_words.parquet").word)
    areas = {r.geohash: r.areas for r in geo_jobs.geo_cache_refresh(spark, data_dir).collect()}
    rows = pd.read_parquet(f"{data_dir}/bid_log.parquet").to_dict("records")
    return data_dir, [(r, brute.row_tags(r, names, stops, areas), areas) for r in rows]


def test_daily_profiles_against_plain_python(spark, tagged, tmp_path):
    data_dir, rows = tagged
    profiles = defaultdict(Counter)
    for row, tags, _ in rows:
        if ids := brute.user_ids(row, own=True):
            profiles[ids[0]].update(tags)
    table = profile_jobs.daily_profile_job(spark, data_dir, day="20260307", table_path=str(tmp_path / "t"), export_path=str(tmp_path / "x"))
    want = {(r.user_id, r.day): {t["tag"]: t["weight"] for t in r.tags} for r in pd.read_parquet(f"{data_dir}/user_tag_days.parquet").itertuples()}
    want |= {(user, "20260307"): dict(tags) for user, tags in profiles.items()}
    assert {(r.user_id, r.day): {t.tag: t.weight for t in r.tags} for r in table.collect()} == want
    text = {user: ",".join(f"{t},{n}" for t, n in sorted(tags.items())) for user, tags in profiles.items()}
    assert {r.user_id: r.tags for r in spark.read.parquet(str(tmp_path / "x")).collect()} == text
    assert {r.user_id: r.tags for r in profile_jobs.profile_text_export(spark, data_dir).collect()} == text


def test_frequent_and_other_users_get_the_same_profiles(spark, sf001):
    # Made-up device ids: a placeholder on every fourth row, and users with one or two rows.
    rows = [{"imei": "0" if n % 4 == 0 else f"i{n // 2}", "client": n % 3, "keywords": "abcd|ef|abcd" if n % 2 else None} for n in range(2400)]
    rows += rows[4:12] + [{}, {"imei": None, "mac": " "}, {"imei": None, "mac": "m"}]
    log = log_rows(spark, rows)
    frequent = P.frequent_users(log)
    assert "IM: 0" in frequent and len(frequent) < 10
    want = defaultdict(Counter)
    codes = {0: " D00010004", 1: " D00010001", 2: " D00010002"}
    for row in rows:
        if user := f"IM: {row['imei']}" if row.get("imei") else "MA: m" if row.get("mac") == "m" else None:
            want[user].update([codes[row.get("client", 0)], " D00020005", " D00030004", *["Kabcd"] * 2 * bool(row.get("keywords"))])
    got = profile_jobs.new_profiles(spark, sf001, log=log).collect()
    assert len(got) == len(want)
    assert {r.user_id: [tuple(t) for t in r.tags] for r in got} == {user: sorted(tags.items()) for user, tags in want.items()}


def test_business_area_profiles_against_plain_python(spark, tagged):
    data_dir, rows = tagged
    want = Counter()
    for row, _, areas in rows:
        long, lat = brute.lenient_double(row["long"]), brute.lenient_double(row["lat"])
        if (ids := brute.user_ids(row, own=True)) and brute.in_bounds(long, lat):
            want.update((ids[0], area) for area in areas.get(brute.geohash(lat, long), []))
    got = {(r.user_id, r.tag): r.weight for r in geo_jobs.business_area_profiles(spark, data_dir).collect()}
    assert got == dict(want)


def test_unified_profiles_against_plain_python(spark, tagged):
    data_dir, rows = tagged
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for row, _, _ in rows:
        for one in (ids := brute.user_ids(row)):
            low, high = sorted((find(ids[0]), find(one)))
            parent[high] = low
    profiles = defaultdict(Counter)
    for row, tags, _ in rows:
        if ids := brute.user_ids(row):
            profiles[find(ids[0])].update(tags)
            profiles[find(ids[0])].update({i: 0 for i in ids})
    text = {person: ",".join(f"{t},{n}" for t, n in sorted(tags.items())) for person, tags in profiles.items()}
    assert {r.component: r.tags for r in identity_jobs.unified_profile_export(spark, data_dir).collect()} == text
