"""Location jobs checked against plain-Python versions of their rules."""

from __future__ import annotations

import math
import random
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlens.functions.geohash import geohash
from adlens.operators.geo import batch_resolver
from adlens.plans import geo as geo_jobs
from adlens.sources.geocode import parse_geocode_replies, poi_token_report
from brute import geohash as py_geohash
from brute import in_bounds, lenient_double, parse_reply

FOLDERS = ["sf0.01", "odd"]


def test_geohash_known_point(spark):
    row = spark.createDataFrame([(39.991957, 116.310003)], "lat double, long double").select(
        geohash("lat", "long").alias("g")
    )
    assert row.first().g == "wx4ew8q6"


def test_geohash_matches_bisection(spark):
    rng = random.Random(7)
    pts = [(rng.uniform(3, 54), rng.uniform(73, 135)) for _ in range(2000)]
    # cell boundaries and the box corners, where the upper-half rule matters
    pts += [(3.0, 73.0), (54.0, 135.0), (45.0, 90.0), (0.0, 0.0), (39.375, 116.015625)]
    df = spark.createDataFrame(pts, "lat double, long double")
    got = df.select("lat", "long", geohash("lat", "long").alias("g"), geohash("lat", "long", 5).alias("g5"))
    for r in got.collect():
        assert r.g == py_geohash(r.lat, r.long), (r.lat, r.long)
        assert r.g5 == py_geohash(r.lat, r.long, 5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_geocode_reply_parse(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = geo_jobs.geocode_reply_parse(spark, data_dir).collect()
    replies = pd.read_parquet(f"{data_dir}/geo_replies.parquet")
    want = Counter()
    for r in replies.itertuples():
        ok, pois, areas = parse_reply(r.body)
        want[(r.lon, r.lat, ok, tuple(pois) if pois is not None else None, tuple(areas) if areas is not None else None)] += 1
    have = Counter(
        (
            r.lon,
            r.lat,
            r.ok,
            tuple((p.businessarea, p.type) for p in r.pois) if r.pois is not None else None,
            tuple(r.areas) if r.areas is not None else None,
        )
        for r in got
    )
    assert have == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_poi_token_report(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    replies = pd.read_parquet(f"{data_dir}/geo_replies.parquet")
    want = Counter()
    for body in replies.body:
        ok, pois, _ = parse_reply(body)
        if not ok:
            continue
        for area, kind in pois:
            for tok in (area.split(",") if area is not None else []):
                if tok:
                    want[("area", tok)] += 1
            for tok in (kind.split(";") if kind is not None else []):
                if tok:
                    want[("type", tok)] += 1
    got = {(r.kind, r.token): r["count"] for r in geo_jobs.poi_token_report(spark, data_dir).collect()}
    assert got == dict(want)


def test_poi_tokens_hand_case(spark):
    # made-up reply for the test: one usable POI, a non-object and an array-valued area
    body = (
        '{"status":"1","regeocode":{"pois":[{"businessarea":"A","type":"x;y"},[],'
        '{"businessarea":[],"type":"x"}]}}'
    )
    df = spark.createDataFrame([("1", "2", body)], "lon string, lat string, body string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    got = {(r.kind, r.token): r["count"] for r in poi_token_report(df).collect()}
    assert got == {("area", "A"): 1, ("type", "x"): 2, ("type", "y"): 1}


def test_status_as_number_and_bad_bodies(spark):
    # made-up replies: numeric status, zero status, truncated JSON, empty regeocode, array regeocode
    bodies = [
        '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"a,b"},{"id":"1"},[]]}}}',
        '{"status":"0","regeocode":{"pois":[]}}',
        '{"status":"1","regeocode":{"pois":[',
        '{"status":"1","regeocode":{}}',
        '{"status":"1","regeocode":[]}',
    ]
    df = spark.createDataFrame([("1", "2", b) for b in bodies], "lon string, lat string, body string").withColumn(
        "fetched_at", F.current_timestamp()
    )
    rows = parse_geocode_replies(df).collect()
    assert [r.ok for r in rows] == [True, False, False, False, False]
    assert rows[0].areas == ["a,b"] and rows[0].pois == []


def _brute_refresh(data_dir: str) -> dict:
    log = pd.read_parquet(f"{data_dir}/bid_log.parquet", columns=["long", "lat"])
    cache = pd.read_parquet(f"{data_dir}/area_cache.parquet")
    replies = pd.read_parquet(f"{data_dir}/geo_replies.parquet")

    def split(text):
        return [p for p in (text or "").split(",") if p not in ("", "null")] if text is not None else []

    cells = {}
    for lon_s, lat_s in zip(log["long"], log["lat"]):
        lon, lat = lenient_double(lon_s), lenient_double(lat_s)
        if in_bounds(lon, lat):
            g = py_geohash(lat, lon)
            cells[g] = min(cells.get(g, (lat, lon)), (lat, lon))
    out = {g: split(a) for g, a in zip(cache.geohash, cache.areas)}
    by_point = {}
    for r in replies.itertuples():
        key = (lenient_double(r.lon), lenient_double(r.lat))
        cand = (r.fetched_at, r.body)
        if key not in by_point or cand > by_point[key]:
            by_point[key] = cand
    for g, (lat, lon) in cells.items():
        if out.get(g):
            continue
        best = by_point.get((lon, lat))
        if best is None:
            continue
        ok, _, areas = parse_reply(best[1])
        out[g] = [p for a in areas for p in a.split(",") if p not in ("", "null")] if ok else []
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_geo_cache_refresh(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.geohash: list(r.areas) for r in geo_jobs.geo_cache_refresh(spark, data_dir).collect()}
    assert got == _brute_refresh(data_dir)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_missing_cell_is_asked_once(spark, data_root, folder, tmp_path):
    """A resolver that runs in tasks and notes each call; a second refresh asks only for cells without areas."""
    data_dir, path, calls = f"{data_root}/{folder}", str(tmp_path / "cache"), tmp_path / "calls"
    calls.mkdir()

    def ask(points):
        # made-up answers: nothing known in the north, no areas in the east
        (calls / uuid.uuid4().hex).write_text("".join(f"{long!r} {lat!r}\n" for long, lat in points))
        return [None if lat > 35 else [] if long > 110 else [f"at {long:.1f}", "a,b", "null"] for long, lat in points]

    def asked():
        found = [tuple(map(float, line.split())) for file in calls.iterdir() for line in file.read_text().splitlines()]
        for file in calls.iterdir():
            file.unlink()
        return sorted(found)

    resolver = batch_resolver(ask, tasks=3, batch_size=7)
    log = pd.read_parquet(f"{data_dir}/bid_log.parquet", columns=["long", "lat"])
    known = {r.geohash for r in pd.read_parquet(f"{data_dir}/area_cache.parquet").itertuples() if r.areas not in ("", "null")}
    cells = {}
    for long, lat in zip(log["long"].map(lenient_double), log["lat"].map(lenient_double)):
        if in_bounds(long, lat) and (cell := py_geohash(lat, long)) not in known:
            cells[cell] = min(cells.get(cell, (lat, long)), (lat, long))
    first = {r.geohash: r.areas for r in geo_jobs.refreshed_area_cells(spark, data_dir, path, resolver=resolver).collect()}
    assert asked() == sorted((long, lat) for lat, long in cells.values())
    second = {r.geohash: r.areas for r in geo_jobs.refreshed_area_cells(spark, data_dir, path, resolver=resolver).collect()}
    assert asked() == sorted((long, lat) for lat, long in cells.values() if lat > 35 or long > 110)
    assert first == second
    for cell, (lat, long) in cells.items():
        if lat <= 35:
            assert first[cell] == ([] if long > 110 else [f"at {long:.1f}", "a", "b"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_area_resolver_job(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = geo_jobs.area_resolver_job(spark, data_dir).collect()
    after = _brute_refresh(data_dir)
    first = {r.geohash: r.areas for r in rows if r.run == 1}
    assert len(rows) == len({(r.run, r.geohash) for r in rows})
    assert {r.geohash: r.areas for r in rows if r.run == 2} == {g: a for g, a in first.items() if not a}
    assert all(after[g] == a for g, a in first.items() if a is not None)
    assert all(py_geohash(r.lat, r.long) == r.geohash for r in rows)


def test_values_just_below_a_cell_edge(spark):
    points = []
    for edge in [112.5, 90.0, 101.25, 116.015625, 100.1953125, 73.125]:
        points += [(30.0, edge), (30.0, math.nextafter(edge, -math.inf)), (30.0, math.nextafter(edge, math.inf))]
    for edge in [45.0, 22.5, 39.375, 5.625]:
        points += [(edge, 100.0), (math.nextafter(edge, -math.inf), 100.0), (math.nextafter(edge, math.inf), 100.0)]
    df = spark.createDataFrame(points, "lat double, long double").select("lat", "long", geohash("lat", "long").alias("g"))
    assert [r.g for r in df.collect()] == [py_geohash(lat, long) for lat, long in points]
