"""Keyed-table upserts, exports and the stored-profile table."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.operators.profiles import upsert_daily_profiles
from adlens.plans import dictionary, ingest
from adlens.sinks.keyed import bucket_count, read_keyed_table, upsert_keyed_table

PROFILE = "user_id string, tags array<struct<tag:string,weight:bigint>>"


def test_daily_upsert_keeps_other_users_and_days(spark, tmp_path):
    path = str(tmp_path / "profiles")
    seed = spark.createDataFrame([("z", "20260101", [("ZPa", 1)])], "user_id string, day string, " + PROFILE.split(", ", 1)[1])
    first = spark.createDataFrame([("a", [("x", 1)]), ("b", [("y", 2)])], PROFILE)
    upsert_daily_profiles(spark, first, "20260102", path, seed=seed)
    second = spark.createDataFrame([("a", [("x", 5)])], PROFILE)
    table = upsert_daily_profiles(spark, second, "20260102", path, seed=seed)
    rows = {(r.user_id, r.day): [tuple(t) for t in r.tags] for r in table.collect()}
    assert rows == {("z", "20260101"): [("ZPa", 1)], ("a", "20260102"): [("x", 5)], ("b", "20260102"): [("y", 2)]}
    again = upsert_daily_profiles(spark, second, "20260102", path)
    assert {(r.user_id, r.day) for r in again.collect()} == set(rows)
    assert table.schema["day"].dataType.simpleString() == "string"


def test_keyed_upsert_buckets(spark, tmp_path):
    path = str(tmp_path / "dict")
    upsert_keyed_table(spark, spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string"), path, ["k"], buckets=4)
    upsert_keyed_table(spark, spark.createDataFrame([("a", "9"), ("c", "3")], "k string, v string"), path, ["k"], buckets=4)
    got = {r.k: r.v for r in read_keyed_table(spark, path).collect()}
    assert got == {"a": "9", "b": "2", "c": "3"}


def test_more_buckets_leave_one_row_per_key(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k int, v int"
    want = {}
    for turn, (first, last, settings) in enumerate(
        [(0, 40, {}), (30, 90, {"rows_per_bucket": 20}), (0, 10, {"buckets": 16}), (85, 95, {"buckets": 2}), (0, 0, {})]
    ):
        new = {k: turn for k in range(first, last)}
        upsert_keyed_table(spark, spark.createDataFrame(list(new.items()), schema), path, ["k"], **settings)
        want |= new
        rows = read_keyed_table(spark, path, schema).collect()
        assert sorted((r.k, r.v) for r in rows) == sorted(want.items())
        assert bucket_count(spark, path) == [1, 8, 16, 16, 16][turn]


def test_lookup_of_a_frequent_key_is_spread(spark):
    # made-up log: two thirds of the rows share one id, some have none
    rows = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 < 2 THEN 'hot' WHEN id % 100 = 2 THEN NULL ELSE concat('a', id) END AS appid"
    )
    side = rows.filter("appid IS NOT NULL AND id % 7 > 0").select("appid").distinct().selectExpr("appid", "concat('name of ', appid) AS name")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = lookup_join(rows, side, "appid", max_bytes=0)
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        got = {r.id: (r.appid, r.name) for r in joined.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(t["count"] for t in tasks) < 30_000 / 4
    assert got == {r.id: (r.appid, r.name) for r in rows.join(side, "appid", "left").collect()} and len(got) == 30_000


def test_app_dict_publish_twice(spark, sf001, tmp_path):
    path = str(tmp_path / "published")
    first = {r.appid: r.name for r in dictionary.app_dict_publish(spark, sf001, path).collect()}
    second = {r.appid: r.name for r in dictionary.app_dict_publish(spark, sf001, path).collect()}
    latest = {r.appid: r.name for r in dictionary.app_dict_latest(spark, sf001).collect()}
    assert first == second == latest


def test_profile_table_partition_values_stay_text(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([("u", [("t", 1)])], PROFILE)
    table = upsert_daily_profiles(spark, rows, "00000007", path)
    assert table.select(F.col("day")).first().day == "00000007"


def test_parquet_sink_round_trip(spark, sf001, tmp_path):
    path = str(tmp_path / "log")
    back = ingest.parquet_sink(spark, sf001, path)
    direct = ingest.log_ingest_job(spark, sf001)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
    try:
        ingest.parquet_sink(spark, sf001, path)
    except Exception as err:  # Spark refuses to write over an existing path
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("second write should fail")


def test_register_views(spark, sf001):
    from adlens.session import register_views

    names = register_views(spark, sf001)
    assert "bid_log" in names and "app_catalog" in names
    assert spark.sql("SELECT count(*) FROM bid_log").first()[0] == spark.read.parquet(f"{sf001}/bid_log.parquet").count()
