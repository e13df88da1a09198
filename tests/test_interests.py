"""Visits, lookalikes and the compacted log on small rows and against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import functions as F

import brute
from adlens.operators.interests import seconds_of, visits
from adlens.plans import audience, ingest, tagging
from adlens.sources.ad_log import latest_requests, read_ad_log


def test_only_valid_times_count(spark):
    texts = ["1970-01-02 00:00:01", "2026-02-29 10:00:00", "2026-03-01 24:00:00", "2026-03-01 1:00:00", "2026-03-01 10:00:00\n", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.s for r in df.select(seconds_of(F.col("t")).alias("s")).collect()] == [86401] + [None] * 6


def test_a_visit_ends_after_more_than_half_an_hour(spark, odd):
    times = ["2026-03-01 23:40:00", "2026-03-02 00:10:00", "2026-03-02 00:40:01", "2026-03-02 00:40:01"]
    row = spark.read.parquet(f"{odd}/bid_log.parquet").limit(1).withColumn("imei", F.lit("i1")).drop("requestdate")
    log = row.crossJoin(spark.createDataFrame([(t,) for t in times], "requestdate string"))
    got = sorted((r.started_at, r.ended_at, r.log_rows) for r in visits(log).collect())
    assert got == [(times[0], times[1], 2), (times[2], times[2], 2)]


def test_lookalikes_against_plain_python(spark, odd):
    tags = defaultdict(set)
    for r in tagging.user_profiles(spark, odd).collect():
        tags[r.user_id].add(r.tag)
    log = pd.read_parquet(f"{odd}/bid_log.parquet").to_dict("records")
    ids = [brute.user_ids(r, own=True) for r in log if r["requestmode"] == 3 and r["iseffective"] == 1]
    known = {own[0] for own in ids if own}
    c, n = Counter(), Counter()
    for user, own in tags.items():
        (c if user in known else n).update(own)
    size = len(known), len(tags) - len(known)
    odds = {t: math.log((c[t] + 1) / (size[0] + 2)) - math.log((n[t] + 1) / (size[1] + 2)) for t in c | n}
    got = {r.user_id: (r.tags, r.score) for r in audience.lookalike_job(spark, odd).collect()}
    assert got.keys() == tags.keys() - known
    for user, (number, score) in got.items():
        assert number == len(tags[user]) and abs(score - sum(odds[t] for t in tags[user])) < 1e-9


def test_compacted_log_keeps_all_columns(spark, odd, tmp_path):
    path, log = str(tmp_path / "log"), spark.read.parquet(f"{odd}/bid_log.parquet")
    listed = ingest.log_compaction_job(spark, odd, path)
    written = read_ad_log(spark, path)
    assert listed.agg(F.sum("copies")).first()[0] == log.count()
    assert written.columns == log.columns and written.count() == listed.count()
    assert written.exceptAll(log).count() == 0
    assert latest_requests(written).filter("copies > 1").count() == 0
    assert spark.read.parquet(path).filter("request_day <> date(substring(requestdate, 1, 10))").count() == 0
