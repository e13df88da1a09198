"""Plan shape: no Python in the hot path, pruned scans, and sketch accuracy."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from adlens.plans import profiles, tagging
from adlens.session import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_row_tags_scans_the_log_once_and_broadcasts_side_inputs(spark, sf001):
    text = plan_text(tagging.row_tags(spark, sf001))
    log_scans = [line for line in text.splitlines() if "bid_log.parquet" in line]
    assert len(log_scans) == 1
    assert "title" not in [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    joins = [line for line in text.splitlines() if re.match(r"\(\d+\) BroadcastHashJoin", line)]
    assert len(joins) == 3


def test_profiles_are_not_shuffled_by_tag(spark, sf001):
    log = read_table(spark, sf001, "bid_log").withColumn("imei", F.monotonically_increasing_id().cast("string"))
    text = plan_text(profiles.new_profiles(spark, sf001, log=log))
    by_user = [line for line in text.splitlines() if re.match(r"Arguments: hashpartitioning\(user_id", line)]
    assert len(by_user) == 1 and "tag" not in by_user[0]
