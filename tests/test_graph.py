"""Connected components against a small union-find, on hand-made and random graphs."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from adlens.operators.graph import _large_star, connected_components
from adlens.session import shared_root


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def run(spark, vertices, edges, kind="string"):
    vdf = spark.createDataFrame([(v,) for v in vertices], f"id {kind}")
    edf = spark.createDataFrame(edges, f"src {kind}, dst {kind}") if edges else spark.createDataFrame([], f"src {kind}, dst {kind}")
    labels = connected_components(spark, vdf, edf)
    return {r.id: r.component for r in labels.collect()}


def test_long_chain(spark):
    ids = [f"v{i:05d}" for i in range(400)]
    random.Random(3).shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    got = run(spark, ids, edges)
    assert set(got.values()) == {min(ids)}


def test_large_star_and_isolated(spark):
    hub = "MC: 02:00:00:00:00:00"
    leaves = [f"IM: {i}" for i in range(300)]
    edges = [(leaf, hub) for leaf in leaves]
    got = run(spark, leaves + [hub, "ID: alone"], edges)
    assert got["ID: alone"] == "ID: alone"
    assert {got[v] for v in leaves + [hub]} == {min(leaves + [hub])}


def test_equal_hashes_do_not_merge(spark):
    # 'Aa' and 'BB' share a 32-bit string hash; exact ids keep them apart
    got = run(spark, ["IM: Aa", "IM: BB"], [("IM: Aa", "IM: Aa"), ("IM: BB", "IM: BB")])
    assert got == {"IM: Aa": "IM: Aa", "IM: BB": "IM: BB"}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_random_graphs_match_union_find(spark, pairs):
    vertices = sorted({f"n{a:02d}" for p in pairs for a in p} | {"n99"})
    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in pairs]
    assert run(spark, vertices, edges) == union_find(vertices, edges)


def test_long_ids(spark):
    ids = list(range(60))
    edges = list(zip(ids[::2], ids[1::2])) + [(ids[0], ids[59])]
    assert run(spark, ids, edges, "long") == union_find(ids, edges)


def test_hub_join_is_split(spark):
    # A hub on most edges; thresholds are low so that a small graph counts as skewed.
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    shared_root(spark)
    edges = spark.range(200_000).select((F.col("id") + 1).alias("a"), F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("b"))
    edges = edges.repartition(16).checkpoint()
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        joined = _large_star(edges)
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    assert "skew=true" in plan
