"""The manifest compared with a tree hashed level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from adlens.llm import hash_tree
from adlens.llm.hash_tree import digest, folded, manifest, siblings


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """The top node, and for each given one its siblings level by level."""
    below, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(a, min(a + 3, len(nodes))) for a in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    proofs[leaf] += [nodes[n] for n in run if n != node]
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        nodes = [_sha(*[nodes[n] for n in run]) for run in runs]
    return nodes[0], proofs


def _check(df, rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    tops = {g: _tree([_leaf(*r) for r in own]) for g, own in groups.items()}
    root, crown = _tree([top for top, _ in tops.values()])
    want = {}
    for (group, own), last in zip(groups.items(), crown):
        for row, proof in zip(own, tops[group][1]):
            want[row[0]] = (_leaf(*row), tops[group][0], root, "".join(proof + last))
    leaves = df.withColumn("leaf", digest(*[F.col(c) for c in df.columns]))
    found = manifest(leaves, "source", ["id"], "leaf").withColumn("again", folded(F.col("leaf"), F.col("proof")))
    got = found.select("id", "leaf", "subroot", "root", siblings(F.col("proof")).alias("s"), "again").collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.s) for r in got} == want and len(got) == len(rows)
    assert all(r.again == root for r in got)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_matches_plain_python(spark, monkeypatch, levels):
    # Small blocks make small groups span several rounds.
    monkeypatch.setattr(hash_tree, "LEVELS", levels)
    monkeypatch.setattr(hash_tree, "BLOCK", 3**levels)
    rng = random.Random(levels)
    sizes = {None: 3, "": 1, "a": 90, "é": 28, "Z": 2, "b": 9, "=": 4, "-": 10}
    rows = [(source, rng.choice([None, "", "text", "日本\n", "x" * 3000])) for source, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    rows = [(i * 7 % 1009 - 50, *row) for i, row in enumerate(rows)]
    _check(spark.createDataFrame(rows, "id long, source string, text string"), rows)


def test_one_row_and_none(spark):
    schema = "id long, source string, text string"
    _check(spark.createDataFrame([(1, "a", "b")], schema), [(1, "a", "b")])
    none = spark.createDataFrame([], schema).withColumn("leaf", F.lit(""))
    assert manifest(none, "source", ["id"], "leaf").count() == 0


def test_repeated_rows_and_clashing_names(spark):
    rows = [(1, "a", "b"), (1, "a", "b"), (None, "a", None), (2, None, "c")]
    df = spark.createDataFrame(rows, "id long, source string, root_ string").withColumn("rank", F.lit("mine"))
    leaves = df.withColumn("leaf", digest(F.col("id"), F.col("source"), F.col("root_")))
    got = manifest(leaves, "source", ["id"], "leaf").collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1 and {r["rank"] for r in got} == {"mine"}
