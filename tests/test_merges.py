"""Persons that merge over time, against a plain replay of the same rows."""

from __future__ import annotations

import duckdb
import pytest

from adlens.functions.ids import ALL_USER_IDS_SQL
from adlens.operators.merges import grow_persons
from adlens.plans.identity import identity_merge_job


def replay(rows):
    """``rows`` of (day, ids): merges {name: (day, new name)} and members {id: name}."""
    since, person, members, merges = {}, {}, {}, {}
    for day in sorted({d for d, _ in rows}):
        before = dict(person)
        for _, ids in (r for r in rows if r[0] == day):
            for i in ids:
                if i not in since:
                    since[i], person[i], members[i] = day, i, {i}
                a, b = person[ids[0]], person[i]
                if a != b:
                    a, b = sorted([a, b], key=lambda x: len(members[x]))
                    members[b] |= members.pop(a)
                    person.update(dict.fromkeys(members[b], b))
        for label in list(members):
            name = min(members[label], key=lambda x: (since[x], x))
            group = members.pop(label)
            members[name] = group
            person.update(dict.fromkeys(group, name))
        merges |= {name: (day, person[name]) for name in set(before.values()) if person[name] != name}
    return merges, person


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_log_matches_replay(spark, data_root, tmp_path, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bid_log AS SELECT *, left(requestdate, 10) AS day FROM read_parquet('{data_root}/{folder}/bid_log.parquet')")
    rows = [r for r in con.sql(ALL_USER_IDS_SQL.replace("SELECT sessionid", "SELECT day")).fetchall() if r[1]]
    merges, person = replay(rows)
    path = str(tmp_path / "persons")
    got = identity_merge_job(spark, f"{data_root}/{folder}", path).collect()
    assert merges and len(got) == len(merges)
    assert {r.person_id: (r.day, r.merged_into) for r in got} == merges
    saved = spark.read.parquet(path).collect()
    assert len(saved) == len(person) and {r.id: r.person_id for r in saved} == person


def test_names_last_until_a_merge(spark):
    # Made up: b and c are one from the start; z joins them, then a younger person, then an older one.
    links = [
        ("c", "b", "1"), ("c", "c", "1"), ("x", "x", "0"), ("c", "z", "2"), ("a", "d", "2"), ("a", "a", "2"),
        ("z", "d", "3"), ("d", "x", "4"), ("new", "a", "4"),
    ]
    found = grow_persons(spark, spark.createDataFrame(links, "src string, dst string, day string"))
    assert sorted(map(tuple, found.merges.collect())) == [("a", "3", "b"), ("b", "4", "x")]
    assert {r.person_id for r in found.members.collect()} == {"x"}


def test_no_links(spark):
    found = grow_persons(spark, spark.createDataFrame([], "src string, dst string, day string"))
    assert found.merges.count() == found.members.count() == 0
