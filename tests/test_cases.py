"""Hand-worked edge cases and a partitioning-invariance check."""

from __future__ import annotations

from adlens.operators import geo as G
from adlens.sources.app_dict import load_app_dict, load_app_dict_regex
from test_profiles import log_rows


def test_pattern_dictionary_loader(spark):
    lines = [
        "1\tA\tx\tdev\tcom.a.b\tz\t1MB",  # id followed by another field
        "2\tB\tx\tdev\tz\tcom.c.d",  # id ends the line
        "3\tC\tx\tdev\tcom.e.f\t1.0.2\tz",  # a version after the id wins
        "4\tD\tx\tdev\tcom_g.h\tz",  # underscore never qualifies
        "5\tE\tx\tdev\tnodot\tz",
        "6\tF\tcom.i.j",  # too few fields
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in load_app_dict_regex(df).collect())
    assert got == [("1.0.2", "C"), ("com.a.b", "A")]
    plain = sorted(tuple(r) for r in load_app_dict(df).collect())
    assert ("com.a.b", "A") in plain and ("z", "B") in plain and len(plain) == 5


def test_bounds_edges(spark):
    df = log_rows(
        spark,
        [
            {"sessionid": "a", "long": "73", "lat": "3"},
            {"sessionid": "b", "long": "135", "lat": "54"},
            {"sessionid": "c", "long": "72.9", "lat": "30"},
            {"sessionid": "d", "long": "", "lat": "30"},
            {"sessionid": "e", "long": " 116.3", "lat": "39.9 "},
            {"sessionid": "f", "long": "4.9E-324", "lat": "30"},
        ],
    )
    assert sorted(r.sessionid for r in G.geo_bounds_filter(df).collect()) == ["a", "b", "e"]


def test_dictionary_name_with_a_line_separator(spark):
    lines = spark.createDataFrame([("1\tA\u2028B\tgames\tdev\tcom.app.one\t-\t9",)], "line string")
    assert [tuple(r) for r in load_app_dict_regex(lines).collect()] == [("com.app.one", "A\u2028B")]
