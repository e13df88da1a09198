"""The app dictionary and the stop-word list.

The app dictionary is a tab-separated text file: zero-based field 1 is the
app name and field 4 the app id.  Two loaders exist because the two media
reports read it differently: the plain loader takes field 4 of every line
with at least five fields, the pattern loader takes the last dotted
identifier that sits between two tabs.  Both keep names verbatim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A field that has a tab on both sides and consists of two or more runs of
# ASCII letters or digits joined by single dots; the greedy prefix makes the
# last such field win, and a name may hold any character, line separators too.
APP_ID_PATTERN = r"(?s)^.*\t([a-zA-Z0-9]+(?:\.[a-zA-Z0-9]+)+)\t.*$"

MIN_DICT_FIELDS = 5


def _fields(column: str):
    return F.split(F.col(column), "\t", -1)


def load_app_dict(lines: DataFrame, column: str = "line") -> DataFrame:
    """(appid, name) per dictionary line with at least five tab-separated fields.

    Fields are split at every tab with empty fields kept; repeated lines and
    repeated ids give repeated rows.
    """
    fields = _fields(column)
    return (
        lines.select(fields.alias("_f"))
        .filter(F.size("_f") >= MIN_DICT_FIELDS)
        .select(F.get("_f", 4).alias("appid"), F.get("_f", 1).alias("name"))
    )


def load_app_dict_regex(lines: DataFrame, column: str = "line") -> DataFrame:
    """(appid, name) where the id is the last dotted identifier between tabs.

    A field that ends the line, lacks a dot or contains ``_`` never
    qualifies, and a later dotted field such as a version number wins over
    the real id.  Lines without such a field are dropped.
    """
    line = F.col(column)
    fields = _fields(column)
    return (
        lines.select(line.alias("_line"), fields.alias("_f"))
        .filter((F.size("_f") >= MIN_DICT_FIELDS) & F.col("_line").rlike(APP_ID_PATTERN))
        .select(
            F.regexp_extract("_line", APP_ID_PATTERN, 1).alias("appid"),
            F.get("_f", 1).alias("name"),
        )
    )


def latest_app_dict(app_dict: DataFrame) -> DataFrame:
    """Reduce a dictionary to one name per app id: the greatest in code-point order.

    A repeated id would otherwise multiply every row it joins; keeping one
    name per id makes lookups safe.  ``''`` counts as an id.
    """
    return app_dict.groupBy("appid").agg(F.max("name").alias("name"))


def load_stop_words(words: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words, compared exactly (no trimming, no case folding)."""
    return words.select(F.col(column).alias("word")).distinct()


APP_DICT_LOAD_SQL = """
SELECT string_split(line, chr(9))[5] AS appid, string_split(line, chr(9))[2] AS name
FROM app_catalog
WHERE len(string_split(line, chr(9))) >= 5
"""

APP_DICT_LATEST_SQL = f"""
SELECT appid, max(name) AS name FROM ({APP_DICT_LOAD_SQL}) GROUP BY appid
"""

APP_DICT_REGEX_LOAD_SQL = r"""
SELECT regexp_extract(line, '^.*\t([a-zA-Z0-9]+(?:\.[a-zA-Z0-9]+)+)\t.*$', 1) AS appid,
       string_split(line, chr(9))[2] AS name
FROM app_catalog
WHERE len(string_split(line, chr(9))) >= 5
  AND regexp_matches(line, '^.*\t([a-zA-Z0-9]+(?:\.[a-zA-Z0-9]+)+)\t.*$')
"""

STOPWORDS_LOAD_SQL = "SELECT DISTINCT word FROM stop_words"
