"""Device identifiers of a log row.

A log row may carry up to fifteen device ids: the raw ``imei``, ``mac``,
``openudid``, ``androidid`` and ``idfa`` and their ``md5`` and ``sha1``
forms.  Two conventions name them:

* the *primary* id of a row is its first non-blank id in priority order,
  written ``<prefix>: <value>``;
* the *all-ids* list holds every non-blank id in the same order, with a
  second prefix set in which mac, openudid and androidid are spelled
  differently, so the two forms never compare equal.

Both are pure Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import nonblank, nonblank_sql

# Id columns in priority order, each with its primary-id prefix and its
# all-ids prefix.
ID_COLUMNS: list[tuple[str, str, str]] = [
    ("imei", "IM", "IM"),
    ("mac", "MA", "MC"),
    ("openudid", "OP", "OD"),
    ("androidid", "AN", "AD"),
    ("idfa", "ID", "ID"),
    ("imeimd5", "IMM", "IMM"),
    ("macmd5", "MAM", "MCM"),
    ("openudidmd5", "OPM", "ODM"),
    ("androididmd5", "ANM", "ADM"),
    ("idfamd5", "IDM", "IDM"),
    ("imeisha1", "IMS", "IMS"),
    ("macsha1", "MAS", "MCS"),
    ("openudidsha1", "OPS", "ODS"),
    ("androididsha1", "ANS", "ADS"),
    ("idfasha1", "IDS", "IDS"),
]

ID_COLUMN_NAMES: list[str] = [c for c, _, _ in ID_COLUMNS]


def has_user_id() -> Column:
    """True when at least one of the fifteen id columns is not blank."""
    test = nonblank(ID_COLUMNS[0][0])
    for name, _, _ in ID_COLUMNS[1:]:
        test = test | nonblank(name)
    return test


def primary_user_id() -> Column:
    """The row's first non-blank id as ``<prefix>: <value>``; NULL if none."""
    return F.coalesce(
        *[
            F.when(nonblank(name), F.concat(F.lit(prefix + ": "), F.col(name)))
            for name, prefix, _ in ID_COLUMNS
        ]
    )


def id_candidates() -> list[Column]:
    """The fifteen ids in priority order with all-ids prefixes, NULL where blank."""
    return [
        F.when(nonblank(name), F.concat(F.lit(prefix + ": "), F.col(name)))
        for name, _, prefix in ID_COLUMNS
    ]


def first_user_id() -> Column:
    """The first entry of :func:`all_user_ids`; NULL when the row has no id."""
    return F.coalesce(*id_candidates())


def all_user_ids() -> Column:
    """Every non-blank id of the row in priority order, as ``<prefix>: <value>``.

    The list is empty when every id is blank.
    """
    return F.array_compact(
        F.array(
            *[
                F.when(nonblank(name), F.concat(F.lit(prefix + ": "), F.col(name)))
                for name, _, prefix in ID_COLUMNS
            ]
        )
    )


# Reference SQL (DuckDB) over a view named bid_log.
_ANY_ID_SQL = " OR ".join(nonblank_sql(name) for name, _, _ in ID_COLUMNS)

PRIMARY_ID_SQL = (
    "CASE "
    + " ".join(f"WHEN {nonblank_sql(name)} THEN '{prefix}: ' || {name}" for name, prefix, _ in ID_COLUMNS)
    + " END"
)

_ALL_IDS_SQL = (
    "list_filter(["
    + ", ".join(f"CASE WHEN {nonblank_sql(name)} THEN '{prefix}: ' || {name} END" for name, _, prefix in ID_COLUMNS)
    + "], lambda x: x IS NOT NULL)"
)

USER_ID_FILTER_SQL = f"SELECT sessionid FROM bid_log WHERE {_ANY_ID_SQL}"

PRIMARY_USER_ID_SQL = f"SELECT sessionid, {PRIMARY_ID_SQL} AS user_id FROM bid_log"

ALL_USER_IDS_SQL = f"SELECT sessionid, {_ALL_IDS_SQL} AS ids FROM bid_log"
