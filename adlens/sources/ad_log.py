"""The ad log: its 85-column schema, raw-line ingest and Parquet scan.

Raw bid-request logs arrive as one comma-separated record per line, with no
header and no quoting.  Ingest keeps the record order of the fields, drops
records with fewer than 85 fields, ignores extra trailing fields and types
each field leniently: text that does not parse as an int becomes 0 and text
that does not parse as a double becomes 0.0, so the typed log never holds
NULL.  Everything is a single projection over ``split``; no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import lenient_double, lenient_int, readable_double, readable_double_sql, readable_int

# The ad-log columns in record order with their stored types
# (s = string, i = 32-bit int, d = double).
AD_LOG_COLUMNS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"),
    ("adcreativeid", "i"), ("adplatformproviderid", "i"), ("sdkversion", "s"),
    ("adplatformkey", "s"), ("putinmodeltype", "i"), ("requestmode", "i"),
    ("adprice", "d"), ("adppprice", "d"), ("requestdate", "s"), ("ip", "s"),
    ("appid", "s"), ("appname", "s"), ("uuid", "s"), ("device", "s"),
    ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"),
    ("cityname", "s"), ("ispid", "i"), ("ispname", "s"),
    ("networkmannerid", "i"), ("networkmannername", "s"), ("iseffective", "i"),
    ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"),
    ("district", "s"), ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"),
    ("winprice", "d"), ("iswin", "i"), ("cur", "s"), ("rate", "d"),
    ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"), ("idfa", "s"),
    ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"),
    ("storeurl", "s"), ("realip", "s"), ("isqualityapp", "i"),
    ("bidfloor", "d"), ("aw", "i"), ("ah", "i"), ("imeimd5", "s"),
    ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"),
    ("idfasha1", "s"), ("openudidsha1", "s"), ("androididsha1", "s"),
    ("uuidunknow", "s"), ("userid", "s"), ("iptype", "i"),
    ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"),
    ("tagid", "s"), ("callbackdate", "s"), ("channelid", "s"),
    ("mediatype", "i"),
]

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_COLUMNS]
)

AD_LOG_FIELD_COUNT = len(AD_LOG_COLUMNS)


def _typed_field(fields: Column, position: int, name: str, kind: str) -> Column:
    raw = F.get(fields, position)
    if kind == "i":
        value = lenient_int(raw)
    elif kind == "d":
        value = lenient_double(raw)
    else:
        value = raw
    return value.alias(name)


def _is_complete(fields: Column, line: Column) -> Column:
    return (F.size(fields) >= AD_LOG_FIELD_COUNT) & (F.length(line) >= AD_LOG_FIELD_COUNT)


def incomplete_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The rows of ``lines`` that :func:`parse_ad_log_lines` drops, unchanged."""
    complete = _is_complete(F.split(F.col(column), ",", -1), F.col(column))
    return lines.filter(~F.coalesce(complete, F.lit(False)))


def feed_quality(lines: DataFrame, column: str = "line") -> DataFrame:
    """(issue, column_name, cases): lines dropped and kept, and numbers missing or unreadable in kept lines."""
    fields = F.split(F.col(column), ",", -1)
    staged = lines.select(fields.alias("_fields"), F.coalesce(_is_complete(fields, F.col(column)), F.lit(False)).alias("_kept"))
    checks = [("dropped", "", ~F.col("_kept")), ("kept", "", F.col("_kept"))]
    for i, (name, kind) in enumerate(AD_LOG_COLUMNS):
        if kind != "s":
            raw = F.get("_fields", i)
            value = readable_int(raw) if kind == "i" else readable_double(raw)
            checks.append(("missing", name, F.col("_kept") & (raw == "")))
            checks.append(("unreadable", name, F.col("_kept") & (raw != "") & value.isNull()))
    counts = staged.agg(*[F.count_if(found).alias(f"_{i}") for i, (_, _, found) in enumerate(checks)])
    rows = [
        F.struct(F.lit(issue).alias("issue"), F.lit(name).alias("column_name"), F.col(f"_{i}").alias("cases"))
        for i, (issue, name, _) in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*rows))).filter("cases > 0")


def parse_ad_log_lines(lines: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Turn raw comma-separated records into typed ad-log rows.

    ``lines`` holds one record per row in ``column``.  Commas always split
    (quotes do not protect them) and trailing empty fields are kept, so a
    record needs at least 85 fields -- and therefore at least 84 commas and
    one more character -- to be kept.  Extra fields are ignored.  ``keep``
    names columns of ``lines`` to carry through in front of the log columns.
    """
    keep = keep or []
    value = F.col(column)
    fields = F.split(value, ",", -1)
    staged = lines.select(*keep, fields.alias("_fields"), value.alias("_line")).filter(
        _is_complete(F.col("_fields"), F.col("_line"))
    )
    f = F.col("_fields")
    return staged.select(
        *keep,
        *[_typed_field(f, i, name, kind) for i, (name, kind) in enumerate(AD_LOG_COLUMNS)],
    )


def read_ad_log(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan the typed Parquet log at one or more paths or globs, the loads of :func:`write_load` included."""
    return spark.read.schema(AD_LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)


def write_load(rows: DataFrame, log_path: str, load: str) -> None:
    """Add a delivery of log rows to the log at ``log_path``, in a folder named by ``load``.

    Writing the same load again, say after a failure halfway, replaces what
    was written first, so no row is added twice.
    """
    rows.write.mode("overwrite").parquet(f"{log_path}/load={load}")


def latest_requests(log: DataFrame) -> DataFrame:
    """Each request once, as its latest callback left it, with ``copies``, the number of rows it stands for.

    Of the rows with one ``sessionid`` the one with the greatest
    ``callbackdate`` stays, then the greatest ``requestdate``.  Rows without a
    session id can't be told apart by it and all stay.
    """
    named = F.coalesce(F.col("sessionid") != "", F.lit(False))
    newest = F.max_by(F.struct(*log.columns), F.struct("callbackdate", "requestdate")).alias("_row")
    kept = log.filter(named).groupBy(F.col("sessionid").alias("_id")).agg(newest, F.count(F.lit(1)).alias("copies"))
    return kept.select("_row.*", "copies").unionByName(log.filter(~named).withColumn("copies", F.lit(1).cast("long")))


# Reference SQL (DuckDB) for the raw-line ingest, over a view named bid_log_lines.
def _ingest_sql() -> str:
    from adlens.functions.text import lenient_double_sql

    cols = []
    for i, (name, kind) in enumerate(AD_LOG_COLUMNS):
        field = f"f[{i + 1}]"
        if kind == "i":
            expr = f"coalesce(CASE WHEN regexp_matches({field}, '^[+-]?[0-9]+\\z') THEN TRY_CAST({field} AS INTEGER) END, 0)"
        elif kind == "d":
            expr = lenient_double_sql(field)
        else:
            expr = field
        cols.append(f"{expr} AS {name}")
    return (
        f"SELECT {', '.join(cols)} FROM (SELECT line, string_split(line, ',') AS f FROM bid_log_lines) "
        f"WHERE len(f) >= {AD_LOG_FIELD_COUNT} AND length(line) >= {AD_LOG_FIELD_COUNT}"
    )


LOG_INGEST_SQL = _ingest_sql()


def _feed_quality_sql() -> str:
    cases = []
    for i, (name, kind) in enumerate(AD_LOG_COLUMNS):
        if kind != "s":
            field = f"f[{i + 1}]"
            as_int = f"CASE WHEN regexp_matches({field}, '^[+-]?[0-9]+\\z') THEN TRY_CAST({field} AS INTEGER) END"
            value = as_int if kind == "i" else readable_double_sql(field)
            cases.append(f"CASE WHEN {field} = '' THEN 'missing {name}' WHEN ({value}) IS NULL THEN 'unreadable {name}' END")
    complete = f"len(f) >= {AD_LOG_FIELD_COUNT} AND length(line) >= {AD_LOG_FIELD_COUNT}"
    lines = "(SELECT line, string_split(line, ',') AS f FROM bid_log_lines)"
    return (
        f"SELECT split_part(c, ' ', 1) AS issue, split_part(c, ' ', 2) AS column_name, count(*) AS cases FROM ("
        f"SELECT unnest([{', '.join(cases)}]) AS c FROM {lines} WHERE {complete} "
        f"UNION ALL SELECT CASE WHEN {complete} THEN 'kept' ELSE 'dropped' END FROM {lines}) WHERE c IS NOT NULL GROUP BY ALL"
    )


FEED_QUALITY_SQL = _feed_quality_sql()

# Over a view named bid_log.
LATEST_REQUESTS_SQL = """
SELECT sessionid, requestdate, callbackdate, copies FROM (
  SELECT *, row_number() OVER (w ORDER BY callbackdate DESC, requestdate DESC) AS place, count(*) OVER w AS copies
  FROM bid_log WHERE sessionid <> '' WINDOW w AS (PARTITION BY sessionid)) WHERE place = 1
UNION ALL SELECT sessionid, requestdate, callbackdate, 1 FROM bid_log WHERE sessionid = ''
"""
