"""Who saw an advertiser's ads, who clicked, and how tag audiences change from day to day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import is_click, is_impression
from adlens.functions.ids import PRIMARY_ID_SQL, primary_user_id

# Requests are compared within an hour first: the part of a request date up to the hour.
_HOUR_CHARS = 13


def _shown_or_clicked(log: DataFrame) -> DataFrame:
    rows = log.select(
        "sessionid",
        primary_user_id().alias("user_id"),
        "advertisersid",
        F.col("requestdate").alias("at"),
        F.coalesce(is_click(), F.lit(False)).alias("clicked"),
        F.coalesce(is_impression(), F.lit(False)).alias("shown"),
    )
    return rows.filter("clicked OR shown")


def _has_user_and_advertiser() -> Column:
    return F.col("user_id").isNotNull() & F.coalesce(F.col("advertisersid") != 0, F.lit(False))


def credited_clicks(log: DataFrame) -> DataFrame:
    """One row per click, with the last impression of the same advertiser that the user saw before it.

    Ties go to the greatest session id.  A click without user, advertiser or
    earlier impression has NULL in ``impression_id`` and ``shown_at``.

    An id that many devices share has a very long history.  So the search runs
    within each hour, and only the last impression of an hour is handed on to
    later hours.
    """
    rows = _shown_or_clicked(log)
    searched = _has_user_and_advertiser() & F.col("at").isNotNull()
    known = rows.filter(searched).withColumn("hour", F.substring("at", 1, _HOUR_CHARS))
    impression = F.when(F.col("shown"), F.struct("at", "sessionid"))
    user, hour = ["user_id", "advertisersid"], ["user_id", "advertisersid", "hour"]
    so_far = Window.partitionBy(*hour).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier_hours = Window.partitionBy(*user).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (
        known.groupBy(*hour)
        .agg(F.max(impression).alias("last"))
        .select(*hour, F.max("last").over(earlier_hours).alias("before"))
    )
    found = known.withColumn("within", F.max(impression).over(so_far)).filter("clicked").join(handed_on, hour, "left")
    credited = found.withColumn("credit", F.coalesce("within", "before"))
    rest = rows.filter(F.col("clicked") & ~searched).withColumn("credit", F.lit(None).cast("struct<at:string,sessionid:string>"))
    columns = [
        "sessionid", *user, F.col("at").alias("clicked_at"),
        F.col("credit.sessionid").alias("impression_id"), F.col("credit.at").alias("shown_at"),
    ]
    return credited.select(*columns).unionByName(rest.select(*columns))


def ad_frequency(log: DataFrame) -> DataFrame:
    """Per advertiser and number of impressions: the users who saw its ads so often, and how many of them clicked."""
    per_user = (
        _shown_or_clicked(log)
        .filter(_has_user_and_advertiser())
        .groupBy("advertisersid", "user_id")
        .agg(F.count_if("shown").alias("exposures"), F.count_if("clicked").alias("clicks"))
    )
    return per_user.groupBy("advertisersid", "exposures").agg(
        F.count("*").alias("users"), F.count_if(F.col("clicks") > 0).alias("clickers")
    )


def audience_trend(profiles: DataFrame) -> DataFrame:
    """Per day and tag: its users, their summed weight, and the users gained and lost since the day before.

    ``profiles`` has one row per ``day`` and ``user_id`` with the user's
    ``tags``.  The day before is the last earlier one with profiles.
    """
    held = profiles.select("day", "user_id", F.inline("tags")).filter(F.col("tag").isNotNull())
    # One row per calendar day, so one task can put them in order.
    days = profiles.select("day").distinct().withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
    today = held.select("day", "tag", "user_id", F.coalesce("weight", F.lit(0)).alias("weight"), F.lit(True).alias("now"))
    before = held.join(days.filter("next_day IS NOT NULL"), "day").select(
        F.col("next_day").alias("day"), "tag", "user_id", F.lit(0).alias("weight"), F.lit(False).alias("now")
    )
    per_user = today.unionByName(before).groupBy("day", "tag", "user_id").agg(
        F.sum("weight").alias("weight"), F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("then")
    )
    return per_user.groupBy("day", "tag").agg(
        F.count_if("now").alias("users"),
        F.sum("weight").cast("long").alias("weight"),
        F.count_if(F.expr("now AND NOT then")).alias("new_users"),
        F.count_if(F.expr("NOT now")).alias("lost_users"),
    )


# Reference SQL (DuckDB) over the views bid_log and user_tag_days.
_EVENTS_SQL = f"""
SELECT sessionid, {PRIMARY_ID_SQL} AS user_id, advertisersid, requestdate,
  requestmode = 2 AS shown, requestmode = 3 AS clicked
FROM bid_log WHERE iseffective = 1 AND requestmode IN (2, 3)
"""

CREDITED_CLICKS_SQL = f"""
WITH e AS ({_EVENTS_SQL}), i AS (
  SELECT user_id, advertisersid, requestdate, max(sessionid) AS sessionid
  FROM e WHERE shown AND user_id IS NOT NULL AND advertisersid <> 0 GROUP BY ALL
), hits AS (
  SELECT c.id, max({{'at': i.requestdate, 'session': i.sessionid}}) AS hit
  FROM (SELECT row_number() OVER () AS id, * FROM e WHERE clicked) c
  JOIN i ON c.user_id = i.user_id AND c.advertisersid = i.advertisersid AND i.requestdate <= c.requestdate
  GROUP BY c.id
)
SELECT sessionid, user_id, advertisersid, requestdate AS clicked_at, hit.session AS impression_id, hit.at AS shown_at
FROM (SELECT row_number() OVER () AS id, * FROM e WHERE clicked) LEFT JOIN hits USING (id)
"""

AD_FREQUENCY_SQL = f"""
SELECT advertisersid, exposures, count(*) AS users, count(*) FILTER (WHERE clicks > 0) AS clickers
FROM (
  SELECT advertisersid, user_id, count(*) FILTER (WHERE shown) AS exposures, count(*) FILTER (WHERE clicked) AS clicks
  FROM ({_EVENTS_SQL}) WHERE user_id IS NOT NULL AND advertisersid <> 0 GROUP BY ALL
) GROUP BY ALL
"""

AUDIENCE_TREND_SQL = """
WITH d AS (SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT DISTINCT day FROM user_tag_days)),
h AS (
  SELECT day, t.tag AS tag, user_id, sum(coalesce(t.weight, 0)) AS weight
  FROM (SELECT day, user_id, unnest(tags) AS t FROM user_tag_days) WHERE t.tag IS NOT NULL GROUP BY ALL
),
p AS (SELECT next_day AS day, tag, user_id, true AS had FROM h JOIN d USING (day) WHERE next_day IS NOT NULL)
SELECT day, tag, count(weight) AS users, coalesce(sum(weight), 0)::BIGINT AS weight,
  count(*) FILTER (WHERE had IS NULL) AS new_users, count(*) FILTER (WHERE weight IS NULL) AS lost_users
FROM h FULL JOIN p USING (day, tag, user_id) GROUP BY day, tag
"""
