"""Users over time: their visits, what interests them now, and who resembles those who click."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.funnel import is_click, is_impression
from adlens.functions.ids import PRIMARY_ID_SQL, primary_user_id
from adlens.operators.joins import lookup_join

VISIT_SECONDS = 1800
HALF_LIFE_DAYS = 7

_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def seconds_of(time: Column) -> Column:
    """Seconds since 1970 of ``yyyy-MM-dd HH:mm:ss`` text; every day has 24 hours.  NULL for any other text."""
    days = F.unix_date(F.substring(time, 1, 10).try_cast("date")).cast("long")
    hours, minutes, seconds = (F.substring(time, at, 2).try_cast("int") for at in (12, 15, 18))
    return F.when(time.rlike(_TIME), ((days * 24 + hours) * 60 + minutes) * 60 + seconds)


def visits(log: DataFrame) -> DataFrame:
    """One row per visit: a user's log rows without a break of more than half an hour.

    Rows of one half hour of the clock always belong together, so they are
    summed first.  A user then has at most 48 sums a day to put in order, even
    if the id is shared by very many devices.
    """
    rows = log.select(
        primary_user_id().alias("user_id"),
        seconds_of(F.col("requestdate")).alias("at"),
        "requestdate",
        F.when(F.col("appid") != "", F.col("appid")).alias("appid"),
        is_impression().alias("shown"),
        is_click().alias("clicked"),
    ).filter("user_id IS NOT NULL AND at IS NOT NULL")
    sums = rows.groupBy("user_id", F.floor(F.col("at") / VISIT_SECONDS).alias("slot"), "appid").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min("requestdate").alias("started_at"),
        F.max("requestdate").alias("ended_at"),
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if("shown").alias("impressions"),
        F.count_if("clicked").alias("clicks"),
    )
    user = Window.partitionBy("user_id").orderBy("slot")
    slots = sums.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    opens = F.coalesce(F.col("first") - F.lag("last").over(user) > VISIT_SECONDS, F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).select("user_id", "slot", F.sum("opens").over(user).alias("visit"))
    totals = [F.sum(c).alias(c) for c in ("impressions", "clicks")]
    return (
        sums.join(numbered, ["user_id", "slot"])
        .groupBy("user_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
            F.sum("log_rows").alias("log_rows"), F.count_distinct("appid").alias("apps"), *totals,
        )
        .drop("visit")
    )


def current_interests(profiles: DataFrame) -> DataFrame:
    """One row per user and tag of stored daily profiles: the weights summed, each halved for every week of its age.

    Ages count from the latest day in ``profiles``.  Rows whose day is no date
    written ``yyyyMMdd`` are left out.  ``days`` is the number of days on which
    the user had the tag.
    """
    text = F.concat_ws("-", F.substring("day", 1, 4), F.substring("day", 5, 2), F.substring("day", 7, 2))
    dated = profiles.withColumn("_date", F.when(F.col("day").rlike(r"\A[0-9]{8}\z"), text.try_cast("date")))
    dated = dated.filter(F.col("_date").isNotNull())
    today = dated.agg(F.max("_date")).first()[0]
    fresh = F.pow(F.lit(0.5), F.datediff(F.lit(today), "_date") / HALF_LIFE_DAYS)
    held = dated.select("user_id", "day", fresh.alias("_fresh"), F.inline("tags")).filter(F.col("tag").isNotNull())
    return held.groupBy("user_id", "tag").agg(
        F.sum(F.coalesce("weight", F.lit(0)) * F.col("_fresh")).alias("weight"),
        F.count_distinct("day").alias("days"),
        F.max("day").alias("last_day"),
    )


def clickers(log: DataFrame) -> DataFrame:
    """The distinct ``user_id`` of users who clicked an ad."""
    return log.filter(is_click()).select(primary_user_id().alias("user_id")).filter("user_id IS NOT NULL").distinct()


def lookalikes(profiles: DataFrame, known: DataFrame) -> DataFrame:
    """Score every user who isn't ``known`` by how much more usual their tags are among known users than among others.

    ``profiles`` has one row per ``user_id`` and ``tag``.  A score is the log
    odds of a naive Bayes model: the sum over the user's tags of the logarithms
    of their smoothed shares among known users and among others.
    """
    marked = profiles.select("user_id", "tag").join(known.withColumn("is_known", F.lit(True)), "user_id", "left")
    marked = marked.withColumn("is_known", F.coalesce("is_known", F.lit(False))).checkpoint()
    users = marked.groupBy("user_id").agg(F.first("is_known").alias("is_known"))
    known_users, others = users.agg(F.count_if("is_known"), F.count_if(~F.col("is_known"))).first()
    having = marked.groupBy("tag").agg(F.count_if("is_known").alias("c"), F.count_if(~F.col("is_known")).alias("n"))
    odds = F.log((F.col("c") + 1) / (known_users + 2)) - F.log((F.col("n") + 1) / (others + 2))
    scored = lookup_join(marked.filter("NOT is_known").select("user_id", "tag"), having.select("tag", odds.alias("odds")), "tag")
    return scored.groupBy("user_id").agg(F.count(F.lit(1)).alias("tags"), F.sum("odds").alias("score"))


# Reference SQL (DuckDB) over the views bid_log and user_tag_days.
VISITS_SQL = f"""
WITH e AS (
  SELECT {PRIMARY_ID_SQL} AS user_id, requestdate, appid, iseffective, requestmode, epoch(try_strptime(requestdate, '%Y-%m-%d %H:%M:%S')) AS seconds
  FROM bid_log WHERE regexp_matches(requestdate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\z')
), v AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY seconds RANGE UNBOUNDED PRECEDING) AS visit FROM (
    SELECT *, CASE WHEN seconds - lag(seconds) OVER (PARTITION BY user_id ORDER BY seconds) <= {VISIT_SECONDS} THEN 0 ELSE 1 END AS opens
    FROM e WHERE user_id IS NOT NULL AND seconds IS NOT NULL)
)
SELECT user_id, min(requestdate) AS started_at, max(requestdate) AS ended_at, count(*) AS log_rows,
  count(DISTINCT nullif(appid, '')) AS apps,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS impressions,
  count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1) AS clicks
FROM v GROUP BY user_id, visit
"""

CURRENT_INTERESTS_SQL = f"""
WITH d AS (
  SELECT *, try_strptime(day, '%Y%m%d')::DATE AS date FROM user_tag_days
  WHERE regexp_matches(day, '^[0-9]{{8}}\\z') AND try_strptime(day, '%Y%m%d') IS NOT NULL
)
SELECT user_id, t.tag AS tag, sum(coalesce(t.weight, 0) * pow(0.5, (today - date) / {HALF_LIFE_DAYS}.0)) AS weight,
  count(DISTINCT day) AS days, max(day) AS last_day
FROM (SELECT user_id, day, date, (SELECT max(date) FROM d) AS today, unnest(tags) AS t FROM d) WHERE t.tag IS NOT NULL
GROUP BY ALL
"""
