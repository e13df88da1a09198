"""Persons that grow day by day, and the names that end when two turn out to be one.

A person is a connected component of the identity graph.  Its name is the
member that was seen first, so new members never rename it; only a merge ends
a name.  Ids are numbered by the day they were first seen, then by the id, so
the name of a component is the smallest number in it.

Each day's new links are looked up in the table of persons first.  What is
left joins whole persons, not ids, and is far smaller than the graph: the
component search runs over that alone.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.ids import first_user_id, id_candidates
from adlens.operators.graph import connected_components
from adlens.session import new_work_path, shared_root


class Persons(NamedTuple):
    """``merges`` (person_id, day, merged_into) and ``members`` (id, person_id) after the last day."""

    merges: DataFrame
    members: DataFrame


def daily_links(log: DataFrame) -> DataFrame:
    """(src, dst, day): each link of the identity graph with the first day it was seen.

    A row's day is the first 10 characters of its request date; rows without
    a date come before all others.
    """
    day = F.coalesce(F.substring("requestdate", 1, 10), F.lit(""))
    rows = log.select(first_user_id().alias("src"), F.array(*id_candidates()).alias("ids"), day.alias("day"))
    links = rows.select("src", F.explode("ids").alias("dst"), "day").filter(F.col("dst").isNotNull())
    return links.groupBy("src", "dst").agg(F.min("day").alias("day"))


def _current(links: DataFrame, end: str, members: DataFrame) -> DataFrame:
    """``links`` with the id in column ``end`` replaced by its person; an id without one stands for itself."""
    persons = members.select(F.col("id").alias(end), F.col("person").alias("_person"))
    return links.join(persons, end, "left").withColumn(end, F.coalesce("_person", end)).drop("_person")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a written table: unlike a checkpoint, it has a known size, however many days led to it."""
    path = new_work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def grow_persons(spark: SparkSession, links: DataFrame) -> Persons:
    """Replay ``links`` (src, dst, day) in the order of their days.

    Each link must come once, with its first day; a link from an id to itself
    makes the id known.  A name that ends on the day it was first seen is no
    merge.  The number of days is small enough to loop over; all else stays in
    tables.  Without links both results are empty.
    """
    shared_root(spark)
    links = links.checkpoint()
    ends = links.select(F.col("src").alias("id"), "day").unionByName(links.select(F.col("dst").alias("id"), "day"))
    numbered = (
        ends.groupBy("id")
        .agg(F.min("day").alias("since"))
        .repartitionByRange("since", "id")
        .sortWithinPartitions("since", "id")
        .withColumn("number", F.monotonically_increasing_id())
        .checkpoint()
    )
    days = sorted(row["day"] for row in links.select("day").distinct().collect())
    day_numbers = spark.createDataFrame(list(enumerate(days)), "day_number int, day string")
    path = new_work_path(spark, "daily-links")
    (
        links.filter("src != dst")
        .join(numbered.select(F.col("id").alias("src"), F.col("number").alias("a")), "src")
        .join(numbered.select(F.col("id").alias("dst"), F.col("number").alias("b")), "dst")
        .join(F.broadcast(day_numbers), "day")
        .select("a", "b", "day_number")
        .write.partitionBy("day_number")
        .parquet(path)
    )
    coded = spark.read.schema("a long, b long, day_number int").parquet(path)

    # Only members that aren't their person's name.
    members = spark.createDataFrame([], "id long, person long")
    ended = [spark.createDataFrame([], "id long, person long, day string")]
    for number, day in enumerate(days):
        today = coded.filter(F.col("day_number") == number).select("a", "b")
        joined = _current(_current(today, "a", members), "b", members)
        joined = _stored(joined.filter("a != b").select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "joined-persons")
        if joined.isEmpty():
            continue
        touched = joined.select(F.col("src").alias("id")).union(joined.select("dst"))
        found = connected_components(spark, touched, joined).filter("id != component")
        renamed = _stored(found.select("id", F.col("component").alias("person")), "renamed-persons")
        members = _stored(_current(members, "person", renamed).select("id", "person").union(renamed), "person-members")
        ended.append(renamed.withColumn("day", F.lit(day)))

    old = numbered.select(F.col("number").alias("id"), F.col("id").alias("person_id"), "since")
    new = numbered.select(F.col("number").alias("person"), F.col("id").alias("name"))
    merges = (
        reduce(DataFrame.unionByName, ended)
        .join(old, "id")
        .filter("since < day")
        .join(new, "person")
        .select("person_id", "day", F.col("name").alias("merged_into"))
    )
    all_members = (
        old.join(members, "id", "left")
        .withColumn("person", F.coalesce("person", "id"))
        .join(new, "person")
        .select(F.col("person_id").alias("id"), F.col("name").alias("person_id"))
    )
    return Persons(merges, all_members)
