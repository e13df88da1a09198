"""Ingest jobs: raw log lines to the typed ad log, and the nightly batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import reports as R
from adlens.plans.profiles import DEFAULT_DAY, daily_profile_job
from adlens.plans.tagging import app_dictionary
from adlens.session import new_work_path, read_table, shared_root
from adlens.sinks.files import write_parquet
from adlens.sources.ad_log import (
    AD_LOG_SCHEMA,
    feed_quality,
    incomplete_lines,
    latest_requests,
    parse_ad_log_lines,
    read_ad_log,
    write_load,
)


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``bid_log_lines`` typed into ad-log rows (short records dropped)."""
    return parse_ad_log_lines(read_table(spark, data_dir, "bid_log_lines"), "line")


def parquet_sink(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ingest the raw lines into a new Snappy Parquet log at ``path`` and read it back.

    Fails when ``path`` exists, so an ingest never overwrites a log.
    """
    path = path or new_work_path(spark, "ad-log")
    write_parquet(log_ingest_job(spark, data_dir), path)
    return spark.read.schema(AD_LOG_SCHEMA).parquet(path)


def feed_quality_job(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Set aside the raw lines that ingest drops in a new table, and count what ingest can't read.

    Fails when ``quarantine_path`` exists, so no earlier lines are overwritten.
    """
    lines = read_table(spark, data_dir, "bid_log_lines")
    write_parquet(incomplete_lines(lines), quarantine_path or new_work_path(spark, "dropped-lines"))
    return feed_quality(lines)


def log_compaction_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rewrite the log with each request once, in a folder for the day it was made; list what was kept.

    The compacted log is a new table at ``path`` with the columns of the log
    and the partition ``request_day``.
    """
    shared_root(spark)
    kept = latest_requests(read_table(spark, data_dir, "bid_log")).checkpoint()
    days = kept.drop("copies").withColumn("request_day", F.substring("requestdate", 1, 10))
    # A large day is spread over several tasks, and a task writes few days.
    days = days.repartitionByRange("request_day", "sessionid")
    write_parquet(days, path or new_work_path(spark, "compacted-log"), ["request_day"])
    return kept.select("sessionid", "requestdate", "callbackdate", "copies")


def nightly_batch(
    spark: SparkSession,
    data_dir: str,
    log_path: str,
    day: str = DEFAULT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """Add the day's lines to the log, then run reports and profiles.

    The log at ``log_path`` receives the day's typed rows as the load ``day``;
    the region, device and media reports and the text form of the profiles are
    written under ``out_dir``, where the business-area cache and the profile
    table ``user_tag_days`` stay from one night to the next.  The job can be
    run again for the same day: the load, the reports and the day's profiles
    replace those of the first run.  Returns the region report as written.
    """
    out_dir = out_dir or new_work_path(spark, "nightly")
    write_load(log_ingest_job(spark, data_dir), log_path, day)
    log = read_ad_log(spark, log_path)
    reports = {
        "region_funnel": R.region_funnel_report(log),
        "device_funnel": R.device_funnel_reports(log),
        "media_funnel": R.media_funnel_report(log, app_dictionary(spark, data_dir)),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    daily_profile_job(
        spark,
        data_dir,
        day=day,
        table_path=f"{out_dir}/user_tag_days",
        export_path=f"{out_dir}/profile_text",
        log=log,
        cache_path=f"{out_dir}/area_cache",
    )
    return spark.read.parquet(f"{out_dir}/region_funnel")
