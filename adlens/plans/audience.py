"""Audience jobs over a data folder: click credit, ad frequency, tag audiences, visits and interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import audience, interests
from adlens.plans.tagging import user_profiles
from adlens.session import read_table, shared_root


def click_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the impression it is credited to."""
    return audience.credited_clicks(read_table(spark, data_dir, "bid_log"))


def ad_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users saw each advertiser's ads how often."""
    return audience.ad_frequency(read_table(spark, data_dir, "bid_log"))


def audience_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, gains and losses of each tag's audience, day by day."""
    return audience.audience_trend(read_table(spark, data_dir, "user_tag_days"))


def visit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, with what was shown and clicked in them."""
    return interests.visits(read_table(spark, data_dir, "bid_log"))


def interest_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What interests each user now, from the stored daily profiles."""
    return interests.current_interests(read_table(spark, data_dir, "user_tag_days"))


def lookalike_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each user who never clicked resembles those who did."""
    shared_root(spark)
    return interests.lookalikes(user_profiles(spark, data_dir), interests.clickers(read_table(spark, data_dir, "bid_log")))
