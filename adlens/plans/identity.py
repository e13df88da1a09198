"""Identity-graph jobs: vertices, edges, components and merged person profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import identity as I
from adlens.operators import merges as M
from adlens.operators import profiles as P
from adlens.plans.geo import refreshed_area_cells
from adlens.plans.tagging import app_dictionary, stop_word_list
from adlens.session import new_work_path, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bid_log")


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with the number of rows whose payload it carries."""
    return I.identity_vertices(_log(spark, data_dir))


def identity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from each row's first id to each of its ids."""
    return I.identity_edges(_log(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id labelled with the smallest id connected to it."""
    return I.identity_components(spark, _log(spark, data_dir))


def identity_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted member ids of every component."""
    return I.component_members(I.identity_components(spark, _log(spark, data_dir)))


def component_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids and log rows per component, to expose placeholder ids."""
    log = _log(spark, data_dir)
    return I.component_sizes(I.identity_components(spark, log), log)


def unified_profile_job(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """One merged tag profile per person (component), after a cache refresh.

    ``cache_path`` is the persistent business-area cache table (a fresh one
    seeded from the folder's ``area_cache`` when not given).
    """
    cells = refreshed_area_cells(spark, data_dir, cache_path=cache_path)
    return I.unified_profiles(
        spark, _log(spark, data_dir), app_dictionary(spark, data_dir), stop_word_list(spark, data_dir), cells
    )


def unified_profile_export(spark: SparkSession, data_dir: str, cache_path: str | None = None) -> DataFrame:
    """Each merged profile rendered as ``tag,weight,...`` text."""
    profiles = unified_profile_job(spark, data_dir, cache_path)
    return P.profile_text(P.profile_arrays(profiles, "component"), "component")


def identity_merge_job(spark: SparkSession, data_dir: str, persons_path: str | None = None) -> DataFrame:
    """Person names that ended because two persons turned out to be one, with the day.

    Every id with its person after the last day is saved at ``persons_path``
    (a new table in the shared folder when not given), which must not exist.
    """
    found = M.grow_persons(spark, M.daily_links(_log(spark, data_dir)))
    found.members.write.parquet(persons_path or new_work_path(spark, "persons"))
    return found.merges
