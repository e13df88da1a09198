"""Plain file sinks: Parquet for the typed log, JSON for small reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Snappy-compressed Parquet; fails when ``path`` already exists."""
    writer = df.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write JSON lines in one folder level per partition column; fails when ``path`` exists."""
    df.write.mode("errorifexists").partitionBy(*partition_by).json(path)


def write_json_single(df: DataFrame, path: str) -> None:
    """Write a small result as exactly one JSON-lines file; fails when ``path`` exists.

    The rows are gathered into one writer task, so this is meant for reports
    whose size is bounded by their grouping keys, not for logs.
    """
    df.repartition(1).write.mode("errorifexists").json(path)
