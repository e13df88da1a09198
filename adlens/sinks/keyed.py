"""Keyed Parquet tables with upsert.

A keyed table is a Parquet folder partitioned either by a natural column
(the profile table by ``day``) or by a hash bucket of its key.  An upsert
rewrites only the partitions that the new rows touch:

1. the new rows are written once to the shared working folder; the touched
   partitions' old rows minus the keys being written, plus the new rows,
   are staged there too;
2. the staged rows replace those partitions with a dynamic partition
   overwrite, leaving every other partition untouched.

Rows of untouched partitions, and old keys absent from the new rows, stay.
Upserting the same rows again gives the same table.  The table assumes one
writer at a time, and step 2 is not atomic: a failure between deleting and
writing a partition needs the staged copy, which then stays, to be written
again.

A bucketed table keeps its rows under ``buckets=N``, the number of buckets.
When it has grown too large for them, the upsert writes the whole table anew
under a greater number.  Readers turn to the greatest number whose folder is
complete; the older folder stays for those that still read it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adlens.operators.joins import broadcast_if_small
from adlens.session import drop_work_path, new_work_path, read_if_exists

BUCKET_COLUMN = "key_bucket"  # a leading underscore would hide the partition folders
ROWS_PER_BUCKET = 1_000_000


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """Number of buckets of the table at ``path``; None when it has none."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/buckets=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName()[8:]) for f in found or []), default=None)


def _in_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def _without_keys(old: DataFrame, new_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return old.join(new_rows.select(*keys), list(keys), "left_anti").unionByName(new_rows)


def _replace_partitions(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str], parts: Sequence[str]) -> None:
    """Upsert rows that have all columns of the table into the partitions they fall in."""
    touched = broadcast_if_small(new_rows.select(*parts).distinct())
    existing = spark.read.schema(new_rows.schema).parquet(path).select(*new_rows.columns)
    staging = new_work_path(spark, "upsert-staging")
    _without_keys(existing.join(touched, list(parts), "left_semi"), new_rows, keys).write.parquet(staging)
    staged = spark.read.schema(new_rows.schema).parquet(staging)
    if BUCKET_COLUMN in parts:  # one task writes a bucket, so that it is one file
        staged = staged.repartition(BUCKET_COLUMN)
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    drop_work_path(spark, staging)


def upsert_keyed_table(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] | None = None,
    buckets: int = 1,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Create the table at ``path`` if absent, else upsert ``rows`` on ``keys``.

    ``rows`` must hold at most one row per key.  Without ``partition_by``
    (columns of ``rows``) the table has hash buckets of the key: at least
    ``buckets``, and more, by doubling, as it outgrows ``rows_per_bucket``.
    """
    if partition_by and read_if_exists(spark, path, schema=rows.schema) is None:
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return
    # The new rows are written once: they are counted, and feed the partition list, the anti-join and the union.
    incoming = new_work_path(spark, "upsert-rows")
    rows.write.parquet(incoming)
    new_rows = spark.read.schema(rows.schema).parquet(incoming)
    if partition_by:
        _replace_partitions(spark, new_rows, path, keys, partition_by)
    else:
        now = bucket_count(spark, path)
        old = spark.read.schema(rows.schema).parquet(f"{path}/buckets={now}") if now else None
        size = new_rows.count() + (old.count() if now else 0)
        wanted = max(now or 1, buckets)
        while wanted * rows_per_bucket < size:
            wanted *= 2
        if wanted == now:
            _replace_partitions(spark, _in_buckets(new_rows, keys, now), f"{path}/buckets={now}", keys, [BUCKET_COLUMN])
        else:
            merged = _without_keys(old.select(*rows.columns), new_rows, keys) if now else new_rows
            merged = _in_buckets(merged, keys, wanted).repartition(BUCKET_COLUMN)
            # A folder that a failed upsert left incomplete is written over.
            merged.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(f"{path}/buckets={wanted}")
    drop_work_path(spark, incoming)


def read_keyed_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a bucketed table, without its bucket column; ``schema`` spares Spark looking for one in the files."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/buckets={bucket_count(spark, path)}").drop(BUCKET_COLUMN)
