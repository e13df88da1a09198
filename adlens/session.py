"""Session helpers: where jobs keep their working tables, and table lookup.

Jobs that persist intermediate or output tables (caches, keyed tables,
stream checkpoints, staged upserts) write under the shared folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to
every executor; a machine-local temporary folder is only used when the
setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_given_paths: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the master is local, a fresh local folder is made and
    registered; on a cluster an unset value is an error, since a machine-local
    folder would not be seen by the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder that every executor can reach"
            )
        # Core settings cannot change on a running session; register the
        # folder with the context, which later calls read back.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's table."""
    path = f"{shared_root(spark)}/adlens-work/{name}-{uuid.uuid4().hex}"
    _given_paths.add(path)
    return path


def store(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` once and read by all their uses.

    The shuffle files of the write go as soon as it ends, not when the driver
    next happens to collect garbage, so that those of several steps don't add up.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_CLEANUP_KEY, None)
    spark.conf.set(_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_KEY)
        else:
            spark.conf.set(_CLEANUP_KEY, before)
    return spark.read.parquet(path)


def drop_work_path(spark: SparkSession, path: str) -> None:
    """Remove a working table once nothing reads it any more; only paths that :func:`new_work_path` gave."""
    if path not in _given_paths:
        raise ValueError(f"{path} isn't a working table of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _given_paths.remove(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_exists(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | str | None = None
) -> DataFrame | None:
    """Read the table at ``path``, or return None when nothing is there yet.

    A ``schema`` that names the partition columns keeps their types exact
    (a ``day`` such as ``20260307`` stays text).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


# The tables a data folder holds.
TABLES = [
    "bid_log", "bid_log_lines", "app_catalog", "stop_words", "area_cache",
    "geo_replies", "user_tag_days", "ad_stream", "consumer_offsets",
]


def register_views(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> list[str]:
    """Expose the folder's Parquet tables to ``spark.sql`` as temporary views.

    Returns the names registered; tables missing from the folder are skipped.
    """
    names = []
    for name in tables or TABLES:
        df = read_if_exists(spark, table_path(data_dir, name))
        if df is not None:
            df.createOrReplaceTempView(name)
            names.append(name)
    return names
