"""Consume ad-log records from a topic with saved consumer positions.

The consumer is a Structured Streaming query over any streaming DataFrame
with the broker record columns (key, value, topic, partition, offset).  Three
functions make one:

* :func:`kafka_records` reads a live topic through Spark's Kafka source;
* :func:`replayed_records` replays a stored topic at the pace of a live one;
* :func:`table_records` follows a folder of Parquet files as they arrive.

The first two let each batch take only so many offsets from a partition, so a
partition with a long backlog can't fill a batch.  Stored records may come
again later; the stream remembers the positions it has read in its state store
and drops such repeats, so a batch never looks at the output of earlier ones.

Each micro-batch runs in ``foreachBatch``:

1. write the batch's records and parsed log rows to their tables, in a folder
   that a replay of the batch overwrites, and note the offsets that it took
   from each partition;
2. add the batch's funnel sums to the running ones;
3. only then store the next offset per (group, topic, partition).

The running tables of steps 2 and 3 keep their last two versions, and a batch
always builds on the version before it.  Recovery is decided by the streaming
checkpoint, so a restart neither loses nor repeats a record.  Nothing is
collected to the driver except the start positions, one row per partition.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.funnel import funnel_from_partials, funnel_partials, merged_partials
from adlens.session import read_if_exists
from adlens.sinks.batches import BatchTable
from adlens.sources.ad_log import AD_LOG_SCHEMA, parse_ad_log_lines

RECORD_SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
POSITION = ["topic", "partition", "offset"]

# Intake limits: at most this many records per second per partition, in
# batches of this many seconds.
RECORDS_PER_SECOND_PER_PARTITION = 100
BATCH_SECONDS = 3
OFFSETS_PER_BATCH = RECORDS_PER_SECOND_PER_PARTITION * BATCH_SECONDS

VALUES, LOG, INTAKE, FUNNEL, PROGRESS, CHECKPOINT = "values", "log", "intake", "funnel", "progress", "checkpoint"

VALUES_SCHEMA = "topic string, partition int, offset bigint, value string"
INTAKE_SCHEMA = "batch_id bigint, topic string, partition int, first_offset bigint, next_offset bigint, records bigint"
PROGRESS_SCHEMA = "group_id string, topic string, partition int, next_offset bigint, batch_id long"
PROGRESS_KEYS = ["group_id", "topic", "partition"]

# Positions already read are kept on the executors' disks, not in their memory.
# A batch saves the positions that it added, not a snapshot of the whole store; Spark takes those now and then.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def kafka_source_options(topic: str, partition: int, start: int | None = None, limit: int = OFFSETS_PER_BATCH) -> dict[str, str]:
    """Options of a Kafka source that reads one partition, at most ``limit`` offsets a batch.

    It starts at the offset ``start``, or at the earliest one; a checkpoint
    that already has positions goes on from those.
    """
    earliest = -2  # Kafka's number for the earliest offset
    return {
        "assign": json.dumps({topic: [partition]}),
        "startingOffsets": json.dumps({topic: {str(partition): earliest if start is None else start}}),
        "maxOffsetsPerTrigger": str(limit),
    }


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    partitions: Sequence[tuple[str, int]],
    positions: DataFrame | None = None,
    limit: int = OFFSETS_PER_BATCH,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka stream of string records from the given (topic, partition) pairs.

    Spark's limit holds for a source as a whole, so each partition gets a
    source of its own.  ``positions`` (topic, partition, start_offset) is where
    a new consumer starts.  Needs the Spark Kafka connector on the class path.
    """
    starts = {(r["topic"], r["partition"]): r["start_offset"] for r in positions.collect()} if positions is not None else {}
    sources = []
    for topic, partition in partitions:
        own = kafka_source_options(topic, partition, starts.get((topic, partition)), limit)
        reader = spark.readStream.format("kafka").options(**(options or {}), **own)
        sources.append(normalize_records(reader.option("kafka.bootstrap.servers", bootstrap_servers).load()))
    return reduce(DataFrame.unionByName, sources)


def table_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of records from Parquet files holding the broker record columns."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return normalize_records(reader.parquet(path))


def replayed_records(
    spark: SparkSession, records: DataFrame, positions: DataFrame, folder: str, limit: int = OFFSETS_PER_BATCH
) -> DataFrame:
    """A stream of stored ``records``; each batch takes the next ``limit`` offsets of every partition.

    ``positions`` (topic, partition, start_offset) says where the partitions
    start; those without a row are left out.  The records are first laid out in
    ``folder``, which must be new, in one file for each batch.  A file stream
    reads older files first, so the files are dated in their order; the file
    system must keep such dates, as HDFS and local disks do.
    """
    step = F.floor((F.col("offset") - F.col("start_offset")) / limit).cast("int")
    waiting = normalize_records(records).join(F.broadcast(positions), ["topic", "partition"])
    waiting = waiting.filter(F.col("offset") >= F.col("start_offset")).withColumn("step", step).drop("start_offset", "from_saved")
    waiting.repartition("step").write.mode("errorifexists").partitionBy("step").parquet(folder)
    _date_in_order(spark, folder)
    stream = spark.readStream.schema(f"{RECORD_SCHEMA}, step int").option("maxFilesPerTrigger", "1").parquet(folder)
    return normalize_records(stream)


def _date_in_order(spark: SparkSession, folder: str) -> None:
    """Date the files of ``folder``/step=N in the order of N, a millisecond apart."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/step=*/*.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted((int(f.getPath().getParent().getName()[5:]), f.getPath()) for f in files.globStatus(path))
    first = int(time.time() * 1000)
    for at, (_, file) in enumerate(found):
        files.setTimes(file, first + at, -1)
        if files.getFileStatus(file).getModificationTime() != first + at:
            raise RuntimeError(f"the file system of {folder} doesn't keep the dates of files")


def normalize_records(records: DataFrame) -> DataFrame:
    """Key and value as text, with topic, partition, offset and timestamp."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
    )


def start_positions(records: DataFrame, saved: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Where ``group_id`` resumes in each partition of ``topic`` present in ``records``.

    (topic, partition, start_offset, from_saved): the saved next offset when
    the group has one for the partition, else the partition's smallest offset.
    """
    parts = (
        records.filter(F.col("topic") == topic)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_first"))
    )
    mine = saved.filter((F.col("group_id") == group_id) & (F.col("topic") == topic)).select(
        "topic", "partition", F.col("next_offset").alias("_saved")
    )
    joined = parts.join(mine, ["topic", "partition"], "left")
    return joined.select(
        "topic",
        "partition",
        F.coalesce("_saved", "_first").cast("long").alias("start_offset"),
        F.col("_saved").isNotNull().alias("from_saved"),
    )


def earliest_positions(records: DataFrame, topic: str) -> DataFrame:
    """(topic, partition, start_offset): the smallest offset in each partition of ``topic``."""
    own = records.filter(F.col("topic") == topic)
    return own.groupBy("topic", "partition").agg(F.min("offset").cast("long").alias("start_offset"))


def _version(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> tuple[int, DataFrame | None]:
    """Newest version of the running table at ``path``, or the newest from ``before`` a batch.

    Gives the place where it lies (1 if there is none) and its rows.
    """
    newest, place, found = -1, 1, None
    for at in (0, 1):
        rows = read_if_exists(spark, f"{path}/version-{at}", schema=schema)
        epoch = rows.agg(F.max("batch_id")).first()[0] if rows is not None else None
        if epoch is not None and epoch > newest and (before is None or epoch < before):
            newest, place, found = epoch, at, rows.drop("batch_id")
    return place, found


def _write_version(rows: DataFrame, path: str, built_on: int, epoch: int) -> None:
    """Store a batch's version of a running table, in the place that doesn't hold the one it builds on."""
    rows.withColumn("batch_id", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{path}/version-{1 - built_on}")


def _sums_schema(spark: SparkSession, keys: Sequence[str]) -> T.StructType:
    sums = spark.createDataFrame([], AD_LOG_SCHEMA).groupBy(*keys).agg(*funnel_partials())
    return sums.withColumn("batch_id", F.lit(0).cast("long")).schema


def batch_handler(
    spark: SparkSession,
    work_dir: str,
    group_id: str,
    parse_log: bool = False,
    funnel_keys: Sequence[str] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the consumer (see :func:`consume`).

    Running it again for the same batch id -- as Spark does after a failure
    between the output and the checkpoint commit -- leaves every table as the
    first run left it.
    """
    values, intake, log = (BatchTable(spark, f"{work_dir}/{name}") for name in (VALUES, INTAKE, LOG))

    def handle(batch: DataFrame, epoch: int) -> None:
        # The batch runs once, for its values; all that follows reads these few columns back.
        stored = values.write(batch.select(*POSITION, "value"), epoch)
        taken = stored.groupBy("topic", "partition").agg(
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("next_offset"),
            F.count(F.lit(1)).alias("records"),
        )
        taken = intake.write(taken, epoch)
        parsed = parse_ad_log_lines(stored, "value", keep=POSITION) if parse_log or funnel_keys else None
        if parse_log:
            log.write(parsed, epoch)
        if funnel_keys:
            sums = parsed.groupBy(*funnel_keys).agg(*funnel_partials())
            place, earlier = _version(spark, f"{work_dir}/{FUNNEL}", _sums_schema(spark, funnel_keys), epoch)
            if earlier is not None:
                sums = sums.unionByName(earlier).groupBy(*funnel_keys).agg(*merged_partials())
            _write_version(sums, f"{work_dir}/{FUNNEL}", place, epoch)
        reached = taken.select(F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset")
        place, earlier = _version(spark, f"{work_dir}/{PROGRESS}", PROGRESS_SCHEMA, epoch)
        if earlier is not None:
            reached = reached.unionByName(earlier).groupBy(*PROGRESS_KEYS).agg(F.max("next_offset").alias("next_offset"))
        _write_version(reached, f"{work_dir}/{PROGRESS}", place, epoch)

    return handle


def consume(
    spark: SparkSession,
    records: DataFrame,
    work_dir: str,
    group_id: str,
    topic: str,
    parse_log: bool = False,
    funnel_keys: Sequence[str] | None = None,
    trigger: dict | None = None,
    may_repeat: bool = True,
) -> StreamingQuery:
    """Start the consumer; its tables and checkpoint live under ``work_dir``.

    ``parse_log`` also writes the parsed ad-log rows, and ``funnel_keys`` keeps
    the funnel sums per key.  ``trigger`` defaults to a batch every three
    seconds.  Set ``may_repeat`` to False for a source that never delivers a
    position twice, as Kafka's; the stream then needs no state.
    """
    own = records.filter(F.col("topic") == topic).select(*POSITION, "value")
    if may_repeat:
        own = own.dropDuplicates(POSITION)
    handle = batch_handler(spark, work_dir, group_id, parse_log, funnel_keys)
    writer = own.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work_dir}/{CHECKPOINT}")
    writer = writer.trigger(**(trigger or {"processingTime": f"{BATCH_SECONDS} seconds"}))
    # A query keeps the settings that it started with.
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_available(
    spark: SparkSession,
    records: DataFrame,
    work_dir: str,
    group_id: str,
    topic: str,
    timed: bool = False,
    **kwargs,
) -> None:
    """Consume everything available now, then stop (for replays and scheduled runs).

    Batches follow each other at once, or every three seconds if ``timed``.
    """
    trigger = None if timed else {"availableNow": True}
    query = consume(spark, records, work_dir, group_id, topic, trigger=trigger, **kwargs)
    if timed:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    else:
        query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows of a batch table, or none when no batch wrote it."""
    none = spark.createDataFrame([], schema)
    rows = read_if_exists(spark, path, schema=schema)
    return rows.select(*none.columns) if rows is not None else none


def consumed_values(spark: SparkSession, work_dir: str) -> DataFrame:
    """(topic, partition, offset, value), one row per consumed position."""
    return _stored(spark, f"{work_dir}/{VALUES}", VALUES_SCHEMA).dropDuplicates(POSITION)


def consumed_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """Parsed ad-log rows of the consumed records, one per position."""
    position = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    schema = T.StructType(position + AD_LOG_SCHEMA.fields)
    return _stored(spark, f"{work_dir}/{LOG}", schema).dropDuplicates(POSITION)


def intake_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """What each batch took from each partition.

    (batch_id, topic, partition, first_offset, next_offset, records): the first
    offset that the batch read there, the one after the last, and how many.
    """
    return _stored(spark, f"{work_dir}/{INTAKE}", INTAKE_SCHEMA).distinct()


def funnel_report(spark: SparkSession, work_dir: str, keys: Sequence[str]) -> DataFrame:
    """The funnel per key over every consumed batch, from the running sums."""
    schema = _sums_schema(spark, keys)
    _, sums = _version(spark, f"{work_dir}/{FUNNEL}", schema)
    if sums is None:
        sums = spark.createDataFrame([], schema)
    return sums.groupBy(*keys).agg(*funnel_from_partials())


def committed_offsets(spark: SparkSession, saved: DataFrame, work_dir: str) -> DataFrame:
    """Saved consumer positions updated with the consumer's progress.

    Per (group_id, topic, partition) the greater of the saved and the
    committed next offset; replaying a batch never lowers a value.
    """
    rows = saved.select(*PROGRESS_KEYS, "next_offset")
    _, progress = _version(spark, f"{work_dir}/{PROGRESS}", PROGRESS_SCHEMA)
    if progress is not None:
        rows = rows.unionByName(progress)
    return rows.groupBy(*PROGRESS_KEYS).agg(F.max("next_offset").alias("next_offset"))
