"""Stream jobs over a stored dump of the ad-log topic.

The jobs replay the ``ad_stream`` table (broker records) through the
streaming consumer, so they run the same code as a live Kafka consumer, and
stop when the dump is read.  Those that hand on the records keep a live
consumer's pace; those that only need the result read the dump at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.reports import region_funnel_report
from adlens.session import new_work_path, read_table
from adlens.streaming import consumer as C

AD_LOG_TOPIC = "ad-log"
REPORT_GROUP = "report-loader"
INGEST_GROUP = "log-ingest"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    # The file stream source reads folders or globs; a one-name brace glob
    # matches the table whether it is stored as one file or as a folder.
    return C.table_records(spark, f"{data_dir.rstrip('/')}/{{ad_stream.parquet}}")


def _replay(spark: SparkSession, data_dir: str, work_dir: str, group_id: str, positions: DataFrame, limit: int) -> None:
    """Run the consumer over the stored topic from ``positions`` on, in timed batches."""
    records = C.replayed_records(spark, read_table(spark, data_dir, "ad_stream"), positions, new_work_path(spark, "replay"), limit)
    C.run_available(spark, records, work_dir, group_id, AD_LOG_TOPIC, timed=True)


def stream_start_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the report loader resumes in each partition of the ad-log topic."""
    return C.start_positions(
        read_table(spark, data_dir, "ad_stream"), read_table(spark, data_dir, "consumer_offsets"), REPORT_GROUP, AD_LOG_TOPIC
    )


def stream_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = C.OFFSETS_PER_BATCH
) -> DataFrame:
    """Every ad-log record value from the earliest offsets, once per position."""
    work_dir = work_dir or new_work_path(spark, "stream-ingest")
    earliest = C.earliest_positions(read_table(spark, data_dir, "ad_stream"), AD_LOG_TOPIC)
    _replay(spark, data_dir, work_dir, INGEST_GROUP, earliest, limit)
    return C.consumed_values(spark, work_dir)


def stream_intake_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = C.OFFSETS_PER_BATCH
) -> DataFrame:
    """Which range of offsets each timed batch took from each partition, and how many records it held.

    Ranges span ``limit`` offsets from the partition's earliest on, unused ones
    included; the last one ends after the largest offset.  A batch that took
    more than it may would show with a longer range.
    """
    work_dir = work_dir or new_work_path(spark, "stream-intake")
    stream_ingest(spark, data_dir, work_dir, limit)
    taken = C.intake_log(spark, work_dir)
    ends = taken.groupBy("topic", "partition").agg(F.min("first_offset").alias("_first"), F.max("next_offset").alias("_end"))
    start = F.col("_first") + F.floor((F.col("first_offset") - F.col("_first")) / limit) * limit
    ranges = taken.join(F.broadcast(ends), ["topic", "partition"]).withColumn("from_offset", start.cast("long"))
    until = F.greatest(F.least(F.col("from_offset") + limit, "_end"), "next_offset")
    return ranges.select("topic", "partition", "from_offset", until.alias("until_offset"), "records")


def stream_resume_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, limit: int = C.OFFSETS_PER_BATCH
) -> DataFrame:
    """Record values for the report loader, resuming from its saved positions."""
    work_dir = work_dir or new_work_path(spark, "stream-resume")
    _replay(spark, data_dir, work_dir, REPORT_GROUP, stream_start_positions(spark, data_dir), limit)
    return C.consumed_values(spark, work_dir)


def stream_progress(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Saved consumer positions after the report loader consumed the whole topic."""
    work_dir = work_dir or new_work_path(spark, "stream-progress")
    stream_resume_job(spark, data_dir, work_dir)
    return C.committed_offsets(spark, read_table(spark, data_dir, "consumer_offsets"), work_dir)


def stream_log_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed ad-log rows parsed from every ad-log record, once per position."""
    work_dir = work_dir or new_work_path(spark, "stream-log")
    C.run_available(spark, _records(spark, data_dir), work_dir, INGEST_GROUP, AD_LOG_TOPIC, parse_log=True)
    return C.consumed_log(spark, work_dir)


def stream_region_funnel(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The province and city funnel kept current from running sums."""
    work_dir = work_dir or new_work_path(spark, "stream-funnel")
    keys = ["provincename", "cityname"]
    C.run_available(spark, _records(spark, data_dir), work_dir, INGEST_GROUP, AD_LOG_TOPIC, funnel_keys=keys)
    return C.funnel_report(spark, work_dir, keys)


def stream_region_funnel_from_log(spark: SparkSession, work_dir: str) -> DataFrame:
    """The region funnel recomputed from the consumed log rows (a check of the partials)."""
    return region_funnel_report(C.consumed_log(spark, work_dir))


# Reference SQL (DuckDB) over views named ad_stream and consumer_offsets.
_POSITIONS_SQL = f"SELECT DISTINCT topic, partition, \"offset\", value FROM ad_stream WHERE topic = '{AD_LOG_TOPIC}'"

STREAM_INGEST_SQL = _POSITIONS_SQL

STREAM_INTAKE_SQL = f"""
SELECT topic, partition, first + 300 * step AS from_offset, least(first + 300 * (step + 1), final + 1) AS until_offset,
       count(*)::BIGINT AS records
FROM (SELECT *, ("offset" - first) // 300 AS step
      FROM (SELECT *, min("offset") OVER w AS first, max("offset") OVER w AS final
            FROM (SELECT DISTINCT topic, partition, "offset" FROM ({_POSITIONS_SQL}))
            WINDOW w AS (PARTITION BY topic, partition)))
GROUP BY topic, partition, first, final, step
"""

STREAM_START_POSITIONS_SQL = f"""
SELECT p.topic, p.partition, coalesce(s.next_offset, p.first_offset)::BIGINT AS start_offset,
       s.next_offset IS NOT NULL AS from_saved
FROM (SELECT topic, partition, min("offset") AS first_offset FROM ad_stream
      WHERE topic = '{AD_LOG_TOPIC}' GROUP BY topic, partition) p
LEFT JOIN (SELECT topic, partition, next_offset FROM consumer_offsets WHERE group_id = '{REPORT_GROUP}') s
USING (topic, partition)
"""

STREAM_RESUME_SQL = f"""
SELECT r.topic, r.partition, r."offset", r.value
FROM ({_POSITIONS_SQL}) r JOIN ({STREAM_START_POSITIONS_SQL}) s USING (topic, partition)
WHERE r."offset" >= s.start_offset
"""

STREAM_PROGRESS_SQL = f"""
SELECT group_id, topic, partition, max(next_offset)::BIGINT AS next_offset FROM (
  SELECT group_id, topic, partition, next_offset FROM consumer_offsets
  UNION ALL
  SELECT '{REPORT_GROUP}', topic, partition, max("offset") + 1 FROM ({STREAM_RESUME_SQL}) GROUP BY topic, partition
) GROUP BY group_id, topic, partition
"""


def _stream_log_sql() -> str:
    from adlens.sources.ad_log import LOG_INGEST_SQL

    lines = f"(SELECT topic, partition, \"offset\", value AS line FROM ({_POSITIONS_SQL}))"
    sql = LOG_INGEST_SQL.replace("SELECT line, string_split(line, ',') AS f FROM bid_log_lines",
                                 f"SELECT topic, partition, \"offset\", line, string_split(line, ',') AS f FROM {lines}")
    return sql.replace("SELECT ", "SELECT topic, partition, \"offset\", ", 1)


STREAM_LOG_INGEST_SQL = _stream_log_sql()


def _stream_region_funnel_sql() -> str:
    from adlens.operators.reports import FUNNEL_SQL_MEASURES

    return (
        f"SELECT provincename, cityname, {FUNNEL_SQL_MEASURES} FROM ({STREAM_LOG_INGEST_SQL}) "
        "GROUP BY provincename, cityname"
    )


STREAM_REGION_FUNNEL_SQL = _stream_region_funnel_sql()
