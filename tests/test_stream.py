"""The stream consumer: start positions, restarts and saved progress."""

from __future__ import annotations

import pandas as pd

from adlens.plans import streams
from adlens.sinks.batches import BatchTable
from adlens.streaming import consumer as C


def _write_files(df: pd.DataFrame, folder, parts: int, start: int = 0) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    size = -(-len(df) // parts)
    for i in range(parts):
        chunk = df.iloc[i * size : (i + 1) * size]
        if len(chunk):
            chunk.to_parquet(folder / f"part-{start + i:03d}.parquet", index=False)


def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    records = pd.read_parquet(f"{sf001}/ad_stream.parquet").sort_values(["partition", "offset"])
    records["timestamp"] = records["timestamp"].astype("datetime64[us, UTC]")
    src = tmp_path / "src"
    work = str(tmp_path / "work")
    half = len(records) // 2
    _write_files(records.iloc[:half], src, 3)
    stream = C.table_records(spark, str(src), max_files_per_trigger=1)
    C.run_available(spark, stream, work, "g", "ad-log")
    # a restart with the second half, plus a file that delivers earlier records again
    _write_files(records.iloc[half:], src, 3, start=10)
    records.iloc[:20].to_parquet(src / "part-099.parquet", index=False)
    stream = C.table_records(spark, str(src), max_files_per_trigger=1)
    C.run_available(spark, stream, work, "g", "ad-log")
    got = C.consumed_values(spark, work)
    want = records[records.topic == "ad-log"].drop_duplicates(["topic", "partition", "offset"])
    assert got.count() == len(want)
    raw = spark.read.parquet(f"{work}/values")
    assert raw.count() == got.count()  # no position was written twice


def test_resume_positions_and_progress(spark, sf001):
    records = pd.read_parquet(f"{sf001}/ad_stream.parquet")
    saved = pd.read_parquet(f"{sf001}/consumer_offsets.parquet")
    mine = saved[(saved.group_id == "report-loader") & (saved.topic == "ad-log")]
    start = {r.partition: r.next_offset for r in mine.itertuples()}
    log = records[records.topic == "ad-log"]
    first = log.groupby("partition").offset.min().to_dict()
    starts = {p: start.get(p, first[p]) for p in first}
    positions = {r.partition: (r.start_offset, r.from_saved) for r in streams.stream_start_positions(spark, sf001).collect()}
    assert positions == {p: (starts[p], p in start) for p in first}

    expected = log[log.offset >= log.partition.map(starts)].drop_duplicates(["partition", "offset"])
    got = streams.stream_resume_job(spark, sf001)
    assert got.count() == len(expected)

    after = {(r.group_id, r.topic, r.partition): r.next_offset for r in streams.stream_progress(spark, sf001).collect()}
    want = {(r.group_id, r.topic, r.partition): r.next_offset for r in saved.itertuples()}
    for p, grp in expected.groupby("partition"):
        key = ("report-loader", "ad-log", p)
        want[key] = max(want.get(key, -1), int(grp.offset.max()) + 1)
    assert after == want


def test_stream_funnel_matches_parsed_log(spark, sf001, tmp_path):
    work = str(tmp_path / "w")
    report = streams.stream_region_funnel(spark, sf001, work)
    log_work = str(tmp_path / "log")
    streams.stream_log_ingest(spark, sf001, log_work)
    direct = {tuple(r)[:2]: tuple(r)[2:] for r in streams.stream_region_funnel_from_log(spark, log_work).collect()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in report.collect()}
    assert got.keys() == direct.keys()
    for k, v in got.items():
        for a, b in zip(v, direct[k]):
            assert a == b or (a != a and b != b) or abs(a - b) < 1e-6


def _progress(spark, work):
    saved = spark.createDataFrame([], "group_id string, topic string, partition int, next_offset bigint")
    return {(r.topic, r.partition): r.next_offset for r in C.committed_offsets(spark, saved, work).collect()}


def test_replayed_batch_is_idempotent(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/ad_stream.parquet").select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    log_records = records.filter("topic = 'ad-log'").dropDuplicates(["topic", "partition", "offset"])
    cut = log_records.selectExpr("percentile_approx(offset, 0.5)").first()[0]
    first, second = log_records.filter(f"offset < {cut}"), log_records.filter(f"offset >= {cut}")
    work = str(tmp_path / "w")
    handle = C.batch_handler(spark, work, "g", parse_log=True, funnel_keys=["provincename", "cityname"])
    handle(first, 0)
    handle(second, 1)
    progress_once = _progress(spark, work)
    handle(second, 1)  # the same batch again, as after a failure before the commit
    # and once more after a restart
    C.batch_handler(spark, work, "g", parse_log=True, funnel_keys=["provincename", "cityname"])(second, 1)
    values = spark.read.parquet(f"{work}/values")
    assert values.count() == log_records.count() == C.consumed_values(spark, work).count()
    want = log_records.groupBy("partition").agg({"offset": "max"}).collect()
    assert _progress(spark, work) == progress_once == {("ad-log", r[0]): r[1] + 1 for r in want}
    report = {tuple(r)[:2]: tuple(r)[2:] for r in C.funnel_report(spark, work, ["provincename", "cityname"]).collect()}
    direct = {tuple(r)[:2]: tuple(r)[2:] for r in streams.stream_region_funnel_from_log(spark, work).collect()}
    assert report.keys() == direct.keys()
    for k, v in report.items():
        for a, b in zip(v, direct[k]):
            assert a == b or (a != a and b != b) or abs(a - b) < 1e-6


def test_batches_keep_to_the_intake_limit(spark, sf001, tmp_path):
    records = pd.read_parquet(f"{sf001}/ad_stream.parquet")
    log = records[records.topic == "ad-log"].drop_duplicates(["partition", "offset"])
    work = str(tmp_path / "w")
    got = streams.stream_intake_log(spark, sf001, work, limit=90)
    first, last = log.groupby("partition").offset.min(), log.groupby("partition").offset.max()
    step = (log.offset - log.partition.map(first)) // 90
    want = {
        ("ad-log", p, first[p] + 90 * n, min(first[p] + 90 * (n + 1), last[p] + 1)): len(g)
        for (p, n), g in log.groupby([log.partition, step])
    }
    assert {tuple(r)[:4]: r.records for r in got.collect()} == want
    assert got.count() == len(want)
    batches = C.intake_log(spark, work).orderBy("batch_id").collect()
    assert all(b.next_offset - b.first_offset <= 90 for b in batches)
    assert len({b.batch_id for b in batches}) == step.max() + 1
    for p in first.index:  # each partition is read in order
        starts = [b.first_offset for b in batches if b.partition == p]
        assert starts == sorted(starts)


def test_each_kafka_partition_has_a_limit_of_its_own():
    assert C.kafka_source_options("ad-log", 3) == {
        "assign": '{"ad-log": [3]}', "startingOffsets": '{"ad-log": {"3": -2}}', "maxOffsetsPerTrigger": "300",
    }
    assert C.kafka_source_options("ad-log", 0, 17, 50)["startingOffsets"] == '{"ad-log": {"0": 17}}'


def test_folders_of_many_batches_are_merged(spark, tmp_path):
    path = tmp_path / "table"
    table = BatchTable(spark, str(path), merge_at=3)
    most = 0
    for batch_id in range(20):
        for _ in range(1 + batch_id % 2):  # every other batch is replayed
            table.write(spark.createDataFrame([(batch_id,)], "n int"), batch_id)
        most = max(most, len(list(path.iterdir())))
    rows = spark.read.parquet(str(path))
    assert sorted((r.n, r.batch_id) for r in rows.collect()) == [(n, n) for n in range(20)]
    assert most <= 8


def test_interleaved_files_and_an_empty_topic(spark, sf001, tmp_path):
    records = pd.read_parquet(f"{sf001}/ad_stream.parquet").sort_values(["partition", "offset"])
    records["timestamp"] = records["timestamp"].astype("datetime64[us, UTC]")
    src = tmp_path / "src"
    src.mkdir()
    records.iloc[1::2].to_parquet(src / "part-000.parquet", index=False)
    records.iloc[::2].to_parquet(src / "part-001.parquet", index=False)
    stream = C.table_records(spark, str(src), max_files_per_trigger=1)
    C.run_available(spark, stream, str(tmp_path / "work"), "g", "ad-log")
    want = records[records.topic == "ad-log"].drop_duplicates(["topic", "partition", "offset"])
    assert spark.read.parquet(str(tmp_path / "work" / "values")).count() == len(want)

    stream = C.table_records(spark, str(src))
    C.run_available(spark, stream, str(tmp_path / "none"), "g", "no-such-topic", funnel_keys=["provincename"])
    assert C.funnel_report(spark, str(tmp_path / "none"), ["provincename"]).count() == 0


def test_a_batch_keeps_odd_records_and_small_tables_take_one_file(spark, tmp_path):
    # Made-up records: values may be missing or empty, and some positions come twice.
    rows = [(None if n % 3 else "k", None if n % 5 == 0 else "x" * (n % 4), "ad-log", n % 6, n) for n in range(60)]
    rows += rows[:9] + [("k", "elsewhere", "other", 0, 1)]
    records = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset bigint")
    records.selectExpr("*", "timestamp '2026-03-07' AS timestamp").write.parquet(str(tmp_path / "src"))
    work = tmp_path / "work"
    C.run_available(spark, C.table_records(spark, str(tmp_path / "src")), str(work), "g", "ad-log")
    got = spark.read.parquet(str(work / "values")).select("topic", "partition", "offset", "value")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [(r[2], r[3], r[4], r[1]) for r in rows[:60]]
    taken = C.intake_log(spark, str(work)).select("partition", "first_offset", "next_offset", "records").collect()
    assert sorted(map(tuple, taken)) == [(p, p, p + 55, 10) for p in range(6)]
    assert _progress(spark, str(work)) == {("ad-log", p): p + 55 for p in range(6)}
    # One row per partition doesn't take a task and a file for each of them.
    assert len(list((work / "intake" / "batches=0").glob("*.parquet"))) == 1
    assert len(list((work / "progress").glob("*/*.parquet"))) == 1


def test_batches_save_only_the_positions_they_added(spark, tmp_path):
    keys = list(C._STATE_STORE)
    before = [spark.conf.get(key, None) for key in keys]
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    for n in range(3):  # the later runs start again from the saved positions, and get one more record each
        ids = spark.range(n + 1).selectExpr("'k' AS key", "'v' AS value", "'ad-log' AS topic", "0 AS partition", "id AS offset")
        ids.selectExpr("*", "timestamp '2026-03-07' AS timestamp").write.mode("append").parquet(src)
        C.run_available(spark, C.table_records(spark, src), work, "g", "ad-log")
    assert sorted(r.offset for r in spark.read.parquet(f"{work}/values").collect()) == [0, 1, 2]
    state = tmp_path / "work" / "checkpoint" / "state"
    assert list(state.glob("**/*.changelog"))
    assert [spark.conf.get(key, None) for key in keys] == before
