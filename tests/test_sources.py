"""Readers and writers: daily files of both layouts, the schedule CSV, CSV reports,
and ingestion with quarantine and reruns."""

import glob
import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F


from hitlens.plans.ingest import ingest_files
from hitlens.sources.log import LogTables, read_daily_files
from hitlens.sources.schedule import read_schedule
from hitlens.sources.sinks import write_csv_report
from tests.rows import log_frame, utc


def _single_file(df, path):
    staging = tempfile.mkdtemp(prefix="hitlens-test-staging-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    shutil.copy(glob.glob(f"{staging}/out/part-*.parquet")[0], path)


def test_daily_files_skip_corrupt_and_align_layouts(spark, sf001, scratch):
    tables = LogTables.in_folder(sf001)
    current = spark.read.parquet(tables.hits).limit(50)
    legacy = spark.read.parquet(tables.hits_legacy).limit(30)
    _single_file(current, f"{scratch}/data_2025-03-05.parquet")
    _single_file(legacy.drop("ua_is_bot"), f"{scratch}/data_2025-03-03.parquet")
    # A made-up unreadable file: Parquet magic bytes around junk.
    Path(scratch, "data_2025-03-04.parquet").write_bytes(b"PAR1 not really parquet PAR1")
    df = read_daily_files(spark, scratch)
    assert df.count() == 80
    assert df.filter(F.col("src_file").startswith("data_2025-03-03")).select("ua_is_bot").distinct().collect()[0][0] is None
    assert "randPAS_session_id" in df.columns and "randPASS_session_id" not in df.columns


def test_daily_files_fail_when_nothing_is_readable(spark, scratch):
    # A made-up unreadable file: junk bytes under a daily-file name.
    Path(scratch, "data_2025-03-04.parquet").write_bytes(b"junk")
    with pytest.raises(Exception):
        read_daily_files(spark, scratch, fallback_pattern=None).count()


def test_schedule_csv_keeps_quotes_and_file_order(spark, scratch):
    path = os.path.join(scratch, "schedule.csv")
    Path(path).write_text(
        'start_ts,dur,title,event_type,channel_id\n'
        '2025-03-03 10:00:00,3600,"Футбол. «A» — «B», финал",Футбол,1\n'
        '2025-03-03 09:00:00,60,"He said ""live""",,2\n'
        ',60,missing start,Теннис,3\n', encoding="utf-8")
    rows = read_schedule(spark, path).orderBy("sched_seq").collect()
    assert [r.sched_seq for r in rows] == [1, 2, 3]
    assert rows[0].title == "Футбол. «A» — «B», финал"
    assert rows[1].title == 'He said "live"' and rows[1].event_type is None
    assert rows[0].end_ts.replace(tzinfo=None) == utc(2025, 3, 3, 11, 0).replace(tzinfo=None)
    assert rows[2].end_ts is None


def test_csv_report_round_trip_with_nested_values(spark, scratch):
    df = log_frame(spark, [{"ts": utc(2025, 3, 3, 1), "content_author_ids": ["a", "b"], "url": "/x,y"}])
    target = write_csv_report(df.select("row_seq", "url", "content_author_ids"), scratch, "report", "20250101_000000")
    assert target.endswith("report_20250101_000000")
    back = spark.read.option("header", "true").option("escape", '"').csv(target).first()
    assert back.url == "/x,y" and back.content_author_ids == '["a","b"]'
    assert write_csv_report(df.filter("false"), scratch, "empty", skip_empty=True) is None


def test_ingest_quarantines_unreadable_times_and_reruns_cleanly(spark, sf001, scratch):
    tables = LogTables.in_folder(sf001)
    total = spark.read.parquet(tables.hits).count() + spark.read.parquet(tables.hits_legacy).count()
    first = ingest_files(spark, [tables.hits, tables.hits_legacy], scratch).count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert first + quarantined == total and quarantined > 0
    again = ingest_files(spark, [tables.hits, tables.hits_legacy], scratch)
    assert again.count() == first
    assert again.select("row_seq").distinct().count() == first


def test_fractional_legacy_bot_text_counts_for_the_rules(spark, scratch):
    from hitlens.operators.bots import detect_hidden_bots
    from hitlens.operators.prepare import drop_declared_bots
    from hitlens.sources.log import read_log
    current = log_frame(spark, [{"row_seq": 1, "ts": utc(2025, 3, 5, 1), "ip": "a", "ua_is_bot": 0}])
    current.write.parquet(f"{scratch}/hits.parquet")
    legacy = spark.createDataFrame(
        [(10, "data_2025-03-03.parquet", "2025-03-03T01:00:00", "a", v)
         for v in ("0.5", "1.0", "-0.5", "NaN")],
        "row_seq long, src_file string, ts string, ip string, ua_is_bot string")
    legacy.withColumn("row_seq", legacy.row_seq + F.monotonically_increasing_id()) \
        .withColumn("randPASS_session_id", F.lit("s")).write.parquet(f"{scratch}/hits_legacy.parquet")
    log = read_log(spark, f"{scratch}/hits.parquet", f"{scratch}/hits_legacy.parquet",
                   ["row_seq", "ts", "ip", "ua_header", "ua_is_bot"])
    by_value = {r.ua_is_bot_value: r for r in detect_hidden_bots(log).collect() if r.row_seq >= 10}
    assert by_value[0.5].declared and by_value[1.0].declared
    assert not by_value[-0.5].declared and not by_value[None].declared
    assert by_value[0.5].ua_is_bot is None and by_value[1.0].ua_is_bot == 1
    kept = {r.ua_is_bot_value for r in drop_declared_bots(log).collect() if r.row_seq >= 10}
    assert 1.0 not in kept and 0.5 in kept


def test_ingest_a_landing_folder_of_both_layouts(spark, sf001, scratch):
    from hitlens.plans.ingest import ingest_daily_folder, read_quarantine
    tables = LogTables.in_folder(sf001)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _single_file(spark.read.parquet(tables.hits).limit(40), f"{landing}/data_2025-03-05.parquet")
    _single_file(spark.read.parquet(tables.hits_legacy).limit(25), f"{landing}/data_2025-03-03.parquet")
    # A made-up unreadable file: junk bytes under a daily-file name.
    Path(landing, "data_2025-03-04.parquet").write_bytes(b"junk")
    log = ingest_daily_folder(spark, landing, os.path.join(scratch, "out"))
    quarantine = read_quarantine(spark, os.path.join(scratch, "out"))
    assert log.count() + quarantine.count() == 65
    assert "ts_text" in quarantine.columns
    assert set(log.columns) >= {"date", "randPAS_session_id", "ua_header"}
