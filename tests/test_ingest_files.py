"""Daily files ingested one by one, as they are delivered."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitlens.plans import ingest, traffic
from hitlens.sources.sinks import write_csv_report


@pytest.fixture
def daily_files(tiny, scratch):
    """Three daily files of the log, with the late rows that each day's file brings."""
    hits = pq.read_table(f"{tiny}/hits.parquet")
    names = sorted(set(hits["src_file"].to_pylist()))[:3]
    os.mkdir(f"{scratch}/landing")
    for name in names:
        pq.write_table(hits.filter(pc.equal(hits["src_file"], name)), f"{scratch}/landing/{name}")
    return [f"{scratch}/landing/{name}" for name in names]


def test_files_in_any_order_and_twice_give_the_table_of_one_run(spark, daily_files, scratch):
    at_once = ingest.ingest_files(spark, daily_files, f"{scratch}/at-once")
    for path in [daily_files[2], daily_files[0], daily_files[1], daily_files[0]]:
        one_by_one = ingest.ingest_files(spark, [path], f"{scratch}/one-by-one")
    dates_in_several_files = (at_once.groupBy("date").agg(F.count_distinct("src_file").alias("n")).filter("n > 1").count())
    assert dates_in_several_files > 0
    assert one_by_one.count() == at_once.count() > 0
    assert one_by_one.exceptAll(at_once).isEmpty()


def test_quarantine_keeps_the_raw_row(spark, odd, scratch):
    ingest.ingest_files(spark, [f"{odd}/hits_legacy.parquet"], scratch)
    raw = spark.read.parquet(f"{odd}/hits_legacy.parquet").select("row_seq", "ua_is_bot")
    kept = ingest.read_quarantine(spark, scratch).select("row_seq", F.get_json_object("raw_row", "$.ua_is_bot").alias("kept"))
    both = kept.join(raw, "row_seq")
    assert both.count() == kept.count() > 0
    assert both.filter(~F.col("kept").eqNullSafe(F.col("ua_is_bot"))).isEmpty()


def test_jobs_read_a_folder_of_daily_files(spark, daily_files, scratch):
    total = spark.read.parquet(*daily_files).count()
    assert traffic.traffic_overview(spark, f"{scratch}/landing").first()[0] == total


def test_csv_keeps_values_exactly(spark, scratch):
    # Made-up values that a careless writer would change.
    texts = ["  padded ", 'a "quoted", text', "two\nlines", "", None, "\\"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn(
        "at", F.timestamp_micros(F.lit(1_741_000_000_123_456) + F.col("i")))
    target = write_csv_report(rows, scratch, "exact")
    back = spark.read.schema(rows.schema).csv(target, header=True, escape='"', multiLine=True, nullValue="<none>",
                                              timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    assert sorted(back.collect()) == sorted(rows.collect())
