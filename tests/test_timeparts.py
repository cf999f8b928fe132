"""UTC calendar parts and buckets against Python's datetime, in a non-UTC session."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitlens.functions.timeparts import (floor_time, parse_utc_text, utc_date, utc_hour,
                                         utc_minute_of_hour)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(-2 * 10**15, 3 * 10**15), min_size=1, max_size=30),
       st.sampled_from([60, 300, 420, 3600]))
def test_parts_and_buckets_are_utc_whatever_the_session_zone(spark, micros, seconds):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        df = spark.createDataFrame([(m,) for m in micros], "us long") \
            .withColumn("ts", F.timestamp_micros("us"))
        rows = df.select("us", utc_date("ts").alias("d"), utc_hour("ts").alias("h"),
                         utc_minute_of_hour("ts").alias("m"),
                         F.unix_micros(floor_time("ts", seconds)).alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for r in rows:
        t = EPOCH + timedelta(microseconds=r.us)
        assert (r.d, r.h, r.m) == (t.date(), t.hour, t.minute)
        width = seconds * 1_000_000
        assert r.b == r.us - (r.us % width)


def test_legacy_text_is_read_as_utc(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2025-03-03T00:02:43",), ("",), ("junk",), (None,)], "t string") \
            .select(F.unix_micros(parse_utc_text("t")).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int((datetime(2025, 3, 3, 0, 2, 43, tzinfo=timezone.utc) - EPOCH).total_seconds()) * 10**6
    assert [r.us for r in rows] == [expected, None, None, None]
