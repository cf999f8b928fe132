"""Streaming jobs against their batch operators, with a stop and restart.

Each test writes small daily files into a landing folder in two steps and
runs the stream to completion after each step, from the same checkpoint.
"""

import os
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from hitlens.operators import sequences as S
from hitlens.operators import spikes as K
from hitlens.streaming import jobs
from hitlens.streaming.sinks import Changelog
from hitlens.streaming.sources import log_stream
from tests.rows import log_frame, utc

T0 = utc(2025, 3, 3, 12, 0)


def _daily_rows(day: int, start_seq: int, n: int):
    rows = []
    for i in range(n):
        seq = start_seq + i
        rows.append({
            "row_seq": seq, "src_file": f"data_2025-03-0{day}.parquet",
            # Late rows: every fifth row of day 2 belongs to day 1.
            "ts": T0 + timedelta(days=day - 1 - (1 if day == 2 and i % 5 == 0 else 0), minutes=i % 17),
            "event": "page_view" if i % 3 else "scroll",
            "ip": None if i % 11 == 0 else f"10.0.0.{i % 4}",
            "randPAS_user_agent_id": f"u{i % 3}", "randPAS_session_id": f"s{i % 3}",
            "page_view_order_number": None if i % 13 == 0 else (i * 7) % 5,
        })
    return rows


def _land(spark, landing, day, rows):
    staging = tempfile.mkdtemp(prefix="hitlens-test-staging-")
    log_frame(spark, rows).coalesce(1).write.parquet(f"{staging}/out")
    part = [f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet")][0]
    with open(f"{staging}/out/{part}", "rb") as src, \
            open(os.path.join(landing, f"data_2025-03-0{day}.parquet"), "wb") as dst:
        dst.write(src.read())


def _run_two_phases(spark, start):
    landing = tempfile.mkdtemp(prefix="hitlens-test-landing-")
    day1, day2 = _daily_rows(1, 1, 120), _daily_rows(2, 1000, 150)
    for day, rows in ((1, day1), (2, day2)):
        _land(spark, landing, day, rows)
        jobs.wait_for(start(log_stream(spark, landing)))
    return log_frame(spark, day1 + day2)


def test_counter_stream_equals_batch(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    batch_input = _run_two_phases(spark, lambda s: jobs.start_page_counter_anomalies(
        s, f"{out}/t", ckpt))
    streamed = sorted(jobs.read_counter_anomalies(spark, f"{out}/t").collect())
    batch = sorted(S.page_order_anomalies(batch_input).collect())
    assert streamed == batch and streamed


def test_minute_stream_equals_batch_with_late_rows(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    batch_input = _run_two_phases(spark, lambda s: jobs.start_minute_page_views(s, out, ckpt))
    streamed = sorted(Changelog(out, ["ts"]).latest(spark).collect())
    batch = sorted(K.activity_by_minute(batch_input).collect())
    assert streamed == batch


def test_alert_stream_fires_once_at_the_threshold(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()

    def start(s):
        return jobs.start_hidden_bot_alerts(s, out, ckpt, threshold=20)

    batch_input = _run_two_phases(spark, start)
    got = {r.ip: (r.alert_row_seq, r.requests) for r in jobs.read_alerts(spark, out).collect()}
    want = {}
    counts = {}
    for r in sorted(batch_input.collect(), key=lambda r: r.row_seq):
        if r.ip is None:
            continue
        counts[r.ip] = counts.get(r.ip, 0) + 1
        if counts[r.ip] == 21:
            want[r.ip] = r.row_seq
    assert {ip: seq for ip, (seq, _) in got.items()} == want
    assert {ip: n for ip, (_, n) in got.items()} == {ip: counts[ip] for ip in want}
    written = [r.ip for r in spark.read.parquet(f"{out}/alerts").collect()]
    assert sorted(written) == sorted(want)


def test_alert_stream_calls_no_python_for_each_address(spark, scratch):
    log_frame(spark, _daily_rows(1, 1, 120)).write.parquet(f"{scratch}/landing/1")
    queries = jobs.start_hidden_bot_alerts(log_stream(spark, f"{scratch}/landing", max_files_per_trigger=None),
                                           f"{scratch}/out", f"{scratch}/ckpt", threshold=20)
    jobs.wait_for(queries)
    assert {o["operatorName"] for q in queries for o in q.lastProgress["stateOperators"]} == {"stateStoreSave"}
    assert jobs.read_alerts(spark, f"{scratch}/out").count() == 4


def test_ingest_stream_writes_each_row_once(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    landing_legacy = tempfile.mkdtemp(prefix="hitlens-test-landing-")
    legacy = spark.createDataFrame(
        [(5000 + i, "data_2025-03-01.parquet", t, "page_view", "10.0.0.9", b, "u", "s", 1, 1, 0, 0)
         for i, (t, b) in enumerate([("2025-03-01T10:00:00", "0.0"), ("", "1"), (None, "NaN"),
                                     ("2025-03-01T10:00:05", "2")])],
        "row_seq long, src_file string, ts string, event string, ip string, ua_is_bot string, "
        "randPAS_user_agent_id string, randPASS_session_id string, page_view_order_number long, "
        "ua_is_pc tinyint, ua_is_mobile tinyint, ua_is_tablet tinyint")
    staging = tempfile.mkdtemp(prefix="hitlens-test-staging-")
    legacy.coalesce(1).write.parquet(f"{staging}/out")
    part = [f for f in os.listdir(f"{staging}/out") if f.endswith(".parquet")][0]
    with open(f"{staging}/out/{part}", "rb") as src, \
            open(os.path.join(landing_legacy, "data_2025-03-01.parquet"), "wb") as dst:
        dst.write(src.read())

    def start(current):
        return jobs.start_log_ingest(
            current.withColumn("ts_text", F.col("ts").cast("string")),
            log_stream(spark, landing_legacy, "legacy", keep_ts_text=True), out, ckpt)

    current = _run_two_phases(spark, start)
    log = spark.read.parquet(f"{out}/log")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert log.count() == current.count() + 2 and quarantine.count() == 2
    assert log.select("row_seq").distinct().count() == log.count()
    legacy_rows = {r.row_seq: (r.ua_is_bot, r.ua_is_pc) for r in log.filter("row_seq >= 5000").collect()}
    assert legacy_rows == {5000: (0, True), 5003: (2, True)}


def test_spike_stream_equals_batch_local_maxima(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    schedule = spark.createDataFrame(
        [(1, T0, 3600, "match", "Футбол", 1), (2, T0 + timedelta(days=1), 600, "later", None, 2)],
        "sched_seq long, start_ts timestamp, dur long, title string, event_type string, "
        "channel_id long")
    from hitlens.sources.schedule import with_end_times
    sched = with_end_times(schedule)
    batch_input = _run_two_phases(spark, lambda s: jobs.start_spike_matches(
        s, sched, out, ckpt, order=2))
    streamed = sorted(Changelog(f"{out}/spikes", ["ts"]).last_batch(spark).collect())
    series = K.local_maxima(K.activity_by_minute(batch_input), 2)
    batch = sorted(K.match_schedule(series.filter("local_max IS NOT NULL"), sched)
                   .select("ts", "requests", "matched_shows").collect())
    assert streamed == batch and streamed


def test_minute_stream_with_generous_lateness_equals_batch(spark):
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    batch_input = _run_two_phases(spark, lambda s: jobs.start_minute_page_views(
        s, out, ckpt, lateness="3 days"))
    streamed = sorted(Changelog(out, ["ts"]).latest(spark).collect())
    assert streamed == sorted(K.activity_by_minute(batch_input).collect())


def test_outputs_read_as_empty_before_the_first_batch(spark):
    from pyspark.sql import types as T
    empty = tempfile.mkdtemp()
    assert jobs.read_counter_anomalies(spark, empty).count() == 0
    assert jobs.read_alerts(spark, empty).count() == 0
    schema = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("requests", T.LongType())])
    assert Changelog(empty, ["ts"], schema).latest(spark).count() == 0


def test_bucket_stream_equals_batch_apart_from_distinct_estimate(spark):
    from hitlens.operators.outliers import interval_features
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    batch_input = _run_two_phases(spark, lambda s: jobs.start_interval_features(s, out, ckpt))
    streamed = {r.time_interval: r for r in Changelog(out, ["time_interval"]).latest(spark).collect()}
    exact = {r.time_interval: r for r in interval_features(batch_input).collect()}
    assert streamed.keys() == exact.keys()
    for key, row in exact.items():
        got = streamed[key]
        assert (got.requests, got.bot_count, got.human_count) == (row.requests, row.bot_count, row.human_count)
        assert abs(got.unique_ips - row.unique_ips) <= max(0.2 * row.unique_ips, 2)


def test_scoring_stream_uses_the_batch_fitted_forest(spark):
    from hitlens.operators.iforest import IsolationForest
    from hitlens.operators.outliers import interval_features
    history = interval_features(log_frame(spark, _daily_rows(1, 1, 120) + _daily_rows(2, 1000, 150)))
    model = IsolationForest(trees=20, seed=1).fit(history, "time_interval")
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    _run_two_phases(spark, lambda s: jobs.start_isolation_scoring(s, model, out, ckpt))
    rows = Changelog(out, ["time_interval"]).latest(spark).collect()
    assert rows and all(0 < r.score <= 1 for r in rows)
    assert all(r.is_anomaly == (r.score > model.threshold) for r in rows)
