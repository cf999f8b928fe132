"""Heavy days, bursts and device switches on hand-made rows, and on the log against brute force."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from hitlens.operators import patterns as P
from hitlens.plans import patterns as jobs
from hitlens.plans.tables import whole_log
from tests.rows import log_frame, utc

START = datetime(2025, 3, 3, 12, 0)


def test_bursts_cross_minutes_and_exclude_their_end(spark):
    rows = [("a", START + timedelta(seconds=s)) for s in (0, 30, 59.9, 60)] + [("a", None), ("b", None), (None, START)]
    rows += [("c", START + timedelta(seconds=s)) for s in (59, 59, 61, 300, 301, 302)]
    got = {r.ip: tuple(r)[1:] for r in P.burst_rates(spark.createDataFrame(rows, "ip string, ts timestamp")).collect()}
    assert {k: v[:2] for k, v in got.items()} == {"a": (5, 3), "b": (1, 0), "c": (6, 3)}
    assert got["b"][2] is None and got["c"][2] - got["a"][2] == timedelta(seconds=59)


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_device_switches(spark, stretch):
    pc, mobile, unknown, both = (True, False, None), (None, True, False), (None, None, None), (True, True, False)
    rows = [(i, "s", *f) for i, f in enumerate([pc, unknown, pc, mobile, both, pc])]
    rows += [(10, "t", *pc), (11, "t", *pc), (12, None, *pc), (13, None, *mobile)]
    df = spark.createDataFrame(rows, "row_seq long, randPAS_session_id string, ua_is_pc boolean, ua_is_mobile boolean, ua_is_tablet boolean")
    assert [tuple(r) for r in P.device_switches(df, stretch_rows=stretch).collect()] == [("s", 2)]


def test_heavy_days(spark):
    rows = [("d1", "x", True)] * 3 + [("d2", "x", True)] * 4 + [("d1", "y", False)] * 3 + [("d1", "z", False)] * 2 + [(None, "x", True)] * 5
    got = P.daily_heavy_hitters(spark.createDataFrame(rows, "date string, ip string, is_bot boolean"), threshold=2)
    assert sorted(map(tuple, got.select("date", "ip", "is_bot", "requests", "heavy_days").collect())) == [
        ("d1", "x", True, 3, 2), ("d1", "y", False, 3, 1), ("d2", "x", True, 4, 2)]


def test_bursts_of_the_log(spark, odd):
    times = defaultdict(list)
    for r in whole_log(spark, odd, ["ip", "ts"]).collect():
        if r.ip is not None:
            times[r.ip].append(r.ts)
    got = {r.ip: r.peak_requests for r in jobs.ip_burst_rates(spark, odd).collect()}
    assert set(got) == set(times)
    for ip, all_of in list(times.items())[:300]:
        known = sorted(t for t in all_of if t)
        assert got[ip] == max((sum(t <= x < t + timedelta(seconds=60) for x in known) for t in known), default=0)


def test_reports(spark, tiny, scratch):
    series = jobs.minute_activity_report(spark, tiny, scratch)
    assert spark.read.csv(f"{scratch}/minute_activity", header=True).count() == series.count() > 0
    hour = jobs.hour_activity_report(spark, tiny, "2025-03-04", 3, threshold=0, out_dir=scratch)
    heavy = sum(r.requests for r in hour.filter("is_heavy").collect())
    assert spark.read.csv(f"{scratch}/heavy_rows", header=True, multiLine=True, escape='"').count() == heavy > 0
    with pytest.raises(ValueError):
        jobs.hour_activity_report(spark, tiny, "2025-03-04", 24)


def test_a_heavy_address_is_reviewed_with_all_its_rows(spark, scratch):
    rows = [{"ts": utc(2025, 3, 4, 3, i % 60), "ip": ip, "ua_is_bot": bot} for ip, bot, n in (("a", 0, 5), ("a", 1, 2), ("b", 0, 2)) for i in range(n)]
    log_frame(spark, rows).write.parquet(f"{scratch}/hits.parquet")
    got = jobs.hour_activity_report(spark, scratch, threshold=3, out_dir=f"{scratch}/out")
    assert {(r.ip, r.is_bot, r.requests, r.is_heavy) for r in got.collect()} == {("a", False, 5, True), ("a", True, 2, False), ("b", False, 2, False)}
    assert [r.ip for r in spark.read.csv(f"{scratch}/out/heavy_rows", header=True).collect()] == ["a"] * 7


def test_rows_that_differ_in_fractional_bot_text_are_no_copies(spark):
    from hitlens.operators.prepare import dedup_events

    rows = spark.createDataFrame([(1, "a", None, 0.5), (2, "a", None, 0.7), (3, "a", None, 0.5)],
                                 "row_seq long, ip string, ua_is_bot int, ua_is_bot_value double")
    assert sorted(r.row_seq for r in dedup_events(rows).collect()) == [1, 2]
