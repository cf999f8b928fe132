"""Traffic drops, running totals and airing lift on made-up views."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from hitlens.operators.baselines import airing_lift, traffic_drops, usual_views, views_until
from tests.rows import utc


def _days(spark, n):
    return spark.createDataFrame([(utc(2025, 3, 1 + i).date(),) for i in range(n)], "day date")


def test_an_outage_across_midnight_is_one_stretch(spark):
    start = utc(2025, 3, 1)
    silent = (utc(2025, 3, 2, 23, 50), utc(2025, 3, 3, 0, 10))
    times = [start + timedelta(minutes=5 * i, seconds=j) for i in range(4 * 288) for j in range(4)]
    views = spark.createDataFrame([(t,) for t in times if not silent[0] <= t < silent[1]] + [(None,)], "ts timestamp")
    rows = [tuple(r) for r in traffic_drops(views, _days(spark, 4)).withColumns({
        c: F.date_format(c, "dd HH:mm") for c in ("start_ts", "end_ts")}).collect()]
    assert rows == [("02 23:50", "03 00:10", 0, 16.0)]
    assert traffic_drops(views, _days(spark, 1)).isEmpty() and traffic_drops(views, _days(spark, 0)).isEmpty()


def test_usual_views_leave_out_the_day_itself(spark):
    rng = random.Random(5)
    for n in (2, 3, 4, 5):
        counts = [rng.choice([0, 1, 2, 5, 5, 9]) for _ in range(n)]
        views = spark.createDataFrame([(utc(2025, 3, 1 + d, 7),) for d, c in enumerate(counts) for _ in range(c)] or [(None,)], "ts timestamp")
        got = usual_views(views, _days(spark, n)).filter("bucket % 288 = 84").orderBy("bucket").collect()
        for d, row in enumerate(got):
            rest = sorted(counts[:d] + counts[d + 1:])
            assert (row.views, row.usual_views) == (counts[d], (rest[(n - 2) // 2] + rest[(n - 1) // 2]) / 2)


def test_running_totals_and_lift_equal_brute_force(spark):
    rng = random.Random(7)
    at = lambda: utc(2025, 3, 1) + timedelta(days=rng.randrange(5), hours=rng.randrange(3), seconds=rng.randrange(60), microseconds=rng.choice([0, 0, 7]))
    times = [at() for _ in range(900)]
    views = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    micros = lambda t: int(t.timestamp()) * 1_000_000 + t.microsecond
    points = sorted({micros(at()) - d for d in (0, 1) for _ in range(40)})
    got = {r.at: r.total for r in views_until(views, spark.createDataFrame([(p,) for p in points * 2], "at long")).collect()}
    assert got == {p: sum(micros(t) <= p for t in times) for p in points}

    airings = [(i, rng.choice("ab"), at().replace(microsecond=0), rng.choice([0, 30, 7200, 90_000])) for i in range(12)]
    airings += [(12, *airings[0][1:]), (13, None, airings[0][2], 5), (14, "a", None, 5), (15, "a", airings[1][2], None)]
    schedule = spark.createDataFrame(airings, "sched_seq long, title string, start_ts timestamp, dur long")
    days = [utc(2025, 3, 1 + i).date() for i in range(5)]
    aired = {(t, s.date()) for _, t, s, _ in airings if t and s}
    expected = {}
    for i, title, s, dur in airings:
        if title is None or s is None or dur is None or (s + timedelta(seconds=dur)).date() not in days:
            continue
        moves = [timedelta(days=(d - s.date()).days) for d in days if d == s.date() or (title, d) not in aired]
        count = {m: sum(s + m <= t <= s + m + timedelta(seconds=dur) for t in times) for m in moves
                 if (s + m + timedelta(seconds=dur)).date() in days}
        own = count.pop(timedelta(0))
        expected[i] = (own, len(count), sum(count.values()) / len(count) if count else None)
    rows = airing_lift(views, schedule, _days(spark, 5)).collect()
    assert {r.sched_seq: (r.requests, r.baseline_days, r.expected_requests) for r in rows} == expected
