"""Distributed operators against short brute-force versions."""

import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitlens.operators import sequences as S
from hitlens.operators import spikes as K
from hitlens.sources.schedule import with_end_times

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = datetime(2025, 3, 3, 12, 0)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 6)), min_size=1, max_size=40),
       st.integers(0, 3))
def test_ordered_steps_match_brute_force(spark, rows, chunk_bits):
    data = [(g, i * 3 + 1, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, seq long, v long")
    got = {r.seq: (r.event_index, r.previous_value)
           for r in S.ordered_steps(df, ["g"], "seq", "v", chunk_bits).collect()}
    want, last, count = {}, {}, {}
    for g, seq, v in sorted(data, key=lambda r: r[1]):
        want[seq] = (count.get(g, 0), last.get(g))
        count[g] = count.get(g, 0) + 1
        last[g] = v
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 1000)), min_size=1, max_size=40),
       st.integers(0, 3))
def test_running_max_before_matches_brute_force(spark, values, chunk_bits):
    data = [(i * 2 + 5, None if v is None else T0 + timedelta(seconds=v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "seq long, ts timestamp")
    got = {r.seq: r.best for r in S.running_max_before(df, "seq", "ts", "best", chunk_bits).collect()}
    best, want = None, {}
    for seq, ts in data:
        want[seq] = best
        if ts is not None:
            best = ts if best is None else max(best, ts)
    assert got == want


@SETTINGS
@given(st.lists(st.integers(1, 20), min_size=1, max_size=30), st.integers(1, 4))
def test_local_maxima_match_brute_force(spark, counts, order):
    df = spark.createDataFrame([(T0 + timedelta(minutes=i), c) for i, c in enumerate(counts)],
                               "ts timestamp, requests long")
    got = [r.local_max for r in K.local_maxima(df, order).orderBy("ts").collect()]
    want = []
    for i, c in enumerate(counts):
        before, after = counts[max(0, i - order):i], counts[i + 1:i + 1 + order]
        want.append(c if before and after and c > max(before) and c > max(after) else None)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 7200), st.sampled_from(["a", "b", None])),
                min_size=0, max_size=40),
       st.lists(st.tuples(st.integers(0, 7000), st.integers(0, 1800)), min_size=1, max_size=6))
def test_airing_traffic_matches_brute_force(spark, views, airings):
    v = spark.createDataFrame([(T0 + timedelta(seconds=s, microseconds=7), ip) for s, ip in views],
                              "ts timestamp, ip string")
    sched = with_end_times(spark.createDataFrame(
        [(i + 1, T0 + timedelta(seconds=s), d, f"t{i}", "x", 1) for i, (s, d) in enumerate(airings)],
        "sched_seq long, start_ts timestamp, dur long, title string, event_type string, channel_id long"))
    got = {r.sched_seq: (r.requests, r.unique_ips) for r in K.airing_traffic(v, sched).collect()}
    want = {}
    for i, (s, d) in enumerate(airings):
        inside = [(sec, ip) for sec, ip in views if s <= sec + 7e-6 <= s + d]
        want[i + 1] = (len(inside), len({ip for _, ip in inside if ip is not None}))
    assert got == want


def test_airings_do_not_meet_each_address(spark):
    views = spark.createDataFrame([(T0, "a")], "ts timestamp, ip string")
    sched = with_end_times(spark.createDataFrame(
        [(1, T0, 60, "t", "x", 1)],
        "sched_seq long, start_ts timestamp, dur long, title string, event_type string, channel_id long"))
    plan = K.airing_traffic(views, sched)._jdf.queryExecution().executedPlan().toString()
    grouped = re.findall(r"keys=\[([^\]]*)\]", plan)
    assert any("ip#" in keys for keys in grouped)
    assert not any("ip#" in keys and "sched_seq#" in keys for keys in grouped)


def test_hot_session_is_not_one_window_partition(spark):
    df = spark.range(0, 5000).select(F.lit("u").alias("randPAS_user_agent_id"),
                                     F.lit("s").alias("randPAS_session_id"),
                                     F.col("id").alias("row_seq"),
                                     (F.col("id") % 7).alias("page_view_order_number"))
    plan = S.page_order_anomalies(df, chunk_bits=10)._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" in plan
    assert S.page_order_anomalies(df, chunk_bits=10).count() == \
        S.page_order_anomalies(df, chunk_bits=40).count()


def test_small_sessions_stay_whole_across_chunks(spark):
    df = spark.range(0, 4000).selectExpr("'u' AS randPAS_user_agent_id", "concat('s', id % 50) AS randPAS_session_id",
                                         "id * 1000 AS row_seq", "id % 7 AS page_view_order_number")
    plan = S.page_order_anomalies(df, chunk_bits=10)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and plan.count("Join ") == 1


def test_rows_that_share_a_fingerprint_are_compared(spark):
    from hitlens.operators.prepare import dedup_events
    df = spark.createDataFrame([(i, i % 7, "x" * (i % 3)) for i in range(60)], "row_seq long, a long, b string")
    for fingerprint in (F.xxhash64, lambda *c: c[0] % 2):
        got = dedup_events(df, ["a", "b"], fingerprint=fingerprint).collect()
        assert sorted(map(tuple, got)) == [(i, i % 7, "x" * (i % 3)) for i in range(21)]


def test_bots_per_hour_match_row_flags(spark):
    from datetime import datetime
    from hitlens.operators import bots as B
    rows = [(i, None if i % 17 == 0 else datetime(2025, 3, 3, i % 5), None if i % 11 == 0 else f"ip{i * i % 9}", i % 4 == 0,
             "SomeBot" if i % 6 == 0 else "Mozilla") for i in range(300)]
    df = spark.createDataFrame(rows, "row_seq long, ts timestamp, ip string, bot boolean, ua_header string") \
        .selectExpr("row_seq", "ts", "ip", "CAST(bot AS int) AS ua_is_bot", "ua_header")
    want = {}
    for r in B.detect_hidden_bots(df, 40).filter("ts is not null").collect():
        n = want.setdefault(r.ts.hour, [0, 0, 0, 0])
        for k, true in enumerate((True, not r.is_bot, r.declared, r.is_hidden_bot)):
            n[k] += true
    assert {r[0]: list(r[1:]) for r in B.hourly_bot_activity(df, 40).collect()} == want


def test_salted_join_of_hot_keys_equals_plain_join(spark):
    from hitlens.operators.common import join_key_aggregate
    rows = spark.range(0, 3000).select(
        F.col("id").alias("row_seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"))
    per_key = rows.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    for how in ("inner", "left"):
        plain = sorted(rows.join(per_key, "key", how).select("row_seq", "key", "n").collect())
        salted = join_key_aggregate(rows, per_key, "key", "n", how, part_rows=100)
        assert sorted(salted.select("row_seq", "key", "n").collect()) == plain
    nulls_kept = join_key_aggregate(rows, per_key, "key", "n", "left", part_rows=100)
    assert nulls_kept.filter(F.col("key").isNull()).count() == rows.filter(F.col("key").isNull()).count() > 0


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 2)),
                          st.one_of(st.none(), st.lists(st.sampled_from(["x", "y"]), max_size=2))),
                min_size=1, max_size=30))
def test_dedup_keeps_the_first_of_each_equal_set(spark, rows):
    from hitlens.operators.prepare import dedup_events
    data = [(i + 1, f"f{i % 3}", ip, bot, authors) for i, (ip, bot, authors) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_seq long, src_file string, ip string, ua_is_bot int, "
                                     "content_author_ids array<string>")
    got = sorted(tuple(r) for r in dedup_events(df, ["ip", "ua_is_bot", "content_author_ids"])
                 .select("row_seq", "src_file").collect())
    seen, want = set(), []
    for seq, src, ip, bot, authors in data:
        key = (ip, bot, None if authors is None else tuple(authors))
        if key not in seen:
            seen.add(key)
            want.append((seq, src))
    assert got == sorted(want)
    twice = dedup_events(dedup_events(df, ["ip", "ua_is_bot", "content_author_ids"]),
                         ["ip", "ua_is_bot", "content_author_ids"])
    assert twice.count() == len(want)
