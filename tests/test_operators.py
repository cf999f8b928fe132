"""Hand-made cases for the semantics each operator must get right."""

from datetime import timedelta

from pyspark.sql import functions as F

from hitlens.functions.flags import declared_exactly_one, declared_nonzero, declared_positive
from hitlens.operators import activity as A
from hitlens.operators import bots as B
from hitlens.operators import completeness as N
from hitlens.operators import devices as D
from hitlens.operators import outliers as I
from hitlens.operators import sequences as S
from hitlens.operators import spikes as K
from hitlens.operators.prepare import dedup_events, drop_declared_bots
from hitlens.sources.schedule import with_end_times
from tests.rows import log_frame, utc

T0 = utc(2025, 3, 3, 12, 0)


def test_bot_rules_on_null_zero_one_two_minus_one(spark):
    df = log_frame(spark, [{"ua_is_bot": v} for v in (None, 0, 1, 2, -1)])
    got = df.orderBy("row_seq").select(declared_positive().alias("p"),
                                       declared_nonzero().alias("n")).collect()
    assert [r.p for r in got] == [False, False, True, True, False]
    assert [r.n for r in got] == [False, False, True, True, True]
    kept = drop_declared_bots(df).orderBy("row_seq").select("ua_is_bot").collect()
    assert [r.ua_is_bot for r in kept] == [None, 0, 2, -1]


def test_text_bot_values_read_as_numbers(spark):
    df = spark.createDataFrame([(v,) for v in ("0", "1", "0.0", "NaN", "", None, "2", "-1")],
                               "ua_is_bot string")
    got = df.select(declared_positive().alias("p"), declared_nonzero().alias("n"),
                    declared_exactly_one().alias("one")).collect()
    assert [r.p for r in got] == [False, True, False, False, False, False, True, False]
    assert [r.n for r in got] == [False, True, False, False, False, False, True, True]
    assert [r.one for r in got] == [False, True, False, False, False, False, False, False]


def test_dedup_keeps_lowest_row_seq_and_compares_lists(spark):
    row = {"ts": T0, "ip": "a", "content_author_ids": ["x", "y"]}
    df = log_frame(spark, [row, dict(row, content_author_ids=["y", "x"]), row, dict(row, ip=None)])
    kept = sorted(r.row_seq for r in dedup_events(df).collect())
    assert kept == [1, 2, 4]
    assert dedup_events(dedup_events(df)).count() == 3


def test_interval_features_count_null_ips_only_in_bot_mix(spark):
    df = log_frame(spark, [{"ts": T0, "ip": "a", "ua_is_bot": 0},
                           {"ts": T0, "ip": "a", "ua_is_bot": 0},
                           {"ts": T0, "ip": None, "ua_is_bot": 0}])
    row = I.interval_features(df).first()
    assert (row.requests, row.unique_ips, row.human_count, row.bot_count) == (2, 1, 3, 0)


def test_buckets_align_to_the_epoch(spark):
    df = log_frame(spark, [{"ts": utc(2024, 1, 1, 0, 3), "ip": "a"}])
    row = I.interval_features(df, minutes=7).first()
    assert row.time_interval.replace(tzinfo=None) == utc(2024, 1, 1, 0, 1).replace(tzinfo=None)


def _series(spark, counts):
    return spark.createDataFrame(
        [(T0 + timedelta(minutes=i), c) for i, c in enumerate(counts)], "ts timestamp, requests long")


def test_local_maxima_are_strict_and_skip_the_ends(spark):
    got = K.local_maxima(_series(spark, [9, 1, 5, 1, 4, 4, 1, 9]), order=1).orderBy("ts").collect()
    assert [r.local_max for r in got] == [None, None, 5, None, None, None, None, None]


def test_top_peaks_ignore_or_use_local_maxima(spark):
    series = K.local_maxima(_series(spark, [1, 9, 8, 1, 5, 1]), order=1)
    assert [r.requests for r in K.top_peaks(series, 2).collect()] == [9, 8]
    assert [r.requests for r in K.top_peaks(series, 2, local_only=True).collect()] == [9, 5]


def _schedule(spark, rows):
    df = spark.createDataFrame(rows, "sched_seq long, start_ts timestamp, dur long, title string, "
                                     "event_type string, channel_id long")
    return with_end_times(df)


def test_airings_ending_and_starting_at_a_peak_both_match(spark):
    peaks = spark.createDataFrame([(T0, 10, None)], "ts timestamp, requests long, local_max long")
    sched = _schedule(spark, [(2, T0, 600, "late", "Футбол", 1),
                              (1, T0 - timedelta(seconds=600), 600, "early", None, 2),
                              (3, None, 600, "nowhere", "Футбол", 3)])
    shows = K.match_schedule(peaks, sched).first().matched_shows
    assert [s.title for s in shows] == ["early", "late"]


def test_verdicts_explained_unexplained_no_match(spark):
    later, latest = T0 + timedelta(hours=5), T0 + timedelta(hours=10)
    peaks = spark.createDataFrame([(T0, 3, None), (later, 2, None), (latest, 1, None)],
                                  "ts timestamp, requests long, local_max long")
    sched = _schedule(spark, [(1, T0, 60, "match", "Футбол", 1),
                              (2, later, 60, "other", None, 1),
                              (3, later, 60, "other2", "Прочее", 2)])
    popular = K.popular_program_types(sched)
    got = {r.requests: (r.verdict, r.title) for r in K.explain_peaks(peaks, sched, popular).collect()}
    assert got == {3: ("explained", "match"), 2: ("unexplained", None), 1: ("no_match", None)}


def test_busy_address_threshold_is_strict(spark):
    rows = [{"ip": "a", "ua_is_bot": 0}] * 100 + [{"ip": "b", "ua_is_bot": 0}] * 101
    flagged = B.detect_hidden_bots(log_frame(spark, rows))
    got = {r.ip: r.h for r in flagged.groupBy("ip").agg(F.bool_or("is_hidden_bot").alias("h")).collect()}
    assert got == {"a": False, "b": True}


def test_agent_words_any_case_and_null_is_not_suspicious(spark):
    df = log_frame(spark, [{"ua_header": "Site-CRAWLER"}, {"ua_header": "Mozilla/5.0"},
                           {"ua_header": None}, {"ua_header": "roBOT"}])
    got = B.flag_suspicious_agents(df).orderBy("row_seq").collect()
    assert [r.suspicious_ua for r in got] == [True, False, False, True]


def test_night_runs_to_the_end_of_hour_seven(spark):
    df = A.with_activity_columns(log_frame(spark, [{"ts": utc(2025, 3, 3, 7, 59, 59)},
                                                   {"ts": utc(2025, 3, 3, 8, 0, 0)}]))
    assert [r.row_seq for r in A.night_slice(df).collect()] == [1]


def test_heavy_hitters_split_by_bot_flag(spark):
    rows = [{"ip": "a", "ua_is_bot": 1, "ts": T0}] * 60 + [{"ip": "a", "ua_is_bot": 0, "ts": T0}] * 60
    df = A.with_activity_columns(log_frame(spark, rows))
    assert A.heavy_hitters(df).count() == 0


def test_empty_slice_gives_zeros_and_null_ratios(spark):
    df = A.with_activity_columns(log_frame(spark, [{"ts": T0, "ip": "a"}]))
    row = A.hour_summary(df, "2025-03-04", 3).first()
    assert (row.requests, row.unique_ips, row.bots, row.bot_share, row.requests_per_ip) == (0, 0, 0, None, None)


def test_top_ips_break_ties_by_address(spark):
    df = log_frame(spark, [{"ip": "b"}, {"ip": "a"}])
    assert [r.ip for r in A.top_ips(df, 1).collect()] == ["a"]


def test_counter_skip_and_reset(spark):
    rows = [{"randPAS_user_agent_id": "u", "randPAS_session_id": "s", "page_view_order_number": c}
            for c in (1, 2, 2, 4, 1)]
    got = S.page_order_anomalies(log_frame(spark, rows)).orderBy("row_seq").collect()
    assert [(r.event_index, r.delta, r.anomaly_type) for r in got] == [(3, 2, "skip"), (4, -3, "reset")]


def test_two_pc_hits_differ_between_rules(spark):
    df = log_frame(spark, [{"randPAS_session_id": "s", "ua_is_pc": True}] * 2)
    total = D.flag_multi_device_sessions(df, "flag_total").select("is_multi_device_session").distinct()
    types = D.flag_multi_device_sessions(df, "distinct_types").select("is_multi_device_session").distinct()
    assert [r[0] for r in total.collect()] == [True]
    assert [r[0] for r in types.collect()] == [False]


def test_null_device_only_without_filling(spark):
    df = log_frame(spark, [{"randPAS_session_id": "s"}])
    filled = {r.device: r.sessions for r in D.device_proportions(df).collect()}
    raw = {r.device: r.sessions for r in D.device_proportions(df, nulls_as_false=False).collect()}
    assert filled["Null-Device"] == 0 and raw["Null-Device"] == 1


def test_empty_string_counts_as_content_evidence(spark):
    df = log_frame(spark, [{"url": ""}, {}])
    assert [r.row_seq for r in N.missing_node_ids(df).collect()] == [1]


def test_popular_types_exact_text_and_first_listing_wins_ties(spark):
    rows = [(1, "Теннис"), (2, "Футбол"), (3, "Футбол "), (4, "Теннис"), (5, "Футбол"),
            (6, "Прочее"), (7, "Прочее"), (8, "Прочее"), (9, None), (10, None), (11, None)]
    sched = _schedule(spark, [(seq, T0, 60, f"t{seq}", kind, 1) for seq, kind in rows])
    got = [(r.event_type, r.programs) for r in K.popular_program_types(sched, top_k=2).collect()]
    assert got == [("Теннис", 2), ("Футбол", 2)]


def test_top_bots_total_counts_all_rows_but_times_only_bot_rows(spark):
    rows = ([{"ip": "a", "ua_is_bot": 1, "ts": T0 + timedelta(minutes=m)} for m in (5, 9)]
            + [{"ip": "a", "ua_is_bot": 0, "ts": T0 + timedelta(minutes=m)} for m in (1, 20)]
            + [{"ip": "b", "ua_is_bot": 0, "ts": T0}])
    top = B.top_bots(B.detect_hidden_bots(log_frame(spark, rows))).collect()
    assert len(top) == 1
    row = top[0]
    assert (row.ip, row.total_requests, row.is_hidden) == ("a", 4, False)
    assert (row.first_seen.replace(tzinfo=None), row.last_seen.replace(tzinfo=None)) == \
        ((T0 + timedelta(minutes=5)).replace(tzinfo=None), (T0 + timedelta(minutes=9)).replace(tzinfo=None))
