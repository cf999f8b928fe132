"""Unusual hours of traffic segments, and recovered content ids, on made-up logs."""

from hitlens.operators.repair import repair_node_ids
from hitlens.operators.segments import segment_anomalies
from tests.rows import log_frame, utc


def test_a_silent_and_a_crowded_hour_are_found(spark):
    # Ten clicks each day at 9, but none on day 3; one scroll on day 2, when nobody else ever scrolls.
    hits = [{"ts": utc(2025, 3, d, 9, i), "event": "click", "ua_is_pc": True} for d in (1, 2, 4, 5) for i in range(10)]
    hits += [{"ts": utc(2025, 3, 2, 23, i), "event": "scroll", "ua_is_pc": True, "ua_is_mobile": True} for i in range(6)]
    hits += [{"ts": utc(2025, 4, 1), "event": "click"}, {"ts": None, "event": "click"}]
    log = log_frame(spark, hits)
    days = spark.createDataFrame([(utc(2025, 3, d).date(),) for d in range(1, 6)], "day date")
    got = {(r.dimension, r.value, r.hour_start.day, r.hour_start.hour): (r.requests, r.usual, r.spread, r.score)
           for r in segment_anomalies(log, days).collect()}
    low, high = (0, 10.0, 1.0, -10.0), (6, 0.0, 1.0, 6.0)
    assert got == {("event", "click", 3, 9): low, ("device", "pc", 3, 9): low, ("section", None, 3, 9): low, ("bot", None, 3, 9): low,
                   ("event", "scroll", 2, 23): high, ("device", None, 2, 23): high, ("section", None, 2, 23): high, ("bot", None, 2, 23): high}
    assert segment_anomalies(log, days.limit(1)).isEmpty() and segment_anomalies(log, days.limit(0)).isEmpty()


def test_ids_come_from_the_page_first_then_from_the_title(spark):
    page = lambda node, url, title=None: {"node_id": node, "url": url, "title": title}
    log = log_frame(spark, [
        page(None, "/a?x=1", "T"), page(7, "/a"), page(5, "/a?y"), page(9, "/z", "T"),  # a tie on the page: the smaller id
        page(None, "/b", "T"), page(None, "?q", ""), page(3, "", ""), page(3, "?q", ""), page(None, None, None), page(None, "/c", "U")])
    assert {tuple(r) for r in repair_node_ids(log).collect()} == {
        (1, 5, "url", 2, 0.5), (5, 9, "title", 1, 1.0), (6, None, None, 0, None), (10, None, None, 0, None)}
