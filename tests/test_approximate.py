"""Approximate and model-based jobs against their exact counterparts and bounds."""

import math

from hitlens.plans import devices, outliers


def _within(estimate, exact):
    return abs(estimate - exact) <= max(0.2 * exact, 2)


def test_approx_hourly_sessions_close_to_exact(spark, sf001):
    exact = {r.hour: r.sessions for r in devices.hourly_sessions(spark, sf001).collect()}
    approx = {r.hour: r.sessions for r in devices.approx_hourly_sessions(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[h], exact[h]) for h in exact)
    assert sum(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact) >= math.ceil(0.95 * len(exact))


def test_approx_interval_features_exact_apart_from_distinct(spark, sf001):
    exact = {r.time_interval: r for r in outliers.interval_features(spark, sf001).collect()}
    approx = {r.time_interval: r for r in outliers.approx_interval_features(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for key, row in exact.items():
        got = approx[key]
        assert (got.requests, got.bot_count, got.human_count, got.bot_ratio) == \
            (row.requests, row.bot_count, row.human_count, row.bot_ratio)
        assert _within(got.unique_ips, row.unique_ips)


def test_bucket_scores_respect_the_flag_bounds(spark, sf001):
    rows = outliers.interval_isolation_scores(spark, sf001).collect()
    flagged = [r for r in rows if r.is_anomaly]
    assert 0 < len(flagged) <= math.ceil(0.05 * len(rows)) + 1
    assert min(r.score for r in flagged) > max(r.score for r in rows if not r.is_anomaly)
    summary = outliers.anomaly_summary(spark, sf001).first()
    assert summary.flagged_buckets == len(flagged)
    assert summary.max_requests == max(r.requests for r in flagged)
    by_hour = outliers.anomalies_by_hour(spark, sf001).collect()
    assert sum(r.anomalies for r in by_hour) == len(flagged)
    mix = outliers.anomaly_bot_mix(spark, sf001).first()
    assert mix.bot_requests == sum(r.bot_count for r in flagged)
    assert math.isclose(mix.bot_share + mix.human_share, 1.0)
    top = outliers.top_anomalous_intervals(spark, sf001).collect()
    assert [r.requests for r in top] == sorted((r.requests for r in flagged), reverse=True)[:5]


def test_bot_breakdown_parts_add_up_on_both_layouts(spark, sf001):
    from hitlens.operators.bots import bot_breakdown, detect_hidden_bots
    from hitlens.plans import bots
    from hitlens.plans.tables import whole_log
    for row in (bots.bot_traffic_breakdown(spark, sf001).first(),
                bot_breakdown(detect_hidden_bots(whole_log(
                    spark, sf001, ["row_seq", "ts", "ip", "ua_header", "ua_is_bot"]))).first()):
        assert row.human_requests + row.declared_requests + row.hidden_requests == row.total_requests
        assert math.isclose(row.bot_share, (row.declared_requests + row.hidden_requests) / row.total_requests)
