"""Physical-plan checks: pushdown, pruning, and where Python runs."""

import pytest

from hitlens.plans import bots, counters, devices, outliers, reports, spikes, traffic


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_slice_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(traffic.hour_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(traffic.top_ips(spark, sf001))
    assert "ReadSchema: struct<ip:string>" in plan
    plan = _plan(spikes.page_views_per_minute(spark, sf001))
    assert "ReadSchema: struct<ts:timestamp,event:string>" in plan


@pytest.mark.parametrize("job", [traffic.ip_activity_profile, bots.hidden_bot_flags,
                                 devices.device_proportions, counters.page_counter_anomalies,
                                 spikes.programme_airing_traffic, reports.page_counter_report])
def test_no_python_outside_the_forest(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_forest_scores_in_arrow_batches(spark, sf001):
    assert "MapInPandas" in _plan(outliers.interval_isolation_scores(spark, sf001))


def test_counter_windows_are_partitioned(spark, sf001):
    plan = _plan(counters.page_counter_anomalies(spark, sf001))
    assert "SinglePartition" not in plan


def test_address_counts_join_splits_hot_addresses(spark, sf001):
    plan = _plan(bots.hidden_bot_flags(spark, sf001))
    assert "_salt" in plan and "xxhash64" in plan


def test_null_sessions_are_spread_in_the_session_join(spark, sf001):
    plan = _plan(devices.multi_device_session_flags(spark, sf001))
    assert "isnull(randPAS_session_id" in plan and "1048576" in plan


FOREST_JOBS = {"interval_isolation_scores", "log_isolation_scores", "anomaly_summary",
               "top_anomalous_intervals", "anomalies_by_hour", "anomaly_bot_mix",
               "interval_outlier_report"}


def test_python_runs_only_in_the_forest_jobs(spark, tiny):
    from hitlens.__main__ import jobs
    for name, job in sorted(jobs().items()):
        plan = _plan(job(spark, tiny))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        if name not in FOREST_JOBS:
            assert "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan, name
