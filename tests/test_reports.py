"""Report jobs write their CSV folders with the rows they return; the forest report stamps its file names."""

import os
import re

import pytest

from hitlens.plans import reports

REPORTS = {
    reports.spike_attribution_report: ["top10_peaks_with_matches", "peak_verdicts",
                                       "popular_programme_types"],
    reports.hidden_bot_report: ["bot_events", "top_bots", "bot_breakdown", "requests_per_hour"],
    reports.night_activity_report: ["overview", "daily", "hourly", "top_ips", "night_summary",
                                    "night_hourly", "night_daily", "heavy_hitter_summary",
                                    "night_heavy_hitter_events"],
    reports.device_usage_report: ["device_proportions", "conflicting_device_rows",
                                  "multi_device_row_counts", "hourly_sessions"],
    reports.missing_content_report: ["missing_node_rows", "missing_node_reasons",
                                     "missing_node_top_urls"],
    reports.page_counter_report: ["row_counts", "anomaly_types", "anomaly_rate",
                                  "page_counter_anomalies"],
}


def _csv(spark, *path):
    return spark.read.csv(os.path.join(*path), header=True, escape='"', multiLine=True)


@pytest.mark.parametrize("job", list(REPORTS), ids=lambda j: j.__name__)
def test_report_writes_its_folders(spark, tiny, scratch, job):
    # The small log has no address with a hundred hits at night.
    result = job(spark, tiny, out_dir=scratch, **({"threshold": 5} if job is reports.night_activity_report else {}))
    assert set(os.listdir(scratch)) == set(REPORTS[job])
    sizes = {name: _csv(spark, scratch, name).count() for name in REPORTS[job]}
    # One of the reports holds the rows that the job returns.
    assert result.count() in sizes.values() and all(sizes.values())


def test_reports_hold_what_single_jobs_return(spark, tiny, scratch):
    from hitlens.operators import bots as B
    from hitlens.plans.tables import whole_log
    reports.hidden_bot_report(spark, tiny, out_dir=scratch)
    flagged = B.detect_hidden_bots(whole_log(spark, tiny, ["row_seq", "ts", "ip", "ua_header", "ua_is_bot"]))
    top = [(r.ip, str(r.total_requests), str(r.is_hidden).lower()) for r in B.top_bots(flagged).collect()]
    assert [(r.ip, r.total_requests, r.is_hidden) for r in _csv(spark, scratch, "top_bots").collect()] == top
    split = _csv(spark, scratch, "bot_breakdown").first().asDict()
    assert {k: float(v) for k, v in split.items()} == pytest.approx(B.bot_breakdown(flagged).first().asDict())


def test_files_go_to_a_new_folder_by_default(spark, tiny, caplog):
    with caplog.at_level("INFO", "hitlens.reports"):
        reports.missing_content_report(spark, tiny)
        reports.missing_content_report(spark, tiny)
    folders = {r.getMessage().removeprefix("reports written to ") for r in caplog.records}
    assert len(folders) == 2 and all(_csv(spark, f, "missing_node_rows").count() for f in folders)


def test_outlier_report_stamps_names_and_writes_flagged_buckets(spark, tiny, scratch):
    scored = reports.interval_outlier_report(spark, tiny, out_dir=scratch)
    names = os.listdir(scratch)
    assert any(re.fullmatch(r"all_intervals_\d{8}_\d{6}", n) for n in names)
    flagged = scored.filter("is_anomaly").count()
    assert any(re.fullmatch(r"anomalies_\d{8}_\d{6}", n) for n in names) == (flagged > 0)


@pytest.mark.parametrize("job,folder_name", [
    ("hitlens.plans.bots:bot_event_export", "bot_events"),
    ("hitlens.plans.content:missing_node_rows", "missing_node_rows"),
    ("hitlens.plans.traffic:heavy_hitter_events", "night_heavy_hitter_events"),
])
def test_row_exports_write_csv(spark, tiny, scratch, job, folder_name):
    import importlib
    module, name = job.split(":")
    fn = getattr(importlib.import_module(module), name)
    result = fn(spark, tiny, out_dir=scratch)
    back = spark.read.option("header", "true").option("escape", '"').csv(os.path.join(scratch, folder_name))
    assert back.columns == result.columns and back.count() == result.count()
