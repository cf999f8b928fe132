"""Whole-log report jobs over both layouts of the log.

Each job returns its main result and writes its CSV reports, one folder per report,
with nested values as JSON text. They go to ``out_dir``, by default to a new folder
below the checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.flags import BOT_VALUE, bot_field
from hitlens.operators import activity as A
from hitlens.operators import bots as B
from hitlens.operators import completeness as N
from hitlens.operators import devices as D
from hitlens.operators import outliers as I
from hitlens.operators import sequences as S
from hitlens.operators import spikes as K
from hitlens.operators.prepare import DEVICE_FLAGS, drop_declared_bots, resent_rows
from hitlens.plans.exports import LOG, write_reports
from hitlens.plans.outliers import BUCKET_MINUTES, FEATURE_INPUT, score_buckets
from hitlens.plans.tables import schedule, whole_log
from hitlens.session import materialize
from hitlens.sources.log import DATA_COLUMNS, LOG_COLUMNS
from hitlens.sources.sinks import run_stamp


def spike_attribution_report(spark: SparkSession, folder: str,
                             out_dir: str | None = None) -> DataFrame:
    """Ten busiest page-view minutes of the whole log with the programmes on
    air and a verdict on whether a popular programme type explains each."""
    series = K.local_maxima(K.activity_by_minute(whole_log(spark, folder, ["ts", "event"])))
    # Ten rows read by four branches below: written once, so the log is scanned once.
    peaks = materialize(K.top_peaks(series, 10), "top-peaks")
    sched = schedule(spark, folder)
    popular = K.popular_program_types(sched)
    matched = K.match_schedule(peaks, sched)
    verdicts = K.explain_peaks(peaks, sched, popular).select(
        "ts", "verdict", F.col("title").alias("explaining_title"))
    result = materialize(matched.join(F.broadcast(verdicts), "ts", "inner").select(
        "ts", "requests", "local_max", "matched_shows", "verdict", "explaining_title"), "judged-peaks")
    write_reports(spark, {
        "top10_peaks_with_matches": result.select("ts", "requests", "local_max", "matched_shows"),
        "peak_verdicts": result.select("ts", "requests", "verdict", "explaining_title"),
        "popular_programme_types": popular}, out_dir, "spike-attribution")
    return result


def interval_outlier_report(spark: SparkSession, folder: str,
                            out_dir: str | None = None, seed: int = 42,
                            contamination: float = 0.05) -> DataFrame:
    """5-minute buckets of the whole log scored by an isolation forest fitted
    once on all buckets with a fixed seed."""
    features = I.interval_features(whole_log(spark, folder, FEATURE_INPUT), BUCKET_MINUTES)
    scored = materialize(score_buckets(spark, features, seed, contamination), "scored-buckets")
    write_reports(spark, {
        "all_intervals": scored, "anomalies": scored.filter("is_anomaly"), "anomaly_summary": I.anomaly_summary(scored),
        "top_anomalies": I.top_anomalies(scored), "anomalies_by_hour": I.anomalies_by_hour(scored),
        "anomaly_bot_mix": I.anomaly_bot_mix(scored)}, out_dir, "interval-outliers", run_stamp(), skip_empty=("anomalies",))
    return scored


def hidden_bot_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                      threshold: int = 100) -> DataFrame:
    """Declared and hidden bot rows of the whole log, with the busiest bot addresses,
    the split of all traffic and the requests per hour of day as reports."""
    log = whole_log(spark, folder, ["row_seq", "ts", "ip", "ua_header", "ua_is_bot"])
    events = materialize(B.bot_events(B.detect_hidden_bots(log, threshold)).select(
        "row_seq", "ts", "ip", "ua_header", "ua_is_bot", "request_count", "suspicious_ua", "is_hidden_bot", "is_bot"), "bot-events")
    per_address = materialize(B.bot_use_per_ip(log, threshold), "bot-use")
    write_reports(spark, {"bot_events": events, "top_bots": B.top_bots_of(per_address),
                          "bot_breakdown": B.bot_breakdown_of(per_address),
                          "requests_per_hour": B.hourly_bot_activity(log, threshold)}, out_dir, "hidden-bots")
    return events


def night_activity_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                          threshold: int = 100) -> DataFrame:
    """Night rows of heavy-hitter addresses over the whole log, with the
    overview, daily, hourly and night profiles as reports."""
    log = A.with_activity_columns(whole_log(spark, folder, ["row_seq", "ts", "ip", "ua_is_bot", "ua_header"]))
    night = A.night_slice(log)
    hitters = materialize(A.heavy_hitters(night, threshold), "night-hitters")
    events = materialize(A.heavy_hitter_events(night, hitters), "night-hitter-events")
    write_reports(spark, {"overview": A.traffic_overview(log), "daily": A.daily_stats(log),
                          "hourly": A.hourly_stats(log), "top_ips": A.top_ips(log),
                          "night_summary": A.night_summary(log), "night_hourly": A.night_hourly(log),
                          "night_daily": A.night_daily(log), "heavy_hitter_summary": A.heavy_hitter_summary(hitters),
                          "night_heavy_hitter_events": events}, out_dir, "night-activity")
    return events


def device_usage_report(spark: SparkSession, folder: str,
                        out_dir: str | None = None) -> DataFrame:
    """Device-type shares of the whole log's sessions. Warns when rows set more than one device flag."""
    log = whole_log(spark, folder, ["row_seq", "ts", D.SESSION, *DEVICE_FLAGS])
    shares = materialize(D.device_proportions(log), "device-shares")
    conflicts = materialize(D.conflicting_device_flags(log).agg(F.count(F.lit(1)).alias("rows")), "device-conflicts")
    conflicting = conflicts.first()["rows"]
    if conflicting:
        LOG.warning("%d rows set more than one device flag", conflicting)
    write_reports(spark, {"device_proportions": shares, "conflicting_device_rows": conflicts,
                          "multi_device_row_counts": D.multi_device_counts(D.flag_multi_device_sessions(log)),
                          "hourly_sessions": D.hourly_sessions(log)}, out_dir, "device-usage")
    return shares


def missing_content_report(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """Rows of the whole log lacking a content id despite content evidence."""
    log = whole_log(spark, folder, ["row_seq", "ts", "node_id", *N.CONTENT_COLUMNS])
    missing = materialize(N.missing_node_ids(log), "missing-content")
    write_reports(spark, {"missing_node_rows": missing.select("row_seq", "ts", *N.CONTENT_COLUMNS),
                          "missing_node_reasons": N.missing_node_reasons(missing),
                          "missing_node_top_urls": N.missing_node_top_urls(missing)}, out_dir, "missing-content-reports")
    return missing.select("row_seq", "ts", "url", "title", N.evidence_count(missing).alias("evidence_count"))


def page_counter_report(spark: SparkSession, folder: str,
                        out_dir: str | None = None) -> DataFrame:
    """Counter breaks of the whole log after removing resent copies and rows
    declaring a bot value of exactly 1."""
    log = whole_log(spark, folder, list(LOG_COLUMNS))
    # Copies are told by all columns, but only these go on.
    counters = log.select("row_seq", S.USER, S.SESSION, S.COUNTER, bot_field(log))
    unique = materialize(counters.join(resent_rows(log, (*DATA_COLUMNS, BOT_VALUE)), "row_seq", "left_anti"), "unique-counters")
    kept = drop_declared_bots(unique)
    anomalies = materialize(S.page_order_anomalies(kept), "counter-anomalies")
    stages = [df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"))
              for stage, df in (("loaded", log), ("deduplicated", unique), ("without_declared_bots", kept))]
    write_reports(spark, {"row_counts": reduce(DataFrame.unionByName, stages),
                          "anomaly_types": S.page_anomaly_types(anomalies),
                          "anomaly_rate": S.page_anomaly_rate(kept, anomalies),
                          "page_counter_anomalies": anomalies}, out_dir, "page-counters")
    return anomalies
