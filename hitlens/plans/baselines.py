"""Jobs that compare traffic with what is usual, over the whole log (both layouts, or daily files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import baselines as C
from hitlens.operators.prepare import DEVICE_FLAGS
from hitlens.operators.segments import segment_anomalies
from hitlens.operators.spikes import PAGE_VIEW
from hitlens.plans.tables import log_days, schedule, whole_log
from hitlens.session import materialize


def _views(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return whole_log(spark, folder, ["event", "ts", *columns]).filter(f"event = '{PAGE_VIEW}'")


def _days(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(log_days(whole_log(spark, folder, ["src_file"])), "log-days")


def traffic_drop_report(spark: SparkSession, folder: str, ratio: float = 0.5) -> DataFrame:
    """Periods in which page views fall below half of what is usual at that time of day, silent outages included."""
    return C.traffic_drops(_views(spark, folder), _days(spark, folder), ratio=float(ratio))


def airing_spike_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Page views that each airing adds, compared with the same clock time on days without the programme."""
    return C.airing_lift(_views(spark, folder), schedule(spark, folder), _days(spark, folder))


def spike_content_report(spark: SparkSession, folder: str) -> DataFrame:
    """Content items that drew the crowd in each of the ten busiest minutes."""
    return C.peak_content(_views(spark, folder, "node_id"))


def segment_anomaly_scan(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    """Hours in which an event type, section, device or bot value departs from what is usual at that hour."""
    log = whole_log(spark, folder, ["ts", "event", "main_rubric_id", "ua_is_bot", *DEVICE_FLAGS])
    return segment_anomalies(log, _days(spark, folder), threshold=float(threshold))
