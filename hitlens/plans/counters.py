"""Page-counter jobs: deduplication, bot removal, counter breaks, session profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import quality as Qa
from hitlens.operators import sequences as S
from hitlens.operators.prepare import dedup_events as dedup, drop_declared_bots
from hitlens.plans.tables import hits
from hitlens.sources.log import LOG_COLUMNS

COUNTER_COLUMNS = ["row_seq", S.USER, S.SESSION, S.COUNTER]


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """The log without resent copies, all columns unchanged."""
    return dedup(hits(spark, folder, list(LOG_COLUMNS)))


def events_without_declared_bots(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose declared-bot value is not exactly 1."""
    return drop_declared_bots(hits(spark, folder, ["row_seq", "ua_is_bot"]))


def page_counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Page-counter resets and skips per (user, session) in file order."""
    return S.page_order_anomalies(hits(spark, folder, COUNTER_COLUMNS))


def page_anomaly_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of each counter anomaly type."""
    return S.page_anomaly_types(page_counter_anomalies(spark, folder))


def page_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Normal against anomalous records of the counter check."""
    rows = hits(spark, folder, COUNTER_COLUMNS)
    return S.page_anomaly_rate(rows, S.page_order_anomalies(rows))


def session_anomaly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One quality profile per (user, session): breaks, devices, addresses, missing ids."""
    return Qa.session_anomaly_profile(hits(spark, folder))
