"""Traffic profile jobs: overview, daily and hourly statistics, night slices,
one chosen clock hour, heavy hitters and per-address profiles.

The activity profiles read the declared-bot field with the ``nonzero`` rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import activity as A
from hitlens.operators.prepare import add_time_parts
from hitlens.plans.tables import hits, whole_log
from hitlens.plans.exports import export_rows
from hitlens.sources.log import LogTables, read_hits, read_legacy_hits

PROFILE_COLUMNS = ["row_seq", "ts", "ip", "ua_is_bot"]
# Clock hour examined by the single-hour jobs unless another is given.
DEFAULT_DAY = "2025-03-08"
DEFAULT_HOUR = 3


def _profiled(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    return A.with_activity_columns(hits(spark, folder, PROFILE_COLUMNS + list(extra)))


def event_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Times of both layouts with their UTC date, hour and minute."""
    tables = LogTables.in_folder(folder)
    current = read_hits(spark, tables.hits, ["row_seq", "ts"])
    legacy = read_legacy_hits(spark, tables.hits_legacy, ["row_seq", "ts"])
    return add_time_parts(current.unionByName(legacy))


def traffic_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row: rows, first and last UTC date, distinct addresses, bot rows and bot share."""
    return A.traffic_overview(_profiled(spark, folder))


def daily_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct addresses and bot rows per UTC date."""
    return A.daily_stats(_profiled(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Total requests, distinct addresses and bot fraction per UTC hour of day."""
    return A.hourly_stats(_profiled(spark, folder))


def top_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest addresses, ties broken by the smaller address."""
    return A.top_ips(hits(spark, folder, ["ip"]))


def night_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct addresses, bots and bot share of night traffic (UTC 00:00 to 07:59)."""
    return A.night_summary(_profiled(spark, folder))


def night_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct addresses, requests and bot rows for each night hour."""
    return A.night_hourly(_profiled(spark, folder))


def night_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Night rows per UTC date, in date order, to spot unusual nights."""
    return A.night_daily(_profiled(spark, folder))


def _hour(spark, folder, day, hour, extra=()) -> DataFrame:
    return A.hour_slice(_profiled(spark, folder, extra), day, hour)


def hour_summary(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                 hour: int = DEFAULT_HOUR) -> DataFrame:
    """Requests, addresses, bot share and requests per address in one clock hour."""
    return A.hour_summary(_profiled(spark, folder), day, hour)


def hour_top_ips(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                 hour: int = DEFAULT_HOUR, n: int = 10) -> DataFrame:
    """The busiest addresses of one clock hour, with whether any of their rows is a bot."""
    return A.hour_top_ips(_profiled(spark, folder), day, hour, n)


def hour_heavy_hitters(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                       hour: int = DEFAULT_HOUR, threshold: int = 100) -> DataFrame:
    """(address, bot flag) groups with more than ``threshold`` rows in one clock hour."""
    return A.heavy_hitters(_hour(spark, folder, day, hour), threshold)


def night_heavy_hitters(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """(address, bot flag) groups with more than ``threshold`` night rows over all nights."""
    return A.heavy_hitters(A.night_slice(_profiled(spark, folder)), threshold)


def heavy_hitter_summary(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Night heavy hitters per bot flag: groups, mean and largest requests."""
    return A.heavy_hitter_summary(night_heavy_hitters(spark, folder, threshold))


def _night_events(log: DataFrame, threshold: int) -> DataFrame:
    night = A.night_slice(A.with_activity_columns(log))
    return A.heavy_hitter_events(night, A.heavy_hitters(night, threshold))


def heavy_hitter_events(spark: SparkSession, folder: str, threshold: int = 100,
                        out_dir: str | None = None) -> DataFrame:
    """Every night row of the night heavy-hitter addresses, for review, also written
    as CSV (by default below the checkpoint folder)."""
    rows = _night_events(hits(spark, folder, PROFILE_COLUMNS + ["ua_header"]), threshold)
    return export_rows(rows, "night_heavy_hitter_events", out_dir)


def hour_heavy_hitter_events(spark: SparkSession, folder: str, day: str = DEFAULT_DAY,
                             hour: int = DEFAULT_HOUR, threshold: int = 100) -> DataFrame:
    """Every row of one clock hour from the addresses with more than
    ``threshold`` rows in it under one bot flag, for detailed review."""
    period = _hour(spark, folder, day, hour, ["ua_header"])
    return A.heavy_hitter_events(period, A.heavy_hitters(period, threshold))


def night_heavy_hitter_events_of_log(spark: SparkSession, folder: str,
                                     threshold: int = 100) -> DataFrame:
    """Night rows of heavy-hitter addresses over both layouts of the log."""
    return _night_events(whole_log(spark, folder, PROFILE_COLUMNS + ["ua_header"]), threshold)


def ip_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per address: volume, night rows, active days, sessions and bot signals."""
    cols = ["ts", "ip", "ua_is_bot", "ua_header", "randPAS_session_id"]
    return A.ip_activity_profile(hits(spark, folder, cols))
