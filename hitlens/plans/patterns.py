"""Jobs on behaviour over time, over the whole log (both layouts, or daily files)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import activity as A
from hitlens.operators import patterns as P
from hitlens.operators import spikes as K
from hitlens.operators.devices import SESSION
from hitlens.operators.prepare import DEVICE_FLAGS
from hitlens.plans.tables import whole_log
from hitlens.session import materialize, scratch_folder
from hitlens.sources.sinks import write_csv_report


def daily_heavy_hitters(spark: SparkSession, folder: str, threshold: int = 100) -> DataFrame:
    """Addresses with heavy traffic on a day, and on how many days they had it."""
    return P.daily_heavy_hitters(A.with_activity_columns(whole_log(spark, folder, ["ts", "ip", "ua_is_bot"])), threshold)


def ip_burst_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The most requests each address makes within any 60 seconds."""
    return P.burst_rates(whole_log(spark, folder, ["ts", "ip"]))


def session_device_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that switch device type between consecutive hits, with the number of switches."""
    return P.device_switches(whole_log(spark, folder, ["row_seq", SESSION, *DEVICE_FLAGS]))


def minute_activity_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Page views per minute with local maxima, also written as CSV (by default below the checkpoint folder)."""
    series = materialize(K.local_maxima(K.activity_by_minute(whole_log(spark, folder, ["ts", "event"]))), "minute-series")
    write_csv_report(series, out_dir or scratch_folder(spark, "minute-activity"), "minute_activity")
    return series


def hour_activity_report(spark: SparkSession, folder: str, day: str = "2025-03-04", hour: int = 3,
                         threshold: int = 100, out_dir: str | None = None) -> DataFrame:
    """Who was active in one clock hour of UTC: requests per address and bot flag, and whether that is heavy.

    Also writes the hour's summary, its ten busiest addresses and every row of its
    heavy addresses as CSV (by default below the checkpoint folder), and logs a
    warning when the hour holds no rows.
    """
    if not 0 <= int(hour) <= 23:
        raise ValueError("hour must lie between 0 and 23")
    log = A.with_activity_columns(whole_log(spark, folder))
    rows = materialize(A.hour_slice(log, day, int(hour)), "hour-rows")
    if rows.isEmpty():
        logging.getLogger(__name__).warning("no rows between %s %02d:00 and one hour later", day, int(hour))
    active = materialize(rows.filter(F.col("ip").isNotNull()).groupBy("ip", "is_bot")
                         .agg(F.count(F.lit(1)).alias("requests"))
                         .withColumn("is_heavy", F.col("requests") > threshold), "hour-addresses")
    target = out_dir or scratch_folder(spark, "hour-activity")
    write_csv_report(A.hour_summary(rows, day, int(hour)), target, "hour_summary")
    write_csv_report(A.hour_top_ips(rows, day, int(hour)), target, "hour_top_ips")
    # An address that is heavy under one bot flag is reviewed with all its rows.
    write_csv_report(rows.join(active.filter("is_heavy").select("ip"), "ip", "left_semi"), target, "heavy_rows")
    return active
