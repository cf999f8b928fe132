"""Spike jobs: page views per minute, local maxima, peaks, schedule matching,
popular programme types and the traffic each airing draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.functions.flags import bot_field, declared_positive
from hitlens.functions.timeparts import floor_time
from hitlens.operators import spikes as K
from hitlens.operators.bots import DEFAULT_BUSY_THRESHOLD, flag_suspicious_agents, ip_request_counts
from hitlens.operators.prepare import resent_rows
from hitlens.plans.tables import hits, schedule
from hitlens.session import materialize

TOP_PEAKS = 10


def schedule_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The schedule with each airing's end time."""
    return schedule(spark, folder)


def page_views_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per UTC minute, the series behind spike detection."""
    return K.activity_by_minute(hits(spark, folder, ["ts", "event"]))


def minute_local_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """The per-minute series with minutes above their ten neighbours on each side marked."""
    return K.local_maxima(page_views_per_minute(spark, folder))


def top_traffic_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest page-view minutes, whether or not they are local maxima."""
    return K.top_peaks(minute_local_maxima(spark, folder), TOP_PEAKS)


def top_local_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest minutes that are local maxima, one per distinct spike."""
    return K.top_peaks(minute_local_maxima(spark, folder), TOP_PEAKS, local_only=True)


def stored_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest minutes, computed once and written below the checkpoint
    folder, so that jobs using them several times scan the log only once."""
    return materialize(top_traffic_peaks(spark, folder), "top-peaks")


def peak_schedule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every programme on air at each of the ten busiest minutes, in schedule order."""
    return K.match_schedule(stored_peaks(spark, folder), schedule(spark, folder)) \
        .select("ts", "requests", "local_max", "matched_shows")


def popular_programme_types(spark: SparkSession, folder: str) -> DataFrame:
    """The ten programme types with most airings."""
    return K.popular_program_types(schedule(spark, folder))


def peak_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a programme of a popular type was on air at each of the ten busiest minutes."""
    sched = schedule(spark, folder)
    judged = K.explain_peaks(stored_peaks(spark, folder), sched,
                             K.popular_program_types(sched))
    return judged.select("ts", "requests", "verdict", "title", "event_type", "channel_id")


def programme_airing_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Page views and distinct addresses during each airing of the schedule."""
    views = (hits(spark, folder, ["ts", "event", "ip"])
             .filter((F.col("event") == K.PAGE_VIEW) & F.col("ts").isNotNull()))
    return K.airing_traffic(views, schedule(spark, folder))


def human_page_views_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per minute without resent copies and without bot traffic.

    Busy addresses are judged on all rows. Copies share every data column, so they are
    looked for among the remaining page views only. These are counted per minute and
    address before they meet the busy addresses.
    """
    log = hits(spark, folder)
    busy = materialize(ip_request_counts(log).filter(F.col("request_count") > DEFAULT_BUSY_THRESHOLD).select("ip"), "busy-addresses")
    views = flag_suspicious_agents(log.filter((F.col("event") == K.PAGE_VIEW) & F.col("ts").isNotNull()
                                              & ~declared_positive(bot_field(log)))).filter("not suspicious_ua")
    people = views.select("row_seq", "ts", "ip").join(resent_rows(views), "row_seq", "left_anti")
    per_address = people.groupBy(floor_time("ts", 60).alias("ts"), "ip").agg(F.count(F.lit(1)).alias("requests"))
    return per_address.join(busy, "ip", "left_anti").groupBy("ts").agg(F.sum("requests").alias("requests"))
