"""Traffic profiles: overview, per day, per hour, night slices and heavy hitters.

``requests`` counts every row, null addresses and repeated rows included;
distinct addresses count non-null text exactly. Slices are built once with
``night_slice`` or ``hour_slice`` and fed to the summaries. The hour slice is
a range on ``ts``, so it reaches the Parquet reader as pushed filters.
"""

from __future__ import annotations

from datetime import date as Date
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.flags import bot_field, declared_bot
from hitlens.functions.text import mentions_any
from hitlens.functions.timeparts import utc_date, utc_hour, utc_minute_of_hour
from hitlens.operators.common import count_true, join_key_aggregate, ratio, require_columns, top_k

NIGHT_START_HOUR = 0
NIGHT_END_HOUR = 7
HEAVY_HITTER_THRESHOLD = 100


def with_activity_columns(df: DataFrame, rule: str = "nonzero") -> DataFrame:
    """Add ``is_bot`` under ``rule`` and the UTC ``date`` and ``hour`` of ``ts``."""
    field = bot_field(df)
    bot = declared_bot(field, rule) if field else F.lit(False)
    return df.withColumns({"is_bot": bot, "date": utc_date("ts"), "hour": utc_hour("ts")})


def traffic_overview(df: DataFrame) -> DataFrame:
    """One row: rows, first and last date, distinct addresses, bots and bot share."""
    return (df.agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                   F.max("date").alias("last_date"),
                   F.count_distinct("ip").alias("unique_ips"),
                   count_true(F.col("is_bot")).alias("bots"))
            .withColumn("bot_share", ratio(F.col("bots"), F.col("rows"))))


def daily_stats(df: DataFrame) -> DataFrame:
    """Per UTC date of non-null time: requests, distinct addresses, bot rows."""
    return (df.filter(F.col("ts").isNotNull()).groupBy("date")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("ip").alias("unique_ips"),
                 count_true(F.col("is_bot")).alias("bots")))


def hourly_stats(df: DataFrame) -> DataFrame:
    """Per UTC hour of day over all days: total requests, distinct addresses and
    the bot fraction (0 to 1)."""
    return (df.filter(F.col("ts").isNotNull()).groupBy("hour")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("ip").alias("unique_ips"),
                 F.avg(F.col("is_bot").cast("double")).alias("bot_percentage")))


def top_ips(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` non-null addresses with most rows; ties go to the smaller address."""
    counts = (df.filter(F.col("ip").isNotNull()).groupBy("ip")
              .agg(F.count(F.lit(1)).alias("requests")))
    return top_k(counts, n, [F.desc("requests"), F.asc("ip")])


def night_slice(df: DataFrame, start_hour: int = NIGHT_START_HOUR,
                end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """Rows whose UTC hour lies in ``start_hour`` to ``end_hour``, both included."""
    if not (0 <= start_hour <= 23 and 0 <= end_hour <= 23):
        raise ValueError("hours must lie in 0 to 23")
    return df.filter(F.col("ts").isNotNull() & F.col("hour").between(start_hour, end_hour))


def night_summary(df: DataFrame, start_hour: int = NIGHT_START_HOUR,
                  end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """One row over the night slice: rows, distinct addresses, bots, bot share.

    An empty slice gives zeros and a null share.
    """
    night = night_slice(df, start_hour, end_hour)
    return (night.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct("ip").alias("unique_ips"),
                      count_true(F.col("is_bot")).alias("bots"))
            .withColumn("bot_share", ratio(F.col("bots"), F.col("rows"))))


def night_hourly(df: DataFrame, start_hour: int = NIGHT_START_HOUR,
                 end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """Per night hour: distinct addresses, requests and bot rows."""
    night = night_slice(df, start_hour, end_hour)
    return (night.groupBy("hour")
            .agg(F.count_distinct("ip").alias("ips"),
                 F.count(F.lit(1)).alias("requests"),
                 count_true(F.col("is_bot")).alias("bots")))


def night_daily(df: DataFrame, start_hour: int = NIGHT_START_HOUR,
                end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """Night rows per date, in date order."""
    night = night_slice(df, start_hour, end_hour)
    return (night.groupBy("date").agg(F.count(F.lit(1)).alias("requests"))
            .orderBy("date"))


def hour_bounds(day: Date | str, hour: int) -> tuple[datetime, datetime]:
    """The half-open UTC range ``[day hour:00, day hour+1:00)``."""
    if not 0 <= hour <= 23:
        raise ValueError("hour must lie in 0 to 23")
    if isinstance(day, str):
        day = Date.fromisoformat(day)
    start = datetime(day.year, day.month, day.day, hour, tzinfo=timezone.utc)
    return start, start + timedelta(hours=1)


def hour_slice(df: DataFrame, day: Date | str, hour: int) -> DataFrame:
    """Rows of one clock hour, as a range on ``ts`` that reaches the scan."""
    require_columns(df, ["ts"])
    start, end = hour_bounds(day, hour)
    return df.filter((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def hour_summary(df: DataFrame, day: Date | str, hour: int) -> DataFrame:
    """One row for one clock hour: requests, distinct addresses, bots, bot share
    and requests per address; zeros and nulls for an empty hour."""
    period = hour_slice(df, day, hour)
    return (period.agg(F.count(F.lit(1)).alias("requests"),
                       F.count_distinct("ip").alias("unique_ips"),
                       count_true(F.col("is_bot")).alias("bots"))
            .withColumns({"bot_share": ratio(F.col("bots"), F.col("requests")),
                          "requests_per_ip": ratio(F.col("requests"), F.col("unique_ips"))}))


def hour_top_ips(df: DataFrame, day: Date | str, hour: int, n: int = 10) -> DataFrame:
    """One clock hour's ``n`` busiest addresses, with whether any of their rows is a bot."""
    counts = (hour_slice(df, day, hour).filter(F.col("ip").isNotNull()).groupBy("ip")
              .agg(F.count(F.lit(1)).alias("requests"), F.bool_or("is_bot").alias("is_bot")))
    return top_k(counts, n, [F.desc("requests"), F.asc("ip")])


def heavy_hitters(period: DataFrame, threshold: int = HEAVY_HITTER_THRESHOLD) -> DataFrame:
    """``(ip, is_bot)`` groups with more than ``threshold`` rows in the slice."""
    return (period.filter(F.col("ip").isNotNull()).groupBy("ip", "is_bot")
            .agg(F.count(F.lit(1)).alias("requests"))
            .filter(F.col("requests") > threshold))


def heavy_hitter_summary(hitters: DataFrame) -> DataFrame:
    """Per bot flag: number of groups, mean and largest requests."""
    return (hitters.groupBy("is_bot")
            .agg(F.count(F.lit(1)).alias("hitters"),
                 F.avg("requests").alias("avg_requests"),
                 F.max("requests").alias("max_requests")))


def heavy_hitter_events(period: DataFrame, hitters: DataFrame) -> DataFrame:
    """The slice's rows of every heavy-hitter address, whatever their own bot flag."""
    addresses = hitters.groupBy("ip").agg(F.sum("requests").alias("_requests"))
    rows = join_key_aggregate(period, addresses, "ip", "_requests")
    agent = F.col("ua_header") if "ua_header" in rows.columns else F.lit(None).cast("string")
    return rows.select("row_seq", "ts", "ip", "is_bot", F.col("hour"),
                       utc_minute_of_hour("ts").alias("minute"), agent.alias("ua_header"))


def ip_activity_profile(df: DataFrame, busy_threshold: int = HEAVY_HITTER_THRESHOLD,
                        start_hour: int = NIGHT_START_HOUR,
                        end_hour: int = NIGHT_END_HOUR) -> DataFrame:
    """One profile per non-null address: volume, night rows, active days, first
    and last time, sessions and bot signals."""
    hour = utc_hour("ts")
    return (df.filter(F.col("ip").isNotNull()).groupBy("ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 count_true(declared_bot("ua_is_bot", "positive")).alias("declared_requests"),
                 count_true(mentions_any("ua_header")).alias("suspicious_requests"),
                 count_true(hour.between(start_hour, end_hour)).alias("night_requests"),
                 F.count_distinct(utc_date("ts")).alias("active_days"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.count_distinct("randPAS_session_id").alias("sessions"))
            .withColumn("is_busy", F.col("requests") > busy_threshold))
