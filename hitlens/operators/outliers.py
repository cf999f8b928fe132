"""Interval outliers: traffic features per time bucket and summaries of the
buckets an isolation forest flags.

Buckets are aligned to the Unix epoch. ``requests`` counts rows with an
address, while the bot and human counts include rows without one, so
``bot_count + human_count`` equals ``requests`` only when no address is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.flags import bot_field, declared_positive
from hitlens.functions.timeparts import floor_time, utc_hour
from hitlens.operators.common import count_true, ratio, require_columns, top_k

FEATURE_COLUMNS = ("time_interval", "requests", "unique_ips", "bot_ratio", "bot_count",
                   "human_count")


def interval_features(df: DataFrame, minutes: int = 5, bot: Column | None = None,
                      approximate_ips: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per bucket of ``minutes`` holding a row with a time: ``time_interval``,
    ``requests``, ``unique_ips``, ``bot_ratio``, ``bot_count``, ``human_count``.

    ``bot`` defaults to the declared rule ``ua_is_bot > 0``. With
    ``approximate_ips`` the distinct count is a HyperLogLog++ estimate, which
    avoids the second shuffle an exact distinct count needs.
    """
    if minutes <= 0:
        raise ValueError("minutes must be positive")
    require_columns(df, ["ts", "ip"])
    field = bot_field(df) or "ua_is_bot"
    is_bot = bot if bot is not None else declared_positive(field)
    distinct = (F.approx_count_distinct("ip", rsd) if approximate_ips
                else F.count_distinct("ip")).cast("long")
    per_bucket = (df.filter(F.col("ts").isNotNull())
                  .groupBy(floor_time("ts", 60 * minutes).alias("time_interval"))
                  .agg(F.count("ip").alias("requests"), distinct.alias("unique_ips"),
                       count_true(is_bot).alias("bot_count"),
                       count_true(~is_bot).alias("human_count")))
    return per_bucket.select(
        "time_interval", "requests", "unique_ips",
        ratio(F.col("bot_count"), F.col("bot_count") + F.col("human_count")).alias("bot_ratio"),
        "bot_count", "human_count")


def anomaly_summary(scored: DataFrame) -> DataFrame:
    """Over flagged buckets: their number, mean and max requests and the
    unweighted mean bot ratio; 0 and nulls when none is flagged."""
    flagged = scored.filter("is_anomaly")
    return flagged.agg(F.count(F.lit(1)).alias("flagged_buckets"),
                       F.avg("requests").alias("mean_requests"),
                       F.max("requests").alias("max_requests"),
                       F.avg("bot_ratio").alias("mean_bot_ratio"))


def top_anomalies(scored: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` flagged buckets with most requests, earlier first on ties."""
    flagged = scored.filter("is_anomaly").select(*FEATURE_COLUMNS)
    return top_k(flagged, n, [F.desc("requests"), F.asc("time_interval")])


def anomalies_by_hour(scored: DataFrame) -> DataFrame:
    """Flagged buckets per UTC hour of day of their start."""
    return (scored.filter("is_anomaly").groupBy(utc_hour("time_interval").alias("hour"))
            .agg(F.count(F.lit(1)).alias("anomalies")))


def anomaly_bot_mix(scored: DataFrame) -> DataFrame:
    """Declared-bot and human requests inside flagged buckets, with their shares."""
    sums = scored.filter("is_anomaly").agg(
        F.coalesce(F.sum("bot_count"), F.lit(0)).cast("long").alias("bot_requests"),
        F.coalesce(F.sum("human_count"), F.lit(0)).cast("long").alias("human_requests"))
    both = F.col("bot_requests") + F.col("human_requests")
    return sums.withColumns({"bot_share": ratio(F.col("bot_requests"), both),
                             "human_share": ratio(F.col("human_requests"), both)})
