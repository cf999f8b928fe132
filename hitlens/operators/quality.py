"""Data-quality profiles that combine the anomaly signals.

Each profile is built from keyed aggregates that are joined on their keys
(session, daily file or date), never from all pairs of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.flags import declared_positive
from hitlens.functions.timeparts import MICROS_PER_SECOND, utc_date
from hitlens.operators.bots import bot_use_by_period
from hitlens.operators.common import count_true
from hitlens.operators.completeness import CONTENT_COLUMNS
from hitlens.operators.devices import _filled
from hitlens.operators.prepare import DEVICE_FLAGS, resent_copies
from hitlens.operators.sequences import USER, SESSION, page_order_anomalies, running_max_before

OUT_OF_ORDER_SECONDS = 600


def _missing_content(df: DataFrame):
    cols = [c for c in CONTENT_COLUMNS if c in df.columns]
    if not cols:
        return F.lit(False)
    return F.col("node_id").isNull() & reduce(lambda a, b: a | b,
                                             [F.col(c).isNotNull() for c in cols])


def session_anomaly_profile(df: DataFrame) -> DataFrame:
    """One row per (user, session), both non-null: rows, page views, counter
    resets and skips, device types used, distinct addresses, rows missing a
    content id, and first and last time."""
    keyed = (df.filter(F.col(USER).isNotNull() & F.col(SESSION).isNotNull())
             .withColumnsRenamed({USER: "user_id", SESSION: "session_id"}))
    per_session = keyed.groupBy("user_id", "session_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(F.col("event") == "page_view").alias("page_views"),
        *[F.bool_or(_filled(f)).alias(f"_{f}") for f in DEVICE_FLAGS],
        F.count_distinct("ip").alias("ips"),
        count_true(_missing_content(keyed)).alias("missing_node_rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    breaks = (page_order_anomalies(df).groupBy("user_id", "session_id")
              .agg(count_true(F.col("anomaly_type") == "reset").alias("resets"),
                   count_true(F.col("anomaly_type") == "skip").alias("skips")))
    joined = per_session.join(breaks, ["user_id", "session_id"], "left")
    device_types = sum(F.col(f"_{f}").cast("int") for f in DEVICE_FLAGS)
    return joined.select(
        "user_id", "session_id", "rows", "page_views",
        F.coalesce("resets", F.lit(0)).cast("long").alias("resets"),
        F.coalesce("skips", F.lit(0)).cast("long").alias("skips"),
        device_types.alias("device_types"), "ips", "missing_node_rows", "first_ts", "last_ts")


def late_arrival_report(df: DataFrame, out_of_order_seconds: int = OUT_OF_ORDER_SECONDS) -> DataFrame:
    """Per daily file: rows, rows without a time, rows dated before the file's
    day, rows arriving more than ``out_of_order_seconds`` behind the latest
    earlier time in file order, and the largest such lag in whole seconds."""
    rows = df.select("row_seq", "src_file", "ts")
    with_max = running_max_before(rows, "row_seq", "ts", "_latest_before")
    diff = F.unix_micros("_latest_before") - F.unix_micros("ts")
    lag = F.when(F.col("ts").isNotNull() & F.col("_latest_before").isNotNull(),
                 F.when(diff > 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(F.lit(0))
                 .cast("long"))
    stamped = with_max.select("src_file", "ts", lag.alias("lag"),
                              F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1),
                                            "yyyy-MM-dd").alias("_file_day"))
    return stamped.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_true(F.col("ts").isNull()).alias("null_ts_rows"),
        count_true(F.col("ts").isNotNull() & (utc_date("ts") < F.col("_file_day"))).alias("late_rows"),
        count_true(F.col("lag") > out_of_order_seconds).alias("out_of_order_rows"),
        F.max("lag").alias("max_lag_seconds"))


def daily_anomaly_digest(df: DataFrame, threshold: int = 100) -> DataFrame:
    """One row per UTC date of non-null time combining every anomaly signal.

    Counts per date: all rows, declared bots, hidden bots (judged over the
    whole input), resent copies, counter breaks, rows missing a content id and
    rows with conflicting device flags.
    """
    dated = df.withColumn("date", utc_date("ts"))
    conflicting = sum(_filled(f).cast("int") for f in DEVICE_FLAGS) >= 2
    base = (dated.filter(F.col("ts").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("requests"),
        count_true(declared_positive("ua_is_bot")).alias("declared_bot_rows"),
        count_true(_missing_content(dated)).alias("missing_node_rows"),
        count_true(conflicting).alias("conflicting_device_rows")))
    hidden = (bot_use_by_period(df, utc_date("ts"), "date", threshold)
              .select("date", F.col("hidden_requests").alias("hidden_bot_rows")))
    resent = (resent_copies(df).filter(F.col("ts").isNotNull())
              .groupBy(utc_date("ts").alias("date"))
              .agg(F.sum(F.col("copies") - 1).alias("resent_rows")))
    breaks = (page_order_anomalies(df, carry=("ts",)).filter(F.col("ts").isNotNull())
              .groupBy(utc_date("ts").alias("date"))
              .agg(F.count(F.lit(1)).alias("counter_anomalies")))
    out = base
    for part in (hidden, resent, breaks):
        out = out.join(part, "date", "left")
    zero = F.lit(0)
    return out.select(
        "date", "requests", "declared_bot_rows",
        F.coalesce("hidden_bot_rows", zero).cast("long").alias("hidden_bot_rows"),
        F.coalesce("resent_rows", zero).cast("long").alias("resent_rows"),
        F.coalesce("counter_anomalies", zero).cast("long").alias("counter_anomalies"),
        "missing_node_rows", "conflicting_device_rows")
