"""Behaviour over time: heavy days, request bursts and device switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.operators.common import require_columns
from hitlens.operators.devices import SESSION
from hitlens.operators.prepare import DEVICE_FLAGS

MICROS = 1_000_000
#: Rows of one session are compared in stretches of so many file positions.
STRETCH_ROWS = 1 << 20


def daily_heavy_hitters(df: DataFrame, threshold: int = 100) -> DataFrame:
    """Addresses with more than ``threshold`` rows on a UTC day: ``date, ip, is_bot,
    requests, heavy_days``.

    ``df`` has ``date``, ``ip`` and ``is_bot``; rows without a day or address are
    left out. ``heavy_days`` counts the days on which this address and bot flag
    qualify: many for a steady crawler, one for a burst.
    """
    require_columns(df, ["date", "ip", "is_bot"])
    heavy = (df.filter(F.col("date").isNotNull() & F.col("ip").isNotNull())
             .groupBy("date", "ip", "is_bot").agg(F.count(F.lit(1)).alias("requests"))
             .filter(F.col("requests") > threshold))
    # One row per heavy day, so this window stays small for any address.
    days = F.count(F.lit(1)).over(Window.partitionBy("ip", "is_bot"))
    return heavy.withColumn("heavy_days", days)


def burst_rates(df: DataFrame, seconds: int = 60) -> DataFrame:
    """Most requests of each address within any ``seconds``: ``ip, requests,
    peak_requests, peak_start``.

    A burst starts at a request (included) and ends ``seconds`` later (excluded);
    ``peak_start`` is the earliest start with the largest count. Rows without a
    time count in ``requests`` only. Requests are first summed per exact time.
    Then each period of ``seconds`` is looked at together with the next one, so a
    window partition never holds more than two periods of an address.
    """
    require_columns(df, ["ip", "ts"])
    length = seconds * MICROS
    per_time = (df.filter(F.col("ip").isNotNull()).groupBy("ip", F.unix_micros("ts").alias("at"))
                .agg(F.count(F.lit(1)).alias("n")))
    own = F.floor(F.col("at") / F.lit(length))
    timed = (per_time.filter(F.col("at").isNotNull()).withColumn("own", own)
             .withColumn("period", F.explode(F.array("own", F.col("own") - 1))))
    ahead = Window.partitionBy("ip", "period").orderBy("at").rangeBetween(0, length - 1)
    peaks = (timed.withColumn("burst", F.sum("n").over(ahead)).filter("own = period")
             .groupBy("ip").agg(F.max(F.struct("burst", (-F.col("at")).alias("start"))).alias("peak")))
    totals = per_time.groupBy("ip").agg(F.sum("n").alias("requests"))
    return totals.join(peaks, "ip", "left").select(
        "ip", "requests", F.coalesce("peak.burst", F.lit(0)).cast("long").alias("peak_requests"),
        F.timestamp_micros(-F.col("peak.start")).alias("peak_start"))


def device_switches(df: DataFrame, session: str = SESSION, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Sessions whose device type changes between consecutive rows in file order, with ``switches``.

    A row names a device if exactly one of the three flags is true; others, and
    rows without a session, are passed over. A session is compared in stretches
    of ``row_seq``, which are then joined by their first and last device, so a
    session of any length never meets in one task.
    """
    require_columns(df, ["row_seq", session, *DEVICE_FLAGS])
    flags = [F.coalesce(F.col(f).cast("boolean"), F.lit(False)).cast("int") for f in DEVICE_FLAGS]
    named = (df.filter(F.col(session).isNotNull() & (sum(flags) == 1))
             .select(session, "row_seq", sum(f * i for i, f in enumerate(flags)).alias("device"),
                     F.floor(F.col("row_seq") / F.lit(stretch_rows)).alias("stretch")))
    before = F.lag("device").over(Window.partitionBy(session, "stretch").orderBy("row_seq"))
    stretches = (named.withColumn("switch", (F.col("device") != before).cast("long"))
                 .groupBy(session, "stretch").agg(
                     F.coalesce(F.sum("switch"), F.lit(0)).alias("inside"),
                     F.min(F.struct("row_seq", "device")).alias("first"), F.max(F.struct("row_seq", "device")).alias("last")))
    previous = F.lag("last.device").over(Window.partitionBy(session).orderBy("stretch"))
    joined = stretches.withColumn("between", F.coalesce((F.col("first.device") != previous).cast("long"), F.lit(0)))
    return joined.groupBy(session).agg(F.sum(F.col("inside") + F.col("between")).alias("switches")).filter("switches > 0")
