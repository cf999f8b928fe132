"""Segments of the traffic (an event type, a section, a device, a bot value) against their usual hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.timeparts import MICROS_PER_HOUR
from hitlens.operators.common import require_columns
from hitlens.operators.prepare import DEVICE_FLAGS


def single_device() -> Column:
    """``pc``, ``mobile`` or ``tablet`` if exactly that flag is true, else null."""
    flags = {f.removeprefix("ua_is_"): F.coalesce(F.col(f), F.lit(False)) for f in DEVICE_FLAGS}
    which = F.coalesce(*(F.when(flag, F.lit(name)) for name, flag in flags.items()))
    return F.when(sum(flag.cast("int") for flag in flags.values()) == 1, which)


def segment_counts(log: DataFrame) -> DataFrame:
    """Rows per segment and UTC hour: ``dimension, value, hour`` (hours since 1970) and ``requests``.

    Rows are counted per combination of all four values first, so that only few rows
    are repeated for the dimensions. Null values form segments too.
    """
    require_columns(log, ["ts", "event", "main_rubric_id", "ua_is_bot", *DEVICE_FLAGS])
    values = {"event": F.col("event"), "section": F.col("main_rubric_id").cast("string"),
              "bot": F.col("ua_is_bot").cast("string"), "device": single_device()}
    hour = F.floor(F.unix_micros("ts") / F.lit(MICROS_PER_HOUR))
    combined = log.filter("ts is not null").select(hour.alias("hour"), *(v.alias(d) for d, v in values.items())).groupBy(
        "hour", *values).agg(F.count(F.lit(1)).alias("n"))
    segments = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in values))
    return combined.select("hour", "n", F.explode(segments).alias("s")).groupBy("s.dimension", "s.value", "hour").agg(
        F.sum("n").alias("requests"))


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two for an even number; null if empty."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda place: F.get(ordered, F.floor(place).cast("int"))
    return (at((n - 1) / 2) + at(n / 2)) / 2.0


def segment_anomalies(log: DataFrame, days: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Hours in which a segment departs from what is usual: ``hour_start, dimension, value, requests, usual, spread, score``.

    ``days`` has a row with ``day`` for each log day. ``usual`` is the median of the
    segment's requests at the same hour of the other days, days without any included, and
    ``spread`` the median distance from it, at least 1. A cell is returned when its
    ``score``, the distance in spreads, is beyond ``threshold`` on either side. An hour of
    day in which a segment never has a row is usual on every day, so it needs no cell.
    """
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    known = sorted(r.day for r in days.select(F.unix_date("day").alias("day")).distinct().collect())  # one number for each log day
    per_day = F.map_from_entries(F.collect_list(F.struct(F.floor(F.col("hour") / 24).cast("int"), F.col("requests"))))
    rows = segment_counts(log).groupBy("dimension", "value", F.pmod("hour", F.lit(24)).alias("of_day")).agg(per_day.alias("found"))
    every_day = F.array(*map(F.lit, known)).cast("array<int>")
    filled = rows.withColumn("counts", F.transform(every_day, lambda d: F.coalesce(F.try_element_at("found", d), F.lit(0).cast("long"))))
    cells = filled.select("dimension", "value", "of_day", "counts", F.posexplode(every_day).alias("place", "day"))
    others = F.filter("counts", lambda _, i: i != F.col("place"))
    cells = cells.select("dimension", "value", "of_day", "day", F.get("counts", F.col("place")).alias("requests"), others.alias("others"))
    cells = cells.withColumn("usual", _median(F.col("others")))
    apart = F.transform("others", lambda n: F.abs(n - F.col("usual")))
    cells = cells.withColumn("spread", F.greatest(_median(apart), F.lit(1.0)))
    cells = cells.withColumn("score", (F.col("requests") - F.col("usual")) / F.col("spread"))
    start = F.timestamp_micros((F.col("day").cast("long") * 24 + F.col("of_day")) * F.lit(MICROS_PER_HOUR))
    return cells.filter((F.abs("score") > threshold) & F.col("usual").isNotNull()).select(
        start.alias("hour_start"), "dimension", "value", "requests", "usual", "spread", "score")
