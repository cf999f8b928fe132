"""Traffic spikes and their attribution to the programme schedule.

The per-minute series has one row per minute with page views, so its size is
bounded by the time span, not by the number of hits; windows over it are
cheap. Joins to the schedule broadcast only sides whose size is bounded: the
top-n peaks, the top-k popular types, or a schedule whose row count was
checked first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_time
from hitlens.operators.common import require_columns
from hitlens.operators.common import top_k as top_rows
from hitlens.session import materialize

PAGE_VIEW = "page_view"
NEIGHBOUR_ROWS = 10
# Programme type meaning "Other", left out of the popular types.
OTHER_PROGRAMME_TYPE = "Прочее"

SHOW_FIELDS = ("title", "event_type", "channel_id")


def activity_by_minute(df: DataFrame, event: str = PAGE_VIEW) -> DataFrame:
    """Rows of one event type per UTC minute: ``ts`` (minute start), ``requests``.

    The event name must match exactly; rows without a time are left out.
    """
    require_columns(df, ["ts", "event"])
    return (df.filter((F.col("event") == event) & F.col("ts").isNotNull())
            .groupBy(floor_time("ts", 60).alias("ts"))
            .agg(F.count(F.lit(1)).alias("requests")))


def local_maxima(series: DataFrame, order: int = NEIGHBOUR_ROWS, value: str = "requests",
                 time: str = "ts", partition_by=()) -> DataFrame:
    """Add ``local_max``: the value when strictly above each of the ``order``
    rows before and after it, else null.

    Neighbours are rows, not clock minutes. Near the ends only existing rows
    are compared, and the first and last rows are never maxima. Partition
    columns give independent series, for example one per site.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    w = Window.partitionBy(*partition_by).orderBy(time)
    before = F.max(value).over(w.rowsBetween(-order, -1))
    after = F.max(value).over(w.rowsBetween(1, order))
    peak = (F.col(value) > before) & (F.col(value) > after)
    return series.withColumn("local_max", F.when(peak, F.col(value)))


def top_peaks(series: DataFrame, n: int = 10, local_only: bool = False) -> DataFrame:
    """The ``n`` busiest rows, the earlier minute first on ties.

    With ``local_only`` only local maxima qualify.
    """
    rows = series.filter(F.col("local_max").isNotNull()) if local_only else series
    return top_rows(rows, n, [F.desc("requests"), F.asc("ts")])


def _airings(schedule: DataFrame) -> DataFrame:
    require_columns(schedule, ["sched_seq", "start_ts", "end_ts", *SHOW_FIELDS], "schedule")
    return schedule.filter(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())


def _on_air(peaks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Pairs of (peak, airing) with the peak inside the airing's closed interval.

    Both sides meet by the clock hour, so work grows with the airings of an hour.
    """
    hour = lambda c: F.floor(F.unix_seconds(c) / 3600)
    airings = (_airings(schedule).select("sched_seq", "start_ts", "end_ts", *SHOW_FIELDS).filter("start_ts <= end_ts")
               .withColumn("_hour", F.explode(F.sequence(hour("start_ts"), hour("end_ts")))))
    p = peaks.select(F.col("ts").alias("_peak_ts"), hour("ts").alias("_hour"))
    return airings.join(p, "_hour").filter(F.col("_peak_ts").between(F.col("start_ts"), F.col("end_ts")))


def match_schedule(peaks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add ``matched_shows``: every airing on air at the peak, in schedule order.

    Each match is ``(title, event_type, channel_id)``; repeated listings are
    kept and a peak without a match gets an empty list.
    """
    shows = F.struct(*[F.col(c) for c in SHOW_FIELDS])
    matches = (_on_air(peaks, schedule)
               .groupBy("_peak_ts")
               .agg(F.sort_array(F.collect_list(F.struct(F.col("sched_seq"), shows.alias("show"))))
                    .alias("_m")))
    listed = matches.select(F.col("_peak_ts").alias("ts"),
                            F.transform("_m", lambda m: m["show"]).alias("matched_shows"))
    empty = F.array().cast(listed.schema["matched_shows"].dataType)
    return (peaks.join(listed, "ts", "left")
            .withColumn("matched_shows", F.coalesce("matched_shows", empty)))


def popular_program_types(schedule: DataFrame, top_k: int = 10,
                          exclude=(OTHER_PROGRAMME_TYPE,)) -> DataFrame:
    """Types with most schedule rows, without null and excluded types.

    Types compare as exact text; ties go to the type listed first. This ranks
    airings, not audience.
    """
    kept = schedule.filter(F.col("event_type").isNotNull())
    if exclude:
        kept = kept.filter(~F.col("event_type").isin(list(exclude)))
    counts = (kept.groupBy("event_type")
              .agg(F.count(F.lit(1)).alias("programs"), F.min("sched_seq").alias("_first")))
    return top_rows(counts, top_k, [F.desc("programs"), F.asc("_first")]).select("event_type", "programs")


def explain_peaks(peaks: DataFrame, schedule: DataFrame, popular: DataFrame | None = None,
                  top_k: int = 10) -> DataFrame:
    """Verdict per peak from the airings on air and the popular types.

    ``popular`` defaults to ``popular_program_types(schedule, top_k)``.

    ``explained`` when an airing of a popular type is on air (its title, type
    and channel are those of the first such airing in schedule order),
    ``unexplained`` when only other airings are, ``no_match`` when none is.
    """
    if popular is None:
        popular = popular_program_types(schedule, top_k)
    types = F.broadcast(popular.select("event_type").withColumn("_popular", F.lit(True)))
    on_air = _on_air(peaks, schedule).join(types, "event_type", "left")
    first_popular = F.min(F.when(F.col("_popular"), F.struct("sched_seq", *SHOW_FIELDS)))
    per_peak = (on_air.groupBy("_peak_ts")
                .agg(F.count(F.lit(1)).alias("_matches"), first_popular.alias("_first")))
    judged = peaks.join(per_peak.withColumnRenamed("_peak_ts", "ts"), "ts", "left")
    verdict = (F.when(F.col("_first").isNotNull(), F.lit("explained"))
               .when(F.col("_matches") > 0, F.lit("unexplained"))
               .otherwise(F.lit("no_match")))
    return judged.select("*", verdict.alias("verdict"),
                         *[F.col(f"_first.{c}").alias(c) for c in SHOW_FIELDS]
                         ).drop("_matches", "_first")


def _floor(at: Column, length: int) -> Column:
    return at - F.pmod(at, F.lit(length))


def _stretches(spans: DataFrame) -> DataFrame:
    """Stretches of the time on air in which no span starts or ends: ``hour, begin, end``.

    ``spans`` has a row ``start, until, hour`` for each hour that a span touches. Full
    hours cut stretches too, so each hour is looked at by itself.
    """
    changes = F.array(F.struct(F.greatest("start", "hour").alias("begin"), F.lit(1).alias("change")),
                      F.struct(F.least("until", F.col("hour") + MICROS_PER_HOUR).alias("begin"), F.lit(-1).alias("change")))
    per_time = spans.select("hour", F.inline(changes)).groupBy("hour", "begin").agg(F.sum("change").alias("change"))
    in_hour = Window.partitionBy("hour").orderBy("begin")
    return (per_time.withColumns({"end": F.lead("begin").over(in_hour), "on_air": F.sum("change").over(in_hour)})
            .filter("on_air > 0").select("hour", "begin", "end"))


def airing_traffic(views: DataFrame, schedule: DataFrame) -> DataFrame:
    """Page views and distinct addresses during each airing.

    ``views`` holds one row per page view with ``ts`` and ``ip``. A view counts
    for every airing whose closed interval holds it. Time is cut into stretches in
    which no airing starts or ends, and views are summed per stretch and address. An
    address is new to an airing in the stretch before which it was last seen earlier
    than the airing's start. So addresses are counted per stretch and last sight, and
    never meet the airings one by one.
    """
    airings = (_airings(schedule).filter(F.col("dur").isNotNull())
               .select("sched_seq", "channel_id", "title", "event_type", "start_ts", "dur",
                       F.unix_micros("start_ts").alias("start"), (F.unix_micros("end_ts") + 1).alias("until")))
    spans = airings.filter("start < until").select("start", "until").distinct().withColumn("hour", F.explode(F.sequence(
        _floor(F.col("start"), MICROS_PER_HOUR), _floor(F.col("until") - 1, MICROS_PER_HOUR), F.lit(MICROS_PER_HOUR))))
    # Written first, so that Spark knows its size and moves the views only if it is large.
    stretches = materialize(_stretches(spans), "airing-stretches")

    minutes = stretches.select("begin", "end", F.explode(F.sequence(
        _floor(F.col("begin"), MICROS_PER_MINUTE), _floor(F.col("end") - 1, MICROS_PER_MINUTE), F.lit(MICROS_PER_MINUTE))).alias("minute"))
    at = F.unix_micros("ts")
    seen = (views.select("ip", at.alias("at"), _floor(at, MICROS_PER_MINUTE).alias("minute"))
            .join(minutes, "minute").filter("at >= begin and at < end")
            .groupBy("begin", "ip").agg(F.count(F.lit(1)).alias("n")))
    last_seen = F.lag("begin").over(Window.partitionBy("ip").orderBy("begin"))
    per_stretch = (seen.withColumn("last_seen", last_seen).groupBy("begin", "last_seen")
                   .agg(F.sum("n").alias("n"), F.count("ip").alias("addresses")))

    aired = spans.join(stretches, "hour").filter("begin >= start and begin < until").select(
        "begin", F.col("start").alias("last_seen"), "start", "until")
    stretch = Window.partitionBy("begin")
    earlier = stretch.orderBy("last_seen").rangeBetween(Window.unboundedPreceding, -1)
    per_span = (per_stretch.unionByName(aired, allowMissingColumns=True)
                .withColumns({"n": F.sum("n").over(stretch), "addresses": F.sum("addresses").over(earlier)})
                .filter("start is not null").groupBy("start", "until")
                .agg(F.sum("n").alias("requests"), F.sum("addresses").alias("unique_ips")))
    requests = F.coalesce("requests", F.lit(0)).cast("long")
    return airings.join(per_span, ["start", "until"], "left").select(
        "sched_seq", "channel_id", "title", "event_type", "start_ts", "dur",
        requests.alias("requests"),
        F.coalesce("unique_ips", F.lit(0)).cast("long").alias("unique_ips"),
        F.when(F.col("dur") != 0, requests / (F.col("dur") / F.lit(60.0))).alias("requests_per_minute"))
