"""Traffic against what is usual: low stretches, the lift of an airing, what drew a crowd.

"Usual" always means other log days at the same time of day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.timeparts import MICROS_PER_DAY, MICROS_PER_MINUTE, MICROS_PER_SECOND, add_seconds, floor_time, utc_date
from hitlens.operators.common import require_columns
from hitlens.session import materialize


def usual_views(views: DataFrame, days: DataFrame, minutes: int = 5) -> DataFrame:
    """``bucket, views, usual_views`` for every bucket of every day, also those without a view.

    ``views`` has a row with ``ts`` for each page view, ``days`` a row with ``day`` for
    each log day. ``bucket`` counts buckets from 1970 on. The usual views are the median
    of the same time of day on the other days, null where there is none.
    """
    if minutes <= 0 or 1440 % minutes:
        raise ValueError("minutes must divide a day")
    length, per_day = minutes * MICROS_PER_MINUTE, 1440 // minutes
    grid = days.select(F.explode(F.sequence(F.lit(0), F.lit(per_day - 1))).alias("time_of_day"), (
        F.unix_date("day").cast("long") * per_day + F.col("time_of_day")).alias("bucket"))
    counts = views.filter("ts is not null").groupBy(F.floor(F.unix_micros("ts") / F.lit(length)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("views"))
    filled = grid.join(counts, "bucket", "left").fillna(0, ["views"])
    # One row for each day. Without the day itself, the places above its own move down by one.
    same_time = Window.partitionBy("time_of_day")
    placed = filled.withColumns({"place": F.row_number().over(same_time.orderBy("views", "bucket")) - 1,
                                 "days": F.count(F.lit(1)).over(same_time)})

    def other(place):
        at = lambda p: F.max(F.when(F.col("place") == p, F.col("views"))).over(same_time)
        return F.when(F.col("place") <= place, at(place + 1)).otherwise(at(place))

    middle = [F.floor((F.col("days") - 2) / 2), F.floor((F.col("days") - 1) / 2)]
    usual = F.when(F.col("days") > 1, (other(middle[0]) + other(middle[1])) / 2.0)
    return placed.select("bucket", "views", usual.alias("usual_views"))


def traffic_drops(views: DataFrame, days: DataFrame, minutes: int = 5, ratio: float = 0.5) -> DataFrame:
    """Stretches of buckets with less than ``ratio`` of their usual views: ``start_ts, end_ts, requests, usual_requests``.

    Neighbouring low buckets form one stretch, also across midnight. An outage without
    any hit counts, as buckets without a view have a place in the grid.
    """
    low = usual_views(views, days, minutes).filter(F.col("views") < F.col("usual_views") * ratio)
    # One row for each low bucket, whatever the traffic.
    stretch = F.col("bucket") - F.row_number().over(Window.orderBy("bucket"))
    at = lambda bucket: F.timestamp_micros(bucket * (minutes * MICROS_PER_MINUTE))
    return low.withColumn("stretch", stretch).groupBy("stretch").agg(
        at(F.min("bucket")).alias("start_ts"), at(F.max("bucket") + 1).alias("end_ts"),
        F.sum("views").alias("requests"), F.sum("usual_views").alias("usual_requests")).drop("stretch")


def views_until(views: DataFrame, points: DataFrame) -> DataFrame:
    """Running totals: ``at, total`` with the views up to and including each time ``at`` of ``points``, in microseconds.

    Two such totals give the views of any window. Views are added up per second and,
    within a day, over its seconds; only the seconds that hold a point are counted exactly.
    """
    second, day = F.floor(F.col("at") / F.lit(MICROS_PER_SECOND)), F.floor(F.col("at") / F.lit(MICROS_PER_DAY))
    points = points.select("at").distinct().withColumns({"second": second, "day": day})
    timed = views.filter("ts is not null").select(F.unix_micros("ts").alias("at"))
    seconds = materialize(timed.groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("n")), "views-per-second")
    seconds = seconds.withColumn("day", F.floor(F.col("second") / F.lit(MICROS_PER_DAY // MICROS_PER_SECOND)))
    both = seconds.select("day", "second", "n", F.lit(None).cast("long").alias("at")).unionByName(
        points.select("day", "second", F.lit(0).cast("long").alias("n"), "at"))
    earlier = Window.partitionBy("day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    within_day = both.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).filter("at is not null")
    # One row for each day.
    days = both.groupBy("day").agg(F.sum("n").alias("n"))
    days = days.select("day", F.coalesce(F.sum("n").over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("days_before"))
    edges = (timed.withColumn("second", second).groupBy("second", F.col("at").alias("viewed")).agg(F.count(F.lit(1)).alias("n"))
             .join(points.select("second", "at"), "second").filter("viewed <= at")
             .groupBy("at").agg(F.sum("n").alias("within_second")))
    return within_day.join(days, "day").join(edges, "at", "left").select(
        "at", (F.col("days_before") + F.col("before") + F.coalesce("within_second", F.lit(0))).alias("total"))


def airing_lift(views: DataFrame, schedule: DataFrame, days: DataFrame) -> DataFrame:
    """Page views of each airing against the same clock time on days without the programme.

    Returns ``sched_seq, title, start_ts, requests, baseline_days, expected_requests,
    lift, programme_lift`` for the airings with a title, a start and a length that begin
    and end on log days; both ends of an airing count. A baseline window is the
    airing's, moved to start on another log day on which no airing of this title
    starts, and it must end on a log day too. Expected are the mean views of these windows.
    """
    require_columns(schedule, ["sched_seq", "title", "start_ts", "dur"])
    known = sorted(r.day for r in days.collect())  # one value for each log day
    on_log = lambda at: F.date_from_unix_date(F.floor(at / F.lit(MICROS_PER_DAY)).cast("int")).isin(known)
    begin = F.unix_micros("start_ts")
    airings = schedule.filter("title is not null and start_ts is not null and dur is not null").select(
        "sched_seq", "title", "start_ts", begin.alias("begin"), F.unix_micros(add_seconds("start_ts", "dur")).alias("end"))
    airings = airings.filter(on_log(F.col("begin")) & on_log(F.col("end")))
    own_day = utc_date("start_ts")
    moved = airings.withColumn("day", F.explode(F.array(*map(F.lit, known)).cast("array<date>"))).withColumn(
        "moved", F.datediff("day", own_day).cast("long") * MICROS_PER_DAY)
    aired = schedule.filter("title is not null and start_ts is not null").select("title", own_day.alias("day")).distinct()
    baseline = moved.filter("moved <> 0").join(aired, ["title", "day"], "left_anti")
    windows = materialize(baseline.unionByName(moved.filter("moved = 0")).select(
        "sched_seq", "moved", (F.col("begin") + F.col("moved") - 1).alias("before_begin"),
        (F.col("end") + F.col("moved")).alias("end")).filter(on_log(F.col("end"))), "airing-windows")
    totals = materialize(views_until(views, windows.select(F.explode(F.array("before_begin", "end")).alias("at"))), "running-totals")
    first = totals.select(F.col("at").alias("before_begin"), F.col("total").alias("first"))
    last = totals.select(F.col("at").alias("end"), F.col("total").alias("last"))
    counted = windows.join(first, "before_begin").join(last, "end").withColumn(
        "n", F.greatest(F.col("last") - F.col("first"), F.lit(0)))
    own = F.col("moved") == 0
    per_airing = counted.groupBy("sched_seq").agg(
        F.max(F.when(own, F.col("n"))).alias("requests"), F.count(F.when(~own, F.lit(1))).alias("baseline_days"),
        F.avg(F.when(~own, F.col("n"))).alias("expected_requests"))
    lifts = airings.join(per_airing, "sched_seq").withColumn("lift", F.col("requests") - F.col("expected_requests"))
    return lifts.withColumn("programme_lift", F.avg("lift").over(Window.partitionBy("title"))).select(
        "sched_seq", "title", "start_ts", "requests", "baseline_days", "expected_requests", "lift", "programme_lift")


def peak_content(views: DataFrame, n: int = 10) -> DataFrame:
    """What was viewed in the ``n`` busiest minutes: ``ts, node_id, page_views, share, usual_share, lift``.

    ``views`` has ``ts`` and ``node_id`` of every page view. Views without a content id
    are one item. ``lift`` compares an item's share of the minute with its share of all views.
    """
    items = materialize(views.filter("ts is not null").groupBy(floor_time("ts", 60).alias("ts"), "node_id").agg(
        F.count(F.lit(1)).alias("page_views")), "views-per-item")
    peaks = items.groupBy("ts").agg(F.sum("page_views").alias("of_minute")).orderBy(F.desc("of_minute"), "ts").limit(n)
    everything = items.agg(F.sum("page_views")).first()[0] or 1
    usual = items.groupBy(F.col("node_id").alias("item")).agg((F.sum("page_views") / F.lit(float(everything))).alias("usual_share"))
    share = F.col("page_views") / F.col("of_minute")
    return items.join(peaks, "ts").join(usual, F.col("node_id").eqNullSafe(F.col("item"))).select(
        "ts", "node_id", "page_views", share.alias("share"), "usual_share", (share / F.col("usual_share")).alias("lift"))
