"""The per-minute page-view series, published anew after every daily file.

Late hits change minutes that were published before. Each load merges one file's minutes into
the series and notes how much it revised. Series and notes are published in one snapshot,
so a load that stops midway leaves both as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.timeparts import floor_time
from hitlens.operators.common import count_true
from hitlens.operators.spikes import PAGE_VIEW
from hitlens.plans.tables import whole_log
from hitlens.session import materialize, scratch_folder
from hitlens.sources.snapshots import Snapshots

SERIES = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("requests", T.LongType())])
REVISIONS = T.StructType([T.StructField("src_file", T.StringType()), *(T.StructField(c, T.LongType()) for c in (
    "minutes_added", "minutes_revised", "requests_revised", "largest_revision", "series_minutes", "series_requests"))])


class MinuteSeries:
    """The published series below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, keep: int = 2):
        self._snapshots = Snapshots(spark, folder, {"series": SERIES, "revisions": REVISIONS}, keep)

    def series(self) -> DataFrame:
        """``ts, requests`` of every minute with page views, as last published."""
        return self._snapshots.tables()["series"]

    def revisions(self) -> DataFrame:
        """What each loaded file added to the series and revised in it."""
        return self._snapshots.tables()["revisions"]

    def load(self, src_file: str, minutes: DataFrame) -> None:
        """Merge a daily file's page views per minute (``ts, requests``) and publish; a file loaded before changes nothing."""
        held = self._snapshots.tables()
        if not held["revisions"].filter(F.col("src_file") == src_file).isEmpty():
            return
        none = F.lit(0).cast("long")
        merged = held["series"].select("ts", F.col("requests").alias("before"), none.alias("added")).union(
            minutes.select("ts", none, "requests")).groupBy("ts").agg(F.sum("before").alias("before"), F.sum("added").alias("added"))
        total = lambda c: F.coalesce(F.sum(c), none)
        revised = F.when((F.col("before") > 0) & (F.col("added") > 0), F.col("added"))
        note = merged.agg(
            F.lit(src_file).alias("src_file"), count_true(F.col("before") == 0).alias("minutes_added"),
            F.count(revised).alias("minutes_revised"), total(revised).alias("requests_revised"),
            F.coalesce(F.max(revised), none).alias("largest_revision"), F.count(F.lit(1)).alias("series_minutes"),
            total(F.col("before") + F.col("added")).alias("series_requests"))
        # One row for each minute of the log, and one for each daily file.
        self._snapshots.publish({"series": merged.select("ts", (F.col("before") + F.col("added")).alias("requests")).coalesce(1),
                                 "revisions": held["revisions"].union(note).coalesce(1)})


def minute_series_revisions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """How far each daily file revises the page-view series that was published before it.

    The series is published to ``out_dir`` (by default a new folder below the checkpoint
    root) after every file, in the order of their names. The log is read once.
    """
    minutes = materialize(whole_log(spark, folder, ["src_file", "event", "ts"]).groupBy("src_file", floor_time("ts", 60).alias("ts")).agg(
        count_true(F.col("event") == PAGE_VIEW).alias("requests")), "minutes-per-file")
    published = MinuteSeries(spark, out_dir or scratch_folder(spark, "minute-series"))
    for name in sorted(r.src_file for r in minutes.select("src_file").distinct().collect()):
        published.load(name, minutes.filter((F.col("src_file") == name) & F.col("ts").isNotNull() & (F.col("requests") > 0)))
    return published.revisions()
