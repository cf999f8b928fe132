"""Per-day traffic statistics that follow the daily files as they are delivered.

Late hits change earlier days, so a day's numbers depend on several files. Each load
of the stored log adds partial results, a row for each date, file and address. After a
load, only the dates that it touches are added up again from the partial results; the
log itself is not read a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.flags import declared_nonzero
from hitlens.operators.common import count_true
from hitlens.plans.tables import daily_files
from hitlens.session import scratch_folder
from hitlens.sources.store import LogStore, load_number, newest
from hitlens.streaming.sinks import Changelog

COUNTS = ("requests", "bots", "late_requests")
PARTS = T.StructType([*(T.StructField(c, T.StringType()) for c in ("source", "src_file", "ip")),
                      *(T.StructField(c, T.LongType()) for c in COUNTS),
                      T.StructField("date", T.DateType()), T.StructField("load", T.StringType())])
DAYS = T.StructType([T.StructField("date", T.DateType()), *(
    T.StructField(c, T.LongType()) for c in ("requests", "unique_ips", "bots", "source_files", "late_requests"))])


def _partial_days(rows: DataFrame) -> DataFrame:
    """Counts of a load's rows per date, daily file and address."""
    file_day = F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    return rows.groupBy("source", "src_file", "ip", "date", "load").agg(
        F.count(F.lit(1)).alias("requests"), count_true(declared_nonzero("ua_is_bot")).alias("bots"),
        count_true(file_day > F.col("date")).alias("late_requests")).select(*PARTS.names)


class DailyStatistics:
    """Statistics per date over the log stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.store = LogStore(spark, folder, {"day_parts": _partial_days})
        self._days = Changelog(f"{self.store.folder}/days", ["date"], DAYS)

    def load(self, rows: DataFrame, delivered=None, version: int | None = None) -> None:
        """Add daily files to the log (see ``LogStore.load``) and refresh the dates they touch."""
        self.store.load(rows, delivered, version)
        self.refresh()

    def refresh(self) -> None:
        """Add up the dates touched by loads since the last refresh, also those of a run that stopped in between."""
        entries = self.store.entries()
        last, done = load_number(entries), max(self._days.newest(self.spark), 0)
        if done >= last:
            return
        changed = {(e.source, e.src_file) for e in entries if load_number([e]) > done}
        # A corrected file also touches the dates that only its earlier version had.
        touched = sorted({d for e in entries if (e.source, e.src_file) in changed for d in e.dates})
        files = {d: len({e.src_file for e in newest(entries) if d in e.dates}) for d in touched}
        parts = self.store.derived_rows("day_parts", PARTS).filter(F.col("date").isin(touched))
        new = parts.groupBy("date").agg(*(F.sum(c).alias(c) for c in COUNTS), F.count_distinct("ip").alias("unique_ips"))
        # A date without rows is written with zeros, which takes back what it had.
        dates = self.spark.createDataFrame(list(files.items()), "date date, source_files long")
        self._days.write_batch(dates.join(new, "date", "left").fillna(0).select(*DAYS.names).coalesce(1), last)

    def days(self) -> DataFrame:
        """``date, requests, unique_ips, bots, source_files, late_requests`` of every date with rows."""
        return self._days.latest(self.spark).filter("requests > 0").select(*DAYS.names)


def incremental_daily_statistics(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the folder's daily files one by one into a stored log and keep its statistics per day right.

    ``out_dir`` holds the log (by default a new folder below the checkpoint root). Run
    again with the same one, the job replaces each file's rows and counts nothing twice.
    """
    statistics = DailyStatistics(spark, out_dir or scratch_folder(spark, "daily-statistics"))
    for source, name, rows in daily_files(spark, folder):
        statistics.load(rows, [(source, name)])
    return statistics.days()
