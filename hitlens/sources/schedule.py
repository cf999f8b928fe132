"""The programme schedule: airings of the broadcaster's channels.

Each airing covers the closed interval ``[start_ts, start_ts + dur seconds]``.
Channels overlap and an airing may be listed twice; ``sched_seq`` keeps the
file order, which decides ties and the order of matched programmes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.timeparts import add_seconds, parse_timestamp_text

SCHEDULE_CSV_SCHEMA = T.StructType([
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("dur", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("channel_id", T.LongType()),
])

SCHEDULE_COLUMNS = ("sched_seq", "start_ts", "dur", "end_ts", "title",
                    "event_type", "channel_id")


def with_end_times(schedule: DataFrame) -> DataFrame:
    """Add ``end_ts = start_ts + dur`` seconds; null when either is null."""
    out = schedule.withColumn("end_ts", add_seconds("start_ts", "dur"))
    return out.select(*[c for c in SCHEDULE_COLUMNS if c in out.columns])


def read_schedule(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the schedule from Parquet or from CSV with a header, and add end times.

    CSV fields may be quoted and hold commas, quotes and guillemets; times
    without an offset are UTC. A CSV file
    without a ``sched_seq`` column is numbered in file order, 1 first; the
    schedule is a small fixed table, so it is read as one ordered partition
    for that numbering.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "parquet":
        return with_end_times(spark.read.parquet(path))
    raw = (spark.read.option("header", "true").option("quote", '"')
           .option("escape", '"').option("multiLine", "true")
           .csv(path))
    typed = []
    for field in SCHEDULE_CSV_SCHEMA.fields:
        if field.name not in raw.columns:
            raise ValueError(f"schedule {path!r} lacks column {field.name!r}")
        if isinstance(field.dataType, T.TimestampType):
            typed.append(parse_timestamp_text(field.name).alias(field.name))
        else:
            typed.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    if "sched_seq" in raw.columns:
        typed.insert(0, F.col("sched_seq").try_cast("long").alias("sched_seq"))
        return with_end_times(raw.select(*typed))
    numbered = (raw.coalesce(1)
                .withColumn("sched_seq", F.monotonically_increasing_id() + 1)
                .select("sched_seq", *typed))
    return with_end_times(numbered)
