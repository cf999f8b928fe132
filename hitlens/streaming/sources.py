"""Streaming reads of landing folders of daily log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hitlens.functions.flags import BOT_VALUE
from hitlens.sources.log import LEGACY_SCHEMA, LOG_SCHEMA, legacy_to_typed

LAYOUTS = ("current", "legacy")


def log_stream(spark: SparkSession, landing: str, layout: str = "current",
               max_files_per_trigger: int | None = 1, keep_ts_text: bool = False) -> DataFrame:
    """Stream the daily files landing in ``landing`` as the typed log.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch, or all
    that have landed if that is None. A day may also land as a folder of many files.
    Both layouts have declared schemas, so no file is read to infer one, and
    the older layout is converted with the batch conversion.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    schema = LOG_SCHEMA if layout == "current" else LEGACY_SCHEMA
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(landing)
    if layout == "legacy":
        typed = legacy_to_typed(raw).drop(BOT_VALUE)
        return typed if keep_ts_text else typed.drop("ts_text")
    if keep_ts_text:
        from pyspark.sql import functions as F
        return raw.withColumn("ts_text", F.col("ts").cast(T.StringType()))
    return raw
