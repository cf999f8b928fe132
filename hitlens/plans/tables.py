"""Reading the tables of a folder for the jobs.

A folder holds the log either as the tables ``hits.parquet`` and
``hits_legacy.parquet`` or as daily files of any layout, ``data_*.parquet``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.sources.log import (BOT_VALUE, LOG_COLUMNS, LogTables, list_files, read_daily_files, read_hits, read_log,
                                 read_log_files)
from hitlens.sources.schedule import read_schedule


def hits(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """The current-layout table of the folder. Where it is missing, the older layout or the daily files."""
    try:
        return read_hits(spark, LogTables.in_folder(folder).hits, columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    return whole_log(spark, folder, columns).select(*(columns or LOG_COLUMNS))


def whole_log(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Both layouts of the folder as one typed log, or the one that is there."""
    tables = LogTables.in_folder(folder)
    for paths in ((tables.hits, tables.hits_legacy), (tables.hits, None), (None, tables.hits_legacy)):
        try:
            return read_log(spark, *paths, columns)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
    columns = list(columns or LOG_COLUMNS)
    bot = [BOT_VALUE] if "ua_is_bot" in columns else []
    return read_daily_files(spark, folder, fallback_pattern=None, with_bot_value=True).select(*columns, *bot)


def daily_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, str, DataFrame]]:
    """The daily files of the log one by one, in the order of their names: export, file name, and rows ready for a ``LogStore``.

    The tables ``hits`` and ``hits_legacy`` are taken apart into the files that their rows came in.
    """
    for path in list_files(spark, folder, "hits*.parquet") or list_files(spark, folder, "data_*.parquet"):
        source = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
        rows = read_log_files(spark, [path], keep_ts_text=True)
        if source.startswith("data_"):
            yield "", f"{source}.parquet", rows
            continue
        for name in sorted(r.src_file for r in rows.select("src_file").distinct().collect()):
            yield source, name, rows.filter(F.col("src_file") == name).withColumn("source", F.lit(source))


def log_days(log: DataFrame) -> DataFrame:
    """The days that a log covers, one row ``day`` each: the dates in the names of its daily files."""
    return log.select(F.try_to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1)).alias("day")).filter(
        "day is not null").distinct()


def schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The programme schedule of the folder, with end times."""
    return read_schedule(spark, LogTables.in_folder(folder).tv_schedule)
