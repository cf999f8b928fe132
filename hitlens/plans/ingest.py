"""Ingest daily log files of both layouts into one typed table partitioned by day.

Files may be ingested one by one, in any order and repeatedly: each delivery of a
file replaces all rows of its earlier ones (see ``hitlens.sources.store``). Rows whose
time cannot be read go to a quarantine table with the row as it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.session import scratch_folder
from hitlens.sources.log import LOG_COLUMNS, list_files, read_daily_files, read_log_files
from hitlens.sources.store import LogStore

TYPED_COLUMNS = ["row_seq", "src_file", "ts", "date",
                 *[c for c in LOG_COLUMNS if c not in ("row_seq", "src_file", "ts")]]


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The log that was ingested into ``out_dir``."""
    return LogStore(spark, out_dir).log().select(*TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined rows of an ingest into ``out_dir``; empty, with its columns, when there are none."""
    return LogStore(spark, out_dir).quarantine().drop("source", "load")


def ingest_files(spark: SparkSession, paths, out_dir: str) -> DataFrame:
    """Ingest the given daily files and return the whole ingested log."""
    LogStore(spark, out_dir).load(read_log_files(spark, paths, keep_ts_text=True))
    return read_ingested(spark, out_dir)


def ingest_daily_folder(spark: SparkSession, landing: str, out_dir: str,
                        pattern: str = "data_*.parquet") -> DataFrame:
    """Ingest every daily file of either layout found in ``landing``.

    Unreadable files are skipped; the job fails when none can be read.
    """
    LogStore(spark, out_dir).load(read_daily_files(spark, landing, pattern, keep_ts_text=True))
    return read_ingested(spark, out_dir)


def ingest_daily_logs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the log of the folder into ``out_dir`` (by default a new folder below
    the checkpoint root) and return the typed log."""
    target = out_dir or scratch_folder(spark, "ingested-log")
    tables = list_files(spark, folder, "hits*.parquet")
    return ingest_files(spark, tables, target) if tables else ingest_daily_folder(spark, folder, target)
