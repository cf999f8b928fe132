"""Data-quality jobs: lateness and column profiles per daily file, a digest per day, labels per hit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.operators import quality as Qa
from hitlens.operators.labels import label_hits
from hitlens.operators.profile import profile_columns
from hitlens.plans.tables import hits, whole_log
from hitlens.session import scratch_folder
from hitlens.sources.log import BOT_VALUE, LOG_COLUMNS, is_legacy_schema, list_files, open_by_layout


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily file: rows, missing times, late rows, out-of-order rows and largest lag."""
    return Qa.late_arrival_report(hits(spark, folder, ["row_seq", "src_file", "ts"]))


def daily_anomaly_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC date: requests and every anomaly signal of the log."""
    return Qa.daily_anomaly_digest(hits(spark, folder))


def hit_anomaly_labels(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every suspicious hit of the whole log with all anomalies found on it.

    The labels are written as a Parquet table to ``out_dir`` (by default a new folder below
    the checkpoint root), where later jobs can join them to the log by ``row_seq``.
    """
    target = out_dir or scratch_folder(spark, "hit-labels")
    labels = label_hits(whole_log(spark, folder, list(LOG_COLUMNS)).drop(BOT_VALUE))
    labels.write.parquet(target)
    return spark.read.schema(labels.schema).parquet(target)


def daily_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty and distinct values of every column of every daily file, each layout as it was exported."""
    layouts, _ = open_by_layout(spark, list_files(spark, folder, "hits*.parquet") or list_files(spark, folder, "data_*.parquet"))
    if not layouts:
        raise FileNotFoundError(f"no log file in {folder!r}")
    return reduce(DataFrame.unionAll, [profile_columns(rows, "src_file", skip=("row_seq",)).select(
        F.lit("hits_legacy" if is_legacy_schema(rows.schema) else "hits").alias("source"), "*") for rows in layouts])
