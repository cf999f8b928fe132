"""CSV files that jobs write beside the result they return."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hitlens.session import materialize, scratch_folder
from hitlens.sources.sinks import write_csv_report

LOG = logging.getLogger("hitlens.reports")


def write_reports(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str | None, job: str,
                  stamp: str | None = None, skip_empty=()) -> str:
    """Write each report as CSV to a folder of its name in ``out_dir``; returns that folder.

    Without ``out_dir`` the reports go to a new folder below the checkpoint folder, which is logged.
    """
    target = out_dir or scratch_folder(spark, job)
    for name, df in reports.items():
        write_csv_report(df, target, name, stamp, skip_empty=name in skip_empty)
    LOG.info("reports written to %s", target)
    return target


def export_rows(rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Compute ``rows`` once, write them as the CSV report ``name`` and return them."""
    kept = materialize(rows, name.replace("_", "-"))
    write_reports(rows.sparkSession, {name: kept}, out_dir, f"{name.replace('_', '-')}-csv")
    return kept
