"""Content-id completeness jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import completeness as N
from hitlens.operators.repair import repair_node_ids
from hitlens.plans.exports import export_rows
from hitlens.plans.tables import hits, whole_log

MISSING_COLUMNS = ["row_seq", "ts", "node_id", *N.CONTENT_COLUMNS]


def _missing(spark: SparkSession, folder: str) -> DataFrame:
    return N.missing_node_ids(hits(spark, folder, MISSING_COLUMNS))


def missing_node_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rows lacking a content id with content evidence, also written as CSV with
    the author lists as text (by default below the checkpoint folder)."""
    rows = _missing(spark, folder).select("row_seq", "ts", *N.CONTENT_COLUMNS)
    return export_rows(rows, "missing_node_rows", out_dir)


def missing_node_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """For rows missing a content id, how many fill each content field."""
    return N.missing_node_reasons(_missing(spark, folder))


def missing_node_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The five URLs most often logged without a content id."""
    return N.missing_node_top_urls(_missing(spark, folder))


def missing_content_repair(spark: SparkSession, folder: str) -> DataFrame:
    """For every hit of the whole log that lacks a content id, the id that other hits on its page or of its title have."""
    return repair_node_ids(whole_log(spark, folder, ["row_seq", "node_id", *N.CONTENT_COLUMNS]))
