"""Bot jobs: declared-bot rules, per-address counts, agent tests, hidden bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.functions.flags import declared_nonzero, declared_positive
from hitlens.operators import bots as B
from hitlens.plans.tables import hits
from hitlens.sources.log import LogTables
from hitlens.plans.exports import export_rows

BOT_COLUMNS = ["row_seq", "ts", "ip", "ua_header", "ua_is_bot"]


def declared_bot_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Both declared-bot rules per row; never null."""
    return hits(spark, folder, ["row_seq", "ua_is_bot"]).select(
        "row_seq", "ua_is_bot", declared_positive().alias("is_bot_positive"),
        declared_nonzero().alias("is_bot_nonzero"))


def ip_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with a non-null address and that address's total rows."""
    return B.add_ip_request_counts(hits(spark, folder, ["row_seq", "ip"])) \
        .select("row_seq", "ip", "request_count")


def suspicious_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with whether its user agent names a bot, spider or crawler."""
    return B.flag_suspicious_agents(hits(spark, folder, ["row_seq", "ua_header"]))


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    return B.detect_hidden_bots(hits(spark, folder, BOT_COLUMNS))


def hidden_bot_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Declared, busy-address and agent signals per row, and the resulting bot flags."""
    return _flagged(spark, folder).select(
        "row_seq", "ip", "request_count", "declared", "suspicious_ua", "is_hidden_bot", "is_bot")


def top_bot_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The ten bot addresses with most requests, with when their bot rows started and ended."""
    return B.top_bots_of(B.bot_use_per_ip(hits(spark, folder, BOT_COLUMNS)))


def bot_traffic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Human, declared-bot and hidden-bot requests with their shares of all rows."""
    return B.bot_breakdown_of(B.bot_use_per_ip(hits(spark, folder, BOT_COLUMNS)))


def hourly_bot_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per UTC hour of day split into human, declared and hidden bots."""
    return B.hourly_bot_activity(hits(spark, folder, BOT_COLUMNS))


def bot_event_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every declared or hidden bot row, also written as CSV (by default below the checkpoint folder)."""
    rows = B.bot_events(_flagged(spark, folder)).select(
        "row_seq", "ts", "ip", "ua_header", "ua_is_bot", "request_count", "is_hidden_bot")
    return export_rows(rows, "bot_events", out_dir)


def bot_flag_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw declared-bot values of both layouts and how each rule reads them."""
    tables = LogTables.in_folder(folder)
    current = spark.read.parquet(tables.hits).select("ua_is_bot")
    legacy = spark.read.parquet(tables.hits_legacy).select("ua_is_bot")
    return (B.bot_value_profile(current, "hits")
            .unionByName(B.bot_value_profile(legacy, "hits_legacy")))


def hits_with_bot_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with ``is_bot`` from all signals, null addresses kept."""
    return B.any_bot_signal(hits(spark, folder))


__all__ = ["declared_bot_flags", "ip_request_counts", "suspicious_user_agents",
           "hidden_bot_flags", "top_bot_ips", "bot_traffic_breakdown", "bot_event_export",
           "bot_flag_value_profile", "hits_with_bot_signals", "hourly_bot_activity"]
