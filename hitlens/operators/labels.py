"""All row-level anomalies of a log, merged into one list of labels for each hit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.functions.flags import declared_exactly_one, declared_positive
from hitlens.functions.text import mentions_any
from hitlens.operators.bots import DEFAULT_BUSY_THRESHOLD, ip_request_counts
from hitlens.operators.common import join_key_aggregate
from hitlens.operators.completeness import evidence_count
from hitlens.operators.prepare import DEVICE_FLAGS, resent_rows
from hitlens.operators.sequences import COUNTER, SESSION, USER, page_order_anomalies
from hitlens.session import materialize


def _of_row(log: DataFrame, busy: Column) -> Column:
    """The labels that a row and its address's traffic decide."""
    declared = declared_positive("ua_is_bot")
    devices = sum(F.coalesce(F.col(f).cast("int"), F.lit(0)) for f in DEVICE_FLAGS)
    found = {"declared_bot": declared, "hidden_bot": ~declared & (busy | mentions_any("ua_header")),
             "device_conflict": devices > 1,
             "missing_content_id": F.col("node_id").isNull() & (evidence_count(log) > 0)}
    return F.array_compact(F.array(*(F.when(condition, F.lit(label)) for label, condition in found.items())))


def label_hits(log: DataFrame, busy_threshold: int = DEFAULT_BUSY_THRESHOLD) -> DataFrame:
    """``row_seq, labels`` of every hit on which something was found, the labels sorted.

    ``declared_bot`` and ``hidden_bot``: the agent parser's flag; without it, a busy
    address or a bot's word in the agent. ``resent``: equal to an earlier row.
    ``device_conflict``: several device flags. ``missing_content_id``: no content id on
    what looks like a content page. ``counter_reset`` and ``counter_skip``: a break in
    the session's page counter, judged without resent hits and declared bots.

    Each detector gives narrow rows of a hit and a label; only these meet in the last
    shuffle. The rows of a hot address are split when they meet its count.
    """
    busy = ip_request_counts(log).filter(F.col("request_count") > busy_threshold)
    counted = join_key_aggregate(log, busy, "ip", "request_count", "left")
    by_row = counted.select("row_seq", F.explode(_of_row(log, F.col("request_count").isNotNull())).alias("label"))

    resent = resent_rows(log)
    counters = (log.select("row_seq", USER, SESSION, COUNTER, "ua_is_bot").filter(~declared_exactly_one("ua_is_bot"))
                .join(resent, "row_seq", "left_anti"))
    breaks = page_order_anomalies(materialize(counters, "checked-counters"))
    found = (by_row.unionByName(resent.withColumn("label", F.lit("resent")))
             .unionByName(breaks.select("row_seq", F.concat(F.lit("counter_"), "anomaly_type").alias("label"))))
    return found.groupBy("row_seq").agg(F.array_sort(F.collect_list("label")).alias("labels"))
