"""Bot detection: declared bots, busy addresses and bot-like agents.

An address's request count is a plain aggregate joined back to its rows. The
aggregate combines map-side, so the busiest address is reduced to one row per
task before the shuffle, and the join back is an equi-join on ``ip`` that
adaptive execution can split when one address holds a large share of rows
(it never sends all rows of one address through one window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.functions.flags import (bot_field, bot_number, declared_exactly_one,
                                    declared_positive)
from hitlens.functions.text import SUSPICIOUS_AGENT_WORDS, mentions_any
from hitlens.functions.timeparts import utc_hour
from hitlens.operators.common import count_true, join_key_aggregate, ratio, require_columns, top_k

DEFAULT_BUSY_THRESHOLD = 100


def ip_request_counts(df: DataFrame, ip: str = "ip") -> DataFrame:
    """One row per non-null address with its number of rows, ``request_count``."""
    return (df.select(ip).filter(F.col(ip).isNotNull()).groupBy(ip)
            .agg(F.count(F.lit(1)).alias("request_count")))


def add_ip_request_counts(df: DataFrame, ip: str = "ip", keep_null_ip: bool = False) -> DataFrame:
    """Add ``request_count``, the address's rows in the whole input.

    Rows with a null address are dropped, or kept with a null count when
    ``keep_null_ip`` is set.
    """
    require_columns(df, [ip])
    counts = ip_request_counts(df, ip)
    salt = "row_seq" if "row_seq" in df.columns else ip
    if keep_null_ip:
        return join_key_aggregate(df, counts, ip, "request_count", "left", salt)
    return join_key_aggregate(df.filter(F.col(ip).isNotNull()), counts, ip, "request_count",
                              "inner", salt)


def flag_suspicious_agents(df: DataFrame, words=SUSPICIOUS_AGENT_WORDS,
                           col: str = "ua_header", out: str = "suspicious_ua") -> DataFrame:
    """Add ``suspicious_ua``: the agent contains one of ``words`` in any case.

    A null or absent agent is not suspicious. The test is per row.
    """
    if col not in df.columns:
        return df.withColumn(out, F.lit(False))
    return df.withColumn(out, mentions_any(col, words))


def detect_hidden_bots(df: DataFrame, threshold: int = DEFAULT_BUSY_THRESHOLD,
                       words=SUSPICIOUS_AGENT_WORDS) -> DataFrame:
    """Flag undeclared bots.

    Adds ``request_count``, ``declared`` (value > 0), ``suspicious_ua``,
    ``is_hidden_bot`` = not declared and (count above ``threshold`` or a
    suspicious agent), and ``is_bot`` = declared or hidden. Rows with a null
    address are dropped, as the count needs one.
    """
    field = bot_field(df)
    declared = declared_positive(field) if field else F.lit(False)
    # Both row signals come first, so that a job that doesn't return the agent's text doesn't shuffle it.
    flagged = add_ip_request_counts(flag_suspicious_agents(df.withColumn("declared", declared), words))
    hidden = ~F.col("declared") & ((F.col("request_count") > threshold) | F.col("suspicious_ua"))
    return (flagged.withColumn("is_hidden_bot", hidden)
            .withColumn("is_bot", F.col("declared") | F.col("is_hidden_bot")))


def any_bot_signal(df: DataFrame, threshold: int = DEFAULT_BUSY_THRESHOLD,
                   words=SUSPICIOUS_AGENT_WORDS, out: str = "is_bot") -> DataFrame:
    """Add ``is_bot`` from every signal, keeping rows with a null address.

    A row is a bot if declared (value > 0), if its agent is suspicious, or if
    its non-null address has more than ``threshold`` rows in the input.
    """
    field = bot_field(df)
    declared = declared_positive(field) if field else F.lit(False)
    agent = mentions_any("ua_header", words) if "ua_header" in df.columns else F.lit(False)
    # The row signals come first, so that a job that doesn't return the agent's text doesn't shuffle it.
    counted = add_ip_request_counts(df.withColumn(out, declared | agent), keep_null_ip=True)
    busy = F.coalesce(F.col("request_count") > threshold, F.lit(False))
    return counted.withColumn(out, F.col(out) | busy).drop("request_count")


def top_bots(flagged: DataFrame, n: int = 10) -> DataFrame:
    """Addresses with bot rows, by total requests (non-bot rows included).

    ``first_seen`` and ``last_seen`` cover bot rows only; ``is_hidden`` is true
    if any bot row is a hidden bot. Ties go to the smaller address.
    """
    per_ip = (flagged.filter("is_bot").groupBy("ip")
              .agg(F.max("request_count").alias("total_requests"),
                   F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                   F.bool_or("is_hidden_bot").alias("is_hidden")))
    return top_k(per_ip, n, [F.desc("total_requests"), F.asc("ip")])


def bot_breakdown(flagged: DataFrame) -> DataFrame:
    """Human, declared and hidden request counts with shares of all rows."""
    totals = flagged.agg(
        F.count(F.lit(1)).alias("total_requests"),
        count_true(~F.col("is_bot")).alias("human_requests"),
        count_true(F.col("declared")).alias("declared_requests"),
        count_true(F.col("is_hidden_bot")).alias("hidden_requests"))
    return totals.withColumns({
        "bot_share": ratio(F.col("declared_requests") + F.col("hidden_requests"),
                           F.col("total_requests")),
        "hidden_share": ratio(F.col("hidden_requests"), F.col("total_requests")),
    })


def bot_use_per_ip(df: DataFrame, threshold: int = DEFAULT_BUSY_THRESHOLD,
                   words=SUSPICIOUS_AGENT_WORDS) -> DataFrame:
    """What ``detect_hidden_bots`` finds, summed per address without a join to rows.

    ``ip, total_requests, declared_requests, hidden_requests, first_seen,
    last_seen``; the times cover bot rows and are null without any. In a busy
    address every row is a bot.
    """
    field = bot_field(df)
    signals = flag_suspicious_agents(df.filter(F.col("ip").isNotNull()).withColumn(
        "declared", declared_positive(field) if field else F.lit(False)), words)
    shown = F.when(F.col("declared") | F.col("suspicious_ua"), F.col("ts"))
    per_ip = signals.select("ip", "ts", "declared", "suspicious_ua").groupBy("ip").agg(
        F.count(F.lit(1)).alias("total_requests"), count_true(F.col("declared")).alias("declared_requests"),
        count_true(~F.col("declared") & F.col("suspicious_ua")).alias("_suspicious"),
        F.min("ts").alias("_first"), F.max("ts").alias("_last"),
        F.min(shown).alias("_first_shown"), F.max(shown).alias("_last_shown"))
    busy = F.col("total_requests") > threshold
    return per_ip.select(
        "ip", "total_requests", "declared_requests",
        F.when(busy, F.col("total_requests") - F.col("declared_requests")).otherwise(F.col("_suspicious")).alias("hidden_requests"),
        F.when(busy, F.col("_first")).otherwise(F.col("_first_shown")).alias("first_seen"),
        F.when(busy, F.col("_last")).otherwise(F.col("_last_shown")).alias("last_seen"))


def top_bots_of(per_ip: DataFrame, n: int = 10) -> DataFrame:
    """``top_bots`` from ``bot_use_per_ip``."""
    bots = per_ip.filter("declared_requests + hidden_requests > 0").select(
        "ip", "total_requests", "first_seen", "last_seen", (F.col("hidden_requests") > 0).alias("is_hidden"))
    return top_k(bots, n, [F.desc("total_requests"), F.asc("ip")])


def bot_breakdown_of(per_ip: DataFrame) -> DataFrame:
    """``bot_breakdown`` from ``bot_use_per_ip``."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    sums = per_ip.agg(total("total_requests"), total("declared_requests"), total("hidden_requests"))
    bots = F.col("declared_requests") + F.col("hidden_requests")
    return sums.select("total_requests", (F.col("total_requests") - bots).alias("human_requests"),
                       "declared_requests", "hidden_requests", ratio(bots, F.col("total_requests")).alias("bot_share"),
                       ratio(F.col("hidden_requests"), F.col("total_requests")).alias("hidden_share"))


def bot_use_by_period(df: DataFrame, period: Column, name: str, threshold: int = DEFAULT_BUSY_THRESHOLD,
                      words=SUSPICIOUS_AGENT_WORDS) -> DataFrame:
    """What ``detect_hidden_bots`` finds, summed per ``period`` of non-null time.

    ``name, requests, human_requests, declared_requests, hidden_requests``. Rows
    are first summed per address and period, so an address has few rows left
    when its total decides whether it is busy.
    """
    field = bot_field(df)
    signals = flag_suspicious_agents(df.filter(F.col("ip").isNotNull()).withColumn(
        "declared", declared_positive(field) if field else F.lit(False)), words)
    per_ip = signals.select("ip", period.alias(name), "declared", "suspicious_ua").groupBy("ip", name).agg(
        F.count(F.lit(1)).alias("requests"), count_true(F.col("declared")).alias("declared"),
        count_true(~F.col("declared") & F.col("suspicious_ua")).alias("suspicious"))
    busy = F.sum("requests").over(Window.partitionBy("ip")) > threshold
    hidden = F.when(busy, F.col("requests") - F.col("declared")).otherwise(F.col("suspicious"))
    return (per_ip.withColumn("hidden", hidden).filter(F.col(name).isNotNull()).groupBy(name)
            .agg(F.sum("requests").alias("requests"),
                 F.sum(F.col("requests") - F.col("declared") - F.col("hidden")).alias("human_requests"),
                 F.sum("declared").alias("declared_requests"), F.sum("hidden").alias("hidden_requests")))


def hourly_bot_activity(df: DataFrame, threshold: int = DEFAULT_BUSY_THRESHOLD) -> DataFrame:
    """Per UTC hour of day: all rows that have an address, and the human, declared and hidden ones among them."""
    return bot_use_by_period(df, utc_hour("ts"), "hour", threshold)


def bot_events(flagged: DataFrame) -> DataFrame:
    """Every declared or hidden bot row."""
    return flagged.filter("is_bot")


def bot_value_profile(df: DataFrame, source: str, col: str = "ua_is_bot") -> DataFrame:
    """How each raw declared-bot value reads under every rule.

    One row per distinct raw text (null is its own row) with its row count,
    the numeric reading, and the ``positive``, ``nonzero`` and exactly-1 rules.
    """
    raw = F.col(col).cast("string").alias("raw_value")
    counts = df.groupBy(raw).agg(F.count(F.lit(1)).alias("rows"))
    value = bot_number("raw_value")
    return counts.select(
        F.lit(source).alias("source"), "raw_value", "rows",
        value.alias("value"),
        declared_positive("raw_value").alias("positive"),
        F.coalesce(value != 0, F.lit(False)).alias("nonzero"),
        declared_exactly_one("raw_value").alias("dropped_as_declared"))
