"""Device usage within sessions.

Per-session facts are aggregates keyed by the session id and joined back to
rows where a row-level flag is needed; a crawler session holding a large
share of the log is combined map-side and never lands in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.operators.common import count_true, join_key_aggregate, ratio, require_columns
from hitlens.operators.prepare import DEVICE_FLAGS

SESSION = "randPAS_session_id"
MULTI_DEVICE_RULES = ("flag_total", "distinct_types")
DEVICE_LABELS = ("pc", "mobile", "tablet", "Multi-Device", "Null-Device")


def _filled(flag: str):
    return F.coalesce(F.col(flag), F.lit(False))


def conflicting_device_flags(df: DataFrame) -> DataFrame:
    """Rows with two or more device flags set (nulls as false), with ``flags_set``."""
    require_columns(df, DEVICE_FLAGS)
    flags_set = sum(_filled(f).cast("int") for f in DEVICE_FLAGS)
    return (df.withColumns({f: _filled(f) for f in DEVICE_FLAGS})
            .withColumn("flags_set", flags_set).filter(F.col("flags_set") >= 2))


def session_device_use(df: DataFrame, session: str = SESSION) -> DataFrame:
    """Per non-null session: whether any row sets each flag, the number of types
    used, the total of set flags over its rows, and whether a row has all three
    flags null."""
    require_columns(df, [session, *DEVICE_FLAGS])
    aggs = [F.bool_or(_filled(f)).alias(f) for f in DEVICE_FLAGS]
    aggs.append(F.sum(sum(_filled(f).cast("int") for f in DEVICE_FLAGS)).alias("flag_total"))
    aggs.append(F.count(F.lit(1)).alias("rows"))
    aggs.append(F.bool_or(F.col(DEVICE_FLAGS[0]).isNull() & F.col(DEVICE_FLAGS[1]).isNull()
                          & F.col(DEVICE_FLAGS[2]).isNull()).alias("has_null_device"))
    per_session = df.filter(F.col(session).isNotNull()).groupBy(session).agg(*aggs)
    return per_session.withColumn(
        "device_count", sum(F.col(f).cast("int") for f in DEVICE_FLAGS))


def flag_multi_device_sessions(df: DataFrame, rule: str = "flag_total",
                               session: str = SESSION) -> DataFrame:
    """Add ``is_multi_device_session`` to every row; false for a null session.

    ``flag_total``: the session's set flags summed over its rows exceed 1, so
    two PC hits count. ``distinct_types``: the session used two or more types.
    """
    if rule not in MULTI_DEVICE_RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {MULTI_DEVICE_RULES}")
    use = session_device_use(df, session)
    test = F.col("flag_total") > 1 if rule == "flag_total" else F.col("device_count") >= 2
    per_session = use.select(session, "rows", test.alias("is_multi_device_session"))
    salt = "row_seq" if "row_seq" in df.columns else session
    return (join_key_aggregate(df, per_session, session, "rows", "left", salt).drop("rows")
            .withColumn("is_multi_device_session",
                        F.coalesce("is_multi_device_session", F.lit(False))))


def multi_device_counts(flagged: DataFrame) -> DataFrame:
    """Rows inside and outside multi-device sessions (rows, not sessions)."""
    return flagged.agg(count_true(F.col("is_multi_device_session")).alias("multi_device_rows"),
                       count_true(~F.col("is_multi_device_session")).alias("single_device_rows"))


def multi_device_row_totals(df: DataFrame, session: str = SESSION) -> DataFrame:
    """``multi_device_counts`` under the ``flag_total`` rule, from session totals without a join to rows."""
    inside = F.coalesce(F.sum(F.when(F.col("flag_total") > 1, F.col("rows"))), F.lit(0)).alias("multi_device_rows")
    counted = session_device_use(df, session).agg(inside)
    return counted.crossJoin(df.agg(F.count(F.lit(1)).alias("_all"))).select(
        "multi_device_rows", (F.col("_all") - F.col("multi_device_rows")).alias("single_device_rows"))


def multi_device_sessions(df: DataFrame, session: str = SESSION) -> DataFrame:
    """Sessions that used two or more device types, with the types used."""
    return (session_device_use(df, session).filter(F.col("device_count") >= 2)
            .select(session, *DEVICE_FLAGS, "device_count"))


def device_proportions(df: DataFrame, nulls_as_false: bool = True,
                       session: str = SESSION) -> DataFrame:
    """Share of distinct sessions using each type, several types, or none.

    With ``nulls_as_false`` null flags are filled before the tests, so no
    session can count as ``Null-Device``; otherwise ``Null-Device`` counts
    sessions with a row whose three flags are all null. Shares overlap.
    """
    use = session_device_use(df, session)
    null_device = F.lit(False) if nulls_as_false else F.col("has_null_device")
    totals = use.agg(
        F.count(F.lit(1)).alias("_all"),
        *[count_true(F.col(f)).alias(label) for f, label in zip(DEVICE_FLAGS, DEVICE_LABELS)],
        count_true(F.col("device_count") >= 2).alias("Multi-Device"),
        count_true(null_device).alias("Null-Device"))
    entries = [F.struct(F.lit(label).alias("device"), F.col(label).alias("sessions"),
                        ratio(F.col(label), F.col("_all")).alias("share"))
               for label in DEVICE_LABELS]
    return totals.select(F.explode(F.array(*entries)).alias("_r")).select("_r.*")


def hourly_sessions(df: DataFrame, session: str = SESSION, approximate: bool = False,
                    rsd: float = 0.01) -> DataFrame:
    """Distinct non-null sessions per UTC hour of day over all days.

    With ``approximate`` the count is a HyperLogLog++ estimate with relative
    standard deviation ``rsd``, which needs no exact distinct shuffle.
    """
    from hitlens.functions.timeparts import utc_hour
    counted = (F.approx_count_distinct(session, rsd) if approximate
               else F.count_distinct(session))
    return (df.filter(F.col("ts").isNotNull()).groupBy(utc_hour("ts").alias("hour"))
            .agg(counted.cast("long").alias("sessions")))
