"""Ordered steps within groups: page-counter breaks and arrival lateness.

A plain ``Window.partitionBy(session).orderBy(row_seq)`` sends every row of a
session to one task, and a crawler session can hold a large share of the log.
``ordered_steps`` therefore splits groups of more than ``2**chunk_bits`` rows
into chunks of the order column (``order >> chunk_bits``), numbers rows and takes
the previous value inside each chunk, and stitches the chunks together with one
summary row each. All other groups stay whole, so their rows move once. The
result is exact and no task holds more than ``2**chunk_bits`` rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.operators.common import ratio, require_columns
from hitlens.session import materialize

DEFAULT_CHUNK_BITS = 20
USER = "randPAS_user_agent_id"
SESSION = "randPAS_session_id"
COUNTER = "page_view_order_number"


def ordered_steps(df: DataFrame, keys, order: str, value: str,
                  chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Add ``event_index`` (0-based position within the group by ``order``) and
    ``previous_value`` (``value`` of the row before, null for the first row).

    ``order`` must be a unique, non-null integer column and the keys not null.
    """
    keys = list(keys)
    require_columns(df, [*keys, order, value])
    # At most one group per 2**chunk_bits rows of input is this large.
    large = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
                        .filter(F.col("_rows") > 1 << chunk_bits).select(*keys, F.lit(True).alias("_large")), "large-groups")
    chunk = F.shiftright(F.col(order), chunk_bits)
    chunked = df.join(large, keys, "left").withColumn("_chunk", F.when(F.col("_large"), chunk)).drop("_large")
    local = Window.partitionBy(*keys, "_chunk").orderBy(order)
    stepped = chunked.withColumns({
        "event_index": (F.row_number().over(local) - 1).cast("long"), "previous_value": F.lag(value).over(local)})
    if large.isEmpty():
        return stepped.drop("_chunk")
    summary = (df.join(large, keys).groupBy(*keys, chunk.alias("_chunk"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.max_by(value, order).alias("_last_value")))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    offsets = summary.select(
        *keys, "_chunk", F.sum("_rows").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
        F.lag("_last_value").over(across).alias("_previous_chunk_value"))
    previous = F.when(F.col("event_index") == 0, F.col("_previous_chunk_value")).otherwise(F.col("previous_value"))
    return (stepped.join(offsets, [*keys, "_chunk"], "left")
            .withColumn("previous_value", previous)
            .withColumn("event_index", F.col("event_index") + F.coalesce("_offset", F.lit(0)))
            .drop("_chunk", "_offset", "_previous_chunk_value"))


def counter_rows(df: DataFrame, user_col: str = USER, session_col: str = SESSION, order: str = "row_seq",
                 counter: str = COUNTER, carry=()) -> DataFrame:
    """Rows that have a user, a session and a page counter, under their report names."""
    return (df.filter(F.col(user_col).isNotNull() & F.col(session_col).isNotNull() & F.col(counter).isNotNull())
            .select(F.col(user_col).alias("user_id"), F.col(session_col).alias("session_id"),
                    F.col(order).alias("row_seq"), F.col(counter).cast("long").alias("page_view_order_number"), *carry))


def counter_breaks(steps: DataFrame, carry=()) -> DataFrame:
    """Rows whose counter falls below ``previous_value`` (``reset``) or jumps by more than 1 (``skip``)."""
    delta = F.col("page_view_order_number") - F.col("previous_value")
    kind = F.when(delta < 0, F.lit("reset")).when(delta > 1, F.lit("skip"))
    return steps.withColumn("anomaly_type", kind).filter(F.col("anomaly_type").isNotNull()).select(
        "user_id", "session_id", "row_seq", "event_index", "page_view_order_number",
        F.col("previous_value").alias("previous_number"), delta.alias("delta"), "anomaly_type", *carry)


def page_order_anomalies(df: DataFrame, user_col: str = USER, session_col: str = SESSION,
                         order: str = "row_seq", counter: str = COUNTER,
                         carry=(), chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Breaks in each session's page counter, in ``order`` (file order).

    Rows with a null user, session or counter are dropped. Each row after the
    first of its (user, session) is compared with the one before it:
    ``reset`` when the delta is negative, ``skip`` when it is above 1. Extra
    columns in ``carry`` are passed through.
    """
    rows = counter_rows(df, user_col, session_col, order, counter, carry)
    return counter_breaks(ordered_steps(rows, ["user_id", "session_id"], "row_seq", "page_view_order_number", chunk_bits),
                          carry)


def page_anomaly_types(anomalies: DataFrame) -> DataFrame:
    """Count and percentage of each anomaly type; the percentages add up to 100."""
    counts = anomalies.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("anomalies"))
    total = F.sum("anomalies").over(Window.partitionBy())
    return counts.withColumn("percentage", F.col("anomalies") * F.lit(100.0) / total)


def page_anomaly_rate(df: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Normal (all rows minus anomalies) against anomalous records, in one row."""
    marks = (df.select(F.lit(1).alias("_all"), F.lit(0).alias("_bad"))
             .unionByName(anomalies.select(F.lit(0).alias("_all"), F.lit(1).alias("_bad"))))
    both = marks.agg(F.coalesce(F.sum("_all"), F.lit(0)).cast("long").alias("total_records"),
                     F.coalesce(F.sum("_bad"), F.lit(0)).cast("long").alias("anomalous_records"))
    return both.select(
        "total_records",
        (F.col("total_records") - F.col("anomalous_records")).alias("normal_records"),
        "anomalous_records",
        ratio(F.col("anomalous_records"), F.col("total_records")).alias("anomaly_share"))


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows with a smaller ``order``.

    Global prefix maxima in two levels: within chunks of the order column,
    and across chunks through one summary row per chunk. Only the summary
    window runs in a single task; it holds one row per chunk.
    """
    require_columns(df, [order, value])
    chunked = df.withColumn("_chunk", F.shiftright(F.col(order), chunk_bits))
    local = (Window.partitionBy("_chunk").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    stepped = chunked.withColumn("_local_max", F.max(value).over(local))
    summary = stepped.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    across = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select("_chunk", F.max("_chunk_max").over(across).alias("_before"))
    joined = stepped.join(before, "_chunk", "inner")
    best = F.greatest(F.col("_local_max"), F.col("_before"))
    return joined.withColumn(out, best).drop("_chunk", "_local_max", "_before")
