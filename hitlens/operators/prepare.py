"""Preparation: calendar parts, bot flags, device flags and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.functions.flags import bot_field, declared_bot, declared_exactly_one
from hitlens.functions.timeparts import utc_date, utc_hour, utc_minute_of_hour
from hitlens.operators.common import require_columns
from hitlens.session import materialize
from hitlens.sources.log import BOT_VALUE, DATA_COLUMNS

DEVICE_FLAGS = ("ua_is_pc", "ua_is_mobile", "ua_is_tablet")


def add_time_parts(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``date``, ``hour`` and ``minute`` of ``ts`` in UTC; null for a null time."""
    require_columns(df, [ts])
    return df.withColumns({"date": utc_date(ts), "hour": utc_hour(ts),
                           "minute": utc_minute_of_hour(ts)})


def flag_declared_bots(df: DataFrame, rule: str = "positive", out: str = "is_bot",
                       col: str | None = None) -> DataFrame:
    """Add a never-null ``is_bot`` from the declared-bot field.

    ``rule`` is ``positive`` (value > 0) or ``nonzero`` (present and not 0).
    Without the field every row is a non-bot.
    """
    col = col or bot_field(df) or "ua_is_bot"
    if col not in df.columns:
        return df.withColumn(out, F.lit(False))
    return df.withColumn(out, declared_bot(col, rule))


def normalize_devices(df: DataFrame) -> DataFrame:
    """Make device flags never null (absent or null is false) and ensure a
    ``randPAS_session_id`` column, taken from the old spelling if needed."""
    out = df
    if "randPAS_session_id" not in out.columns:
        if "randPASS_session_id" in out.columns:
            out = out.withColumnRenamed("randPASS_session_id", "randPAS_session_id")
        else:
            out = out.withColumn("randPAS_session_id", F.lit(None).cast("string"))
    fills = {}
    for flag in DEVICE_FLAGS:
        value = F.col(flag).cast("boolean") if flag in out.columns else F.lit(None)
        fills[flag] = F.coalesce(value, F.lit(False))
    return out.withColumns(fills)


def resent_rows(df: DataFrame, data_columns=DATA_COLUMNS, order: str = "row_seq",
                fingerprint=F.xxhash64) -> DataFrame:
    """The ``order`` values of rows equal to an earlier row in every data column.

    Equality is exact: null equals null and lists compare element by element. ``order``
    must be unique. The whole log moves only as 64-bit fingerprints; rows that share
    one are written once and compared in full.
    """
    require_columns(df, [order])
    data = [c for c in data_columns if c in df.columns]
    marked = df.select(order, *data).withColumn("_print", fingerprint(*[F.col(c) for c in data]))
    shared = materialize(marked.groupBy("_print").agg(F.count(F.lit(1)).alias("_rows"))
                         .filter("_rows > 1").select("_print"), "shared-row-prints")
    compared = materialize(marked.join(shared, "_print", "left_semi").drop("_print"), "rows-with-copies")
    first = compared.groupBy(*data).agg(F.min(order).alias(order)).select(order)
    return materialize(compared.select(order).join(first, order, "left_anti"), "resent-rows")


def dedup_events(df: DataFrame, data_columns=DATA_COLUMNS, order: str = "row_seq",
                 fingerprint=F.xxhash64) -> DataFrame:
    """Drop rows equal to an earlier row (by ``order``) in every data column (see ``resent_rows``).

    The exact reading of the bot text counts as data where the log carries it. The log
    moves in full once at most, when its copies are too many to be sent to every task.
    """
    copies = resent_rows(df, (*data_columns, BOT_VALUE), order, fingerprint)
    return df.join(copies, order, "left_anti").select(*df.columns)


def resent_copies(df: DataFrame, data_columns=DATA_COLUMNS) -> DataFrame:
    """Groups of equal rows with more than one member: data columns and ``copies``."""
    data = [c for c in (*data_columns, BOT_VALUE) if c in df.columns]
    return (df.groupBy(*data).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def drop_declared_bots(df: DataFrame, col: str | None = None) -> DataFrame:
    """Remove rows whose declared-bot value is exactly 1; null, 0, 2 and -1 stay."""
    col = col or bot_field(df) or "ua_is_bot"
    require_columns(df, [col])
    return df.filter(~declared_exactly_one(col))
