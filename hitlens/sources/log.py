"""The event log: one row per hit, one Parquet file per day, two layouts.

The current layout (``hits``) is already typed. An older exporter wrote the
same hits with text times and bot values, 0/1 device flags, the session column
spelled ``randPASS_session_id`` and no user-agent column. ``read_legacy_hits``
turns that layout into the typed one with built-in expressions only, so the
conversion runs inside the scan's whole-stage code and column pruning still
reaches the Parquet reader.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.flags import BOT_VALUE, bot_number, whole_number_int
from hitlens.functions.timeparts import parse_utc_text

# Column names and types of the typed log, in export order.
LOG_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("event", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ua_is_bot", T.IntegerType()),
    T.StructField("ua_header", T.StringType()),
    T.StructField("randPAS_user_agent_id", T.StringType()),
    T.StructField("randPAS_session_id", T.StringType()),
    T.StructField("page_view_order_number", T.LongType()),
    T.StructField("ua_is_pc", T.BooleanType()),
    T.StructField("ua_is_mobile", T.BooleanType()),
    T.StructField("ua_is_tablet", T.BooleanType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("main_rubric_id", T.LongType()),
    T.StructField("content_is_longread", T.BooleanType()),
    T.StructField("content_editor_id", T.LongType()),
    T.StructField("content_author_ids", T.ArrayType(T.StringType())),
])
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

# Columns that describe a hit; row_seq and src_file only locate it in the export.
DATA_COLUMNS = tuple(c for c in LOG_COLUMNS if c not in ("row_seq", "src_file"))

# The older layout as the exporter wrote it.
LEGACY_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("ua_is_bot", T.StringType()),
    T.StructField("randPAS_user_agent_id", T.StringType()),
    T.StructField("randPASS_session_id", T.StringType()),
    T.StructField("page_view_order_number", T.LongType()),
    T.StructField("ua_is_pc", T.ByteType()),
    T.StructField("ua_is_mobile", T.ByteType()),
    T.StructField("ua_is_tablet", T.ByteType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("main_rubric_id", T.LongType()),
    T.StructField("content_is_longread", T.BooleanType()),
    T.StructField("content_editor_id", T.LongType()),
    T.StructField("content_author_ids", T.ArrayType(T.StringType())),
])

LEGACY_SESSION_COLUMN = "randPASS_session_id"


#: A row as it came, as JSON text.
RAW_ROW = "raw_row"


@dataclass(frozen=True)
class LogTables:
    """Where the tables of one log live: current layout, old layout, schedule."""

    hits: str
    hits_legacy: str
    tv_schedule: str

    @classmethod
    def in_folder(cls, folder: str) -> "LogTables":
        base = folder.rstrip("/")
        return cls(f"{base}/hits.parquet", f"{base}/hits_legacy.parquet",
                   f"{base}/tv_schedule.parquet")


def _require(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s) {missing}")


def read_hits(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """The current layout, optionally reduced to ``columns``."""
    df = spark.read.parquet(path)
    if columns is not None:
        _require(df, columns, path)
        df = df.select(*columns)
    return df


def _flag(col: str) -> Column:
    value = F.col(col)
    return F.when(value == 1, F.lit(True)).when(value == 0, F.lit(False))


def legacy_to_typed(raw: DataFrame) -> DataFrame:
    """Convert rows of the older layout to the typed layout.

    Text times are read as UTC (empty or unreadable gives null), bot text as a
    whole number (else null), 0/1 flags as booleans; the session column gets
    its current name and the missing user agent is null. The raw time text is
    kept as ``ts_text`` so rows with unreadable times can be quarantined.
    """
    present = set(raw.columns)
    session = (F.col(LEGACY_SESSION_COLUMN) if LEGACY_SESSION_COLUMN in present
               else F.col("randPAS_session_id") if "randPAS_session_id" in present
               else F.lit(None))
    converted = {
        "ts": parse_utc_text(F.col("ts").cast("string")),
        "ua_is_bot": whole_number_int("ua_is_bot") if "ua_is_bot" in present else None,
        "ua_header": F.col("ua_header") if "ua_header" in present else None,
        "randPAS_session_id": session,
        "ua_is_pc": _flag("ua_is_pc") if "ua_is_pc" in present else None,
        "ua_is_mobile": _flag("ua_is_mobile") if "ua_is_mobile" in present else None,
        "ua_is_tablet": _flag("ua_is_tablet") if "ua_is_tablet" in present else None,
    }
    cols = []
    for field in LOG_SCHEMA.fields:
        expr = converted.get(field.name, F.col(field.name) if field.name in present else None)
        if expr is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(expr.cast(field.dataType).alias(field.name))
    cols.append(F.col("ts").cast("string").alias("ts_text"))
    value = bot_number("ua_is_bot") if "ua_is_bot" in present else F.lit(None).cast("double")
    cols.append(value.alias(BOT_VALUE))
    if RAW_ROW in present:
        cols.append(F.col(RAW_ROW))
    return raw.select(*cols)


def read_legacy_hits(spark: SparkSession, path: str, columns=None,
                     keep_ts_text: bool = False, with_bot_value: bool = False) -> DataFrame:
    """The older layout converted to the typed one (see ``legacy_to_typed``).

    ``with_bot_value`` adds ``ua_is_bot_value``, the exact numeric reading of
    the bot text, which the bot rules use in place of the whole-number field.
    """
    df = legacy_to_typed(spark.read.parquet(path))
    extra = (["ts_text"] if keep_ts_text else []) + \
        ([BOT_VALUE] if with_bot_value and (columns is None or "ua_is_bot" in columns) else [])
    base = list(columns) if columns is not None else list(LOG_COLUMNS)
    return df.select(*base, *extra)


def read_log(spark: SparkSession, hits_path: str | None, legacy_path: str | None,
             columns=None) -> DataFrame:
    """The whole log: both layouts unioned by column name, or one of them if the other has no path.

    ``columns`` limits the read; Catalyst prunes each scan to what the
    converted columns need. When the bot field is read, ``ua_is_bot_value``
    carries its exact numeric reading, so bot rules also see fractional
    legacy text that the whole-number ``ua_is_bot`` cannot hold.
    """
    if hits_path is None:
        return read_legacy_hits(spark, legacy_path, columns, with_bot_value=True)
    current = read_hits(spark, hits_path, columns)
    if legacy_path is None:
        return current
    with_value = columns is None or "ua_is_bot" in columns
    legacy = read_legacy_hits(spark, legacy_path, columns, with_bot_value=with_value)
    if columns is None:
        current = current.select(*LOG_COLUMNS)
    if with_value:
        current = current.withColumn(BOT_VALUE, F.col("ua_is_bot").cast("double"))
    return current.unionByName(legacy)


def is_legacy_schema(schema: T.StructType) -> bool:
    """Whether rows of this schema come from the older exporter."""
    names = set(schema.fieldNames())
    ts_type = schema["ts"].dataType if "ts" in names else None
    return LEGACY_SESSION_COLUMN in names or isinstance(ts_type, T.StringType)


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Direct entries of ``folder`` matching a glob, on any file system.

    An entry is a Parquet file, or a folder of part files as Spark writes one.
    The binary-file source lists them without reading their contents.
    """
    base = folder.rstrip("/")
    try:
        files = spark.read.format("binaryFile").load(f"{base}/{pattern}").select("path").collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    within = re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", base) + "/"

    def entry(path: str) -> str:
        start = path.find(within)
        end = path.find("/", start + len(within)) if start >= 0 else -1
        return path if end < 0 else path[:end]

    return sorted({entry(r.path) for r in files})


#: What Spark says of a file that is no readable Parquet file. Other errors, such as storage failures, are raised.
UNREADABLE = ("is not a Parquet file", "Could not read footer", "CANNOT_READ_FILE_FOOTER", "UNABLE_TO_INFER_SCHEMA")
MIXED_LAYOUTS = "CANNOT_MERGE_SCHEMAS"


def open_by_layout(spark: SparkSession, paths) -> tuple[list[DataFrame], list[str]]:
    """Open log files in groups of one layout: a DataFrame for each group, and the unreadable files.

    Spark reads the footers of a group in one job on the executors. A group that mixes
    layouts or holds an unreadable file is halved, so a log that changed its layout
    once takes a few jobs, however many files it has.
    """
    paths = list(paths)
    if not paths:
        return [], []
    try:
        return [spark.read.option("mergeSchema", "true").parquet(*paths)], []
    except Exception as e:
        if not any(sign in str(e) for sign in (*UNREADABLE, MIXED_LAYOUTS)):
            raise
    if len(paths) == 1:
        return [], paths
    halves = [open_by_layout(spark, part) for part in (paths[:len(paths) // 2], paths[len(paths) // 2:])]
    return halves[0][0] + halves[1][0], halves[0][1] + halves[1][1]


def read_log_files(spark: SparkSession, paths, keep_ts_text: bool = False,
                   with_bot_value: bool = False) -> DataFrame:
    """Read log files of either layout as one typed log.

    A file that is no readable Parquet file is skipped with a warning that names
    it (``open_by_layout`` returns such files); any other error is raised, also
    damage met while reading rows. The other files are grouped by layout, each
    group is read in one scan and converted, and the groups are unioned by
    column name. Raises when no file can be read.

    ``keep_ts_text`` adds the raw time text and ``raw_row``, the row as it came,
    as JSON. ``with_bot_value`` adds ``ua_is_bot_value`` (see ``read_log``).
    """
    groups, unreadable = open_by_layout(spark, paths)
    if unreadable:
        logging.getLogger(__name__).warning("skipped unreadable log files: %s", ", ".join(unreadable))
    if not groups:
        raise FileNotFoundError(f"no readable log file among {list(paths)!r}")
    parts = []
    for raw in groups:
        convert = legacy_to_typed if is_legacy_schema(raw.schema) else _current_to_typed
        typed = convert(raw.withColumn(RAW_ROW, F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))
        parts.append(typed.select(*LOG_COLUMNS, *(["ts_text", RAW_ROW] if keep_ts_text else []),
                                  *([BOT_VALUE] if with_bot_value else [])))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _current_to_typed(raw: DataFrame) -> DataFrame:
    """Rows of the current layout with every column of the log; absent ones are null."""
    cols = [(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in LOG_SCHEMA.fields]
    bot = F.col("ua_is_bot") if "ua_is_bot" in raw.columns else F.lit(None)
    return raw.select(*cols, F.col("ts").cast("string").alias("ts_text"), bot.cast("double").alias(BOT_VALUE),
                      *([RAW_ROW] if RAW_ROW in raw.columns else []))


def read_daily_files(spark: SparkSession, folder: str,
                     pattern: str = "data_*.parquet",
                     fallback_pattern: str | None = "*.parquet",
                     keep_ts_text: bool = False, with_bot_value: bool = False) -> DataFrame:
    """Read a folder of daily log files of either layout as one typed log.

    Files matching ``pattern`` are read, or, when none does, every file
    matching ``fallback_pattern``; see ``read_log_files`` for the rest.
    """
    paths = list_files(spark, folder, pattern)
    if not paths and fallback_pattern:
        paths = list_files(spark, folder, fallback_pattern)
    if not paths:
        raise FileNotFoundError(f"no log file in {folder!r}")
    return read_log_files(spark, paths, keep_ts_text, with_bot_value)
