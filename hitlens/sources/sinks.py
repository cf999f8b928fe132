"""CSV reports.

Spark's CSV writer rejects arrays and structs, so nested values are written as
JSON text. Reports are written by Spark's executors, one file per partition,
into a folder per report.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def nested_as_text(df: DataFrame) -> DataFrame:
    """Replace array, map and struct columns by their JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def run_stamp(now: datetime | None = None) -> str:
    return (now or datetime.now(timezone.utc)).strftime(STAMP_FORMAT)


def write_csv_report(df: DataFrame, folder: str, name: str, stamp: str | None = None,
                     skip_empty: bool = False, mode: str = "errorifexists") -> str | None:
    """Write ``df`` as CSV with a header to ``folder/name[_stamp]``.

    An existing report folder is an error unless ``mode`` says otherwise, so
    a report never replaces files it did not write. With ``skip_empty`` an
    empty result is not written and None is returned; the emptiness test
    reads at most one row. Values are written exactly: white space around text
    stays, and times have microseconds.
    """
    if skip_empty and df.isEmpty():
        return None
    target = f"{folder.rstrip('/')}/{name}" + (f"_{stamp}" if stamp else "")
    (nested_as_text(df).write.mode(mode).option("header", "true")
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(target))
    return target
