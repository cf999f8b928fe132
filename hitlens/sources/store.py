"""A stored log that knows which version of each daily file it holds.

Late hits put rows of one day into several daily files, and a file may be delivered
again in corrected form. Every load therefore writes into partitions of its own, and a
small table of loaded files says which load counts for each file. Readers see only the
rows of those loads: a file's new version replaces all its earlier rows, also on dates
that the new version lacks, and rows in quarantine too.

The entry in the table of files is written last. A load that stops before leaves
rows that no reader sees, and can be repeated. Nothing that was written is removed.
One load runs at a time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.functions.timeparts import utc_date
from hitlens.sources.log import LOG_SCHEMA, RAW_ROW

_PLACE = [T.StructField("source", T.StringType()), T.StructField("load", T.StringType())]
LOG_ROWS = T.StructType([*LOG_SCHEMA.fields, T.StructField("date", T.DateType()), *_PLACE])
QUARANTINE_ROWS = T.StructType([*LOG_SCHEMA.fields, T.StructField("ts_text", T.StringType()),
                                T.StructField(RAW_ROW, T.StringType()), *_PLACE])
FILES = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("src_file", T.StringType()),
    T.StructField("version", T.IntegerType()), T.StructField("load", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("quarantined_rows", T.LongType()),
    T.StructField("dates", T.ArrayType(T.DateType()))])

def newest(entries: list[Row]) -> list[Row]:
    """Of entries sorted by load, the one of each daily file that counts."""
    held: dict = {}
    for e in entries:
        if e.version >= held.get((e.source, e.src_file), e).version:
            held[e.source, e.src_file] = e
    return list(held.values())


def load_number(entries: list[Row]) -> int:
    """Number of the last finished load; 0 before the first."""
    return max((int(e.load.split("-")[0]) for e in entries), default=0)


#: Makes a table of partial results, with a column ``date``, from the new log rows of a load.
Derive = Callable[[DataFrame], DataFrame]


class LogStore:
    """A log table below ``folder``, partitioned by date and load.

    ``derived`` names further tables that each load fills from its own rows, such as
    partial statistics. They are versioned like the log; see ``derived_rows``.
    """

    def __init__(self, spark: SparkSession, folder: str, derived: dict[str, Derive] | None = None):
        self.spark, self.folder, self.derived = spark, folder.rstrip("/"), derived or {}

    def _read(self, name: str, schema: T.StructType, part: str = "") -> DataFrame:
        """A table of the store, empty if nothing was written yet."""
        path = f"{self.folder}/{name}"
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path + part).select(*schema.names)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def history(self) -> DataFrame:
        """Every version of every daily file that was loaded, with its rows and their dates."""
        return self._read("files", FILES)

    def entries(self) -> list[Row]:
        """The rows of ``history``, sorted by load. They are few: one for each delivery of a daily file."""
        return sorted(self.history().collect(), key=lambda e: e.load)

    def files(self) -> DataFrame:
        """The version of each daily file that counts: the newest, and of equal ones the last loaded."""
        return self.spark.createDataFrame(newest(self.entries()), FILES)

    def current(self, rows: DataFrame) -> DataFrame:
        """The rows of a table of the store whose daily file still stands in the version they came with."""
        held = self.files().select(*(F.col(c).alias(f"_{c}") for c in ("source", "src_file", "load")))
        same = F.lit(True)
        for c in ("load", "source", "src_file"):
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        return rows.join(held, same, "left_semi")

    def log(self) -> DataFrame:
        """All rows with a readable time, with ``date``, ``source`` and ``load``."""
        return self.current(self._read("log", LOG_ROWS))

    def quarantine(self) -> DataFrame:
        """Rows without a readable time, with the row as it came."""
        return self.current(self._read("quarantine", QUARANTINE_ROWS))

    def derived_rows(self, name: str, schema: T.StructType) -> DataFrame:
        """The rows of a derived table that still count; ``schema`` names its columns."""
        return self.current(self._read(name, schema))

    def load(self, rows: DataFrame, delivered: Iterable[tuple[str, str]] | None = None, version: int | None = None) -> str | None:
        """Add daily files to the log; returns the name of the load, or None if nothing was new.

        ``rows`` is a typed log with ``ts_text`` and ``raw_row``, and optionally ``source``,
        which keeps files of one name from several exports apart. ``delivered`` lists the
        files as ``(source, src_file)``; without it they are those in ``rows``, so a file
        that has become empty must be listed. ``version`` is the version of all these
        files: what is held in the same or a newer one stays. Without it the files
        replace what is held.
        """
        if "source" not in rows.columns:
            rows = rows.withColumn("source", F.lit(""))
        entries = self.entries()
        held = {(e.source, e.src_file): e.version for e in newest(entries)}
        if delivered is None:
            delivered = [tuple(r) for r in rows.select("source", "src_file").distinct().collect()]
        wanted = [f for f in delivered if version is None or held.get(f, 0) < version]
        if not wanted:
            return None
        if len(wanted) < len(set(delivered)):
            new = self.spark.createDataFrame(wanted, "_source string, _src_file string")
            rows = rows.join(new, F.col("source").eqNullSafe(F.col("_source")) & F.col("src_file").eqNullSafe(F.col("_src_file")), "left_semi")
        load = f"{load_number(entries) + 1:08d}-{os.urandom(4).hex()}"
        dated = rows.withColumn("load", F.lit(load)).withColumn("date", utc_date("ts"))
        self._append("log", dated.filter("ts is not null").select(*LOG_ROWS.names), "date", "load")
        self._append("quarantine", dated.filter("ts is null").select(*QUARANTINE_ROWS.names), "load")
        written = self._read("log", LOG_ROWS, f"/date=*/load={load}")
        for name, derive in self.derived.items():
            self._append(name, derive(written), "date", "load")

        of_file = [F.col("source"), F.col("src_file")]
        log = written.groupBy(*of_file).agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("date")).alias("dates"))
        bad = self._read("quarantine", QUARANTINE_ROWS, f"/load={load}").groupBy(*of_file).agg(F.count(F.lit(1)).alias("quarantined_rows"))
        found = {(r.source, r.src_file): r.asDict() for r in log.collect()}
        for r in bad.collect():
            found.setdefault((r.source, r.src_file), {}).update(r.asDict())
        entries = [(source, name, version or held.get((source, name), 0) + 1, load, f.get("rows", 0), f.get("quarantined_rows", 0), f.get("dates", []))
                   for source, name in wanted for f in [found.get((source, name), {})]]
        self._append("files", self.spark.createDataFrame(entries, FILES).coalesce(1), "load")
        return load

    def _append(self, name: str, rows: DataFrame, *parts: str) -> None:
        rows.write.mode("append").partitionBy(*parts).parquet(f"{self.folder}/{name}")
