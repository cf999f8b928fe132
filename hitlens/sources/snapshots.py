"""Tables published as whole snapshots, which readers switch to at once.

A snapshot is a new folder that holds one or more tables and, written last, a mark that
it is complete. Readers take the newest complete one, so they never see a snapshot that
is half written or half removed, and the tables in it always belong together.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARK = "complete"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made, on any file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def snapshot_number(name: str) -> int:
    return int(name.split("-")[1])


class Snapshots:
    """Snapshots below ``folder`` with the tables named in ``schemas``.

    Of the snapshots that this object has published, the newest ``keep`` stay and older
    ones are removed. Those of earlier runs are never removed; leave them to the retention of
    the folder. With at least two kept, a reader may finish on the one before the newest.
    One writer works at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, T.StructType], keep: int = 2):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.spark, self.folder, self.schemas, self.keep = spark, folder.rstrip("/"), schemas, keep
        self._made: list[str] = []

    def complete(self) -> list[str]:
        """Names of all complete snapshots, the oldest first."""
        try:
            marks = self.spark.read.format("binaryFile").load(f"{self.folder}/snapshot-*/{_MARK}").select("path").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({re.search(rf"/(snapshot-[^/]+)/{_MARK}/", r.path)[1] for r in marks})

    def tables(self) -> dict[str, DataFrame]:
        """The tables of the newest complete snapshot, empty ones before the first."""
        newest = self.complete()[-1:]
        if not newest:
            return {name: self.spark.createDataFrame([], schema) for name, schema in self.schemas.items()}
        return self.tables_of(newest[0])

    def tables_of(self, snapshot: str) -> dict[str, DataFrame]:
        """The tables of one complete snapshot."""
        return {name: self.spark.read.schema(schema).parquet(f"{self.folder}/{snapshot}/{name}")
                for name, schema in self.schemas.items()}

    def publish(self, tables: dict[str, DataFrame], number: int | None = None) -> None:
        """Write a new snapshot, let readers switch to it, then remove what this object no longer keeps.

        Snapshots are ordered by ``number``, by default one more than the newest one's.
        """
        last = max(map(snapshot_number, self.complete()), default=0)
        if number is None:
            number = last + 1
        elif number <= last:
            raise ValueError(f"snapshot {last} is published already, so {number} would never be read")
        name = f"snapshot-{number:08d}-{os.urandom(4).hex()}"
        for table, schema in self.schemas.items():
            tables[table].select(*schema.names).write.parquet(f"{self.folder}/{name}/{table}")
        self.spark.range(1).coalesce(1).write.parquet(f"{self.folder}/{name}/{_MARK}")
        self._made.append(name)
        while len(self._made) > self.keep:
            self._remove(self._made.pop(0))

    def _remove(self, name: str) -> None:
        """Remove a snapshot of this object; its mark goes first, so that no reader picks it any more."""
        remove_folder(self.spark, f"{self.folder}/{name}/{_MARK}")
        remove_folder(self.spark, f"{self.folder}/{name}")
