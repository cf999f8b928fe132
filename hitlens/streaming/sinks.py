"""Exactly-once changelog for streaming aggregates.

``Changelog.write_batch`` is a ``foreachBatch`` function: it writes the
micro-batch's rows to ``path/batch_id=N``, replacing that partition, so a
batch replayed after a restart overwrites its own output and never adds to
it. ``latest`` reads the newest row per key, which for running aggregates is
the current value.

Every ``merge_every`` batches, all earlier ones are merged into one table, which
readers switch to at once. They then read that table and the few batches after it,
however long the stream has run.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitlens.sources.snapshots import Snapshots, remove_folder, snapshot_number

BATCH = "batch_id"


class Changelog:
    """A changelog folder of micro-batch outputs keyed by ``keys``.

    Without keys every row counts, and merging keeps them all. With keys, merging keeps
    the newest row of each. Give ``schema`` (the rows' columns, without the batch id) to
    read a changelog that has no batch yet as an empty table.

    Merged batches are removed one merge later, so that readers can finish, and only by the
    object that wrote them. Those of earlier runs stay and are no longer read; leave them to
    the retention of the folder. ``merge_every=None`` never merges.
    """

    def __init__(self, path: str, keys=(), schema: T.StructType | None = None, merge_every: int | None = 100):
        if merge_every is not None and merge_every < 1:
            raise ValueError("merge_every must be at least 1")
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.merge_every = merge_every
        self._written: set[int] = set()
        self._merged: Snapshots | None = None

    def _batches(self, spark: SparkSession) -> DataFrame:
        """Rows of all batches that have a folder, with their batch id."""
        if self.schema is None:
            return spark.read.parquet(self.path).withColumn(BATCH, F.col(BATCH).cast("long"))
        with_batch = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        try:
            return spark.read.schema(with_batch).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], with_batch)

    def _snapshots(self, spark: SparkSession, schema: T.StructType) -> Snapshots:
        # Spark's readers of the changelog folder skip names that begin with an underscore.
        return Snapshots(spark, f"{self.path}/_merged", {"rows": schema})

    def _read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the newest merged table and of the batches after it."""
        batches = self._batches(spark)
        snapshots = self._snapshots(spark, batches.schema)
        merged = snapshots.complete()[-1:]
        if before is not None:
            batches = batches.filter(F.col(BATCH) < before)
        if not merged:
            return batches
        end = snapshot_number(merged[0])
        if before is not None and before < end:
            raise ValueError(f"the batches before {end} are merged, so those before {before} can't be told apart")
        return snapshots.tables_of(merged[0])["rows"].unionByName(batches.filter(F.col(BATCH) >= end))

    def _newest_rows(self, log: DataFrame) -> DataFrame:
        """The newest row of every key, with its batch id."""
        values = [c for c in log.columns if c not in self.keys]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_v")
        return log.groupBy(*self.keys).agg(newest).select(*self.keys, "_v.*")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH}={batch_id}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))
        self._written.add(batch_id)
        if self.merge_every and batch_id and batch_id % self.merge_every == 0:
            self.merge(df.sparkSession, batch_id)

    def merge(self, spark: SparkSession, before: int) -> None:
        """Merge all batches before one into a table; nothing happens if that is done already.

        A stream replays its last batch at most, so call this with a batch that has
        begun: all before it are final.
        """
        log = self._read(spark)
        if self._merged is None:
            self._merged = self._snapshots(spark, log.schema)
        end = max(map(snapshot_number, self._merged.complete()), default=0)
        if before <= end:
            return
        log = log.filter(F.col(BATCH) < before)
        self._merged.publish({"rows": self._newest_rows(log) if self.keys else log}, before)
        self.remove_before(spark, end)  # readers of the last merged table still need the batches after it

    def remove_before(self, spark: SparkSession, batch_id: int) -> None:
        """Remove the batches before one that this object has written."""
        for batch in sorted(b for b in self._written if b < batch_id):
            remove_folder(spark, self.batch_path(batch))
            self._written.discard(batch)

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows of all batches, or of those ``before`` one; with keys, older rows of a key go when they are merged."""
        return self._read(spark, before).drop(BATCH)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest row of every key over all written batches, or over those ``before`` one."""
        return self._newest_rows(self._read(spark, before)).drop(BATCH)

    def newest(self, spark: SparkSession) -> int:
        """Number of the newest batch, found by its files, which a batch without rows has too; -1 before the first."""
        batches = (re.search(rf"/{BATCH}=(\d+)/", path) for path in self._batches(spark).inputFiles())
        return max((int(m[1]) for m in batches if m), default=-1)

    def last_batch(self, spark: SparkSession) -> DataFrame:
        """All rows of the newest batch, for sinks that write a full state per batch."""
        return self._batches(spark).filter(F.col(BATCH) == self.newest(spark)).drop(BATCH)
