"""Spark session helpers.

All time arithmetic in hitlens works on epoch microseconds, so results do not
depend on the session time zone; the builder still pins UTC so that printed
timestamps read as UTC.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Settings for large inputs on a cluster: shuffles start with many partitions
# and adaptive execution coalesces them to about 256 MB each, files are split
# into 256 MB scan tasks, skewed join partitions are split, and streams keep
# their state in RocksDB rather than on the executor heap.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "hitlens", master: str | None = None,
                  conf: dict[str, str] | None = None, profile: str = "local") -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``profile="cluster"`` adds ``CLUSTER_CONF`` for large inputs. ``conf``
    entries override both, for example ``{"spark.sql.shuffle.partitions":
    "20000"}`` for an even larger input.
    """
    if profile not in ("local", "cluster"):
        raise ValueError("profile must be 'local' or 'cluster'")
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    chosen = {**DEFAULT_CONF, **(CLUSTER_CONF if profile == "cluster" else {}), **(conf or {})}
    for key, value in chosen.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is always
    used when present. Only a local-mode session without the setting gets a
    fresh folder of its own, so that tests and single-machine runs work.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        # A remote (Spark Connect) session exposes only its configuration.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "that every executor can reach")
    own = tempfile.mkdtemp(prefix="hitlens-checkpoints-")
    sc.setCheckpointDir(own)
    return sc.getCheckpointDir() or own


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    unique = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return root.rstrip("/") + "/" + unique


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder below the checkpoint root and
    read it back: the result has no lineage above the written table, so later
    reads never recompute ``df`` and survive lost executors."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
