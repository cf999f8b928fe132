"""Device jobs: conflicting flags, multi-device sessions and proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlens.operators import devices as D
from hitlens.operators.prepare import DEVICE_FLAGS, normalize_devices
from hitlens.plans.tables import hits
from hitlens.sources.log import LogTables, read_hits, read_legacy_hits

DEVICE_COLUMNS = ["row_seq", "ts", D.SESSION, *DEVICE_FLAGS]


def _devices(spark: SparkSession, folder: str) -> DataFrame:
    return hits(spark, folder, DEVICE_COLUMNS)


def normalized_device_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Never-null device flags and one session column for both layouts."""
    tables = LogTables.in_folder(folder)
    cols = ["row_seq", D.SESSION, *DEVICE_FLAGS]
    both = read_hits(spark, tables.hits, cols).unionByName(
        read_legacy_hits(spark, tables.hits_legacy, cols))
    return normalize_devices(both).select(*cols)


def conflicting_device_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows claiming two or more device types at once."""
    return D.conflicting_device_flags(_devices(spark, folder)) \
        .select("row_seq", *DEVICE_FLAGS, "flags_set")


def multi_device_session_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with whether its session sets device flags more than once in total."""
    return D.flag_multi_device_sessions(_devices(spark, folder), "flag_total") \
        .select("row_seq", D.SESSION, "is_multi_device_session")


def multi_device_session_flags_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with whether its session used two or more device types."""
    return D.flag_multi_device_sessions(_devices(spark, folder), "distinct_types") \
        .select("row_seq", D.SESSION, "is_multi_device_session")


def multi_device_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inside and outside multi-device sessions (set flags totalling above one)."""
    return D.multi_device_row_totals(_devices(spark, folder))


def multi_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions that used two or more device types, with the types used."""
    return D.multi_device_sessions(_devices(spark, folder))


def device_proportions(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sessions per device type, several types, or none, with null flags as false."""
    return D.device_proportions(_devices(spark, folder), nulls_as_false=True)


def device_proportions_raw_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sessions per device type, counting sessions with all-null device rows."""
    return D.device_proportions(_devices(spark, folder), nulls_as_false=False)


def hourly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions per UTC hour of day."""
    return D.hourly_sessions(_devices(spark, folder))


def approx_hourly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sessions per UTC hour of day, estimated with HyperLogLog++."""
    return D.hourly_sessions(_devices(spark, folder), approximate=True)
