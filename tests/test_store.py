"""The stored log: corrected files, folders written by Spark, one layout alone."""

import os

import pytest
from pyspark.sql import functions as F

from hitlens.plans import ingest, traffic
from hitlens.sources.log import list_files, open_by_layout, read_log_files
from hitlens.sources.store import LogStore
from tests.rows import log_frame, utc


def _delivery(spark, rows):
    """A made-up daily file: day of the hit (None for an unreadable time) and address of each row."""
    typed = log_frame(spark, [{"ts": day and utc(2025, 3, day, 5), "ip": ip, "src_file": "data_2025-03-04.parquet"} for day, ip in rows])
    return typed.withColumns({"ts_text": F.col("ts").cast("string"), "raw_row": F.lit("{}")})


def test_a_corrected_file_leaves_no_old_row(spark, scratch):
    store = LogStore(spark, scratch)
    store.load(_delivery(spark, [(3, "a"), (4, "b"), (5, "c"), (None, "d")]))
    store.load(_delivery(spark, [(3, "z")]).withColumn("src_file", F.lit("data_2025-03-05.parquet")))
    assert store.load(_delivery(spark, [(4, "e")])).startswith("00000003-")
    assert sorted(r.ip for r in store.log().collect()) == ["e", "z"]
    assert store.quarantine().isEmpty()
    held = {r.src_file: (r.version, r["rows"], [d.day for d in r.dates]) for r in store.files().collect()}
    assert held == {"data_2025-03-04.parquet": (2, 1, [4]), "data_2025-03-05.parquet": (1, 1, [3])}


def test_versions_decide_whatever_the_order(spark, scratch):
    store = LogStore(spark, scratch)
    name = [("", "data_2025-03-04.parquet")]
    new, old = _delivery(spark, [(4, "new")]), _delivery(spark, [(3, "old"), (None, "old")])
    assert store.load(new, name, version=2)
    assert store.load(old, name, version=1) is None and store.load(new, name, version=2) is None
    assert [r.ip for r in store.log().collect()] == ["new"] and store.quarantine().isEmpty()
    assert store.load(new.limit(0), name, version=3)
    assert store.log().isEmpty() and store.files().first()["rows"] == 0
    assert store.history().count() == 2


def test_a_load_that_stopped_halfway_is_not_seen(spark, scratch):
    rows = _delivery(spark, [(4, "a"), (5, "b")])

    def fails(_):
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        LogStore(spark, scratch, {"extra": fails}).load(rows)
    store = LogStore(spark, scratch)
    assert store.log().isEmpty() and store.entries() == []
    store.load(rows)
    assert store.log().count() == 2


@pytest.fixture
def landing(spark, tiny, scratch):
    """Daily files as folders of part files, of both layouts, and an unreadable one."""
    for table, day in (("hits", "06"), ("hits", "07"), ("hits_legacy", "03")):
        spark.read.parquet(f"{tiny}/{table}.parquet").limit(40).repartition(3).write.parquet(f"{scratch}/data_2025-03-{day}.parquet")
    # A made-up unreadable file: junk bytes under a daily-file name.
    with open(f"{scratch}/data_2025-03-05.parquet", "wb") as f:
        f.write(b"junk")
    return scratch


def test_folders_written_by_spark_are_daily_files(spark, landing):
    found = list_files(spark, landing, "data_*.parquet")
    assert [os.path.basename(p) for p in found] == [f"data_2025-03-{d}.parquet" for d in ("03", "05", "06", "07")]
    assert list_files(spark, landing, "other_*") == []
    groups, unreadable = open_by_layout(spark, found)
    assert [os.path.basename(p) for p in unreadable] == ["data_2025-03-05.parquet"] and len(groups) == 2
    assert read_log_files(spark, found).count() == 120
    assert traffic.traffic_overview(spark, landing).first()[0] == 120


@pytest.mark.parametrize("table", ["hits", "hits_legacy"])
def test_one_layout_alone_is_enough(spark, tiny, scratch, table):
    os.symlink(f"{tiny}/{table}.parquet", f"{scratch}/{table}.parquet")
    rows = spark.read.parquet(f"{tiny}/{table}.parquet").count()
    assert traffic.traffic_overview(spark, scratch).first()[0] == rows
    assert 0 < ingest.ingest_daily_logs(spark, scratch).count() <= rows
