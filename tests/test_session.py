"""Session helpers: profiles, the checkpoint root and written intermediate tables."""

import os

import pytest

from hitlens.session import CLUSTER_CONF, build_session, checkpoint_root, materialize, scratch_folder


def test_checkpoint_root_uses_the_configured_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = scratch_folder(spark, "x"), scratch_folder(spark, "x")
    assert first != second and first.startswith(root)


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(0, 100).selectExpr("id", "id % 7 AS k").filter("k = 3")
    written = materialize(df, "test-table")
    assert sorted(r.id for r in written.collect()) == sorted(r.id for r in df.collect())
    assert "FileScan parquet" in written._jdf.queryExecution().executedPlan().toString()
    assert materialize(df.filter("false"), "empty-table").count() == 0


def test_unknown_profile_is_rejected():
    with pytest.raises(ValueError):
        build_session(profile="huge")


def test_cluster_profile_sizes_partitions_and_state():
    assert CLUSTER_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert "RocksDB" in CLUSTER_CONF["spark.sql.streaming.stateStore.providerClass"]


def test_schedule_csv_with_its_own_order_column(spark, scratch):
    from hitlens.sources.schedule import read_schedule
    path = os.path.join(scratch, "with_seq.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("sched_seq,start_ts,dur,title,event_type,channel_id\n"
                  "7,2025-03-03 10:00:00,60,b,x,1\n3,2025-03-03 09:00:00,60,a,y,2\n")
    rows = read_schedule(spark, path).orderBy("sched_seq").collect()
    assert [(r.sched_seq, r.title) for r in rows] == [(3, "a"), (7, "b")]
