"""The changelog of streaming aggregates: merged tables, replays and readers."""

import os

import pytest

from hitlens.streaming.sinks import Changelog

SCHEMA = "k string, n long"


def _batches(path) -> set[int]:
    return {int(name.split("=")[1]) for name in os.listdir(path) if name.startswith("batch_id=")}


def _state(log, spark) -> dict:
    return dict(map(tuple, log.latest(spark).collect()))


def test_merged_batches_read_as_before_and_folders_stay_few(spark, scratch):
    log, want = Changelog(f"{scratch}/t", ["k"], merge_every=3), {}
    for batch in range(11):
        rows = [] if batch == 4 else [("always", batch), (f"only {batch}", None), (None, -batch)]
        log.write_batch(spark.createDataFrame(rows, SCHEMA), batch)
        want |= dict(rows)
        assert _state(log, spark) == _state(Changelog(f"{scratch}/t", ["k"]), spark) == want
        assert log.newest(spark) == batch and len(_batches(f"{scratch}/t")) <= 7
    assert _batches(f"{scratch}/t") == {6, 7, 8, 9, 10}
    assert len(os.listdir(f"{scratch}/t/_merged")) == 2


def test_a_replayed_batch_changes_nothing(spark, scratch):
    rows = lambda batch: spark.createDataFrame([("a", batch), (f"b{batch}", 1)], SCHEMA)
    first = Changelog(f"{scratch}/t", ["k"], merge_every=2)
    for batch in range(5):
        first.write_batch(rows(batch), batch)
    before = _state(first, spark)
    # The restarted stream repeats the batch that merged the earlier ones, and goes on.
    again = Changelog(f"{scratch}/t", ["k"], merge_every=2)
    again.write_batch(rows(4), 4)
    assert _state(again, spark) == before and before["a"] == 4
    assert dict(map(tuple, again.latest(spark, before=4).collect())) == {"a": 3, "b0": 1, "b1": 1, "b2": 1, "b3": 1}
    with pytest.raises(ValueError, match="are merged"):
        again.latest(spark, before=3)
    again.write_batch(rows(5), 5)
    again.write_batch(rows(6), 6)
    assert _state(again, spark) == {"a": 6, **{f"b{i}": 1 for i in range(7)}}
    assert {2, 3} <= _batches(f"{scratch}/t")  # those of the first run are left alone


def test_without_keys_every_row_stays(spark, scratch):
    log = Changelog(f"{scratch}/t", schema=spark.createDataFrame([], SCHEMA).schema, merge_every=2)
    assert log.rows(spark).isEmpty()
    for batch in range(7):
        log.write_batch(spark.createDataFrame([("same", 1), ("same", 1)], SCHEMA), batch)
    assert log.rows(spark).count() == 14 and _batches(f"{scratch}/t") == {4, 5, 6}


def test_a_reader_can_finish_during_the_next_merge(spark, scratch):
    log = Changelog(f"{scratch}/t", ["k"], merge_every=2)
    for batch in range(4):
        log.write_batch(spark.createDataFrame([("a", batch)], SCHEMA), batch)
    reader = log.latest(spark)
    log.write_batch(spark.createDataFrame([("a", 4)], SCHEMA), 4)
    assert [tuple(r) for r in reader.collect()] == [("a", 3)]
