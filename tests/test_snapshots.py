"""Published snapshots, and the page-view series that is published after every daily file."""

from hitlens.plans.revisions import SERIES, MinuteSeries
from hitlens.sources.snapshots import Snapshots
from tests.rows import utc


def _minutes(spark, *rows):
    return spark.createDataFrame([(utc(2025, 3, 3, 10, minute), n) for minute, n in rows], SERIES)


def test_late_minutes_revise_and_a_repeated_file_changes_nothing(spark, scratch):
    published = MinuteSeries(spark, f"{scratch}/series")
    published.load("a", _minutes(spark, (0, 5), (1, 2)))
    published.load("b", _minutes(spark, (1, 3), (2, 4), (0, 1)))
    published.load("b", _minutes(spark, (7, 7)))
    published.load("c", _minutes(spark))
    assert sorted(map(tuple, published.revisions().collect())) == [
        ("a", 2, 0, 0, 0, 2, 7), ("b", 1, 2, 4, 3, 3, 15), ("c", 0, 0, 0, 0, 3, 15)]
    assert sorted((r.ts.minute, r.requests) for r in published.series().collect()) == [(0, 6), (1, 5), (2, 4)]
    # Another run goes on from there.
    later = MinuteSeries(spark, f"{scratch}/series")
    later.load("a", _minutes(spark, (9, 9)))
    later.load("d", _minutes(spark, (9, 9)))
    assert later.series().count() == 4 and later.revisions().count() == 4


def test_readers_see_complete_snapshots_only_and_their_number_is_bounded(spark, scratch):
    table = lambda n: {"t": spark.range(n)}
    schema = {"t": spark.range(1).schema}
    snapshots = Snapshots(spark, f"{scratch}/tables", schema, keep=2)
    assert snapshots.tables()["t"].isEmpty()
    for n in range(1, 6):
        snapshots.publish(table(n))
        assert snapshots.tables()["t"].count() == n and len(snapshots.complete()) == min(n, 2)
    # A run that stopped before its mark was written.
    spark.range(99).write.parquet(f"{scratch}/tables/snapshot-00000009-stopped/t")
    assert snapshots.tables()["t"].count() == 5
    other = Snapshots(spark, f"{scratch}/tables", schema, keep=1)
    other.publish(table(6))
    other.publish(table(7))
    assert other.tables()["t"].count() == 7 and len(other.complete()) == 3  # those of the first run stay
