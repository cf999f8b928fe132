"""Statistics per day that follow the daily files."""

from hitlens.plans.daily import DailyStatistics, incremental_daily_statistics
from hitlens.plans.restated_sql import restated_sql
from hitlens.plans.tables import daily_files
from tests.compare import assert_same_rows


def test_order_and_repeated_loads_change_nothing(spark, tiny, scratch):
    files = list(daily_files(spark, tiny))
    statistics = DailyStatistics(spark, scratch)
    for source, name, rows in [*reversed(files), files[2], files[0]]:
        statistics.load(rows, [(source, name)])
    assert_same_rows(statistics.days(), tiny, restated_sql()["incremental_daily_statistics"])


def test_a_corrected_file_changes_the_dates_it_leaves(spark, tiny, scratch):
    (source, name, rows), *_ = [f for f in daily_files(spark, tiny) if f[0] == "hits"]
    statistics = DailyStatistics(spark, scratch)
    statistics.load(rows, [(source, name)])
    before = statistics.days().count()
    assert before > 1
    statistics.store.load(rows.limit(0), [(source, name)])
    assert statistics.days().count() == before  # as after a stop between load and refresh
    statistics.refresh()
    assert statistics.days().isEmpty()
    assert incremental_daily_statistics(spark, tiny, scratch).count() >= before
