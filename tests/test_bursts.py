"""Burst alerts: the watcher of one address, and the stream against the batch job."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from hitlens.operators.patterns import burst_rates
from hitlens.plans.tables import whole_log
from hitlens.streaming import jobs
from hitlens.streaming.sources import log_stream
from hitlens.sources.log import LOG_COLUMNS

SECOND = 1_000_000


class State(SimpleNamespace):
    """A made-up state handle that keeps its value between calls."""
    get, hasTimedOut = None, False

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value


def _alerts(chunks, limit):
    state, watch = State(), jobs._burst_watcher(limit, 60, False)
    frames = [pd.DataFrame(c, columns=["row_seq", "at"]) for c in chunks]
    # Each half is a micro-batch; its frames arrive in any order.
    half = len(frames) // 2
    return [int(r) for part in (frames[:half], frames[half:]) for out in watch(("a",), iter(part), state) for r in out["alert_row_seq"]]


def test_rows_out_of_time_order_alert_at_the_row_that_completes_the_minute():
    rows = [(i, t * SECOND) for i, t in enumerate([0, 60, 30, 59])]
    assert _alerts([rows[:2], rows[2:]], 2) == [3]
    assert _alerts([rows[:2], rows[2:3]], 2) == []


@pytest.mark.parametrize("seed", range(20))
def test_watcher_equals_row_by_row_search(seed):
    rng = random.Random(seed)
    rows = [(i, rng.randrange(2000) * SECOND) for i in range(120)]
    expected = next((i for i in range(len(rows)) if any(
        sum(a <= t < a + 60 * SECOND for _, t in rows[:i + 1]) > 6 for _, a in rows[:i + 1])), None)
    early, late = rows[:60], rows[60:]
    rng.shuffle(early)
    rng.shuffle(late)
    assert _alerts([early[:20], early[20:], late[:7], late[7:]], 6) == ([] if expected is None else [expected])


def _row_by_row(rows, limit):
    """The first row that has more than ``limit`` rows read so far within a minute."""
    return next((rows[i] for i in range(len(rows)) if any(
        sum(a <= t < a + 60 * SECOND for _, t in rows[:i + 1]) > limit for _, a in rows[:i + 1])), None)


def test_search_over_all_addresses_equals_row_by_row_search(spark):
    rng = random.Random(1)
    rows = {f"a{k}": [(i, rng.randrange(200 * (k + 1)) * SECOND) for i in range(40)] for k in range(30)}
    rows["hot"] = [(i, i * SECOND // 50) for i in range(2000)]
    # Rows read in an earlier micro-batch have no number; together they are no burst.
    rows["earlier"] = [(None, 0), (None, 59 * SECOND), (None, 61 * SECOND), (7, 119 * SECOND), (8, 58 * SECOND), (9, 57 * SECOND)]
    df = spark.createDataFrame([(ip, *r) for ip, of in rows.items() for r in of], "ip string, row_seq long, at long")
    got = {r.ip: r.alert_row_seq for r in jobs.first_bursts(df, 3, 60).collect()}
    want = {ip: _row_by_row(of, 3) for ip, of in rows.items()}
    assert got == {ip: row[0] for ip, row in want.items() if row} and 5 < len(got) < len(rows)


def test_without_lateness_no_python_is_called_for_each_address(spark, tiny, scratch):
    whole_log(spark, tiny).select(*LOG_COLUMNS).write.parquet(f"{scratch}/landing/1")
    [query] = jobs.start_burst_alerts(log_stream(spark, f"{scratch}/landing", max_files_per_trigger=None),
                                      f"{scratch}/out", f"{scratch}/ckpt", limit=5)
    jobs.wait_for([query])
    assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]


@pytest.mark.parametrize("lateness", [None, "30 days"])
def test_alerted_addresses_are_those_with_a_burst(spark, tiny, scratch, lateness):
    log = whole_log(spark, tiny).select(*LOG_COLUMNS)
    stream = lambda: log_stream(spark, f"{scratch}/landing", max_files_per_trigger=None)
    for step, part in enumerate(("row_seq % 2 = 0", "row_seq % 2 = 1")):
        log.filter(part).write.parquet(f"{scratch}/landing/{step}")
        jobs.wait_for(jobs.start_burst_alerts(stream(), f"{scratch}/out", f"{scratch}/ckpt", limit=5, lateness=lateness))
    alerted = [r.ip for r in jobs.read_burst_alerts(spark, f"{scratch}/out").collect()]
    timely = log if lateness is None else log.filter("ts > '2025-01-01'")
    expected = {r.ip for r in burst_rates(timely).filter("peak_requests > 5").collect()}
    assert len(alerted) == len(set(alerted)) and set(alerted) == expected and expected
