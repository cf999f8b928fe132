"""Isolation forest properties: planted outliers, bounds on flags, stability."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.operators.iforest import IsolationForest, average_path_length


def _frame(spark, values):
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(values)]
    return spark.createDataFrame(rows, "key long, requests double, unique_ips double")


def _clustered(n=500, seed=0):
    rng = np.random.default_rng(seed)
    return list(zip(rng.normal(1000, 30, n), rng.normal(300, 10, n)))


def test_path_length_normaliser():
    assert average_path_length([1])[0] == 0.0
    assert average_path_length([2])[0] == 1.0
    assert math.isclose(average_path_length([256])[0],
                        2 * (math.log(255) + 0.5772156649015329) - 2 * 255 / 256)


def test_planted_high_and_low_outliers_are_flagged(spark):
    values = _clustered() + [(5000.0, 1500.0), (5.0, 1.0)]
    df = _frame(spark, values)
    flagged = IsolationForest(contamination=0.05).fit(df, "key").flag(df)
    marks = {r.key: r.is_anomaly for r in flagged.collect()}
    assert marks[500] and marks[501]


def test_flag_count_bound_order_and_score_range(spark):
    df = _frame(spark, _clustered(300, seed=3))
    rows = IsolationForest(contamination=0.1).fit(df, "key").flag(df).collect()
    flagged = [r.score for r in rows if r.is_anomaly]
    others = [r.score for r in rows if not r.is_anomaly]
    assert 0 < len(flagged) <= math.ceil(0.1 * len(rows)) + 1
    assert min(flagged) > max(others)
    assert all(0 < r.score <= 1 for r in rows)


def test_constant_input_flags_nothing(spark):
    df = _frame(spark, [(10.0, 3.0)] * 50)
    assert IsolationForest().fit(df, "key").flag(df).filter("is_anomaly").count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_fewer_than_two_rows_flag_nothing(spark, n):
    df = _frame(spark, [(1.0, 1.0)] * n)
    assert IsolationForest().fit(df, "key").flag(df).filter("is_anomaly").count() == 0


def test_partitioning_does_not_change_scores(spark):
    df = _frame(spark, _clustered(400, seed=7) + [(9000.0, 10.0)])
    a = {r.key: r.score for r in IsolationForest(seed=5).fit(df.coalesce(1), "key").flag(df).collect()}
    shuffled = df.repartition(7, F.rand(1))
    b = {r.key: r.score for r in IsolationForest(seed=5).fit(shuffled, "key").flag(shuffled).collect()}
    assert a == b


def test_seed_changes_the_forest(spark):
    df = _frame(spark, _clustered(200, seed=9))
    a = IsolationForest(seed=1).fit(df, "key")
    b = IsolationForest(seed=2).fit(df, "key")
    assert not np.array_equal(a.cut, b.cut)


def test_scoring_once_flags_like_the_fitted_threshold(spark):
    df = _frame(spark, _clustered(300, seed=11) + [(4000.0, 900.0), (3.0, 1.0)])
    forest = IsolationForest(contamination=0.05, seed=3)
    by_threshold = {r.key: r.is_anomaly for r in forest.fit(df, "key").flag(df).collect()}
    within = {r.key: r.is_anomaly
              for r in forest.fit(df, "key", set_threshold=False).flag_within(df, 0.05).collect()}
    assert within == by_threshold and sum(within.values()) > 0
