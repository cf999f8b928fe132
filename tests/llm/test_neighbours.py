"""Nearest neighbours against exact search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, distance string"


def exact(ids, vectors, queries, k):
    found = {}
    for q in queries:
        distance = np.sqrt(np.square(vectors - vectors[ids == q]).sum(axis=1))
        distance[ids == q] = np.inf
        best = np.lexsort((ids, distance))[:k]
        found[q] = list(zip(ids[best].tolist(), distance[best].tolist()))
    return found


def clouds(rng, n):
    """Vectors in ten clusters, the hard case of nearly equal distances, and a large group of copies."""
    spread = rng.standard_normal((10, 24))[rng.integers(0, 10, n)] + rng.standard_normal((n, 24))
    spread[: n // 3] = spread[0]
    return spread.astype(np.float32).astype(float)


@pytest.mark.parametrize("block", [4096, 300])
def test_recall_and_exact_distances(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "VECTOR_BLOCK", block)
    ids, vectors = np.arange(3000) * 3, clouds(np.random.default_rng(1), 3000)
    df = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], SCHEMA).repartition(3)
    got: dict = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.distance))
    expected = exact(ids, vectors, [int(i) for i in ids if i % 20 == 0], 10)
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in got)
    assert hits >= 0.97 * 10 * len(got)
    place = {int(i): v for i, v in zip(ids, vectors)}
    for q, found in got.items():
        assert found == sorted(found, key=lambda f: (f[1], f[0]))
        assert all(d == pytest.approx(np.linalg.norm(place[q] - place[i]), abs=1e-12) for i, d in found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], ""), (1, [1.0, 0.0], ""), (2, [0.0, 1.0], ""), (3, [0.0, 0.0], ""), (4, None, ""), (5, [1.0, None], ""),
            (6, [nan, 1.0], ""), (7, [inf, 1.0], ""), (8, [], ""), (None, [1.0, 0.0], ""), (9, [1.0, 0.0, 0.0], ""),
            (2, [0.0, 1.0], ""), (10, [-1.0, 0.0], "")]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 10, k=10)
    pairs = {(r.query_id, r["rank"]): (r.vec_id, round(r.distance, 6)) for r in got.collect()}
    assert pairs == {(0, 1): (1, 0.0), (0, 2): (2, 1.414214), (0, 3): (10, 2.0), (1, 1): (0, 0.0), (1, 2): (2, 1.414214),
                     (1, 3): (10, 2.0), (2, 1): (0, 1.414214), (2, 2): (1, 1.414214), (2, 3): (10, 1.414214)}
    assert neighbours.nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).isEmpty()


def test_threshold_is_the_quantile_of_the_binomial_distribution():
    rng = np.random.default_rng(0)
    inside = (np.abs(rng.standard_normal((20_000, neighbours.PROJECTIONS))) <= neighbours.REACH).sum(axis=1)
    threshold = neighbours.collision_threshold()
    assert (inside < threshold).mean() <= 1.3 * neighbours.MISSED < 3 * (inside < threshold + 1).mean()
