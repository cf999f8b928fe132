"""Nearest vectors by counting collisions on sorted projections.

Every vector is projected on many random directions, and each projection is kept as
one sorted array. A query opens a window around its own place in every array. The
more windows hold a vector, the nearer it probably is; those in enough windows are
compared exactly. The windows widen step by step, as if the vectors had been hashed
anew with wider buckets, and only the added rings are read.

A query is done when its windows are so wide, compared with its k-th nearest vector so
far, that any nearer vector would have been compared with a known probability. That
bound holds for any data; crowded data only costs more comparisons.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm.common import ship
from hitlens.session import materialize

ship(__name__)

#: Vectors that share their sorted arrays, and queries compared with them at once.
VECTOR_BLOCK = 4096
QUERY_BLOCK = 1024
PROJECTIONS = 128
#: Half the final width of the windows, in distances to the k-th nearest vector.
REACH = 1.2
#: How likely a vector as far as the k-th nearest one may be missed.
MISSED = 0.02


def collision_threshold(projections: int = PROJECTIONS, reach: float = REACH, missed: float = MISSED) -> int:
    """The most collisions to ask for, so that a vector at the k-th distance has fewer with probability ``missed``.

    The difference of two vectors, projected on a random direction, is normally
    distributed with their distance as standard deviation.
    """
    inside, below = math.erf(reach / math.sqrt(2)), 0.0
    for n in range(projections + 1):
        below += math.comb(projections, n) * inside ** n * (1 - inside) ** (projections - n)
        if below > missed:
            return max(n, 1)
    return projections


def directions(dim: int, projections: int = PROJECTIONS) -> np.ndarray:
    """Random directions, the same in every task: whole orthogonal bases spread evenly over all of space."""
    rng = np.random.default_rng(dim)
    bases = [np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(-(-projections // dim))]
    # A coordinate of a unit vector has variance 1/dim.
    return np.concatenate(bases, axis=1)[:, :projections] * math.sqrt(dim)


class SortedProjections:
    """The sorted arrays of a block of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = directions(vectors.shape[1])
        along = (vectors @ self.directions).T
        order = np.argsort(along, axis=1, kind="stable")
        self.edge = float(np.abs(along).max()) * 1.01 + 1e-300
        # All arrays in one, each in a range of its own.
        self.shift = np.arange(len(along)) * 3 * self.edge
        self.values = (np.take_along_axis(along, order, axis=1) + self.shift[:, None]).ravel()
        self.order = order.ravel()
        self.first_step = max(float(along.std()) / 8, self.edge * 1e-6)
        self.threshold = collision_threshold(len(along))

    def nearest(self, query: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of about the ``k`` nearest vectors, without those marked as the query's ``own``."""
        at = query @ self.directions
        low = high = np.searchsorted(self.values, np.clip(at, -self.edge, self.edge) + self.shift)
        collisions = np.zeros(len(self.vectors), np.int64)
        compared, distance = own.copy(), np.full(len(self.vectors), np.inf)
        half = self.first_step
        while True:
            wider_low = np.searchsorted(self.values, np.clip(at - half, -self.edge, self.edge) + self.shift)
            wider_high = np.searchsorted(self.values, np.clip(at + half, -self.edge, self.edge) + self.shift, "right")
            ring = [self.order[a:b] for a, b in zip(wider_low.tolist(), low.tolist())]
            ring += [self.order[a:b] for a, b in zip(high.tolist(), wider_high.tolist())]
            low, high = wider_low, wider_high
            collisions += np.bincount(np.concatenate(ring), minlength=len(collisions))
            fresh = np.flatnonzero((collisions >= self.threshold) & ~compared)
            distance[fresh] = np.sqrt(np.square(self.vectors[fresh] - query).sum(axis=1))
            compared[fresh] = True
            kth = np.partition(distance, k - 1)[k - 1] if len(distance) >= k else np.inf
            if half >= REACH * kth or int((high - low).sum()) == len(self.order):
                break
            half = min(2 * half, max(REACH * kth, half * 1.01))
        found = np.flatnonzero((distance <= kth) & np.isfinite(distance))
        return found, distance[found]


def _usable(vector: Column) -> Column:
    """Not null or empty, all components finite, and one of them not zero."""
    return (F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def _pack(size: int):
    """Pack rows ``id, vector`` into blocks of vectors of one length."""
    def pack(batches):
        import pyarrow as pa

        waiting: dict[int, list] = {}

        def block(dim):
            parts, waiting[dim] = waiting.pop(dim), []
            ids, vectors = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array([dim], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
                                               pa.array([vectors.tobytes()], pa.binary())], names=["dim", "ids", "vectors"])

        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                lengths = part.column(1).value_lengths().to_numpy(zero_copy_only=False)
                flat = part.column(1).flatten().to_numpy(zero_copy_only=False)
                at = np.cumsum(lengths) - lengths
                ids = part.column(0).to_numpy(zero_copy_only=False)
                for dim in np.unique(lengths).tolist():
                    rows = np.flatnonzero(lengths == dim)
                    held = waiting.setdefault(dim, [])
                    if sum(len(p[0]) for p in held) + len(rows) > size:
                        yield block(dim)
                        held = waiting[dim]
                    held.append((ids[rows], flat[at[rows, None] + np.arange(dim)]))
        for dim in [d for d, held in waiting.items() if held]:
            yield block(dim)
    return pack


def _search(k: int):
    """Compare blocks of vectors with blocks of queries: ``query_id, vec_id, distance``."""
    def search(batches):
        import pyarrow as pa

        last, index = None, None
        for batch in batches:
            for dim, ids, vectors, query_dim, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns)):
                if dim != query_dim:
                    continue
                if last != ids:
                    last, index = ids, SortedProjections(np.frombuffer(vectors).reshape(-1, dim))
                known = np.frombuffer(ids, np.int64)
                found = []
                for q, query in zip(np.frombuffer(query_ids, np.int64).tolist(), np.frombuffer(queries).reshape(-1, dim)):
                    places, distance = index.nearest(query, k, known == q)
                    best = np.lexsort((known[places], distance))[:k]
                    found.append((np.full(len(best), q), known[places][best], distance[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[i] for f in found])) for i in range(3)],
                                                 names=["query_id", "vec_id", "distance"])
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query by Euclidean distance: ``query_id, rank, vec_id, distance``.

    Queries are the rows of ``vectors`` that ``is_query`` marks. Every vector is in a
    block's sorted arrays, and every query searches all blocks; a nearest vector is
    missed with a probability of about ``MISSED`` at most. Distances are exact, and
    ties go to the smaller id. Rows without an id, and vectors that are null, zero or
    hold a null or non-finite component, take no part. Vectors are compared only with
    those of their length. Of rows that share an id, the smallest vector counts. Other
    columns are left out.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .filter(F.col("id").isNotNull() & _usable(F.col("vector")))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")))
    rows = materialize(rows, "vectors")
    packed = "dim int, ids binary, vectors binary"
    blocks = materialize(rows.select("id", "vector").mapInArrow(_pack(VECTOR_BLOCK), packed), "vector-blocks")
    queries = materialize(rows.filter("is_query").select("id", "vector").mapInArrow(_pack(QUERY_BLOCK), packed)
                          .toDF("query_dim", "query_ids", "queries"), "query-blocks")
    # One row stands for thousands of vectors, so Spark can't see how much work a partition holds.
    tasks = min(max(blocks.count(), 1), 20_000)
    found = blocks.repartition(tasks).crossJoin(queries).mapInArrow(_search(k), "query_id long, vec_id long, distance double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return (found.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "distance"))
