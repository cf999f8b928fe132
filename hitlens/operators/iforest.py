"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting:

1. Sampling is by hash, so it does not depend on partitioning. Each tree takes
   the ``sample_size`` rows of the whole input with the lowest
   ``xxhash64(seed, tree, key)``.
2. Trees grow in ``groupBy("tree").applyInPandas``, one task per tree, from
   rows sorted by key and a generator seeded by ``(seed, tree)``. Each node
   picks a feature that is not constant on its rows and a uniform cut between
   that feature's minimum and maximum. Growth stops at depth
   ``ceil(log2(sample_size))`` or when the rows cannot be split.
3. The forest has at most ``trees * (2 * sample_size - 1)`` nodes whatever the
   input size. It is collected once and shipped to the scoring tasks.

Scoring runs in ``mapInPandas`` on Arrow batches: each row walks every tree
with vectorised NumPy steps. The path length is the leaf depth plus ``c(leaf
size)``, and the score is ``2 ** (-mean path / c(sample_size))``, where
``c(m) = 2 (ln(m - 1) + gamma) - 2 (m - 1) / m``, ``c(2) = 1`` and ``c(1) = 0``.
Rows score in (0, 1]; higher is more unusual.

Flagging uses the exact percentile of the training scores at
``1 - contamination``: rows scoring strictly above it are anomalies, so every
flagged row scores above every other row. Both tails of a feature can be
isolated early, so unusually low traffic is flagged as well as spikes.
"""

from __future__ import annotations

import sys
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329

# Functions of this module run in Python workers. Pickling them by value lets
# executors run them even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("size", T.LongType()),
])


def average_path_length(m):
    """``c(m)``: mean path length of an unsuccessful search in a binary tree of m nodes."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, depth_limit: int) -> list[tuple]:
    """Grow one isolation tree on the rows ``x``; returns node tuples
    ``(node, left, right, feature, threshold, size)``, the root first."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, 0)]
    nodes.append([0, -1, -1, -1, 0.0, len(x)])
    while stack:
        idx, depth, node = stack.pop()
        nodes[node][5] = len(idx)
        if depth >= depth_limit or len(idx) <= 1:
            continue
        part = x[idx]
        lows, highs = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(highs > lows)
        if len(candidates) == 0:
            continue
        feature = int(candidates[rng.integers(len(candidates))])
        cut = float(rng.uniform(lows[feature], highs[feature]))
        goes_left = part[:, feature] < cut
        left_id, right_id = len(nodes), len(nodes) + 1
        nodes.append([left_id, -1, -1, -1, 0.0, 0])
        nodes.append([right_id, -1, -1, -1, 0.0, 0])
        nodes[node][1], nodes[node][2] = left_id, right_id
        nodes[node][3], nodes[node][4] = feature, cut
        stack.append((idx[goes_left], depth + 1, left_id))
        stack.append((idx[~goes_left], depth + 1, right_id))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """A fitted forest: node arrays per tree and the flagging threshold."""

    features: tuple[str, ...]
    sample_size: int
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    size: np.ndarray
    threshold: float = math.inf

    @property
    def trees(self) -> int:
        return self.left.shape[0]

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row of ``x`` over the trees."""
        n = len(x)
        total = np.zeros(n)
        rows = np.arange(n)
        for t in range(self.trees):
            node = np.zeros(n, dtype=np.int64)
            depth = np.zeros(n)
            left, right = self.left[t], self.right[t]
            while True:
                child = left[node]
                inner = child >= 0
                if not inner.any():
                    break
                feat = np.where(inner, self.feature[t][node], 0)
                go_right = x[rows, feat] >= self.cut[t][node]
                node = np.where(inner, np.where(go_right, right[node], child), node)
                depth += inner
            total += depth + average_path_length(self.size[t][node])
        return total / max(self.trees, 1)

    def score_array(self, x: np.ndarray) -> np.ndarray:
        norm = float(average_path_length([self.sample_size])[0])
        if norm <= 0 or self.trees == 0:
            return np.full(len(x), 0.5)
        return np.power(2.0, -self.path_lengths(x) / norm)

    def score(self, df: DataFrame, out: str = "score") -> DataFrame:
        """Add ``score`` to every row; runs on Arrow batches in the executors."""
        model = self
        names = list(self.features)
        schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

        def score_batches(batches):
            for pdf in batches:
                x = pdf[names].to_numpy(dtype=float)
                yield pdf.assign(**{out: model.score_array(x)})

        return df.mapInPandas(score_batches, schema)

    def flag(self, df: DataFrame, out: str = "is_anomaly") -> DataFrame:
        """Add ``score`` and ``is_anomaly`` (score strictly above the fitted threshold)."""
        scored = self.score(df)
        return scored.withColumn(out, F.col("score") > F.lit(float(self.threshold)))

    def flag_within(self, df: DataFrame, contamination: float, out: str = "is_anomaly") -> DataFrame:
        """Add ``score`` and flag rows scoring strictly above the exact
        ``1 - contamination`` percentile of ``df``'s own scores.

        Rows are scored once. The percentile is a window over all of ``df``,
        meant for frames bounded by construction, such as one row per time
        bucket; with fewer than two rows nothing is flagged.
        """
        everything = Window.partitionBy()
        scored = self.score(df)
        cut = F.percentile("score", 1.0 - contamination).over(everything)
        enough = F.count(F.lit(1)).over(everything) >= 2
        return scored.withColumn(out, enough & (F.col("score") > cut))


class IsolationForest:
    """Isolation forest estimator over columns of a DataFrame."""

    def __init__(self, features=("requests", "unique_ips"), trees: int = 100,
                 sample_size: int = 256, contamination: float = 0.05, seed: int = 42):
        if not 0.0 < contamination <= 0.5:
            raise ValueError("contamination must lie in (0, 0.5]")
        if trees < 1 or sample_size < 1:
            raise ValueError("trees and sample_size must be positive")
        self.features = tuple(features)
        self.trees = trees
        self.sample_size = sample_size
        self.contamination = contamination
        self.seed = seed

    def _samples(self, df: DataFrame, key: str, psi: int) -> DataFrame:
        # Each tree takes the ``psi`` rows with its lowest hashes among all rows. A row
        # is only ranked for trees where its hash lies in the lowest part, which holds
        # four times the wanted rows on average and so always enough.
        rows = df.select(F.xxhash64(F.col(key)).alias("_key"), key, *self.features)
        lowest = min(1.0, 4.0 * max(psi, 64) / max(df.count(), 1))
        draw = lambda tree: F.xxhash64(F.lit(self.seed), tree, F.col(key))
        low = F.lit(int(-(1 << 63) + lowest * ((1 << 64) - 1)) if lowest < 1 else (1 << 63) - 1)
        trees = F.filter(F.sequence(F.lit(0), F.lit(self.trees - 1)), lambda t: draw(t) <= low)
        per_tree = (rows.withColumn("tree", F.explode(trees))
                    .withColumn("_th", draw(F.col("tree"))))
        rank = F.row_number().over(Window.partitionBy("tree").orderBy("_th", "_key"))
        return (per_tree.withColumn("_rank", rank).filter(F.col("_rank") <= psi)
                .select("tree", "_key", *self.features))

    def fit(self, df: DataFrame, key: str, set_threshold: bool = True) -> IsolationForestModel:
        """Fit on ``df`` (one row per item, ``key`` unique) and, unless told not
        to, set the threshold from the training scores. Fewer than two rows flag
        nothing."""
        n = df.count()
        psi = max(1, min(self.sample_size, n))
        depth_limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        seed, names = self.seed, list(self.features)

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values("_key", kind="mergesort")
            tree = int(pdf["tree"].iloc[0])
            rng = np.random.default_rng([seed, tree])
            nodes = grow_tree(pdf[names].to_numpy(dtype=float), rng, depth_limit)
            out = pd.DataFrame(nodes, columns=["node", "left", "right", "feature",
                                               "threshold", "size"])
            out.insert(0, "tree", tree)
            return out

        if n == 0:
            empty = np.full((0, 1), -1)
            return IsolationForestModel(self.features, psi, empty, empty, empty,
                                        np.zeros((0, 1)), np.zeros((0, 1)))
        nodes = (self._samples(df, key, psi).groupBy("tree")
                 .applyInPandas(grow, NODE_SCHEMA).toPandas())
        width = int(nodes["node"].max()) + 1
        shape = (self.trees, width)
        left, right = np.full(shape, -1), np.full(shape, -1)
        feature, cut, size = np.zeros(shape, dtype=int), np.zeros(shape), np.zeros(shape)
        t, i = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        left[t, i], right[t, i] = nodes["left"], nodes["right"]
        feature[t, i], cut[t, i] = np.maximum(nodes["feature"], 0), nodes["threshold"]
        size[t, i] = nodes["size"]
        model = IsolationForestModel(self.features, psi, left, right, feature, cut, size)
        if n >= 2 and set_threshold:
            scored = model.score(df.select(*self.features))
            q = scored.agg(F.percentile("score", 1.0 - self.contamination)).first()[0]
            model.threshold = float(q)
        return model


def isolation_forest(df: DataFrame, features=("requests", "unique_ips"), contamination: float = 0.05,
                     seed: int = 42, key: str = "time_interval", trees: int = 100,
                     sample_size: int = 256) -> DataFrame:
    """Fit a forest on ``df`` and add ``score`` and ``is_anomaly`` to the same rows."""
    forest = IsolationForest(features, trees, sample_size, contamination, seed)
    return forest.fit(df, key, set_threshold=False).flag_within(df, contamination)
