"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fitting needs only n_trees x m sampled rows (m = min(256, n)): one hash
filter draws a pool of about n_trees x m rows from the whole table, each tree
takes the m rows with the smallest per-tree hash from it, and the trees
grow in parallel, one pandas task per tree.  The fitted trees are small
flat arrays; scoring broadcasts them and walks every row down all trees
with vectorised NumPy in Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import seeded_hash
from quarry.session import ship_package

EULER_GAMMA = 0.5772156649

TREE_SCHEMA = (
    "tree int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
    "size array<bigint>, depth array<int>"
)


def average_path_length(k):
    """c(k): mean unsuccessful-search path length in a binary search tree of k points."""
    k = np.asarray(k, dtype="float64")
    out = np.zeros_like(k)
    big = k > 2
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    out[k == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> dict:
    """One isolation tree as flat arrays; feature -1 marks a leaf."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []

    def new_node(n: int, d: int) -> int:
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(n)
        depth.append(d)
        return len(feature) - 1

    root = new_node(len(x), 0)
    stack = [(root, np.arange(len(x)))]
    while stack:
        node, idx = stack.pop()
        d = depth[node]
        if d >= max_depth or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if len(usable) == 0:
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= t
        li, ri = idx[go_left], idx[~go_left]
        ln, rn = new_node(len(li), d + 1), new_node(len(ri), d + 1)
        feature[node], threshold[node], left[node], right[node] = f, t, ln, rn
        stack.append((ln, li))
        stack.append((rn, ri))
    return {"feature": feature, "threshold": threshold, "left": left, "right": right, "size": size, "depth": depth}


@dataclass
class IsolationForestModel:
    features: list[str]
    sample_size: int
    trees: list[dict] = field(default_factory=list)
    offset: float | None = None

    def to_dict(self) -> dict:
        return {"features": self.features, "sample_size": self.sample_size, "trees": self.trees, "offset": self.offset}

    @staticmethod
    def from_dict(d: dict) -> "IsolationForestModel":
        return IsolationForestModel(d["features"], d["sample_size"], d["trees"], d.get("offset"))


def _pack(trees: list[dict]) -> dict:
    """Trees as complete binary ones, so that the children of node i are 2i + 1 and 2i + 2.

    A leaf above the last level hands its path length down to all places below it.
    """
    depth = int(max(max(t["depth"]) for t in trees))
    feature = np.zeros((len(trees), (1 << depth) - 1), dtype="int64")
    threshold = np.zeros(feature.shape)
    leaf_h = np.zeros((len(trees), 1 << depth))
    for i, t in enumerate(trees):
        lengths = np.asarray(t["depth"], dtype="float64") + average_path_length(t["size"])
        stack = [(0, 0)]
        while stack:
            node, place = stack.pop()
            if t["feature"][node] >= 0:
                feature[i, place], threshold[i, place] = t["feature"][node], t["threshold"][node]
                stack += [(t["left"][node], 2 * place + 1), (t["right"][node], 2 * place + 2)]
            else:
                below = 1 << (depth - t["depth"][node])
                first = (place + 1) * below - (1 << depth)
                leaf_h[i, first : first + below] = lengths[node]
    return {"feature": feature, "threshold": threshold, "leaf_h": leaf_h, "max_depth": depth}


def mean_path_length(x: np.ndarray, packed: dict) -> np.ndarray:
    n, width = x.shape
    values, starts = np.ascontiguousarray(x).ravel(), np.arange(n) * width
    total = np.zeros(n)
    for feature, threshold, leaf_h in zip(packed["feature"], packed["threshold"], packed["leaf_h"]):
        node = np.zeros(n, dtype="int64")
        for _ in range(packed["max_depth"]):
            go_left = values.take(feature.take(node) + starts) <= threshold.take(node)
            node += node
            node += 2
            node -= go_left
        total += leaf_h.take(node - len(feature))
    return total / len(packed["feature"])


def fit(
    df: DataFrame, key: str, features: list[str], n_trees: int = 100, max_samples: int = 256, seed: int = 42
) -> IsolationForestModel:
    """Grow the forest on per-tree samples of m = min(max_samples, n) rows without replacement."""
    ship_package(df.sparkSession)
    n = df.count()
    m = min(max_samples, n)
    if m == 0:
        return IsolationForestModel(features, 0, [], None)
    max_depth = int(math.ceil(math.log2(m))) if m > 1 else 0
    # A uniform pool of about n_trees x m rows: each tree's m-row sample from it
    # is still uniform over the table, and two trees share m^2 / pool rows on
    # average (about 2.5 of 256), so the trees stay nearly independent.
    pool_target = n_trees * m
    fraction = min(1.0, pool_target / n)
    u0 = (seeded_hash(seed, key).cast("double") / F.lit(2.0**64)) + F.lit(0.5)
    pool = df.select(key, *features).where(u0 < F.lit(fraction)) if fraction < 1.0 else df.select(key, *features)
    per_tree = pool.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"))
    per_tree = per_tree.withColumn("__h", F.xxhash64(F.lit(seed), F.col("tree"), F.col(key)))
    w = Window.partitionBy("tree").orderBy("__h", key)
    sample = per_tree.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= m).drop("__h", "__r")

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf.sort_values(key)[features].to_numpy(dtype="float64")
        tree = grow_tree(x, np.random.default_rng([seed, t]), max_depth)
        return pd.DataFrame([{"tree": t, **tree}])

    rows = sample.groupBy("tree").applyInPandas(grow, TREE_SCHEMA).collect()
    trees = [
        {k: list(r[k]) for k in ("feature", "threshold", "left", "right", "size", "depth")}
        for r in sorted(rows, key=lambda r: r["tree"])
    ]
    if len(trees) < n_trees or any(t["size"][0] < m for t in trees):
        # The pool fell short for some tree (only possible by a freak draw): draw another.
        return fit(df, key, features, n_trees, max_samples, seed + 1) if fraction < 1.0 else IsolationForestModel(features, m, trees, None)
    return IsolationForestModel(features, m, trees, None)


def raw_scores(df: DataFrame, model: IsolationForestModel, keep: list[str], name: str = "raw_score") -> DataFrame:
    """``keep`` columns plus raw = -2^(-mean path length / c(m)); lower is more anomalous."""
    ship_package(df.sparkSession)
    packed = _pack(model.trees)
    bc = df.sparkSession.sparkContext.broadcast(packed)
    cm = float(average_path_length([model.sample_size])[0]) or 1.0
    feats = list(model.features)
    schema = df.select(*keep).schema.add(name, "double")

    def score(batches):
        p = bc.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype="float64")
            h = mean_path_length(x, p) if len(x) else np.zeros(0)
            out = pdf[keep].copy()
            out[name] = -np.power(2.0, -h / cm)
            yield out

    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in feats if c not in keep]).mapInPandas(score, schema)
