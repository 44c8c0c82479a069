"""Dividing rows into clusters of similar ones by their standardised numbers.

Clusters are fitted with k-means from several seeded starts, of which the
tightest result counts.  What is fitted is a small state (means, deviations
and centres), and rows are assigned by a column expression over it, so new
rows need neither the model nor the rows that it was fitted on.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_clusters(rows: DataFrame, key: str, cols: list[str], k: int, seed: int = 42, starts: int = 5) -> dict:
    """Scaling and at most ``k`` centres for ``cols`` (no nulls); no centres for an empty table.

    Rows are dealt and ordered by ``key``, so their order in ``rows`` has no influence.
    """
    found = rows.agg(*[F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    state = {"scaling": [[c, found[c][0], found[c][1] if found[c][2] else None] for c in cols], "centres": []}
    if found[cols[0]][0] is None:
        return state
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, key).sortWithinPartitions(key)
    points = dealt.select(array_to_vector(F.array(*_scaled(state))).alias("features")).persist()

    def fit(start: int) -> KMeansModel:
        return KMeans(k=k, seed=seed + start, maxIter=100, tol=1e-4, initSteps=4).fit(points)

    with ThreadPool(starts) as pool:  # side by side, as each pass is short
        models = pool.map(fit, range(starts))
    points.unpersist()
    best = min(models, key=lambda m: m.summary.trainingCost)
    state["centres"] = [c.tolist() for c in best.clusterCenters()]
    return state


def _scaled(state: dict) -> list[Column]:
    """Standardised values; a constant column counts as 0."""
    return [(F.col(c) - mean) / std if std else F.lit(0.0) for c, mean, std in state["scaling"]]


def nearest_centre(state: dict) -> Column:
    """Position of the nearest centre, from 0; the first of equally near ones."""
    values = _scaled(state)
    distances = [sum((v - x) * (v - x) for v, x in zip(values, centre)) for centre in state["centres"]]
    return F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(i).alias("centre")) for i, d in enumerate(distances)]))["centre"]
