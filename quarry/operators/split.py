"""Seeded stratified train/test assignment with exact class quotas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals, seeded_hash


def stratified_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: T = ceil(share n) split in proportion, largest remainders first.

    Ties between remainders go to the larger class, then the smaller label.
    """
    n = sum(class_counts.values())
    total = math.ceil(test_share * n - 1e-9)
    base = {c: (total * k) // n for c, k in class_counts.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), -class_counts[c], c))
    for c in order[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``in_test``: within each class, the rows first in (seed, key) hash order fill its quota.

    Only the class counts (one row per class) reach the driver; the
    within-class ranking runs in parallel hash buckets.  The assignment
    depends only on the seed and the key values.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df.withColumn("in_test", F.lit(False))
    quotas = stratified_quotas(counts, test_share)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    hashed = df.withColumn("__h", seeded_hash(seed, key))
    ranked = running_totals(hashed, [("__h", False), (key, False)], {"__rank": F.lit(1).cast("bigint")}, by=[label])
    return ranked.withColumn("in_test", F.col("__rank") <= quota).drop("__h", "__rank")
