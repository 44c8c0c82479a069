"""Global ranks and running sums without a single-partition window.

A window ordered over a whole table (or over a binary label) runs in one
or two tasks.  Instead the ordering key is cut into buckets (at sketch
quantiles, or equal-width for uniform hashes within groups);
per-bucket totals (a small table) give each bucket its offset, and the
running sum is finished by a window partitioned by bucket.  Buckets are
sized from the row count so that each holds about ``rows_per_bucket`` rows.
Used for seeded shuffles, stratified splits and ROC curves.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats

ROWS_PER_BUCKET = 200_000  # small enough that tasks get similar shares of wide rows
MAX_BUCKETS = 1 << 16  # bucket totals stay a small table


def seeded_hash(seed: int, *keys: str) -> Column:
    """A 64-bit hash of the seed and key columns: a reproducible random order."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])


def running_totals(
    df: DataFrame,
    order: list[tuple[str, bool]],
    sums: dict[str, Column],
    by: list[str] | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Append running sums of ``sums`` in ``order`` within each ``by`` group.

    ``order`` is a list of (column, descending); the first column must be
    numeric and drives the bucketing, the rest break ties.  The running sum
    of a row includes the row itself.
    """
    by = by or []
    lead, desc = order[0]
    x = F.col(lead).cast("double")
    stats = df.groupBy(*by).agg(F.min(x).alias("__lo"), F.max(x).alias("__hi"), F.count(F.lit(1)).alias("__rows"))
    total_rows = stats.agg(F.sum("__rows")).first()[0] or 0
    n_buckets = max(1, min(MAX_BUCKETS, math.ceil(total_rows / max(1, rows_per_bucket))))
    if by:
        # Grouped orderings here run over seeded hashes, which are uniform:
        # equal-width buckets between each group's min and max are balanced.
        frac = F.when(F.col("__hi") > F.col("__lo"), (x - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))).otherwise(F.lit(0.0))
        bucket = F.least(F.floor(frac * F.lit(n_buckets)), F.lit(n_buckets - 1)).cast("int")
        # One row per group (class labels), broadcast behind a size check.
        with_bucket = join_stats(df, stats.drop("__rows"), by).withColumn("__bucket", bucket).drop("__lo", "__hi")
    else:
        with_bucket = _quantile_buckets(df, x, n_buckets)
    if desc:
        with_bucket = with_bucket.withColumn("__bucket", F.lit(n_buckets - 1) - F.col("__bucket"))
    names = list(sums)
    with_vals = with_bucket.select("*", *[sums[k].alias(f"__s_{k}") for k in names])
    bucket_tot = with_vals.groupBy(*by, "__bucket").agg(*[F.sum(f"__s_{k}").alias(f"__t_{k}") for k in names])
    w_b = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_tot.select(
        *by, "__bucket", *[F.coalesce(F.sum(f"__t_{k}").over(w_b), F.lit(0)).alias(f"__o_{k}") for k in names]
    )
    ordering = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    w = Window.partitionBy(*by, "__bucket").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = join_stats(with_vals, offsets, by + ["__bucket"])
    out = joined.select(
        *[c for c in df.columns], *[(F.sum(f"__s_{k}").over(w) + F.col(f"__o_{k}")).alias(k) for k in names]
    )
    return out


def _quantile_buckets(df: DataFrame, x, n_buckets: int) -> DataFrame:
    """``__bucket`` in 0..n_buckets-1, cut at sketch quantiles so buckets hold similar row counts.

    Any value distribution (scores crowded into a narrow range included)
    gives balanced buckets; equal values always share a bucket, and the
    bucket never decreases with the value.
    """
    if n_buckets == 1:
        return df.withColumn("__bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(x, probs, max(10_000, 4 * n_buckets)).alias("q")).first()["q"] or []
    splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
    staged = df.withColumn("__x", x)
    out = Bucketizer(splits=splits, inputCol="__x", outputCol="__b", handleInvalid="keep").transform(staged)
    return out.withColumn("__bucket", F.col("__b").cast("int")).drop("__x", "__b")


def global_row_number(df: DataFrame, order: list[tuple[str, bool]], name: str = "row_number", by: list[str] | None = None) -> DataFrame:
    """1-based row number in ``order`` (within ``by`` groups), computed in parallel buckets."""
    return running_totals(df, order, {name: F.lit(1).cast("bigint")}, by=by)


def shuffle_rows(df: DataFrame, key: str, seed: int, name: str = "row_number") -> DataFrame:
    """Seeded random permutation: consecutive numbers 1..n in hash order of (seed, key).

    Depends only on the seed and the key values, never on row order or
    partitioning.
    """
    hashed = df.withColumn("__h", seeded_hash(seed, key))
    return global_row_number(hashed, [("__h", False), (key, False)], name).drop("__h")


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows, uniformly drawn without replacement by hash order.

    A top-n on the hash, so each task keeps only n candidates before one
    small merge.
    """
    return df.withColumn("__h", seeded_hash(seed, key)).orderBy("__h", key).limit(n).drop("__h")


def sample_rows(
    df: DataFrame, key: str, seed: int, n: int | None = None, fraction: float | None = None, replace: bool = False
) -> DataFrame:
    """Seeded sample of exactly n rows (or round(fraction x rows)), with or without replacement.

    Without replacement it is :func:`seeded_sample`.  With replacement every
    row gets a global rank in (seed, key) hash order, n draws are hashed to
    ranks 1..rows, and the draws are joined to the ranks (an equi-join, so a
    row drawn k times appears k times).  Results depend only on the seed and
    the key values.
    """
    if (n is None) == (fraction is None):
        raise ValueError("give exactly one of n and fraction")
    total = df.count()
    if n is None:
        n = int(round(fraction * total))
    if not replace:
        return seeded_sample(df, key, min(n, total), seed)
    if total == 0 or n == 0:
        return df.limit(0).withColumn("draw", F.lit(None).cast("bigint"))
    ranked = shuffle_rows(df, key, seed, "__rank")
    spark = df.sparkSession
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        (F.pmod(F.xxhash64(F.lit(int(seed)), F.lit("draw"), F.col("id")), F.lit(total)) + 1).alias("__rank"),
    )
    return ranked.join(draws, "__rank").drop("__rank")
