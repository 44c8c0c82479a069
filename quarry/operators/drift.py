"""How far two groups of rows differ, from summaries that can be added up.

Numbers are summarised by KLL quantile sketches, categories by counts.  Both
have a bounded size and merge, so a group may arrive in any number of batches
and its rows are never needed again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_K = 4096  # ranks are then right to about 0.001
POINTS = 2000


def number_sketches(rows: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """``keys``, ``feature``, ``n`` and ``sketch``: the distribution of each number."""
    kept = [F.struct(F.lit(c).alias("feature"), F.count(c).alias("n"), F.kll_sketch_agg_double(c, SKETCH_K).alias("sketch")) for c in features]
    return rows.groupBy(*keys).agg(F.array(*kept).alias("s")).select(*keys, F.inline("s"))


def merged_sketches(parts: DataFrame, keys: list[str]) -> DataFrame:
    return parts.groupBy(*keys, "feature").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))


def median(sketch: str | Column) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))


def largest_gap(pairs: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    """``keys`` and ``gap``: the largest difference, over all x, between the shares of two groups up to x.

    ``a`` and ``b`` are sketch columns.  Each stands for its quantiles at even
    steps, so the comparison takes a fixed number of points a pair.
    """
    ranks = F.array(*[F.lit(i / POINTS) for i in range(1, POINTS + 1)])
    side = lambda sketch, sign: F.transform(
        F.kll_sketch_get_quantile_double(sketch, ranks), lambda x: F.struct(x.alias("x"), F.lit(sign).alias("w"))
    )
    points = pairs.select(*keys, F.inline(F.concat(side(a, 1), side(b, -1))))
    up_to = Window.partitionBy(*keys).orderBy("x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = points.groupBy(*keys, "x").agg(F.sum("w").alias("w")).withColumn("above", F.sum("w").over(up_to))
    return steps.groupBy(*keys).agg((F.max(F.abs("above")) / POINTS).alias("gap"))
