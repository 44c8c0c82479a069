"""Exact quantiles of very large columns without a single-task sort.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which is fine for small domains (money in cents, ages)
but not for a continuous column (timestamps, scores) over billions of rows.
Here an approximate quantile sketch (bounded memory) brackets each wanted
order statistic, a counting pass finds each bracket's rank, and brackets
are narrowed until they hold few enough distinct values to sort on the driver.
All wanted ranks advance together, so each round is one sketch pass and
one counting pass, and each round shrinks a bracket by about the sketch
accuracy: a handful of scans suffices at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import MAX_BROADCAST_ROWS
from quarry.session import checkpointed

MAX_COLLECT = 200_000
ACCURACY = 100_000


def _in(x: Column, lo, hi) -> Column:
    return F.lit(True) if lo is None else (x >= F.lit(lo)) & (x <= F.lit(hi))


def order_statistics(df: DataFrame, col: str, ranks: list[int], max_collect: int = MAX_COLLECT) -> list[float]:
    """Values at 0-based ``ranks`` in the ascending order of the non-null, non-NaN ``col``."""
    data = df.select(F.col(col).cast("double").alias("__x")).where(F.col("__x").isNotNull() & ~F.isnan("__x"))
    x = F.col("__x")
    want = sorted(set(ranks))
    # Per rank: current bracket [lo, hi] (None = everything) and the count of values below it.
    window = {r: (None, None, 0) for r in want}
    done: dict[int, float] = {}
    while True:
        active = [r for r in want if r not in done]
        if not active:
            break
        inside = [_in(x, *window[r][:2]) for r in active]
        found = data.agg(*[F.count_if(c) for c in inside], *[F.approx_count_distinct(F.when(c, x)) for c in inside]).first()
        sizes = dict(zip(active, found))
        distinct = dict(zip(active, found[len(active) :]))
        budget = max(1, max_collect // len(active))
        small = [r for r in active if min(sizes[r], 1.2 * distinct[r]) <= budget]
        if small:
            cond = F.lit(False)
            for r in small:
                cond = cond | _in(x, *window[r][:2])
            # Counted per value, so ties cost one row however heavy they are.
            values = sorted(map(tuple, data.where(cond).groupBy("__x").count().collect()))
            for r in small:
                lo, hi, below = window[r]
                for v, n in values:
                    if lo is None or lo <= v <= hi:
                        below += n
                        if r < below:
                            done[r] = v
                            break
        big = [r for r in active if r not in small]
        if not big:
            break
        aggs = []
        for i, r in enumerate(big):
            lo, hi, below = window[r]
            n = sizes[r]
            slack = 2.0 * n / ACCURACY + 2
            p_lo = min(1.0, max(0.0, (r - below - slack) / n))
            p_hi = min(1.0, max(0.0, (r - below + 1 + slack) / n))
            member = F.when(_in(x, lo, hi), x)
            aggs.append(F.percentile_approx(member, [p_lo, p_hi], ACCURACY).alias(f"q{i}"))
            aggs += [F.min(member).alias(f"mn{i}"), F.max(member).alias(f"mx{i}")]
        sk = data.agg(*aggs).first()
        brackets = {}
        for i, r in enumerate(big):
            q_lo, q_hi = sk[f"q{i}"]
            lo_r, hi_r, below = window[r]
            n = sizes[r]
            new_lo = sk[f"mn{i}"] if (r - below - 2.0 * n / ACCURACY - 2) <= 0 else q_lo
            new_hi = sk[f"mx{i}"] if (r - below + 3.0 + 2.0 * n / ACCURACY) >= n else q_hi
            brackets[r] = (new_lo, new_hi)
        counts = data.agg(
            *[F.count_if(_in(x, *window[r][:2]) & (x < F.lit(brackets[r][0]))).alias(f"b{i}") for i, r in enumerate(big)],
            *[F.count_if(_in(x, *brackets[r])).alias(f"m{i}") for i, r in enumerate(big)],
        ).first()
        for i, r in enumerate(big):
            lo, hi, below = window[r]
            new_below = below + counts[f"b{i}"]
            m = counts[f"m{i}"]
            new_lo, new_hi = brackets[r]
            if not (new_below <= r < new_below + m):
                # The sketch missed: halve the bracket instead.
                least, most = sk[f"mn{i}"], sk[f"mx{i}"]
                middle = least + (most - least) / 2
                n = data.where(_in(x, lo, hi) & (x <= F.lit(middle))).count()
                window[r] = (least, middle, below) if r < below + n else (math.nextafter(middle, math.inf), most, below + n)
                continue
            if new_lo == new_hi:
                done[r] = new_lo  # every value in the bracket is the same: heavy ties resolve at once
            else:
                window[r] = (new_lo, new_hi, new_below)
    return [done[r] for r in ranks]


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """p-quantiles with linear interpolation between order statistics, all found together."""
    n = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).count()
    if n == 0:
        return [None for _ in probs]
    plan = []
    ranks = []
    for p in probs:
        pos = p * (n - 1)
        k = int(math.floor(pos))
        plan.append((k, min(k + 1, n - 1), pos - k))
        ranks += [k, min(k + 1, n - 1)]
    stats = dict(zip(ranks, order_statistics(df, col, ranks)))
    return [stats[a] + (stats[b] - stats[a]) * f for a, b, f in plan]


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """The p-quantile with linear interpolation between order statistics."""
    return exact_quantiles(df, col, [p])[0]


GROUP_ACCURACY = 10_000
# Largest distinct-value count per group for which an exact percentile buffer is used.
MAX_EXACT_DISTINCT = 1_000_000


def grouped_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles per group, with bounded memory per task.

    When every group has at most MAX_EXACT_DISTINCT distinct values (a
    HyperLogLog estimate), Spark's exact percentile does it: its buffer, which
    holds a group's distinct values, is then small.  Otherwise:

    1. A sketch of each group, of bounded size, gives a value just below and
       one just above each quantile.  These cut the group into segments, and
       counting them tells which segments hold the wanted ranks.
    2. Only rows of those segments go on, once for each distinct value.  They
       are dealt to tasks by ranges of values, so a long segment spans many.
    3. Counts per range locate each rank in one range, which is sorted.

    The sketch decides only how many rows go on, never the result.  Null keys
    are a group like any other.  Returns (by..., n, q0, q1, ...) with q_i the
    probs[i] quantile; null and NaN values don't count.
    """
    x = F.col("__v")
    rows = df.select(F.struct(*by).alias("__g"), F.col(value).cast("double").alias("__v")).where(x.isNotNull() & ~F.isnan(x))
    most = rows.groupBy("__g").agg(F.approx_count_distinct(x).alias("d")).agg(F.max("d")).first()[0]
    if most is None or most <= MAX_EXACT_DISTINCT:
        found = rows.groupBy("__g").agg(F.count(x).alias("n"), F.percentile(x, F.array(*map(F.lit, map(float, probs)))).alias("q"))
    else:
        found = _ranged_quantiles(rows, probs)
    return found.select("__g.*", "n", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])


def _ranged_quantiles(rows: DataFrame, probs: list[float]) -> DataFrame:
    """``__g``, ``n`` and the array ``q`` of quantiles of ``__v``, by segments and ranges of values."""
    x = F.col("__v")
    slack = 3.0 / GROUP_ACCURACY
    around = [min(1.0, max(0.0, p + d)) for p in probs for d in (-slack, slack)]
    cuts = checkpointed(rows.groupBy("__g").agg(F.count(x).alias("n"), F.percentile_approx(x, around, GROUP_ACCURACY).alias("cuts")))
    few = cuts.count() <= MAX_BROADCAST_ROWS

    def attach(big: DataFrame, per_group: DataFrame, on: list[str]) -> DataFrame:
        return big.join(F.broadcast(per_group) if few else per_group, on)

    def located(wanted: DataFrame, counts: DataFrame, on: list[str], part: str) -> DataFrame:
        """The part that holds each wanted rank, which becomes the rank within that part."""
        upto = Window.partitionBy(*on).orderBy(part)
        ends = counts.withColumn("end", F.sum("m").over(upto))
        held = (F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("m"))
        return attach(ends, wanted, on).where(held).withColumn("rank", F.col("rank") - F.col("end") + F.col("m")).drop("m", "end")

    segment = sum((x > F.col("cuts")[i]).cast("int") for i in range(len(around)))
    in_segments = attach(rows, cuts.select("__g", "cuts"), ["__g"]).select("__g", segment.alias("segment"), "__v")
    # Each quantile lies between the values at two neighbouring ranks.
    place = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = [F.struct(F.lit(i).alias("i"), F.lit(up).alias("up"), f(at).alias("rank")) for i, at in enumerate(place) for up, f in ((0, F.floor), (1, F.ceil))]
    wanted = checkpointed(located(cuts.select("__g", F.inline(F.array(*ranks))), in_segments.groupBy("__g", "segment").agg(F.count(x).alias("m")), ["__g"], "segment"))

    going_on = attach(in_segments, wanted.select("__g", "segment").distinct(), ["__g", "segment"])
    values = going_on.groupBy("__g", "segment", "__v").agg(F.count(x).alias("m"))
    values = checkpointed(values.repartitionByRange("__g", "segment", "__v").withColumn("range", F.spark_partition_id()))
    within = ["__g", "segment"]
    wanted = checkpointed(located(wanted, values.groupBy(*within, "range").agg(F.sum("m").alias("m")), within, "range"))

    within.append("range")
    ranged = attach(values, wanted.select(*within).distinct(), within)
    upto = ranged.withColumn("end", F.sum("m").over(Window.partitionBy(*within).orderBy("__v")))
    picked = attach(upto, wanted, within).where("rank < end").groupBy("__g", "i", "up").agg(F.min(x).alias("v"))
    at = lambda i, up: F.max(F.when((F.col("i") == i) & (F.col("up") == up), F.col("v")))
    pairs = picked.groupBy("__g").agg(F.array(*[F.struct(at(i, 0).alias("a"), at(i, 1).alias("b")) for i in range(len(probs))]).alias("p"))
    between = [F.col("p")[i]["a"] + (F.col("p")[i]["b"] - F.col("p")[i]["a"]) * (at_ - F.floor(at_)) for i, at_ in enumerate(place)]
    return attach(pairs, cuts, ["__g"]).select("__g", "n", F.array(*between).alias("q"))
