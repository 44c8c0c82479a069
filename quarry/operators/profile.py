"""Profiling and chart data: column summaries, counts, bins, box and correlation stats.

All summaries are single aggregation passes (partial aggregation before the
shuffle, so a value that holds a third of the rows costs no more than any
other) and return long-form tables whose shape does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import nan_to_null
from quarry.operators.joins import join_stats
from quarry.operators.quantiles import grouped_quantiles

_FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _FLOAT_TYPES)


def _numeric(df: DataFrame, c: str) -> Column:
    col = F.col(c).cast("double")
    return nan_to_null(col) if _is_float(df, c) else col


def long_form(df: DataFrame, cols: list[str], value_type: str = "string", keep: list[str] | None = None) -> DataFrame:
    """Stack ``cols`` into (``keep``..., column_name, value) rows, nulls kept."""
    keep = keep or []
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return df.select(*keep, F.inline(entries))


def table_info(df: DataFrame) -> DataFrame:
    """Row count and, per column, its position, SQL type and non-null count."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"__nn{i}").alias("non_null"),
                F.col("__rows").alias("row_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def missing_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Null count and percentage per column; a floating NaN counts as missing."""
    cols = cols or df.columns

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if _is_float(df, c):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    aggs = [F.count(F.lit(1)).alias("__rows")] + [missing(c).alias(f"__m{i}") for i, c in enumerate(cols)]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__m{i}").alias("null_count"),
                F.try_divide(F.col(f"__m{i}") * F.lit(100.0), F.col("__rows")).alias("null_pct"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return df.agg(*aggs).select(F.inline(entries))


def value_counts(df: DataFrame, cols: list[str], with_share: bool = False) -> DataFrame:
    """Rows per (column_name, exact value), the null value forming its own group."""
    counts = long_form(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    if not with_share:
        return counts
    # Every column has one entry per row, so the share's denominator is the
    # row count: a scalar, rather than a window holding all of a column's values.
    total = df.count()
    share = F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return counts.select("column_name", "value", "n", share.alias("share"))


def most_frequent(df: DataFrame, col: str):
    """The most frequent non-null value, the smallest on ties; None without values."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    top = counts.orderBy(F.col("__n").desc(), F.col(col).asc()).first()
    return top[col] if top else None


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max per column.

    Moments come from one aggregation; quartiles from the bounded-memory
    exact search over the stacked columns, joined back per column.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = _numeric(df, c)
        aggs += [
            F.count(x).alias(f"__n{i}"),
            F.avg(x).alias(f"__mean{i}"),
            F.stddev_samp(x).alias(f"__std{i}"),
            F.min(x).alias(f"__min{i}"),
            F.max(x).alias(f"__max{i}"),
        ]
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__n{i}").alias("count"),
                F.col(f"__mean{i}").alias("mean"),
                F.col(f"__std{i}").alias("std"),
                F.col(f"__min{i}").alias("min"),
                F.col(f"__max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    moments = df.agg(*aggs).select(F.inline(entries))
    stacked = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), _numeric(df, c).alias("value")) for c in cols])))
    quart = grouped_quantiles(stacked, "value", ["column_name"], [0.25, 0.5, 0.75]).select(
        "column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    return join_stats(moments, quart, ["column_name"], "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: filled count, distinct values, most frequent value and its count.

    Ties for the most frequent value go to the smallest value in code point
    order (Spark compares strings by their UTF-8 bytes, which is that order).
    """
    counts = value_counts(df, cols)
    best = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))))
    return counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count("value").alias("n_unique"),
        best.alias("__best"),
    ).select("column_name", "count", "n_unique", F.col("__best.v").alias("top"), (-F.col("__best.k")).alias("freq"))


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_micros(c: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{c}`)")


def from_epoch_micros(c: Column) -> Column:
    """Epoch microseconds (rounded) back to a timestamp without time zone."""
    return F.timestamp_add("MICROSECOND", F.round(c.cast("decimal(38,6)")).cast("bigint"), F.expr(_EPOCH_NTZ))


def describe_datetime(df: DataFrame, col: str) -> DataFrame:
    """count, mean, min, quartiles and max of a timestamp column, computed on epoch microseconds.

    Timestamps are nearly all distinct, so the quartiles come from the
    distributed order-statistic search rather than an exact percentile
    buffer; min, max and the exact mean come from one aggregation.
    """
    from quarry.operators.quantiles import exact_quantiles

    micros = df.select(to_epoch_micros(col).alias("__m"))
    q = exact_quantiles(micros, "__m", [0.25, 0.5, 0.75])
    stats = micros.agg(
        F.count("__m").alias("count"),
        F.avg(F.col("__m").cast("decimal(38,0)")).alias("mean"),
        F.min("__m").alias("min"),
        F.max("__m").alias("max"),
    )
    back = from_epoch_micros
    return stats.select(
        "count",
        back(F.col("mean")).alias("mean"),
        back(F.col("min")).alias("min"),
        *[back(F.lit(v).cast("double")).alias(name) for v, name in zip(q, ["q25", "q50", "q75"])],
        back(F.col("max")).alias("max"),
    )


def class_balance(df: DataFrame, label: str, names: dict[int, str]) -> DataFrame:
    """Rows and share of rows per class value, with a display label."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(whole_result())
    name = F.lit(None).cast("string")
    for k, v in names.items():
        name = F.when(F.col(label) == F.lit(k), F.lit(v)).otherwise(name)
    return counts.select(F.col(label), name.alias("label"), "n", (F.col("n") / total).alias("share"))


def whole_result() -> Window:
    """Window over a whole (small, already aggregated) result."""
    return Window.partitionBy()


def bin_number(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """1-based equal-width bin whose edges, as they are reported, enclose ``value``.

    The division alone can land one bin off, so its result is checked against
    the edges ``lo + (k - 1) * width`` and ``lo + k * width``.
    """
    k = F.floor((value - lo) / width) + 1
    k = k + F.when(value >= lo + k * width, 1).when(value < lo + (k - 1) * width, -1).otherwise(0)
    return F.greatest(F.least(k, F.lit(bins)), F.lit(1)).cast("int")


def histogram(df: DataFrame, cols: list[str], bins: int, by: list[str] | None = None) -> DataFrame:
    """Equal-width bin counts per column (and group), empty bins included.

    Bin k of n covers [lo + (k-1) w, lo + k w) with w = (hi - lo) / n; the
    maximum falls in bin n.  A constant column gets the single bin 1 with
    bin_lo = bin_hi = lo; a column without values gets no rows.
    """
    by = by or []
    keys = by + ["column_name"]
    values = long_form(df, cols, "double", keep=by).where(F.col("value").isNotNull() & ~F.isnan("value"))
    ranges = values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (
        join_stats(values, ranges, keys)
        .select(
            *keys,
            F.when(F.col("hi") == F.col("lo"), F.lit(1))
            .otherwise(bin_number(F.col("value"), F.col("lo"), width, bins))
            .alias("bin"),
        )
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = ranges.select(
        *keys,
        "lo",
        "hi",
        F.explode(F.sequence(F.lit(1), F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins)))).alias("bin"),
    )
    return grid.join(binned, keys + ["bin"], "left").select(
        *keys,
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
    )


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per group."""
    x = _numeric(df, value)
    values = df.select(*by, x.alias("__v")).where(F.col("__v").isNotNull())
    # Exact quartiles with bounded memory per group (sketch brackets, then exact picks).
    quart = grouped_quantiles(values, "__v", by, [0.25, 0.5, 0.75]).select(
        *by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    whisk = join_stats(values, quart, by).groupBy(*by).agg(
        F.min(F.when(F.col("__v") >= lo, F.col("__v"))).alias("lower_whisker"),
        F.max(F.when(F.col("__v") <= hi, F.col("__v"))).alias("upper_whisker"),
        F.count_if((F.col("__v") < lo) | (F.col("__v") > hi)).alias("n_outliers"),
    )
    return quart.join(whisk, by).select(
        *by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers"
    )


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over pairwise-complete rows.

    NULL when fewer than two complete rows or a column is constant on them.
    One aggregation pass computes all pairs.
    """
    xs = {c: _numeric(df, c) for c in cols}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        ya, yb = xs[a], xs[b]
        aggs += [
            F.regr_count(ya, yb).alias(f"__n{k}"),
            F.regr_sxy(ya, yb).alias(f"__sxy{k}"),
            F.regr_sxx(ya, yb).alias(f"__sxx{k}"),
            F.regr_syy(ya, yb).alias(f"__syy{k}"),
        ]
    entries = []
    for k, (a, b) in enumerate(pairs):
        denom = F.sqrt(F.col(f"__sxx{k}") * F.col(f"__syy{k}"))
        r = F.when(
            (F.col(f"__n{k}") >= 2) & (F.col(f"__sxx{k}") > 0) & (F.col(f"__syy{k}") > 0),
            F.try_divide(F.col(f"__sxy{k}"), denom),
        )
        r = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("corr")))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def approx_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with exact group sizes.

    Uses Spark's Greenwald-Khanna sketch: memory per group is bounded by
    ``accuracy`` no matter how large the group, and the rank error is at
    most n / accuracy.  Returns (by..., p, n, value_q).
    """
    x = _numeric(df, value)
    agg = df.select(*by, x.alias("__v")).where(F.col("__v").isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("__v", [float(p) for p in probs], accuracy).alias("__q"),
    )
    entries = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("__q")[i].alias("value_q")) for i, p in enumerate(probs)])
    return agg.select(*by, "n", F.inline(entries))
