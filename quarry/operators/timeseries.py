"""Daily series per key: regularising loads, moving averages, forecasts,
additive decomposition and weekday profiles.

Every window is partitioned by the series keys, so many series run in
parallel and one series never spans tasks; the joins are on
(keys, day), which Spark plans as one co-partitioned shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# English weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def latest_load(df: DataFrame, keys: list[str], day: str, value: str, loaded_at: str) -> DataFrame:
    """One value per (keys, day): the one from the latest load, even when it is NULL."""
    best = F.max_by(F.struct(F.col(value).alias("v")), F.col(loaded_at))
    return df.groupBy(*keys, day).agg(best.alias("__b")).select(*keys, day, F.col("__b.v").alias(value))


def regularize_daily(df: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """Every calendar day from each series' first to last day; missing days get NULL."""
    span = df.groupBy(*keys).agg(F.min(day).alias("__first"), F.max(day).alias("__last"))
    spine = span.select(*keys, F.explode(F.sequence("__first", "__last", F.expr("INTERVAL 1 DAY"))).alias(day))
    return spine.join(df, keys + [day], "left").select(*keys, day, value)


def moving_average(df: DataFrame, keys: list[str], day: str, value: str, window: int = 7, name: str = "moving_avg") -> DataFrame:
    """Trailing mean over the row and the window-1 rows before it; NULL unless all are present and non-null."""
    w = Window.partitionBy(*keys).orderBy(day).rowsBetween(1 - window, 0)
    full = (F.count(F.lit(1)).over(w) == window) & (F.count(F.col(value)).over(w) == window)
    return df.withColumn(name, F.when(full, F.avg(value).over(w)))


def moving_average_forecast(
    ma: DataFrame, keys: list[str], day: str, value: str, ma_col: str = "moving_avg", horizon: int = 7
) -> DataFrame:
    """History (kind Actual) plus, per series, horizon days repeating its last moving average (kind Forecast)."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    last = ma.groupBy(*keys).agg(F.max(day).alias("__last"), F.max_by(F.struct(F.col(ma_col).alias("m")), F.col(day)).alias("__m"))
    forecast = last.select(
        *keys,
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("__k"),
        "__last",
        F.col("__m.m").alias("value"),
    ).select(*keys, F.date_add("__last", F.col("__k")).alias(day), F.lit("Forecast").alias("kind"), "value")
    actual = ma.select(*keys, day, F.lit("Actual").alias("kind"), F.col(value).alias("value"))
    return actual.unionByName(forecast)


def moving_average_backtest(
    ma: DataFrame, keys: list[str], day: str, value: str, ma_col: str = "moving_avg", horizon: int = 7, season: int = 7
) -> DataFrame:
    """Past errors of the moving-average forecast: n, mae, bias and naive_mae per series and horizon.

    ``ma`` has one row per calendar day.  The forecast for a day, h days ahead,
    is the moving average h days before it; the naive forecast is the value
    ``season`` days before it.  Days without a value or a forecast don't count.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    forecasts = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.lag(ma_col, h).over(w).alias("forecast")) for h in range(1, horizon + 1)]
    )
    rows = ma.select(*keys, F.col(value).alias("actual"), F.lag(value, season).over(w).alias("naive"), forecasts.alias("f"))
    scored = rows.where(F.col("actual").isNotNull()).select(*keys, "actual", "naive", F.inline("f")).where(F.col("forecast").isNotNull())
    error = F.col("forecast") - F.col("actual")
    return scored.groupBy(*keys, "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"),
    )


def interpolate_gaps(df: DataFrame, keys: list[str], day: str, value: str, name: str = "filled") -> DataFrame:
    """Fill NULLs linearly over days between neighbours; leading and trailing gaps take the nearest value."""
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy(day).rowsBetween(0, Window.unboundedFollowing)
    known_day = F.when(F.col(value).isNotNull(), F.col(day))
    prev_v = F.last(F.col(value), ignorenulls=True).over(before)
    prev_d = F.last(known_day, ignorenulls=True).over(before)
    next_v = F.first(F.col(value), ignorenulls=True).over(after)
    next_d = F.first(known_day, ignorenulls=True).over(after)
    span = F.datediff(next_d, prev_d)
    interp = prev_v + (next_v - prev_v) * F.datediff(F.col(day), prev_d) / span
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value))
        .when(prev_v.isNull(), next_v)
        .when(next_v.isNull(), prev_v)
        .otherwise(interp)
    )
    return df.withColumn(name, filled)


def seasonal_decompose(df: DataFrame, keys: list[str], day: str, value: str, period: int = 7) -> DataFrame:
    """Additive decomposition: centred moving-average trend, per-phase seasonal mean, residual.

    ``df`` holds one row per calendar day (see :func:`regularize_daily`);
    gaps are filled by linear interpolation first.  Series shorter than two
    periods, or without any value, get NULL components.
    """
    filled = interpolate_gaps(df, keys, day, value, "__x")
    half = period // 2
    w_series = Window.partitionBy(*keys)
    w_ord = Window.partitionBy(*keys).orderBy(day)
    if period % 2:
        wc = w_ord.rowsBetween(-half, half)
        trend = F.when(F.count(F.col("__x")).over(wc) == period, F.avg("__x").over(wc))
    else:
        wc = w_ord.rowsBetween(-half, half)
        lead_edge = F.lead("__x", half).over(w_ord)
        lag_edge = F.lag("__x", half).over(w_ord)
        total = F.sum("__x").over(wc) - F.lit(0.5) * (lead_edge + lag_edge)
        trend = F.when(F.count(F.col("__x")).over(wc) == period + 1, total / F.lit(float(period)))
    n_days = F.count(F.lit(1)).over(w_series)
    n_vals = F.count(F.col(value)).over(w_series)
    ok = (n_days >= 2 * period) & (n_vals > 0)
    step1 = filled.select(
        *df.columns,
        "__x",
        F.when(ok, trend).alias("trend"),
        (F.datediff(F.col(day), F.min(day).over(w_series)) % F.lit(period)).alias("__phase"),
        ok.alias("__ok"),
    )
    w_phase = Window.partitionBy(*keys, "__phase")
    phase_mean = F.avg(F.col("__x") - F.col("trend")).over(w_phase)
    step2 = step1.withColumn("__pm", phase_mean).withColumn(
        "__first_in_phase", F.row_number().over(w_phase.orderBy(day)) == 1
    )
    grand = F.sum(F.when(F.col("__first_in_phase"), F.col("__pm"))).over(w_series) / F.sum(
        F.when(F.col("__first_in_phase") & F.col("__pm").isNotNull(), F.lit(1))
    ).over(w_series)
    seasonal = F.when(F.col("__ok"), F.col("__pm") - grand)
    out = step2.withColumn("seasonal", seasonal)
    return out.select(
        *keys,
        day,
        F.col("__x").alias("value"),
        "trend",
        "seasonal",
        (F.col("__x") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def weekday_profile(df: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """Mean and count of non-null values per weekday (0 = Monday) for each series, all seven days present.

    One aggregation with a conditional mean per weekday, then seven rows
    per series, so no join to a calendar table is needed.
    """
    wd = F.weekday(F.col(day))
    aggs = []
    for k in range(7):
        v = F.when(wd == k, F.col(value))
        aggs += [F.avg(v).alias(f"__m{k}"), F.count(v).alias(f"__n{k}")]
    entries = F.array(
        *[
            F.struct(
                F.lit(k).alias("weekday"),
                F.lit(WEEKDAY_NAMES[k]).alias("day_name"),
                F.col(f"__m{k}").alias("mean_sales"),
                F.col(f"__n{k}").alias("n_days"),
            )
            for k in range(7)
        ]
    )
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.inline(entries))
