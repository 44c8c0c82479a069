"""Store-level daily sales: resolving nightly loads, smoothing, forecasting and seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import series
from quarry.operators import timeseries as ts
from quarry.session import checkpointed, input_signature, materialize, upserted
from quarry.sources.tables import read_files, table_path

KEYS = ["store_id"]


def upsert_loads(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Apply a night's loads to the daily table: per (store, day) the latest load wins.

    ``current`` (None at first) and ``loads`` both carry (store_id, day, sales,
    loaded_at); applying loads in any grouping gives the same table as
    resolving the whole log at once.
    """
    rows = loads.select("store_id", "day", "sales", "loaded_at")
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    best = F.max_by(F.struct("sales", "loaded_at"), F.col("loaded_at"))
    return rows.groupBy("store_id", "day").agg(best.alias("b")).select("store_id", "day", "b.sales", "b.loaded_at")


def month_number() -> Column:
    """Months since the year 0.  A night's loads fall in few months, so few parts of a kept table change."""
    return F.year("day") * 12 + F.month("day")


def daily_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per store and loaded day, after the loads that it does not hold yet are merged in."""
    path = table_path(base, "daily_sales")
    return upserted(spark, "daily_sales", path, lambda new: read_files(spark, "daily_sales", new), upsert_loads, month_number())


def nightly_loads(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """The last load of each night for every store-day, with the kept ones of ``current``."""
    rows = loads.select("store_id", "day", F.to_date("loaded_at").alias("night"), "sales", "loaded_at")
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    last = F.max_by(F.struct("sales", "loaded_at"), F.col("loaded_at"))
    return rows.groupBy("store_id", "day", "night").agg(last.alias("l")).select("store_id", "day", "night", "l.sales", "l.loaded_at")


def as_known(spark: SparkSession, base: str) -> DataFrame:
    """Each store-day's sales as known on any night, one row for every unbroken run of nights with the same value.

    The history of loads is a kept table, which each night's files extend.
    """
    path = table_path(base, "daily_sales")
    history = upserted(spark, "daily_sales_history", path, lambda new: read_files(spark, "daily_sales", new), nightly_loads, month_number())
    nights = Window.partitionBy("store_id", "day").orderBy("night")
    new_value = F.row_number().over(nights).eqNullSafe(1) | ~F.col("sales").eqNullSafe(F.lag("sales").over(nights))
    runs = history.withColumn("__new", new_value).where("__new")
    return runs.select(
        "store_id", "day", F.col("night").alias("known_from"), F.date_sub(F.lead("night").over(nights), 1).alias("known_to"), "sales"
    )


def sales_known_on(runs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (``store_id``, ``day``, ``night``) with ``known`` and ``sales``: what was known that night.

    ``runs`` comes from :func:`as_known`.  ``known`` is false before the first load.
    """
    in_force = (F.col("known_from") <= F.col("night")) & (F.col("known_to").isNull() | (F.col("night") <= F.col("known_to")))
    w, r = wanted.alias("w"), runs.alias("r")
    same_day = (F.col("w.store_id") == F.col("r.store_id")) & (F.col("w.day") == F.col("r.day"))
    return w.join(r, same_day & in_force, "left").select("w.*", F.col("known_from").isNotNull().alias("known"), "r.sales")


def regularized(spark: SparkSession, base: str) -> DataFrame:
    """One sales value per store per calendar day from first to last load; missing days NULL."""

    def build() -> DataFrame:
        return ts.regularize_daily(daily_table(spark, base).select("store_id", "day", "sales"), KEYS, "day", "sales")

    return materialize(spark, "daily_sales_regularized", input_signature(table_path(base, "daily_sales")), build)


def moving_average(spark: SparkSession, base: str, window: int = 7) -> DataFrame:
    """Trailing seven-day moving average per store."""
    return ts.moving_average(regularized(spark, base), KEYS, "day", "sales", window)


def forecast(spark: SparkSession, base: str, window: int = 7, horizon: int = 7) -> DataFrame:
    """History plus a flat seven-day moving-average forecast per store."""
    ma = ts.moving_average(regularized(spark, base), KEYS, "day", "sales", window)
    return ts.moving_average_forecast(ma, KEYS, "day", "sales", "moving_avg", horizon)


def decomposition(spark: SparkSession, base: str, period: int = 7) -> DataFrame:
    """Trend, weekly seasonal and residual parts of each store's daily sales."""
    return ts.seasonal_decompose(regularized(spark, base), KEYS, "day", "sales", period)


def forecast_backtest(spark: SparkSession, base: str, window: int = 7, horizon: int = 7) -> DataFrame:
    """Error of the moving-average forecast per store and horizon, beside that of repeating last week."""
    return ts.moving_average_backtest(moving_average(spark, base, window), KEYS, "day", "sales", "moving_avg", horizon)


def smoothing_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next seven days of each store from its running level, trend and weekly season, with the method's past errors."""
    return series.smoothing_forecast(series.in_rows(regularized(spark, base), KEYS, "day", F.col("sales")), "store_id")


def change_points(spark: SparkSession, base: str) -> DataFrame:
    """Stretches between lasting changes of each store's sales, apart from their weekly pattern."""
    steady = decomposition(spark, base).where("seasonal IS NOT NULL")
    return series.change_points(checkpointed(series.in_rows(steady, KEYS, "day", F.col("value") - F.col("seasonal"))), "store_id")


def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    """Average daily sales per weekday for each store, Monday first."""
    return ts.weekday_profile(regularized(spark, base), KEYS, "day", "sales")


# Reference SQL (DuckDB).  arg_max skips NULL values in DuckDB, so the
# latest load is chosen by ranking instead.
REGULARIZED_CTE = """
latest AS (
  SELECT store_id, day, sales FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY loaded_at DESC) = 1),
span AS (SELECT store_id, min(day) AS f, max(day) AS l FROM latest GROUP BY 1),
spine AS (SELECT store_id, unnest(generate_series(f, l, INTERVAL 1 DAY))::DATE AS day FROM span),
reg AS (SELECT s.store_id, s.day, l.sales FROM spine s LEFT JOIN latest l USING (store_id, day))
"""

REGULARIZED_SQL = f"WITH {REGULARIZED_CTE} SELECT store_id, day, sales FROM reg"

MOVING_AVERAGE_SQL = f"""
WITH {REGULARIZED_CTE}
SELECT store_id, day, sales,
  CASE WHEN count(*) OVER w = 7 AND count(sales) OVER w = 7 THEN avg(sales) OVER w END AS moving_avg
FROM reg WINDOW w AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FORECAST_SQL = f"""
WITH {REGULARIZED_CTE},
ma AS (
  SELECT store_id, day, sales,
    CASE WHEN count(*) OVER w = 7 AND count(sales) OVER w = 7 THEN avg(sales) OVER w END AS moving_avg
  FROM reg WINDOW w AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
last AS (SELECT store_id, day AS last_day, moving_avg FROM ma QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY day DESC) = 1)
SELECT store_id, day, 'Actual' AS kind, sales AS value FROM ma
UNION ALL
SELECT store_id, (last_day + k * INTERVAL 1 DAY)::DATE AS day, 'Forecast' AS kind, moving_avg AS value
FROM last, range(1, 8) t(k)
"""

FORECAST_BACKTEST_SQL = f"""
WITH {REGULARIZED_CTE},
ma AS (
  SELECT store_id, day, sales,
    CASE WHEN count(*) OVER w = 7 AND count(sales) OVER w = 7 THEN avg(sales) OVER w END AS moving_avg
  FROM reg WINDOW w AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT o.store_id, h::INT AS horizon, count(*) AS n, avg(abs(o.moving_avg - a.sales)) AS mae, avg(o.moving_avg - a.sales) AS bias,
       avg(abs(p.sales - a.sales)) AS naive_mae
FROM ma o CROSS JOIN range(1, 8) t(h)
JOIN reg a ON a.store_id = o.store_id AND a.day = o.day + h::INT
JOIN reg p ON p.store_id = o.store_id AND p.day = o.day + h::INT - 7
WHERE o.moving_avg IS NOT NULL AND a.sales IS NOT NULL
GROUP BY 1, 2
"""

WEEKDAY_PROFILE_SQL = f"""
WITH {REGULARIZED_CTE},
stores AS (SELECT DISTINCT store_id FROM reg),
days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                               (5, 'Saturday'), (6, 'Sunday')) t(weekday, day_name)),
agg AS (SELECT store_id, (isodow(day) - 1)::INT AS weekday, avg(sales) AS mean_sales, count(sales) AS n_days FROM reg GROUP BY 1, 2)
SELECT s.store_id, d.weekday, d.day_name, a.mean_sales, coalesce(a.n_days, 0) AS n_days
FROM stores s CROSS JOIN days d LEFT JOIN agg a ON a.store_id = s.store_id AND a.weekday = d.weekday
"""

DECOMPOSITION_SQL = f"""
WITH {REGULARIZED_CTE},
f AS (
  SELECT store_id, day, sales,
    last_value(sales IGNORE NULLS) OVER wb AS pv, last_value(CASE WHEN sales IS NOT NULL THEN day END IGNORE NULLS) OVER wb AS pd,
    first_value(sales IGNORE NULLS) OVER wa AS nv, first_value(CASE WHEN sales IS NOT NULL THEN day END IGNORE NULLS) OVER wa AS nd
  FROM reg
  WINDOW wb AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
x AS (
  SELECT store_id, day, sales,
    CASE WHEN sales IS NOT NULL THEN sales WHEN pv IS NULL THEN nv WHEN nv IS NULL THEN pv
         ELSE pv + (nv - pv) * date_diff('day', pd, day) / date_diff('day', pd, nd) END AS x
  FROM f),
t AS (
  SELECT *, count(*) OVER (PARTITION BY store_id) AS n_days, count(sales) OVER (PARTITION BY store_id) AS n_vals,
    CASE WHEN count(x) OVER w7 = 7 THEN avg(x) OVER w7 END AS tr,
    date_diff('day', min(day) OVER (PARTITION BY store_id), day) % 7 AS phase
  FROM x WINDOW w7 AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
t2 AS (SELECT *, CASE WHEN n_days >= 14 AND n_vals > 0 THEN tr END AS trend FROM t),
pm AS (SELECT store_id, phase, avg(x - trend) AS pmean FROM t2 GROUP BY 1, 2),
g AS (SELECT store_id, avg(pmean) AS gm FROM pm GROUP BY 1)
SELECT t2.store_id, t2.day, x AS value, trend,
       CASE WHEN n_days >= 14 AND n_vals > 0 THEN pmean - gm END AS seasonal,
       x - trend - (CASE WHEN n_days >= 14 AND n_vals > 0 THEN pmean - gm END) AS residual
FROM t2 JOIN pm USING (store_id, phase) JOIN g USING (store_id)
"""


def store_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per store: least-squares slope and intercept of daily sales against days since its first day.

    One aggregation over the regularised calendar (missing days skipped).
    """
    reg = regularized(spark, base)
    first = F.min("day").over(Window.partitionBy("store_id"))
    x = reg.select("store_id", "day", "sales", F.datediff("day", first).cast("double").alias("t"))
    return x.groupBy("store_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("sales").alias("n_days"),
        F.regr_slope("sales", "t").alias("slope_per_day"),
        F.regr_intercept("sales", "t").alias("intercept"),
    )


STORE_TREND_SQL = f"""
WITH {REGULARIZED_CTE},
x AS (SELECT store_id, day, sales, date_diff('day', min(day) OVER (PARTITION BY store_id), day)::DOUBLE AS t FROM reg)
SELECT store_id, min(day) AS first_day, max(day) AS last_day, count(sales) AS n_days,
       regr_slope(sales, t) AS slope_per_day, regr_intercept(sales, t) AS intercept
FROM x GROUP BY 1
"""

AS_KNOWN_SQL = """
WITH nightly AS (
  SELECT store_id, day, loaded_at::DATE AS night, sales FROM daily_sales
  QUALIFY row_number() OVER (PARTITION BY store_id, day, loaded_at::DATE ORDER BY loaded_at DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w = 1 OR sales IS DISTINCT FROM lag(sales) OVER w AS fresh
  FROM nightly WINDOW w AS (PARTITION BY store_id, day ORDER BY night))
SELECT store_id, day, night AS known_from, (lead(night) OVER (PARTITION BY store_id, day ORDER BY night) - 1)::DATE AS known_to, sales
FROM marked WHERE fresh
"""
