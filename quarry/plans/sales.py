"""Retail order exploration: trend, composition, distribution and correlation data.

Orders are de-duplicated on order_id first (repeated order_id rows are
copies) and written once; every job reads the columns it needs from that
table and aggregates them within each task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile
from quarry.session import input_signature, materialize
from quarry.sources.tables import read_table, table_path

NUMERIC_COLUMNS = ["sales", "profit", "units_sold", "customer_age"]
TEXT_COLUMNS = ["product_category", "region", "payment_method", "customer_segment"]


def orders(spark: SparkSession, base: str) -> DataFrame:
    """store_orders with each order once, written once for all jobs."""
    signature = input_signature(table_path(base, "store_orders"))
    return materialize(spark, "orders", signature, lambda: read_table(spark, base, "store_orders").dropDuplicates(["order_id"]))


def monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total sales and order count per calendar month (yyyy-MM), in time order."""
    o = orders(spark, base)
    return (
        o.groupBy(F.date_format("order_ts", "yyyy-MM").alias("year_month"))
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("n_orders"))
        .orderBy("year_month")
    )


def category_share(spark: SparkSession, base: str) -> DataFrame:
    """Sales per product category and its share of all sales."""
    per = orders(spark, base).groupBy("product_category").agg(F.sum("sales").alias("total_sales"))
    total = F.sum("total_sales").over(profile.whole_result())
    return per.select("product_category", "total_sales", (F.col("total_sales") / total).alias("share"))


def region_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total sales and order count per region."""
    return orders(spark, base).groupBy("region").agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("n_orders")
    )


def sales_histogram(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Order counts in equal-width bins of the sales amount, empty bins included."""
    return profile.histogram(orders(spark, base), ["sales"], bins).select("bin", "bin_lo", "bin_hi", "n")


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of sales per product category."""
    return profile.box_stats(orders(spark, base), "sales", ["product_category"])


def quartiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate sales quartiles per product category (bounded memory per group)."""
    q = profile.approx_quantiles(orders(spark, base), "sales", ["product_category"], [0.25, 0.5, 0.75])
    return q.groupBy("product_category").agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("p") == 0.25, F.col("value_q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value_q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value_q"))).alias("q3"),
    )


def correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation matrix (long form) of the numeric order columns."""
    return profile.corr_matrix(orders(spark, base), NUMERIC_COLUMNS)


def scatter_points(spark: SparkSession, base: str) -> DataFrame:
    """Every order with both sales and profit, as scatter-chart points."""
    return orders(spark, base).where(F.col("sales").isNotNull() & F.col("profit").isNotNull()).select(
        "order_id", "sales", "profit", "product_category", "region"
    )


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Filled count, distinct values, most frequent value and its count per text column."""
    return profile.describe_categorical(orders(spark, base), TEXT_COLUMNS)


def describe_datetime(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, min, quartiles and max of the order timestamps."""
    return profile.describe_datetime(orders(spark, base), "order_ts")


# Reference SQL (DuckDB) for the jobs above, over views named like the tables.
_ORDERS = "o AS (SELECT * FROM store_orders QUALIFY row_number() OVER (PARTITION BY order_id) = 1)"

MONTHLY_TOTALS_SQL = f"""
WITH {_ORDERS}
SELECT strftime(order_ts, '%Y-%m') AS year_month, sum(sales) AS total_sales, count(*) AS n_orders
FROM o GROUP BY 1 ORDER BY 1
"""

CATEGORY_SHARE_SQL = f"""
WITH {_ORDERS}
SELECT product_category, sum(sales) AS total_sales, sum(sales) / sum(sum(sales)) OVER () AS share
FROM o GROUP BY 1
"""

REGION_TOTALS_SQL = f"""
WITH {_ORDERS}
SELECT region, sum(sales) AS total_sales, count(*) AS n_orders FROM o GROUP BY 1
"""

SALES_HISTOGRAM_SQL = f"""
WITH {_ORDERS},
r AS (SELECT min(sales) AS lo, max(sales) AS hi FROM o),
b AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(floor((sales - lo) / ((hi - lo) / 50.0)) + 1
                    + (sales >= lo + (floor((sales - lo) / ((hi - lo) / 50.0)) + 1) * ((hi - lo) / 50.0))::INT - (sales < lo + floor((sales - lo) / ((hi - lo) / 50.0)) * ((hi - lo) / 50.0))::INT, 50) END::INT AS bin, count(*) AS n
  FROM o, r WHERE sales IS NOT NULL GROUP BY 1),
g AS (SELECT unnest(range(1, CASE WHEN hi = lo THEN 1 ELSE 50 END + 1))::INT AS bin, lo, hi FROM r WHERE lo IS NOT NULL)
SELECT g.bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 50.0) END AS bin_lo,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 50.0) END AS bin_hi,
       coalesce(b.n, 0) AS n
FROM g LEFT JOIN b USING (bin)
"""

BOX_STATS_SQL = f"""
WITH {_ORDERS},
q AS (
  SELECT product_category, count(*) AS n,
         quantile_cont(sales, 0.25) AS q1, quantile_cont(sales, 0.5) AS median, quantile_cont(sales, 0.75) AS q3
  FROM o WHERE sales IS NOT NULL GROUP BY 1)
SELECT q.product_category, q.n, q1, median, q3, q3 - q1 AS iqr,
       min(sales) FILTER (WHERE sales >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(sales) FILTER (WHERE sales <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE sales < q1 - 1.5 * (q3 - q1) OR sales > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM o JOIN q USING (product_category) WHERE sales IS NOT NULL
GROUP BY q.product_category, q.n, q1, median, q3
"""

CORRELATION_SQL = f"""
WITH {_ORDERS},
l AS (
  SELECT order_id, unnest(['sales', 'profit', 'units_sold', 'customer_age']) AS col,
         unnest([sales, profit, units_sold::DOUBLE, customer_age::DOUBLE]) AS v FROM o)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN regr_count(a.v, b.v) >= 2 AND regr_sxx(a.v, b.v) > 0 AND regr_syy(a.v, b.v) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(a.v, b.v) / sqrt(regr_sxx(a.v, b.v) * regr_syy(a.v, b.v)))) END AS corr
FROM l a JOIN l b USING (order_id) GROUP BY 1, 2
"""

SCATTER_POINTS_SQL = f"""
WITH {_ORDERS}
SELECT order_id, sales, profit, product_category, region FROM o WHERE sales IS NOT NULL AND profit IS NOT NULL
"""

DESCRIBE_CATEGORICAL_SQL = f"""
WITH {_ORDERS},
l AS (
  SELECT unnest(['product_category', 'region', 'payment_method', 'customer_segment']) AS column_name,
         unnest([product_category, region, payment_method, customer_segment]) AS value FROM o),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2)
SELECT column_name,
       coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS count,
       count(value) AS n_unique,
       arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top,
       max(n) FILTER (WHERE value IS NOT NULL) AS freq
FROM c GROUP BY 1
"""

DESCRIBE_DATETIME_SQL = f"""
WITH {_ORDERS},
m AS (SELECT epoch_us(order_ts) AS us FROM o)
SELECT count(us) AS count,
       make_timestamp(round(avg(us))::BIGINT) AS mean,
       make_timestamp(min(us)) AS min,
       make_timestamp(round(quantile_cont(us, 0.25))::BIGINT) AS q25,
       make_timestamp(round(quantile_cont(us, 0.5))::BIGINT) AS q50,
       make_timestamp(round(quantile_cont(us, 0.75))::BIGINT) AS q75,
       make_timestamp(max(us)) AS max
FROM m
"""
