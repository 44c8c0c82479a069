"""Cleaning a raw web-shop purchase export, and profiling it before and after.

The recipe, in order: drop exact copies; parse the text columns; standardise
labels; fill gaps (median age, mean amount, modal items and rating, a
filler email); floor amount at 0 and items at 1; replace impossible ages by
the running median; cap amounts at the interquartile fences; mask invalid
emails; derive month and weekday.

Each statistic is one small result (quantiles by a search with bounded
memory, modes by counting per value), applied back as a literal, so the recipe is a few column-pruned
scans of one written, de-duplicated table and never joins it to itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import (
    capitalize,
    is_valid_email,
    nan_to_null,
    parse_currency,
    parse_date,
    parse_number,
    replace_values,
    title_case,
    trim_ws,
)
from quarry.operators import profile
from quarry.operators.quantiles import exact_quantile, exact_quantiles
from quarry.session import checkpointed, input_signature, materialize, state_path
from quarry.sources.export import write_csv
from quarry.sources.tables import read_table, table_path

# Canonical label aliases, applied after capitalisation.
GENDER_ALIASES = {"Other": "Not Specified", "Unknown": "Not Specified"}
CATEGORY_ALIASES = {"N/a": "Uncategorized"}
MISSING_EMAIL = "No Email"
INVALID_EMAIL = "Invalid/No Email Provided"

TEXT_COLUMNS = ["age", "gender", "product_category", "purchase_amount", "purchase_date", "email", "city", "items_purchased"]
LABEL_COLUMNS = ["gender", "product_category", "city"]
CLEAN_NUMERIC = ["age", "purchase_amount", "rating", "items_purchased", "purchase_month"]
CORRELATION_COLUMNS = ["age", "purchase_amount", "items_purchased", "rating", "purchase_month"]


def raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "purchases")


def distinct_purchases(df: DataFrame) -> DataFrame:
    """Each purchase once.  Rows equal in transaction_id are exact copies,
    so de-duplicating on that one key shuffles far less than on every column."""
    return df.dropDuplicates(["transaction_id"])


def standardize_gender(c: Column) -> Column:
    return replace_values(capitalize(trim_ws(c)), GENDER_ALIASES)


def standardize_category(c: Column) -> Column:
    return replace_values(capitalize(trim_ws(c)), CATEGORY_ALIASES)


def standardize_city(c: Column) -> Column:
    """Null becomes the text None; then trim, title-case letter runs, empty becomes Unknown."""
    t = title_case(trim_ws(F.coalesce(c, F.lit("None"))))
    return F.when(t == F.lit(""), F.lit("Unknown")).otherwise(t)


def parse_values(df: DataFrame) -> DataFrame:
    """Typed columns, failures left NULL, before any imputation."""
    return df.select(
        "transaction_id",
        "customer_id",
        parse_number("age").alias("age"),
        standardize_gender(F.col("gender")).alias("gender"),
        standardize_category(F.col("product_category")).alias("product_category"),
        parse_currency("purchase_amount").alias("purchase_amount"),
        parse_date("purchase_date").alias("purchase_date"),
        nan_to_null("rating").alias("rating"),
        "email",
        standardize_city(F.col("city")).alias("city"),
        parse_number("items_purchased").alias("items_purchased"),
    )


def _signature(base: str) -> str:
    return input_signature(table_path(base, "purchases"))


def parsed_purchases(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated, parsed purchases, written once and shared by the cleaning passes."""
    return materialize(spark, "purchases_parsed", _signature(base), lambda: parse_values(distinct_purchases(raw(spark, base))))


def _lit(v) -> Column:
    return F.lit(v).cast("double")


def _imputed(p: DataFrame) -> DataFrame:
    """Gaps filled: median age, mean amount, modal items and rating, filler email."""
    s = {
        "age_median": exact_quantile(p, "age", 0.5),
        "amount_mean": p.agg(F.avg("purchase_amount")).first()[0],
        "items_mode": profile.most_frequent(p, "items_purchased"),
        "rating_mode": profile.most_frequent(p, "rating"),
    }
    return p.select(
        "transaction_id",
        "customer_id",
        F.coalesce(F.col("age"), _lit(s["age_median"])).alias("age"),
        "gender",
        "product_category",
        F.coalesce(F.col("purchase_amount"), _lit(s["amount_mean"])).alias("purchase_amount"),
        "purchase_date",
        F.coalesce(F.col("rating"), _lit(s["rating_mode"])).alias("rating"),
        F.coalesce(F.col("email"), F.lit(MISSING_EMAIL)).alias("email"),
        "city",
        F.coalesce(F.col("items_purchased"), _lit(s["items_mode"])).alias("items_purchased"),
    )


def _floored(imputed: DataFrame) -> DataFrame:
    """Amount floored at 0 and items at 1."""
    amount, items = F.col("purchase_amount"), F.col("items_purchased")
    return imputed.withColumns({
        "purchase_amount": F.when(amount < 0, F.lit(0.0)).otherwise(amount),
        "items_purchased": F.when(items < 1, F.lit(1.0)).otherwise(items),
    })


def amount_fences(filled: DataFrame) -> dict:
    """Interquartile fences of the filled, floored amounts, with counts outside them."""
    q1, q3 = exact_quantiles(filled, "purchase_amount", [0.25, 0.75])
    if q1 is None:
        return {"q1": None, "q3": None, "iqr": None, "lower_bound": None, "upper_bound": None}
    iqr = q3 - q1
    return {"q1": q1, "q3": q3, "iqr": iqr, "lower_bound": q1 - 1.5 * iqr, "upper_bound": q3 + 1.5 * iqr}


def _clean(spark: SparkSession, base: str) -> DataFrame:
    p = parsed_purchases(spark, base)
    filled = _floored(_imputed(p))
    over = exact_quantile(filled, "age", 0.5)
    age_hi = F.when(F.col("age") > 100, _lit(over)).otherwise(F.col("age"))
    under = exact_quantile(filled.select(age_hi.alias("age")), "age", 0.5)
    age = F.when(age_hi < 18, _lit(under)).otherwise(age_hi)
    fences = amount_fences(filled)
    a = F.col("purchase_amount")
    if fences["q1"] is not None:
        lo, hi = _lit(fences["lower_bound"]), _lit(fences["upper_bound"])
        a = F.when(a < lo, lo).when(a > hi, hi).otherwise(a)
    return filled.select(
        "transaction_id",
        "customer_id",
        age.alias("age"),
        "gender",
        "product_category",
        a.alias("purchase_amount"),
        "purchase_date",
        "rating",
        F.when(is_valid_email("email"), F.col("email")).otherwise(F.lit(INVALID_EMAIL)).alias("email"),
        "city",
        "items_purchased",
        F.month("purchase_date").alias("purchase_month"),
        F.date_format("purchase_date", "EEEE").alias("purchase_day_of_week"),
    )


def cleaned_purchases(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned table: one typed, standardised, imputed, validated row per purchase."""
    return materialize(spark, "purchases_clean", _signature(base), lambda: _clean(spark, base))


def purchases_clean(spark: SparkSession, base: str) -> DataFrame:
    """Clean the export, write the table, export it as CSV, and return it.

    :func:`cleaning_report` tells how many copies were dropped.
    """
    clean = cleaned_purchases(spark, base)
    cleaning_report(spark, base)
    write_csv(clean, state_path(spark, "exports", "purchases_clean_csv", _signature(base)))
    return clean


def cleaning_report(spark: SparkSession, base: str) -> DataFrame:
    """One row, kept with the cleaned table: rows read, copies dropped and rows written."""

    def build() -> DataFrame:
        read, written = raw(spark, base).count(), cleaned_purchases(spark, base).count()
        return spark.createDataFrame([(read, read - written, written)], "rows_read bigint, copies_dropped bigint, rows_written bigint")

    return materialize(spark, "purchases_cleaning_report", _signature(base), build)


def export_path(spark: SparkSession, base: str) -> str:
    return state_path(spark, "exports", "purchases_clean_csv", _signature(base))


def value_parsing(spark: SparkSession, base: str) -> DataFrame:
    """Parsed numbers and dates per purchase, failures NULL, before imputation."""
    return parsed_purchases(spark, base).select("transaction_id", "age", "purchase_amount", "items_purchased", "purchase_date")


def label_standardization(spark: SparkSession, base: str) -> DataFrame:
    """Every raw gender, category and city spelling with its canonical label and purchase count."""
    d = distinct_purchases(raw(spark, base))
    canon = {
        "gender": standardize_gender(F.col("gender")),
        "product_category": standardize_category(F.col("product_category")),
        "city": standardize_city(F.col("city")),
    }
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), canon[c].alias("canonical")) for c in LABEL_COLUMNS]
    )
    return d.select(F.inline(entries)).groupBy("column_name", "raw_value", "canonical").agg(F.count(F.lit(1)).alias("n_rows"))


def email_validation(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase's raw email and whether it is a valid address."""
    d = distinct_purchases(raw(spark, base))
    return d.select("transaction_id", "email", is_valid_email("email").alias("is_valid"))


def amount_iqr_bounds(spark: SparkSession, base: str) -> DataFrame:
    """The interquartile fences that cap amounts, with how many purchases lie outside each."""
    amounts = parsed_purchases(spark, base).select("purchase_amount")
    amount = F.coalesce("purchase_amount", _lit(amounts.agg(F.avg("purchase_amount")).first()[0]))
    filled = amounts.select(F.when(amount < 0, 0.0).otherwise(amount).alias("purchase_amount"))
    f = amount_fences(filled)
    lo, hi = _lit(f["lower_bound"]), _lit(f["upper_bound"])
    return filled.agg(
        _lit(f["q1"]).alias("q1"),
        _lit(f["q3"]).alias("q3"),
        _lit(f["iqr"]).alias("iqr"),
        lo.alias("lower_bound"),
        hi.alias("upper_bound"),
        F.count_if(F.col("purchase_amount") < lo).alias("n_below"),
        F.count_if(F.col("purchase_amount") > hi).alias("n_above"),
    )


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """How many raw rows are exact copies of another (every column equal, nulls equal)."""
    r = raw(spark, base)
    per_row = r.groupBy(*r.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_rows"),
    ).select("total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"), "repeated_rows")


def missing_report(spark: SparkSession, base: str) -> DataFrame:
    """Null count and share per raw column, all rows counted; NaN rating counts as missing."""
    return profile.missing_report(raw(spark, base))


def table_info(spark: SparkSession, base: str) -> DataFrame:
    """Row count and, per column, its position, type and non-null count."""
    return profile.table_info(raw(spark, base))


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency and share of every raw gender, category and city value, nulls included."""
    return profile.value_counts(raw(spark, base), LABEL_COLUMNS, with_share=True)


def describe_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Filled count, distinct values, top value and its frequency per raw text column."""
    return profile.describe_categorical(raw(spark, base), TEXT_COLUMNS)


def preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first n raw rows in transaction order, numbered 1..n (a top-n, then a tiny window)."""
    r = raw(spark, base)
    first = r.orderBy("transaction_id").limit(n)
    return first.select(F.row_number().over(Window.orderBy("transaction_id")).cast("int").alias("rank"), *r.columns)


def cleaned_histogram(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Twenty-bin histograms of the numeric columns after cleaning."""
    return profile.histogram(cleaned_purchases(spark, base), CLEAN_NUMERIC, bins)


def cleaned_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency of each canonical gender, category and city after cleaning."""
    return profile.value_counts(cleaned_purchases(spark, base), LABEL_COLUMNS)


def outlier_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box statistics of age and amount on the raw rows and after cleaning."""
    raw_vals = raw(spark, base).select(
        F.lit("raw").alias("stage"),
        F.inline(F.array(
            F.struct(F.lit("age").alias("column_name"), parse_number("age").alias("value")),
            F.struct(F.lit("purchase_amount").alias("column_name"), parse_currency("purchase_amount").alias("value")),
        )),
    )
    clean_vals = cleaned_purchases(spark, base).select(
        F.lit("cleaned").alias("stage"),
        F.inline(F.array(
            F.struct(F.lit("age").alias("column_name"), F.col("age").alias("value")),
            F.struct(F.lit("purchase_amount").alias("column_name"), F.col("purchase_amount").alias("value")),
        )),
    )
    return profile.box_stats(raw_vals.unionByName(clean_vals), "value", ["stage", "column_name"])


def cleaned_summary(spark: SparkSession, base: str) -> DataFrame:
    """Descriptive statistics of the numeric columns after cleaning."""
    return profile.describe_numeric(cleaned_purchases(spark, base), CLEAN_NUMERIC)


def cleaned_missing_check(spark: SparkSession, base: str) -> DataFrame:
    """Null count per cleaned column."""
    return profile.missing_report(cleaned_purchases(spark, base)).select("column_name", "null_count")


def cleaned_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation between the numeric columns after cleaning."""
    return profile.corr_matrix(cleaned_purchases(spark, base), CORRELATION_COLUMNS)


STAGE_COLUMNS = ["age", "purchase_amount", "rating", "items_purchased"]


def stage_histograms(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Twenty-bin histograms of the numeric columns at each cleaning stage.

    Stages: parsed (typed, gaps kept), imputed, floored and cleaned, so the
    effect of every step on the distributions can be compared.
    """
    p = parsed_purchases(spark, base)
    imputed = _imputed(p)
    stages = [("parsed", p), ("imputed", imputed), ("floored", _floored(imputed)), ("cleaned", cleaned_purchases(spark, base))]
    values = None
    for name, df in stages:
        part = df.select(F.lit(name).alias("stage"), *STAGE_COLUMNS)
        values = part if values is None else values.unionByName(part)
    return profile.histogram(values, STAGE_COLUMNS, bins, by=["stage"])


# Reference SQL (DuckDB) for the raw-table jobs.  White space is the same
# Unicode set the Spark expressions trim.
_WS = r"[\s\x{0B}\p{Z}\x{1c}-\x{1f}\x{85}]"
_RAW_COLUMNS = ["transaction_id", "customer_id", "age", "gender", "product_category", "purchase_amount",
                "purchase_date", "rating", "email", "city", "items_purchased"]

MISSING_REPORT_SQL = f"""
WITH l AS (
  SELECT unnest({_RAW_COLUMNS}) AS column_name,
         unnest([{", ".join(f"{c} IS NULL" + (" OR isnan(rating)" if c == "rating" else "") for c in _RAW_COLUMNS)}]) AS missing
  FROM purchases)
SELECT column_name, count(*) FILTER (WHERE missing) AS null_count, 100.0 * count(*) FILTER (WHERE missing) / count(*) AS null_pct
FROM l GROUP BY 1
"""

VALUE_COUNTS_SQL = """
WITH l AS (SELECT unnest(['gender', 'product_category', 'city']) AS column_name, unnest([gender, product_category, city]) AS value FROM purchases)
SELECT column_name, value, count(*) AS n, count(*) / (SELECT count(*) FROM purchases) AS share FROM l GROUP BY 1, 2
"""

DESCRIBE_CATEGORICAL_SQL = """
WITH l AS (
  SELECT unnest(['age', 'gender', 'product_category', 'purchase_amount', 'purchase_date', 'email', 'city', 'items_purchased']) AS column_name,
         unnest([age, gender, product_category, purchase_amount, purchase_date, email, city, items_purchased]) AS value FROM purchases),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2)
SELECT column_name, coalesce(sum(n) FILTER (WHERE value IS NOT NULL), 0)::BIGINT AS count, count(value) AS n_unique,
       arg_min(value, (-n, value)) FILTER (WHERE value IS NOT NULL) AS top, max(n) FILTER (WHERE value IS NOT NULL) AS freq
FROM c GROUP BY 1
"""

PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY transaction_id)::INT AS rank, * FROM purchases ORDER BY transaction_id LIMIT 10
"""

DUPLICATE_REPORT_SQL = f"""
WITH g AS (SELECT {", ".join(_RAW_COLUMNS)}, count(*) AS n FROM purchases GROUP BY ALL)
SELECT sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_rows
FROM g
"""

EMAIL_VALIDATION_SQL = r"""
SELECT transaction_id, email,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS is_valid
FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1
"""

VALUE_PARSING_SQL = rf"""
WITH d AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
t AS (
  SELECT transaction_id,
         regexp_replace(age, '^{_WS}+|{_WS}+$', '', 'g') AS age_t,
         regexp_replace(items_purchased, '^{_WS}+|{_WS}+$', '', 'g') AS items_t,
         regexp_replace(purchase_amount, '[^0-9.]', '', 'g') AS amount_t,
         regexp_replace(purchase_date, '^{_WS}+|{_WS}+$', '', 'g') AS date_t
  FROM d)
SELECT transaction_id,
  CASE WHEN regexp_full_match(age_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(age_t AS DOUBLE) END AS age,
  CASE WHEN regexp_full_match(amount_t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(amount_t AS DOUBLE) END AS purchase_amount,
  CASE WHEN regexp_full_match(items_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(items_t AS DOUBLE) END AS items_purchased,
  coalesce(
    CASE WHEN regexp_full_match(date_t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date_t, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(date_t, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(date_t, '%Y/%m/%d')::DATE END,
    CASE WHEN regexp_full_match(date_t, '\pL+ [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime(date_t, '%B %d, %Y')::DATE END
  ) AS purchase_date
FROM t
"""

# The whole cleaning recipe in SQL, for the jobs on the cleaned table.
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
CLEAN_CTE = rf"""
d AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
t AS (
  SELECT transaction_id, customer_id,
         {_trim("age")} AS age_t, {_trim("items_purchased")} AS items_t,
         regexp_replace(purchase_amount, '[^0-9.]', '', 'g') AS amount_t, {_trim("purchase_date")} AS date_t,
         {_trim("gender")} AS gender_t, {_trim("product_category")} AS cat_t,
         {_trim("coalesce(city, 'None')")} AS city_t,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, email
  FROM d),
p AS (
  SELECT transaction_id, customer_id,
    CASE WHEN regexp_full_match(age_t, '{_NUM}') THEN TRY_CAST(age_t AS DOUBLE) END AS age,
    CASE upper(gender_t[1]) || lower(gender_t[2:]) WHEN 'Other' THEN 'Not Specified' WHEN 'Unknown' THEN 'Not Specified'
         ELSE upper(gender_t[1]) || lower(gender_t[2:]) END AS gender,
    CASE upper(cat_t[1]) || lower(cat_t[2:]) WHEN 'N/a' THEN 'Uncategorized' ELSE upper(cat_t[1]) || lower(cat_t[2:]) END AS product_category,
    CASE WHEN regexp_full_match(amount_t, '([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(amount_t AS DOUBLE) END AS purchase_amount,
    coalesce(
      CASE WHEN regexp_full_match(date_t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date_t, '%Y-%m-%d')::DATE END,
      CASE WHEN regexp_full_match(date_t, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime(date_t, '%Y/%m/%d')::DATE END,
      CASE WHEN regexp_full_match(date_t, '\pL+ [0-9]{{1,2}}, [0-9]{{4}}') THEN try_strptime(date_t, '%B %d, %Y')::DATE END
    ) AS purchase_date,
    rating, email,
    coalesce(nullif(array_to_string(list_transform(regexp_extract_all(city_t, '\pL+|\PL+'),
      lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), ''), 'Unknown') AS city,
    CASE WHEN regexp_full_match(items_t, '{_NUM}') THEN TRY_CAST(items_t AS DOUBLE) END AS items_purchased
  FROM t),
s1 AS (
  SELECT median(age) AS age_med, avg(purchase_amount) AS amt_mean,
    (SELECT items_purchased FROM p WHERE items_purchased IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS items_mode,
    (SELECT rating FROM p WHERE rating IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS rating_mode
  FROM p),
imp AS (
  SELECT transaction_id, customer_id, coalesce(age, age_med) AS age, gender, product_category,
         coalesce(purchase_amount, amt_mean) AS purchase_amount, purchase_date, coalesce(rating, rating_mode) AS rating,
         coalesce(email, 'No Email') AS email, city, coalesce(items_purchased, items_mode) AS items_purchased
  FROM p, s1),
f AS (
  SELECT * REPLACE (CASE WHEN purchase_amount < 0 THEN 0.0 ELSE purchase_amount END AS purchase_amount,
                    CASE WHEN items_purchased < 1 THEN 1.0 ELSE items_purchased END AS items_purchased)
  FROM imp),
m1 AS (SELECT median(age) AS over_med FROM f),
f2 AS (SELECT f.* REPLACE (CASE WHEN age > 100 THEN over_med ELSE age END AS age) FROM f, m1),
m2 AS (SELECT median(age) AS under_med FROM f2),
q AS (SELECT quantile_cont(purchase_amount, 0.25) AS q1, quantile_cont(purchase_amount, 0.75) AS q3 FROM f),
clean AS (
  SELECT transaction_id, customer_id, CASE WHEN age < 18 THEN under_med ELSE age END AS age, gender, product_category,
    CASE WHEN purchase_amount < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
         WHEN purchase_amount > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1) ELSE purchase_amount END AS purchase_amount,
    purchase_date, rating,
    CASE WHEN regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}') THEN email ELSE 'Invalid/No Email Provided' END AS email,
    city, items_purchased, month(purchase_date)::INT AS purchase_month, dayname(purchase_date) AS purchase_day_of_week
  FROM f2, m2, q)
"""

CLEAN_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

_CLEAN_NUMERIC = "['age', 'purchase_amount', 'rating', 'items_purchased', 'purchase_month']"
_CLEAN_VALUES = "[age, purchase_amount, rating, items_purchased, purchase_month::DOUBLE]"

CLEANED_VALUE_COUNTS_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT unnest(['gender', 'product_category', 'city']) AS column_name, unnest([gender, product_category, city]) AS value FROM clean)
SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2
"""

CLEANED_MISSING_CHECK_SQL = f"""
WITH {CLEAN_CTE},
l AS (
  SELECT unnest(['transaction_id', 'customer_id', 'age', 'gender', 'product_category', 'purchase_amount', 'purchase_date',
                 'rating', 'email', 'city', 'items_purchased', 'purchase_month', 'purchase_day_of_week']) AS column_name,
         unnest([transaction_id IS NULL, customer_id IS NULL, age IS NULL, gender IS NULL, product_category IS NULL,
                 purchase_amount IS NULL, purchase_date IS NULL, rating IS NULL, email IS NULL, city IS NULL,
                 items_purchased IS NULL, purchase_month IS NULL, purchase_day_of_week IS NULL]) AS missing
  FROM clean)
SELECT column_name, count(*) FILTER (WHERE missing) AS null_count FROM l GROUP BY 1
"""

CLEANED_SUMMARY_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT unnest({_CLEAN_NUMERIC}) AS column_name, unnest({_CLEAN_VALUES}) AS v FROM clean)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1
"""

CLEANED_CORRELATION_SQL = f"""
WITH {CLEAN_CTE},
l AS (SELECT transaction_id, unnest({_CLEAN_NUMERIC}) AS col, unnest({_CLEAN_VALUES}) AS v FROM clean)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN regr_count(a.v, b.v) >= 2 AND regr_sxx(a.v, b.v) > 0 AND regr_syy(a.v, b.v) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(a.v, b.v) / sqrt(regr_sxx(a.v, b.v) * regr_syy(a.v, b.v)))) END AS corr
FROM l a JOIN l b USING (transaction_id) GROUP BY 1, 2
"""


def _histogram_sql(values_cte: str, keys: str, bins: int) -> str:
    """Equal-width bins per key over a (keys..., v) relation named ``vals``; empty bins included."""
    return f"""
{values_cte},
r AS (SELECT {keys}, min(v) AS lo, max(v) AS hi FROM vals WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
b AS (
  SELECT {keys.replace('column_name', 'vals.column_name').replace('stage', 'vals.stage')},
         CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / {bins}.0)) + 1
                    + (v >= lo + (floor((v - lo) / ((hi - lo) / {bins}.0)) + 1) * ((hi - lo) / {bins}.0))::INT - (v < lo + floor((v - lo) / ((hi - lo) / {bins}.0)) * ((hi - lo) / {bins}.0))::INT, {bins}) END::INT AS bin, count(*) AS n
  FROM vals JOIN r USING ({keys}) WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY ALL),
g AS (SELECT {keys}, lo, hi, unnest(range(1, CASE WHEN hi = lo THEN 1 ELSE {bins} END + 1))::INT AS bin FROM r)
SELECT g.*, CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / {bins}.0) END AS bin_lo,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / {bins}.0) END AS bin_hi, coalesce(b.n, 0) AS n
FROM g LEFT JOIN b USING ({keys}, bin)
"""


CLEANED_HISTOGRAM_SQL = _histogram_sql(
    f"WITH {CLEAN_CTE}, vals AS (SELECT unnest({_CLEAN_NUMERIC}) AS column_name, unnest({_CLEAN_VALUES}) AS v FROM clean)",
    "column_name",
    20,
)

_STAGE_NUMERIC = "['age', 'purchase_amount', 'rating', 'items_purchased']"
_STAGE_VALUES = "[age, purchase_amount, rating, items_purchased]"
STAGE_HISTOGRAMS_SQL = _histogram_sql(
    f"""WITH {CLEAN_CTE},
vals AS (
  SELECT 'parsed' AS stage, unnest({_STAGE_NUMERIC}) AS column_name, unnest({_STAGE_VALUES}) AS v FROM p
  UNION ALL SELECT 'imputed', unnest({_STAGE_NUMERIC}), unnest({_STAGE_VALUES}) FROM imp
  UNION ALL SELECT 'floored', unnest({_STAGE_NUMERIC}), unnest({_STAGE_VALUES}) FROM f
  UNION ALL SELECT 'cleaned', unnest({_STAGE_NUMERIC}), unnest({_STAGE_VALUES}) FROM clean)""",
    "stage, column_name",
    20,
)

AMOUNT_IQR_BOUNDS_SQL = f"""
WITH {CLEAN_CTE}
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       count(*) FILTER (WHERE purchase_amount < q1 - 1.5 * (q3 - q1)) AS n_below,
       count(*) FILTER (WHERE purchase_amount > q3 + 1.5 * (q3 - q1)) AS n_above
FROM f, q GROUP BY q1, q3
"""

OUTLIER_BOX_STATS_SQL = rf"""
WITH {CLEAN_CTE},
raw_vals AS (
  SELECT 'raw' AS stage, unnest(['age', 'purchase_amount']) AS column_name,
         unnest([CASE WHEN regexp_full_match({_trim("age")}, '{_NUM}') THEN TRY_CAST({_trim("age")} AS DOUBLE) END,
                 CASE WHEN regexp_full_match(regexp_replace(purchase_amount, '[^0-9.]', '', 'g'), '([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN TRY_CAST(regexp_replace(purchase_amount, '[^0-9.]', '', 'g') AS DOUBLE) END]) AS v
  FROM purchases),
vals AS (
  SELECT * FROM raw_vals WHERE v IS NOT NULL
  UNION ALL SELECT 'cleaned', unnest(['age', 'purchase_amount']), unnest([age, purchase_amount]) FROM clean),
qs AS (
  SELECT stage, column_name, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM vals WHERE v IS NOT NULL GROUP BY 1, 2)
SELECT qs.stage, qs.column_name, n, q1, median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM vals JOIN qs USING (stage, column_name) WHERE v IS NOT NULL
GROUP BY qs.stage, qs.column_name, n, q1, median, q3
"""

LABEL_STANDARDIZATION_SQL = rf"""
WITH d AS (SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
l AS (SELECT unnest(['gender', 'product_category', 'city']) AS column_name, unnest([gender, product_category, city]) AS raw_value FROM d),
c AS (
  SELECT column_name, raw_value, {_trim("raw_value")} AS t, {_trim("coalesce(raw_value, 'None')")} AS ct FROM l)
SELECT column_name, raw_value,
  CASE column_name
    WHEN 'gender' THEN CASE upper(t[1]) || lower(t[2:]) WHEN 'Other' THEN 'Not Specified' WHEN 'Unknown' THEN 'Not Specified'
                       ELSE upper(t[1]) || lower(t[2:]) END
    WHEN 'product_category' THEN CASE upper(t[1]) || lower(t[2:]) WHEN 'N/a' THEN 'Uncategorized' ELSE upper(t[1]) || lower(t[2:]) END
    ELSE coalesce(nullif(array_to_string(list_transform(regexp_extract_all(ct, '\pL+|\PL+'),
           lambda x: CASE WHEN regexp_matches(x, '^\pL') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), ''), 'Unknown')
  END AS canonical,
  count(*) AS n_rows
FROM c GROUP BY 1, 2, 3
"""


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Customers who come back, and what they spend, per month since the month of their first purchase.

    Purchases are summed per customer and month before anything else, so a
    customer with many of them costs no more than others.
    """
    dated = purchases_clean(spark, base).where("purchase_date IS NOT NULL")
    month = F.trunc("purchase_date", "month").alias("month")
    active = checkpointed(dated.groupBy("customer_id", month).agg(F.sum("purchase_amount").alias("amount")))
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    found = checkpointed(
        active.join(first, "customer_id")
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("n_active"), F.sum("amount").alias("amount"))
    )
    last = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    ages = F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int"))
    cohorts = found.where("months_since = 0").select("cohort_month", F.col("n_active").alias("cohort_size"), F.explode(ages).alias("months_since"))
    return cohorts.join(found, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", F.coalesce("n_active", F.lit(0)).alias("n_active"),
        (F.coalesce("n_active", F.lit(0)) / F.col("cohort_size")).alias("retention"), F.coalesce("amount", F.lit(0.0)).alias("amount"),
    )


def customer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: purchases, total and mean cleaned amount, favourite category and how many categories.

    A few customers hold many purchases; both aggregations combine partial
    results before their shuffle, so a heavy customer costs no more than others.
    The favourite is the most frequent non-null category, ties to the smallest.
    """
    clean = cleaned_purchases(spark, base)
    per_cat = clean.groupBy("customer_id", "product_category").agg(F.count(F.lit(1)).alias("n"))
    fav = per_cat.groupBy("customer_id").agg(
        F.min(F.when(F.col("product_category").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("product_category").alias("c")))).alias("__fav"),
        F.count("product_category").alias("n_categories"),
    )
    totals = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum("purchase_amount").alias("total_amount"),
        F.avg("purchase_amount").alias("mean_amount"),
    )
    return totals.join(fav, "customer_id").select(
        "customer_id", "n_purchases", "total_amount", "mean_amount", F.col("__fav.c").alias("favourite_category"), "n_categories"
    )


CUSTOMER_SUMMARY_SQL = f"""
WITH {CLEAN_CTE},
pc AS (SELECT customer_id, product_category, count(*) AS n FROM clean GROUP BY 1, 2),
fav AS (
  SELECT customer_id, arg_min(product_category, (-n, product_category)) FILTER (WHERE product_category IS NOT NULL) AS favourite_category,
         count(product_category) AS n_categories
  FROM pc GROUP BY 1)
SELECT customer_id, count(*) AS n_purchases, sum(purchase_amount) AS total_amount, avg(purchase_amount) AS mean_amount,
       any_value(favourite_category) AS favourite_category, any_value(n_categories) AS n_categories
FROM clean JOIN fav USING (customer_id) GROUP BY customer_id
"""
