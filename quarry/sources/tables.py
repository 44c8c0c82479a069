"""The raw tables the jobs read, with their declared schemas.

Every table is one Parquet dataset ``<base>/<name>.parquet``.  Reads always
pass the declared schema, so a file that drifts in type fails loudly
instead of silently changing a job's output, and Parquet column pruning
and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "purchases": (
        "transaction_id bigint, customer_id bigint, age string, gender string, product_category string, "
        "purchase_amount string, purchase_date string, rating double, email string, city string, "
        "items_purchased string"
    ),
    "subscribers": (
        "customer_id bigint, gender string, senior_citizen int, tenure double, contract string, "
        "online_security string, tech_support string, monthly_charges double, total_charges double, churn int"
    ),
    "employees": (
        "employee_id bigint, age int, gender string, marital_status string, department string, job_role string, "
        "education string, business_travel string, years_at_company int, last_promotion int, "
        "monthly_hours double, salary double, satisfaction_score double, churn int"
    ),
    "transactions": (
        "txn_id bigint, account_id bigint, event_time timestamp_ntz, ingest_time timestamp_ntz, amount double, "
        "v1 double, v2 double, v3 double, location_type string, is_fraud int"
    ),
    "reviews": "review_id bigint, product_id bigint, posted_at timestamp_ntz, stars int, review_text string",
    "sentiment_lexicon": "token string, valence double, kind string",
    "movies": "movie_id bigint, title string, genre string, release_year int",
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "experiment_obs": (
        "obs_id bigint, experiment string, arm string, user_id bigint, value double, observed_at timestamp_ntz"
    ),
    "store_orders": (
        "order_id bigint, order_ts timestamp_ntz, product_category string, region string, sales double, "
        "profit double, units_sold int, customer_age int, payment_method string, customer_segment string"
    ),
    "daily_sales": "store_id bigint, day date, sales double, loaded_at timestamp_ntz",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Some files of one raw table, with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(*files)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table: new files under ``<base>/<name>.parquet``.

    The source is a folder (or file) of Parquet files; each micro-batch
    picks up files that arrived since the last one, and the stream's
    checkpoint remembers which were read.
    """
    reader = spark.readStream.schema(schema_of(name)).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        # A table held as one file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", os.path.basename(local)).load(os.path.dirname(local))
    return reader.load(path)
