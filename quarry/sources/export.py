"""CSV export that writes text exactly as it is held."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Options that keep text byte-for-byte: quotes are doubled rather than
# backslash-escaped, surrounding blanks are kept, and an empty string is
# written as "" so that it stays distinct from a null (an empty field).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 CSV with a header row and no index column.

    Spark writes one file per partition in parallel; the folder is replaced
    as a whole, so a rerun after a failure leaves one complete copy.
    """
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark, path: str, schema) -> DataFrame:
    """Read back a folder written by :func:`write_csv`."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
