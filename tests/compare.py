"""Order-insensitive comparison of a Spark result with DuckDB SQL on the same files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "purchases", "subscribers", "employees", "transactions", "reviews", "sentiment_lexicon",
    "movies", "ratings", "experiment_obs", "store_orders", "daily_sales",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    return v


def rows_of_spark(df, cols, digits):
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, cols, digits):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall()), key=repr)


def assert_same(df, base, sql, digits=6, cols=None):
    cols = cols or df.columns
    con = duck(base)
    got = rows_of_spark(df, cols, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
