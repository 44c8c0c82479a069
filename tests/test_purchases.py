"""Purchase cleaning against an independent pandas implementation of the recipe."""

import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from quarry.functions import parsing
from quarry.plans import purchases
from quarry.sources.export import read_csv

NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
UNSIGNED = re.compile(r"([0-9]+(\.[0-9]*)?|\.[0-9]+)")
EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")


def num(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUM.fullmatch(t) else None


def currency(s):
    if s is None:
        return None
    t = re.sub(r"[^0-9.]", "", s)
    return float(t) if UNSIGNED.fullmatch(t) else None


def date(s):
    if s is None:
        return None
    t = s.strip()
    for rx, fmt in [(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
                    (r"[^\W\d_]+ [0-9]{1,2}, [0-9]{4}", "%B %d, %Y")]:
        if re.fullmatch(rx, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                pass
    return None


def cap(s):
    return s[:1].upper() + s[1:].lower()


def gender(s):
    if s is None:
        return None
    c = cap(s.strip())
    return "Not Specified" if c in ("Other", "Unknown") else c


def category(s):
    if s is None:
        return None
    c = cap(s.strip())
    return "Uncategorized" if c == "N/a" else c


def city(s):
    t = ("None" if s is None else s).strip()
    t = re.sub(r"[^\W\d_]+", lambda m: cap(m.group(0)), t)
    return "Unknown" if t == "" else t


def _none(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return v


def clean_pandas(path):
    raw = pd.read_parquet(path)
    raw = raw.astype(object).where(raw.notna(), None)
    d = raw.drop_duplicates(subset=["transaction_id"]).copy()
    p = pd.DataFrame({
        "transaction_id": d["transaction_id"],
        "customer_id": d["customer_id"],
        "age": d["age"].map(num),
        "gender": d["gender"].map(gender),
        "product_category": d["product_category"].map(category),
        "purchase_amount": d["purchase_amount"].map(currency),
        "purchase_date": d["purchase_date"].map(date),
        "rating": d["rating"].map(_none),
        "email": d["email"],
        "city": d["city"].map(city),
        "items_purchased": d["items_purchased"].map(num),
    })
    for c in ["age", "purchase_amount", "rating", "items_purchased"]:
        p[c] = pd.to_numeric(p[c], errors="coerce").astype(float)
    p["age"] = p["age"].fillna(p["age"].median())
    p["purchase_amount"] = p["purchase_amount"].fillna(p["purchase_amount"].mean())
    p["items_purchased"] = p["items_purchased"].fillna(p["items_purchased"].mode().sort_values().iloc[0])
    p["rating"] = p["rating"].fillna(p["rating"].mode().sort_values().iloc[0])
    p["email"] = p["email"].where(p["email"].notna(), "No Email")
    p["purchase_amount"] = p["purchase_amount"].where(p["purchase_amount"] >= 0, 0.0)
    p["items_purchased"] = p["items_purchased"].where(p["items_purchased"] >= 1, 1.0)
    p["age"] = p["age"].where(~(p["age"] > 100), p["age"].median())
    p["age"] = p["age"].where(~(p["age"] < 18), p["age"].median())
    q1, q3 = p["purchase_amount"].quantile(0.25), p["purchase_amount"].quantile(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    p["purchase_amount"] = p["purchase_amount"].clip(lo, hi)
    p["email"] = [e if EMAIL.fullmatch(e) else "Invalid/No Email Provided" for e in p["email"]]
    p["purchase_month"] = [x.month if x else None for x in p["purchase_date"]]
    p["purchase_day_of_week"] = [x.strftime("%A") if x else None for x in p["purchase_date"]]
    return p.set_index("transaction_id"), (q1, q3, lo, hi)


def _same(a, b):
    a, b = _none(a), _none(b)
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_matches_pandas(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    want, (q1, q3, lo, hi) = clean_pandas(os.path.join(base, "purchases.parquet"))
    got = purchases.purchases_clean(spark, base).collect()
    assert len(got) == len(want)
    for r in got:
        w = want.loc[r["transaction_id"]]
        for c in want.columns:
            assert _same(r[c], w[c]), (r["transaction_id"], c, r[c], w[c])
    b = purchases.amount_iqr_bounds(spark, base).first()
    assert abs(b["q1"] - q1) < 1e-9 and abs(b["q3"] - q3) < 1e-9
    assert abs(b["lower_bound"] - lo) < 1e-9 and abs(b["upper_bound"] - hi) < 1e-9


def test_csv_export_round_trips_exactly(spark, data_root):
    base = os.path.join(data_root, "odd")
    clean = purchases.purchases_clean(spark, base)
    back = read_csv(spark, purchases.export_path(spark, base), clean.schema)
    a = sorted(map(tuple, clean.collect()), key=repr)
    b = sorted(map(tuple, back.collect()), key=repr)
    assert a == b


def test_parsers_on_small_rows(spark):
    rows = [("twenty five", "$120.50", "2023/03/01", "other ", "Home Goods", "new york", "a@example.com"),
            ("-3", "-100", "March 15, 2023", "FEMALE", "N/A", " ", "a@examplecom"),
            (" 120 ", "1.2.3", "junk", None, None, None, "No Email"),
            ("٣٤", "USD 75.20", "2023-02-30", "\tMale", "n/a", "vélinor-sur-mer", "a@example.com\n"),
            ("1e2", "12,50", " 2023-01-05 ", "UNKNOWN", "electronics", "o'neil 2nd", None)]
    df = spark.createDataFrame(rows, "a string, m string, d string, g string, c string, t string, e string")
    out = df.select(
        parsing.parse_number("a").alias("a"), parsing.parse_currency("m").alias("m"), parsing.parse_date("d").alias("d"),
        purchases.standardize_gender(df.g).alias("g"), purchases.standardize_category(df.c).alias("c"),
        purchases.standardize_city(df.t).alias("t"), parsing.is_valid_email("e").alias("e"),
    ).collect()
    assert [r.a for r in out] == [None, -3.0, 120.0, None, 100.0]
    assert [r.m for r in out] == [120.5, 100.0, None, 75.2, 1250.0]
    assert [r.d for r in out] == [dt.date(2023, 3, 1), dt.date(2023, 3, 15), None, None, dt.date(2023, 1, 5)]
    assert [r.g for r in out] == ["Not Specified", "Female", None, "Male", "Not Specified"]
    assert [r.c for r in out] == ["Home goods", "Uncategorized", None, "Uncategorized", "Electronics"]
    assert [r.t for r in out] == ["New York", "Unknown", "None", "Vélinor-Sur-Mer", "O'Neil 2Nd"]
    assert [r.e for r in out] == [True, False, False, False, False]


def test_raw_profiles(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = pd.read_parquet(os.path.join(base, "purchases.parquet"))
    dup = purchases.duplicate_report(spark, base).first()
    distinct = raw.astype(str).drop_duplicates()
    assert dup["total_rows"] == len(raw) and dup["distinct_rows"] == len(distinct)
    miss = {r["column_name"]: r["null_count"] for r in purchases.missing_report(spark, base).collect()}
    assert miss["rating"] == int(raw["rating"].isna().sum())
    assert miss["age"] == int(raw["age"].isna().sum())
    info = {r["column_name"]: r for r in purchases.table_info(spark, base).collect()}
    assert info["age"]["data_type"] == "string" and info["age"]["ordinal"] == 3
    import pyarrow.parquet as pq

    arrow = pq.read_table(os.path.join(base, "purchases.parquet"))
    assert info["rating"]["non_null"] == arrow.num_rows - arrow.column("rating").null_count  # NaN is not null here
    prev = purchases.preview(spark, base).collect()
    assert [r["rank"] for r in prev] == list(range(1, 11))
    assert [r["transaction_id"] for r in prev] == sorted(raw["transaction_id"])[:10]


def test_cleaning_reports_dropped_copies(spark, odd):
    raw = pd.read_parquet(os.path.join(odd, "purchases.parquet"))
    report = purchases.cleaning_report(spark, odd).first()
    kept = raw["transaction_id"].nunique()
    assert tuple(report) == (len(raw), len(raw) - kept, kept)
