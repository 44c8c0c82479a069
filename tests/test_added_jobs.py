"""Jobs beyond the basic set: stage histograms, scored samples, product sentiment."""

import math
import os

import pandas as pd
import pytest

from quarry.plans import purchases, reviews
from tests.test_purchases import clean_pandas, currency, num


def _hist(values, bins):
    vals = [v for v in values if v is not None and not math.isnan(v)]
    if not vals:
        return {}
    lo, hi = min(vals), max(vals)
    if lo == hi:
        return {1: len(vals)}
    w = (hi - lo) / bins
    out = {k: 0 for k in range(1, bins + 1)}
    for v in vals:
        out[min(math.floor((v - lo) / w) + 1, bins)] += 1
    return out


def test_stage_histograms_match_pandas(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = pd.read_parquet(os.path.join(base, "purchases.parquet")).drop_duplicates(subset=["transaction_id"])
    raw = raw.astype(object).where(raw.notna(), None)
    parsed = {
        "age": [num(v) for v in raw["age"]],
        "purchase_amount": [currency(v) for v in raw["purchase_amount"]],
        "rating": [None if v is None or v != v else v for v in raw["rating"]],
        "items_purchased": [num(v) for v in raw["items_purchased"]],
    }
    cleaned, _ = clean_pandas(os.path.join(base, "purchases.parquet"))
    got = {}
    for r in purchases.stage_histograms(spark, base).collect():
        got.setdefault((r["stage"], r["column_name"]), {})[r["bin"]] = r["n"]
    for c, vals in parsed.items():
        assert got[("parsed", c)] == _hist(vals, 20)
        assert got[("cleaned", c)] == _hist(list(cleaned[c]), 20)
    assert sum(got[("imputed", "age")].values()) == len(raw)
    assert set(s for s, _ in got) == {"parsed", "imputed", "floored", "cleaned"}


def test_review_sample_scored_is_the_sample(spark, sf001):
    sample = {r["review_id"]: r["review_text"] for r in reviews.review_sample(spark, sf001).collect()}
    scored = {r["review_id"]: r for r in reviews.review_sample_scored(spark, sf001).collect()}
    assert set(scored) == set(sample) and len(sample) == 5
    full = {r["review_id"]: r for r in reviews.review_sentiment(spark, sf001).where(
        f"review_id IN ({','.join(str(k) for k in sample)})").collect()}
    for k, r in scored.items():
        assert r["review_text"] == sample[k]
        assert (r["cleaned_text"], r["compound"], r["label"]) == (full[k]["cleaned_text"], full[k]["compound"], full[k]["label"])


def test_product_sentiment_aggregates_review_scores(spark, data_root):
    base = os.path.join(data_root, "odd")
    rows = reviews.review_sentiment(spark, base).collect()
    by = {}
    for r in rows:
        by.setdefault(r["product_id"], []).append(r)
    got = {r["product_id"]: r for r in reviews.product_sentiment(spark, base).collect()}
    assert set(got) == set(by)
    for pid, rs in by.items():
        g = got[pid]
        assert g["n_reviews"] == len(rs)
        assert g["mean_compound"] == pytest.approx(sum(r["compound"] for r in rs) / len(rs))
        assert g["positive_share"] + g["negative_share"] + g["neutral_share"] == pytest.approx(1.0)
        assert g["positive_share"] == pytest.approx(sum(r["label"] == "Positive" for r in rs) / len(rs))
