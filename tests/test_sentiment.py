"""Sentiment scoring against a plain-Python implementation of the same rules."""

import math
import os
import re
import time

import pandas as pd
import pytest

from quarry.operators import sentiment
from quarry.plans import reviews


def clean_py(t):
    if t is None:
        return None
    t = t.lower()
    t = re.sub(r"http\S+|www\S+|https\S+", "", t)
    t = re.sub(r"@\w+", "", t)
    t = re.sub(r"#\w+", "", t)
    t = re.sub(r"[^\w\s]", "", t)
    t = re.sub(r"\s+", " ", t)
    return t.strip(" ")


def score_py(cleaned, lex):
    if cleaned is None:
        return 0.0
    toks = [t for t in cleaned.split(" ") if len(t) > 1]
    info = [lex.get(t) for t in toks]
    but = toks.index("but") if "but" in toks else -1
    s, any_word = 0.0, False
    for i, e in enumerate(info):
        if not e or e[0] != "word":
            continue
        any_word = True
        v = e[1]
        if v is None or v != v:
            continue  # a word without a valence scores nothing
        for d in (1, 2, 3):
            j = i - d
            if j < 0:
                break
            kind = info[j][0] if info[j] else None
            if kind == "word":
                continue
            f = (1.0, 0.95, 0.9)[d - 1]
            sign = (v > 0) - (v < 0)
            if kind == "booster_up":
                v += 0.293 * f * sign
            elif kind == "booster_down":
                v -= 0.293 * f * sign
            elif kind == "negator":
                v *= 1.25 if toks[j] == "never" and toks[j + 1] in ("so", "this") else -0.74
        if but >= 0:
            v *= 0.5 if i < but else 1.5 if i > but else 1.0
        s += v
    return round(s / math.sqrt(s * s + 15), 4) if any_word else 0.0


def label_py(c):
    return "Positive" if c >= 0.05 else "Negative" if c <= -0.05 else "Neutral"


def _check(got_rows, texts, lex):
    for r in got_rows:
        want_clean = clean_py(texts[r["review_id"]])
        assert r["cleaned_text"] == want_clean, (r["review_id"], r["cleaned_text"], want_clean)
        want = score_py(want_clean, lex)
        assert abs(r["compound"] - want) <= 1.01e-4, (r["review_id"], r["compound"], want)
        if abs(abs(want) - 0.05) > 2e-4:
            assert r["label"] == label_py(want)


def test_small_cases(spark):
    lex_rows = [("good", 2.0, "word"), ("bad", -2.5, "word"), ("very", None, "booster_up"), ("slightly", None, "booster_down"),
                ("not", None, "negator"), ("never", None, "negator"), ("so", None, "booster_up")]
    lexicon = spark.createDataFrame(lex_rows, "token string, valence double, kind string")
    texts = {
        1: "good", 2: "very good", 3: "not good", 4: "", 5: None, 6: "Good but bad!", 7: "never so good",
        8: "not very good at all", 9: "slightly bad", 10: "I 😀 love http://x.io #deal @bob good", 11: "   ",
        12: "Top-notch! See http://x.io #deal @bob $9.50", 13: "a good", 14: "never this good",
    }
    df = spark.createDataFrame([(k, v) for k, v in texts.items()], "review_id bigint, review_text string")
    got = {r["review_id"]: r for r in sentiment.score_reviews(df, "review_id", "review_text", lexicon).collect()}
    assert got[1]["compound"] == 0.4588
    assert got[2]["compound"] == 0.5095
    assert got[3]["compound"] == -0.3570
    assert got[4]["compound"] == 0.0 and got[4]["label"] == "Neutral"
    assert got[5]["cleaned_text"] is None and got[5]["compound"] == 0.0
    assert got[12]["cleaned_text"] == "topnotch see 950"
    lex = {t: (k, v) for t, v, k in lex_rows}
    _check(got.values(), texts, lex)


def test_planning_does_not_grow_with_the_lexicon(spark):
    rows = [("good", 2.0, "word"), ("not", None, "negator"), ("odd", None, "word")]
    filler = [(f"filler{i}", 1.0, "word") for i in range(20_000)]
    df = spark.createDataFrame([(1, "not good"), (2, "good good"), (3, None), (4, "nothing here"), (5, "odd")], "review_id bigint, review_text string")
    results, plans = [], []
    for entries in (rows, rows + filler):
        lexicon = spark.createDataFrame(entries, "token string, valence double, kind string")
        scored = sentiment.score_reviews(df, "review_id", "review_text", lexicon)
        plans.append(len(scored._jdf.queryExecution().optimizedPlan().toString()))
        results.append(sorted(map(tuple, scored.collect())))
    assert results[0] == results[1]
    assert abs(plans[0] - plans[1]) < 200


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_python_rules(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    raw = pd.read_parquet(os.path.join(base, "reviews.parquet"))
    texts = dict(zip(raw["review_id"], raw["review_text"].where(raw["review_text"].notna(), None)))
    lexdf = pd.read_parquet(os.path.join(base, "sentiment_lexicon.parquet"))
    lex = {r.token: (r.kind, r.valence) for r in lexdf.itertuples()}
    got = reviews.review_sentiment(spark, base).collect()
    assert len(got) == raw["review_id"].nunique()
    _check(got, texts, lex)
    dist = {r["label"]: r for r in reviews.sentiment_distribution(spark, base).collect()}
    assert set(dist) == {"Positive", "Negative", "Neutral"}
    assert sum(r["n"] for r in dist.values()) == len(got)
    assert abs(sum(r["share"] for r in dist.values()) - 1) < 1e-9


def test_long_text_takes_no_longer_per_word(spark):
    """A made-up review of 200,000 words; looking for "but" again at every word would take minutes."""
    lexicon = spark.createDataFrame([("good", 2.0, "word")], "token string, valence double, kind string")
    reviews_ = spark.createDataFrame([(1, "plain " * 200_000 + "good")], "review_id long, review_text string")
    start = time.monotonic()
    row = sentiment.score_reviews(reviews_, "review_id", "review_text", lexicon).first()
    assert row["compound"] == round(2 / math.sqrt(19), 4)
    assert time.monotonic() - start < 30
