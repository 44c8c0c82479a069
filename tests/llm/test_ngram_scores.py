"""Backoff scores against counting n-grams in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import ngram_scores, queries


def expected(texts, order, backoff=0.4, min_count=2):
    """Number of words and mean logarithm of their scores, per text."""
    padded = [["\n"] * (order - 1) + re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    first = order - 1
    grams = lambda w, i, n: tuple(w[i - n + 1 : i + 1])
    count = Counter(grams(w, i, n) for w in padded for i in range(first, len(w)) for n in range(1, order + 1))
    contexts = Counter(grams(w, i, n)[:-1] for w in padded for i in range(first, len(w)) for n in range(1, order + 1))

    def score(w, i):
        for n in range(order, 0, -1):
            gram = grams(w, i, n)
            if n == 1 or count[gram] >= min_count:
                return math.log(count[gram] / contexts[gram[:-1]]) + (order - n) * math.log(backoff)

    found = [[score(w, i) for i in range(first, len(w))] for w in padded]
    return [(len(s), np.mean(s) if s else None) for s in found]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_of_random_texts(spark, order):
    rng = np.random.default_rng(15)
    texts = [" ".join(rng.choice(list("AbcdeF"), rng.integers(0, 30))) for _ in range(40)] + [None, " \n", "é É x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, gram int")
    got = {r["doc_id"]: (r["n_words"], r["score"]) for r in ngram_scores.backoff_scores(docs, order=order).collect()}
    for i, want in enumerate(expected(texts, order)):
        assert got[i] == pytest.approx(want)
    assert ngram_scores.backoff_scores(docs.limit(0), order=order).count() == 0


def test_groups_send_few_bytes_and_add_up(spark):
    rng = np.random.default_rng(16)
    grams = np.sort(rng.integers(0, 2**64, 500_000, dtype=np.uint64))
    steps = np.diff(grams, prepend=np.uint64(0))
    assert sum(map(len, ngram_scores.packed(steps))) < 6.5 * len(grams)
    assert (ngram_scores.unpacked(ngram_scores.packed(steps), len(steps), np.uint64) == steps).all()

    texts = [" ".join(rng.choice(list("abcdef"), rng.integers(0, 30))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["score"]) for r in ngram_scores.backoff_scores(docs, group_bytes=200).collect()}
    for i, want in enumerate(expected(texts, 3)):
        assert got[i] == pytest.approx(want)


def test_whole_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: (r["n_words"], r["score"]) for r in queries.document_predictability(spark, odd).collect()}
    assert len(got) == len(rows)
    for row, want in zip(rows, expected([r["text"] for r in rows], 3)):
        assert got[row["doc_id"]] == pytest.approx(want)
