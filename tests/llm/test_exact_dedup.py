"""Exact copies against plain grouping of the texts."""

import hashlib
from collections import defaultdict

import pytest

from quarry.llm import exact_dedup, queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[(text or "").translate(LOWER)].append(doc)
    found = []
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: (i is not None, i))
        found += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(found, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_identical_documents(spark, folder, request):
    base = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, queries.identical_documents(spark, base).collect()), key=repr) == expected(rows)


@pytest.mark.parametrize("key_bits", [1, 3, 64])
def test_colliding_keys_and_full_buckets(spark, key_bits):
    """With keys of a few bits nearly all texts collide; small buckets make the directory double."""
    texts = [None, "", " ", "Straße", "STRASSE", "straSSe", "É", "é", "x" * 300_000, "X" * 300_000, *(f"t{i % 90}" for i in range(400))]
    rows = [*enumerate(texts), (None, "t1"), (None, "alone"), (3, "Straße")]
    docs = spark.createDataFrame([(*r, 1, "clash", 2) for r in rows], "doc_id long, text string, key int, bucket string, bytes int")
    got = exact_dedup.exact_copies(docs, bucket_bytes=100, key_bits=key_bits)
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)


def test_directory_splits_only_full_buckets(spark):
    # Leading bits 0 hold one large key; 11 holds three that must part.
    keys = [(0, 500), (-(1 << 62), 60), (-(1 << 62) + (1 << 61), 60), (-1, 60)]
    placed = exact_dedup.with_buckets(spark.createDataFrame(keys, "key long, bytes long"), bucket_bytes=130).collect()
    assert len(placed) == len(keys)
    held = defaultdict(list)
    for r in placed:
        assert r["bucket"] == (r["key"] & (2**64 - 1)) >> (64 - r["depth"])
        held[r["depth"], r["bucket"]].append(r["bytes"])
    assert all(sum(b) <= 130 or len(b) == 1 for b in held.values())


def test_no_documents(spark):
    assert exact_dedup.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
