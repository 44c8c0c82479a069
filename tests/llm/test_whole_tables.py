"""Jobs over whole tables against plain Python: fingerprints, text measures, source targets, scores and packing."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from quarry.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, base):
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in spark.read.parquet(f"{base}/documents.parquet").collect()]


def fingerprint(text):
    words = WORD.findall(text.translate(LOWER))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = np.array([xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], dtype=np.uint64)
    return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))


def test_fingerprints_and_their_classes(spark, base, docs):
    marks = [fingerprint(text) for _, text, _ in docs]
    as_array = np.array(marks, dtype=np.uint64)
    linked = [np.flatnonzero(np.bitwise_count(as_array ^ np.uint64(m)) <= 4) for m in marks]
    root = [i for i, _, _ in docs]
    while True:
        lower = [min(root[j] for j in near) for near in linked]
        if lower == root:
            break
        root = lower
    want = Counter((d[0], f"{m:016x}", c) for d, m, c in zip(docs, marks, root))
    assert Counter(map(tuple, queries.near_duplicate_documents(spark, base).collect())) == want


def measures(text):
    words, at = WORD.findall(text), defaultdict(list)
    for p in range(len(words) - 2):
        at[tuple(words[p : p + 3])].append(p)
    repeated = {p + k for found in at.values() if len(found) > 1 for p in found for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_text_measures(spark, base, docs):
    got = queries.document_quality_votes(spark, base).collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter((i, *measures(text)) for i, text, _ in docs)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def targets(sizes):
    """Shares by weight; what a full source can't take is dealt again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, found, free = 1.5 * sum(sizes.values()), {}, set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        for s in full or free:
            found[s] = 2.0 * sizes[s] if full else level * weight[s]
        left -= sum(found[s] for s in full)
        free = free - full if full else set()
    return found


def test_source_targets(spark, base, docs):
    rows = [(i, s, len(WORD.findall(text))) for i, text, s in docs]
    sizes = Counter()
    for _, s, n in rows:
        sizes[s] += n
    want = targets(sizes)
    by_total = {n: s for s, n in sizes.items()}  # totals tell sources apart here
    assert len(by_total) == len(sizes)
    got = queries.source_mix(spark, base).collect()
    assert Counter((r["doc_id"], by_total[r["source_size"]], r["size"]) for r in got) == Counter(rows)
    taken = Counter()
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(want[by_total[r["source_size"]]])
        taken[by_total[r["source_size"]]] += r["taken"]
    for s in sizes:
        copies = Counter(i for i, of, _ in rows if of == s)
        largest = max(n * copies[i] for i, of, n in rows if of == s)  # rows that share an id are taken together
        assert abs(taken[s] - want[s]) <= largest


def test_scores_and_held_out_documents(spark, base, docs):
    got = queries.document_quality_scores(spark, base).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(i for i, _, _ in docs)
    for r in got:
        if r["doc_id"] is not None:
            assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3)


def test_packed_pieces(spark, base, docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = queries.packed_documents(spark, base).collect()
    found = Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in got)
    lengths = defaultdict(set)
    for r in got:
        lengths[r["doc_id"], r["piece"]].add((r["start"], r["length"]))
    want = Counter()
    for i, text, _ in docs:
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want[i, a, b - a, zlib.crc32(np.array(ids[a:b], dtype="<u4").tobytes())] += 1
            assert (a, b - a) in lengths[i, piece]
    assert found == want
    ends = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    # Little room is left over, but for sequences still open at the end of a task.
    assert len(ends) <= 1.1 * sum(ends.values()) / 1024 + 8
