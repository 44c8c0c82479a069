"""Jobs and odd texts of the personal data search, against plain patterns."""

import hashlib
import re
import time

import pytest

from quarry.llm import pii, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_spans_of_whole_tables(spark, folder, request):
    base = request.getfixturevalue(folder)
    got = {r["doc_id"]: r for r in queries.personal_data_spans(spark, base).collect()}
    texts = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(texts)
    for doc, text in texts:
        spans = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if holds(k, m.group())] for k, p in PATTERNS.items()}
        plain = [s for found in spans.values() for s in found]
        assert got[doc]["base_sha256"] == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert [got[doc][f"n_{k}"] for k in PATTERNS] == [len(found) for found in spans.values()]
        assert set(plain) <= set(got[doc]["spans"].split(",")) | {""}


@pytest.mark.parametrize("text", ["Thanks @john.smith", "lunch @ 12.30", "10 @ 3.50", "I looked at example dot com", "smile (at) him. Then"])
def test_ordinary_text_is_no_address(text):
    assert not any(pii.disguised(text, pii.find(text)).values())


@pytest.mark.parametrize("text", ["mail.me at example dot com", "jane at example dot com", "jane @ example.com"])
def test_spoken_addresses(text):
    # Made-up addresses.
    assert pii.disguised(text, pii.find(text))["email"] == [(0, len(text))]


@pytest.mark.parametrize("text", [" " * 1_000_000, "a dot b" + " " * 1_000_000 + "x @ y", "(" + " " * 1_000_000 + "at"])
def test_long_runs_of_blanks_cost_little(text):
    start = time.process_time()
    pii.disguised(text, pii.find(text))
    assert time.process_time() - start < 5
