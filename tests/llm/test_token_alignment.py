"""Token alignment against whole texts encoded at once and compared token by token."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import queries, token_alignment


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts, paths):
    """Counts and groups of every text, from the two libraries alone."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a_model, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    assert isinstance(a_model.decoder, decoders.ByteLevel)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def ends(parts):
        return [sum(map(len, parts[: i + 1])) for i in range(len(parts))] if len(parts) < 50 else np.cumsum([len(p) for p in parts]).tolist()

    found = []
    for text in texts:
        full = (" " + text).encode() if text else b""
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_parts = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b_model.id_to_piece, b)]
        if not text or b"".join(a_parts) != full or b"".join(b_parts) != full:
            found.append(([], [], [], []))
            continue
        a_ends, b_ends = ends(a_parts), ends(b_parts)
        cuts = sorted(set(a_ends) & set(b_ends))
        of_a, of_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        groups, links = [], []
        for g in range(len(cuts)):
            i, j = (np.flatnonzero(of == g).tolist() if len(cuts) < 3000 else range(*np.searchsorted(of, [g, g + 1]).tolist()) for of in (of_a, of_b))
            groups.append(f"{','.join(str(a[x]) for x in i)}|{','.join(str(b[y]) for y in j)}")
            links += [
                (a[x], b[y]) for x in i for y in j if max(a_ends[x] - len(a_parts[x]), b_ends[y] - len(b_parts[y])) < min(a_ends[x], b_ends[y])
            ]
        found.append((a, b, groups, links))
    count = Counter(pair for *_, links in found for pair in set(links))
    best: dict[int, int] = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (len(a), len(b), len(g), len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), ";".join(g))
        for a, b, g, links in found
    ]


def test_documents(spark, sf001, paths):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r[0]: tuple(r[1:]) for r in queries.token_alignment_report(spark, sf001, os.path.dirname(paths[0])).collect()}
    assert len(got) == len(rows)
    for row, (*numbers, groups) in zip(rows, expected([r["text"] for r in rows], paths)):
        assert got[row["doc_id"]] == (*numbers, groups and hashlib.sha256(groups.encode()).hexdigest())


# Made up: white space of all kinds, written-out special tokens, the mark that B uses for spaces, and other scripts.
ODD = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\na\n", "<|endoftext|> </s><s>", "x ▁ y", "z▁ a", "▁", "<0x41> 'll it's ", "ﬁ ①  é é",
       "数据 テスト 🎉🎉", "\x00\x1f a\x85b  c", "x" * 30_000, "word " * 20_000, "a" + " " * 5000 + "b"]


@pytest.mark.parametrize("chars_per_run", [1, 100_000_000])
def test_odd_texts(spark, paths, chars_per_run):
    rng = np.random.default_rng(11)
    texts = ODD + ["".join(rng.choice(list(" ab\n's.é1\t　"), rng.integers(1, 30))) for _ in range(200)]
    ids = [2**60 + i for i in range(len(texts))]
    rows = [(None, 0, "a"), *((i, 0, t) for i, t in zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id long, run int, text string")
    got = token_alignment.align_tokens(docs, *paths, chars_per_run=chars_per_run).collect()
    want = expected([r[2] for r in rows], paths)
    assert sorted(map(tuple, got), key=repr) == sorted(((r[0], *w) for r, w in zip(rows, want)), key=repr)
    assert token_alignment.align_tokens(docs.limit(0), *paths).count() == 0
