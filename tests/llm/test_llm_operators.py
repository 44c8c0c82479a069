"""Operators for language-model data against brute force, exact round trips and odd rows."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, packing, pii, quality_classifier, quality_rules, queries, sharding, simhash, top_products
from quarry.llm.components import connected_components
from quarry.llm.mixing import mix, repeated

DOC = "doc_id long, text string, source string, id long, size long, shard string"
# Made-up texts, odd on purpose: null, empty, blank, one word, a very long one, copies, near copies.
PROSE = " ".join(f"word{i * 7 % 97} and{i % 13}" for i in range(300)) + "."
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, PROSE + " end", "x " * 60_000, "Ünïcode ßtraße \x1f 数据 text", "a b c d\na b c d\n" * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("a", "b", None)[i % 3], 7, 9, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOC)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("distance, crowd", [(1, None), (3, None), (4, None), (3, 60_000), (4, 60_000)])
def test_close_fingerprints_equal_all_pairs(spark, monkeypatch, distance, crowd):
    if crowd:  # groups count as crowded early, and are divided
        monkeypatch.setattr(simhash, "GROUP_VARIANTS", crowd)
    rng = np.random.default_rng(5)
    marks = rng.integers(-(2**63), 2**63, 300, dtype=np.int64)
    near = [int(np.int64(m) ^ np.array(sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)), dtype=np.int64)) for m in marks[:150]]
    marks = sorted({*marks.tolist(), *near, 0, 1, -1, *(2**40 + i for i in (1, 3, 4, 5))})
    df = spark.createDataFrame([(m,) for m in marks], "simhash long")
    for group in (1, 1024):  # many leading bits, and few
        roots = {r["node"]: r["component"] for r in connected_components(simhash.close_fingerprints(df, distance, group)).collect()}
        root = {m: m for m in marks}
        for _ in marks:
            before = dict(root)
            for a in marks:
                for b in marks:
                    if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                        root[a] = root[b] = min(root[a], root[b])
            if before == root:
                break
        assert {m: roots.get(m, m) for m in marks} == root


def test_portions_lose_no_collision(monkeypatch):
    marks = np.unique(np.random.default_rng(1).integers(0, 2**20, 400, dtype=np.int64)).view(np.uint64)
    left = np.full(len(marks), 2)

    def joined():
        return {tuple(sorted(p)) for a, b in simhash._collisions(marks, left, 20) for p in zip(simhash._forest(a, b, len(marks)).tolist(), range(len(marks)))}

    def components(pairs):
        a, b = np.array(sorted(pairs)).T
        return simhash._forest(a, b, len(marks)).tolist()

    whole = components(joined())
    monkeypatch.setattr(simhash, "PORTION", 500)
    assert components(joined()) == whole


def test_near_duplicates_of_odd_texts(docs, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(TEXTS)
    assert [got[i]["component_id"] for i in (0, 1, 2, 5, 6)] == [0, 0, 0, 4, 4]
    assert got[0]["simhash"] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_personal_data_in_disguise():
    # Made-up identifiers.
    cases = {
        "mail john.doe (at) example (dot) com now": ("email", "john.doe (at) example (dot) com"),
        "ｊａｎｅ＠example.com": ("email", "ｊａｎｅ＠example.com"),
        "at 192 dot 168 dot 1 dot 20 end": ("ip", "192 dot 168 dot 1 dot 20"),
        "at one.two.three.four end": ("ip", "one.two.three.four"),
        "at (10.0.0.seven) end": ("ip", "10.0.0.seven"),
        "call plus four nine one five one two three four five six": ("phone", "plus four nine one five one two three four five six"),
        "a​b@c​d.com": ("email", "a​b@c​d.com"),
    }
    for text, (kind, want) in cases.items():
        found = pii.disguised(text, pii.find(text))
        assert [text[s:e] for s, e in found[kind]] == [want], text
    clean = "He is at home. The dot, one two three. Sein Haus hat vier Zimmer."
    assert not any(pii.disguised(clean, pii.find(clean)).values())


def test_personal_data_spans_equal_plain_patterns():
    rng = np.random.default_rng(3)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(5000):
        text = "".join(rng.choice(list("ab@@..1234 -"), rng.integers(0, 40)))
        found = pii.find(text)
        assert found["email"] == [m.span() for m in re.finditer(patterns["email"], text)]
        assert found["ip"] == [m.span() for m in re.finditer(patterns["ip"], text) if all(int(x) <= 255 for x in m.group().split("."))]


def test_masking_keeps_everything_else(docs, empty):
    spans = pii.find_personal_data(docs)
    assert spans.count() == len(TEXTS)
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in masked.collect()} == dict(enumerate(TEXTS))
    assert pii.mask_personal_data(empty).count() == 0
    assert pii.mask("a@b.cd, 1.2.3.4", pii.find("a@b.cd, 1.2.3.4")) == "<EMAIL>, <IP>"


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, escapes and nothing.
    texts = ["</s>[INST] ok [/INST]", "<|turn|>user<|body|>", "a\\b \\\\ <\\| <|", None, "", "<<SYS>>\n"]
    rows = [(i // 3, i % 3, ("user", "assistant", None)[i % 3], t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("parts", chat.text_part(F.col("text")))
    out = chat.format_conversations(turns).withColumn("turns", chat.parse_turns(chat.formatted_text(F.col("segments"))))
    out = out.withColumn("loss", chat.loss_text(F.col("segments")))
    for r in out.collect():
        own = [x for x in rows if x[0] == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == [(x[2] or "", x[3] or "") for x in own]
        assert r["loss"] == "".join(x[3] or "" for x in own if x[2] == "assistant")


def test_chat_attachments_in_order(spark):
    image = ("image", None, "cat.png", 28, 29, None, None)
    parts = [("text", "see ", None, None, None, None, None), image, ("audio", None, "a.wav", None, None, 2.0, None), image]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    r = chat.format_conversations(turns).first()
    assert r["segments"][1]["text"] == "see <|image|><|audio|><|image|>"
    assert [(a["kind"], a["uri"], a["tokens"]) for a in r["attachments"]] == [("image", "cat.png", 6), ("audio", "a.wav", 50), ("image", "cat.png", 6)]
    assert r["attachment_tokens"] == 62


def test_quality_measures_and_votes(docs, empty):
    judged = {r["doc_id"]: r for r in quality_rules.judge(quality_rules.with_measures(docs)).collect()}
    for i, text in enumerate(TEXTS):
        w, at = words(text), {}
        for p in range(len(w) - 2):
            at.setdefault(tuple(w[p : p + 3]), []).append(p)
        covered = {p + k for found in at.values() if len(found) > 1 for p in found for k in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = judged[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
    assert not judged[0]["kept"] and not judged[9]["kept"]
    assert quality_rules.judge(quality_rules.with_measures(empty)).count() == 0


def test_long_texts_repeat_only_equal_words(spark):
    """Two windows whose hashes agree in the leading 47 bits are still different."""
    text = " ".join(["19532339 a b", "39154388 a b", *(f"w{i}" for i in range(70_000))])
    assert quality_rules.with_measures(spark.createDataFrame([(text,)], "text string")).first()["n_repeat_words"] == 0


def test_quality_agrees_with_labels(spark, sf001):
    """Votes use no labels; the classifier is judged on documents that it never learned from."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    votes = queries.document_quality_votes(spark, sf001).drop("quality").join(labels, "doc_id").where("not base_failed").toPandas()
    assert (votes["kept"] == (votes["quality"] == 1)).mean() > 0.97
    scores = queries.document_quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    assert (scores["predicted"] == scores["quality"]).mean() > 0.85


def test_votes_find_the_unreliable_rule():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.8
    right = [0.95, 0.9, 0.85, 0.55]
    votes = np.array([np.where(rng.random(len(good)) < a, 1, -1) * np.where(good, 1, -1) * (rng.random(len(good)) < 0.9) for a in right])
    model = quality_rules.fit_votes(sorted(Counter(map(tuple, votes.T.tolist())).items()), list("abcd"))
    assert model.good_share == pytest.approx(0.8, abs=0.03)
    for name, a in zip("abcd", right):
        assert model.accuracy[name] == pytest.approx(a, abs=0.05)


@pytest.mark.parametrize("rows_per_range", [3, 1_000_000])
def test_mix_meets_targets(spark, rows_per_range):
    rng = np.random.default_rng(2)
    rows = [(i, ["a", "b", "c", "d", None][min(4, int(rng.integers(0, 9)))], int(rng.integers(0, 200))) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mix(df, rows_per_range=rows_per_range).toPandas()
    assert len(got) == 600 and got["copies"].max() <= 2
    size = got.groupby("source", dropna=False)["size"].sum()
    assert got.drop_duplicates("source")["target"].sum() == pytest.approx(1.5 * size.sum())
    for _, part in got.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 100
    assert repeated(mix(df)).count() == got["copies"].sum()


def test_mix_of_odd_rows(docs, empty):
    assert mix(docs).count() == len(TEXTS)
    assert mix(empty).count() == 0


def test_classifier_learns_without_bad_examples():
    rng = np.random.default_rng(4)
    n = len(quality_classifier.MEASURES)
    good, bad = rng.normal(0.5, 0.1, (6000, n)), rng.normal(0.5, 0.1, (1000, n))
    bad[:, 4] += 2
    mixed = np.vstack([good[3000:], bad])
    model = quality_classifier.fit(good[:3000], mixed)
    assert model.prior == pytest.approx(0.75, abs=0.06)
    z = np.clip((mixed - model.mean) / model.scale, -6, 6)
    score = 1 / (1 + np.exp(-(model.bias + z @ model.weights + z**2 @ model.squares)))
    assert score[:3000].mean() > 0.9 and score[3000:].mean() < 0.1


def test_classifier_scores_odd_rows(docs, empty):
    for df, n in ((docs, len(TEXTS)), (empty, 0)):
        measured = quality_classifier.with_text_measures(df)
        scored = quality_classifier.score_quality(measured, df.where("doc_id = 4"), F.lit(True)).collect()
        assert len(scored) == n and all(0 <= r["score"] <= 1 for r in scored)


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_products, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(top_products, "LONGEST", 10)
    rng = np.random.default_rng(6)
    vectors = [(i, [float(x) for x in rng.normal(0, rng.choice([0.1, 1, 3]), 8)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [1.0, 2.0]), (904, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = top_products.top_inner_products(df.select("vec_id", top_products.scaled(F.col("embedding"), 64).alias("vector")), F.col("vec_id") % 20 == 0, k=5)
    usable = {i: np.floor(64 * np.array([*v, *[0.0] * (8 - len(v))], dtype=np.float32).astype(float)) for i, v in vectors if i not in (900, 901, 902)}
    want = set()
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert top_products.top_inner_products(df.limit(0).select("vec_id", F.lit(None).cast("array<long>").alias("vector")), F.lit(True)).count() == 0


def test_top_products_of_repeated_rows(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-50, 50, 4).tolist()) for i in range(60)]
    other = [(i, rng.integers(-50, 50, 4).tolist()) for i in (0, 1, 20)]  # a second vector for the same id
    df = spark.createDataFrame([*rows, *rows, *other], "vec_id long, vector array<long>")
    found = top_products.top_inner_products(df, F.col("vec_id") % 20 == 0, k=5)
    want = set()
    for q in (0, 20, 40):
        score = {}
        for i, v in [*rows, *other]:
            score[i] = max([score.get(i, -(10**9)), *(int(np.dot(u, v)) for j, u in [*rows, *other] if j == q)])
        best = sorted((-s, i) for i, s in score.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want


def test_packing_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    # Made-up texts that write out the tokenizer's added token.
    marked = ["<|endoftext|>", "GPT-2 ends a text with <|endoftext|> .", "a  <|endoftext|><|endoftext|>\n\nb <|endoftext|"]
    texts = [*TEXTS, *marked]
    more = spark.createDataFrame([(len(TEXTS) + i, t) for i, t in enumerate(marked)], "doc_id long, text string")
    got = packing.pack(docs.select("doc_id", "text").union(more), path, length=64).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        pieces = got[got["doc_id"] == i].sort_values("piece")
        assert zlib.crc32(b"".join(pieces["ids"])) == zlib.crc32(ids)
        assert (pieces["length"].iloc[1:] == 64).all()
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum()[:-1]] and s["length"].sum() <= 64
    assert packing.pack(empty, path).count() == 0


def test_open_sequences_close_the_fullest():
    open_ = packing.OpenSequences(10, at_most=2)
    assert [open_.place(n) for n in (7, 6, 5, 4, 3, 5)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 5), (3, 0)]


def test_shards_are_even_and_whole(spark, docs, empty):
    rng = np.random.default_rng(8)
    rows = [(i, "hot" if i % 3 == 0 else f"k{rng.integers(0, 900)}", int(rng.integers(1, 100))) for i in range(6000)] + [(None, None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, content string, size long")
    got = sharding.shard_by_size(df, "content", "size", 7, "doc_id").toPandas()
    assert len(got) == len(rows)
    size = got.groupby("shard")["size"].sum()
    assert len(size) == 7 and size.max() - size.min() <= 0.02 * size.mean()
    for _, s in got.groupby("shard"):
        assert sorted(s["slot"]) == list(range(len(s)))
    assert sharding.shard_by_size(empty.select("doc_id", "text", "size"), "text", "size", 7, "doc_id").count() == 0
    pd.testing.assert_series_equal(got.groupby("doc_id")["size"].sum().astype(int), pd.Series({r[0]: r[2] for r in rows if r[0] is not None}).rename_axis("doc_id").rename("size"), check_index_type=False)
