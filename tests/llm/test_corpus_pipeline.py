"""Every stage of the corpus pipeline on odd rows, and ids and columns that must survive it."""

import os

import pytest

import corpus_pipeline as pipeline
from quarry.llm import packing, pii, quality_classifier, queries, simhash

BIG = 2**60 + 1
CLASHES = ["target", "shard", "slot", "n_words", "copies", "quality", "kept", "size", "source_size", "__of"]


def prose(seed):
    return " ".join(f"{'abcdefghij'[i * seed % 10]}{'aeiou'[i % 5]}{'lmnrst'[i * 7 % 6]}{i * seed % 89} the" for i in range(60)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    # Made up: a null id beside a large one, copies, personal data, a null text and columns named like new ones.
    texts = [(BIG, prose(3)), (None, prose(7)), (BIG + 2, prose(3)), (5, prose(11) + " write to me@example.com"), (6, None), (7, prose(13))]
    rows = [(i, t, "en", "ab"[n % 2], len(t or ""), *[f"{c}{i}" for c in CLASHES]) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHES))


def test_stages_keep_ids_and_columns(spark, docs):
    now = docs
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, now, "")
        assert out.columns == docs.columns
        for r in out.collect():
            assert [r[c] for c in CLASHES] == [f"{c}{r['doc_id']}" for c in CLASHES], name
        now = spark.createDataFrame(out.collect(), docs.schema) if name == "quality rules" else out
    packed = pipeline.pack_sequences(spark, now, "")
    assert {r["doc_id"] for r in packed.collect()} <= {BIG, None, 5, 7}


def test_each_stage_decides(spark, docs):
    kept = {r["doc_id"] for r in pipeline.keep_good(spark, docs, "").collect()}
    assert 6 not in kept
    assert {r["doc_id"] for r in pipeline.drop_near_copies(spark, docs, "").collect()} == {BIG, None, 5, 6, 7}
    masked = {r["doc_id"]: r["text"] for r in pipeline.mask_personal_data(spark, docs, "").collect()}
    assert masked[5].endswith("write to <EMAIL>") and masked[6] is None and masked[7] == prose(13)
    taken = [r["doc_id"] for r in pipeline.mix_sources(spark, docs, "").collect()]
    assert taken and max(taken.count(i) for i in taken) <= 2


def test_large_ids_beside_a_null_one(spark, docs):
    ids = {r["doc_id"] for r in docs.collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for out in (simhash.with_fingerprints(docs), pii.find_personal_data(docs), quality_classifier.with_text_measures(docs), packing.pack(docs, path)):
        assert {r["doc_id"] for r in out.collect()} == ids


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equal_texts_share_a_shard(spark, folder, request):
    got = queries.document_shards(spark, request.getfixturevalue(folder)).toPandas()
    copies = got.groupby("text_crc32").agg(shards=("shard", "nunique"), size=("size", "sum"))
    torn = copies[copies["shards"] > 1]
    assert (torn["size"] > got["size"].sum() / (40 * 64) * 2).all()
    for _, s in got.groupby("shard"):
        assert sorted(s["slot"]) == list(range(len(s)))
    assert got.groupby("shard")["size"].sum().std() < 0.2 * got.groupby("shard")["size"].sum().mean()
