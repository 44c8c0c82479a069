"""Jobs that run the operators of this package over whole tables.

Each takes a session and the folder of the tables, and returns one row for
each document, turn group, piece or match, with digests that can be compared
with the source.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    exact_dedup,
    ngram_scores,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_alignment,
    top_products,
)
from quarry.llm.mixing import mix
from quarry.llm.words import word_count
from quarry.session import checkpointed

SHARDS = 40
PREDICT_GOOD_FROM = 0.3


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Class of near-copies of every document, with its SimHash fingerprint in hexadecimal."""
    found = simhash.near_duplicates(_table(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data: counts of plain identifiers, their digest, and all spans."""
    found = checkpointed(pii.find_personal_data(_table(spark, base, "documents")))

    def of_kind(kind: str, keep) -> Column:
        return F.transform(F.filter(kind, keep), lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    def joined(keep) -> Column:
        return F.array_join(F.concat(*[of_kind(k, keep) for k in pii.KINDS]), ",")

    plain = lambda s: ~s["disguised"]
    return found.select(
        "doc_id",
        *[F.size(F.filter(k, plain)).cast("long").alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(lambda s: F.lit(True)).alias("spans"),
    )


def document_quality_votes(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the rules, taken together, keep it."""
    measured = quality_rules.with_measures(_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    judged = quality_rules.judge(checkpointed(measured))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix by source weights takes from every document."""
    docs = _table(spark, base, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix(checkpointed(docs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"), "copies"
    )


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a fifth of them, by a checksum of the id, is never learned from."""
    measured = checkpointed(quality_classifier.with_text_measures(_table(spark, base, "documents")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    good = _table(spark, base, "labels").where("quality = 1")
    scored = quality_classifier.score_quality(measured, good, ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_GOOD_FROM).cast("int").alias("predicted")
    )


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding with all others."""
    vectors = _table(spark, base, "embeddings").select("vec_id", top_products.scaled(F.col("embedding"), 64).alias("vector"))
    return top_products.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_predictability(spark: SparkSession, base: str) -> DataFrame:
    """How well the whole corpus predicts the words of every document."""
    return ngram_scores.backoff_scores(_table(spark, base, "documents"))


def packed_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(_table(spark, base, "documents"), path)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document, in shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = checkpointed(
        _table(spark, base, "documents").select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("text").alias("content"),
        )
    )
    placed = sharding.shard_by_size(records, "content", "size", SHARDS, "doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def identical_documents(spark: SparkSession, base: str) -> DataFrame:
    """Which document stays of those with the same text, for every document."""
    return exact_dedup.exact_copies(_table(spark, base, "documents"))


def token_alignment_report(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = token_alignment.align_tokens(_table(spark, base, "documents"), *paths, hashed=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
