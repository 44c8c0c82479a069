"""Training corpus from raw documents, in five stages.

Every stage takes the session, the documents that the stage before kept, and
the folder of the tables.  Each result is written and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import packing, pii, quality_rules, simhash
from quarry.llm.mixing import mix, repeated
from quarry.llm.words import word_count
from quarry.session import work_dir


def whole_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` packed into a column ``__row``, beside ``text`` and ``columns``, so that new columns can't replace others."""
    return docs.select(F.struct("*").alias("__row"), "text", *columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules, taken together, reject."""
    measured = f"{work_dir(spark)}/measured-{uuid.uuid4().hex}"
    quality_rules.with_measures(whole_rows(docs)).drop("text").write.parquet(measured)
    return quality_rules.judge(spark.read.parquet(measured)).where("kept").select("__row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each class of near-copies.

    Rows that share an id are one document.  Documents without an id can't be
    told apart, so they stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    found = simhash.near_duplicates(known)
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    kept = known.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    mixed = mix(whole_rows(docs, "doc_id", "source").withColumn("size", word_count(F.col("text"))).drop("text"))
    return repeated(mixed).select("__row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents, cut and placed in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the packed corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
