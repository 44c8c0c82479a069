"""Exact copies of texts, found with an extendible-hash index.

Texts are equal when they are identical after A-Z became lower case.  A
64-bit hash of the text is its key.  Keys that occur once belong to unique
texts and need no comparison.  All others go into an index in the shared
folder.  Its directory is addressed by the leading bits of the key: while a
bucket holds more text than one task should compare, the directory doubles
and the bucket is split by one more bit.

The tasks that own a range of keys then chain the texts that share a key and
compare them byte by byte, so texts that only collide stay apart.  Copies are
merged before they are sent, one text a task, and a bucket's size counts each
text once, so a text that fills a third of the table is no heavier than any
other.

A null text counts as empty.  Repeated rows are copies of each other, and a
null id is smaller than any other.  Very long texts are compared whole.  Only
the id and text columns are read, so others may have any name.  An empty
table gives an empty result.
"""

from __future__ import annotations

import math
import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import join_stats
from quarry.session import checkpointed, work_dir

BUCKET_BYTES = 256 << 20
MAX_DEPTH = 30


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _prefix(key: Column, depth: Column | int) -> Column:
    """The leading ``depth`` bits of ``key``."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", key, (64 - depth).cast("int")))


def with_buckets(keys: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``keys`` with ``depth`` and ``bucket``, the leading ``depth`` bits of ``key``.

    ``keys`` has one row for each ``key`` with its ``bytes``.  The directory
    starts at the depth that would do for even keys; buckets that are still
    overfull, and hold more than one key, are split until none is.
    """
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(max(1, total / bucket_bytes)))))
    done, rest = None, keys
    while True:
        placed = rest.withColumn("depth", F.lit(depth)).withColumn("bucket", _prefix(F.col("key"), depth))
        held = placed.groupBy("bucket").agg(F.sum("bytes").alias("__bytes"), F.count(F.lit(1)).alias("__keys"))
        overfull = checkpointed(held.where((F.col("__bytes") > bucket_bytes) & (F.col("__keys") > 1)).select("bucket"))
        if depth == MAX_DEPTH or overfull.isEmpty():
            return placed if done is None else done.unionByName(placed)
        fits = placed.join(overfull, "bucket", "left_anti")
        done = fits if done is None else done.unionByName(fits)
        rest = checkpointed(placed.join(overfull, "bucket", "left_semi").select(*keys.columns))
        depth += 1


def exact_copies(
    docs: DataFrame, id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, key_bits: int = 64
) -> DataFrame:
    """``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Of equal texts the row with the largest id stays.  ``key_bits`` shortens
    the keys, which makes more texts collide but changes no result.
    """
    body = normalised(F.col(text))
    key = F.shiftright(F.xxhash64(body), 64 - key_bits)
    entries = checkpointed(
        docs.select(F.col(id).alias("id"), key.alias("key"), F.unhex(F.sha2(body, 256)).alias("digest"), F.octet_length(body).alias("bytes"))
    )
    repeated = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("bytes").cast("long").alias("bytes")).where("n > 1")
    index = f"{work_dir(docs.sparkSession)}/copies-{uuid.uuid4().hex}"
    with_buckets(checkpointed(repeated.drop("n")), bucket_bytes).select("key", "bucket", "depth").write.parquet(index)

    candidates = join_stats(
        docs.select(F.col(id).alias("id"), body.alias("text")).withColumn("key", F.shiftright(F.xxhash64("text"), 64 - key_bits)),
        docs.sparkSession.read.parquet(index),
        ["key"],
    )
    # Grouping by the text itself compares bytes; each task first merges the copies that it read.
    chains = (
        candidates.groupBy("depth", "bucket", "key", "text")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    found = join_stats(entries, chains, ["key", "digest"], "left")
    copies = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(copies == 1, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id),
        keep.alias("keep_id"),
        copies.alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
