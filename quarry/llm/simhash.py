"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: the majority over
the hashes of all shingles of a text.  Texts that share most shingles have
fingerprints that differ in few bits.

Fingerprints within ``distance`` bits meet in the middle: if each emits all
variants of itself within half that distance, rounded up, close fingerprints
share a variant.  For an odd distance, some pairs that share one are a bit too
far apart; so all that share a variant are linked to the one nearest to it,
which is within reach of the others if any is.  A fingerprint has 2,081 variants within 2
bits, too many to shuffle as rows.  So each is sent to the few groups of
leading bits that its variants fall into, and a task makes the variants of
its group there, in bounded portions.  The leading bits grow with the number
of fingerprints, so groups stay about as large.  A family of copies that differ
a little can still crowd one group; such groups are divided by further bits
until each is small enough for one task.

Equal fingerprints count once, before anything is compared.  A null, empty or
blank text has fingerprint 0, and such documents link like any others.
An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.operators.joins import join_stats
from quarry.session import checkpointed, ship_package

HASH_SEED = 42
GROUP_SIZE = 1024  # fingerprints for each value of the leading bits
PORTION = 2_000_000  # variants held at once
GROUP_VARIANTS = 64_000_000  # variants that one group may make before it is divided
BITS_AT_ONCE = 4  # by which it is divided


def fingerprint(text: str | None, shingle: int) -> int:
    """Fingerprint of a text, as a signed 64-bit number.

    Letters A to Z are lower-cased; a text with fewer words than a shingle is
    one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    ones = np.zeros(64, dtype=np.int64)
    hashes = np.fromiter((xxh64_intdigest(line[s:e], HASH_SEED) for s, e in spans), dtype=np.uint64, count=n)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``simhash`` of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks, pa.int64())], names=["doc_id", "simhash"])

    return docs.selectExpr(f"`{id}` AS id", f"`{text}` AS text").mapInArrow(run, "doc_id long, simhash long")


def _masks(bits: range, most: int, least: int = 0) -> np.ndarray:
    """All 64-bit masks with ``least`` to ``most`` of ``bits`` set."""
    return np.array([sum(1 << b for b in c) for r in range(least, most + 1) for c in combinations(bits, r)], dtype=np.uint64)


def _collisions(marks: np.ndarray, left: np.ndarray, free: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``marks`` that share a variant: the one nearest to it, and each of the others.

    ``marks`` agree above the lowest ``free`` bits, and each may still change
    ``left`` of those.  A portion that would be too large is split by the next
    bit: a fingerprint goes to its own side, and to the other if it has a
    change left.
    """
    pending = [(np.arange(len(marks)), marks, left, free)]
    while pending:
        owner, marks, left, free = pending.pop()
        if len(owner) < 2:
            continue
        if free and sum(math.comb(free, r) * int((left >= r).sum()) for r in range(int(left.max()) + 1)) > PORTION:
            bit = np.uint64(1 << (free - 1))
            for side in (np.uint64(0), bit):
                own = (marks & bit) == side
                at = own | (left > 0)
                pending.append((owner[at], (marks[at] & ~bit) | side, (left - ~own)[at], free - 1))
            continue
        # Those with most changes left come first, and the stable sort keeps them there.
        changes = sorted(((k, r) for k in np.unique(left).tolist() for r in range(min(k, free) + 1)), key=lambda c: c[1] - c[0])
        made = [(owner[left == k], marks[left == k], _masks(range(free), r, r)) for k, r in changes]
        variants = np.concatenate([(m[:, None] ^ masks).ravel() for _, m, masks in made])
        of = np.concatenate([np.repeat(o, len(masks)) for o, _, masks in made])
        order = np.argsort(variants, kind="stable")
        new = np.concatenate(([True], variants[order[1:]] != variants[order[:-1]]))
        others, firsts = np.flatnonzero(~new), np.flatnonzero(new)
        yield of[order[firsts[np.searchsorted(firsts, others) - 1]]], of[order[others]]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the pairs connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new[new]]
        if (new == root).all():
            return root
        root = new


def _by_more_bits(sent: DataFrame, bits: int, more: int, half: int) -> DataFrame:
    """``sent`` dealt to groups of ``bits + more`` leading bits.

    ``__lead`` holds the leading bits of a group and ``__left`` how many bits a
    fingerprint may still change after those that brought it there.
    """
    changes = F.array(*[F.struct(F.lit(int(m)).alias("mask"), F.lit(int(m).bit_count()).alias("n")) for m in _masks(range(more), half)])
    own = F.shiftrightunsigned("simhash", 64 - bits - more).bitwiseAND(F.lit((1 << more) - 1))
    return (
        sent.withColumn("__change", F.explode(changes))
        .where("__change.n <= __left")
        .select(
            "simhash",
            F.shiftleft("__lead", more).bitwiseOR(own.bitwiseXOR(F.col("__change.mask"))).alias("__lead"),
            (F.col("__left") - F.col("__change.n")).alias("__left"),
        )
    )


def _dealt(marks: DataFrame, half: int, lead: int) -> DataFrame:
    """``marks`` sent to the groups ``__bits``, ``__lead`` that their variants fall into, ``lead`` bits or more."""
    start = marks.select("simhash", F.lit(0).cast("long").alias("__lead"), F.lit(half).alias("__left"))
    sent, bits, done = _by_more_bits(start, 0, lead, half), lead, []
    while bits < 64:
        variants = sum(F.when(F.col("__left") >= r, math.comb(64 - bits, r)).otherwise(0) for r in range(half + 1))
        crowded = checkpointed(sent.groupBy("__lead").agg(F.sum(variants).alias("__made")).where(F.col("__made") > GROUP_VARIANTS))
        if crowded.isEmpty():
            break
        told = join_stats(sent, crowded, ["__lead"], "left")
        done.append(told.where("__made IS NULL").select("simhash", F.lit(bits).alias("__bits"), "__lead"))
        more = min(BITS_AT_ONCE, 64 - bits)
        sent = checkpointed(_by_more_bits(told.where("__made IS NOT NULL"), bits, more, half))
        bits += more
    groups = sent.select("simhash", F.lit(bits).alias("__bits"), "__lead")
    for others in done:
        groups = groups.union(others)
    return groups


def close_fingerprints(marks: DataFrame, distance: int = 4, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``marks`` holds distinct values in ``simhash``.  Links are verified, and a
    group returns no more of them than it needs to connect its fingerprints, so
    large families of copies stay small.
    """
    ship_package(marks.sparkSession)
    half = (distance + 1) // 2
    lead = min(40, max(4, math.ceil(math.log2(max(2, marks.count() / group_size)))))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        marks = np.unique(group["simhash"].to_numpy()).view(np.uint64)
        free = 64 - int(group["__bits"].iloc[0])
        prefix = np.uint64((int(group["__lead"].iloc[0]) << free) % (1 << 64))
        low = np.uint64((1 << free) - 1)
        left = half - np.bitwise_count((marks ^ prefix) & ~low).astype(np.int64)
        root = np.arange(len(marks))
        for a, b in _collisions((marks & low) | prefix, left, free):
            pairs = np.unique(np.minimum(a, b) * len(marks) + np.maximum(a, b))
            a, b = pairs // len(marks), pairs % len(marks)
            near = np.bitwise_count(marks[a] ^ marks[b]) <= distance
            a, b = np.concatenate([a[near], np.arange(len(marks))]), np.concatenate([b[near], root])
            root = _forest(a, b, len(marks))
        linked = np.flatnonzero(root != np.arange(len(marks)))
        return pd.DataFrame({"a": marks[linked].view(np.int64), "b": marks[root[linked]].view(np.int64)})

    return _dealt(marks, half, lead).groupBy("__bits", "__lead").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id that can be reached
    over such links, the document's own included.
    """
    marked = checkpointed(with_fingerprints(docs, id, text, shingle))
    distinct = checkpointed(marked.groupBy("simhash").agg(F.min("doc_id").alias("__first")))
    roots = connected_components(close_fingerprints(distinct.select("simhash"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    least = rooted.groupBy("component").agg(F.min("__first").alias("component_id"))
    classes = rooted.join(least, "component").select("simhash", "component_id")
    return marked.join(classes, "simhash").select("doc_id", "simhash", "component_id")
