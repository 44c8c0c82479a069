"""How well a corpus predicts each of its documents, word by word.

Stupid backoff (Brants et al., 2007).  A word scores count(n-gram) /
count(context) for the longest n-gram that it ends and that occurs at least
``min_count`` times; each word that the context is shortened by costs a factor
``backoff``, and a word alone scores its share of the corpus.  All counts come
from the whole corpus.

Nearly every long n-gram is unique, so rows for single n-grams would take many
times the room of the texts.  Documents are therefore dealt into groups of some
megabytes.  A group sends each of its distinct n-grams once, as a sorted 64-bit
hash with its count, to the task that adds up that range of hashes over all
groups.  The sums come back in the same order, without the hashes, and the
group scores its words with them.  A frequent n-gram thus costs at most one
entry a group.

A null or empty text has no words and a null score.  Repeated rows with the
same id count as one longer document.  Only the id and text columns are read,
texts of any length whole; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import keep_unions_whole, ship_package

START = "\n"  # stands for the words before the first one; no word holds it
GROUP_BYTES = 10_000_000  # text of one group of documents
COUNTS = "group long, part long, sizes array<long>, grams array<binary>, n array<binary>, last array<binary>"
COUNTS_TYPE = pa.schema(
    [("group", pa.int64()), ("part", pa.int64()), ("sizes", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.binary())) for name in ("grams", "n", "last")]
)


def packed(numbers: np.ndarray) -> list[bytes]:
    """64-bit numbers in few bytes: their bytes of each weight, compressed apart from the others (all zero: nothing)."""
    planes = numbers.view(np.uint8).reshape(-1, 8).T
    return [pa.compress(plane.tobytes(), "zstd", asbytes=True) if plane.any() else b"" for plane in planes]


def unpacked(planes: list[bytes], size: int, dtype: type = np.int64) -> np.ndarray:
    numbers = np.zeros((size, 8), dtype=np.uint8)
    for i, plane in enumerate(planes):
        if plane:
            numbers[:, i] = np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8)
    return numbers.view(dtype).ravel()


def shrunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text compressed, with its ``size`` in bytes."""
    for batch in batches:
        texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
        small = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        columns = [batch["doc_id"], batch["group"], pa.array(map(len, texts), pa.int64()), small]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "group", "size", "text"])


def restored(table: pa.Table) -> pa.Array:
    pairs = zip(table["text"].to_pylist(), table["size"].to_pylist())
    return pa.array([pa.decompress(t, n, "zstd", asbytes=True) for t, n in pairs], pa.binary()).cast(pa.string())


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of ``texts``, and the number of words of each text."""
    # Arrow's ASCII white space is the space and U+0009 to U+000D.
    split = pc.ascii_split_whitespace(texts)
    found, of = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(found), 0)
    coded = found.filter(real).dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()], np.bincount(of.filter(real).to_numpy(), minlength=len(texts))


def ngrams(texts: pa.Array, order: int) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """For each length from 0 to ``order``, hashes of the n-grams that end at each place; and the number of places of each text.

    The places of a text are its start and its words.
    """
    words, sizes = hashed_words(texts)
    begins = np.cumsum(sizes + order) - sizes - order
    padded = np.full(len(words) + order * len(sizes), pd.util.hash_array(np.array([START], dtype=object))[0])
    padded[np.arange(len(words)) + np.repeat(order * np.arange(1, len(sizes) + 1), sizes)] = words
    place = np.ones(len(padded), dtype=bool)
    for i in range(order - 1):
        place[begins + i] = False

    def of_each_length() -> Iterator[np.ndarray]:
        grams = np.zeros(len(padded), dtype=np.uint64)
        yield grams[place]
        for back in range(order):
            grams = (grams + np.roll(padded, back)) * np.uint64(0x9E3779B97F4A7C15)
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            grams ^= grams >> np.uint64(32)
            yield grams[place]

    return of_each_length(), sizes + 1


def backoff_scores(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    order: int = 3,
    backoff: float = 0.4,
    min_count: int = 2,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """``doc_id``, ``n_words`` and ``score``, the mean natural logarithm of its words' scores.

    ``order`` is the number of words in the longest n-grams.
    """
    ship_package(docs.sparkSession)
    keep_unions_whole(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    groups = math.ceil(total / group_bytes) or 1
    parts = groups  # so that the n-grams of a part take no more room than those of a group
    bounds = np.array([p * 2**64 // parts for p in range(1, parts)], dtype=np.uint64)

    def count_in_group(key: tuple, table: pa.Table) -> pa.Table:
        found, places = ngrams(restored(table), order)
        ends, of_parts = np.cumsum(places) - 1, [[] for _ in range(parts)]
        for grams in found:
            distinct, n = np.unique(grams, return_counts=True)
            last = np.bincount(np.searchsorted(distinct, grams[ends]), minlength=len(distinct))
            cuts = np.searchsorted(distinct, bounds)
            for own, *counts in zip(of_parts, *(np.split(a, cuts) for a in (distinct, n, last))):
                own.append(counts)
        rows = []
        for part, own in enumerate(of_parts):
            grams, n, last = (np.concatenate(a) for a in zip(*own))
            steps = np.diff(grams, prepend=np.uint64(0))
            rows.append((key[0].as_py(), part, [len(g) for g, _, _ in own], packed(steps), packed(n), packed(last)))
        return pa.table([list(c) for c in zip(*rows)], schema=COUNTS_TYPE)

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        sizes = [sum(r["sizes"]) for r in rows]
        grams = np.concatenate([np.cumsum(unpacked(r["grams"], n, np.uint64), dtype=np.uint64) for r, n in zip(rows, sizes)])
        _, same = np.unique(grams, return_inverse=True)
        for name in ("n", "last"):
            sums = np.bincount(same, weights=np.concatenate([unpacked(r[name], n) for r, n in zip(rows, sizes)])).astype(np.int64)
            for r, own in zip(rows, np.split(sums[same], np.cumsum(sizes)[:-1])):
                r[name] = packed(own)
        return pa.Table.from_pylist([r | {"grams": None} for r in rows], schema=COUNTS_TYPE)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        sums = [([], []) for _ in range(order + 1)]
        for r in counts.drop_columns("grams").sort_by("part").to_pylist():
            cuts = np.cumsum(r["sizes"])[:-1]
            for i, name in enumerate(("n", "last")):
                for of_length, own in zip(sums, np.split(unpacked(r[name], sum(r["sizes"])), cuts)):
                    of_length[i].append(own)
        found, places = ngrams(restored(texts), order)
        word = np.ones(places.sum(), dtype=bool)
        word[np.cumsum(places) - places] = False
        scores = followed = None
        for length, grams in enumerate(found):
            _, same = np.unique(grams, return_inverse=True)
            n, last = (np.concatenate(s)[same] for s in sums[length])
            if length:
                # A context counts as often as a word follows it.
                longer = np.log(n[word] / followed)
                scores = longer if length == 1 else np.where(n[word] >= min_count, longer, scores + math.log(backoff))
            followed = (n - last)[np.flatnonzero(word) - 1]
        of = np.repeat(np.arange(len(places)), places - 1)
        logs = np.bincount(of, weights=scores, minlength=len(places))
        return pa.table([texts["doc_id"], pa.array(places - 1), pa.array(logs)], names=["doc_id", "n_words", "logs"])

    group = F.pmod(F.xxhash64(id, text), F.lit(groups)).alias("group")
    id_type = docs.schema[id].dataType.simpleString()
    named = docs.select(F.col(id).alias("doc_id"), F.lower(text).alias("text"), group)
    dealt = named.mapInArrow(shrunk, f"doc_id {id_type}, group long, size long, text binary")
    counts = dealt.groupBy("group").applyInArrow(count_in_group, COUNTS).groupBy("part").applyInArrow(add_up, COUNTS)
    both = dealt.groupBy("group").cogroup(counts.groupBy("group"))
    scored = both.applyInArrow(score, f"doc_id {id_type}, n_words long, logs double")
    n_words = F.sum("n_words")
    return scored.groupBy("doc_id").agg(n_words.alias("n_words"), F.try_divide(F.sum("logs"), n_words).alias("score"))
