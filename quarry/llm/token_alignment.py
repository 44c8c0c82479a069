"""How the tokens of two vocabularies line up, over a whole corpus.

Two tokenizers, A (byte-level BPE) and B (SentencePiece), cut the same bytes
differently.  Tokens whose bytes overlap are linked.  Where tokens of both end
together, a group ends; it says which ids of A stand for which ids of B.  A
pair of ids counts the documents of the corpus that link it, so the pairs
with the highest count of an A id are its best match in B.

Counting works as an external sort.  Every task turns its documents into runs:
records of pair, document and times, sorted by the A id first and cut into
parts by it, as zstd-compressed columns.  Runs of a part are merged k at a
time, smallest first from a heap, which adds up the counts of each pair; as
all pairs of an A id are neighbours, its maximum is known as they pass.  The
totals then meet the records of each part once more, and what every document
gains from them streams back to its run.  A run holds each pair once with its
number of documents, so a token that is everywhere weighs no more than others
when counting; its records are dealt over many tasks by run.

Null and empty texts, and those that either tokenizer does not give back
exactly, have no tokens: zeros and an empty text of groups.  Special tokens
written out in a text are ordinary text.  Repeated rows count as documents of
their own.  Very long texts are read whole.  Other columns are not read, and
an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import math
import re
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.packing import Encoder
from quarry.session import ship_package, work_dir

PARTS = 128
CHARS_PER_RUN = 5_000_000
DOCS_PER_RUN = 100_000
DOCS_AT_ONCE = 500
CACHED_STRETCHES = 120_000
RUNS_PER_MERGE = 64
BYTES_BEFORE_MERGE = 64 << 20
RUNS_PER_TASK = 512

RECORDS = "run long, part int, pairs binary, n_docs binary, docs binary, times binary"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def squeeze(values: np.ndarray, rising: bool = False) -> bytes:
    """Whole numbers in few bytes: differences if ``rising``, then equal bytes of all numbers side by side."""
    values = np.ascontiguousarray(np.diff(values, prepend=0) if rising else values, dtype="<i8")
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unsqueeze(data: bytes, rising: bool = False) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
    values = np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").reshape(-1)
    return np.cumsum(values) if rising else values


class Tokenizers:
    """Both tokenizers, and what they make of every stretch of text seen so far.

    A stretch runs from a single space to the next one between two characters
    that are no white space.  Neither tokenizer joins anything across its
    borders, so a text's tokens are those of its stretches.
    """

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, encoding="utf-8") as f:
            spec = json.load(f)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        # Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in plain)
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._a = tiktoken.Encoding("bytes", pat_str=Encoder.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._a_bytes = {i: b for b, i in ranks.items()}
        pieces = map(self._b.id_to_piece, range(self._b.get_piece_size()))
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces
        ]
        self.size_a, self.size_b = max(self._a_bytes) + 1, len(self._b_bytes)
        self._a_length = np.array([len(self._a_bytes.get(i, b"")) for i in range(self.size_a)])
        self._b_length = np.array([len(b) for b in self._b_bytes])
        self._a_mark = next(i for i, b in self._a_bytes.items() if b == b"\0")
        self._b_mark = self._b_bytes.index(b"\0")
        self._most = max(self.size_a, self.size_b)
        self._written = [f"{i}{end}" for end in ",|;" for i in range(self._most)]
        #: White space at an end, the mark itself, and the character that B writes for a space.
        self._needs_own_call = re.compile(r"\A\s|\s\Z|[\0▁]|\A\Z").search
        self._runs_of_blanks = re.compile(r" \s|\s | \Z").search
        self._borders = re.compile(r"(?<=\S)(?= \S)").split
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.counts: list[tuple[int, ...]] = []  # as COUNTS
        self.groups: list[str] = []
        self.pairs: list[bytes] = []

    def stretches(self, text: str) -> list[str]:
        """The stretches of ``text``, each without the space that it starts with."""
        if self._runs_of_blanks(text) or text[0].isspace():
            return [s[1:] for s in self._borders(" " + text)]
        return text.split(" ")

    def learn(self, stretches: set[str]) -> None:
        """Remember ``stretches``.  They are encoded as one text, with a mark between them that joins nothing."""
        new = [s for s in stretches if s not in self.place]
        odd = [s for s in new if self._needs_own_call(s)]
        if odd:
            new = [s for s in new if not self._needs_own_call(s)]
        if new and not self._align(new):
            odd += new
        for stretch in odd:
            if not self._align([stretch], mark=""):
                self._remember([stretch], [(0, 0, 0, 0)], [""], [b""])

    def _remember(self, stretches: list[str], counts: list, groups: list[str], pairs: list[bytes]) -> None:
        self.place.update(zip(stretches, range(len(self.counts), len(self.counts) + len(stretches))))
        self.counts += counts
        self.groups += groups
        self.pairs += pairs

    def _align(self, stretches: list[str], mark: str = "\0") -> bool:
        """Encode and remember ``stretches``; False if the tokens don't give back their bytes."""
        text = "".join(f" {s}{mark}" for s in stretches)
        a, b = self._a.encode_to_numpy(text).astype(np.int64), self._b.encode(text[1:], num_threads=1)
        if not b"".join(map(self._a_bytes.__getitem__, a.tolist())) == b"".join(map(self._b_bytes.__getitem__, b)) == text.encode():
            return False
        b = np.array(b)
        a_ends, b_ends = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        # Between two neighbouring ends of any token lies one link; where both have an end, a group ends.
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        ends = ends[np.diff(ends, append=-1) != 0]
        of_a, of_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        links = a[of_a] * self.size_b + b[of_b]
        group_ends = ends[(a_ends[of_a] == ends) & (b_ends[of_b] == ends)]
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)

        # All ids as text, those of A before those of B in each group; the last of each carries the mark that follows it.
        written = np.concatenate([a + (np.diff(a_group, append=-1) != 0) * self._most, b + (np.diff(b_group, append=-1) != 0) * 2 * self._most])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        written = list(map(self._written.__getitem__, written[order].tolist()))

        if mark:
            borders = [np.flatnonzero(x == m) for x, m in ((a, self._a_mark), (b, self._b_mark), (links, self._a_mark * self.size_b + self._b_mark))]
            a_last, b_last, link_last = borders
            if any(len(x) != len(stretches) for x in borders):
                return False
            counts = [np.diff(x, prepend=-1) - 1 for x in (a_last, b_last, a_group[a_last], link_last)]
        else:
            counts = [np.array([n]) for n in (len(a), len(b), len(group_ends), len(links))]
            link_last = np.array([len(links)])
        n_written = counts[0] + counts[1]
        at = np.cumsum(n_written + 2 * len(mark)) - n_written - 2 * len(mark)
        groups = ["".join(written[s:e])[:-1] for s, e in zip(at.tolist(), (at + n_written).tolist())]
        data = links.astype("<i8").tobytes()
        pairs = [data[s:e] for s, e in zip((8 * (link_last - counts[3])).tolist(), (8 * link_last).tolist())]
        self._remember(stretches, list(zip(*(c.tolist() for c in counts))), groups, pairs)
        return True


@cache
def _tokenizers(byte_path: str, piece_path: str) -> Tokenizers:
    """One pair for each Python worker, which serves many tasks."""
    return Tokenizers(byte_path, piece_path)


def sums_by(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    """Exact sums of whole ``values`` for each of ``groups``, beyond what a double holds."""
    low = np.bincount(group, weights=values & 0xFFFFFFFF, minlength=groups).astype(np.int64)
    return low + (np.bincount(group, weights=values >> 32, minlength=groups).astype(np.int64) << 32)


def _runs(docs: DataFrame, paths: tuple[str, str], id: str, text: str, hashed: bool, chars_per_run: int) -> DataFrame:
    """Records of all documents, and in part -1 what is known of each document of the run."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.binary()] * 4]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizers(*paths)
        number = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        chars = 0
        for batch in batches:
            for at, value in enumerate(batch.column("text").to_pylist()):
                held.append((batch.column("id").slice(at, 1), value or ""))
                chars += len(held[-1][1])
                if chars >= chars_per_run or len(held) >= DOCS_PER_RUN:
                    yield write(known, number, held)
                    held, chars, number = [], 0, number + 1
        if held:
            yield write(known, number, held)

    def write(known: Tokenizers, number: int, held: list[tuple]) -> pa.RecordBatch:
        if len(known.place) > CACHED_STRETCHES:
            known.forget()
        places, groups = [], []
        for first in range(0, len(held), DOCS_AT_ONCE):
            cuts = [known.stretches(value) if value else [] for _, value in held[first : first + DOCS_AT_ONCE]]
            known.learn(set().union(*cuts))
            for cut in cuts:
                found = list(map(known.place.__getitem__, cut))
                lined_up = list(map(known.groups.__getitem__, found))
                if "" in lined_up:  # some stretch isn't given back exactly
                    found, lined_up = [], []
                text = ";".join(lined_up)
                groups.append(hashlib.sha256(text.encode()).hexdigest() if hashed and text else text)
                places.append(np.array(found, dtype=np.int64))
        used, of_used = np.unique(np.concatenate(places), return_inverse=True)
        n = len(held)
        doc = np.repeat(np.arange(n), [len(p) for p in places])
        counts = np.array([known.counts[i] for i in used.tolist()], dtype=np.int64).reshape(-1, 4)
        stats = [sums_by(doc, counts[of_used, c], n) for c in range(4)]
        known_of_docs = pa.RecordBatch.from_arrays(
            [pa.concat_arrays([i for i, _ in held]), *map(pa.array, stats), pa.array(groups, pa.string())], names=["id", *COUNTS, "groups"]
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, known_of_docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(known_of_docs)
        rows = [(number, -1, sink.getvalue().to_pybytes(), None, None, None), *records(known, number, used, of_used, doc, n)]
        return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(zip(*rows), types)], names=names)

    def records(known: Tokenizers, number: int, used: np.ndarray, of_used: np.ndarray, doc: np.ndarray, n: int) -> Iterator[tuple]:
        # Each stretch once a document, then each of its links.
        stretch, repeats = np.unique(of_used * n + doc, return_counts=True)
        data = [known.pairs[i] for i in used.tolist()]
        lengths = np.array([len(d) // 8 for d in data], dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        links = np.frombuffer(b"".join(data), dtype="<i8")
        of, n_links = stretch // n, lengths[stretch // n]
        within = np.arange(n_links.sum()) - np.repeat(np.cumsum(n_links) - n_links, n_links)
        pair = links[np.repeat(starts[of], n_links) + within]
        part = pair // known.size_b % PARTS
        every = known.size_a * known.size_b
        key = (part * every + pair) * n + np.repeat(stretch % n, n_links)
        order = np.argsort(key, kind="stable")
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        if not len(first):
            return
        times = np.add.reduceat(np.repeat(repeats, n_links)[order], first)
        pair, doc = np.divmod(key[first], n)
        part, pair = np.divmod(pair, every)
        ends = np.searchsorted(part, np.arange(PARTS + 1))
        for p, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if start < end:
                own = pair[start:end]
                new = np.flatnonzero(np.diff(own, prepend=-1))
                n_docs = np.diff(new, append=end - start)
                yield number, p, squeeze(own[new], True), squeeze(n_docs), squeeze(doc[start:end]), squeeze(times[start:end])

    return docs.selectExpr(f"`{id}` AS id", f"`{text}` AS text").mapInArrow(run, RECORDS)


def merge(runs: list[tuple[bytes, bytes]]) -> tuple[bytes, bytes]:
    """One run of rising pairs with the sum of their counts.  Merges many at a time, smallest first."""
    heap = [(len(pairs), i, pairs, counts) for i, (pairs, counts) in enumerate(runs)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        taken = [heapq.heappop(heap) for _ in range(min(RUNS_PER_MERGE, len(heap)))]
        pairs = np.concatenate([unsqueeze(p, True) for _, _, p, _ in taken])
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.add.reduceat(np.concatenate([unsqueeze(c) for *_, c in taken])[order], first)
        merged = squeeze(pairs[first], True)
        heapq.heappush(heap, (len(merged), made, merged, squeeze(counts)))
        made += 1
    return heap[0][2:]


def pair_totals(records: DataFrame) -> DataFrame:
    """``pairs`` and ``n_docs`` of each ``part``, over all runs.

    Tasks merge what they read before it is sent.  A part holds at most as
    many pairs as its share of A ids has with all B ids, whatever the corpus.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        size = 0
        for batch in batches:
            for part, *columns in zip(*(batch.column(c).to_pylist() for c in ("part", "pairs", "n_docs"))):
                held.setdefault(part, []).append(tuple(columns))
                size += sum(map(len, columns))
            if size > BYTES_BEFORE_MERGE:
                held = {p: [merge(runs)] for p, runs in held.items()}
                size = 0
        for part, runs in held.items():
            pairs, n_docs = merge(runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([pairs], pa.binary()), pa.array([n_docs], pa.binary())], names=["part", "pairs", "n_docs"]
            )

    schema = "part int, pairs binary, n_docs binary"
    return records.select("part", "pairs", "n_docs").mapInArrow(run, schema).repartition("part").mapInArrow(run, schema)


def _gains(records: DataFrame, totals: DataFrame, tasks_per_part: int, size_b: int) -> DataFrame:
    """What each run's documents (``docs``) gain from a part: ``sums`` of counts and ``best`` links."""
    names = ["run", "docs", "sums", "best"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = best = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for number, *columns in zip(*(batch.column(c).to_pylist() for c in ("run", "pairs", "n_docs", "docs", "times"))):
                own, n_docs = unsqueeze(columns[0], True), unsqueeze(columns[1])
                if number is None:  # the totals of a part come before its records
                    pairs, counts = own, n_docs
                    of_a = np.flatnonzero(np.diff(pairs // size_b, prepend=-1))
                    highest = np.repeat(np.maximum.reduceat(counts, of_a), np.diff(of_a, append=len(pairs)))
                    best = (counts == highest).astype(np.int64)
                    continue
                at = np.repeat(np.searchsorted(pairs, own), n_docs)
                doc, times = map(unsqueeze, columns[2:])
                n = int(doc.max()) + 1
                touched = np.flatnonzero(np.bincount(doc, minlength=n))
                gained = [sums_by(doc, counts[at] * times, n)[touched], sums_by(doc, best[at] * times, n)[touched]]
                values = [[number], [squeeze(touched, True)], *([squeeze(g)] for g in gained)]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, [pa.int64(), *[pa.binary()] * 3])], names=names)

    nothing = F.lit(None)
    share = F.explode(F.sequence(F.lit(0), F.lit(tasks_per_part - 1)))
    heads = totals.select("part", share.alias("share"), nothing.cast("long").alias("run"), "pairs", "n_docs", *[nothing.cast("binary").alias(c) for c in ("docs", "times")])
    own_share = F.pmod(F.xxhash64("run"), F.lit(tasks_per_part)).cast("int").alias("share")
    rows = heads.unionByName(records.select("part", own_share, "run", "pairs", "n_docs", "docs", "times"))
    dealt = rows.repartition("part", "share").sortWithinPartitions("part", "share", F.asc_nulls_first("run"))
    return dealt.drop("part", "share").mapInArrow(run, "run long, docs binary, sums binary, best binary")


def align_tokens(
    docs: DataFrame,
    byte_path: str,
    piece_path: str,
    id: str = "doc_id",
    text: str = "text",
    hashed: bool = False,
    chars_per_run: int = CHARS_PER_RUN,
) -> DataFrame:
    """How the tokens of each document line up, one row a document.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and
    links; ``n_best`` the links that are the best match of their A id, ties
    included; ``count_sum`` adds up the corpus-wide counts of all links.
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, or is the SHA-256 of that if
    ``hashed``.  ``byte_path`` is a ``tokenizers`` file of A, ``piece_path`` a
    SentencePiece model of B; every executor must be able to read both.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = f"{work_dir(spark)}/token-runs-{uuid.uuid4().hex}"
    _runs(docs, (byte_path, piece_path), id, text, hashed, chars_per_run).write.parquet(folder)
    runs = spark.read.parquet(folder)
    of_docs, records = runs.where("part = -1"), runs.where("part >= 0")
    tasks_per_part = max(1, math.ceil(of_docs.count() / RUNS_PER_TASK))
    gains = _gains(records, pair_totals(records), tasks_per_part, _tokenizers(byte_path, piece_path).size_b)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = None, []
        for batch in batches:
            for own, *gained in zip(*(batch.column(c).to_pylist() for c in ("known", "docs", "sums", "best"))):
                if own is None:
                    at = unsqueeze(gained[0], True)
                    for total, more in zip(sums, gained[1:]):
                        total[at] += unsqueeze(more)
                else:
                    if known is not None:
                        yield finished(known, sums)
                    known = pa.ipc.open_stream(own).read_next_batch()
                    sums = [np.zeros(len(known), dtype=np.int64) for _ in range(2)]
        if known is not None:
            yield finished(known, sums)

    def finished(known: pa.RecordBatch, sums: list[np.ndarray]) -> pa.RecordBatch:
        columns = [*known.columns[:5], pa.array(sums[1]), pa.array(sums[0]), known.column("groups")]
        return pa.RecordBatch.from_arrays(columns, names=[id, *COUNTS, "n_best", "count_sum", "groups"])

    nothing = [F.lit(None).cast("binary").alias(c) for c in ("docs", "sums", "best")]
    rows = of_docs.select("run", F.col("pairs").alias("known"), *nothing).unionByName(gains.withColumn("known", F.lit(None).cast("binary")))
    dealt = rows.repartition("run").sortWithinPartitions("run", F.col("known").isNull()).drop("run")
    kind = docs.schema[id].dataType.simpleString()
    return dealt.mapInArrow(run, f"`{id}` {kind}, {', '.join(f'{c} long' for c in [*COUNTS, 'n_best', 'count_sum'])}, groups string")
