"""Packing tokenised documents into sequences of fixed length.

Each Spark task tokenises its documents and packs them as they come:
bounded-space online best-fit.  A fixed number of sequences is open.  A
bitset keyed by free space finds the one that a piece fills best; when none
has room and all are in use, the fullest closes.  Documents are not shuffled,
and a task holds no more than the free space of its open sequences, whatever
it reads.  A lost task packs its documents again, in the same way.

Documents longer than a sequence are cut so that only their first piece is
shorter.  A null or empty text is just the end token.  Repeated rows are
packed again.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.session import ship_package

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
OPEN_SEQUENCES = 8192
CACHED_CHUNKS = 600_000
ROWS_OUT = 2000
TEXTS_AT_ONCE = 1000


class OpenSequences:
    """Sequences with room, found by free space."""

    def __init__(self, length: int, at_most: int, first_id: int = 0):
        self.length, self.at_most, self.next_id = length, at_most, first_id
        self.by_free: dict[int, list[int]] = {}
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.open = 0

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        roomy = self.free >> size
        if roomy:
            free = size + (roomy & -roomy).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            if self.open == self.at_most:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.length - free


class Encoder:
    """Token ids of a text, as packed little-endian 32-bit numbers.

    The ids are those of the byte-level BPE in a ``tokenizers`` JSON file.
    An added token that is written out in a text gets its own id, and the
    stretches around it are encoded by themselves.  Such a tokenizer never
    joins characters across a single space or line break between words, so the
    ids of a stretch are those of its chunks, and chunks are remembered.
    Stretches with more white space in a row are encoded whole.
    """

    SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        import re

        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self._added = {t["content"]: t["id"].to_bytes(4, "little") for t in spec["added_tokens"]}
        # Of added tokens that start at the same place, the longest counts.
        any_added = "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
        self._stretches = re.compile(f"({any_added})").split if any_added else lambda text: [text]
        # Byte-level vocabularies write each byte as a printable character: itself, or one from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in self._added}
        self._encode = tiktoken.Encoding("bpe", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self._uneven = re.compile(r"\s\s").search
        self._known: dict[str, bytes] = {}
        self._mark = {m: self._ids(m) for m in ".,"}
        self._break = ranks[b"\n"]

    def _ids(self, text: str) -> bytes:
        return self._encode(text).astype("<u4").tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Remember ``chunks``, encoded in two calls: those after a space, and those after a line break."""
        known = self._known
        # A closing mark after a letter or digit is a token of its own.
        closed = {c for c in chunks if c[-1] in ".," and c[-2:-1].isalnum()}
        new = (chunks - closed) | {w for c in closed if (w := c[:-1]) not in known}
        lines = [c for c in new if c[0] == "\n"]
        plain = [c for c in new if c[0] != "\n"]
        for group, text, lead in ((plain, "".join(f"\n {c}" for c in plain), 1), (lines, "".join(lines), 0)):
            ids = self._encode(text).astype("<u4")
            starts = np.flatnonzero(ids == self._break).tolist()
            data = ids.tobytes()
            for chunk, start, end in zip(group, starts, [*starts[1:], len(ids)]):
                known[chunk] = data[4 * (start + lead) : 4 * end]
        for c in closed:
            known[c] = known[c[:-1]] + self._mark[c[-1]]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text; texts that come together share the work for new chunks."""
        split = [self._stretches(t) for t in texts]  # every second part is an added token
        plain = iter(self._encode_plain([part for parts in split for part in parts[::2]]))
        return [b"".join(self._added[part] if i % 2 else next(plain) for i, part in enumerate(parts)) for parts in split]

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens."""
        if len(self._known) > CACHED_CHUNKS:
            self._known.clear()
        split = [None if self._whole(t) else t.replace("\n", " \n").split(" ") for t in texts]
        self._learn({c for s in split if s for c in s[1:] if c not in self._known})
        known = self._known.__getitem__
        return [
            self._ids(t) if s is None else self._ids(s[0]) + b"".join(map(known, s[1:])) for t, s in zip(texts, split)
        ]

    def _whole(self, text: str) -> bool:
        return not text or text[0] == "\n" or text[-1].isspace() or self._uneven(text) is not None


@cache
def _encoder(path: str) -> Encoder:
    """One encoder for each Python worker, which serves many tasks."""
    return Encoder(path)


def cut(total: int, length: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document; only the first may be short."""
    first = total % length or min(total, length)
    return [(0, first), *((s, length) for s in range(first, total, length))]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id: str = "doc_id",
    text: str = "text",
    length: int = 1024,
    end_id: int = 2,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """One row for each piece of a document, with its token ids and its place.

    ``ids`` holds little-endian 32-bit numbers.  Sequences have numbers of
    their own in each task, so they differ across the table.
    """
    ship_package(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def placed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(v), t) for v, t in zip(zip(*rows), types)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        open_ = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 36)
        rows: list[tuple] = []
        for batch in batches:
            for part in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(part, TEXTS_AT_ONCE)
                encoded = encoder.encode_all([t or "" for t in some.column("text").to_pylist()])
                for doc, ids in zip(some.column("id").to_pylist(), encoded):
                    ids += end
                    for piece, (start, size) in enumerate(cut(len(ids) // 4, length)):
                        rows.append((doc, piece, start, size, ids[4 * start : 4 * (start + size)], *open_.place(size)))
                    if len(rows) >= ROWS_OUT:
                        yield placed(rows)
                        rows = []
        if rows:
            yield placed(rows)

    names = [x.split()[0] for x in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    return docs.selectExpr(f"`{id}` AS id", f"`{text}` AS text").mapInArrow(run, PIECES)
