"""Personal data in texts, disguised or not, at its place in the source.

Emails, IP addresses, card and phone numbers are found twice: in the text as
it is, and in a normalised copy.  Small transducers make that copy.  They
replace look-alike letters and digits of other scripts, drop invisible
characters, write spelled digits as digits, and undo ``(at)`` and ``dot``
disguises.  Each replacement notes where it came from, so that a span found
in the copy maps back to the exact characters of the source.

A null or empty text has no spans.  Repeated rows give equal results, and an
empty table gives an empty one.  All spans are in code points, end exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses, leftmost first.  Looks left from each @, so long runs of letters cost nothing."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def find(text: str) -> dict[str, list[Span]]:
    """Spans of each kind in ``text`` as it stands."""
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    found["email"] = emails(text)
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
        for m in _CARD.finditer(text):
            if 13 <= m.end() - m.start() and 13 <= len(d := _digits(m.group())) <= 19 and luhn(d):
                found["card"].append(m.span())
        found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


#: Letters of other scripts that look like Latin ones, each list in the order of its Latin string.
_LOOKALIKES = {
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝһ": "ABESIJKMHOPCTYXaesijopcyxdqwh",  # Cyrillic
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοανρ": "ABEZHIKMNOPTYXoavp",  # Greek
    "‐‑‒–—―−﹣": "--------",  # dashes
    "      　": "       ",  # spaces
    "。․﹒﹫": "...@",
}
_FULL_WIDTH = {0xFEE0 + c: chr(c) for c in range(0x21, 0x7F)}
_OTHER_DIGITS = {zero + d: str(d) for zero in (0x0660, 0x06F0, 0x0966, 0x09E6, 0x0E50) for d in range(10)}
_INVISIBLE = dict.fromkeys((0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF), "")
_CHARS = {ord(a): b for x, y in _LOOKALIKES.items() for a, b in zip(x, y)} | _FULL_WIDTH | _OTHER_DIGITS | _INVISIBLE
_ODD_CHAR = re.compile("[" + "".join(map(re.escape, map(chr, _CHARS))) + "]")

#: Digits as words in English, German, French and Spanish.
_NUMBER_WORDS = {
    w: str(d)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for d, w in enumerate(words.split())
}
_ANY_NUMBER = "|".join(sorted(_NUMBER_WORDS, key=len, reverse=True))
#: Digits, some of them spelled, in a run of four or more; a plus may be spelled too.
_SPELLED = re.compile(
    rf"(?<!\w)(?:plus[ -]++)?(?:(?:{_ANY_NUMBER}|[0-9]++)(?:[ ,.-]++|[ ]*+(?:\(dot\)|dot)[ ]*+)){{3,}}(?:{_ANY_NUMBER}|[0-9]++)(?!\w)", re.I
)
_SPELLED_ONE = re.compile(rf"(?<!\w)(?:plus[ -]++|{_ANY_NUMBER})(?!\w)|(?<=[a-z]),?[ ]++(?={_ANY_NUMBER})|plus[ -]++", re.I)

# A run of blanks is only tried from its start, and never given back, so long ones cost nothing.
_BLANKS = r"(?<![ ])[ ]*+"
_MARKED_AT = rf"{_BLANKS}[\[({{<][ ]*+at[ ]*+[\])}}>][ ]*+"
_MARKED_DOT = rf"{_BLANKS}[\[({{<][ ]*+(?:dot|punkt|point|punto)[ ]*+[\])}}>][ ]*+"
_SPOKEN_DOT = r"(?<=[A-Za-z0-9])[ ]++dot[ ]++(?=[A-Za-z0-9])"
_LABEL = r"[A-Za-z0-9-]++"
_ANY_DOT = rf"(?:{_MARKED_DOT}|{_SPOKEN_DOT}|\.)"
#: A domain whose last part is made of letters.
_DOMAIN_AHEAD = rf"(?={_LABEL}(?:{_ANY_DOT}{_LABEL})*+(?<=[A-Za-z][A-Za-z]))"
#: Words that often stand before "at" in ordinary text, besides those that end in -ed or -ing.
_BEFORE_AT = frozenset(
    """look looks arrive arrives stay stays work works live lives meet meets met shop shops buy buys bought sold
    eat eats ate sit sits sat stand stands stood found seen made held kept left be is are was were am been it me us
    you him her them they he she we i one all not only here there now then today open online free back home up out
    available time people anyone someone everyone good better best bad even or and""".split()
)
#: A marked at, an @ between blanks, or a plain "at" before a domain with a spelled dot.
_DISGUISED = re.compile(
    rf"(?:(?P<marked>{_MARKED_AT})|(?<=[A-Za-z0-9])[ ]++@[ ]++){_DOMAIN_AHEAD}(?={_LABEL}{_ANY_DOT})"
    rf"|(?P<plain>(?<=[A-Za-z0-9])[ ]++at[ ]++){_DOMAIN_AHEAD}(?={_LABEL}(?:\.{_LABEL})*+(?:{_MARKED_DOT}|{_SPOKEN_DOT}))",
    re.I,
)
_DOTS = re.compile(rf"{_MARKED_DOT}|{_SPOKEN_DOT}", re.I)
_NAME_END = re.compile(r"[A-Za-z0-9._%+-]{1,64}\Z")
_MARKED = re.compile(r"[\[({<][ ]*+(?:at|dot|punkt|point|punto)[ ]*+[\])}>]", re.I)
_WORD = re.compile(r"\w+")


def _spells_digits(lower: str) -> bool:
    """Whether two words in a row, whatever separates them, are digits and at least one is spelled."""
    tokens = _WORD.findall(lower.replace("dot", " "))
    if _NUMBER_WORDS.keys().isdisjoint(tokens):
        return False
    return any(
        (a in _NUMBER_WORDS and (b in _NUMBER_WORDS or b[0].isdigit())) or (b in _NUMBER_WORDS and a[0].isdigit())
        for a, b in zip(tokens, tokens[1:])
    )


def _names_someone(text: str, at: int) -> bool:
    """Whether what stands before the blanks at ``at`` can be the name in an address, not a word of the sentence."""
    name = _NAME_END.search(text, max(0, at - 64), at)
    word = name.group().lower() if name else ""
    return bool(word) and not (word in _BEFORE_AT or word.endswith(("ed", "ing")))


def _hides_marks(lower: str) -> bool:
    """Whether a disguised at or dot may be there."""
    return " dot " in lower or " @ " in lower or bool(_MARKED.search(lower))


class Normalised:
    """A text under replacement, with the way back to the source."""

    def __init__(self, text: str):
        self.text = text
        #: From position ``made[i]`` on, the text comes from ``source[i]`` on; replaced stretches are whole.
        self.made, self.source, self.kept = [0], [0], [True]
        self.length = len(text)

    def origin(self, at: int, end: bool = False) -> int:
        """Where the character at ``at`` starts in the source, or where the one before ``at`` ends."""
        i = bisect_right(self.made, at - end) - 1
        if self.kept[i]:
            return self.source[i] + at - self.made[i]
        return (self.source[i + 1] if i + 1 < len(self.source) else self.length) if end else self.source[i]

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Apply ordered, separate ``edits`` of start, end and new characters."""
        if not edits:
            return
        parts, made, source, kept, at, size = [], [], [], [], 0, 0

        def keep(start: int, end: int) -> None:
            nonlocal size
            if start == end:
                return
            i = bisect_right(self.made, start) - 1
            while start < end:
                stop = min(end, self.made[i + 1] if i + 1 < len(self.made) else len(self.text))
                made.append(size)
                source.append(self.source[i] + (start - self.made[i] if self.kept[i] else 0))
                kept.append(self.kept[i])
                parts.append(self.text[start:stop])
                size, start, i = size + stop - start, stop, i + 1

        for start, end, new in edits:
            keep(at, start)
            if new:
                made.append(size)
                source.append(self.origin(start))
                kept.append(False)
                parts.append(new)
                size += len(new)
            at = end
            # What follows starts a stretch of its own, so the end of this one is known.
        keep(at, len(self.text))
        self.text, self.made, self.source, self.kept = "".join(parts), made or [0], source or [0], kept or [True]


def normalise(text: str) -> Normalised | None:
    """The normalised text, or None if there is nothing to undo."""
    out = Normalised(text)
    if not text.isascii():
        out.replace([(m.start(), m.end(), _CHARS[ord(m.group())]) for m in _ODD_CHAR.finditer(text)])
    if _spells_digits(out.text.lower()):
        edits = []
        for run in _SPELLED.finditer(out.text):
            for m in _SPELLED_ONE.finditer(out.text, run.start(), run.end()):
                word = m.group().lower()
                edits.append((m.start(), m.end(), _NUMBER_WORDS.get(word) or ("+" if word.startswith("plus") else " ")))
        out.replace(edits)
    if _hides_marks(out.text.lower()):
        ats = (m for m in _DISGUISED.finditer(out.text) if not m["plain"] or _names_someone(out.text, m.start()))
        out.replace([(m.start(), m.end(), "@") for m in ats])
        out.replace([(m.start(), m.end(), ".") for m in _DOTS.finditer(out.text)])
    return None if out.text == text else out


def disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that only the normalised text shows, as places in ``text``."""
    out = normalise(text)
    if out is None:
        return {k: [] for k in KINDS}
    added = {}
    for kind, spans in find(out.text).items():
        back = [(out.origin(s), out.origin(e, end=True)) for s, e in spans]
        covered = lambda s, e: any(a <= s and e <= b for a, b in plain[kind])
        added[kind] = [span for span in back if not covered(*span)]
    return added


def mask(text: str, spans: dict[str, list[Span]]) -> str:
    """``text`` with every span replaced by its kind, overlapping ones as one."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, found in spans.items() for s, e in found):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


SCHEMA = "doc_id long, " + ", ".join(f"{k} array<struct<start:long,end:long,disguised:boolean>>" for k in KINDS)


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and, for each kind, the spans found, ordered by start."""
    ship_package(docs.sparkSession)

    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {k: [] for k in KINDS}
            for value in batch.column("text").to_pylist():
                value = value or ""
                plain = find(value)
                more = disguised(value, plain)
                for k in KINDS:
                    spans = sorted([(s, e, False) for s, e in plain[k]] + [(s, e, True) for s, e in more[k]])
                    columns[k].append([{"start": s, "end": e, "disguised": d} for s, e, d in spans])
            found = [pa.array(columns[k], span) for k in KINDS]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found], names=["doc_id", *KINDS])

    return docs.selectExpr(f"`{id}` AS id", f"`{text}` AS text").mapInArrow(run, SCHEMA)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind, such as ``<EMAIL>``; null stays null."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            clean = []
            for value in batch.column(at).to_pylist():
                if value:
                    plain = find(value)
                    more = disguised(value, plain)
                    value = mask(value, {k: plain[k] + more[k] for k in KINDS})
                clean.append(value)
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
