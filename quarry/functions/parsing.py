"""Parsing and standardising dirty text columns, as pure Column expressions.

Everything here is a composition of built-in functions, so it runs inside
whole-stage code generation and works under ANSI mode (failures give NULL,
never an error).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() sees it: Java's \s only
# covers ASCII, so separators (\p{Z}), the information separators
# U+001C-U+001F and NEL (U+0085) are added.
WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
NOT_WS = r"[^\s\p{Z}\x{1c}-\x{1f}\x{85}]"

# An ASCII decimal number: optional sign, digits with an optional fraction
# or a fraction alone, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What is left of a currency text after keeping only digits and dots.
UNSIGNED_DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Accepted date layouts, tried in this order: ISO, slashed ISO, and the
# English "MonthName d, yyyy" form.
DATE_FORMATS = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd"),
    (r"^\p{L}+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
]

# Email address pattern; \z anchors at the true end, so a trailing newline fails.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(col_(c), rf"^{WS}+|{WS}+$", "")


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL so that aggregates skip it."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: Column | str) -> Column:
    """Text to double when the trimmed text is an ASCII decimal number, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_currency(c: Column | str) -> Column:
    """Keep only digits and dots, then parse; signs and currency marks vanish."""
    t = F.regexp_replace(col_(c), r"[^0-9.]", "")
    return F.when(t.rlike(UNSIGNED_DECIMAL_PATTERN), t.try_cast("double"))


def parse_date(c: Column | str) -> Column:
    """First accepted layout that matches the whole trimmed text and is a real date."""
    t = trim_ws(c)
    return F.coalesce(*[F.when(t.rlike(rx), F.try_to_date(t, fmt)) for rx, fmt in DATE_FORMATS])


def capitalize(c: Column | str) -> Column:
    """First character upper case, the rest lower case."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(c.substr(F.lit(2), F.length(c))))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    runs = F.split(col_(c), r"(?<=\P{L})(?=\p{L})|(?<=\p{L})(?=\P{L})")
    return F.array_join(F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), capitalize(r)).otherwise(r)), "")


def replace_values(c: Column, mapping: dict[str, str]) -> Column:
    """Replace exact values by their mapped value, keep the others (nulls stay)."""
    out = c
    for old, new in mapping.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def is_valid_email(c: Column | str) -> Column:
    """True when the whole, untrimmed text matches the address pattern; NULL is invalid."""
    return F.coalesce(col_(c).rlike(EMAIL_PATTERN), F.lit(False))


def canonical_choice(c: Column | str, choices: list[str]) -> Column:
    """Trim and match case-insensitively to a fixed list; the canonical spelling or NULL."""
    t = F.lower(trim_ws(c))
    out = F.lit(None).cast("string")
    for v in reversed(choices):
        out = F.when(t == F.lit(v.lower()), F.lit(v)).otherwise(out)
    return out
