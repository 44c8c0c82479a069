"""Text normalisation for sentiment scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.parsing import NOT_WS, WS, col_

# Word characters as Python's Unicode \w sees them: letters, numbers, underscore.
WORD = r"[\p{L}\p{N}_]"

# Cleaning steps, applied in order after lower-casing.
URL_PATTERN = rf"http{NOT_WS}+|www{NOT_WS}+|https{NOT_WS}+"
MENTION_PATTERN = rf"@{WORD}+"
HASHTAG_PATTERN = rf"#{WORD}+"
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def clean_text(c: Column | str) -> Column:
    """Lower-case, drop URLs, @mentions, #hashtags and punctuation, squeeze spaces.

    Deleted characters leave no gap (``top-notch`` becomes ``topnotch``);
    digits, underscores and accented letters stay, emoji go.
    """
    t = F.lower(col_(c))
    t = F.regexp_replace(t, URL_PATTERN, "")
    t = F.regexp_replace(t, MENTION_PATTERN, "")
    t = F.regexp_replace(t, HASHTAG_PATTERN, "")
    t = F.regexp_replace(t, PUNCTUATION_PATTERN, "")
    t = F.regexp_replace(t, rf"{WS}+", " ")
    return F.regexp_replace(t, r"^ +| +$", "")
