"""Lexicon-and-rule sentiment scoring (after Hutto and Gilbert, ICWSM 2014).

A review is cleaned, split into tokens (one-character tokens dropped) and
each token looked up in a lexicon of kinds ``word`` (with a valence),
``booster_up``, ``booster_down`` and ``negator``.  A word's valence is
adjusted by up to three preceding non-word tokens, nearest first, halved
before the first ``but`` and raised by half after it; the sum s becomes
compound = s / sqrt(s^2 + 15), rounded to 4 places.

A lexicon word without a valence scores nothing but still counts as a
word (it is not a modifier of the words after it).

Every token becomes a row with the three tokens before it, and the lexicon is
joined to each of the four.  Spark broadcasts a small lexicon and shuffles a
large one; the plan is the same, and a long text costs no more per word than
a short one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import clean_text
from quarry.session import checkpointed

# Rule constants of the scorer.
BOOSTER_INCREMENT = 0.293
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
NEVER_SO_FACTOR = 1.25
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
NORMALIZATION_ALPHA = 15.0
POSITIVE_AT, NEGATIVE_AT = 0.05, -0.05
LABELS = ["Positive", "Negative", "Neutral"]


def tokens(cleaned: Column) -> Column:
    """Space-separated tokens of cleaned text, one-character tokens dropped."""
    return F.filter(F.split(cleaned, " "), lambda t: F.length(t) > 1)


def _with_context(toks: Column, but: Column) -> Column:
    """Each token (t0) with the three before it (t1 to t3) and its weight by ``but``, the place of the first "but"."""

    def place(t: Column, i: Column) -> Column:
        weight = F.when((but == 0) | (but == i + 1), 1.0).when(but > i + 1, BEFORE_BUT).otherwise(AFTER_BUT)
        return F.struct(t.alias("t0"), *[F.get(toks, i - d).alias(f"t{d}") for d in (1, 2, 3)], weight.alias("weight"))

    return F.transform(toks, place)


def word_sums(texts: DataFrame, key: str, cleaned: str, lexicon: DataFrame) -> DataFrame:
    """``key`` and ``total``, the sum of adjusted valences, for every text with a lexicon word."""
    toks = texts.select(key, tokens(F.col(cleaned)).alias("toks"))
    # The place of "but" is a column of its own, found once a text and not again for every token.
    placed = toks.withColumn("but", F.array_position("toks", F.lit("but")))
    rows = placed.select(key, F.explode(_with_context(F.col("toks"), F.col("but"))).alias("c")).select(key, "c.*")
    valence = F.col("valence").cast("double")
    scoring = lexicon.where("kind = 'word'").select(F.col("token").alias("t0"), F.when(~F.isnan(valence), valence).alias("v"))
    rows = rows.join(scoring, "t0")
    for d, factor in enumerate(DISTANCE_FACTORS, 1):
        modifiers = lexicon.where("kind <> 'word'").select(F.col("token").alias(f"t{d}"), F.col("kind").alias(f"k{d}"))
        kind, step = F.col(f"k{d}"), BOOSTER_INCREMENT * factor
        never_so = (F.col(f"t{d}") == "never") & F.col(f"t{d - 1}").isin("so", "this")
        times = F.when(kind == "negator", F.when(never_so, NEVER_SO_FACTOR).otherwise(NEGATION_FACTOR)).otherwise(1.0)
        plus = F.when(kind == "booster_up", step).when(kind == "booster_down", -step).otherwise(0.0)
        rows = rows.join(modifiers, f"t{d}", "left").withColumn("v", F.col("v") * times + F.signum("v") * plus)
    return rows.groupBy(key).agg(F.coalesce(F.sum(F.col("v") * F.col("weight")), F.lit(0.0)).alias("total"))


def score_reviews(df: DataFrame, key: str, text: str, lexicon: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(keep..., cleaned_text, compound, label) for each row of ``df``; ``key`` tells the rows apart.

    The cleaned texts are written once, for the words and for the result.
    """
    keep = keep or [key]
    texts = checkpointed(df.select(*dict.fromkeys([key, *keep]), clean_text(text).alias("cleaned_text")))
    scored = texts.join(word_sums(texts, key, "cleaned_text", lexicon), key, "left")
    s = F.col("total")
    compound = F.coalesce(F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4), F.lit(0.0))
    return scored.select(*keep, "cleaned_text", compound.alias("compound")).withColumn("label", sentiment_label(F.col("compound")))


def sentiment_label(c: Column) -> Column:
    return F.when(c >= POSITIVE_AT, F.lit("Positive")).when(c <= NEGATIVE_AT, F.lit("Negative")).otherwise(F.lit("Neutral"))


def label_distribution(scored: DataFrame) -> DataFrame:
    """Count and share per label; all three labels present."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(F.col("label") == lab).alias(f"__{i}") for i, lab in enumerate(LABELS)]
    entries = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.col(f"__{i}").alias("n"), F.try_divide(F.col(f"__{i}").cast("double"), F.col("__n")).alias("share"))
            for i, lab in enumerate(LABELS)
        ]
    )
    return scored.agg(*aggs).select(F.inline(entries))
