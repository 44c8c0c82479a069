"""Product reviews: cleaning, lexicon sentiment, label distribution and seeded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import metrics, sentiment
from quarry.operators.ranking import seeded_sample
from quarry.session import input_signature, materialize
from quarry.sources.tables import read_table, table_path


def distinct_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Each review once (rows equal in review_id are copies)."""
    return read_table(spark, base, "reviews").dropDuplicates(["review_id"])


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_lexicon")


def review_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned text, compound score and label for every review, written once for all jobs."""

    def build() -> DataFrame:
        return sentiment.score_reviews(distinct_reviews(spark, base), "review_id", "review_text", lexicon(spark, base), ["review_id", "product_id"])

    signature = input_signature(table_path(base, "reviews"), table_path(base, "sentiment_lexicon"))
    return materialize(spark, "review_sentiment", signature, build)


def sentiment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number and share of reviews per sentiment label."""
    return sentiment.label_distribution(review_sentiment(spark, base))


def star_report(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment labels against the reviewers' stars: precision, recall and F1 per class, accuracy and averages."""
    stars = F.col("stars")
    actual = F.when(stars.isin(4, 5), "Positive").when(stars == 3, "Neutral").when(stars.isin(1, 2), "Negative")
    rated = distinct_reviews(spark, base).select("review_id", actual.alias("actual")).where(F.col("actual").isNotNull())
    labelled = review_sentiment(spark, base).select("review_id", "label").join(rated, "review_id")
    return metrics.multiclass_report(labelled, "actual", "label", ["Positive", "Neutral", "Negative"])


def review_sample(spark: SparkSession, base: str, n: int = 5, seed: int = 1) -> DataFrame:
    """A seeded sample of n distinct reviews, text unchanged."""
    raw = read_table(spark, base, "reviews")
    # The ids are drawn first, so that only the drawn texts are moved.
    drawn = seeded_sample(raw.select("review_id").distinct(), "review_id", n, seed)
    return raw.select("review_id", "review_text").join(F.broadcast(drawn), "review_id").dropDuplicates(["review_id"])


def review_sample_scored(spark: SparkSession, base: str, n: int = 5, seed: int = 1) -> DataFrame:
    """The seeded sample with its text before and after cleaning, its score and label.

    Only the sampled rows are cleaned and scored.
    """
    sample = review_sample(spark, base, n, seed)
    scored = sentiment.score_reviews(sample, "review_id", "review_text", lexicon(spark, base), ["review_id", "review_text"])
    return scored.select("review_id", "review_text", "cleaned_text", "compound", "label")


def product_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Per product: reviews, mean compound score and the share of each label.

    One aggregation with partial aggregation before the shuffle, so a
    product that draws a large share of all reviews costs no more than others.
    """
    scored = review_sentiment(spark, base)
    n = F.count(F.lit(1))
    return scored.groupBy("product_id").agg(
        n.alias("n_reviews"),
        # Compounds have four decimals: averaged as decimals the mean is exact.
        F.avg(F.col("compound").cast("decimal(10,4)")).cast("double").alias("mean_compound"),
        (F.count_if(F.col("label") == "Positive") / n).alias("positive_share"),
        (F.count_if(F.col("label") == "Negative") / n).alias("negative_share"),
        (F.count_if(F.col("label") == "Neutral") / n).alias("neutral_share"),
    )


# Reference SQL (DuckDB) for the scorer, with the same character classes as the Spark expressions.
_WS = r"[\s\x{0B}\pZ\x{1c}-\x{1f}\x{85}]"
_NOT_WS = r"[^\s\x{0B}\pZ\x{1c}-\x{1f}\x{85}]"
SENTIMENT_CTE = rf"""
r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id) = 1),
lex AS (SELECT map(list(token), list({{'kind': kind, 'valence': valence::DOUBLE}})) AS m FROM sentiment_lexicon),
c AS (
  SELECT review_id, product_id,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(review_text),
      'http{_NOT_WS}+|www{_NOT_WS}+|https{_NOT_WS}+', '', 'g'), '@[\pL\pN_]+', '', 'g'), '#[\pL\pN_]+', '', 'g'),
      '[^\pL\pN_\s\x{{0B}}\pZ\x{{1c}}-\x{{1f}}\x{{85}}]', '', 'g'), '{_WS}+', ' ', 'g'), '^ +| +$', '', 'g') AS cleaned_text
  FROM r),
tk AS (SELECT *, list_filter(string_split(cleaned_text, ' '), lambda t: length(t) > 1) AS toks FROM c),
inf AS (SELECT tk.*, list_transform(toks, lambda t: m[t]) AS info, coalesce(list_position(toks, 'but'), 0) AS but FROM tk, lex),
sc AS (
  SELECT *, list_transform(info, lambda e, i: CASE WHEN e.kind = 'word' THEN
      list_reduce([1, 2, 3], lambda v, d: CASE
          WHEN i - d < 1 THEN v
          WHEN coalesce(info[i - d].kind, '') = 'word' THEN v
          WHEN info[i - d].kind = 'booster_up' THEN v + 0.293 * [1.0, 0.95, 0.9][d] * sign(v)
          WHEN info[i - d].kind = 'booster_down' THEN v - 0.293 * [1.0, 0.95, 0.9][d] * sign(v)
          WHEN info[i - d].kind = 'negator' THEN
            CASE WHEN toks[i - d] = 'never' AND toks[i - d + 1] IN ('so', 'this') THEN v * 1.25 ELSE v * -0.74 END
          ELSE v END, e.valence)
      * CASE WHEN but = 0 THEN 1.0 WHEN i < but THEN 0.5 WHEN i > but THEN 1.5 ELSE 1.0 END
    END) AS vals
  FROM inf),
s AS (
  SELECT review_id, product_id, cleaned_text,
    coalesce(list_bool_or(list_transform(info, lambda e: coalesce(e.kind = 'word', false))), false) AS has_words,
    coalesce(list_sum(list_transform(vals, lambda x: coalesce(x, 0.0))), 0.0) AS total
  FROM sc),
scored AS (
  SELECT review_id, product_id, cleaned_text,
    CASE WHEN has_words THEN round(total / sqrt(total * total + 15), 4) ELSE 0.0 END AS compound
  FROM s),
labelled AS (
  SELECT *, CASE WHEN compound >= 0.05 THEN 'Positive' WHEN compound <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS label
  FROM scored)
"""

REVIEW_SENTIMENT_SQL = f"WITH {SENTIMENT_CTE} SELECT review_id, product_id, cleaned_text, compound, label FROM labelled"

STAR_REPORT_SQL = f"""
WITH {SENTIMENT_CTE},
p AS (
  SELECT CASE WHEN stars >= 4 THEN 'Positive' WHEN stars = 3 THEN 'Neutral' ELSE 'Negative' END AS actual, label
  FROM labelled JOIN r USING (review_id) WHERE stars BETWEEN 1 AND 5),
k AS (
  SELECT c, (SELECT count(*) FROM p WHERE actual = c AND label = c) AS tp, (SELECT count(*) FROM p WHERE label = c) AS np,
         (SELECT count(*) FROM p WHERE actual = c) AS support
  FROM (VALUES ('Positive'), ('Neutral'), ('Negative')) t(c)),
m AS (
  SELECT c AS row_label, coalesce(tp / nullif(np, 0), 0) AS precision, coalesce(tp / nullif(support, 0), 0) AS recall,
         coalesce(2 * tp / nullif(np + support, 0), 0) AS f1, support, tp FROM k)
SELECT row_label, precision, recall, f1, support FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(sum(tp) / nullif(sum(support), 0), 0), sum(support) FROM m
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM m
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0), sum(support) FROM m
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH {SENTIMENT_CTE},
labels AS (SELECT * FROM (VALUES ('Positive'), ('Negative'), ('Neutral')) t(label))
SELECT labels.label, count(l.review_id) AS n, count(l.review_id) / (SELECT count(*) FROM labelled) AS share
FROM labels LEFT JOIN labelled l USING (label) GROUP BY 1
"""

PRODUCT_SENTIMENT_SQL = f"""
WITH {SENTIMENT_CTE}
SELECT product_id, count(*) AS n_reviews, avg(compound::DECIMAL(10,4))::DOUBLE AS mean_compound,
       count(*) FILTER (WHERE label = 'Positive') / count(*) AS positive_share,
       count(*) FILTER (WHERE label = 'Negative') / count(*) AS negative_share,
       count(*) FILTER (WHERE label = 'Neutral') / count(*) AS neutral_share
FROM labelled GROUP BY 1
"""
