"""Text quality from trusted examples and unlabelled text alone.

Web text comes without trusted bad examples.  Positive-unlabelled learning
does without them: what the unlabelled text holds beyond its share of good
documents must be bad.  The model minimises the non-negative unbiased risk
(Kiryo et al., 2017) of a logistic score over measures of the text.  The
share of good documents among unlabelled ones, the class prior, is estimated
first: good documents are spread over every region of scores, so the region
where unlabelled text is rarest, relative to the examples, bounds it.

All texts are measured, in one pass.  The fit uses bounded samples of these
measures; scoring is a column expression.  Null and empty texts have measures
of zero and get a score like any other.  With no examples every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

MEASURES = ("length", "capitals", "digits", "marks", "symbols", "bars", "stops", "long_words", "repeats", "line_repeats", "pair_repeats")
MAX_EXAMPLES = 20_000
MAX_UNLABELLED = 40_000

_BYTES = np.arange(256)
_ASCII_CLASSES = np.array(
    [
        np.isin(_BYTES, [ord(c) for c in chars])
        for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!\"'()-/:;?@[]_{}~", "#$%&*+<=>\\^`", "|", ".,")
    ],
    dtype=float,
)


def measure(text: str | None) -> list[float]:
    """Measures of one text, each between 0 and about 5."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    n = len(words)
    counts = _ASCII_CLASSES @ np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    # Repeats beyond those of ordinary text, in which distinct words grow about as the root of the length.
    repeats = max(0.0, np.log(3 * np.sqrt(n) / len(set(words)))) if n > 9 else 0.0
    pairs = sum(map(bytes.__eq__, words, words[1:])) / n
    per_word = np.minimum(counts / n, 5.0)
    return [np.log1p(n) / 10, *per_word, min(len(data) / n, 60) / 12, repeats, 1 - len(set(lines)) / len(lines), pairs]


def with_text_measures(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the measures of every text, one column each."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t) for t in batch.column("text").to_pylist()], dtype=float).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, rows.T.copy())], names=["doc_id", *MEASURES])

    schema = "doc_id long, " + ", ".join(f"{m} double" for m in MEASURES)
    return docs.selectExpr(f"`{id}` AS id", f"`{text}` AS text").mapInArrow(run, schema)


@dataclass
class QualityModel:
    """A logistic score over standardised measures and their squares."""

    prior: float
    bias: float
    weights: list[float]
    squares: list[float]
    mean: list[float]
    scale: list[float]

    def score(self) -> Column:
        """Probability of good quality, from the measure columns."""
        total = F.lit(self.bias)
        for name, w, q, m, s in zip(MEASURES, self.weights, self.squares, self.mean, self.scale):
            z = F.least(F.greatest((F.col(name) - m) / s, F.lit(-6.0)), F.lit(6.0))
            total = total + z * w + z * z * q
        return 1 / (1 + F.exp(-total))


def _risk_fit(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss, by Adam on all rows."""
    w = np.zeros(good.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -35, 35)))
    for t in range(1, steps + 1):
        p_good, p_mixed = sigmoid(good @ w), sigmoid(mixed @ w)
        as_bad = good.T @ p_good / len(good)  # gradient of the loss of examples taken as bad
        negative = np.mean(-np.log(1 - p_mixed + 1e-15)) - prior * np.mean(-np.log(1 - p_good + 1e-15))
        of_negative = mixed.T @ p_mixed / len(mixed) - prior * as_bad
        if negative >= 0:
            step = prior * (good.T @ (p_good - 1)) / len(good) + of_negative
        else:  # overfitted: only undo the part of the risk that can't be below zero
            step = -of_negative
        step = step + decay * w
        first, second = 0.9 * first + 0.1 * step, 0.999 * second + 0.001 * step**2
        w = w - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return w


def class_prior(good: np.ndarray, mixed: np.ndarray, least_share: float = 0.2) -> float:
    """Share of good documents among ``mixed``, from scores that tell both samples apart.

    Each region gives an upper bound; two standard errors keep the least of
    them from being a chance low.
    """
    error = lambda share, n: 2 * np.sqrt(share * (1 - share) / n)
    best = 1.0
    for cut in np.quantile(good, np.linspace(0, 1 - least_share, 41)):
        of_mixed, of_good = np.mean(mixed >= cut), np.mean(good >= cut)
        best = min(best, (of_mixed + error(of_mixed, len(mixed))) / max(of_good - error(of_good, len(good)), 1e-9))
    return float(np.clip(best, 0.05, 0.98))


def fit(good: np.ndarray, mixed: np.ndarray) -> QualityModel:
    """Model from measures of trusted examples and of unlabelled texts."""
    n = len(MEASURES)
    if not len(good) or not len(mixed):
        return QualityModel(0.5, 0.0, [0.0] * n, [0.0] * n, [0.0] * n, [1.0] * n)
    mean, scale = good.mean(axis=0), good.std(axis=0) + 0.02
    shape = lambda x: (lambda z: np.hstack([np.ones((len(z), 1)), z, z * z]))(np.clip((x - mean) / scale, -6, 6))
    good, mixed = shape(good), shape(mixed)
    apart = _risk_fit(good, mixed, 0.5, steps=300)
    prior = class_prior(good @ apart, mixed @ apart)
    w = _risk_fit(good, mixed, prior)
    return QualityModel(prior, float(w[0]), w[1 : n + 1].tolist(), w[n + 1 :].tolist(), mean.tolist(), scale.tolist())


def _bounded(rows: DataFrame, most: int) -> np.ndarray:
    """Measures of at most ``most`` rows, drawn by a hash of the id.

    Most rows are passed over by their hash alone, so that no more than about
    ``most`` are sorted or sent.
    """
    drawn_by = F.shiftrightunsigned(F.xxhash64(F.lit(3), "doc_id"), 11) / float(2**53)
    share = 1.05 * most / max(1, rows.count())
    drawn = rows.where(drawn_by < share).orderBy(drawn_by, "doc_id").limit(most).select(*MEASURES)
    return drawn.toPandas().to_numpy(dtype=float).reshape(-1, len(MEASURES))


def score_quality(
    measured: DataFrame, examples: DataFrame, usable: Column, max_examples: int = MAX_EXAMPLES, max_unlabelled: int = MAX_UNLABELLED
) -> DataFrame:
    """``measured`` with ``score``, the probability that a text is good.

    ``measured`` comes from :func:`with_text_measures`; it is read several
    times, so pass a written table.  ``examples`` holds the ``doc_id`` of
    trusted good documents.  Only rows for which ``usable`` holds are learned
    from, at most ``max_examples`` and ``max_unlabelled`` of them.
    """
    open_rows = measured.where(usable)
    good = _bounded(open_rows.join(examples.select("doc_id").distinct(), "doc_id", "left_semi"), max_examples)
    model = fit(good, _bounded(open_rows, max_unlabelled))
    return measured.withColumn("score", model.score())
