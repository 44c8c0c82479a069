"""Evaluation of binary classifiers and scores.

Confusion counts, per-class reports and accuracy come from one
aggregation; ROC curves use per-score counts and bucketed running sums.
A zero denominator gives 0, as in common practice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import running_totals
from quarry.session import checkpointed


def _div0(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: tp, fp, fn, tn for class 1 and the row count n."""
    a, p = F.col(actual), F.col(predicted)
    return df.agg(
        F.count_if((a == 1) & (p == 1)).alias("tp"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 0) & (p == 0)).alias("tn"),
    )


def confusion_matrix(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Four rows (actual, predicted, n) over {0, 1} x {0, 1}, zero cells included."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(name).alias("n"))
            for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
        ]
    )
    return confusion_counts(df, actual, predicted).select(F.inline(cells))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """accuracy, precision, recall, f1 of class 1 from a confusion_counts row."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.select(
        _div0(tp + tn, n).alias("accuracy"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    )


def classification_report(counts: DataFrame, names: tuple[str, str], with_counts: bool = False) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1, f1 = _div0(tp, tp + fp), _div0(tp, tp + fn), _div0(F.lit(2) * tp, F.lit(2) * tp + fp + fn)
    p0, r0, f0 = _div0(tn, tn + fn), _div0(tn, tn + fp), _div0(F.lit(2) * tn, F.lit(2) * tn + fn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = _div0(tp + tn, n)

    def wavg(a: Column, b: Column) -> Column:
        return _div0(a * s0 + b * s1, n)

    null = F.lit(None).cast("double")
    rows = [
        (names[0], p0, r0, f0, s0),
        (names[1], p1, r1, f1, s1),
        ("accuracy", null, null, acc, n),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        ("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    ]
    extra = [c.alias(c_name) for c_name, c in zip(("tp", "fp", "fn", "tn"), (tp, fp, fn, tn))] if with_counts else []
    entries = F.array(
        *[
            F.struct(
                F.lit(label).alias("row_label"),
                p.alias("precision"),
                r.alias("recall"),
                f.alias("f1"),
                s.cast("bigint").alias("support"),
                *extra,
            )
            for label, p, r, f, s in rows
        ]
    )
    return counts.select(F.inline(entries))


def multiclass_report(df: DataFrame, actual: str, predicted: str, classes: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages."""
    a, p = F.col(actual), F.col(predicted)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if((a == c) & (p == c)).alias(f"tp{i}") for i, c in enumerate(classes)],
        *[F.count_if(p == c).alias(f"predicted{i}") for i, c in enumerate(classes)],
        *[F.count_if(a == c).alias(f"support{i}") for i, c in enumerate(classes)],
    )
    scores = []
    for i in range(len(classes)):
        tp, flagged, support = F.col(f"tp{i}"), F.col(f"predicted{i}"), F.col(f"support{i}")
        scores.append((_div0(tp, flagged), _div0(tp, support), _div0(2 * tp, flagged + support), support))
    n, null = F.col("n"), F.lit(None).cast("double")
    right = sum((F.col(f"tp{i}") for i in range(len(classes))), F.lit(0))
    rows = [(c, *s) for c, s in zip(classes, scores)]
    rows.append(("accuracy", null, null, _div0(right, n), n))
    rows.append(("macro avg", *[sum((s[k] for s in scores), F.lit(0.0)) / len(classes) for k in range(3)], n))
    rows.append(("weighted avg", *[_div0(sum((s[k] * s[3] for s in scores), F.lit(0.0)), n) for k in range(3)], n))
    names = ("precision", "recall", "f1", "support")
    return counts.select(F.inline(F.array(*[F.struct(F.lit(r[0]).alias("row_label"), *[v.alias(k) for k, v in zip(names, r[1:])]) for r in rows])))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """One point per distinct score s: the shares of each class scoring >= s.

    Counts per distinct score first (ties collapse before any ordering) and
    written once to the checkpoint folder, then descending running sums
    over the scores.  A rate is NULL when its class
    is absent.
    """
    per_score = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("threshold"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    per_score = checkpointed(per_score)
    cum = running_totals(per_score, [("threshold", True)], {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = (totals["P"] or 0), (totals["N"] or 0)
    fpr = F.col("cum_neg") / F.lit(float(N)) if N else F.lit(None).cast("double")
    tpr = F.col("cum_pos") / F.lit(float(P)) if P else F.lit(None).cast("double")
    return cum.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"), "pos", "neg", "cum_pos", "cum_neg")


def roc_auc_from_curve(curve: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC points plus (0, 0); ties count one half.

    Each point's trapezoid uses its own counts and running sums, so no
    ordered pass over the curve is needed.  NULL when a class is absent.
    """
    tot = curve.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(
        F.col("neg") * ((F.col("cum_pos") - F.col("pos")) + F.col("cum_pos"))
    ).alias("twice_area"))
    return tot.select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("twice_area") / (F.lit(2.0) * F.col("P") * F.col("N"))).alias("roc_auc")
    )


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    return roc_auc_from_curve(roc_curve(df, label, score))
