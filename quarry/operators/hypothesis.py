"""Two-sample tests on grouped metrics.

Groups are reduced to (n, mean, sample variance) per arm with one
aggregation; the test statistic and p-value are then plain expressions on
those few rows.  The Student t tail uses the regularised incomplete beta
function from Apache Commons Math, which ships with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), evaluated on the executors through a static JVM method."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided tail probability of Student's t with df degrees of freedom."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull(), regularized_beta(x, df / 2, F.lit(0.5)))


def chi_square_p(x: Column) -> Column:
    """Probability that a chi-square variable with one degree of freedom exceeds ``x``."""
    tail = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.sqrt(x / 2).cast("double")).cast("double")
    return F.when(x.isNotNull(), tail)


def welch_t_test(stats: DataFrame, keys: list[str], alpha: float = 0.05, names: tuple[str, str] = ("Control", "Treatment")) -> DataFrame:
    """Welch's unequal-variance t-test of arm A (names[0]) against arm B per key.

    ``stats`` holds, per key, n_a, mean_a, var_a, n_b, mean_b, var_b.
    t, df and p are NULL when an arm has fewer than two rows or both
    variances are zero.  The null is rejected when p < alpha, and the arm
    with the larger mean is named then.
    """
    sa = F.col("var_a") / F.col("n_a")
    sb = F.col("var_b") / F.col("n_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ((F.col("var_a") > 0) | (F.col("var_b") > 0))
    t = F.when(valid, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(sa + sb))
    dof = F.when(valid, (sa + sb) * (sa + sb) / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    out = stats.select("*", t.alias("t_stat"), dof.alias("df"))
    out = out.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("df")))
    reject = F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
    higher = F.when(reject, F.when(F.col("mean_b") > F.col("mean_a"), F.lit(names[1])).otherwise(F.lit(names[0])))
    return out.select("*", reject.alias("reject_null"), higher.alias("higher_arm"))
