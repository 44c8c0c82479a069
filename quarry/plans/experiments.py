"""A/B experiments: per-arm summaries, overlaid densities and Welch t-tests.

Observations are de-duplicated on obs_id (repeats are copies) and arms
are matched to Control or Treatment after trimming and case folding;
unmatched arms and missing values are left out.  Every experiment is
tested in the same pass, however unequal their sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import canonical_choice, nan_to_null
from quarry.operators.bootstrap import median_difference_intervals
from quarry.operators.hypothesis import chi_square_p, welch_t_test
from quarry.operators.joins import join_stats
from quarry.operators.profile import bin_number
from quarry.operators.quantiles import grouped_quantiles
from quarry.session import input_signature, materialize
from quarry.sources.tables import read_table, table_path

ARMS = ["Control", "Treatment"]


def observations(spark: SparkSession, base: str) -> DataFrame:
    """(experiment, arm, user_id, value) per distinct observation, canonical arm, value present; written once for all jobs."""

    def build() -> DataFrame:
        obs = read_table(spark, base, "experiment_obs").dropDuplicates(["obs_id"])
        return obs.select(
            "experiment", canonical_choice("arm", ARMS).alias("arm"), "user_id", nan_to_null("value").alias("value")
        ).where(F.col("arm").isNotNull() & F.col("value").isNotNull())

    return materialize(spark, "observations_of_users", input_signature(table_path(base, "experiment_obs")), build)


def group_summary(spark: SparkSession, base: str) -> DataFrame:
    """n, mean, median, sample std, min and max of the metric per experiment and arm."""
    obs = observations(spark, base)
    moments = obs.groupBy("experiment", "arm").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    medians = grouped_quantiles(obs, "value", ["experiment", "arm"], [0.5]).select("experiment", "arm", F.col("q0").alias("median"))
    return join_stats(moments, medians, ["experiment", "arm"], "left").select(
        "experiment", "arm", "n", "mean", "median", "std", "min", "max"
    )


def arm_moments(obs: DataFrame) -> DataFrame:
    """Count, mean and sample variance of both arms, one row per experiment."""
    a = F.col("arm") == "Control"
    b = F.col("arm") == "Treatment"
    return obs.groupBy("experiment").agg(
        F.count_if(a).alias("n_a"),
        F.avg(F.when(a, F.col("value"))).alias("mean_a"),
        F.var_samp(F.when(a, F.col("value"))).alias("var_a"),
        F.count_if(b).alias("n_b"),
        F.avg(F.when(b, F.col("value"))).alias("mean_b"),
        F.var_samp(F.when(b, F.col("value"))).alias("var_b"),
    )


def test_results(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Welch t-test of Treatment against Control for every experiment, with the decision."""
    tested = welch_t_test(arm_moments(observations(spark, base)), ["experiment"], alpha)
    return tested.select(
        "experiment",
        F.col("n_a").alias("n_control"),
        F.col("n_b").alias("n_treatment"),
        F.col("mean_a").alias("mean_control"),
        F.col("mean_b").alias("mean_treatment"),
        "t_stat",
        "df",
        "p_value",
        "reject_null",
        "higher_arm",
    )


def bootstrap_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Difference of the arms' medians per experiment, with a 95% interval over resampled users.

    The interval is null when an arm has fewer than two users.
    """
    obs = observations(spark, base)
    users = obs.groupBy("experiment").agg(
        *[F.count_distinct(F.when(F.col("arm") == a, F.col("user_id"))).alias(f"users_{a.lower()}") for a in ARMS]
    )
    medians = group_summary(spark, base).groupBy("experiment").agg(
        *[F.max(F.when(F.col("arm") == a, F.col("median"))).alias(a) for a in ARMS]
    )
    intervals = median_difference_intervals(obs, "experiment", "arm", tuple(ARMS), "user_id", "value")
    enough = F.least("users_control", "users_treatment") >= 2
    return users.join(medians, "experiment").join(intervals, "experiment", "left").select(
        "experiment", "users_control", "users_treatment", (F.col("Treatment") - F.col("Control")).alias("median_difference"),
        *[F.when(enough, F.col(c)).alias(c) for c in ("low", "high")],
    )


# 2 * (z(0.975) + z(0.8)) ** 2, for a two-sided test at significance 0.05 with 80% power.
POWER_CONSTANT = 15.6977595


def power_of(moments: DataFrame) -> DataFrame:
    """Observed effect size, and observations each arm needs to detect it with 80% power.

    Effect sizes below 1e-9 count as none and can't be planned for.  Both
    results are null when an arm has fewer than two rows or neither varies.
    """
    usable = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & (F.col("var_a") + F.col("var_b") > 0)
    effect = F.when(usable, (F.col("mean_b") - F.col("mean_a")) / F.sqrt((F.col("var_a") + F.col("var_b")) / 2))
    needed = F.when(F.abs("effect_size") >= 1e-9, F.greatest(F.ceil(POWER_CONSTANT / F.col("effect_size") ** 2), F.lit(2)))
    return moments.withColumn("effect_size", effect).select(
        "experiment", F.col("n_a").alias("n_control"), F.col("n_b").alias("n_treatment"), "effect_size", needed.cast("double").alias("n_per_arm")
    )


def test_power(spark: SparkSession, base: str) -> DataFrame:
    """Effect size of every experiment and the sample size that would show it reliably."""
    return power_of(arm_moments(observations(spark, base)))


def assignment_of(obs: DataFrame) -> DataFrame:
    """Users per arm and in both, with a chi-square test for an even split.

    ``obs`` has experiment, arm and user_id; a user counts once per experiment.
    """
    users = obs.groupBy("experiment", "user_id").agg(
        F.max(F.col("arm") == ARMS[0]).alias("a"), F.max(F.col("arm") == ARMS[1]).alias("b")
    )
    counts = users.groupBy("experiment").agg(
        F.count_if(F.col("a") & ~F.col("b")).alias("n_control"),
        F.count_if(F.col("b") & ~F.col("a")).alias("n_treatment"),
        F.count_if(F.col("a") & F.col("b")).alias("n_both"),
    )
    once = F.col("n_control") + F.col("n_treatment")
    tested = counts.withColumn("chi_square", F.when(once > 0, (F.col("n_control") - F.col("n_treatment")) ** 2 / once))
    return tested.withColumn("p_value", chi_square_p(F.col("chi_square"))).withColumn(
        "uneven_split", F.coalesce(F.col("p_value") < 0.05, F.lit(False))
    )


def assignment_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether users of every experiment stayed in one arm and were split evenly."""
    obs = read_table(spark, base, "experiment_obs").select("experiment", canonical_choice("arm", ARMS).alias("arm"), "user_id")
    return assignment_of(obs.where(F.col("arm").isNotNull()))


def value_density(spark: SparkSession, base: str, bins: int = 20) -> DataFrame:
    """Density histogram per experiment and arm on bins shared by both arms."""
    obs = observations(spark, base)
    ranges = obs.groupBy("experiment").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).where(F.col("hi") > F.col("lo"))
    arms = obs.groupBy("experiment", "arm").agg(F.count(F.lit(1)).alias("arm_n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    counts = (
        join_stats(obs, ranges, ["experiment"])
        .select("experiment", "arm", bin_number(F.col("value"), F.col("lo"), width, bins).alias("bin"))
        .groupBy("experiment", "arm", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = arms.join(ranges, "experiment").select(
        "experiment", "arm", "arm_n", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["experiment", "arm", "bin"], "left").select(
        "experiment",
        "arm",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        (F.coalesce(F.col("n"), F.lit(0)) / (F.col("arm_n") * width)).alias("density"),
    )


_OBS_CTE = """
obs AS (
  SELECT experiment,
         CASE lower(regexp_replace(arm, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
              WHEN 'control' THEN 'Control' WHEN 'treatment' THEN 'Treatment' END AS arm,
         value
  FROM experiment_obs QUALIFY row_number() OVER (PARTITION BY obs_id) = 1),
o AS (SELECT * FROM obs WHERE arm IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))
"""

# Reference SQL (DuckDB).
GROUP_SUMMARY_SQL = f"""
WITH {_OBS_CTE}
SELECT experiment, arm, count(*) AS n, avg(value) AS mean, quantile_cont(value, 0.5) AS median,
       stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM o GROUP BY 1, 2
"""

VALUE_DENSITY_SQL = f"""
WITH {_OBS_CTE},
r AS (SELECT experiment, min(value) AS lo, max(value) AS hi FROM o GROUP BY 1 HAVING max(value) > min(value)),
a AS (SELECT experiment, arm, count(*) AS arm_n FROM o GROUP BY 1, 2),
c AS (SELECT o.experiment, arm, least(floor((value - lo) / ((hi - lo) / 20.0)) + 1
                    + (value >= lo + (floor((value - lo) / ((hi - lo) / 20.0)) + 1) * ((hi - lo) / 20.0))::INT - (value < lo + floor((value - lo) / ((hi - lo) / 20.0)) * ((hi - lo) / 20.0))::INT, 20)::INT AS bin, count(*) AS n
      FROM o JOIN r USING (experiment) GROUP BY 1, 2, 3),
g AS (SELECT a.experiment, arm, arm_n, lo, hi, unnest(range(1, 21))::INT AS bin FROM a JOIN r USING (experiment))
SELECT g.experiment, g.arm, g.bin, lo + (g.bin - 1) * ((hi - lo) / 20.0) AS bin_lo, lo + g.bin * ((hi - lo) / 20.0) AS bin_hi,
       coalesce(c.n, 0) AS n, coalesce(c.n, 0) / (arm_n * ((hi - lo) / 20.0)) AS density
FROM g LEFT JOIN c USING (experiment, arm, bin)
"""

# The two-sided p-value in plain SQL: Simpson's rule over the Student t
# density on [0, |t|] with 2,000 intervals (lgamma gives the constant).
TEST_RESULTS_SQL = f"""
WITH {_OBS_CTE},
s AS (
  SELECT experiment,
         count(*) FILTER (WHERE arm = 'Control') AS n_a, avg(value) FILTER (WHERE arm = 'Control') AS mean_a,
         var_samp(value) FILTER (WHERE arm = 'Control') AS var_a,
         count(*) FILTER (WHERE arm = 'Treatment') AS n_b, avg(value) FILTER (WHERE arm = 'Treatment') AS mean_b,
         var_samp(value) FILTER (WHERE arm = 'Treatment') AS var_b
  FROM o GROUP BY 1),
t AS (
  SELECT *, var_a / n_a AS sa, var_b / n_b AS sb,
         coalesce(n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0), false) AS ok
  FROM s),
t2 AS (
  SELECT *, CASE WHEN ok THEN (mean_a - mean_b) / sqrt(sa + sb) END AS t_stat,
            CASE WHEN ok THEN (sa + sb) * (sa + sb) / (sa * sa / (n_a - 1) + sb * sb / (n_b - 1)) END AS df
  FROM t),
dens AS (
  SELECT experiment, t_stat, k,
         exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
           * pow(1 + pow(abs(t_stat) * k / 2000.0, 2) / df, -(df + 1) / 2) AS f
  FROM t2, range(0, 2001) r(k) WHERE t_stat IS NOT NULL),
p AS (
  SELECT experiment,
         1 - 2 * (abs(any_value(t_stat)) / 2000.0 / 3)
             * sum(f * CASE WHEN k = 0 OR k = 2000 THEN 1 WHEN k % 2 = 1 THEN 4 ELSE 2 END) AS p_value
  FROM dens GROUP BY 1)
SELECT t2.experiment, n_a AS n_control, n_b AS n_treatment, mean_a AS mean_control, mean_b AS mean_treatment,
       t_stat, df, p.p_value, coalesce(p.p_value < 0.05, false) AS reject_null,
       CASE WHEN p.p_value < 0.05 THEN CASE WHEN mean_b > mean_a THEN 'Treatment' ELSE 'Control' END END AS higher_arm
FROM t2 LEFT JOIN p USING (experiment)
"""
