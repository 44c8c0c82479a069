"""Power, assignment, bin edges and heavily tied quantiles, on small known cases."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import quantiles
from quarry.plans import experiments


def test_power_of_a_known_case(spark):
    rows = [("x", "Control", float(v)) for v in (1, 2, 3, 4)] + [("x", "Treatment", float(v)) for v in (2, 4, 6, 8)] + [("y", "Control", 1.0)]
    moments = experiments.arm_moments(spark.createDataFrame(rows, "experiment string, arm string, value double"))
    got = {r["experiment"]: r for r in experiments.power_of(moments).collect()}
    assert got["x"]["effect_size"] == pytest.approx(1.224745, abs=1e-6)
    assert got["x"]["n_per_arm"] == 11
    assert got["y"]["effect_size"] is None and got["y"]["n_per_arm"] is None


def test_assignment_of_a_known_case(spark):
    rows = [("x", "Control", u) for u in range(60)] * 2 + [("x", "Treatment", u) for u in range(100, 140)] + [("z", a, 1) for a in ("Control", "Treatment")]
    got = {r["experiment"]: r for r in experiments.assignment_of(spark.createDataFrame(rows, "experiment string, arm string, user_id long")).collect()}
    assert (got["x"]["n_control"], got["x"]["n_treatment"], got["x"]["chi_square"]) == (60, 40, 4.0)
    assert got["x"]["p_value"] == pytest.approx(0.0455, abs=1e-4) and got["x"]["uneven_split"]
    assert got["z"]["n_both"] == 1 and got["z"]["p_value"] is None and not got["z"]["uneven_split"]


def test_every_value_lies_inside_its_bin(spark, sf001):
    density = experiments.value_density(spark, sf001)
    obs = experiments.observations(spark, sf001)
    inside = (F.col("value") >= F.col("bin_lo")) & ((F.col("value") < F.col("bin_hi")) | (F.col("bin") == 20))
    counted = density.join(obs, ["experiment", "arm"]).where(inside).groupBy("experiment", "arm", "bin", "n").count()
    assert counted.where("n <> count").count() == 0


def test_two_heavily_tied_values_reach_the_driver_as_counts(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    taken, collect = [], DataFrame.collect

    def counted(self):
        rows = collect(self)
        taken.append(len(rows))
        return rows

    monkeypatch.setattr(DataFrame, "collect", counted)
    df = spark.range(20_000).select((F.col("id") % 2).cast("double").alias("x"))
    assert quantiles.order_statistics(df, "x", [9_999, 10_000], max_collect=1_000) == [0.0, 1.0]
    assert sum(taken) < 100
