"""Odd rows and large counts must not stop a job or lose rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from glyco.functions.rules import guardrail_rules
from glyco.operators.metrics import best_threshold
from glyco.operators.ranking import running_sum


def test_equal_f1_takes_the_lowest_threshold(spark):
    # Both cuts have F1 = 2/7: (tp 1, fp 3, fn 2) at 0.10 and (tp 3, fp 15, fn 0) at none higher.
    rows = [("a", 0.105, 1)] + [("a", 0.105, 0)] * 3 + [("a", 0.05, 1)] * 2
    got = best_threshold(spark.createDataFrame(rows, "g string, s double, y int"), ["g"], "s", "y").first()
    assert got["threshold"] == 0.10


def test_running_sum_keeps_groups_without_a_key(spark):
    df = spark.createDataFrame([(None, 0.2, 1), (None, 0.7, 2), ("a", 0.5, 4)], "g string, s double, n long")
    got = {(r["g"], r["s"]): r["cum_n"] for r in running_sum(df, ["g"], "s", ["n"]).collect()}
    assert got == {(None, 0.2): 1, (None, 0.7): 3, ("a", 0.5): 4}


def test_extreme_ages_do_not_overflow(spark):
    df = spark.createDataFrame([(-2_000_000_000, 2_000_000_000)], "age int, pregnancies int") \
        .select("age", "pregnancies", F.lit("F").alias("gender"),
                *[F.lit(1.0).alias(c) for c in ("glucose", "insulin", "bmi", "blood_pressure")])
    rules = guardrail_rules({c: F.col(c) for c in df.columns})
    assert df.select(*[rule.alias(name) for name, rule in rules]).first()["pregnancy_timeline"]
