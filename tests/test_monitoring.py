"""Drift of incoming measurements on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glyco.operators import intake as intake_ops
from glyco.plans import monitoring_jobs

INTAKE = "submission_id BIGINT, received_at TIMESTAMP, glucose STRING, insulin STRING, bmi STRING, " \
         "blood_pressure STRING, age STRING, pregnancies STRING"
COHORT = "patient_id BIGINT, glucose DOUBLE, insulin DOUBLE, bmi DOUBLE, blood_pressure DOUBLE, age INT, pregnancies INT"


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up measurements: a re-sent submission, missing and unreadable texts, a month without any number."""
    may, june = dt.datetime(2025, 5, 3), dt.datetime(2025, 6, 9)
    spark.createDataFrame([
        (1, may, "100", "5", "20", "80", "30.9", "0"), (1, may, "100", "5", "20", "80", "30.9", "0"),
        (2, may, " 200 ", "0", "27,4", None, "", "2"), (3, may, None, None, None, None, None, None),
        (4, june, "n/a", "", None, "0", "0.5", "none"),
    ], INTAKE).write.parquet(str(tmp_path / "intake_submissions.parquet"))
    spark.createDataFrame([
        (1, 100.0, None, 20.0, 80.0, 30, 0), (2, 150.0, 0.0, 30.0, 90.0, 40, 1),
    ], COHORT).write.parquet(str(tmp_path / "clinic_cohort.parquet"))
    return str(tmp_path)


def test_drift_on_missing_repeated_and_unreadable_values(spark, folder):
    got = {(r["month"].month, r["measurement"]): tuple(r)[2:] for r in monitoring_jobs.intake_drift(spark, folder).collect()}
    assert got == {
        (5, "glucose"): (2, 1, 150.0, 125.0, 0.5), (5, "insulin"): (1, 2, 5.0, None, None),
        (5, "bmi"): (1, 2, 20.0, 25.0, 0.5), (5, "blood_pressure"): (1, 2, 80.0, 85.0, 0.5),
        (5, "age"): (1, 2, 30.0, 35.0, 0.5), (5, "pregnancies"): (2, 1, 1.0, 0.5, 0.5),
        **{(6, m): (0, 1, None, mean, None) for m, mean in (
            ("glucose", 125.0), ("insulin", None), ("bmi", 25.0), ("blood_pressure", 85.0), ("age", 35.0), ("pregnancies", 0.5))},
    }


def test_drift_parses_each_submission_once(spark, folder, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def text(i: int) -> str:
        parsed.add(1)
        return str(i)

    rows = spark.range(1, 51).select(F.lit(dt.datetime(2025, 5, 3)).alias("received_at"), F.udf(text)("id").alias("glucose"),
                                     *[F.lit("1").alias(m) for m in monitoring_jobs.MEASUREMENTS if m != "glucose"])
    monkeypatch.setattr(intake_ops, "distinct_submissions", lambda *_: rows)
    assert {r["used"] for r in monitoring_jobs.intake_drift(spark, folder).collect()} == {50}
    assert parsed.value == 50
