"""Parsing and clinical rules on hand-built rows, on and around every cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from glyco.functions.numeric import parse_decimal
from glyco.operators import assessment, intake, reports, validation
from glyco.sources.model_table import LinearModel

# Frozen-style test models with hand-picked weights (not trained).
MODELS = {
    "lab": LinearModel("lab", -5.2, (("glucose", 0.035), ("insulin", 0.001), ("pedigree", 0.1))),
    "physical": LinearModel("physical", -3.1, (("blood_pressure", 0.002), ("bmi", 0.07))),
    "demographic": LinearModel("demographic", -2.0, (("age", 0.02), ("pregnancies", 0.05))),
}


@pytest.mark.parametrize("text,value", [
    ("112", 112.0), (" 98 ", 98.0), ("27.4", 27.4), ("27.", 27.0), ("-5", -5.0), ("+7", 7.0),
    ("1e3", 1000.0), ("2.5E-1", 0.25), ("١٣٠", 130.0), ("１２", 12.0),
    ("१२", 12.0), ("27,4", None), ("n/a", None), ("", None), (None, None), ("see notes", None),
    ("nan", None), ("Infinity", None), (".5", None), ("1.2.3", None), ("12\r\n", 12.0), ("\u00a0-1.5\u2028", -1.5),
    ("1 2", None), ("1\n2", None), ("12d", None), ("0x1F", None), ("-", None), (" ", None), ("1e999", float("inf")),
])
def test_parse_decimal(spark, text, value):
    got = spark.createDataFrame([(text,)], "s STRING").select(parse_decimal(F.col("s")).alias("v")).first()["v"]
    assert got == value


def test_parse_decimal_reads_the_text_once(spark):
    parsed = spark.createDataFrame([("1",)], "s STRING").select(parse_decimal(F.col("s")).alias("v"))
    assert _plan(parsed).count("translate(") == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _intake(spark, rows):
    cols = "submission_id BIGINT, gender STRING, email STRING, glucose STRING, insulin STRING, bmi STRING, " \
           "blood_pressure STRING, age STRING, pregnancies STRING"
    return spark.createDataFrame(rows, cols)


def test_lenient_and_strict_parsing(spark):
    # Made-up intake records for the test.
    raw = _intake(spark, [
        (1, "MALE", "a@x.example.invalid", "120", "10", "25", "80", "3.7", "2"),
        (1, "MALE", "a@x.example.invalid", "120", "10", "25", "80", "3.7", "2"),
        (2, "Female", None, "n/a", "", "27,4", " 90 ", "-2.9", ""),
        (3, " Male ", "", "100", "5", "30", "70", "40", "n/a"),
    ])
    rows = {(r["submission_id"], r["mode"]): r for r in intake.clean_intake(raw).collect()}
    assert len(rows) == 6
    assert rows[(1, "lenient")]["age"] == 3 and rows[(1, "lenient")]["pregnancies"] == 0
    assert rows[(1, "strict")]["pregnancies"] == 2 and rows[(1, "strict")]["ok"]
    assert rows[(2, "lenient")]["glucose"] == 0.0 and rows[(2, "lenient")]["bmi"] == 0.0
    assert rows[(2, "lenient")]["age"] == -2
    assert rows[(2, "strict")]["glucose"] is None and rows[(2, "strict")]["pregnancies"] == 0
    assert not rows[(2, "strict")]["ok"]
    assert rows[(3, "lenient")]["pregnancies"] == 0          # padded gender is not 'male'
    assert not rows[(3, "strict")]["ok"]                      # 'n/a' pregnancies fails


def test_numbers_cross_the_shuffle_that_collapses_copies(spark):
    for parse in (intake.clean_intake, intake.parse_lenient):
        plan = _plan(parse(_intake(spark, [])))
        assert "translate(" not in plan[:plan.index("Exchange")] and "translate(" in plan, parse


def test_each_task_collapses_its_copies_before_the_shuffle(spark):
    # Made-up intake records: one id sent many times, a record without any text, another with odd text.
    sent = [(7, "Male", None, "90", "1", "20", "70", "50", "3")] * 400
    raw = _intake(spark, [*sent, (8, *[None] * 8), (9, "", "", " ", "-0", "1e999", "x", "3000000000", "\t")]).repartition(4)
    distinct = intake.distinct_submissions(raw)
    below = _plan(distinct).split("Exchange hashpartitioning(submission_id", 1)[1]
    assert "WindowGroupLimit" in below
    assert sorted(distinct.collect()) == sorted(raw.distinct().collect())
    assert intake.distinct_submissions(raw, ["age"]).columns == ["submission_id", "age"]
    rows = {(r["submission_id"], r["mode"]): tuple(r)[4:] for r in intake.clean_intake(raw).collect()}
    assert rows == {
        (7, "lenient"): (90.0, 1.0, 20.0, 70.0, 50, 0, True), (7, "strict"): (90.0, 1.0, 20.0, 70.0, 50, 3, True),
        (8, "lenient"): (0.0, 0.0, 0.0, 0.0, 0, 0, True), (8, "strict"): (None, None, None, None, None, 0, False),
        (9, "lenient"): (0.0, 0.0, float("inf"), 0.0, 0, 0, True), (9, "strict"): (None, 0.0, float("inf"), None, None, 0, False),
    }
    assert intake.clean_intake(_intake(spark, [])).count() == 0


def _typed(spark, rows):
    cols = ("submission_id BIGINT, gender STRING, email STRING, glucose DOUBLE, insulin DOUBLE, bmi DOUBLE, "
            "blood_pressure DOUBLE, age INT, pregnancies INT")
    return spark.createDataFrame(rows, cols)


def test_guardrails_in_order(spark):
    df = _typed(spark, [
        (1, "male", None, 19.9, -1.0, 9.9, 49.9, 121, 3),
        (2, None, None, 20.0, 0.0, 10.0, 50.0, 0, 0),
        (3, "Female", None, 600.1, 2000.1, 100.1, 250.1, 20, 9),
        (4, "Female", None, 100.0, 10.0, 25.0, 120.0, 13, 1),
    ])
    got = {r["submission_id"]: r["errors"] for r in validation.guardrail_errors(df).collect()}
    assert got[1] == ["glucose_range", "pressure_range", "bmi_range", "age_range", "insulin_range",
                      "male_pregnant"]
    assert got[2] == []
    assert got[3] == ["glucose_range", "pressure_range", "bmi_range", "insulin_range", "pregnancy_timeline"]
    assert got[4] == []


def test_validation_errors_and_alerts(spark):
    df = _typed(spark, [
        (1, None, None, 39.9, -0.1, 80.1, 39.9, 0, 0),
        (2, None, None, 40.0, 0.0, 18.4, 180.0, 1, 0),
        (3, None, None, 250.0, 0.0, 40.0, 179.9, 120, 0),
        (4, None, None, 70.0, 0.0, 18.5, 100.0, 121, 0),
    ])
    got = {r["submission_id"]: (r["errors"], r["alerts"]) for r in validation.validate_records(df).collect()}
    assert got[1][0] == ["glucose_low", "insulin_negative", "bmi_invalid", "pressure_invalid", "age_invalid"]
    assert got[2] == ([], ["hypoglycaemia", "underweight", "hypertensive_crisis"])
    assert got[3] == ([], ["severe_hyperglycaemia", "obesity"])
    assert got[4] == (["age_invalid"], [])


def test_routing(spark):
    df = _typed(spark, [(1, None, None, 10.0, 0.0, 25.0, 100.0, 30, 0),
                        (2, None, None, 30.0, 0.0, 25.0, 100.0, 30, 0),
                        (3, None, None, 45.0, 0.0, 25.0, 100.0, 30, 0)])
    got = {r["submission_id"]: r for r in validation.route_rejects(df).collect()}
    assert (got[1]["status"], got[1]["stage"], got[1]["risk"]) == ("rejected", "guardrail", -1.0)
    assert (got[2]["status"], got[2]["stage"], got[2]["messages"]) == ("rejected", "validation", ["glucose_low"])
    assert (got[3]["status"], got[3]["stage"], got[3]["messages"], got[3]["risk"]) == \
        ("accepted", None, ["hypoglycaemia"], None)


@pytest.mark.parametrize("g,expect", [(89.9, 0.0), (90.0, 0.0), (140.0, 0.15), (170.0, 0.225), (200.0, 0.30),
                                      (200.1, 0.30)])
def test_glucose_boost(spark, g, expect):
    df = _typed(spark, [(1, "Female", None, g, 10.0, 22.0, 100.0, 25, 0)])
    row = df.select(*[v.alias(k) for k, v in assessment.boost_columns().items()]).first()
    assert row["glucose_boost"] == pytest.approx(expect)


def test_boost_cap_and_pregnancy_for_men(spark):
    df = _typed(spark, [(1, "Male", None, 300.0, 200.0, 40.0, 150.0, 70, 6),
                        (2, "Female", None, 100.0, 10.0, 22.0, 100.0, 25, 6)])
    rows = {r["i"]: r for r in df.select(F.col("submission_id").alias("i"),
                                         *[v.alias(k) for k, v in assessment.boost_columns().items()]).collect()}
    assert rows[1]["pregnancy_boost"] == 0.0 and rows[1]["boost"] == 0.35
    assert rows[2]["pregnancy_boost"] == 0.10


def test_floors_and_warnings(spark):
    df = _typed(spark, [(1, "Female", None, 54.0, 30.0, 22.0, 65.0, 25, 0),
                        (2, "Female", None, 126.0, 5.0, 22.0, 100.0, 25, 0),
                        (3, "Female", None, 99.0, 26.0, 22.0, 91.0, 25, 0)])
    out = df.withColumn("q", F.lit(0.3)).select(
        "submission_id", *[v.alias(k) for k, v in assessment.override_columns(F.col("q")).items()])
    got = {r["submission_id"]: (r["risk"], r["warnings"]) for r in out.collect()}
    assert got[1] == (0.85, ["hypoglycaemia", "insulin_resistance", "low_pressure"])
    assert got[2] == (0.7, ["low_secretion"])
    assert got[3] == (0.45, ["insulin_resistance"])


def test_assessment_of_rejected_and_accepted_rows(spark):
    df = _typed(spark, [(1, "Female", None, 10.0, 0.0, 25.0, 100.0, 30, 0),
                        (2, "Female", "b@x.example.invalid", 150.0, 30.0, 32.0, 120.0, 50, 1)])
    got = {r["submission_id"]: r for r in assessment.assess(df, MODELS).collect()}
    assert got[1]["final_risk"] == -1.0 and got[1]["band"] is None and got[1]["warnings"] == []
    assert got[2]["status"] == "accepted" and got[2]["band"] in ("low", "moderate", "high")
    assert 0.01 <= got[2]["final_risk"] <= 0.99


def test_metric_levels_and_range_numbers(spark):
    df = _typed(spark, [(1, None, None, 69.9, 4.9, 18.4, 0.0, 29, 1),
                        (2, None, None, 126.0, 25.0, 30.0, 135.0, 50, 5)])
    got = {(r["submission_id"], r["metric"]): (r["level"], r["range_no"])
           for r in reports.metric_status(df).collect()}
    assert got[(1, "glucose")] == ("critical", 1) and got[(1, "pressure")] == ("info", 1)
    assert got[(1, "insulin")] == ("critical", 1) and got[(1, "pregnancies")] == ("ok", 2)
    assert got[(2, "glucose")] == ("high", 4) and got[(2, "pressure")] == ("warn", 5)
    assert got[(2, "age")] == ("warn", 3) and got[(2, "pregnancies")] == ("high", 4)
