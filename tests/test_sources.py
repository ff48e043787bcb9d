"""Readers for CSV inputs and the table writer: round trips and refusals."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyco.operators.cohort import SURVEY_CANDIDATES, conform_cohort, prepare_training_cohort, resolve_column
from glyco.plans.common import frozen_models
from glyco.plans.intake_jobs import merge_results
from glyco.sources.sinks import write_table
from glyco.sources.tables import read_cohort_csv, read_intake_csv, read_table


def _write_text(path, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return str(path)


NESTED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("note", T.StringType()),
    T.StructField("codes", T.ArrayType(T.StringType())),
    T.StructField("pair", T.StructType([T.StructField("a", T.DoubleType()),
                                        T.StructField("b", T.StringType())])),
    T.StructField("risk", T.DoubleType()),
])

# Made-up rows for the test: a comma and quotes inside text, an empty array,
# NULLs at every level and non-ASCII text.
NESTED_ROWS = [
    (1, 'says "hi", then leaves', ["glucose_high", "bmi"], (1.5, "x"), 0.25),
    (2, None, [], None, None),
    (3, "ｍｉｘｅｄ ünïcode", None, (None, None), 1.0),
]


def test_csv_round_trip_keeps_flat_values_and_nested_as_json(spark, tmp_path):
    df = spark.createDataFrame(NESTED_ROWS, NESTED)
    path = str(tmp_path / "out_csv")
    write_table(df, path, fmt="csv")
    back = spark.read.option("header", "true").option("escape", '"').csv(path)
    assert back.columns == ["id", "note", "codes", "pair", "risk"]
    got = {int(r["id"]): r for r in back.collect()}
    assert got[1]["note"] == 'says "hi", then leaves'
    assert json.loads(got[1]["codes"]) == ["glucose_high", "bmi"]
    assert json.loads(got[1]["pair"]) == {"a": 1.5, "b": "x"}
    assert float(got[1]["risk"]) == 0.25
    assert json.loads(got[2]["codes"]) == []
    assert got[2]["pair"] is None and got[2]["note"] is None and got[2]["risk"] is None
    assert got[3]["note"] == "ｍｉｘｅｄ ünïcode"
    assert got[3]["codes"] is None
    assert json.loads(got[3]["pair"]) == {}


def test_parquet_round_trip_is_exact_and_partitioned(spark, tmp_path):
    df = spark.createDataFrame(NESTED_ROWS, NESTED).withColumn(
        "cohort", F.when(F.col("id") == 2, "external").otherwise("internal"))
    path = str(tmp_path / "out_parquet")
    write_table(df, path, partition_by=["cohort"])
    assert sorted(f for f in os.listdir(path) if f.startswith("cohort=")) == [
        "cohort=external", "cohort=internal"]
    back = spark.read.parquet(path).select(*df.columns)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])
    with pytest.raises(Exception):
        write_table(df, path)


def test_unknown_format_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        write_table(spark.range(1), str(tmp_path / "x"), fmt="xlsx")


# Made-up cohort rows: padded header names, a word where a number belongs,
# an alias header ("Diabetes") for the label and a minor who must be dropped.
COHORT_CSV = """ patient_id ,pregnancies, glucose ,blood_pressure,skin_thickness,insulin,bmi,pedigree,age,Diabetes
1,3,200,90,30,100,35.0,0.5,60,1
2,0,100,70,20,50,25.0,0.2,40,0
3,2,n/a,80,0,0,30.0,0.4,50,1
4,0,110,75,25,75,20.0,0.3,15,0
5,1,nan,75,25,75,28.0,0.3,45,0
"""


def test_cohort_csv_with_header_resolves_aliases_and_coerces(spark, tmp_path):
    path = _write_text(tmp_path / "cohort.csv", COHORT_CSV)
    raw = read_cohort_csv(spark, path)
    assert "glucose" in raw.columns and "patient_id" in raw.columns
    conformed = conform_cohort(raw)
    rows = {r["patient_id"]: r for r in conformed.collect()}
    assert rows[3]["glucose"] is None and rows[5]["glucose"] is None
    assert rows[1]["glucose"] == 200.0 and rows[1]["outcome"] == 1
    prepared = {r["patient_id"]: r for r in prepare_training_cohort(conformed).collect()}
    # Rows 3 and 5 have no usable glucose and row 4 is a minor: all are dropped.
    assert sorted(prepared) == [1, 2]


def test_cohort_csv_without_header_takes_supplied_names(spark, tmp_path):
    body = "".join(COHORT_CSV.splitlines(keepends=True)[1:])
    path = _write_text(tmp_path / "cohort_nohdr.csv", body)
    names = ["patient_id", "pregnancies", "glucose", "blood_pressure", "skin_thickness",
             "insulin", "bmi", "pedigree", "age", "outcome"]
    raw = read_cohort_csv(spark, path, header=False, names=names)
    assert raw.columns == names and raw.count() == 5
    with pytest.raises(ValueError):
        read_cohort_csv(spark, path, header=False)


def test_empty_inputs_are_errors(spark, tmp_path):
    header_only = _write_text(tmp_path / "empty.csv", COHORT_CSV.splitlines()[0] + "\n")
    with pytest.raises(ValueError):
        read_cohort_csv(spark, header_only)
    intake_header = _write_text(
        tmp_path / "intake_empty.csv",
        "submission_id,gender,email,glucose,insulin,bmi,blood_pressure,age,pregnancies,"
        "final_risk,dominant_agent,explanation\n")
    with pytest.raises(ValueError):
        read_intake_csv(spark, intake_header)


# Made-up intake export: padded header names, one row already scored, one
# re-delivered copy, a decimal comma and a word in a number field.
INTAKE_CSV = """submission_id, gender ,email,glucose,insulin,bmi,blood_pressure,age,pregnancies, final_risk ,dominant_agent,explanation
10,Female,a@example.invalid,160,120,"31,5",80,52,2,,,
10,Female,a@example.invalid,160,120,"31,5",80,52,2,,,
11,male,b@example.invalid,95,unknown,24.0,70,30,0,0.1200,lab,already scored
12,F,,110,60,28.2,85,44,1,,,
"""


def test_intake_csv_feeds_the_batch_merge(spark, small_dir, tmp_path):
    path = _write_text(tmp_path / "intake.csv", INTAKE_CSV)
    intake = read_intake_csv(spark, path)
    assert "final_risk" in intake.columns and "gender" in intake.columns
    merged = {r["submission_id"]: r for r in merge_results(intake, frozen_models(spark, small_dir)).collect()}
    assert sorted(merged) == ["10", "11", "12"]
    assert merged["11"]["final_risk"] == "0.1200" and merged["11"]["_processed"] is False
    for k in ("10", "12"):
        assert merged[k]["_processed"] is True
        assert merged[k]["final_risk"] not in (None, "")
        assert merged[k]["explanation"] not in (None, "")


def test_intake_csv_without_result_columns_is_refused(spark, tmp_path):
    path = _write_text(tmp_path / "intake_bad.csv", "submission_id,gender\n1,F\n")
    with pytest.raises(ValueError):
        read_intake_csv(spark, path)


def test_columns_that_a_table_lacks_stay_absent(spark, small_dir, tmp_path):
    for name, gone in (("survey_labs", "LBXGLU"), ("intake_submissions", "explanation")):
        spark.read.parquet(f"{small_dir}/{name}.parquet").drop(gone).write.parquet(str(tmp_path / f"{name}.parquet"))
    labs = read_table(spark, str(tmp_path), "survey_labs")
    assert resolve_column(labs, SURVEY_CANDIDATES["glucose"][1]) == "LBXSGL"
    with pytest.raises(ValueError, match="explanation"):
        merge_results(read_table(spark, str(tmp_path), "intake_submissions"), frozen_models(spark, small_dir))
