"""Declared schemas and readers for the input tables.

Columns that a table has are read with their declared types; columns that it
lacks stay absent, so jobs can look for another candidate or stop with an
error. Readers return lazy DataFrames: Catalyst prunes the columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D = T.DoubleType()
S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CLINIC_COHORT = _schema(
    ("patient_id", L), ("cohort", S), ("gender", S), ("pregnancies", I),
    ("glucose", D), ("blood_pressure", D), ("skin_thickness", D),
    ("insulin", D), ("bmi", D), ("pedigree", D), ("age", I), ("hba1c", D),
    ("outcome", I))

SURVEY_DEMOGRAPHICS = _schema(
    ("SEQN", L), ("RIDAGEYR", D), ("RIAGENDR", D), ("RIDEXPRG", D))

SURVEY_EXAMINATION = _schema(
    ("SEQN", L), ("BMXBMI", D), ("BMXWAIST", D), ("BPXSY1", D), ("BPXSY2", D),
    ("BPXSY3", D), ("BPXDI1", D), ("BPXDI2", D))

SURVEY_LABS = _schema(
    ("SEQN", L), ("LBXGLU", D), ("LBXSGL", D), ("LBXGH", D), ("LBXIN", D),
    ("LBXTC", D), ("LBDHDD", D), ("LBXTR", D))

SURVEY_QUESTIONNAIRE = _schema(("SEQN", L), ("DIQ010", D))

INTAKE_TEXT_FIELDS = ("glucose", "insulin", "bmi", "blood_pressure", "age",
                      "pregnancies")
RESULT_FIELDS = ("final_risk", "dominant_agent", "explanation")

INTAKE_SUBMISSIONS = _schema(
    ("submission_id", L), ("submitted_at", TS), ("received_at", TS),
    ("gender", S), ("email", S),
    *[(c, S) for c in INTAKE_TEXT_FIELDS],
    ("notes", S), *[(c, S) for c in RESULT_FIELDS])

INTAKE_RECORD = _schema(
    ("gender", S), ("email", S), ("glucose", D), ("insulin", D), ("bmi", D),
    ("blood_pressure", D), ("age", I), ("pregnancies", I))

CASE_EXPECTATIONS = _schema(
    ("case_id", S), ("name", S), ("case_group", S), ("trap", S), ("note", S),
    ("input", INTAKE_RECORD), ("expect_label", S), ("expect_min_risk", D),
    ("expect_max_risk", D))

MODEL_COEFFICIENTS = _schema(
    ("model_version", S), ("domain", S), ("term", S), ("weight", D))

SCHEMAS: dict[str, T.StructType] = {
    "clinic_cohort": CLINIC_COHORT,
    "survey_demographics": SURVEY_DEMOGRAPHICS,
    "survey_examination": SURVEY_EXAMINATION,
    "survey_labs": SURVEY_LABS,
    "survey_questionnaire": SURVEY_QUESTIONNAIRE,
    "intake_submissions": INTAKE_SUBMISSIONS,
    "case_expectations": CASE_EXPECTATIONS,
    "model_coefficients": MODEL_COEFFICIENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the columns that one table in ``data_dir`` has, declared ones first."""
    path = table_path(data_dir, name)
    found = {f.name: f for f in spark.read.parquet(path).schema}
    declared = [f for f in SCHEMAS[name] if f.name in found]
    others = [f for c, f in found.items() if c not in SCHEMAS[name].names]
    return spark.read.schema(T.StructType(declared + others)).parquet(path)


def read_cohort_csv(spark: SparkSession, path: str, header: bool = True,
                    names: list[str] | None = None) -> DataFrame:
    """Read a labelled cohort from CSV.

    With a header the columns are taken by name (and later resolved through
    aliases); without one, ``names`` supplies them in file order. Values are
    read as text and coerced by the preparation step, so a stray word does
    not fail the scan. An input without data rows is an error.
    """
    if header:
        df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
        df = df.toDF(*[c.strip() for c in df.columns])
    else:
        if not names:
            raise ValueError("a headerless cohort file needs column names")
        schema = _schema(*[(n, S) for n in names])
        df = spark.read.option("header", "false").schema(schema).csv(path)
    return _require_rows(df, path)


def read_intake_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read intake form submissions exported as CSV, every field as text.

    Header names are trimmed; the read stops with an error when a result
    column is missing, because a merge could not write its results back,
    and when the input has no data rows.
    """
    df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    df = df.toDF(*[c.strip() for c in df.columns])
    missing = [c for c in RESULT_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"intake table lacks result columns: {missing}")
    return _require_rows(df, path)


def _require_rows(df: DataFrame, path: str) -> DataFrame:
    """Stop on an input with no data rows.

    ``isEmpty`` runs a one-row limit, which reads only until the first row
    is found, not the whole input.
    """
    if df.isEmpty():
        raise ValueError(f"no data rows in {path}")
    return df
