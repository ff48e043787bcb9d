"""Intake submissions: collapse re-delivered copies and parse form text.

Rows that share a ``submission_id`` are copies of one upload and collapse in a
single shuffle by that key. Only the columns a job needs are carried through it:
the free-text ``notes`` column never is unless asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyco.functions.numeric import parse_decimal, truncate_to_int
from glyco.functions.rules import is_male

MEASURES = ("glucose", "insulin", "bmi", "blood_pressure")
COUNTS = ("age", "pregnancies")
RECORD_FIELDS = ("gender", "email", *MEASURES, *COUNTS)


def distinct_submissions(intake: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per submission_id, keeping ``columns`` (default: all).

    Rows sharing a submission_id are copies of one upload; the first is kept.
    Each task drops the copies that it has itself before the shuffle, so a
    heavily re-sent id sends one row per task. Unlike the ``first`` buffers of
    an aggregation, the rows cross the shuffle without a flag for every column.
    """
    cols = columns or intake.columns
    if "submission_id" not in cols:
        cols = ["submission_id", *cols]
    copies = Window.partitionBy("submission_id").orderBy("submission_id")
    return intake.select(*cols).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def _numbers() -> dict[str, Column]:
    """Measurements parsed from form text, NULL if unparsable; age and pregnancies truncate toward zero."""
    return {m: parse_decimal(F.col(m)) for m in MEASURES} | {m: truncate_to_int(parse_decimal(F.col(m))) for m in COUNTS}


def lenient_fields(numbers: dict[str, Column] | None = None) -> dict[str, Column]:
    """Typed intake fields: an unparsable number becomes 0.

    Age and pregnancies truncate toward zero; a male submitter (lower-cased,
    untrimmed gender) has pregnancies forced to 0. ``numbers`` are measurements
    already parsed; by default the form text is.
    """
    c, numbers = F.col, numbers or _numbers()
    out: dict[str, Column] = {"gender": c("gender"), "email": c("email")}
    for m in MEASURES:
        out[m] = F.coalesce(numbers[m], F.lit(0.0))
    for m in COUNTS:
        out[m] = F.coalesce(numbers[m], F.lit(0))
    out["pregnancies"] = F.when(is_male(c("gender")), F.lit(0)).otherwise(out["pregnancies"])
    return out


def strict_fields() -> dict[str, Column]:
    """Typed intake fields: an unparsable number stays NULL and fails the record.

    A blank pregnancies field means 0; other blanks fail. No gender fix.
    """
    c = F.col
    out: dict[str, Column] = {"gender": c("gender"), "email": c("email"), **_numbers()}
    preg_blank = F.coalesce(F.regexp_replace(c("pregnancies"), r"(?U)\s+", "") == "", F.lit(True))
    out["pregnancies"] = F.when(preg_blank, F.lit(0)).otherwise(out["pregnancies"])
    return out


def parse_lenient(intake: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct submissions with typed fields, lenient mode.

    ``keep`` names extra input columns to carry along (e.g. result cells). The
    text is parsed before copies collapse, so numbers cross the shuffle.
    """
    fields = lenient_fields()
    return distinct_submissions(intake.select("submission_id", *[fields[f].alias(f) for f in RECORD_FIELDS], *(keep or [])))


def clean_intake(intake: DataFrame) -> DataFrame:
    """Both parse modes side by side: one row per (submission_id, mode).

    The text is parsed before copies collapse, so numbers cross the shuffle
    instead of text. Lenient fields follow from the strict ones.
    """
    strict = strict_fields()
    base = distinct_submissions(intake.select("submission_id", *[strict[f].alias(f) for f in RECORD_FIELDS]))
    typed = {f: F.col(f) for f in RECORD_FIELDS}
    ok = F.lit(True)
    for m in (*MEASURES, *COUNTS):
        ok = ok & typed[m].isNotNull()

    def record(mode: str, fields: dict[str, Column], passed: Column) -> Column:
        return F.struct(F.lit(mode).alias("mode"), *[fields[f].alias(f) for f in RECORD_FIELDS], passed.alias("ok"))

    both = F.array(record("lenient", lenient_fields(typed), F.lit(True)), record("strict", typed, ok))
    return (base.select("submission_id", F.explode(both).alias("r"))
            .select("submission_id", "r.*"))


def record_fields_from_struct(record: str = "input") -> dict[str, Column]:
    """Typed fields from an already-typed intake record struct.

    NULL numbers count as 0 and NULL pregnancies as 0; male submitters have
    pregnancies forced to 0, as in lenient parsing.
    """
    c = F.col
    out: dict[str, Column] = {"gender": c(f"{record}.gender"), "email": c(f"{record}.email")}
    for m in MEASURES:
        out[m] = F.coalesce(c(f"{record}.{m}").cast("double"), F.lit(0.0))
    for m in COUNTS:
        out[m] = F.coalesce(c(f"{record}.{m}").cast("int"), F.lit(0))
    out["pregnancies"] = F.when(is_male(out["gender"]), F.lit(0)).otherwise(out["pregnancies"])
    return out
