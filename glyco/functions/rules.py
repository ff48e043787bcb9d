"""Clinical rule tables as column expressions.

Each rule set is data (cut points, codes, values) plus one small builder
that turns it into a ``CASE WHEN`` chain or an ordered array of fired codes.
The cut points are the project's clinical constants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Cols = dict[str, Column]


def is_male(gender: Column) -> Column:
    """Lower-cased (untrimmed) gender equals 'male'; NULL counts as female."""
    return F.coalesce(F.lower(gender) == F.lit("male"), F.lit(False))


def fired_codes(rules: list[tuple[str, Column]]) -> Column:
    """ARRAY<STRING> of the codes whose condition is true, in rule order."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules]))


def first_match(branches: list[tuple[Column, Column]], otherwise: Column) -> Column:
    """CASE WHEN chain where the first true condition wins."""
    expr = None
    for cond, value in branches:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(otherwise) if expr is not None else otherwise


# --- plausibility guardrails: codes in reporting order -------------------

def guardrail_rules(c: Cols) -> list[tuple[str, Column]]:
    g, bp, bmi, age, i, preg = (c["glucose"], c["blood_pressure"], c["bmi"],
                                c["age"], c["insulin"], c["pregnancies"])
    return [
        ("glucose_range", (g < 20) | (g > 600)),
        ("pressure_range", (bp < 50) | (bp > 250)),
        ("bmi_range", (bmi < 10) | (bmi > 100)),
        ("age_range", (age < 0) | (age > 120)),
        ("insulin_range", (i < 0) | (i > 2000)),
        ("male_pregnant", is_male(c["gender"]) & (preg > 0)),
        ("pregnancy_timeline", (preg > 0) & ((age.cast("double") - preg) < 12)),
    ]


# --- record validation: blocking errors, then non-blocking alerts ---------

def validation_error_rules(c: Cols) -> list[tuple[str, Column]]:
    g, i, bmi, bp, age = (c["glucose"], c["insulin"], c["bmi"],
                          c["blood_pressure"], c["age"])
    return [
        ("glucose_low", g < 40),
        ("insulin_negative", i < 0),
        ("bmi_invalid", (bmi < 10) | (bmi > 80)),
        ("pressure_invalid", (bp < 40) | (bp > 300)),
        ("age_invalid", (age <= 0) | (age > 120)),
    ]


def validation_alert_rules(c: Cols) -> list[tuple[str, Column]]:
    g, bmi, bp = c["glucose"], c["bmi"], c["blood_pressure"]
    return [
        ("hypoglycaemia", (g >= 40) & (g < 70)),
        ("severe_hyperglycaemia", g >= 250),
        ("obesity", bmi >= 40),
        ("underweight", bmi < 18.5),
        ("hypertensive_crisis", bp >= 180),
    ]


# --- piecewise risk contributions (first matching branch wins) -----------

BOOST_CAP = 0.35


def glucose_boost(g: Column) -> Column:
    return first_match([
        (g < 90, F.lit(0.0)),
        (g <= 140, (g - 90) / 50 * 0.15),
        (g <= 200, 0.15 + (g - 140) / 60 * 0.15),
    ], F.lit(0.30))


def bmi_boost(b: Column) -> Column:
    return first_match([
        (b < 18.5, F.lit(0.02)),
        (b <= 25, F.lit(0.0)),
        (b <= 35, (b - 25) / 10 * 0.10),
    ], F.lit(0.10))


def pressure_boost(bp: Column) -> Column:
    return first_match([
        (bp < 70, F.lit(0.05)),
        (bp <= 90, F.lit(0.02)),
        (bp <= 120, F.lit(0.0)),
        (bp <= 140, F.lit(0.05)),
    ], F.lit(0.10))


def age_boost(a: Column) -> Column:
    return first_match([
        (a < 30, F.lit(0.0)),
        (a <= 60, (a - 30) / 30 * 0.10),
    ], F.lit(0.10))


def insulin_boost(i: Column) -> Column:
    return first_match([
        (i < 5, F.lit(0.05)),
        (i <= 25, F.lit(0.0)),
        (i <= 100, F.lit(0.08)),
    ], F.lit(0.15))


def pregnancy_boost(p: Column, gender: Column) -> Column:
    return first_match([
        (is_male(gender) | (p == 0), F.lit(0.0)),
        (p <= 2, F.lit(0.02)),
        (p <= 5, F.lit(0.05)),
    ], F.lit(0.10))


BOOSTS: list[tuple[str, Callable[[Cols], Column]]] = [
    ("glucose_boost", lambda c: glucose_boost(c["glucose"])),
    ("bmi_boost", lambda c: bmi_boost(c["bmi"])),
    ("pressure_boost", lambda c: pressure_boost(c["blood_pressure"])),
    ("age_boost", lambda c: age_boost(c["age"])),
    ("insulin_boost", lambda c: insulin_boost(c["insulin"])),
    ("pregnancy_boost", lambda c: pregnancy_boost(c["pregnancies"], c["gender"])),
]


# --- clinical floors: three independent groups, first match per group ----

def floor_groups(c: Cols, q: Column) -> list[list[tuple[Column, Column, str]]]:
    """Each group lists (condition, floor, warning code) in priority order."""
    g, i, bp = c["glucose"], c["insulin"], c["blood_pressure"]
    return [
        [
            (g < 55, F.lit(0.85), "hypoglycaemia"),
            (g >= 250, F.lit(0.90), "severe_hyperglycaemia"),
            (g >= 180, F.lit(0.80), "marked_hyperglycaemia"),
            ((g >= 126) & (i <= 5), F.lit(0.70), "low_secretion"),
            (g >= 126, F.lit(0.65), "diabetic_glucose"),
        ],
        [
            ((i > 25) & (g < 100), q + 0.15, "insulin_resistance"),
        ],
        [
            (bp < 70, F.lit(0.75), "low_pressure"),
            (bp <= 90, F.lit(0.60), "borderline_pressure"),
        ],
    ]


def group_floor(group: list[tuple[Column, Column, str]]) -> tuple[Column, Column]:
    """(floor or NULL, warning code or NULL) of the first matching branch."""
    floor = first_match([(cond, val) for cond, val, _ in group], F.lit(None).cast("double"))
    code = first_match([(cond, F.lit(w)) for cond, _, w in group], F.lit(None).cast("string"))
    return floor, code


RISK_MIN, RISK_MAX = 0.01, 0.99

# --- risk bands: where moderate starts in each scheme; high starts at 0.60
HIGH_BAND_START = 0.60
BAND_SCHEMES = {"serving": 0.20, "configurable": 0.30, "summary": 0.35}


def risk_band(p: Column, scheme: str = "serving") -> Column:
    moderate = BAND_SCHEMES[scheme]
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p >= HIGH_BAND_START, "high")
            .when(p >= moderate, "moderate")
            .otherwise("low"))


def confidence_label(p: Column) -> Column:
    d = F.abs(p - 0.5)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(d > 0.40, "very_high").when(d > 0.25, "high")
            .when(d > 0.15, "moderate").otherwise("low"))


# --- glucose-insulin pattern, first match ---------------------------------

def metabolic_pattern(g: Column, i: Column) -> Column:
    return first_match([
        (g < 55, F.lit("hypoglycaemia")),
        ((g >= 126) & (i <= 5), F.lit("low_secretion")),
        ((i > 25) & (g < 100), F.lit("compensating")),
        ((g >= 126) & (i > 25), F.lit("resistant")),
        (g >= 100, F.lit("prediabetes")),
    ], F.lit("normal"))


# --- measurement levels: (metric, input column, [(test, level)], last level)
# A test is (operator, cut); branches are numbered from 1 in this order. Ranges
# of one level stay apart because each has its own description.
METRIC_LEVELS: list[tuple[str, str, list[tuple[str, float, str]], str]] = [
    ("glucose", "glucose", [("<", 70, "critical"), ("<", 100, "ok"), ("<", 126, "warn")], "high"),
    ("bmi", "bmi", [("<", 18.5, "warn"), ("<", 25, "ok"), ("<", 30, "warn")], "high"),
    ("pressure", "blood_pressure", [("=", 0, "info"), ("<", 80, "warn"), ("<", 120, "ok"),
                                    ("<", 130, "warn"), ("<", 140, "warn")], "high"),
    ("age", "age", [("<", 30, "ok"), ("<", 45, "warn"), ("<", 60, "warn")], "high"),
    ("insulin", "insulin", [("<", 5, "critical"), ("<=", 25, "ok"), ("<=", 100, "warn")], "high"),
    ("pregnancies", "pregnancies", [("=", 0, "ok"), ("<=", 2, "ok"), ("<=", 4, "warn")], "high"),
]

_OPS = {"<": lambda v, x: v < x, "<=": lambda v, x: v <= x, "=": lambda v, x: v == x}


def metric_level(value: Column, tests: list[tuple[str, float, str]], last: str) -> tuple[Column, Column]:
    """(level, branch number from 1) for one measurement; NULL counts as 0."""
    v = F.coalesce(value.cast("double"), F.lit(0.0))
    level = first_match([(_OPS[op](v, cut), F.lit(lv)) for op, cut, lv in tests], F.lit(last))
    number = first_match([(_OPS[op](v, cut), F.lit(k + 1)) for k, (op, cut, _) in enumerate(tests)],
                         F.lit(len(tests) + 1))
    return level, number
