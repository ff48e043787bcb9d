"""Domain feature expressions: metabolic indices and the three feature sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOMA_DIVISOR = 405.0
HOMA_FLAG = 2.5
QUICKI_FLAG = 0.33


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def _measured(g: Column, i: Column) -> Column:
    return (g > 0) & (i > 0)


def homa_report(g: Column, i: Column) -> Column:
    """HOMA-IR rounded to 3 places; NULL unless both inputs are positive."""
    return F.when(_measured(g, i), F.round(g * i / HOMA_DIVISOR, 3))


def quicki_report(g: Column, i: Column) -> Column:
    """QUICKI with natural logs, rounded to 4 places; NULL unless measured."""
    return F.when(_measured(g, i), F.round(F.try_divide(F.lit(1.0), F.log(i) + F.log(g)), 4))


def homa_feature(g: Column, i: Column) -> Column:
    """Unrounded HOMA-IR, 0 unless both inputs are positive."""
    return F.when(_measured(g, i), g * i / HOMA_DIVISOR).otherwise(F.lit(0.0))


def quicki_feature(g: Column, i: Column) -> Column:
    return F.when(_measured(g, i), F.try_divide(F.lit(1.0), F.log(i) + F.log(g))).otherwise(F.lit(0.0))


def lab_feature_columns(g: Column, i: Column, d: Column, a: Column, p: Column) -> list[Column]:
    """Twelve laboratory features, in model order."""
    g, i, d = g.cast("double"), i.cast("double"), d.cast("double")
    a = F.coalesce(a.cast("double"), F.lit(0.0))
    p = F.coalesce(p.cast("double"), F.lit(0.0))
    homa = homa_feature(g, i)
    return [
        g.alias("glucose"), (g * g).alias("glucose_sq"), i.alias("insulin"),
        (g * i).alias("glucose_insulin"), homa.alias("homa"),
        quicki_feature(g, i).alias("quicki"), d.alias("pedigree"),
        (d * a).alias("pedigree_age"), (d * p).alias("pedigree_preg"),
        _flag(g >= 126).alias("high_glucose"), _flag(i > 25).alias("high_insulin"),
        _flag(homa >= HOMA_FLAG).alias("insulin_resistant"),
    ]


def _stage(x: Column, cuts: tuple[float, float, float]) -> Column:
    """0-3 by cut points; a value on a cut takes the higher stage."""
    return (F.when(x >= cuts[2], 3.0).when(x >= cuts[1], 2.0)
            .when(x >= cuts[0], 1.0).otherwise(0.0))


BMI_STAGE_CUTS = (18.5, 25.0, 30.0)
BP_STAGE_CUTS = (80.0, 90.0, 100.0)


def physical_feature_columns(b: Column, p: Column, s: Column) -> list[Column]:
    """Twelve physical features, in model order."""
    b, p = b.cast("double"), p.cast("double")
    s = F.coalesce(s.cast("double"), F.lit(0.0))
    high_bp, obese = _flag(p >= 130), _flag(b >= 30)
    return [
        b.alias("bmi"), p.alias("blood_pressure"), s.alias("skin_thickness"),
        _stage(b, BMI_STAGE_CUTS).alias("bmi_stage"),
        _stage(p, BP_STAGE_CUTS).alias("bp_stage"),
        F.try_divide(b, p + 1).alias("bmi_per_bp"), (b * b).alias("bmi_sq"),
        high_bp.alias("high_bp"), obese.alias("obese"),
        (high_bp * obese).alias("obese_high_bp"),
        F.try_divide(s, b + 1).alias("skin_per_bmi"),
        _flag(s >= 30).alias("thick_skin"),
    ]


def demographic_feature_columns(a: Column, p: Column) -> list[Column]:
    """Seven demographic features, in model order."""
    a = a.cast("double")
    p = F.coalesce(p.cast("double"), F.lit(0.0))
    return [
        a.alias("age"), p.alias("pregnancies"), _flag(a >= 45).alias("older"),
        _flag(p >= 4).alias("many_pregnancies"), (a * p).alias("age_preg"),
        (a * a).alias("age_sq"), _flag((a >= 35) & (a < 60)).alias("midlife"),
    ]


LAB_FEATURES = ["glucose", "glucose_sq", "insulin", "glucose_insulin", "homa", "quicki",
                "pedigree", "pedigree_age", "pedigree_preg", "high_glucose",
                "high_insulin", "insulin_resistant"]
PHYSICAL_FEATURES = ["bmi", "blood_pressure", "skin_thickness", "bmi_stage", "bp_stage",
                     "bmi_per_bp", "bmi_sq", "high_bp", "obese", "obese_high_bp",
                     "skin_per_bmi", "thick_skin"]
DEMOGRAPHIC_FEATURES = ["age", "pregnancies", "older", "many_pregnancies", "age_preg",
                        "age_sq", "midlife"]

DOMAIN_FEATURES = {"lab": LAB_FEATURES, "physical": PHYSICAL_FEATURES,
                   "demographic": DEMOGRAPHIC_FEATURES}


def domain_feature_columns(domain: str) -> list[Column]:
    """The feature expressions of one domain over cohort column names."""
    c = F.col
    if domain == "lab":
        return lab_feature_columns(c("glucose"), c("insulin"), c("pedigree"), c("age"),
                                   c("pregnancies"))
    if domain == "physical":
        return physical_feature_columns(c("bmi"), c("blood_pressure"), c("skin_thickness"))
    if domain == "demographic":
        return demographic_feature_columns(c("age"), c("pregnancies"))
    raise ValueError(f"unknown domain {domain!r}")
