"""Full assessment of intake records: validate, score, fuse, adjust, band.

The whole chain is a single narrow projection after the copies
collapse: routing, three domain scores, mean fusion, dominant domain,
clinical boosts, floors and band are column expressions, so the plan has
no further shuffle and no Python worker at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions import rules
from glyco.functions.numeric import clamp
from glyco.operators.scoring import SCORE_COLUMNS, domain_score_columns, dominant_columns, mean_fusion
from glyco.operators.validation import routing_columns
from glyco.sources.model_table import LinearModel

# Intake forms carry no skin-fold or family-history measurement; the
# domain models score them with these stand-in values.
INTAKE_SKIN_THICKNESS = 0.0
INTAKE_PEDIGREE = 0.5

FIELDS = ("gender", "email", "glucose", "insulin", "bmi", "blood_pressure", "age", "pregnancies")

ASSESSMENT_COLUMNS = ["status", "stage", "messages", "lab_risk", "physical_risk",
                      "demographic_risk", "fused_risk", "prediction", "dominant", "boost",
                      "final_risk", "warnings", "band", "confidence"]


def _cols(fields: dict[str, Column] | None) -> dict[str, Column]:
    return fields or {f: F.col(f) for f in FIELDS}


def boost_columns(fields: dict[str, Column] | None = None) -> dict[str, Column]:
    """Six uncapped contributions and their sum capped at 0.35."""
    c = _cols(fields)
    out = {name: fn(c) for name, fn in rules.BOOSTS}
    total = None
    for name, _ in rules.BOOSTS:
        total = out[name] if total is None else total + out[name]
    out["boost"] = F.least(total, F.lit(rules.BOOST_CAP))
    return out


def override_columns(q: Column, fields: dict[str, Column] | None = None) -> dict[str, Column]:
    """Floors over boosted risk ``q``: final risk and fired warning codes."""
    c = _cols(fields)
    floors, codes = [], []
    for group in rules.floor_groups(c, q):
        floor, code = rules.group_floor(group)
        floors.append(floor)
        codes.append(code)
    raised = F.greatest(q, *floors)
    risk = clamp(F.round(raised, 4), rules.RISK_MIN, rules.RISK_MAX)
    return {"risk": F.when(q.isNotNull(), risk), "warnings": F.array_compact(F.array(*codes))}


def intake_model_inputs(fields: dict[str, Column] | None = None) -> dict[str, Column]:
    c = _cols(fields)
    inputs = dict(c)
    inputs["skin_thickness"] = F.lit(INTAKE_SKIN_THICKNESS)
    inputs["pedigree"] = F.lit(INTAKE_PEDIGREE)
    return inputs


def assess(parsed: DataFrame, models: dict[str, LinearModel] | None, key: str = "submission_id",
           keep: list[str] | None = None) -> DataFrame:
    """Assessment rows for typed records (one output row per input row).

    ``parsed`` holds the typed fields gender, glucose, insulin, bmi,
    blood_pressure, age and pregnancies; without ``models`` it also holds the
    three domain scores. The chain is built in stages so
    each score is computed once per row and reused by later stages.
    """
    keep = keep or []
    c = {f: F.col(f) for f in FIELDS if f in parsed.columns}
    route = routing_columns(c)
    scores = domain_score_columns(models, intake_model_inputs(c)) if models else \
        {s: F.col(s) for s in SCORE_COLUMNS.values()}
    staged = parsed.select(
        key, *[k for k in keep if k not in c], *c.values(),
        route["status"].alias("status"), route["stage"].alias("stage"),
        route["messages"].alias("messages"),
        *[v.alias(k) for k, v in scores.items()])
    lab, phys, demo = F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk")
    fused, prediction = mean_fusion(lab, phys, demo)
    dominant, _ = dominant_columns(lab, phys, demo)
    staged = staged.withColumns({
        "fused_risk": fused, "prediction": prediction.cast("int"), "dominant": dominant,
        "boost": boost_columns(c)["boost"]})
    over = override_columns(F.col("fused_risk") + F.col("boost"), c)
    staged = staged.withColumns({"final_risk": over["risk"], "warnings": over["warnings"]})
    accepted = F.col("status") == "accepted"
    out = {n: F.when(accepted, F.col(n)) for n in
           ("lab_risk", "physical_risk", "demographic_risk", "fused_risk", "prediction",
            "dominant", "boost")}
    out["final_risk"] = F.when(accepted, F.col("final_risk")).otherwise(F.lit(-1.0))
    out["warnings"] = F.when(accepted, F.col("warnings")).otherwise(F.array().cast("array<string>"))
    out["band"] = F.when(accepted, rules.risk_band(F.col("final_risk"), "serving"))
    out["confidence"] = F.when(accepted, rules.confidence_label(F.col("final_risk")))
    return staged.select(key, *keep, F.col("status"), F.col("stage"), F.col("messages"),
                         *[out[n].alias(n) for n in ASSESSMENT_COLUMNS[3:]])
