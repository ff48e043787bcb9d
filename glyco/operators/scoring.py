"""Domain scores, score fusion and the dominant domain.

Frozen or fitted linear models compile to column expressions, so scoring a
cohort is one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions.numeric import sigmoid
from glyco.sources.model_table import DOMAINS, LinearModel

FUSION_WEIGHTS = {"lab": 0.5, "physical": 0.3, "demographic": 0.2}
DEFAULT_BASELINE = 0.20
SCORE_COLUMNS = {d: f"{d}_risk" for d in DOMAINS}


def domain_score_columns(models: dict[str, LinearModel],
                         inputs: dict[str, Column] | None = None) -> dict[str, Column]:
    """lab_risk unrounded; physical_risk and demographic_risk to 4 places."""
    out = {}
    for d in DOMAINS:
        p = models[d].score(inputs)
        out[SCORE_COLUMNS[d]] = p if d == "lab" else F.round(p, 4)
    return out


def score_domains(cohort: DataFrame, models: dict[str, LinearModel], keep: list[str] | None = None) -> DataFrame:
    """Score every patient with the three domain models."""
    keep = keep or []
    scores = domain_score_columns(models)
    return cohort.select("patient_id", *keep, *[v.alias(k) for k, v in scores.items()])


def mean_fusion(lab: Column, physical: Column, demographic: Column) -> tuple[Column, Column]:
    """(risk rounded to 4 places, prediction from the unrounded mean)."""
    raw = (lab + physical + demographic) / 3.0
    return F.round(raw, 4), F.when(raw >= 0.5, 1).otherwise(0)


def weighted_fusion(lab: Column, physical: Column, demographic: Column,
                    weights: dict[str, float] | None = None) -> Column:
    w = weights or FUSION_WEIGHTS
    return lab * w["lab"] + physical * w["physical"] + demographic * w["demographic"]


def stacked_fusion(lab: Column, physical: Column, demographic: Column,
                   params: tuple[float, float, float, float]) -> tuple[Column, Column]:
    """Logistic stacker ``(b0, b_lab, b_physical, b_demographic)``."""
    b0, b1, b2, b3 = params
    raw = sigmoid(F.lit(b0) + F.lit(b1) * lab + F.lit(b2) * physical + F.lit(b3) * demographic)
    return F.round(raw, 4), F.when(raw >= 0.5, 1).otherwise(0)


def fuse_scores(scored: DataFrame, stacker: tuple[float, float, float, float],
                weights: dict[str, float] | None = None) -> DataFrame:
    """One row per patient and fusion mode: mean, weighted and stacked."""
    lab, phys, demo = F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk")
    mean_r, mean_p = mean_fusion(lab, phys, demo)
    w = weighted_fusion(lab, phys, demo, weights)
    st_r, st_p = stacked_fusion(lab, phys, demo, stacker)
    modes = F.array(
        F.struct(F.lit("mean").alias("mode"), mean_r.alias("risk"), mean_p.alias("prediction")),
        F.struct(F.lit("weighted").alias("mode"), w.alias("risk"),
                 F.when(w >= 0.5, 1).otherwise(0).alias("prediction")),
        F.struct(F.lit("stacked").alias("mode"), st_r.alias("risk"), st_p.alias("prediction")),
    )
    return scored.select("patient_id", F.explode(modes).alias("m")).select(
        "patient_id", "m.mode", "m.risk", F.col("m.prediction").cast("int").alias("prediction"))


def dominant_columns(lab: Column, physical: Column, demographic: Column,
                     baselines: dict[str, Column | float] | None = None) -> tuple[Column, Column]:
    """(dominant domain, its excess over baseline); ties go to lab, then physical."""
    b = baselines or {}

    def base(d: str) -> Column:
        v = b.get(d, DEFAULT_BASELINE)
        return v if isinstance(v, Column) else F.lit(float(v))

    dl, dp, dd = lab - base("lab"), physical - base("physical"), demographic - base("demographic")
    dominant = (F.when(dl.isNull() | dp.isNull() | dd.isNull(), F.lit(None).cast("string"))
                .when((dl >= dp) & (dl >= dd), "lab")
                .when(dp >= dd, "physical").otherwise("demographic"))
    excess = F.when(dominant.isNotNull(), F.greatest(dl, dp, dd))
    return dominant, excess


def dominant_domain(scored: DataFrame) -> DataFrame:
    """Dominant domain under fixed 0.20 baselines and under cohort means.

    The cohort-mean baselines are three scalars from one global aggregate;
    they enter the projection as literals.
    """
    row = scored.agg(*[F.avg(SCORE_COLUMNS[d]).alias(d) for d in DOMAINS]).first()
    means = {d: (row[d] if row[d] is not None else DEFAULT_BASELINE) for d in DOMAINS}
    lab, phys, demo = F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk")
    fixed_d, fixed_e = dominant_columns(lab, phys, demo)
    mean_d, mean_e = dominant_columns(lab, phys, demo, means)
    both = F.array(
        F.struct(F.lit("fixed").alias("scheme"), fixed_d.alias("dominant"), fixed_e.alias("excess")),
        F.struct(F.lit("cohort_mean").alias("scheme"), mean_d.alias("dominant"), mean_e.alias("excess")),
    )
    return (scored.select("patient_id", F.explode(both).alias("s"))
            .select("patient_id", "s.scheme", "s.dominant", "s.excess"))
