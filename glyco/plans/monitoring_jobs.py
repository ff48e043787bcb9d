"""Checks of the data and the served risk over time: drift of incoming
measurements, where labels come from, what rescoring would change, and how the
served risk holds up against known outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyco.functions import rules
from glyco.functions.numeric import parse_decimal, truncate_to_int
from glyco.operators import assessment, metrics, ranking
from glyco.operators import cohort as cohort_ops
from glyco.operators import intake as intake_ops
from glyco.plans.cohort_jobs import _survey_tables
from glyco.plans.common import cohort, frozen_models
from glyco.session import materialize
from glyco.sources.tables import read_table

MEASUREMENTS = [*intake_ops.MEASURES, *intake_ops.COUNTS]


def _usable(df: DataFrame, by: list[str]) -> DataFrame:
    """(by..., measurement, value): NULL where a value is unusable. 0 means not measured, except for pregnancies."""
    values = [F.when((F.col(m) != 0) | F.lit(m == "pregnancies"), F.col(m).cast("double")).alias(m) for m in MEASUREMENTS]
    return df.select(*by, *values).unpivot(by, MEASUREMENTS, "measurement", "value")


def intake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and measurement: how far incoming values are from the cohort's.

    ``distance`` is the largest gap between the two cumulative distributions.
    Only counts per distinct value are compared, never rows. They are read
    several times, so they are written first: submissions are parsed once.
    """
    intake = intake_ops.distinct_submissions(read_table(spark, data_dir, "intake_submissions"),
                                             ["submission_id", "received_at", *MEASUREMENTS])
    parsed = intake.select(F.to_date(F.date_trunc("month", "received_at")).alias("month"), *[
        (truncate_to_int(parse_decimal(F.col(m))) if m in intake_ops.COUNTS else parse_decimal(F.col(m))).alias(m)
        for m in MEASUREMENTS])
    counts = materialize(_usable(parsed, ["month"]).groupBy("month", "measurement", "value").agg(F.count("*").alias("n")),
                         spark, "intake_value_counts")
    months = counts.groupBy("month", "measurement").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("used"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("unusable"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"))
    known = _usable(cohort(spark, data_dir), []).where("value is not null").groupBy("measurement", "value") \
        .agg(F.count("*").alias("c"))
    totals = known.groupBy("measurement").agg(F.sum("c").alias("all"), (F.sum(F.col("value") * F.col("c")) / F.sum("c"))
                                              .alias("cohort_mean"))

    both = counts.where("value is not null").select("month", "measurement", "value", "n", F.lit(0).cast("long").alias("c")) \
        .union(months.select("month", "measurement").join(known, "measurement")
               .select("month", "measurement", "value", F.lit(0).cast("long"), "c")) \
        .groupBy("month", "measurement", "value").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    so_far = ranking.running_sum(both, ["month", "measurement"], "value", ["n", "c"], lo=0.0, hi=1000.0)
    largest = so_far.join(months.select("month", "measurement", "used"), ["month", "measurement"]) \
        .join(totals, "measurement").where("used > 0").groupBy("month", "measurement") \
        .agg(F.max(F.abs(F.col("cum_n") / F.col("used") - F.col("cum_c") / F.col("all"))).alias("distance"))
    return months.join(largest, ["month", "measurement"], "left").join(totals, "measurement", "left") \
        .select("month", "measurement", "used", "unusable", "mean", "cohort_mean", "distance")


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rule labelled each survey row, beside what its laboratory values say."""
    rows = cohort_ops.survey_sides(*_survey_tables(spark, data_dir)).where(
        (F.col("bmi") > 0) & (F.col("age") >= cohort_ops.ADULT_AGE) & ((F.col("glucose") > 0) | (F.col("hba1c") > 0)))
    hba1c, glucose = F.col("hba1c"), F.col("glucose")
    rule = F.when(F.col("self_report").isin(1, 2), "self_report").when(hba1c.isNotNull(), "hba1c") \
        .when(glucose.isNotNull(), "glucose").otherwise("none")
    evidence = F.when((hba1c >= cohort_ops.HBA1C_DIABETIC) | (glucose >= cohort_ops.GLUCOSE_DIABETIC), "diabetic") \
        .when(hba1c.isNull() & glucose.isNull(), "missing").otherwise("normal")
    found = rows.groupBy(rule.alias("rule"), cohort_ops.survey_label(F.col("self_report"), hba1c, glucose).alias("outcome"),
                         evidence.alias("lab_evidence")).agg(F.count("*").alias("respondents"))
    every = F.sum("respondents").over(Window.partitionBy(F.lit(1)))  # a few rows, one per kind
    return found.withColumn("share", F.col("respondents") / every)


def rescore_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored submissions by the band that is stored and the band they would get now."""
    intake = read_table(spark, data_dir, "intake_submissions").withColumnRenamed("final_risk", "stored") \
        .where(F.col("stored").rlike(r"(?U)\S"))
    now = assessment.assess(intake_ops.parse_lenient(intake, ["stored"]), frozen_models(spark, data_dir), keep=["stored"])
    stored = parse_decimal(F.col("stored"))

    def band(risk):
        return F.when(risk < 0, "rejected").otherwise(F.coalesce(rules.risk_band(risk, "serving"), F.lit("unreadable")))

    pairs = now.select(band(stored).alias("stored_band"), band(F.col("final_risk")).alias("new_band"),
                       (F.col("final_risk") - stored).alias("change"))
    scored = ~F.col("stored_band").isin("rejected", "unreadable") & (F.col("new_band") != "rejected")
    return pairs.groupBy("stored_band", "new_band").agg(
        F.count("*").alias("submissions"), F.avg(F.when(scored, F.col("change"))).alias("mean_change"))


def served_risk_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served risk at three stages against the outcomes of the cohort, per cohort."""
    numbers = ["glucose", "insulin", "bmi", "blood_pressure", "age", "pregnancies"]
    records = cohort(spark, data_dir).select("patient_id", "cohort", "outcome", "gender", F.lit(None).cast("string").alias("email"),
                                             *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers]) \
        .withColumn("pregnancies", F.when(F.lower("gender") == "male", 0).otherwise(F.col("pregnancies")))
    assessed = assessment.assess(records, frozen_models(spark, data_dir), "patient_id", ["cohort", "outcome"])
    boosted = F.greatest(F.lit(rules.RISK_MIN), F.least(F.lit(rules.RISK_MAX), F.round(F.col("fused_risk") + F.col("boost"), 4)))
    stages = F.array(*[F.struct(F.lit(s).alias("stage"), r.alias("risk")) for s, r in (
        ("fused", F.col("fused_risk")), ("boosted", boosted), ("final", F.col("final_risk")))])
    rows = assessed.select("cohort", "outcome", (F.col("status") == "accepted").alias("ok"), F.explode(stages).alias("s")) \
        .select("cohort", "outcome", "ok", "s.stage", F.when(F.col("ok"), F.col("s.risk")).alias("risk"))
    by, ok, ill = ["cohort", "stage"], F.col("ok"), F.col("outcome") == 1
    high = F.col("risk") >= rules.HIGH_BAND_START
    found = rows.groupBy(*by).agg(
        F.count_if(~ok).alias("rejected"), F.count_if(~ok & ill).alias("rejected_positives"),
        F.count_if(ok).alias("accepted"), F.count_if(ok & ill).alias("positives"), F.avg("risk").alias("mean_risk"),
        F.count_if(high).alias("high"), F.count_if(high & ill).alias("high_positives"))
    accepted = rows.where("ok")
    return found.join(ranking.roc_auc(accepted, by, "risk", "outcome").select(*by, "auc"), by, "left") \
        .join(metrics.brier_score(accepted, by, "risk", "outcome").select(*by, "brier"), by, "left") \
        .select(*by, "rejected", "rejected_positives", "accepted", "positives", "mean_risk", "auc", "brier", "high", "high_positives")
