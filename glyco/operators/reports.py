"""Report content: indices, patterns, measurement levels, explanations,
per-patient reports and the notification outbox.

All operators are projections (plus one ``explode`` for the long
measurement table), so they run in the same stage as the assessment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions import features, rules

ACTIONS_PER_BAND = {"low": 3, "moderate": 5, "high": 5}

# Recommended next steps per band, in the order they are listed.
BAND_ACTIONS = {
    "low": [
        "Keep a balanced diet and regular physical activity",
        "Repeat routine screening in one to three years",
        "Maintain a healthy body weight",
    ],
    "moderate": [
        "Book a fasting glucose or HbA1c test within three months",
        "Discuss lifestyle changes with a clinician",
        "Aim for 150 minutes of moderate activity each week",
        "Reduce refined sugar and processed food",
        "Monitor blood pressure and weight",
    ],
    "high": [
        "Arrange a clinical review as soon as possible",
        "Have a confirmatory HbA1c or oral glucose tolerance test",
        "Review blood pressure and lipid levels",
        "Seek structured dietary advice",
        "Agree a follow-up and monitoring plan with a clinician",
    ],
}


def metabolic_indices(parsed: DataFrame) -> DataFrame:
    """HOMA-IR and QUICKI per record, in report and feature form."""
    g, i = F.col("glucose"), F.col("insulin")
    homa, quicki = features.homa_report(g, i), features.quicki_report(g, i)
    return parsed.select(
        "submission_id", homa.alias("homa"), quicki.alias("quicki"),
        (homa >= features.HOMA_FLAG).alias("homa_flag"),
        (quicki <= features.QUICKI_FLAG).alias("quicki_flag"),
        features.homa_feature(g, i).alias("homa_f"),
        features.quicki_feature(g, i).alias("quicki_f"))


def metabolic_pattern(parsed: DataFrame) -> DataFrame:
    return parsed.select("submission_id",
                         rules.metabolic_pattern(F.col("glucose"), F.col("insulin")).alias("pattern"))


def metric_levels_array() -> Column:
    """ARRAY<STRUCT<metric, value, level, range_no>> in reporting order."""
    items = []
    for metric, column, tests, last in rules.METRIC_LEVELS:
        level, number = rules.metric_level(F.col(column), tests, last)
        items.append(F.struct(F.lit(metric).alias("metric"),
                              F.coalesce(F.col(column).cast("double"), F.lit(0.0)).alias("value"),
                              level.alias("level"), number.alias("range_no")))
    return F.array(*items)


def metric_status(parsed: DataFrame) -> DataFrame:
    """Long table: one row per record and measurement with its level."""
    return (parsed.select("submission_id", F.explode(metric_levels_array()).alias("m"))
            .select("submission_id", "m.metric", "m.value", "m.level",
                    F.col("m.range_no").cast("int").alias("range_no")))


def _num(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


def explanation_column() -> Column:
    """Plain-text explanation over assessment and typed intake columns."""
    percent = F.format_string("%.1f%%", F.col("final_risk") * 100)
    alerts = F.when(F.size("messages") > 0, F.concat(F.lit("alerts: "), F.array_join("messages", ", "))) \
        .otherwise(F.lit("alerts: none"))
    measures = F.concat_ws(", ", *[F.concat(F.lit(f"{c} "), _num(c)) for c in
                                   ("glucose", "insulin", "bmi", "blood_pressure", "age")])
    accepted = F.concat_ws("; ",
                           F.concat(F.col("band"), F.lit(" risk "), percent),
                           F.concat(F.lit("dominant domain: "), F.col("dominant")),
                           alerts, measures)
    rejected = F.concat(F.lit("error: rejected at "), F.coalesce(F.col("stage"), F.lit("intake")),
                        F.lit(" stage: "), F.array_join("messages", ", "))
    return F.when(F.col("status") == "accepted", accepted).otherwise(rejected)


def explanation_text(assessed: DataFrame) -> DataFrame:
    """``assessed`` holds assessment columns and the typed measurements."""
    return assessed.select("submission_id", explanation_column().alias("explanation"))


def usable_email(email: Column) -> Column:
    """Trimmed address when it is non-empty and contains '@', else NULL."""
    t = F.trim(email)
    return F.when((F.length(t) > 0) & t.contains("@"), t)


def notification_outbox(assessed: DataFrame) -> DataFrame:
    """One message record per accepted assessment with a usable address."""
    recipient = usable_email(F.col("email"))
    return (assessed.filter((F.col("status") == "accepted") & recipient.isNotNull())
            .select("submission_id", recipient.alias("recipient"), F.col("band"),
                    F.concat(F.lit("Your diabetes risk assessment: "), F.col("band"), F.lit(" risk"))
                    .alias("subject"),
                    F.col("final_risk").alias("risk"), F.col("dominant"),
                    explanation_column().alias("explanation")))


def _actions_for(band: Column) -> Column:
    expr = None
    for b, items in BAND_ACTIONS.items():
        arr = F.array(*[F.lit(x) for x in items])
        expr = F.when(band == b, arr) if expr is None else expr.when(band == b, arr)
    return expr


def patient_reports(assessed: DataFrame, run_time: str) -> DataFrame:
    """Report content per accepted assessment for a supplied run time.

    ``assessed`` holds assessment columns and typed measurements; the run
    time (ISO text) gives the report date and, with the id, the report id.
    """
    g, i = F.col("glucose"), F.col("insulin")
    run_ts = F.to_timestamp(F.lit(run_time))
    levels = F.transform(metric_levels_array(), lambda m: m["level"])
    actions = _actions_for(F.col("band"))
    risk_percent = (F.col("final_risk") * 100).cast("int")
    report_id = F.concat(F.date_format(run_ts, "yyyyMMddHHmmss"), F.lit("-"),
                         F.col("submission_id").cast("string"))
    html = F.concat(
        F.lit("<html><body><h1>Diabetes risk report</h1><p>Report "), report_id,
        F.lit("</p><p>Risk band: <b>"), F.col("band"),
        F.lit("</b></p><p>Estimated risk: "), risk_percent.cast("string"),
        F.lit("%</p><p>Metabolic pattern: "), F.col("pattern"),
        F.lit("</p><ul>"),
        F.array_join(F.transform(actions, lambda a: F.concat(F.lit("<li>"), a, F.lit("</li>"))), ""),
        F.lit("</ul><p>Warnings: "), F.array_join("warnings", ", "),
        F.lit("</p><p>This assessment is for research use and is not a diagnosis.</p>"
              "</body></html>"))
    return (assessed.filter(F.col("status") == "accepted")
            .withColumn("pattern", rules.metabolic_pattern(g, i))
            .select("submission_id", "band", risk_percent.alias("risk_percent"), "pattern",
                    features.homa_report(g, i).alias("homa"),
                    features.quicki_report(g, i).alias("quicki"),
                    levels.alias("levels"), "warnings",
                    F.size(actions).cast("int").alias("n_actions"),
                    F.date_format(run_ts, "yyyy-MM-dd").alias("report_date"),
                    html.alias("html")))
