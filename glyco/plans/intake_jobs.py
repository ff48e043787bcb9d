"""Jobs over the intake submission table.

Each job takes a session and the folder that holds the tables, and returns
a lazy DataFrame (jobs that must persist a table write it first and return
the written copy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.operators import assessment as assess_ops
from glyco.operators import intake as intake_ops
from glyco.operators import reports
from glyco.operators import validation
from glyco.operators.scoring import domain_score_columns, mean_fusion
from glyco.plans.common import frozen_models, parsed_intake
from glyco.functions import rules
from glyco.session import materialize, new_output_dir
from glyco.sources.tables import RESULT_FIELDS, read_table


def clean_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed measurements per submission in lenient and strict mode."""
    return intake_ops.clean_intake(read_table(spark, data_dir, "intake_submissions"))


def guardrail_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violated plausibility rule per submission."""
    return validation.guardrail_errors(parsed_intake(spark, data_dir))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocking errors and non-blocking alerts per submission."""
    return validation.validate_records(parsed_intake(spark, data_dir))


def route_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored or rejected per submission, with stage and messages."""
    return validation.route_rejects(parsed_intake(spark, data_dir))


def risk_boosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six clinical risk contributions and their capped sum."""
    boosts = assess_ops.boost_columns()
    return parsed_intake(spark, data_dir).select(
        "submission_id", *[v.alias(k) for k, v in boosts.items()])


def clinical_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted mean-fused risk with clinical floors and fired warnings.

    Floors apply to every submission, whatever the routing says.
    """
    models = frozen_models(spark, data_dir)
    scores = domain_score_columns(models, assess_ops.intake_model_inputs())
    staged = parsed_intake(spark, data_dir).select("*", *[v.alias(k) for k, v in scores.items()])
    fused, _ = mean_fusion(F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk"))
    staged = staged.withColumn("q", fused + assess_ops.boost_columns()["boost"])
    over = assess_ops.override_columns(F.col("q"))
    return staged.select("submission_id", "q", over["risk"].alias("risk"),
                         over["warnings"].alias("warnings"))


def assessed_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessment columns plus the typed intake fields (not persisted)."""
    models = frozen_models(spark, data_dir)
    return assess_ops.assess(parsed_intake(spark, data_dir), models,
                             keep=list(assess_ops.FIELDS))


def assess_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full assessment of every distinct submission, written as a table."""
    out = assessed_intake(spark, data_dir).select("submission_id", *assess_ops.ASSESSMENT_COLUMNS)
    return materialize(out, spark, "assessments")


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions per status, band and dominant domain, with mean risk."""
    a = assessed_intake(spark, data_dir)
    return (a.groupBy("status", "band", "dominant")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("final_risk").alias("mean_risk")))


def metabolic_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metabolic_indices(parsed_intake(spark, data_dir))


def metabolic_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metabolic_pattern(parsed_intake(spark, data_dir))


def metric_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metric_status(parsed_intake(spark, data_dir))


def explanation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.explanation_text(assessed_intake(spark, data_dir))


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing message records for accepted assessments, written as a table."""
    return materialize(reports.notification_outbox(assessed_intake(spark, data_dir)),
                       spark, "outbox")


DEFAULT_RUN_TIME = "2026-07-01T00:00:00"


def patient_reports(spark: SparkSession, data_dir: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    return reports.patient_reports(assessed_intake(spark, data_dir), run_time)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of the final risk of accepted submissions.

    The histogram reads the risks twice, for its bounds and for its bins, so they
    are written first. The filter comes after that: before, it would repeat the
    assessment to find the status.
    """
    from glyco.operators.metrics import risk_histogram
    risks = materialize(assessed_intake(spark, data_dir).select("status", "final_risk", "fused_risk"), spark, "intake_risks")
    return risk_histogram(risks.filter(F.col("status") == "accepted"), "final_risk", "fused_risk", bins=20)


# --- batch write-back, audits and samples ------------------------------------

def is_pending(result_cells: tuple[str, ...] = RESULT_FIELDS) -> Column:
    """A row is pending when every result cell is empty after trimming
    (NULL counts as empty)."""
    cond = F.lit(True)
    for c in result_cells:
        cond = cond & (F.coalesce(F.trim(F.col(c)), F.lit("")) == "")
    return cond


def merge_results(intake: DataFrame, models) -> DataFrame:
    """A new snapshot of ``intake``: one row per submission, pending rows'
    result cells filled, a ``_processed`` flag marking them.

    Pending rows get the assessed risk as text with 4 decimals ('-1.0000'
    when rejected), the dominant domain ('' when rejected) and the
    explanation. Other rows keep their cells, so a rerun over the
    snapshot changes nothing.

    The assessment is a per-row projection, so the merge is one too: each
    snapshot row carries its raw cells (under temporary names) beside its
    typed fields and its assessment, and a pending row's result cells are
    replaced in place. No join sends the wide table (free-text notes
    included) through a second shuffle.
    """
    missing = [c for c in RESULT_FIELDS if c not in intake.columns]
    if missing:
        raise ValueError(f"intake table lacks result columns: {missing}")
    columns = intake.columns
    raw = {c: f"_raw_{c}" for c in columns}
    fields = intake_ops.lenient_fields()
    staged = intake_ops.distinct_submissions(intake).select(
        *[F.col(c).alias(raw[c]) for c in columns], is_pending().alias("_pending"),
        *[fields[f].alias(f) for f in assess_ops.FIELDS])
    assessed = assess_ops.assess(
        staged, models, key=raw["submission_id"],
        keep=[*[raw[c] for c in columns if c != "submission_id"], "_pending", *assess_ops.FIELDS])
    fills = {
        "final_risk": F.format_string("%.4f", F.col("final_risk")),
        "dominant_agent": F.coalesce(F.col("dominant"), F.lit("")),
        "explanation": reports.explanation_column(),
    }
    pending = F.col("_pending")
    return assessed.select(
        *[(F.when(pending, fills[c]).otherwise(F.col(raw[c])) if c in fills else F.col(raw[c])).alias(c)
          for c in columns],
        pending.alias("_processed"))


def nightly_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the result cells of pending intake rows in a new snapshot.

    Writes the snapshot table and a one-row table of processed (pending)
    and skipped counts; returns the written snapshot.
    """
    merged = materialize(merge_results(read_table(spark, data_dir, "intake_submissions"),
                                       frozen_models(spark, data_dir)), spark, "intake_snapshot")
    counts = merged.agg(F.count_if(F.col("_processed")).alias("processed"),
                        F.count_if(~F.col("_processed")).alias("skipped"))
    counts.write.parquet(new_output_dir(spark, "intake_snapshot_counts"))
    return merged.drop("_processed")


def audit_cases(cases: DataFrame, models) -> DataFrame:
    """Assess audit cases and check them against their expectations.

    A case fails when rejected ('rejected'), when an expected band is set
    and the band differs ('band'), or when the risk is below the minimum
    ('below_min') or above the maximum ('above_max').
    """
    fields = intake_ops.record_fields_from_struct("input")
    typed = cases.select("case_id", "expect_label", "expect_min_risk", "expect_max_risk",
                         *[v.alias(k) for k, v in fields.items()])
    a = assess_ops.assess(typed, models, key="case_id",
                          keep=["expect_label", "expect_min_risk", "expect_max_risk"])
    r = F.col("final_risk")
    reasons = rules.fired_codes([
        ("rejected", F.col("status") == "rejected"),
        ("band", F.col("expect_label").isNotNull() & ~F.col("band").eqNullSafe(F.col("expect_label"))),
        ("below_min", F.col("expect_min_risk").isNotNull() & (r < F.col("expect_min_risk"))),
        ("above_max", F.col("expect_max_risk").isNotNull() & (r > F.col("expect_max_risk"))),
    ])
    return a.select("case_id", "status", "final_risk", "band",
                    (F.size(reasons) == 0).alias("passed"), reasons.alias("reasons"))


def expectation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fixed expectation cases; pass, fail and total counts are
    written as a side table."""
    audited = materialize(audit_cases(read_table(spark, data_dir, "case_expectations"),
                                      frozen_models(spark, data_dir)), spark, "case_audit")
    totals = audited.agg(F.count_if(F.col("passed")).alias("passed"),
                         F.count_if(~F.col("passed")).alias("failed"),
                         F.count(F.lit(1)).alias("total"))
    totals.write.parquet(new_output_dir(spark, "case_audit_totals"))
    return audited


GENDER_GAP_LIMIT = 0.05


def gender_gap(parsed: DataFrame, models) -> DataFrame:
    """Risk of each record assessed as 'Female' and as 'Male'.

    Every record is expanded to its two versions and assessed once; a
    grouped aggregation on the key (groups of exactly two rows) pairs them.
    Records rejected in either version drop.
    """
    both = parsed.withColumn("gender", F.explode(F.array(F.lit("Female"), F.lit("Male"))))
    a = assess_ops.assess(both, models, keep=["gender"])
    paired = a.groupBy("submission_id").agg(
        F.max(F.when(F.col("gender") == "Female", F.col("final_risk"))).alias("risk_female"),
        F.max(F.when(F.col("gender") == "Male", F.col("final_risk"))).alias("risk_male"),
        F.count_if(F.col("status") != "accepted").alias("_rejected"))
    gap = F.abs(F.col("risk_male") - F.col("risk_female"))
    return paired.filter(F.col("_rejected") == 0).select(
        "submission_id", "risk_female", "risk_male", gap.alias("gap"),
        (gap < GENDER_GAP_LIMIT).alias("passed"))


def matched_pair_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk gap between each no-pregnancy record and its other-gender copy."""
    parsed = parsed_intake(spark, data_dir).filter(F.col("pregnancies") == 0)
    return gender_gap(parsed, frozen_models(spark, data_dir))


SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


# Largest sample whose picked keys are broadcast to the semi join (8-byte
# keys: a few MB); larger samples use a shuffled semi join.
BROADCAST_SAMPLE_KEYS = 1_000_000


def sample_rows(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE,
                seed: int = SAMPLE_SEED) -> DataFrame:
    """Seeded sample of exactly min(n, rows) distinct submissions.

    The n ids with the smallest seeded hashes are picked from the distinct
    ids alone, so only the key column is shuffled and the final top-n merge
    holds keys, not wide rows. The picked rows are then fetched with a semi
    join on the id (the key list is broadcast while n is small, a bound set
    by the caller's n, not by the data) and their copies collapsed.
    """
    from glyco.operators.splits import sample_rows as sample
    intake = read_table(spark, data_dir, "intake_submissions")
    keys = sample(intake.select("submission_id").distinct(), "submission_id", n, seed)
    if n <= BROADCAST_SAMPLE_KEYS:
        keys = F.broadcast(keys)
    return intake_ops.distinct_submissions(intake.join(keys, "submission_id", "left_semi"))
