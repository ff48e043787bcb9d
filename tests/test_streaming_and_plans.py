"""Incremental scoring equals the batch assessment across batches, restarts
and reruns; the assessment plan stays narrow and JVM-only."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from glyco.operators import assessment as assess_ops
from glyco.operators import intake as intake_ops
from glyco.plans import intake_jobs
from glyco.plans.common import frozen_models
from glyco.session import new_output_dir
from glyco.sources.tables import read_table
from glyco.streaming import incremental


def _expected(spark, intake, models):
    pending = intake.filter(intake_jobs.is_pending())
    typed = intake_ops.parse_lenient(pending)
    return {r["submission_id"]: (r["status"], r["final_risk"], r["band"])
            for r in assess_ops.assess(typed, models).collect()}


def test_stream_equals_batch_across_restart(spark, odd_dir):
    models = frozen_models(spark, odd_dir)
    intake = read_table(spark, odd_dir, "intake_submissions").cache()
    root = new_output_dir(spark, "stream_test")
    src = os.path.join(root, "source")
    ordered = intake.withColumn("_part", F.pmod(F.col("submission_id"), F.lit(4)))
    # Deliver the table as four appended files, the last one holding re-sent
    # copies of earlier submissions as well.
    for k in range(3):
        ordered.filter(F.col("_part") == k).drop("_part").write.mode("append").parquet(src)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    q = incremental.start_incremental_scoring(spark, src, models, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    first = incremental.read_results(spark, out).count()
    (ordered.filter(F.col("_part") == 3).drop("_part")
     .unionByName(intake.limit(50)).write.mode("append").parquet(src))
    q = incremental.start_incremental_scoring(spark, src, models, out, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    got = {r["submission_id"]: (r["status"], r["final_risk"], r["band"])
           for r in incremental.read_results(spark, out).collect()}
    rows = incremental.read_results(spark, out).count()
    assert rows == len(got) > first
    assert got == _expected(spark, intake, models)
    q = incremental.start_incremental_scoring(spark, src, models, out, ckpt)
    q.awaitTermination()
    assert incremental.read_results(spark, out).count() == rows


def test_batch_merge_is_idempotent(spark, small_dir):
    models = frozen_models(spark, small_dir)
    first = intake_jobs.merge_results(read_table(spark, small_dir, "intake_submissions"), models).cache()
    assert first.filter(intake_jobs.is_pending()).count() == 0
    second = intake_jobs.merge_results(first.drop("_processed"), models)
    assert second.filter("_processed").count() == 0
    cols = ["submission_id", "final_risk", "dominant_agent", "explanation"]
    assert sorted(first.select(cols).collect()) == sorted(second.select(cols).collect())


def test_assessment_plan_is_narrow(spark, small_dir):
    plan = intake_jobs.assessed_intake(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1          # only to collapse copies
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_unused_columns(spark, small_dir):
    plan = intake_jobs.risk_band_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan and "submitted_at" not in plan


def _blank(v) -> bool:
    return v is None or str(v).strip() == ""


def test_batch_merge_fills_pending_rows_with_the_assessment(spark, odd_dir):
    raw = {r["submission_id"]: r for r in
           read_table(spark, odd_dir, "intake_submissions").distinct().collect()}
    merged = {r["submission_id"]: r for r in intake_jobs.nightly_batch_merge(spark, odd_dir).collect()}
    assessed = {r["submission_id"]: r for r in intake_jobs.assess_patients(spark, odd_dir).collect()}
    explained = {r["submission_id"]: r["explanation"] for r in
                 intake_jobs.explanation_text(spark, odd_dir).collect()}
    assert sorted(merged) == sorted(raw)
    pending = [k for k, r in raw.items()
               if all(_blank(r[c]) for c in ("final_risk", "dominant_agent", "explanation"))]
    assert 0 < len(pending) < len(raw)
    for k, r in merged.items():
        if k in pending:
            a = assessed[k]
            assert r["final_risk"] == f"{a['final_risk']:.4f}"
            assert r["dominant_agent"] == (a["dominant"] or "")
            assert r["explanation"] == explained[k]
        else:
            for c in ("final_risk", "dominant_agent", "explanation"):
                assert r[c] == raw[k][c]
        for c in ("gender", "email", "glucose", "notes", "received_at"):
            assert r[c] == raw[k][c]


def test_batch_merge_plan_has_no_join(spark, odd_dir):
    merged = intake_jobs.merge_results(read_table(spark, odd_dir, "intake_submissions"),
                                       frozen_models(spark, odd_dir))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_a_second_scoring_run_adds_nothing(spark, small_dir):
    first = incremental.incremental_scoring(spark, small_dir).count()
    again = incremental.incremental_scoring(spark, small_dir)
    assert again.count() == first == again.select("submission_id").distinct().count() > 0


def test_risk_distribution_assesses_each_submission_once(spark, small_dir, monkeypatch):
    assessed = spark.sparkContext.accumulator(0)

    def risk(i: int) -> float:
        assessed.add(1)
        return i / 100

    rows = spark.range(100).select(F.lit("accepted").alias("status"), F.udf(risk, "double")("id").alias("final_risk"),
                                   F.lit(0.5).alias("fused_risk"))
    monkeypatch.setattr(intake_jobs, "assessed_intake", lambda *_: rows)
    assert [r["n"] for r in intake_jobs.risk_distribution(spark, small_dir).orderBy("bin").collect()] == [5] * 20
    assert assessed.value == 100
