"""Evaluation studies: their summaries agree with their own per-fold and
holdout rows, and the fitted models rank held-out patients better than
chance."""

from __future__ import annotations

import math
import statistics
import time

import pytest

from glyco.operators.domain_models import DomainModel, score_with
from glyco.operators.training import LogisticFit
from glyco.plans import cohort_jobs, study_jobs


def test_cv_stability_summarises_its_folds(spark, small_dir):
    rows = study_jobs.cv_stability(spark, small_dir).collect()
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"stack", "lab", "physical", "demographic"}
    for model, rs in by_model.items():
        assert sorted(r["fold"] for r in rs) == list(range(study_jobs.FOLDS))
        aucs = [r["auc"] for r in rs]
        assert all(0.0 <= a <= 1.0 for a in aucs)
        for r in rs:
            assert r["mean_auc"] == pytest.approx(statistics.fmean(aucs), abs=1e-12)
            assert r["sd_auc"] == pytest.approx(statistics.pstdev(aucs), abs=1e-12)
    assert by_model["stack"][0]["mean_auc"] > 0.6
    assert by_model["lab"][0]["mean_auc"] > 0.6


def test_holdout_evaluation_reports_on_the_held_out_split(spark, small_dir):
    got = {r["metric"]: r["value"] for r in study_jobs.holdout_evaluation(spark, small_dir).collect()}
    n = cohort_jobs.prepare_training_cohort(spark, small_dir).count()
    assert got["rows"] == math.ceil(0.3 * n)
    assert got["auc_lower"] <= got["auc"] <= got["auc_upper"]
    assert got["auc"] > 0.6
    assert 0.0 <= got["brier"] <= 0.25 and 0.0 <= got["ece"] <= 1.0
    for k in ("accuracy", "precision_1", "recall_1", "f1_1", "f1_macro"):
        assert 0.0 <= got[k] <= 1.0
