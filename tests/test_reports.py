"""Report jobs agree with the assessment and index jobs they are built from,
on the copy with nulls, repeats and odd values."""

from __future__ import annotations

import re

import pytest

from glyco.plans import intake_jobs

LEVEL_ORDER = ["glucose", "bmi", "pressure", "age", "insulin", "pregnancies"]
ACTIONS = {"low": 3, "moderate": 5, "high": 5}


@pytest.fixture(scope="module")
def assessed(spark, odd_dir):
    return {r["submission_id"]: r for r in intake_jobs.assess_patients(spark, odd_dir).collect()}


@pytest.fixture(scope="module")
def explained(spark, odd_dir):
    rows = intake_jobs.explanation_text(spark, odd_dir).collect()
    out = {r["submission_id"]: r["explanation"] for r in rows}
    assert len(out) == len(rows)
    return out


def test_explanation_names_band_percent_domain_and_alerts(assessed, explained):
    assert set(explained) == set(assessed)
    for k, a in assessed.items():
        text = explained[k]
        if a["status"] == "accepted":
            assert a["band"] in text and a["dominant"] in text
            percent = float(re.search(r"(-?\d+\.\d)%", text).group(1))
            assert abs(percent - a["final_risk"] * 100) <= 0.05 + 1e-9
            for m in a["messages"]:
                assert m in text
            for name in ("glucose", "insulin", "bmi", "blood_pressure", "age"):
                assert f"{name} " in text
        else:
            assert text.startswith("error:")
            for m in a["messages"]:
                assert m in text


def test_outbox_holds_accepted_rows_with_usable_addresses(spark, odd_dir, assessed, explained):
    from glyco.sources.tables import read_table
    emails = {r["submission_id"]: r["email"] for r in
              read_table(spark, odd_dir, "intake_submissions").select("submission_id", "email")
              .distinct().collect()}
    rows = intake_jobs.notification_outbox(spark, odd_dir).collect()
    out = {r["submission_id"]: r for r in rows}
    assert len(out) == len(rows)
    want = {k for k, a in assessed.items()
            if a["status"] == "accepted" and emails[k] is not None
            and emails[k].strip() != "" and "@" in emails[k].strip()}
    assert set(out) == want and want
    for k, r in out.items():
        a = assessed[k]
        assert r["recipient"] == emails[k].strip()
        assert r["band"] == a["band"] and a["band"] in r["subject"]
        assert r["risk"] == a["final_risk"] and r["dominant"] == a["dominant"]
        assert r["explanation"] == explained[k]


def test_reports_follow_assessment_and_indices(spark, odd_dir, assessed):
    rows = intake_jobs.patient_reports(spark, odd_dir, run_time="2026-03-04T05:06:07").collect()
    reports = {r["submission_id"]: r for r in rows}
    assert len(reports) == len(rows)
    assert set(reports) == {k for k, a in assessed.items() if a["status"] == "accepted"}
    pattern = {r["submission_id"]: r["pattern"] for r in intake_jobs.metabolic_pattern(spark, odd_dir).collect()}
    indices = {r["submission_id"]: r for r in intake_jobs.metabolic_indices(spark, odd_dir).collect()}
    levels: dict[int, dict[str, str]] = {}
    for r in intake_jobs.metric_status(spark, odd_dir).collect():
        levels.setdefault(r["submission_id"], {})[r["metric"]] = r["level"]
    for k, r in reports.items():
        a = assessed[k]
        assert r["band"] == a["band"]
        assert r["risk_percent"] == int(a["final_risk"] * 100)
        assert r["pattern"] == pattern[k]
        assert r["homa"] == indices[k]["homa"] and r["quicki"] == indices[k]["quicki"]
        assert list(r["levels"]) == [levels[k][m] for m in LEVEL_ORDER]
        assert list(r["warnings"]) == list(a["warnings"])
        assert r["n_actions"] == ACTIONS[a["band"]]
        assert r["report_date"] == "2026-03-04"
        assert a["band"] in r["html"] and str(r["risk_percent"]) in r["html"]
