"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

from __future__ import annotations

from glyco.plans.cohort_sql import HARMONIZED_SURVEY_CTE
from glyco.plans.intake_sql import ASSESSMENT_CTE, INTAKE_NUMBERS_CTE, _norm, _num

_NAMES = ["glucose", "insulin", "bmi", "blood_pressure", "age", "pregnancies"]


def _usable(name: str, value: str) -> str:
    return value if name == "pregnancies" else f"nullif({value}, 0)"


INTAKE_DRIFT_SQL = f"""
WITH {INTAKE_NUMBERS_CTE},
months AS (SELECT submission_id, CAST(date_trunc('month', min(received_at)) AS DATE) AS month
           FROM intake_submissions GROUP BY submission_id),
v AS ({" UNION ALL ".join(
    f"SELECT month, '{n}' AS measurement, " +
    _usable(n, f"CAST(TRY_CAST(trunc(n_{n}) AS INTEGER) AS DOUBLE)" if n in ("age", "pregnancies") else f"n_{n}") +
    " AS x FROM num JOIN months USING (submission_id)" for n in _NAMES)}),
c AS ({" UNION ALL ".join(f"SELECT '{n}' AS measurement, CAST({_usable(n, n)} AS DOUBLE) AS x FROM clinic_cohort"
                          for n in _NAMES)}),
points AS (SELECT DISTINCT m.month, m.measurement, p.x FROM (SELECT DISTINCT month, measurement FROM v) m
           JOIN (SELECT measurement, x FROM v UNION SELECT measurement, x FROM c) p USING (measurement)
           WHERE p.x IS NOT NULL),
vc AS (SELECT month, measurement, x, count(*) AS n FROM v WHERE x IS NOT NULL GROUP BY ALL),
cc AS (SELECT measurement, x, count(*) AS n FROM c WHERE x IS NOT NULL GROUP BY ALL),
shares AS (
  SELECT p.month, p.measurement,
         sum(coalesce(vc.n, 0)) OVER w / sum(coalesce(vc.n, 0)) OVER whole
         - sum(coalesce(cc.n, 0)) OVER w / sum(coalesce(cc.n, 0)) OVER whole AS gap
  FROM points p LEFT JOIN vc ON vc.month = p.month AND vc.measurement = p.measurement AND vc.x = p.x
  LEFT JOIN cc ON cc.measurement = p.measurement AND cc.x = p.x
  WINDOW w AS (PARTITION BY p.month, p.measurement ORDER BY p.x), whole AS (PARTITION BY p.month, p.measurement))
SELECT month, measurement, count(x) AS used, count(*) - count(x) AS unusable, avg(x) AS mean,
       (SELECT avg(x) FROM c WHERE c.measurement = v.measurement) AS cohort_mean,
       CASE WHEN count(x) > 0 THEN (SELECT max(abs(gap)) FROM shares s
                                    WHERE s.month = v.month AND s.measurement = v.measurement) END AS distance
FROM v GROUP BY month, measurement
"""

LABEL_AUDIT_SQL = f"""
WITH {HARMONIZED_SURVEY_CTE},
k AS (SELECT * FROM joined WHERE bmi > 0 AND age >= 18 AND (glucose > 0 OR hba1c > 0))
SELECT CASE WHEN self_report IN (1, 2) THEN 'self_report' WHEN hba1c IS NOT NULL THEN 'hba1c'
            WHEN glucose IS NOT NULL THEN 'glucose' ELSE 'none' END AS rule,
       CAST(CASE WHEN self_report = 1 THEN 1 WHEN self_report = 2 THEN 0 WHEN hba1c IS NOT NULL THEN hba1c >= 6.5
                 ELSE coalesce(glucose >= 126, false) END AS INTEGER) AS outcome,
       CASE WHEN hba1c >= 6.5 OR glucose >= 126 THEN 'diabetic' WHEN hba1c IS NULL AND glucose IS NULL THEN 'missing'
            ELSE 'normal' END AS lab_evidence,
       count(*) AS respondents, count(*) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY ALL
"""


def _band(risk: str) -> str:
    return (f"CASE WHEN {risk} IS NULL THEN 'unreadable' WHEN {risk} < 0 THEN 'rejected' WHEN {risk} >= 0.6 THEN 'high' "
            f"WHEN {risk} >= 0.2 THEN 'moderate' ELSE 'low' END")


RESCORE_IMPACT_SQL = f"""
WITH {ASSESSMENT_CTE},
s AS (SELECT submission_id, {_norm("final_risk")} AS t_final_risk FROM dedup),
b AS (SELECT {_num("final_risk")} AS old, a.final_risk AS new
      FROM s JOIN assessed a USING (submission_id) WHERE t_final_risk <> ''),
p AS (SELECT {_band("old")} AS stored_band, {_band("new")} AS new_band, new - old AS change FROM b)
SELECT stored_band, new_band, count(*) AS submissions,
       CASE WHEN stored_band NOT IN ('rejected', 'unreadable') AND new_band <> 'rejected' THEN avg(change) END AS mean_change
FROM p GROUP BY stored_band, new_band
"""

ORACLES = {"intake_drift": INTAKE_DRIFT_SQL, "label_audit": LABEL_AUDIT_SQL, "rescore_impact": RESCORE_IMPACT_SQL}
