"""Reference SQL (DuckDB dialect) for the intake jobs.

Each constant states what one intake job returns, over the input tables
registered as views under their own names. The tests run these statements
in DuckDB and compare them with the Spark jobs. The statements share a few
common table expressions, composed below.
"""

from __future__ import annotations

from glyco.functions.numeric import ASCII_DIGITS, UNICODE_DIGITS

NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"


def _norm(c: str) -> str:
    return (f"translate(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
            f"'{UNICODE_DIGITS}', '{ASCII_DIGITS}')")


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match(t_{c}, '{NUMBER_PATTERN}') THEN TRY_CAST(t_{c} AS DOUBLE) END"


_MEASURES = ["glucose", "insulin", "bmi", "blood_pressure", "age", "pregnancies"]

# Distinct submissions with every measurement as DOUBLE (NULL if unparsable).
INTAKE_NUMBERS_CTE = f"""
dedup AS (SELECT DISTINCT ON (submission_id) * FROM intake_submissions ORDER BY submission_id),
txt AS (SELECT submission_id, gender, email, {", ".join(f"{_norm(c)} AS t_{c}" for c in _MEASURES)}
        FROM dedup),
num AS (SELECT submission_id, gender, email, {", ".join(f"{_num(c)} AS n_{c}" for c in _MEASURES)}
        FROM txt)"""

MALE = "coalesce(lower(gender) = 'male', false)"

# Lenient typed fields: unparsable numbers are 0; males have no pregnancies.
PARSED_INTAKE_CTE = INTAKE_NUMBERS_CTE + f""",
parsed AS (
  SELECT submission_id, gender, email,
         coalesce(n_glucose, 0.0) AS glucose, coalesce(n_insulin, 0.0) AS insulin,
         coalesce(n_bmi, 0.0) AS bmi, coalesce(n_blood_pressure, 0.0) AS blood_pressure,
         coalesce(TRY_CAST(trunc(n_age) AS INTEGER), 0) AS age,
         CASE WHEN {MALE} THEN 0 ELSE coalesce(TRY_CAST(trunc(n_pregnancies) AS INTEGER), 0) END AS pregnancies
  FROM num)"""

CLEAN_INTAKE_SQL = f"""
WITH {INTAKE_NUMBERS_CTE},
preg AS (SELECT d.submission_id,
                coalesce(regexp_replace(d.pregnancies, '\\s', '', 'g'), '') = '' AS blank
         FROM dedup d)
SELECT n.submission_id, 'lenient' AS mode, gender, email,
       coalesce(n_glucose, 0.0) AS glucose, coalesce(n_insulin, 0.0) AS insulin,
       coalesce(n_bmi, 0.0) AS bmi, coalesce(n_blood_pressure, 0.0) AS blood_pressure,
       coalesce(TRY_CAST(trunc(n_age) AS INTEGER), 0) AS age,
       CASE WHEN {MALE} THEN 0 ELSE coalesce(TRY_CAST(trunc(n_pregnancies) AS INTEGER), 0) END AS pregnancies,
       true AS ok
FROM num n
UNION ALL
SELECT n.submission_id, 'strict', gender, email, n_glucose, n_insulin, n_bmi, n_blood_pressure,
       TRY_CAST(trunc(n_age) AS INTEGER),
       CASE WHEN p.blank THEN 0 ELSE TRY_CAST(trunc(n_pregnancies) AS INTEGER) END,
       n_glucose IS NOT NULL AND n_insulin IS NOT NULL AND n_bmi IS NOT NULL
         AND n_blood_pressure IS NOT NULL AND TRY_CAST(trunc(n_age) AS INTEGER) IS NOT NULL
         AND (p.blank OR TRY_CAST(trunc(n_pregnancies) AS INTEGER) IS NOT NULL)
FROM num n JOIN preg p USING (submission_id)
"""

GUARDRAIL_LIST = f"""list_filter([
    CASE WHEN glucose < 20 OR glucose > 600 THEN 'glucose_range' END,
    CASE WHEN blood_pressure < 50 OR blood_pressure > 250 THEN 'pressure_range' END,
    CASE WHEN bmi < 10 OR bmi > 100 THEN 'bmi_range' END,
    CASE WHEN age < 0 OR age > 120 THEN 'age_range' END,
    CASE WHEN insulin < 0 OR insulin > 2000 THEN 'insulin_range' END,
    CASE WHEN {MALE} AND pregnancies > 0 THEN 'male_pregnant' END,
    CASE WHEN pregnancies > 0 AND age - pregnancies < 12 THEN 'pregnancy_timeline' END
  ], lambda x: x IS NOT NULL)"""

VALIDATION_ERROR_LIST = """list_filter([
    CASE WHEN glucose < 40 THEN 'glucose_low' END,
    CASE WHEN insulin < 0 THEN 'insulin_negative' END,
    CASE WHEN bmi < 10 OR bmi > 80 THEN 'bmi_invalid' END,
    CASE WHEN blood_pressure < 40 OR blood_pressure > 300 THEN 'pressure_invalid' END,
    CASE WHEN age <= 0 OR age > 120 THEN 'age_invalid' END
  ], lambda x: x IS NOT NULL)"""

VALIDATION_ALERT_LIST = """list_filter([
    CASE WHEN glucose >= 40 AND glucose < 70 THEN 'hypoglycaemia' END,
    CASE WHEN glucose >= 250 THEN 'severe_hyperglycaemia' END,
    CASE WHEN bmi >= 40 THEN 'obesity' END,
    CASE WHEN bmi < 18.5 THEN 'underweight' END,
    CASE WHEN blood_pressure >= 180 THEN 'hypertensive_crisis' END
  ], lambda x: x IS NOT NULL)"""

GUARDRAIL_ERRORS_SQL = f"""
WITH {PARSED_INTAKE_CTE}
SELECT submission_id, {GUARDRAIL_LIST} AS errors, CAST(len({GUARDRAIL_LIST}) AS INTEGER) AS n_errors
FROM parsed
"""

VALIDATE_RECORDS_SQL = f"""
WITH {PARSED_INTAKE_CTE}
SELECT submission_id, {VALIDATION_ERROR_LIST} AS errors, {VALIDATION_ALERT_LIST} AS alerts FROM parsed
"""

ROUTED_CTE = f"""
routed AS (
  SELECT *, {GUARDRAIL_LIST} AS g_err, {VALIDATION_ERROR_LIST} AS v_err, {VALIDATION_ALERT_LIST} AS v_alert
  FROM parsed),
route AS (
  SELECT *,
    CASE WHEN len(g_err) > 0 OR len(v_err) > 0 THEN 'rejected' ELSE 'accepted' END AS status,
    CASE WHEN len(g_err) > 0 THEN 'guardrail' WHEN len(v_err) > 0 THEN 'validation' END AS stage,
    CASE WHEN len(g_err) > 0 THEN g_err WHEN len(v_err) > 0 THEN v_err ELSE v_alert END AS messages
  FROM routed)"""

ROUTE_REJECTS_SQL = f"""
WITH {PARSED_INTAKE_CTE}, {ROUTED_CTE}
SELECT submission_id, status, stage, messages,
       CASE WHEN status = 'rejected' THEN -1.0 END::DOUBLE AS risk
FROM route
"""

BOOST_COLUMNS = f"""
  CASE WHEN glucose < 90 THEN 0.0 WHEN glucose <= 140 THEN (glucose - 90) / 50 * 0.15
       WHEN glucose <= 200 THEN 0.15 + (glucose - 140) / 60 * 0.15 ELSE 0.30 END AS glucose_boost,
  CASE WHEN bmi < 18.5 THEN 0.02 WHEN bmi <= 25 THEN 0.0 WHEN bmi <= 35 THEN (bmi - 25) / 10 * 0.10
       ELSE 0.10 END AS bmi_boost,
  CASE WHEN blood_pressure < 70 THEN 0.05 WHEN blood_pressure <= 90 THEN 0.02
       WHEN blood_pressure <= 120 THEN 0.0 WHEN blood_pressure <= 140 THEN 0.05 ELSE 0.10 END AS pressure_boost,
  CASE WHEN age < 30 THEN 0.0 WHEN age <= 60 THEN (age - 30) / 30 * 0.10 ELSE 0.10 END AS age_boost,
  CASE WHEN insulin < 5 THEN 0.05 WHEN insulin <= 25 THEN 0.0 WHEN insulin <= 100 THEN 0.08
       ELSE 0.15 END AS insulin_boost,
  CASE WHEN {MALE} OR pregnancies = 0 THEN 0.0 WHEN pregnancies <= 2 THEN 0.02
       WHEN pregnancies <= 5 THEN 0.05 ELSE 0.10 END AS pregnancy_boost"""

BOOSTS_CTE = f"""
boosts AS (
  SELECT *, least(((((glucose_boost + bmi_boost) + pressure_boost) + age_boost) + insulin_boost)
                  + pregnancy_boost, 0.35) AS boost
  FROM (SELECT *, {BOOST_COLUMNS} FROM parsed))"""

RISK_BOOSTS_SQL = f"""
WITH {PARSED_INTAKE_CTE}, {BOOSTS_CTE}
SELECT submission_id, glucose_boost::DOUBLE AS glucose_boost, bmi_boost::DOUBLE AS bmi_boost,
       pressure_boost::DOUBLE AS pressure_boost, age_boost::DOUBLE AS age_boost,
       insulin_boost::DOUBLE AS insulin_boost, pregnancy_boost::DOUBLE AS pregnancy_boost,
       boost::DOUBLE AS boost
FROM boosts
"""

# Frozen model coefficients and intake domain scores (skin 0, pedigree 0.5).
MODEL_CTE = """
coef AS (SELECT domain, term, any_value(weight) AS w FROM model_coefficients
         WHERE model_version = 'frozen-v1' GROUP BY domain, term),
icpt AS (SELECT domain, w AS b FROM coef WHERE term = 'intercept')"""

INTAKE_SCORES_CTE = MODEL_CTE + """,
inp AS (
  SELECT submission_id, u.term, u.v FROM parsed,
  LATERAL (SELECT unnest(['glucose', 'insulin', 'bmi', 'blood_pressure', 'age', 'pregnancies',
                          'skin_thickness', 'pedigree']) AS term,
                  unnest([glucose, insulin, bmi, blood_pressure, CAST(age AS DOUBLE),
                          CAST(pregnancies AS DOUBLE), 0.0, 0.5]) AS v) u),
marg AS (SELECT i.submission_id, c.domain, sum(c.w * coalesce(i.v, 0.0)) AS m
         FROM inp i JOIN coef c ON c.term = i.term GROUP BY i.submission_id, c.domain),
scores AS (
  SELECT p.*,
    1 / (1 + exp(-((SELECT b FROM icpt WHERE domain = 'lab') + coalesce(ml.m, 0)))) AS lab_risk,
    round(1 / (1 + exp(-((SELECT b FROM icpt WHERE domain = 'physical') + coalesce(mp.m, 0)))), 4) AS physical_risk,
    round(1 / (1 + exp(-((SELECT b FROM icpt WHERE domain = 'demographic') + coalesce(md.m, 0)))), 4)
      AS demographic_risk
  FROM parsed p
  LEFT JOIN marg ml ON ml.submission_id = p.submission_id AND ml.domain = 'lab'
  LEFT JOIN marg mp ON mp.submission_id = p.submission_id AND mp.domain = 'physical'
  LEFT JOIN marg md ON md.submission_id = p.submission_id AND md.domain = 'demographic')"""

OVERRIDES_CTE = f"""
fused AS (
  SELECT s.*, b.boost,
         round((lab_risk + physical_risk + demographic_risk) / 3, 4) AS fused_risk,
         CASE WHEN (lab_risk + physical_risk + demographic_risk) / 3 >= 0.5 THEN 1 ELSE 0 END AS prediction
  FROM scores s JOIN boosts b USING (submission_id)),
floors AS (
  SELECT *, fused_risk + boost AS q,
    CASE WHEN glucose < 55 THEN 0.85 WHEN glucose >= 250 THEN 0.90 WHEN glucose >= 180 THEN 0.80
         WHEN glucose >= 126 AND insulin <= 5 THEN 0.70 WHEN glucose >= 126 THEN 0.65 END AS f_g,
    CASE WHEN glucose < 55 THEN 'hypoglycaemia' WHEN glucose >= 250 THEN 'severe_hyperglycaemia'
         WHEN glucose >= 180 THEN 'marked_hyperglycaemia'
         WHEN glucose >= 126 AND insulin <= 5 THEN 'low_secretion'
         WHEN glucose >= 126 THEN 'diabetic_glucose' END AS w_g,
    CASE WHEN insulin > 25 AND glucose < 100 THEN fused_risk + boost + 0.15 END AS f_i,
    CASE WHEN insulin > 25 AND glucose < 100 THEN 'insulin_resistance' END AS w_i,
    CASE WHEN blood_pressure < 70 THEN 0.75 WHEN blood_pressure <= 90 THEN 0.60 END AS f_p,
    CASE WHEN blood_pressure < 70 THEN 'low_pressure' WHEN blood_pressure <= 90 THEN 'borderline_pressure' END
      AS w_p
  FROM fused),
overrides AS (
  SELECT *,
    least(greatest(round(greatest(q, coalesce(f_g, q), coalesce(f_i, q), coalesce(f_p, q)), 4), 0.01), 0.99)
      AS risk,
    list_filter([w_g, w_i, w_p], lambda x: x IS NOT NULL) AS warnings
  FROM floors)"""

CLINICAL_OVERRIDES_SQL = f"""
WITH {PARSED_INTAKE_CTE}, {BOOSTS_CTE}, {INTAKE_SCORES_CTE}, {OVERRIDES_CTE}
SELECT submission_id, q::DOUBLE AS q, risk::DOUBLE AS risk, warnings FROM overrides
"""

ASSESSMENT_CTE = f"""{PARSED_INTAKE_CTE}, {BOOSTS_CTE}, {INTAKE_SCORES_CTE}, {OVERRIDES_CTE}, {ROUTED_CTE},
assessed AS (
  SELECT r.submission_id, r.status, r.stage, r.messages, r.gender, r.email, r.glucose, r.insulin, r.bmi,
    r.blood_pressure, r.age, r.pregnancies,
    CASE WHEN r.status = 'accepted' THEN o.lab_risk END AS lab_risk,
    CASE WHEN r.status = 'accepted' THEN o.physical_risk END AS physical_risk,
    CASE WHEN r.status = 'accepted' THEN o.demographic_risk END AS demographic_risk,
    CASE WHEN r.status = 'accepted' THEN o.fused_risk END AS fused_risk,
    CASE WHEN r.status = 'accepted' THEN o.prediction END::INTEGER AS prediction,
    CASE WHEN r.status = 'accepted' THEN
      CASE WHEN o.lab_risk - 0.2 >= o.physical_risk - 0.2 AND o.lab_risk - 0.2 >= o.demographic_risk - 0.2
           THEN 'lab' WHEN o.physical_risk - 0.2 >= o.demographic_risk - 0.2 THEN 'physical'
           ELSE 'demographic' END END AS dominant,
    CASE WHEN r.status = 'accepted' THEN o.boost END::DOUBLE AS boost,
    CASE WHEN r.status = 'accepted' THEN o.risk ELSE -1.0 END::DOUBLE AS final_risk,
    CASE WHEN r.status = 'accepted' THEN o.warnings ELSE []::VARCHAR[] END AS warnings,
    CASE WHEN r.status = 'accepted' THEN
      CASE WHEN o.risk >= 0.6 THEN 'high' WHEN o.risk >= 0.2 THEN 'moderate' ELSE 'low' END END AS band,
    CASE WHEN r.status = 'accepted' THEN
      CASE WHEN abs(o.risk - 0.5) > 0.40 THEN 'very_high' WHEN abs(o.risk - 0.5) > 0.25 THEN 'high'
           WHEN abs(o.risk - 0.5) > 0.15 THEN 'moderate' ELSE 'low' END END AS confidence
  FROM route r JOIN overrides o USING (submission_id))"""

ASSESS_PATIENTS_SQL = f"""
WITH {ASSESSMENT_CTE}
SELECT submission_id, status, stage, messages, lab_risk, physical_risk, demographic_risk, fused_risk,
       prediction, dominant, boost, final_risk, warnings, band, confidence
FROM assessed
"""

RISK_BAND_SUMMARY_SQL = f"""
WITH {ASSESSMENT_CTE}
SELECT status, band, dominant, count(*) AS n, avg(final_risk) AS mean_risk
FROM assessed GROUP BY status, band, dominant
"""

METABOLIC_INDICES_SQL = f"""
WITH {PARSED_INTAKE_CTE}
SELECT submission_id,
  CASE WHEN glucose > 0 AND insulin > 0 THEN round(glucose * insulin / 405, 3) END AS homa,
  CASE WHEN glucose > 0 AND insulin > 0 THEN round(1 / (ln(insulin) + ln(glucose)), 4) END AS quicki,
  CASE WHEN glucose > 0 AND insulin > 0 THEN round(glucose * insulin / 405, 3) >= 2.5 END AS homa_flag,
  CASE WHEN glucose > 0 AND insulin > 0 THEN round(1 / (ln(insulin) + ln(glucose)), 4) <= 0.33 END AS quicki_flag,
  CASE WHEN glucose > 0 AND insulin > 0 THEN glucose * insulin / 405 ELSE 0.0 END AS homa_f,
  CASE WHEN glucose > 0 AND insulin > 0 THEN 1 / (ln(insulin) + ln(glucose)) ELSE 0.0 END AS quicki_f
FROM parsed
"""

PATTERN_CASE = """CASE WHEN glucose < 55 THEN 'hypoglycaemia'
       WHEN glucose >= 126 AND insulin <= 5 THEN 'low_secretion'
       WHEN insulin > 25 AND glucose < 100 THEN 'compensating'
       WHEN glucose >= 126 AND insulin > 25 THEN 'resistant'
       WHEN glucose >= 100 THEN 'prediabetes' ELSE 'normal' END"""

METABOLIC_PATTERN_SQL = f"""
WITH {PARSED_INTAKE_CTE}
SELECT submission_id, {PATTERN_CASE} AS pattern FROM parsed
"""

METRIC_STATUS_SQL = f"""
WITH {PARSED_INTAKE_CTE},
v AS (SELECT submission_id, coalesce(glucose, 0.0) AS g, coalesce(bmi, 0.0) AS b,
             coalesce(blood_pressure, 0.0) AS p, CAST(coalesce(age, 0) AS DOUBLE) AS a,
             coalesce(insulin, 0.0) AS i, CAST(coalesce(pregnancies, 0) AS DOUBLE) AS n FROM parsed)
SELECT submission_id, 'glucose' AS metric, g AS value,
       CASE WHEN g < 70 THEN 'critical' WHEN g < 100 THEN 'ok' WHEN g < 126 THEN 'warn' ELSE 'high' END AS level,
       CASE WHEN g < 70 THEN 1 WHEN g < 100 THEN 2 WHEN g < 126 THEN 3 ELSE 4 END AS range_no FROM v
UNION ALL
SELECT submission_id, 'bmi', b,
       CASE WHEN b < 18.5 THEN 'warn' WHEN b < 25 THEN 'ok' WHEN b < 30 THEN 'warn' ELSE 'high' END,
       CASE WHEN b < 18.5 THEN 1 WHEN b < 25 THEN 2 WHEN b < 30 THEN 3 ELSE 4 END FROM v
UNION ALL
SELECT submission_id, 'pressure', p,
       CASE WHEN p = 0 THEN 'info' WHEN p < 80 THEN 'warn' WHEN p < 120 THEN 'ok' WHEN p < 140 THEN 'warn'
            ELSE 'high' END,
       CASE WHEN p = 0 THEN 1 WHEN p < 80 THEN 2 WHEN p < 120 THEN 3 WHEN p < 130 THEN 4
            WHEN p < 140 THEN 5 ELSE 6 END FROM v
UNION ALL
SELECT submission_id, 'age', a,
       CASE WHEN a < 30 THEN 'ok' WHEN a < 60 THEN 'warn' ELSE 'high' END,
       CASE WHEN a < 30 THEN 1 WHEN a < 45 THEN 2 WHEN a < 60 THEN 3 ELSE 4 END FROM v
UNION ALL
SELECT submission_id, 'insulin', i,
       CASE WHEN i < 5 THEN 'critical' WHEN i <= 25 THEN 'ok' WHEN i <= 100 THEN 'warn' ELSE 'high' END,
       CASE WHEN i < 5 THEN 1 WHEN i <= 25 THEN 2 WHEN i <= 100 THEN 3 ELSE 4 END FROM v
UNION ALL
SELECT submission_id, 'pregnancies', n,
       CASE WHEN n <= 2 THEN 'ok' WHEN n <= 4 THEN 'warn' ELSE 'high' END,
       CASE WHEN n = 0 THEN 1 WHEN n <= 2 THEN 2 WHEN n <= 4 THEN 3 ELSE 4 END FROM v
"""

RISK_DISTRIBUTION_SQL = f"""
WITH {ASSESSMENT_CTE},
acc AS (SELECT final_risk AS r, fused_risk FROM assessed WHERE status = 'accepted'),
st AS (SELECT min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 20 AS w, avg(r) AS m1, avg(fused_risk) AS m2
       FROM acc),
binned AS (
  SELECT CASE WHEN st.w = 0 THEN 1
              ELSE least(greatest(CAST(floor((r - st.lo) / st.w) AS BIGINT) + 1, 1), 20) END AS c, r, st.lo, st.w
  FROM acc, st),
fixed AS (
  SELECT CASE WHEN w = 0 THEN 1
              WHEN c < 20 AND r >= lo + c * w THEN c + 1
              WHEN c > 1 AND r < lo + (c - 1) * w THEN c - 1 ELSE c END AS bin
  FROM binned),
counts AS (SELECT bin, count(*) AS n FROM fixed GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT g.bin, st.lo + (g.bin - 1) * st.w AS lower, st.lo + g.bin * st.w AS upper,
       coalesce(c.n, 0) AS n, st.m1 AS mean_final, st.m2 AS mean_fused
FROM grid g CROSS JOIN st LEFT JOIN counts c ON c.bin = g.bin
"""

CASE_RECORDS_CTE = """
parsed AS (
  SELECT case_id AS submission_id, expect_label, expect_min_risk, expect_max_risk,
         input.gender AS gender, input.email AS email,
         coalesce(input.glucose, 0.0) AS glucose, coalesce(input.insulin, 0.0) AS insulin,
         coalesce(input.bmi, 0.0) AS bmi, coalesce(input.blood_pressure, 0.0) AS blood_pressure,
         coalesce(input.age, 0) AS age,
         CASE WHEN coalesce(lower(input.gender) = 'male', false) THEN 0
              ELSE coalesce(input.pregnancies, 0) END AS pregnancies
  FROM case_expectations)"""

_CASE_ASSESSMENT = ASSESSMENT_CTE.replace(PARSED_INTAKE_CTE, CASE_RECORDS_CTE)

EXPECTATION_AUDIT_SQL = f"""
WITH {_CASE_ASSESSMENT},
checked AS (
  SELECT a.submission_id AS case_id, a.status, a.final_risk, a.band,
    list_filter([
      CASE WHEN a.status = 'rejected' THEN 'rejected' END,
      CASE WHEN p.expect_label IS NOT NULL AND a.band IS DISTINCT FROM p.expect_label THEN 'band' END,
      CASE WHEN p.expect_min_risk IS NOT NULL AND a.final_risk < p.expect_min_risk THEN 'below_min' END,
      CASE WHEN p.expect_max_risk IS NOT NULL AND a.final_risk > p.expect_max_risk THEN 'above_max' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM assessed a JOIN parsed p USING (submission_id))
SELECT case_id, status, final_risk, band, len(reasons) = 0 AS passed, reasons FROM checked
"""

# Each no-pregnancy submission twice, as 'Female' (key 2*id) and 'Male' (2*id + 1).
_PAIR_INPUT = PARSED_INTAKE_CTE.replace("parsed AS (", "base AS (") + """,
parsed AS (
  SELECT p.submission_id * 2 + g.k AS submission_id, g.gender, p.email, p.glucose, p.insulin, p.bmi,
         p.blood_pressure, p.age, p.pregnancies
  FROM base p CROSS JOIN (VALUES (0, 'Female'), (1, 'Male')) g(k, gender)
  WHERE p.pregnancies = 0)"""

MATCHED_PAIR_GAP_SQL = f"""
WITH {ASSESSMENT_CTE.replace(PARSED_INTAKE_CTE, _PAIR_INPUT)},
pairs AS (
  SELECT submission_id // 2 AS submission_id,
    max(CASE WHEN gender = 'Female' THEN final_risk END) AS risk_female,
    max(CASE WHEN gender = 'Male' THEN final_risk END) AS risk_male,
    sum(CASE WHEN status <> 'accepted' THEN 1 ELSE 0 END) AS rejected
  FROM assessed GROUP BY submission_id // 2)
SELECT submission_id, risk_female, risk_male, abs(risk_male - risk_female) AS gap,
       abs(risk_male - risk_female) < 0.05 AS passed
FROM pairs WHERE rejected = 0
"""

ORACLES = {
    "clean_intake": CLEAN_INTAKE_SQL,
    "guardrail_errors": GUARDRAIL_ERRORS_SQL,
    "validate_records": VALIDATE_RECORDS_SQL,
    "route_rejects": ROUTE_REJECTS_SQL,
    "risk_boosts": RISK_BOOSTS_SQL,
    "clinical_overrides": CLINICAL_OVERRIDES_SQL,
    "assess_patients": ASSESS_PATIENTS_SQL,
    "risk_band_summary": RISK_BAND_SUMMARY_SQL,
    "metabolic_indices": METABOLIC_INDICES_SQL,
    "metabolic_pattern": METABOLIC_PATTERN_SQL,
    "metric_status": METRIC_STATUS_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "expectation_audit": EXPECTATION_AUDIT_SQL,
    "matched_pair_gap": MATCHED_PAIR_GAP_SQL,
}
