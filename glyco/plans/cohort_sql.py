"""Reference SQL (DuckDB dialect) for the cohort, metric and attribution jobs.

Each constant states what one job returns over the input tables registered
as views under their own names; the tests compare them with the Spark jobs.
"""

from __future__ import annotations

from glyco.plans.intake_sql import MODEL_CTE

# Frozen domain scores of every cohort patient (NULL inputs count as 0).
COHORT_SCORES_CTE = MODEL_CTE + """,
inp AS (
  SELECT patient_id, u.term, u.v FROM clinic_cohort,
  LATERAL (SELECT unnest(['glucose', 'insulin', 'bmi', 'blood_pressure', 'age', 'pregnancies',
                          'skin_thickness', 'pedigree']) AS term,
                  unnest([glucose, insulin, bmi, blood_pressure, CAST(age AS DOUBLE),
                          CAST(pregnancies AS DOUBLE), skin_thickness, pedigree]) AS v) u),
marg AS (SELECT i.patient_id, c.domain,
                list_reduce(list_prepend((SELECT b FROM icpt WHERE icpt.domain = c.domain),
                                         list(c.w * coalesce(i.v, 0.0) ORDER BY c.term)),
                            lambda a, x: a + x) AS m
         FROM inp i JOIN coef c ON c.term = i.term GROUP BY i.patient_id, c.domain),
scores AS (
  SELECT p.patient_id, p.cohort, p.outcome, p.age,
    1 / (1 + exp(-ml.m)) AS lab_risk,
    round(1 / (1 + exp(-mp.m)), 4) AS physical_risk,
    round(1 / (1 + exp(-md.m)), 4) AS demographic_risk
  FROM clinic_cohort p
  LEFT JOIN marg ml ON ml.patient_id = p.patient_id AND ml.domain = 'lab'
  LEFT JOIN marg mp ON mp.patient_id = p.patient_id AND mp.domain = 'physical'
  LEFT JOIN marg md ON md.patient_id = p.patient_id AND md.domain = 'demographic'),
scored AS (
  SELECT *, round((lab_risk + physical_risk + demographic_risk) / 3, 4) AS p,
         lab_risk * 0.5 + physical_risk * 0.3 + demographic_risk * 0.2 AS weighted
  FROM scores)"""

SCORE_DOMAINS_SQL = f"""
WITH {COHORT_SCORES_CTE}
SELECT patient_id, lab_risk, physical_risk, demographic_risk FROM scores
"""

FUSE_SCORES_SQL = f"""
WITH {COHORT_SCORES_CTE}
SELECT patient_id, 'mean' AS mode, round((lab_risk + physical_risk + demographic_risk) / 3, 4) AS risk,
       CASE WHEN (lab_risk + physical_risk + demographic_risk) / 3 >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM scores
UNION ALL
SELECT patient_id, 'weighted', lab_risk * 0.5 + physical_risk * 0.3 + demographic_risk * 0.2,
       CASE WHEN lab_risk * 0.5 + physical_risk * 0.3 + demographic_risk * 0.2 >= 0.5 THEN 1 ELSE 0 END
FROM scores
UNION ALL
SELECT patient_id, 'stacked',
       round(1 / (1 + exp(-(-3.0 + 2.5 * lab_risk + 2.0 * physical_risk + 1.5 * demographic_risk))), 4),
       CASE WHEN 1 / (1 + exp(-(-3.0 + 2.5 * lab_risk + 2.0 * physical_risk + 1.5 * demographic_risk))) >= 0.5
            THEN 1 ELSE 0 END
FROM scores
"""


def _dominant(bl: str, bp: str, bd: str) -> str:
    dl, dp, dd = f"(lab_risk - {bl})", f"(physical_risk - {bp})", f"(demographic_risk - {bd})"
    return (f"CASE WHEN {dl} >= {dp} AND {dl} >= {dd} THEN 'lab' WHEN {dp} >= {dd} THEN 'physical' "
            f"ELSE 'demographic' END AS dominant, greatest({dl}, {dp}, {dd}) AS excess")


DOMINANT_DOMAIN_SQL = f"""
WITH {COHORT_SCORES_CTE},
means AS (SELECT avg(lab_risk) AS ml, avg(physical_risk) AS mp, avg(demographic_risk) AS md FROM scores)
SELECT patient_id, 'fixed' AS scheme, {_dominant('0.2', '0.2', '0.2')} FROM scores
UNION ALL
SELECT patient_id, 'cohort_mean', {_dominant('ml', 'mp', 'md')} FROM scores, means
"""

_CONF = """CASE WHEN abs(p - 0.5) > 0.40 THEN 'very_high' WHEN abs(p - 0.5) > 0.25 THEN 'high'
       WHEN abs(p - 0.5) > 0.15 THEN 'moderate' ELSE 'low' END"""

RISK_BANDS_SQL = f"""
WITH {COHORT_SCORES_CTE}
SELECT patient_id, s.scheme,
       CASE WHEN p >= 0.6 THEN 'high' WHEN p >= s.moderate THEN 'moderate' ELSE 'low' END AS band,
       {_CONF} AS confidence
FROM scored CROSS JOIN (VALUES ('serving', 0.20), ('configurable', 0.30), ('summary', 0.35)) s(scheme, moderate)
"""

RANK_INTERVENTIONS_SQL = f"""
WITH {COHORT_SCORES_CTE},
imp AS (
  SELECT patient_id, d.domain, d.o,
    CAST(round(CAST(p AS DECIMAL(12, 4)) - CAST(round((
      CASE WHEN d.domain = 'lab' THEN greatest(lab_risk - 0.1, 0.0) ELSE lab_risk END +
      CASE WHEN d.domain = 'physical' THEN greatest(physical_risk - 0.1, 0.0) ELSE physical_risk END +
      CASE WHEN d.domain = 'demographic' THEN greatest(demographic_risk - 0.1, 0.0) ELSE demographic_risk END
    ) / 3, 4) AS DECIMAL(12, 4)), 3) AS DOUBLE) AS impact
  FROM scored CROSS JOIN (VALUES ('lab', 0), ('physical', 1), ('demographic', 2)) d(domain, o))
SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY impact DESC, o) AS INTEGER) AS rank,
       domain, impact
FROM imp
"""

# --- metrics over the mean-fused risk p ----------------------------------------

CONFUSION_COUNTS_SQL = f"""
WITH {COHORT_SCORES_CTE}
SELECT cohort, t.threshold,
  count(*) FILTER (WHERE p < t.threshold AND outcome <> 1) AS tn,
  count(*) FILTER (WHERE p >= t.threshold AND outcome <> 1) AS fp,
  count(*) FILTER (WHERE p < t.threshold AND outcome = 1) AS fn,
  count(*) FILTER (WHERE p >= t.threshold AND outcome = 1) AS tp
FROM scored CROSS JOIN (VALUES (0.35::DOUBLE), (0.40::DOUBLE), (0.50::DOUBLE)) t(threshold)
GROUP BY cohort, t.threshold
"""


def _div(a: str, b: str) -> str:
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0), 0.0)"


CLASSIFICATION_METRICS_SQL = f"""
WITH {COHORT_SCORES_CTE},
c AS (
  SELECT cohort,
    count(*) FILTER (WHERE p < 0.5 AND outcome <> 1) AS tn, count(*) FILTER (WHERE p >= 0.5 AND outcome <> 1) AS fp,
    count(*) FILTER (WHERE p < 0.5 AND outcome = 1) AS fn, count(*) FILTER (WHERE p >= 0.5 AND outcome = 1) AS tp
  FROM scored GROUP BY cohort),
r AS (
  SELECT cohort, tn, fp, fn, tp, tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS n,
    {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1,
    {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0,
    {_div('tp + tn', 'tn + fp + fn + tp')} AS acc
  FROM c),
f AS (SELECT *, {_div('2 * p1 * r1', 'p1 + r1')} AS f1, {_div('2 * p0 * r0', 'p0 + r0')} AS f0 FROM r)
SELECT cohort, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support, acc AS accuracy FROM f
UNION ALL SELECT cohort, '1', p1, r1, f1, s1, acc FROM f
UNION ALL SELECT cohort, 'macro', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n, acc FROM f
UNION ALL SELECT cohort, 'weighted', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f0 * s0 + f1 * s1', 'n')}, n, acc FROM f
"""

BRIER_SCORE_SQL = f"""
WITH {COHORT_SCORES_CTE}
SELECT cohort, count(*) AS n, avg((p - outcome) * (p - outcome)) AS brier FROM scored GROUP BY cohort
"""

_INNER_EDGES = " + ".join(f"CASE WHEN p > {k}/10 THEN 1 ELSE 0 END" for k in range(1, 10))
_ALL_EDGES = " + ".join(f"CASE WHEN p >= {k}/10 THEN 1 ELSE 0 END" for k in range(0, 11))

CALIBRATION_CURVE_SQL = f"""
WITH {COHORT_SCORES_CTE}
SELECT cohort, CAST({_INNER_EDGES} AS INTEGER) AS bin, count(*) AS n, avg(p) AS mean_risk,
       avg(CAST(outcome AS DOUBLE)) AS observed_rate
FROM scored GROUP BY cohort, bin
"""

CALIBRATION_ERROR_SQL = f"""
WITH {COHORT_SCORES_CTE},
b AS (SELECT cohort, p, outcome, ({_ALL_EDGES}) - 1 AS bin FROM scored),
per AS (SELECT cohort, bin, count(*) AS nb, avg(p) AS mp, avg(CAST(outcome AS DOUBLE)) AS my FROM b GROUP BY cohort, bin),
tot AS (SELECT cohort, count(*) AS n FROM scored GROUP BY cohort)
SELECT t.cohort, t.n, coalesce(sum(CASE WHEN bin BETWEEN 0 AND 9 THEN nb / t.n * abs(mp - my) END), 0.0) AS ece
FROM tot t JOIN per USING (cohort) GROUP BY t.cohort, t.n
"""


def _grid_counts(thresholds_sql: str) -> str:
    return f"""
grid AS ({thresholds_sql}),
gc AS (
  SELECT s.cohort, g.k, g.threshold,
    count(*) FILTER (WHERE s.p >= g.threshold AND s.outcome = 1) AS tp,
    count(*) FILTER (WHERE s.p >= g.threshold AND s.outcome <> 1) AS fp,
    count(*) FILTER (WHERE s.p < g.threshold AND s.outcome = 1) AS fn,
    count(*) FILTER (WHERE s.p < g.threshold AND s.outcome <> 1) AS tn
  FROM scored s CROSS JOIN grid g GROUP BY s.cohort, g.k, g.threshold),
rates AS (
  SELECT *, {_div('tp', 'tp + fp')} AS precision, {_div('tp', 'tp + fn')} AS recall,
         {_div('tp + tn', 'tp + fp + fn + tn')} AS accuracy FROM gc),
f AS (SELECT *, {_div('2 * tp', '2 * tp + fp + fn')} AS f1 FROM rates)"""


THRESHOLD_SWEEP_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_grid_counts(
    "SELECT CAST(r AS INTEGER) AS k, CAST(r AS DOUBLE) / 100 AS threshold FROM range(20, 81, 5) t(r)")}
SELECT cohort, threshold, recall, precision, f1, accuracy FROM f
"""

BEST_THRESHOLD_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_grid_counts(
    "SELECT CAST(r AS INTEGER) AS k, CAST(r AS DOUBLE) / 100 AS threshold FROM range(10, 91) t(r)")},
best AS (SELECT cohort, arg_max(threshold, (f1, -threshold)) AS t, max(f1) AS mf FROM f GROUP BY cohort)
SELECT cohort, CASE WHEN mf > 0 THEN t ELSE 0.5 END AS threshold, CASE WHEN mf > 0 THEN mf ELSE 0.0 END AS f1
FROM best
"""

DECISION_CURVE_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_grid_counts(
    "SELECT CAST(r AS INTEGER) AS k, 0.01::DOUBLE + CAST(r AS DOUBLE) * (0.99::DOUBLE - 0.01::DOUBLE) / 99 "
    "AS threshold FROM range(0, 100) t(r)")}
SELECT cohort, k, threshold,
  CASE WHEN threshold < 1 THEN CAST(tp AS DOUBLE) / (tp + fp + fn + tn)
       - CAST(fp AS DOUBLE) / (tp + fp + fn + tn) * (threshold / (1 - threshold)) ELSE 0.0 END AS net_benefit,
  CAST(tp + fn AS DOUBLE) / (tp + fp + fn + tn)
    - (1 - CAST(tp + fn AS DOUBLE) / (tp + fp + fn + tn)) * CASE WHEN threshold < 1 THEN threshold / (1 - threshold) ELSE 0.0 END
    AS treat_all,
  0.0 AS treat_none
FROM f
"""

SUBGROUP_FAIRNESS_SQL = f"""
WITH {COHORT_SCORES_CTE},
g AS (
  SELECT cohort, p, outcome,
    CASE WHEN age > 0 AND age <= 30 THEN '0-30' WHEN age > 30 AND age <= 45 THEN '30-45'
         WHEN age > 45 AND age <= 60 THEN '45-60' WHEN age > 60 AND age <= 100 THEN '60-100' END AS age_group
  FROM scored)
SELECT cohort, age_group, count(*) AS n, round(avg(p), 3) AS mean_risk,
       round(avg(CASE WHEN (p >= 0.5) = (outcome = 1) THEN 1.0 ELSE 0.0 END), 3) AS accuracy
FROM g WHERE age_group IS NOT NULL GROUP BY cohort, age_group
"""


def _auc_sql(long_sql: str, by: str) -> str:
    """Exact AUC per group of a long (by..., value, outcome) relation."""
    return f"""
long AS ({long_sql}),
cnt AS (SELECT {by}, value, count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome <> 1) AS neg
        FROM long GROUP BY {by}, value),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY {by} ORDER BY value ROWS UNBOUNDED PRECEDING) - neg AS below FROM cnt),
auc AS (
  SELECT {by}, sum(pos) AS positives, sum(neg) AS negatives,
    CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY {by})"""


ROC_AUC_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_auc_sql('''
  SELECT cohort, 'lab' AS score, lab_risk AS value, outcome FROM scored
  UNION ALL SELECT cohort, 'physical', physical_risk, outcome FROM scored
  UNION ALL SELECT cohort, 'demographic', demographic_risk, outcome FROM scored
  UNION ALL SELECT cohort, 'mean', p, outcome FROM scored
  UNION ALL SELECT cohort, 'weighted', weighted, outcome FROM scored''', 'cohort, score')}
SELECT cohort, score, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, auc FROM auc
"""

_VARIANTS = """(VALUES ('full', 0.5, 0.3, 0.2), ('lab_only', 1.0, 0.0, 0.0), ('physical_only', 0.0, 1.0, 0.0),
  ('demographic_only', 0.0, 0.0, 1.0), ('no_lab', 0.0, 0.6, 0.4), ('no_physical', 0.7, 0.0, 0.3),
  ('no_demographic', 0.7, 0.3, 0.0)) v(score, wl, wp, wd)"""

WEIGHT_ABLATION_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_auc_sql(f'''
  SELECT v.score, lab_risk * v.wl + physical_risk * v.wp + demographic_risk * v.wd AS value, outcome
  FROM scored CROSS JOIN {_VARIANTS}''', 'score')}
SELECT score AS variant, auc, auc - (SELECT auc FROM auc WHERE score = 'full') AS delta,
       abs(auc - (SELECT auc FROM auc WHERE score = 'full')) <= 0.005 AS negligible
FROM auc
"""

PAIRED_TTEST_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_auc_sql(f'''
  SELECT patient_id % 5 AS fold, v.score, lab_risk * v.wl + physical_risk * v.wp + demographic_risk * v.wd AS value,
         outcome
  FROM scored CROSS JOIN {_VARIANTS}''', 'fold, score')},
d AS (SELECT a.score AS variant, a.auc - f.auc AS d FROM auc a JOIN auc f ON f.fold = a.fold AND f.score = 'full'
      WHERE a.score <> 'full'),
t AS (SELECT variant, avg(d) AS mean_diff, stddev_samp(d) AS sd, count(d) AS k FROM d GROUP BY variant),
tt AS (SELECT variant, mean_diff, CASE WHEN sd > 0 THEN mean_diff / (sd / sqrt(k)) END AS t FROM t),
pp AS (SELECT *, CASE WHEN t IS NOT NULL THEN
         1 - sin(atan(abs(t) / 2)) * (1 + cos(atan(abs(t) / 2)) ^ 2 / 2) END AS p FROM tt)
SELECT variant, mean_diff, t, p,
       CASE WHEN p IS NULL THEN NULL WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**'
            WHEN p < 0.05 THEN '*' ELSE 'ns' END AS marker
FROM pp
"""

MODEL_SCORECARD_SQL = f"""
WITH {COHORT_SCORES_CTE}, {_auc_sql('''
  SELECT 'lab' AS score, lab_risk AS value, outcome FROM scored
  UNION ALL SELECT 'physical', physical_risk, outcome FROM scored
  UNION ALL SELECT 'demographic', demographic_risk, outcome FROM scored
  UNION ALL SELECT 'ensemble', p, outcome FROM scored''', 'score')},
br AS (SELECT score, avg((value - outcome) * (value - outcome)) AS brier FROM long GROUP BY score),
bins AS (SELECT score, value, outcome,
               ({_ALL_EDGES.replace('p >=', 'value >=')}) - 1 AS bin FROM long),
per AS (SELECT score, bin, count(*) AS nb, avg(value) AS mp, avg(CAST(outcome AS DOUBLE)) AS my
        FROM bins GROUP BY score, bin),
tot AS (SELECT score, count(*) AS n FROM long GROUP BY score),
ece AS (SELECT t.score, coalesce(sum(CASE WHEN bin BETWEEN 0 AND 9 THEN nb / t.n * abs(mp - my) END), 0.0) AS ece
        FROM tot t JOIN per USING (score) GROUP BY t.score)
SELECT a.score AS model, a.auc, b.brier, e.ece,
       CASE WHEN a.auc IS NULL THEN NULL WHEN a.auc >= 0.82 THEN 'A' WHEN a.auc >= 0.78 THEN 'B'
            WHEN a.auc >= 0.72 THEN 'C' WHEN a.auc >= 0.65 THEN 'D' ELSE 'F' END AS grade
FROM auc a JOIN br b USING (score) JOIN ece e USING (score)
"""

ROC_CURVE_CTE = f"""{COHORT_SCORES_CTE},
cnt AS (SELECT cohort, p, count(*) FILTER (WHERE outcome = 1) AS pos, count(*) FILTER (WHERE outcome <> 1) AS neg
        FROM scored GROUP BY cohort, p),
tot AS (SELECT cohort, sum(pos) AS positives, sum(neg) AS negatives FROM cnt GROUP BY cohort),
pts AS (
  SELECT cohort, p AS threshold,
    row_number() OVER (PARTITION BY cohort ORDER BY p DESC) AS idx,
    sum(neg) OVER (PARTITION BY cohort ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp,
    sum(pos) OVER (PARTITION BY cohort ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp
  FROM cnt),
nb AS (
  SELECT *, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next, lag(tp) OVER w AS tp_prev,
         lead(tp) OVER w AS tp_next
  FROM pts WINDOW w AS (PARTITION BY cohort ORDER BY idx)),
kept AS (
  SELECT cohort, threshold, idx, fp, tp FROM nb
  WHERE fp_prev IS NULL OR fp_next IS NULL
     OR NOT (fp_next - 2 * fp + fp_prev = 0 AND tp_next - 2 * tp + tp_prev = 0)
  UNION ALL SELECT cohort, NULL, 0, 0, 0 FROM tot),
curve AS (
  SELECT k.cohort, CAST(row_number() OVER (PARTITION BY k.cohort ORDER BY idx) - 1 AS INTEGER) AS point,
         k.threshold, CASE WHEN t.negatives > 0 THEN fp / t.negatives END AS fpr,
         CASE WHEN t.positives > 0 THEN tp / t.positives END AS tpr
  FROM kept k JOIN tot t USING (cohort))"""

ROC_CURVE_SQL = f"""
WITH {ROC_CURVE_CTE}
SELECT cohort, point, threshold, CAST(fpr AS DOUBLE) AS fpr, CAST(tpr AS DOUBLE) AS tpr FROM curve
"""

OPERATING_POINT_SQL = f"""
WITH {ROC_CURVE_CTE}
SELECT cohort, arg_min(point, (abs(tpr - 0.8), point)) AS point,
       arg_min(threshold, (abs(tpr - 0.8), point)) AS threshold,
       CAST(arg_min(fpr, (abs(tpr - 0.8), point)) AS DOUBLE) AS fpr,
       CAST(arg_min(tpr, (abs(tpr - 0.8), point)) AS DOUBLE) AS tpr
FROM curve GROUP BY cohort
"""

COHORT_PROFILE_SQL = """
SELECT cohort, count(*) AS rows, count(*) FILTER (WHERE outcome = 1) AS positives,
       count(*) FILTER (WHERE outcome <> 1) AS negatives,
       CAST(count(*) FILTER (WHERE outcome = 1) AS DOUBLE) / count(*) AS prevalence,
       CAST(min(glucose) AS DOUBLE) AS glucose_min, CAST(max(glucose) AS DOUBLE) AS glucose_max,
       CAST(median(glucose) AS DOUBLE) AS glucose_median, CAST(median(pedigree) AS DOUBLE) AS pedigree_median,
       count(*) FILTER (WHERE hba1c > 0) AS hba1c_positive, count(*) FILTER (WHERE insulin > 0) AS insulin_positive
FROM clinic_cohort GROUP BY cohort
"""

PREPARED_COHORT_CTE = """
proxied AS (
  SELECT patient_id, cohort, pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi,
         coalesce(hba1c, pedigree, 0.0) AS pedigree, age, outcome
  FROM clinic_cohort),
recoded AS (
  SELECT * REPLACE (CASE WHEN (SELECT max(outcome) FROM proxied) = 2
                         THEN CASE WHEN outcome = 1 THEN 1 ELSE 0 END ELSE outcome END AS outcome)
  FROM proxied),
units AS (
  SELECT * REPLACE (CASE WHEN (SELECT median(glucose) FROM recoded) < 30 THEN glucose * 18 ELSE glucose END
                    AS glucose)
  FROM recoded),
kept AS (SELECT * FROM units WHERE bmi > 0 AND age >= 18 AND glucose > 0),
med AS (SELECT median(pregnancies) AS pregnancies, median(glucose) AS glucose,
               median(blood_pressure) AS blood_pressure, median(skin_thickness) AS skin_thickness,
               median(insulin) AS insulin, median(bmi) AS bmi, median(pedigree) AS pedigree, median(age) AS age
        FROM kept),
prepared AS (
  SELECT k.patient_id, k.cohort,
    coalesce(k.pregnancies, CAST(trunc(m.pregnancies) AS INTEGER)) AS pregnancies,
    coalesce(k.glucose, m.glucose) AS glucose, coalesce(k.blood_pressure, m.blood_pressure) AS blood_pressure,
    coalesce(k.skin_thickness, m.skin_thickness) AS skin_thickness, coalesce(k.insulin, m.insulin) AS insulin,
    coalesce(k.bmi, m.bmi) AS bmi, coalesce(k.pedigree, m.pedigree) AS pedigree,
    coalesce(k.age, CAST(trunc(m.age) AS INTEGER)) AS age, k.outcome
  FROM kept k, med m)"""

PREPARE_TRAINING_COHORT_SQL = f"""
WITH {PREPARED_COHORT_CTE}
SELECT * FROM prepared
"""

# Seeded stratified splits of the prepared cohort with the jobs' defaults
# (seed 42, test fraction 0.3, five folds). The row hash is the first 8 hex
# digits of md5('<seed>:<patient_id>'); rows rank within their class by
# (hash, patient_id). The test set takes ceil(0.3 * N) rows, shared among
# classes by the largest remainder of 0.3 * class size (ties to the smaller
# label text); folds are (rank - 1) mod 5.
SEEDED_RANKS_CTE = f"""{PREPARED_COHORT_CTE},
hashed AS (
  SELECT patient_id, outcome,
         CAST('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8) AS BIGINT) AS h
  FROM prepared),
ranked AS (
  SELECT patient_id, outcome, row_number() OVER (PARTITION BY outcome ORDER BY h, patient_id) AS rnk
  FROM hashed)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {SEEDED_RANKS_CTE},
sizes AS (SELECT outcome, count(*) AS n, 0.3 * count(*) AS share, floor(0.3 * count(*)) AS base
          FROM prepared GROUP BY outcome),
extra AS (SELECT CAST(ceil(sum(share)) - sum(base) AS BIGINT) AS left_over FROM sizes),
ordered AS (SELECT outcome, base,
                   row_number() OVER (ORDER BY share - base DESC, CAST(outcome AS VARCHAR)) AS pos
            FROM sizes),
quotas AS (SELECT outcome, base + CASE WHEN pos <= (SELECT left_over FROM extra) THEN 1 ELSE 0 END AS quota
           FROM ordered)
SELECT r.patient_id, r.outcome, CASE WHEN r.rnk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN quotas q USING (outcome)
"""

ASSIGN_FOLDS_SQL = f"""
WITH {SEEDED_RANKS_CTE}
SELECT patient_id, outcome, CAST((rnk - 1) % 5 AS INTEGER) AS fold FROM ranked
"""

HARMONIZED_SURVEY_CTE = """
joined AS (
  SELECT d.SEQN AS seqn, d.RIDAGEYR AS age, d.RIAGENDR AS gender, e.BMXBMI AS bmi, e.BPXSY1 AS blood_pressure,
         l.LBXGLU AS glucose, l.LBXGH AS hba1c, l.LBXIN AS insulin, q.DIQ010 AS self_report
  FROM survey_demographics d
  LEFT JOIN survey_examination e ON e.SEQN = d.SEQN
  LEFT JOIN survey_labs l ON l.SEQN = d.SEQN
  LEFT JOIN survey_questionnaire q ON q.SEQN = d.SEQN),
labelled AS (
  SELECT seqn, gender, 0.0 AS pregnancies, glucose, blood_pressure, 0.0 AS skin_thickness, insulin, bmi,
         hba1c AS pedigree, age, hba1c,
         CAST(CASE WHEN self_report = 1 THEN 1 WHEN self_report = 2 THEN 0
                   WHEN hba1c IS NOT NULL THEN CASE WHEN hba1c >= 6.5 THEN 1 ELSE 0 END
                   WHEN glucose IS NOT NULL THEN CASE WHEN glucose >= 126 THEN 1 ELSE 0 END
                   ELSE 0 END AS INTEGER) AS outcome
  FROM joined),
s_units AS (
  SELECT * REPLACE (CASE WHEN (SELECT median(glucose) FROM labelled) < 30 THEN glucose * 18 ELSE glucose END
                    AS glucose)
  FROM labelled),
s_kept AS (SELECT * FROM s_units WHERE bmi > 0 AND age >= 18 AND (glucose > 0 OR hba1c > 0)),
s_med AS (SELECT coalesce(median(gender), 0.0) AS gender, coalesce(median(pregnancies), 0.0) AS pregnancies,
               coalesce(median(glucose), 0.0) AS glucose, coalesce(median(blood_pressure), 0.0) AS blood_pressure,
               coalesce(median(skin_thickness), 0.0) AS skin_thickness, coalesce(median(insulin), 0.0) AS insulin,
               coalesce(median(bmi), 0.0) AS bmi, coalesce(median(pedigree), 0.0) AS pedigree,
               coalesce(median(age), 0.0) AS age, coalesce(median(hba1c), 0.0) AS hba1c FROM s_kept),
survey AS (
  SELECT k.seqn, coalesce(k.gender, m.gender) AS gender, coalesce(k.pregnancies, m.pregnancies) AS pregnancies,
         coalesce(k.glucose, m.glucose) AS glucose, coalesce(k.blood_pressure, m.blood_pressure) AS blood_pressure,
         coalesce(k.skin_thickness, m.skin_thickness) AS skin_thickness, coalesce(k.insulin, m.insulin) AS insulin,
         coalesce(k.bmi, m.bmi) AS bmi, coalesce(k.pedigree, m.pedigree) AS pedigree,
         coalesce(k.age, m.age) AS age, coalesce(k.hba1c, m.hba1c) AS hba1c, k.outcome
  FROM s_kept k, s_med m)"""

HARMONIZE_SURVEY_SQL = f"""
WITH {HARMONIZED_SURVEY_CTE}
SELECT * FROM survey
"""

POOL_COHORTS_SQL = f"""
WITH {PREPARED_COHORT_CTE}, {HARMONIZED_SURVEY_CTE}
SELECT 'internal' AS source, patient_id, CAST(pregnancies AS DOUBLE) AS pregnancies, glucose, blood_pressure,
       skin_thickness, insulin, bmi, pedigree, CAST(age AS DOUBLE) AS age, outcome
FROM prepared WHERE cohort = 'internal'
UNION ALL
SELECT 'survey', seqn, pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age, outcome
FROM survey
"""

_LAB = """glucose, glucose * glucose AS glucose_sq, insulin, glucose * insulin AS glucose_insulin,
  CASE WHEN glucose > 0 AND insulin > 0 THEN glucose * insulin / 405 ELSE 0.0 END AS homa,
  CASE WHEN glucose > 0 AND insulin > 0 THEN 1 / (ln(insulin) + ln(glucose)) ELSE 0.0 END AS quicki,
  pedigree, pedigree * age AS pedigree_age, pedigree * pregnancies AS pedigree_preg,
  CASE WHEN glucose >= 126 THEN 1.0 ELSE 0.0 END AS high_glucose,
  CASE WHEN insulin > 25 THEN 1.0 ELSE 0.0 END AS high_insulin,
  CASE WHEN (CASE WHEN glucose > 0 AND insulin > 0 THEN glucose * insulin / 405 ELSE 0.0 END) >= 2.5
       THEN 1.0 ELSE 0.0 END AS insulin_resistant"""

LAB_FEATURES_SQL = f"""
WITH {PREPARED_COHORT_CTE}
SELECT patient_id, {_LAB} FROM prepared
"""

PHYSICAL_FEATURES_SQL = f"""
WITH {PREPARED_COHORT_CTE}
SELECT patient_id, bmi, blood_pressure, coalesce(skin_thickness, 0.0) AS skin_thickness,
  CASE WHEN bmi >= 30 THEN 3.0 WHEN bmi >= 25 THEN 2.0 WHEN bmi >= 18.5 THEN 1.0 ELSE 0.0 END AS bmi_stage,
  CASE WHEN blood_pressure >= 100 THEN 3.0 WHEN blood_pressure >= 90 THEN 2.0 WHEN blood_pressure >= 80 THEN 1.0
       ELSE 0.0 END AS bp_stage,
  bmi / nullif(blood_pressure + 1, 0) AS bmi_per_bp, bmi * bmi AS bmi_sq,
  CASE WHEN blood_pressure >= 130 THEN 1.0 ELSE 0.0 END AS high_bp, CASE WHEN bmi >= 30 THEN 1.0 ELSE 0.0 END AS obese,
  CASE WHEN blood_pressure >= 130 AND bmi >= 30 THEN 1.0 ELSE 0.0 END AS obese_high_bp,
  coalesce(skin_thickness, 0.0) / nullif(bmi + 1, 0) AS skin_per_bmi,
  CASE WHEN coalesce(skin_thickness, 0.0) >= 30 THEN 1.0 ELSE 0.0 END AS thick_skin
FROM prepared
"""

DEMOGRAPHIC_FEATURES_SQL = f"""
WITH {PREPARED_COHORT_CTE}
SELECT patient_id, CAST(age AS DOUBLE) AS age, CAST(pregnancies AS DOUBLE) AS pregnancies,
  CASE WHEN age >= 45 THEN 1.0 ELSE 0.0 END AS older, CASE WHEN pregnancies >= 4 THEN 1.0 ELSE 0.0 END AS many_pregnancies,
  CAST(age * pregnancies AS DOUBLE) AS age_preg, CAST(age AS DOUBLE) * age AS age_sq,
  CASE WHEN age >= 35 AND age < 60 THEN 1.0 ELSE 0.0 END AS midlife
FROM prepared
"""

_LAB_NAMES = ["glucose", "glucose_sq", "insulin", "glucose_insulin", "homa", "quicki", "pedigree",
              "pedigree_age", "pedigree_preg", "high_glucose", "high_insulin", "insulin_resistant"]

STANDARDIZE_SQL = f"""
WITH {PREPARED_COHORT_CTE},
lab AS (SELECT patient_id, {_LAB} FROM prepared),
long AS (UNPIVOT lab ON {", ".join(_LAB_NAMES)} INTO NAME feature VALUE x),
st AS (SELECT feature, avg(x) AS m, stddev_pop(x) AS s FROM long GROUP BY feature)
SELECT patient_id, feature, (x - m) / CASE WHEN s > 0 THEN s ELSE 1.0 END AS z FROM long JOIN st USING (feature)
"""

CLASS_WEIGHTS_SQL = f"""
WITH {PREPARED_COHORT_CTE},
c AS (SELECT outcome, count(*) AS n FROM prepared GROUP BY outcome)
SELECT outcome, n, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight FROM c
"""

LINEAR_ATTRIBUTION_CTE = MODEL_CTE + """,
inp AS (
  SELECT patient_id, u.term, coalesce(u.v, 0.0) AS v FROM clinic_cohort,
  LATERAL (SELECT unnest(['glucose', 'insulin', 'bmi', 'blood_pressure', 'age', 'pregnancies',
                          'skin_thickness', 'pedigree']) AS term,
                  unnest([glucose, insulin, bmi, blood_pressure, CAST(age AS DOUBLE),
                          CAST(pregnancies AS DOUBLE), skin_thickness, pedigree]) AS v) u),
lab AS (SELECT term, w FROM coef WHERE domain = 'lab' AND term <> 'intercept'),
mx AS (SELECT i.term, avg(i.v) AS mean_x FROM inp i JOIN lab USING (term) GROUP BY i.term),
base AS (SELECT (SELECT b FROM icpt WHERE domain = 'lab') + sum(l.w * m.mean_x) AS base
         FROM lab l JOIN mx m USING (term)),
attr AS (
  SELECT i.patient_id, i.term AS feature, i.v AS value, l.w * (i.v - m.mean_x) AS phi, b.base
  FROM inp i JOIN lab l USING (term) JOIN mx m USING (term) CROSS JOIN base b)"""

LINEAR_ATTRIBUTION_SQL = f"""
WITH {LINEAR_ATTRIBUTION_CTE}
SELECT patient_id, feature, value, phi, base FROM attr
"""

ATTRIBUTION_SUMMARY_SQL = f"""
WITH {LINEAR_ATTRIBUTION_CTE},
global_rank AS (SELECT feature, avg(abs(phi)) AS amount FROM attr GROUP BY feature),
risk AS (SELECT patient_id, 1 / (1 + exp(-(any_value(base) + sum(phi)))) AS lab_risk FROM attr GROUP BY patient_id),
sel AS (SELECT a.* FROM attr a JOIN risk r USING (patient_id) WHERE r.lab_risk >= 0.35)
SELECT CAST(NULL AS BIGINT) AS patient_id,
       CAST(row_number() OVER (ORDER BY amount DESC, feature) AS INTEGER) AS rank, feature, amount,
       CAST(NULL AS DOUBLE) AS running
FROM global_rank
UNION ALL
SELECT patient_id, CAST(row_number() OVER (PARTITION BY patient_id ORDER BY abs(phi) DESC, feature) AS INTEGER),
       feature, phi,
       base + sum(phi) OVER (PARTITION BY patient_id ORDER BY abs(phi) DESC, feature ROWS UNBOUNDED PRECEDING)
FROM sel
"""

ORACLES = {
    "score_domains": SCORE_DOMAINS_SQL,
    "fuse_scores": FUSE_SCORES_SQL,
    "dominant_domain": DOMINANT_DOMAIN_SQL,
    "risk_bands": RISK_BANDS_SQL,
    "rank_interventions": RANK_INTERVENTIONS_SQL,
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "brier_score": BRIER_SCORE_SQL,
    "calibration_curve": CALIBRATION_CURVE_SQL,
    "calibration_error": CALIBRATION_ERROR_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "best_threshold": BEST_THRESHOLD_SQL,
    "decision_curve": DECISION_CURVE_SQL,
    "subgroup_fairness": SUBGROUP_FAIRNESS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "weight_ablation": WEIGHT_ABLATION_SQL,
    "paired_ttest": PAIRED_TTEST_SQL,
    "model_scorecard": MODEL_SCORECARD_SQL,
    "roc_curve": ROC_CURVE_SQL,
    "operating_point": OPERATING_POINT_SQL,
    "cohort_profile": COHORT_PROFILE_SQL,
    "prepare_training_cohort": PREPARE_TRAINING_COHORT_SQL,
    "harmonize_survey": HARMONIZE_SURVEY_SQL,
    "pool_cohorts": POOL_COHORTS_SQL,
    "lab_features": LAB_FEATURES_SQL,
    "physical_features": PHYSICAL_FEATURES_SQL,
    "demographic_features": DEMOGRAPHIC_FEATURES_SQL,
    "standardize": STANDARDIZE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "assign_folds": ASSIGN_FOLDS_SQL,
    "linear_attribution": LINEAR_ATTRIBUTION_SQL,
    "attribution_summary": ATTRIBUTION_SUMMARY_SQL,
}
