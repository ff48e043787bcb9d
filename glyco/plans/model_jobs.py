"""Model fitting jobs: logistic and boosted domain models, model search,
the stacker, Platt calibration, the model store and model attributions.

Every fit and search reads the whole prepared cohort.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.functions.features import DOMAIN_FEATURES
from glyco.operators import cohort as cohort_ops
from glyco.operators import domain_models as dm
from glyco.operators import explain, ranking, splits, training
from glyco.operators.boosting import boosted_probability
from glyco.operators.model_search import PENALTIES, Search, search_models
from glyco.operators.tree_ensemble import BoostedPreset
from glyco.plans.common import cohort, frozen_models
from glyco.session import materialize, new_output_dir
from glyco.sources.model_table import DOMAINS

LABEL = "outcome"
SEED = 42

# Logistic C grid per domain for the standalone logistic fits.
LOGISTIC_C = PENALTIES | {"physical": (0.01, 0.1, 1.0, 10.0)}

# Settings of the standalone boosted fits.
BOOSTED = {"lab": BoostedPreset(200, 0.1, 3), "physical": BoostedPreset(300, 0.05, 4, 0.8, balanced=True),
           "demographic": BoostedPreset(200, 0.05, 2)}


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared cohort with all domain features, cached for repeated fits."""
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    return dm.feature_table(prepared, ["patient_id", "cohort", LABEL]).cache()


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic models per domain and C, on standardised
    features; every model is saved with its scaler statistics."""
    feats = prepared_features(spark, data_dir)
    jobs = [(d, c) for d in DOMAINS for c in LOGISTIC_C[d]]
    with ThreadPoolExecutor(max_workers=4) as pool:
        fits = list(pool.map(lambda job: training.fit_logistic(feats, DOMAIN_FEATURES[job[0]], LABEL, c=job[1]),
                             jobs))
    store = new_output_dir(spark, "logistic_models")
    rows = []
    for (d, c), fit in zip(jobs, fits):
        dm.save_models(spark, {d: dm.DomainModel(d, DOMAIN_FEATURES[d], logistic=fit)},
                       os.path.join(store, f"{d}_c{c}"))
        rows += [(d, float(c), term, float(coef)) for term, coef in fit.terms()]
    feats.unpersist()
    return spark.createDataFrame(rows, "domain STRING, c DOUBLE, term STRING, coefficient DOUBLE")


def frozen_scores_on_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    from glyco.operators.scoring import score_domains
    return score_domains(prepared, frozen_models(spark, data_dir), keep=[LABEL]).cache()


def fit_stacker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced logistic stacker (C = 1) on the frozen domain scores."""
    scored = frozen_scores_on_prepared(spark, data_dir)
    fit = dm.fit_stacker(scored, LABEL)
    scored.unpersist()
    names = {"lab_risk": "lab", "physical_risk": "physical", "demographic_risk": "demographic"}
    return spark.createDataFrame([(names.get(t, t), float(c)) for t, c in fit.terms()],
                                 "term STRING, coefficient DOUBLE")


def platt_calibrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt scaling of the stacker margin with smoothed targets."""
    scored = frozen_scores_on_prepared(spark, data_dir)
    fit = dm.fit_stacker(scored, LABEL)
    with_margin = scored.withColumn("f", fit.margin())
    a, b = training.fit_platt(with_margin, "f", LABEL)
    out = materialize(with_margin.select(
        "patient_id", F.lit(a).alias("a"), F.lit(b).alias("b"),
        (1.0 / (1.0 + F.exp(F.lit(a) * F.col("f") + F.lit(b)))).alias("calibrated")), spark, "platt_calibrated")
    scored.unpersist()
    return out


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted logistic model (C = 1) on the eight standardised raw
    predictors, ranked by signed coefficient."""
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    fit = training.fit_logistic(prepared, cohort_ops.PREDICTORS, LABEL, c=1.0, balanced=False)
    ranked = sorted(zip(fit.names, fit.coefficients), key=lambda t: -t[1])
    return spark.createDataFrame([(i + 1, n, float(c)) for i, (n, c) in enumerate(ranked)],
                                 "rank INT, feature STRING, coefficient DOUBLE")


def _holdout(feats: DataFrame, fraction: float = 0.2) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(cached split, train rows, test rows); the caller releases the split."""
    split = splits.holdout_split(feats, "patient_id", LABEL, fraction, SEED).cache()
    return split, split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _auc(df: DataFrame, score: str, by: list[str] | None = None) -> DataFrame:
    return ranking.roc_auc(df, by or [], score, LABEL)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted domain models on an 80/20 split: settings and AUCs."""
    feats = prepared_features(spark, data_dir)
    split, train, test = _holdout(feats)
    rows = []
    for d, m in dm.fit_boosted_domains(train, LABEL, BOOSTED).items():
        p = BOOSTED[d]
        aucs = [_auc(rows_.withColumn("p", boosted_probability(m.boosted)), "p").first()["auc"] for rows_ in (train, test)]
        rows.append((d, p.trees, p.rate, p.depth, p.subsample, p.balanced, *aucs))
    split.unpersist()
    feats.unpersist()
    return spark.createDataFrame(rows, "domain STRING, trees INT, rate DOUBLE, depth INT, subsample DOUBLE, "
                                       "balanced BOOLEAN, train_auc DOUBLE, test_auc DOUBLE")


def _search_prepared(spark: SparkSession, data_dir: str) -> Search:
    """Search on the prepared cohort; the refitted winners are stored."""
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    found = search_models(dm.feature_table(prepared, ["patient_id", LABEL]), "patient_id", LABEL)
    dm.save_models(spark, found.models, new_output_dir(spark, "selected_models"))
    return found


def select_model_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of every candidate of every domain in each of five folds.

    The best candidate of each domain is marked, refitted on all rows and stored.
    """
    found = _search_prepared(spark, data_dir)
    rows = [(*c.settings(), k, auc, c is found.winners[c.domain]) for c, aucs in found.aucs.items()
            for k, auc in enumerate(aucs)]
    return spark.createDataFrame(rows, "domain STRING, family STRING, c DOUBLE, trees INT, rate DOUBLE, depth INT, "
                                       "subsample DOUBLE, fold INT, auc DOUBLE, selected BOOLEAN")


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of each domain by mean AUC over five folds, best first.

    The best one is refitted on all rows and stored.
    """
    found = _search_prepared(spark, data_dir)
    rows = []
    for c, aucs in found.aucs.items():
        known = [a for a in aucs if a is not None]
        rows.append((*c.settings(), sum(known) / len(known) if known else None, len(known), c is found.winners[c.domain]))
    rows.sort(key=lambda r: (DOMAINS.index(r[0]), not r[-1], -(r[7] or 0)))
    return spark.createDataFrame(rows, "domain STRING, family STRING, c DOUBLE, trees INT, rate DOUBLE, depth INT, "
                                       "subsample DOUBLE, mean_auc DOUBLE, folds INT, selected BOOLEAN")


def train_domain_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the three domain models on the pooled cohort (internal plus
    survey), store them, and check AUC on the whole 20% holdout."""
    from glyco.plans.cohort_jobs import harmonized_survey
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    pooled = cohort_ops.pool_cohorts(prepared, harmonized_survey(spark, data_dir))
    pooled = pooled.withColumn("patient_id", F.xxhash64("source", "patient_id"))
    feats = dm.feature_table(pooled, ["patient_id", "source", LABEL]).cache()
    split, train, test = _holdout(feats)
    models = search_models(train, "patient_id", LABEL).models
    store = new_output_dir(spark, "domain_models")
    dm.save_models(spark, models, store)
    scored = dm.score_with(test, models)
    long = ranking.long_scores(scored, [], LABEL, {d: F.col(f"{d}_risk") for d in DOMAINS})
    aucs = {r["score"]: r["auc"] for r in ranking.roc_auc(long, ["score"], "value", LABEL).collect()}
    n_train, n_test = train.count(), test.count()
    split.unpersist()
    feats.unpersist()
    return spark.createDataFrame(
        [(d, models[d].kind(), n_train, n_test, aucs.get(d), store) for d in DOMAINS],
        "domain STRING, kind STRING, train_rows BIGINT, test_rows BIGINT, test_auc DOUBLE, store STRING")


def train_and_score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train domains and the stacker on the cohort, score every patient,
    attach decisions and write the scored cohort."""
    feats = prepared_features(spark, data_dir)
    models = search_models(feats, "patient_id", LABEL).models
    scored = dm.score_with(feats, models).cache()
    stacker = dm.fit_stacker(scored, LABEL)
    from glyco.operators.scoring import dominant_columns
    dominant, _ = dominant_columns(F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk"))
    cols = dm.stack_columns(stacker)
    out = scored.select(
        "patient_id", "cohort", LABEL, cols["final_risk"].alias("final_risk"),
        cols["final_prediction"].alias("final_prediction"), dominant.alias("dominant_agent"),
        F.struct(F.col("lab_risk").alias("lab"), F.col("physical_risk").alias("physical"),
                 F.col("demographic_risk").alias("demographic")).alias("agent_risks"))
    written = materialize(out, spark, "scored_cohort")
    scored.unpersist()
    feats.unpersist()
    return written


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save fitted logistic and boosted domain models, reload them, and
    compare every patient's scores before and after.

    Both sets of scores are computed on the same rows in one pass (the
    reloaded models score the rows the saved ones already scored), so the
    comparison needs no join on the patient key.
    """
    feats = prepared_features(spark, data_dir)
    result = []
    for kind in ("logistic", "boosted"):
        models = dm.fit_domains(feats, LABEL) if kind == "logistic" else dm.fit_boosted_domains(feats, LABEL, BOOSTED)
        store = new_output_dir(spark, f"roundtrip_{kind}")
        dm.save_models(spark, models, store)
        loaded = dm.load_models(spark, store)
        inputs = list(dict.fromkeys(n for m in models.values() for n in m.names))
        before = dm.score_with(feats.select("patient_id", *inputs), models).withColumnsRenamed(
            {f"{d}_risk": f"b_{d}" for d in DOMAINS})
        both = dm.score_with(before, loaded)
        diffs = both.agg(*[F.max(F.abs(F.col(f"b_{d}") - F.col(f"{d}_risk"))).alias(d) for d in DOMAINS],
                         F.count(F.lit(1)).alias("n")).first()
        for d in DOMAINS:
            result.append((kind, d, int(diffs["n"]), float(diffs[d]), float(diffs[d]) == 0.0))
    feats.unpersist()
    return spark.createDataFrame(result, "kind STRING, domain STRING, rows BIGINT, max_abs_diff DOUBLE, "
                                         "equal BOOLEAN")


def tree_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent tree Shapley values (log-odds) of boosted domain
    models for every prepared patient and feature. The attributions are
    written once (the Python step is the costly one) and the cached
    features released."""
    feats = prepared_features(spark, data_dir)
    models = dm.fit_boosted_domains(feats, LABEL, BOOSTED)
    parts = [explain.tree_attribution(feats, "patient_id", models[d].boosted, d) for d in DOMAINS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    written = materialize(out, spark, "tree_attributions")
    feats.unpersist()
    return written


# Raw inputs of each frozen domain model, explained against a background.
BACKGROUND_CENTRES = 50


def model_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-agnostic Shapley values of each frozen domain model's
    probability against 50 k-means centres of the cohort's inputs."""
    import numpy as np
    models = frozen_models(spark, data_dir)
    data = cohort(spark, data_dir)
    parts = []
    for d in DOMAINS:
        m = models[d]
        names = [t for t, _ in m.weights]
        w = np.array([wt for _, wt in m.weights])
        b0 = m.intercept

        def predict(x: np.ndarray, w=w, b0=b0) -> np.ndarray:
            return 1.0 / (1.0 + np.exp(-(b0 + x @ w)))

        bg = explain.kmeans_background(data, names, BACKGROUND_CENTRES, SEED)
        parts.append(explain.model_attribution(data, "patient_id", names, bg, predict, d))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
