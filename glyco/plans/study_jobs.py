"""Evaluation studies: holdout evaluation, fold stability, refit ablation,
transfer to the survey cohort, clinical utility and the metrics summary.

Each study trains on whole tables with MLlib, scores once into a cached
score table and reduces it with the metric operators. Results are long
(metric, value) tables or small per-variant tables. A study releases the
tables it cached when it finishes (a lazy result is written under the work
folder first), so a session that runs many studies does not keep their
intermediate tables in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.operators import cohort as cohort_ops
from glyco.operators import domain_models as dm
from glyco.operators import metrics, ranking, splits, training
from glyco.operators.bootstrap import bootstrap_auc
from glyco.operators.model_search import search_models
from glyco.operators.significance import paired_ttest
from glyco.operators.tree_ensemble import BoostedPreset
from glyco.plans.common import cohort
from glyco.session import materialize
from glyco.sources.model_table import DOMAINS

LABEL = "outcome"
SEED = 42
FOLDS = 5
STUDY_REPLICATES = 1000


Keep = Callable[[DataFrame], DataFrame]


@contextmanager
def _study_cache() -> Iterator[Keep]:
    """``keep(df)`` caches ``df`` for the study; all are released on exit."""
    frames: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        frames.append(df.cache())
        return df

    try:
        yield keep
    finally:
        for f in frames:
            f.unpersist()


def _long(spark: SparkSession, rows: list[tuple[str, str, float | None]]) -> DataFrame:
    return spark.createDataFrame([(s, m, None if v is None else float(v)) for s, m, v in rows],
                                 "section STRING, metric STRING, value DOUBLE")


def _prepared_features(spark: SparkSession, data_dir: str, keep: Keep, internal_only: bool = False) -> DataFrame:
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    if internal_only:
        prepared = prepared.filter(F.col("cohort") == "internal")
    return keep(dm.feature_table(prepared, ["patient_id", "cohort", LABEL]))


def _train_stack(train: DataFrame) -> tuple[dict, training.LogisticFit]:
    found = search_models(train, "patient_id", LABEL)
    # Written first: the stacker reads its rows many times.
    return found.models, dm.fit_stacker(materialize(found.held_out, train.sparkSession, "held_out_scores"), LABEL)


def _score_stack(df: DataFrame, models: dict, stacker: training.LogisticFit) -> DataFrame:
    scored = dm.score_with(df, models)
    return scored.withColumn("p", stacker.probability())


def _metric_rows(section: str, scored: DataFrame, score: str = "p", threshold: float = 0.5) -> list:
    cm = {r["class"]: r for r in metrics.classification_metrics(scored, [], score, LABEL, threshold).collect()}
    auc = ranking.roc_auc(scored, [], score, LABEL).first()
    brier = metrics.brier_score(scored, [], score, LABEL).first()
    ece = metrics.calibration_error(scored, [], score, LABEL).first()
    rows = [(section, "rows", brier["n"]), (section, "accuracy", cm["1"]["accuracy"])]
    for cls in ("0", "1", "macro", "weighted"):
        for m in ("precision", "recall", "f1"):
            rows.append((section, f"{m}_{cls}", cm[cls][m]))
    rows += [(section, "auc", auc["auc"] if auc else None), (section, "brier", brier["brier"]),
             (section, "ece", ece["ece"])]
    return rows


def holdout_evaluation(spark: SparkSession, data_dir: str, internal_only: bool = False) -> DataFrame:
    """70/30 split; train domains and stacker on 70%, report classification
    metrics, AUC and a bootstrap interval on the 30% holdout."""
    with _study_cache() as keep:
        feats = _prepared_features(spark, data_dir, keep, internal_only)
        split = keep(splits.holdout_split(feats, "patient_id", LABEL, 0.3, SEED))
        models, stacker = _train_stack(split.filter(F.col("split") == "train"))
        test = keep(_score_stack(split.filter(F.col("split") == "test"), models, stacker))
        rows = _metric_rows("holdout", test)
        ci = bootstrap_auc(test, [], "p", LABEL, STUDY_REPLICATES, SEED).first()
        rows += [("holdout", "auc_lower", ci["lower"]), ("holdout", "auc_upper", ci["upper"])]
    return _long(spark, rows)


def _fold_scores(feats: DataFrame, folds: int) -> DataFrame:
    """Out-of-fold domain and stacked scores for every row."""
    def one_fold(k: int) -> DataFrame:
        train = feats.filter(F.col("fold") != k)
        test = feats.filter(F.col("fold") == k)
        models, stacker = _train_stack(train)
        return _score_stack(test, models, stacker).select(
            "patient_id", "fold", LABEL, "lab_risk", "physical_risk", "demographic_risk", "p")

    # One after another: a search fills the cluster by itself, and the broadcasts
    # of a second one would wait behind its fits until they time out.
    parts = list(map(one_fold, range(folds)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cv_stability(spark: SparkSession, data_dir: str, internal_only: bool = False) -> DataFrame:
    """Refit per fold; AUC per fold for the stack and each domain, with the
    mean and population sd across folds."""
    with _study_cache() as keep:
        feats = keep(splits.assign_folds(_prepared_features(spark, data_dir, keep, internal_only), "patient_id", LABEL,
                                         FOLDS, SEED))
        scored = keep(_fold_scores(feats, FOLDS))
        long = ranking.long_scores(scored, ["fold"], LABEL, {
            "stack": F.col("p"), "lab": F.col("lab_risk"), "physical": F.col("physical_risk"),
            "demographic": F.col("demographic_risk")})
        aucs = ranking.roc_auc(long, ["fold", "score"], "value", LABEL)
        summary = aucs.groupBy("score").agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("sd_auc"))
        return materialize(aucs.join(summary, "score").select(
            F.col("score").alias("model"), F.col("fold").cast("int"), "auc", "mean_auc", "sd_auc"),
            spark, "cv_stability")


SUBSETS = {
    "lab": ("lab",), "physical": ("physical",), "demographic": ("demographic",),
    "lab+physical": ("lab", "physical"), "lab+demographic": ("lab", "demographic"),
    "physical+demographic": ("physical", "demographic"),
    "full": ("lab", "physical", "demographic"),
}


def refit_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each non-empty domain subset: zero the other scores, refit the
    stacker per fold, and report AUC, Brier, calibration error and a paired
    t-test of the per-fold AUC against the full stack."""
    with _study_cache() as keep:
        feats = keep(splits.assign_folds(_prepared_features(spark, data_dir, keep), "patient_id", LABEL,
                                         FOLDS, SEED))

        def one_fold(k: int) -> list[DataFrame]:
            train = feats.filter(F.col("fold") != k)
            test = feats.filter(F.col("fold") == k)
            found = search_models(train, "patient_id", LABEL)
            tr = keep(found.held_out)
            te = keep(dm.score_with(test, found.models))
            tr.count()  # scored once, not once for each stacker

            def one_subset(name: str) -> DataFrame:
                zeroed = {f"{d}_risk": (F.col(f"{d}_risk") if d in SUBSETS[name] else F.lit(0.0)) for d in DOMAINS}
                stacker = dm.fit_stacker(tr.withColumns(zeroed), LABEL)
                return te.withColumns(zeroed).select(
                    F.lit(name).alias("subset"), F.lit(k).alias("fold"), LABEL,
                    stacker.probability().alias("p"))

            with ThreadPoolExecutor(max_workers=4) as pool:
                return list(pool.map(one_subset, SUBSETS))

        # One search at a time, as in _fold_scores.
        per_fold = [df for dfs in map(one_fold, range(FOLDS)) for df in dfs]
        scored = per_fold[0]
        for p in per_fold[1:]:
            scored = scored.unionByName(p)
        scored = keep(scored)
        aucs = ranking.roc_auc(scored, ["subset", "fold"], "p", LABEL)
        full = aucs.filter(F.col("subset") == "full").select("fold", F.col("auc").alias("full_auc"))
        diffs = aucs.join(full, "fold").select("subset", (F.col("auc") - F.col("full_auc")).alias("d"))
        tests = paired_ttest(diffs, ["subset"], "d", FOLDS)
        summary = aucs.groupBy("subset").agg(F.avg("auc").alias("mean_auc"))
        brier = metrics.brier_score(scored, ["subset"], "p", LABEL).select("subset", "brier")
        ece = metrics.calibration_error(scored, ["subset"], "p", LABEL).select("subset", "ece")
        return materialize(summary.join(brier, "subset").join(ece, "subset").join(tests, "subset")
                           .select("subset", "mean_auc", "brier", "ece", "mean_diff", "t", "p", "marker"),
                           spark, "refit_ablation")


FUSION = {"lab": 0.5, "physical": 0.3, "demographic": 0.2}


def transfer_rows(spark: SparkSession, data_dir: str) -> list[tuple]:
    """Train on the internal training split (weighted fusion), tune the F1
    threshold on the internal holdout, then evaluate holdout and survey
    cohorts at 0.5 and at that threshold."""
    from glyco.plans.cohort_jobs import harmonized_survey
    with _study_cache() as keep:
        feats = _prepared_features(spark, data_dir, keep, internal_only=True)
        split = keep(splits.holdout_split(feats, "patient_id", LABEL, 0.2, SEED))
        models = search_models(split.filter(F.col("split") == "train"), "patient_id", LABEL).models
        fused = sum(F.col(f"{d}_risk") * w for d, w in FUSION.items())
        holdout = keep(dm.score_with(split.filter(F.col("split") == "test"), models).withColumn("p", fused))
        survey = harmonized_survey(spark, data_dir).withColumnRenamed("seqn", "patient_id")
        external = keep(dm.score_with(dm.feature_table(survey, ["patient_id", LABEL]), models)
                        .withColumn("p", fused))
        tuned = metrics.best_threshold(holdout, [], "p", LABEL, fallback=0.10).first()["threshold"]
        rows = []
        for name, data in (("internal_holdout", holdout), ("external", external)):
            auc = ranking.roc_auc(data, [], "p", LABEL).first()["auc"]
            brier = metrics.brier_score(data, [], "p", LABEL).first()["brier"]
            for tag, t in (("t0.50", 0.5), ("tuned", tuned)):
                c = metrics.confusion_counts(data, [], "p", LABEL, [t]).first()
                cm = {r["class"]: r for r in metrics.classification_metrics(data, [], "p", LABEL, t).collect()}
                rows.append((name, tag, float(t), c["tn"], c["fp"], c["fn"], c["tp"], cm["1"]["accuracy"],
                             cm["1"]["precision"], cm["1"]["recall"], cm["1"]["f1"], cm["macro"]["f1"],
                             auc, brier))
    return rows


TRANSFER_SCHEMA = ("dataset STRING, threshold_tag STRING, threshold DOUBLE, tn BIGINT, fp BIGINT, fn BIGINT, "
                   "tp BIGINT, accuracy DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE, macro_f1 DOUBLE, "
                   "auc DOUBLE, brier DOUBLE")


def transfer_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.createDataFrame(transfer_rows(spark, data_dir), TRANSFER_SCHEMA)


RAW_PRESET = BoostedPreset(300, 0.05, 6)
# Bins of the raw inputs; with few inputs they can be fine.
RAW_BINS = {"lab": {"glucose": 256, "insulin": 128}, "physical": {"bmi": 256, "blood_pressure": 128},
            "demographic": {"age": 128}}


def clinical_utility_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the survey respondents 70/30, train raw-column boosted domains,
    stack and Platt-calibrate on the training rows, and report the decision
    curve of the calibrated risk on the holdout."""
    from glyco.plans.cohort_jobs import harmonized_survey
    with _study_cache() as keep:
        split = keep(splits.grouped_holdout(harmonized_survey(spark, data_dir), "seqn", LABEL, 0.3, SEED))
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
        presets = {d: RAW_PRESET for d in DOMAINS}
        models = dm.fit_boosted_domains(train, LABEL, presets, dm.RAW_DOMAIN_INPUTS, RAW_BINS)
        tr = keep(dm.score_with(train, models))
        stacker = dm.fit_stacker(tr, LABEL)
        a, b = training.fit_platt(tr.withColumn("f", stacker.margin()), "f", LABEL)
        te = dm.score_with(test, models).withColumn("f", stacker.margin()).withColumn(
            "p", 1.0 / (1.0 + F.exp(F.lit(a) * F.col("f") + F.lit(b))))
        return materialize(metrics.decision_curve(te, [], "p", LABEL), spark, "clinical_utility")


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded metrics in four sections: internal, cross-validation,
    ablation and external. The first three cover internal patients only."""
    rows = [r for r in holdout_evaluation(spark, data_dir, internal_only=True).collect()]
    out = [("internal", r["metric"], r["value"]) for r in rows]
    for r in cv_stability(spark, data_dir, internal_only=True).select("model", "mean_auc", "sd_auc").distinct().collect():
        out += [("cross_validation", f"{r['model']}_auc_mean", r["mean_auc"]),
                ("cross_validation", f"{r['model']}_auc_sd", r["sd_auc"])]
    from glyco.plans.cohort_jobs import weight_ablation
    for r in weight_ablation(spark, data_dir, internal_only=True).collect():
        out += [("ablation", f"{r['variant']}_auc", r["auc"]), ("ablation", f"{r['variant']}_delta", r["delta"])]
    for r in transfer_rows(spark, data_dir):
        if r[0] == "external":
            out += [("external", f"{r[1]}_accuracy", r[7]), ("external", f"{r[1]}_f1", r[10]),
                    ("external", "auc", r[12]), ("external", "brier", r[13])]
    return _long(spark, out).dropDuplicates(["section", "metric"]).withColumn("value", F.round("value", 4))
