"""Jobs over the labelled clinic cohort and the survey extracts.

Scoring, fusion, banding and every evaluation metric read the cohort once
and share one scored projection; metrics reduce it with grouped
aggregations to per-cohort tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyco.functions import rules
from glyco.functions.features import DOMAIN_FEATURES, domain_feature_columns
from glyco.operators import attribution, cohort as cohort_ops, metrics, ranking, scoring
from glyco.operators.significance import paired_ttest as ttest
from glyco.plans.common import FIXED_STACKER, cohort, frozen_models
from glyco.session import materialize, new_output_dir
from glyco.sources.tables import read_table

BY = ["cohort"]


def scored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with the three frozen domain scores and fused risks."""
    models = frozen_models(spark, data_dir)
    s = scoring.score_domains(cohort(spark, data_dir), models, keep=["cohort", "outcome", "age"])
    lab, phys, demo = F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk")
    mean_r, _ = scoring.mean_fusion(lab, phys, demo)
    return s.withColumns({"p": mean_r, "weighted": scoring.weighted_fusion(lab, phys, demo)})


# --- scoring and decisions -------------------------------------------------

def score_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen lab, physical and demographic scores per patient."""
    return scoring.score_domains(cohort(spark, data_dir), frozen_models(spark, data_dir))


def fuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, weighted and stacked fusion per patient."""
    return scoring.fuse_scores(score_domains(spark, data_dir), FIXED_STACKER)


def dominant_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant domain per patient under fixed and cohort-mean baselines."""
    return scoring.dominant_domain(score_domains(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of the mean-fused risk under each band scheme, with confidence."""
    s = scored_cohort(spark, data_dir)
    arr = F.array(*[F.struct(F.lit(name).alias("scheme"), rules.risk_band(F.col("p"), name).alias("band"))
                    for name in rules.BAND_SCHEMES])
    return (s.select("patient_id", F.explode(arr).alias("b"),
                     rules.confidence_label(F.col("p")).alias("confidence"))
            .select("patient_id", "b.scheme", "b.band", "confidence"))


INTERVENTION_STEP = 0.1


def rank_interventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains ranked by how much lowering their score lowers fused risk.

    Rounded risks are subtracted as decimals so the 3-place rounding of
    the impact is exact.
    """
    s = scored_cohort(spark, data_dir)
    cols = {"lab": F.col("lab_risk"), "physical": F.col("physical_risk"),
            "demographic": F.col("demographic_risk")}
    base = F.col("p").cast("decimal(12,4)")
    items = []
    for order, d in enumerate(cols):
        lowered = {k: (F.greatest(v - INTERVENTION_STEP, F.lit(0.0)) if k == d else v)
                   for k, v in cols.items()}
        new, _ = scoring.mean_fusion(lowered["lab"], lowered["physical"], lowered["demographic"])
        impact = F.round(base - new.cast("decimal(12,4)"), 3).cast("double")
        items.append(F.struct((-impact).alias("neg"), F.lit(order).alias("o"),
                              F.lit(d).alias("domain"), impact.alias("impact")))
    ranked = F.sort_array(F.array(*items))
    return (s.select("patient_id", F.posexplode(ranked).alias("i", "r"))
            .select("patient_id", (F.col("i") + 1).cast("int").alias("rank"), "r.domain", "r.impact"))


# --- cohort preparation ----------------------------------------------------

def prepare_training_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling cohort, written as a table."""
    out = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    return materialize(out, spark, "prepared_cohort")


def _survey_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in
            ("survey_demographics", "survey_examination", "survey_labs", "survey_questionnaire")]


def harmonized_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.harmonize_survey(*_survey_tables(spark, data_dir))


def harmonize_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonised survey cohort, written as a table with its profile."""
    out = materialize(harmonized_survey(spark, data_dir), spark, "harmonized_survey")
    profile = cohort_ops.cohort_profile(out.withColumn("cohort", F.lit("survey")))
    profile.write.parquet(new_output_dir(spark, "harmonized_survey_profile"))
    return out


def pool_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared internal rows plus the harmonised survey, tagged by source."""
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    return cohort_ops.pool_cohorts(prepared, harmonized_survey(spark, data_dir))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_ops.cohort_profile(cohort(spark, data_dir))


# --- features ---------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str, domain: str) -> DataFrame:
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    return prepared.select("patient_id", *domain_feature_columns(domain))


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "lab")


def physical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "physical")


def demographic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, "demographic")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab features as z-scores (population sd; sd 0 uses scale 1), long form."""
    from glyco.operators.training import fit_scaler
    feats = lab_features(spark, data_dir)
    names = DOMAIN_FEATURES["lab"]
    scaler = fit_scaler(feats, names)
    arr = F.array(*[F.struct(F.lit(n).alias("feature"), scaler.z(n).alias("z")) for n in names])
    return feats.select("patient_id", F.explode(arr).alias("s")).select("patient_id", "s.feature", "s.z")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight N / (classes * n) per outcome value present."""
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir))
    counts = prepared.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))
    # At most a handful of label values: the window spans that tiny table.
    everything = Window.partitionBy()
    return counts.select("outcome", "n", (F.sum("n").over(everything)
                                          / (F.count(F.lit(1)).over(everything) * F.col("n"))).alias("weight"))


# --- evaluation metrics over the mean-fused risk --------------------------

def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(scored_cohort(spark, data_dir), BY, "p", "outcome", [0.35, 0.40, 0.50])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(scored_cohort(spark, data_dir), BY, "p", "outcome", 0.5)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.brier_score(scored_cohort(spark, data_dir), BY, "p", "outcome")


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_curve(scored_cohort(spark, data_dir), BY, "p", "outcome")


def calibration_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_error(scored_cohort(spark, data_dir), BY, "p", "outcome")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(scored_cohort(spark, data_dir), BY, "p", "outcome")


def decision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.decision_curve(scored_cohort(spark, data_dir), BY, "p", "outcome")


def subgroup_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.subgroup_fairness(scored_cohort(spark, data_dir), BY, "p", "outcome")


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.best_threshold(scored_cohort(spark, data_dir), BY, "p", "outcome")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.roc_curve(scored_cohort(spark, data_dir), BY, "p", "outcome")


def operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.operating_point(roc_curve(spark, data_dir), BY, 0.80)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC per cohort for each domain score and two fusions."""
    s = scored_cohort(spark, data_dir)
    long = ranking.long_scores(s, BY, "outcome", {
        "lab": F.col("lab_risk"), "physical": F.col("physical_risk"),
        "demographic": F.col("demographic_risk"), "mean": F.col("p"), "weighted": F.col("weighted")})
    return ranking.roc_auc(long, [*BY, "score"], "value", "outcome")


# Fixed fusion weights (lab, physical, demographic) of each ablation variant.
ABLATION_VARIANTS = {
    "full": (0.5, 0.3, 0.2),
    "lab_only": (1.0, 0.0, 0.0),
    "physical_only": (0.0, 1.0, 0.0),
    "demographic_only": (0.0, 0.0, 1.0),
    "no_lab": (0.0, 0.6, 0.4),
    "no_physical": (0.7, 0.0, 0.3),
    "no_demographic": (0.7, 0.3, 0.0),
}
NEGLIGIBLE_DELTA = 0.005


def _variant_scores(s: DataFrame, keys: list[str]) -> DataFrame:
    lab, phys, demo = F.col("lab_risk"), F.col("physical_risk"), F.col("demographic_risk")
    return ranking.long_scores(s, keys, "outcome", {
        name: lab * w[0] + phys * w[1] + demo * w[2] for name, w in ABLATION_VARIANTS.items()})


def weight_ablation(spark: SparkSession, data_dir: str, internal_only: bool = False) -> DataFrame:
    """AUC of fixed-weight fusion with domains dropped, no refit."""
    scored = scored_cohort(spark, data_dir)
    long = _variant_scores(scored.where("cohort = 'internal'") if internal_only else scored, [])
    aucs = ranking.roc_auc(long, ["score"], "value", "outcome")
    # Seven rows: the full-model AUC is read across them with a window.
    everything = Window.partitionBy()
    full = F.max(F.when(F.col("score") == "full", F.col("auc"))).over(everything)
    delta = F.col("auc") - full
    return aucs.select(F.col("score").alias("variant"), "auc", delta.alias("delta"),
                       (F.abs(delta) <= NEGLIGIBLE_DELTA).alias("negligible"))


FOLDS = 5


def paired_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold AUC of each ablation variant against the full fusion."""
    s = scored_cohort(spark, data_dir).withColumn("fold", F.pmod(F.col("patient_id"), F.lit(FOLDS)))
    long = _variant_scores(s, ["fold"])
    aucs = ranking.roc_auc(long, ["fold", "score"], "value", "outcome")
    full = aucs.filter(F.col("score") == "full").select("fold", F.col("auc").alias("full_auc"))
    diffs = (aucs.filter(F.col("score") != "full").join(full, "fold", "inner")
             .select(F.col("score").alias("variant"), "fold", (F.col("auc") - F.col("full_auc")).alias("d")))
    return ttest(diffs, ["variant"], "d", FOLDS)


GRADE_CUTS = [(0.82, "A"), (0.78, "B"), (0.72, "C"), (0.65, "D")]


def grade(auc: F.Column) -> F.Column:
    expr = F.when(auc.isNull(), F.lit(None).cast("string"))
    for cut, g in GRADE_CUTS:
        expr = expr.when(auc >= cut, g)
    return expr.otherwise("F")


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, Brier score, calibration error and grade per model."""
    s = scored_cohort(spark, data_dir)
    long = ranking.long_scores(s, [], "outcome", {
        "lab": F.col("lab_risk"), "physical": F.col("physical_risk"),
        "demographic": F.col("demographic_risk"), "ensemble": F.col("p")})
    by = ["score"]
    auc = ranking.roc_auc(long, by, "value", "outcome").select("score", "auc")
    brier = metrics.brier_score(long, by, "value", "outcome").select("score", "brier")
    ece = metrics.calibration_error(long, by, "value", "outcome").select("score", "ece")
    return (auc.join(brier, "score", "full").join(ece, "score", "full")
            .select(F.col("score").alias("model"), "auc", "brier", "ece", grade(F.col("auc")).alias("grade")))


# --- attribution -------------------------------------------------------------

def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of the frozen lab model per patient and input."""
    model = frozen_models(spark, data_dir)["lab"]
    return attribution.linear_attribution(cohort(spark, data_dir), model)


ATTRIBUTION_RISK_CUT = 0.35


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global feature ranking and breakdowns for patients with lab risk >= 0.35."""
    attr = linear_attribution(spark, data_dir)
    selected = score_domains(spark, data_dir).filter(F.col("lab_risk") >= ATTRIBUTION_RISK_CUT)
    return attribution.attribution_summary(attr, selected)


# --- splits and resampling --------------------------------------------------

SPLIT_SEED = 42
TEST_FRACTION = 0.3


def holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION,
                  seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded stratified train/test split of the prepared cohort."""
    from glyco.operators.splits import holdout_split as split
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir)).select("patient_id", "outcome")
    return split(prepared, "patient_id", "outcome", test_fraction, seed).select("patient_id", "outcome", "split")


def assign_folds(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded stratified five-fold assignment of the prepared cohort."""
    from glyco.operators.splits import assign_folds as folds
    prepared = cohort_ops.prepare_training_cohort(cohort(spark, data_dir)).select("patient_id", "outcome")
    return folds(prepared, "patient_id", "outcome", FOLDS, seed).select("patient_id", "outcome", "fold")


BOOTSTRAP_REPLICATES = 1000
BOOTSTRAP_SEED = 42


def bootstrap_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile bootstrap 95% interval of the fused-risk AUC per cohort."""
    from glyco.operators.bootstrap import bootstrap_auc as boot
    return boot(scored_cohort(spark, data_dir), BY, "p", "outcome", BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)


def bootstrap_auc_bca(spark: SparkSession, data_dir: str) -> DataFrame:
    """BCa bootstrap 95% interval of the fused-risk AUC per cohort."""
    from glyco.operators.bootstrap import bootstrap_auc_bca as bca
    scored = scored_cohort(spark, data_dir).select("cohort", "p", "outcome")
    return bca(scored, BY, "p", "outcome", BOOTSTRAP_REPLICATES, BOOTSTRAP_SEED)
