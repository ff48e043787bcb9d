"""Training, scoring and storing the three domain models and the stacker.

A shared feature table holds every domain's features (their names do not
collide), so one cached table serves all fits. Logistic domain models
compile back to column expressions; boosted models score in Arrow batches.
"""

from __future__ import annotations

import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.functions.features import DOMAIN_FEATURES, domain_feature_columns
from glyco.operators import training
from glyco.operators.boosting import CELL_BINS, boosted_probability, counted_cells, fit_boosted_together
from glyco.operators.training import LogisticFit, Scaler
from glyco.operators.tree_ensemble import BoostedPreset, TreeEnsemble
from glyco.session import ship_library
from glyco.sources.model_table import DOMAINS

STACK_INPUTS = ["lab_risk", "physical_risk", "demographic_risk"]

# Raw-column domains of the clinical-utility study (inputs per domain).
RAW_DOMAIN_INPUTS = {"lab": ["glucose", "insulin"], "physical": ["bmi", "blood_pressure"],
                     "demographic": ["age"]}


def feature_table(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the features of all three domains."""
    cols = []
    for d in DOMAINS:
        cols += domain_feature_columns(d)
    return df.select(*keep, *cols)


@dataclass
class DomainModel:
    """A fitted domain model: logistic (column expression) or boosted."""

    domain: str
    names: list[str]
    logistic: LogisticFit | None = None
    boosted: TreeEnsemble | None = None

    def kind(self) -> str:
        return "logistic" if self.logistic is not None else "boosted"


def fit_domains(features: DataFrame, label: str, c: float = 1.0) -> dict[str, DomainModel]:
    """Fit a logistic model per domain, side by side."""
    def fit(domain: str) -> DomainModel:
        names = DOMAIN_FEATURES[domain]
        return DomainModel(domain, names, logistic=training.fit_logistic(features, names, label, c=c))

    with ThreadPoolExecutor(max_workers=3) as pool:
        return dict(zip(DOMAINS, pool.map(fit, DOMAINS)))


def fit_boosted_domains(features: DataFrame, label: str, presets: dict[str, BoostedPreset],
                        names: dict[str, list[str]] | None = None,
                        bins: dict[str, dict[str, int]] | None = None) -> dict[str, DomainModel]:
    """Fit a boosted model per domain of ``presets``; ``names`` and ``bins`` replace the usual inputs."""
    names, bins = names or DOMAIN_FEATURES, {d: (bins or CELL_BINS)[d] for d in presets}
    inputs = list(dict.fromkeys(n for d in presets for n in [*names[d], *bins[d]]))
    table = features.select(F.lit(0).alias("fold"), F.col(label).cast("int").alias(label),
                            *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in inputs])
    wanted = [(d, p, -1) for d, p in presets.items()]
    fits = fit_boosted_together(table, counted_cells(table, label, bins, names), wanted, names)
    return {d: DomainModel(d, list(m.names), boosted=m) for (d, _, _), (m, _) in zip(wanted, fits)}


def score_with(df: DataFrame, models: dict[str, DomainModel]) -> DataFrame:
    """Add lab_risk (unrounded), physical_risk and demographic_risk (4 places)."""
    if any(m.boosted is not None for m in models.values()):
        ship_library(df.sparkSession)
    out = df
    for d, m in models.items():
        col = f"{d}_risk"
        if m.logistic is not None:
            out = out.withColumn(col, m.logistic.probability())
        else:
            out = out.withColumn(col, boosted_probability(m.boosted))
        if d != "lab":
            out = out.withColumn(col, F.round(col, 4))
    return out


def fit_stacker(scored: DataFrame, label: str, inputs: list[str] | None = None,
                c: float = 1.0) -> LogisticFit:
    """Class-balanced logistic stacker on unscaled domain scores."""
    return training.fit_logistic(scored, inputs or STACK_INPUTS, label, c=c, standardize=False)


def stack_columns(stacker: LogisticFit) -> dict[str, Column]:
    p = stacker.probability()
    return {"stack_margin": stacker.margin(), "final_risk": F.round(p, 4),
            "final_prediction": F.when(p >= 0.5, 1).otherwise(0)}


# --- model store -------------------------------------------------------------

MODEL = "version STRING, saved DOUBLE, domain STRING, "
TERMS = MODEL + "kind STRING, term STRING, position INT, coefficient DOUBLE, mean DOUBLE, scale DOUBLE"
TREES = MODEL + "tree INT, features ARRAY<BIGINT>, thresholds ARRAY<DOUBLE>, leaves ARRAY<DOUBLE>, covers ARRAY<DOUBLE>"


def save_models(spark: SparkSession, models: dict[str, DomainModel], path: str) -> None:
    """Add models to a store as one version. No patient rows are kept.

    A store is two small Parquet tables, ``trees`` and ``terms``, that only grow.
    ``terms`` is written last, so a version found there is complete.
    """
    terms, trees, version = [], [], (uuid.uuid4().hex, time.time())
    for d, m in models.items():
        if m.logistic is not None:
            scaler = m.logistic.scaler
            for i, (term, coef) in enumerate(m.logistic.terms()):
                own = scaler if scaler and i else None
                terms.append((*version, d, "logistic", term, i, float(coef), own and own.means[term],
                              own and own.scales[term]))
        else:
            terms += [(*version, d, "boosted", n, i, m.boosted.base, None, None) for i, n in enumerate(m.names)]
            trees += [(*version, d, i, *[x[i].tolist() for x in m.boosted.parts()]) for i in range(len(m.boosted.leaves))]
    for name, rows, schema in (("trees", trees, TREES), ("terms", terms, TERMS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(path, name))


def has_models(spark: SparkSession, path: str) -> bool:
    """Whether the latest version in a store has models of all three domains."""
    try:
        return set(load_models(spark, path)) >= set(DOMAINS)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def load_models(spark: SparkSession, path: str) -> dict[str, DomainModel]:
    """The latest version saved by :func:`save_models`."""
    terms = spark.read.schema(TERMS).parquet(os.path.join(path, "terms"))
    version = terms.agg(F.max_by("version", "saved")).first()[0]
    by: dict[str, list] = {}
    for r in terms.where(F.col("version") == version).orderBy("domain", "position").collect():
        by.setdefault(r["domain"], []).append(r)
    trees: dict[str, list] = {}
    for r in spark.read.schema(TREES).parquet(os.path.join(path, "trees")).where(F.col("version") == version) \
            .orderBy("domain", "tree").collect():
        trees.setdefault(r["domain"], []).append(r)
    out = {}
    for d, rows in by.items():
        if rows[0]["kind"] == "boosted":
            names = [r["term"] for r in rows]
            parts = [np.array([t[k] for t in trees[d]]) for k in ("features", "thresholds", "leaves", "covers")]
            out[d] = DomainModel(d, names, boosted=TreeEnsemble(tuple(names), rows[0]["coefficient"], *parts))
            continue
        intercept, *rows = rows
        scaler = Scaler({r["term"]: r["mean"] for r in rows}, {r["term"]: r["scale"] for r in rows}) \
            if any(r["mean"] is not None for r in rows) else None
        fit = LogisticFit(tuple(r["term"] for r in rows), intercept["coefficient"],
                          tuple(r["coefficient"] for r in rows), scaler)
        out[d] = DomainModel(d, list(fit.names), logistic=fit)
    return out
