"""Model fitting on Spark: scalers, class weights, logistic models, stackers
and Platt calibration.

Every fit is a distributed MLlib optimisation over a cached feature table;
only model parameters and scalar statistics reach the driver.

Logistic parity with the usual C-weighted objective: features are
standardised with population statistics of the training rows (sd 0 uses
scale 1), MLlib's own standardisation is off, and ``regParam = 1/(C*W)``
with W the sum of row weights. Then MLlib minimises
``sum(w * logloss)/W + ||beta||^2/(2*C*W)``, whose optimum is the optimum of
``sum(w * logloss) + ||beta||^2/(2C)`` with an unpenalised intercept.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions.numeric import sigmoid

FEATURES_VEC = "_features"


@dataclass(frozen=True)
class Scaler:
    """Column means and population standard deviations of training rows."""

    means: dict[str, float]
    scales: dict[str, float]

    def z(self, name: str, column: Column | None = None) -> Column:
        x = (column if column is not None else F.col(name)).cast("double")
        return (x - F.lit(self.means[name])) / F.lit(self.scales[name])

    def transform(self, df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
        return df.select(*keep, *[self.z(n).alias(n) for n in names])


def fit_scaler(df: DataFrame, names: list[str]) -> Scaler:
    """Population mean and sd per column (one aggregation); sd 0 -> 1."""
    aggs = []
    for n in names:
        aggs += [F.avg(n).alias(f"m_{n}"), F.stddev_pop(n).alias(f"s_{n}")]
    row = df.agg(*aggs).first()
    means, scales = {}, {}
    for n in names:
        m, s = row[f"m_{n}"], row[f"s_{n}"]
        means[n] = float(m) if m is not None else 0.0
        scales[n] = float(s) if s is not None and s > 0 and math.isfinite(s) else 1.0
    return Scaler(means, scales)


def balanced_weights(df: DataFrame, label: str) -> dict[int, float]:
    """N / (classes * class count) per label value, from one grouped count."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    return {k: total / (len(counts) * v) for k, v in counts.items()}


def weight_column(weights: dict[int, float], label: str) -> Column:
    expr = None
    for k, w in weights.items():
        expr = F.when(F.col(label) == k, F.lit(w)) if expr is None else expr.when(F.col(label) == k, F.lit(w))
    return expr.otherwise(F.lit(0.0))


@dataclass(frozen=True)
class LogisticFit:
    """A fitted logistic model on (optionally) standardised inputs."""

    names: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    scaler: Scaler | None = None

    def margin(self, inputs: dict[str, Column] | None = None) -> Column:
        inputs = inputs or {}
        expr = F.lit(self.intercept)
        for n, b in zip(self.names, self.coefficients):
            x = inputs.get(n, F.col(n)).cast("double")
            if self.scaler is not None:
                x = self.scaler.z(n, x)
            expr = expr + F.lit(b) * x
        return expr

    def probability(self, inputs: dict[str, Column] | None = None) -> Column:
        return sigmoid(self.margin(inputs))

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", self.intercept), *zip(self.names, self.coefficients)]


def fit_logistic(df: DataFrame, names: list[str], label: str, c: float = 1.0,
                 balanced: bool = True, standardize: bool = True, weight: str | None = None,
                 max_iter: int = 500, tol: float = 1e-8) -> LogisticFit:
    """L2 logistic regression minimising sum(w*logloss) + ||beta||^2/(2C).

    ``c = inf`` fits without penalty. ``weight`` names an existing row
    weight column (overrides ``balanced``).
    """
    scaler = fit_scaler(df, names) if standardize else None
    data = df.select(*[F.col(n).cast("double").alias(n) for n in names],
                     F.col(label).cast("double").alias("_y"),
                     *([F.col(weight).cast("double").alias("_w")] if weight else []))
    if scaler is not None:
        data = scaler.transform(data, names, ["_y", *(["_w"] if weight else [])])
    if weight:
        w_col = F.col("_w")
    elif balanced:
        w_col = weight_column(balanced_weights(df.select(F.col(label).alias("_y")), "_y"), "_y")
    else:
        w_col = F.lit(1.0)
    data = data.withColumn("_w", w_col)
    total_w = data.agg(F.sum("_w")).first()[0] or 1.0
    reg = 0.0 if math.isinf(c) else 1.0 / (c * total_w)
    assembled = VectorAssembler(inputCols=names, outputCol=FEATURES_VEC).transform(data)
    lr = LogisticRegression(featuresCol=FEATURES_VEC, labelCol="_y", weightCol="_w",
                            regParam=reg, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(assembled)
    return LogisticFit(tuple(names), float(model.intercept),
                       tuple(float(v) for v in model.coefficients), scaler)


def fit_platt(df: DataFrame, margin: str, label: str, max_iter: int = 1000) -> tuple[float, float]:
    """Platt scaling: A, B of ``1/(1+exp(A*f+B))`` with smoothed targets.

    A soft target t becomes two weighted rows (label 1 with weight t,
    label 0 with weight 1 - t), so an unregularised weighted logistic fit
    on the single feature f gives -A and -B.
    """
    counts = {r["y"]: r["n"] for r in df.groupBy(F.col(label).alias("y")).count()
              .withColumnRenamed("count", "n").collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    t_pos, t_neg = (pos + 1.0) / (pos + 2.0), 1.0 / (neg + 2.0)
    target = F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg))
    rows = df.select(F.col(margin).cast("double").alias("f"), target.alias("t"))
    two = rows.select("f", F.explode(F.array(
        F.struct(F.lit(1.0).alias("y"), F.col("t").alias("w")),
        F.struct(F.lit(0.0).alias("y"), (1 - F.col("t")).alias("w")))).alias("r")).select(
        "f", "r.y", "r.w")
    fit = fit_logistic(two, ["f"], "y", c=math.inf, balanced=False, standardize=False,
                       weight="w", max_iter=max_iter)
    return -fit.coefficients[0], -fit.intercept
