"""Boosted domain models on Spark: rows are counted in cells, fits run one per task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions.features import DOMAIN_FEATURES
from glyco.operators.tree_ensemble import BoostedPreset, TreeEnsemble, counted_auc, fit_and_follow
from glyco.session import ship_library

#: Bins of each domain's inputs. Their product bounds the number of cells.
CELL_BINS = {"lab": {"glucose": 48, "insulin": 16, "pedigree": 12, "age": 8, "pregnancies": 3},
             "physical": {"bmi": 64, "blood_pressure": 48, "skin_thickness": 32},
             "demographic": {"age": 80, "pregnancies": 20}}

PARTS = ("features", "thresholds", "leaves", "covers")
#: Per domain: the folds, each cell's mean features, and its positives and negatives in every fold.
Cells = dict[str, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _bin(name: str, edges: list[float]) -> Column:
    """How many of the sorted edges lie below a column's value, found by halving."""
    def below(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF(`{name}` > {edges[middle]!r}D, {below(middle + 1, high)}, {below(low, middle)})"

    return F.expr(below(0, len(edges)))


def counted_cells(features: DataFrame, label: str, bins: dict[str, dict[str, int]] | None = None,
                  names: dict[str, list[str]] | None = None) -> Cells:
    """Count the positives and negatives of every cell, apart for each fold.

    Rows share a cell if each input falls between the same quantiles. All rows
    are counted; ``bins`` bounds the cells, and so what reaches the driver.
    A cell has one row whatever the number of folds, so a fit doesn't handle the
    same cell once for each fold that it learns from.
    """
    bins, names = bins or CELL_BINS, names or DOMAIN_FEATURES
    inputs = {n: max(b.get(n, 0) for b in bins.values()) for b in bins.values() for n in b}
    cuts = features.agg(*[F.percentile_approx(n, [i / k for i in range(1, k)], 10_000).alias(n)
                          for n, k in inputs.items()]).first()
    folds = sorted(r[0] for r in features.select("fold").distinct().collect())
    cells = {}
    for domain, own in bins.items():
        places = []
        for n, k in own.items():
            edges = sorted(set(cuts[n][::max(1, round(inputs[n] / k))] or ()))
            places.append(_bin(n, edges).alias(f"_{n}"))
        counts = [F.count_if((F.col("fold") == k) & (F.col(label) == y)).alias(f"_{y}_{k}") for y in (1, 0) for k in folds]
        table = features.groupBy(*places).agg(*counts, *[F.avg(n).alias(n) for n in names[domain]]).toPandas()
        table = table.sort_values([f"_{n}" for n in own])  # the same order on every run
        cells[domain] = (np.array(folds), table[names[domain]].to_numpy(float),
                         *[table[[f"_{y}_{k}" for k in folds]].to_numpy() for y in (1, 0)])
    return cells


def fit_boosted_together(features: DataFrame, cells: Cells, wanted: list[tuple[str, BoostedPreset, int]],
                         names: dict[str, list[str]] | None = None,
                         trees: dict[str, tuple[int, ...]] | None = None) -> list[tuple[TreeEnsemble, list[float | None]]]:
    """For each (domain, settings, left-out fold): the ensemble, and its AUC on
    that fold after each number of ``trees``. One task per fit."""
    spark = features.sparkSession
    ship_library(spark)
    names, trees = names or DOMAIN_FEATURES, trees or {}
    shared = spark.sparkContext.broadcast(cells)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for i in pdf["id"]:
                domain, preset, left_out = wanted[i]
                folds, x, p, n = shared.value[domain]
                learned, held = ([c[:, side].sum(axis=1) for c in (p, n)] for side in (folds != left_out, folds == left_out))
                rest = sum(held) > 0
                model, margins = fit_and_follow(x, *learned, tuple(names[domain]), preset, trees.get(domain, ()))
                aucs = [counted_auc(m[rest], *[c[rest] for c in held]) for m in margins]
                yield pd.DataFrame({"id": [i], "aucs": [aucs], "base": model.base,
                                    **{k: [part.ravel()] for k, part in zip(PARTS, model.parts())}})

    tasks = spark.range(0, len(wanted), 1, len(wanted))
    rows = tasks.mapInPandas(fit, "id long, aucs array<double>, base double, features array<long>, "
                                  "thresholds array<double>, leaves array<double>, covers array<double>").collect()
    shared.unpersist()
    found = []
    for r in sorted(rows, key=lambda r: r["id"]):
        domain, preset, _ = wanted[r["id"]]
        parts = [np.array(r[k]).reshape(preset.trees, -1) for k in PARTS]
        found.append((TreeEnsemble(tuple(names[domain]), r["base"], *parts), r["aucs"]))
    return found


def boosted_probability(model: TreeEnsemble) -> Column:
    """Probability of the positive class, from the model's feature columns; NULL ones count as 0."""

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(model.probability(np.column_stack([c.to_numpy(float) for c in columns])))

    return probability(*[F.coalesce(F.col(n).cast("double"), F.lit(0.0)) for n in model.names])
