"""Fitted models against closed-form or brute-force references."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest

from glyco.operators import domain_models as dm
from glyco.operators import training
from glyco.operators.tree_ensemble import BoostedPreset, counted_auc, fit_trees
from glyco.session import new_output_dir


def _newton_logistic(X, y, w, c):
    """Minimise sum(w * logloss) + ||beta||^2 / (2c) with a free intercept."""
    n, d = X.shape
    A = np.hstack([np.ones((n, 1)), X])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1) / c
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ beta))
        grad = A.T @ (w * (p - y)) + pen @ beta
        hess = A.T @ (A * (w * p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def _data(n=400, seed=4):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [0.0, 10.0, 1.0]
    y = (rng.random(n) < 1 / (1 + np.exp(-(X[:, 0] - 0.1 * (X[:, 1] - 10))))).astype(int)
    return X, y


def test_balanced_logistic_matches_newton(spark):
    X, y = _data()
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(X, y)],
                               "a DOUBLE, b DOUBLE, c DOUBLE, y INT")
    fit = training.fit_logistic(df, ["a", "b", "c"], "y", c=0.5)
    Z = (X - X.mean(axis=0)) / X.std(axis=0)
    counts = np.bincount(y)
    w = len(y) / (2 * counts[y])
    beta = _newton_logistic(Z, y, w, 0.5)
    assert np.allclose([fit.intercept, *fit.coefficients], beta, atol=1e-4)


def test_platt_matches_newton(spark):
    X, y = _data(seed=8)
    f = X[:, 0]
    df = spark.createDataFrame([(float(v), int(t)) for v, t in zip(f, y)], "f DOUBLE, y INT")
    a, b = training.fit_platt(df, "f", "y")
    pos, neg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (pos + 1) / (pos + 2), 1 / (neg + 2))
    A = np.vstack([f, np.ones_like(f)]).T
    theta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(A @ theta))
        grad = A.T @ (t - p)
        hess = A.T @ (A * (p * (1 - p))[:, None])
        theta -= np.linalg.solve(hess, grad)
    assert a == pytest.approx(theta[0], abs=1e-4) and b == pytest.approx(theta[1], abs=1e-4)


def _feature_frame(spark, n=300):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        g, ins, bmi, bp, age = rng.uniform(70, 200), rng.uniform(0, 200), rng.uniform(18, 45), \
            rng.uniform(60, 140), int(rng.integers(21, 80))
        y = int(rng.random() < 1 / (1 + math.exp(-(g - 130) / 20)))
        rows.append((i, int(rng.integers(0, 6)), g, bp, float(rng.uniform(0, 50)), ins, bmi,
                     float(rng.uniform(0.1, 2)), age, y))
    df = spark.createDataFrame(rows, "patient_id BIGINT, pregnancies INT, glucose DOUBLE, blood_pressure DOUBLE, "
                                     "skin_thickness DOUBLE, insulin DOUBLE, bmi DOUBLE, pedigree DOUBLE, "
                                     "age INT, outcome INT")
    return dm.feature_table(df, ["patient_id", "outcome"]).cache()


def test_model_store_roundtrip(spark):
    feats = _feature_frame(spark)
    models = dm.fit_domains(feats, "outcome") | dm.fit_boosted_domains(feats, "outcome", {"physical": BoostedPreset(5, 0.1, 2)})
    path = new_output_dir(spark, "test_store")
    assert not dm.has_models(spark, path)
    dm.save_models(spark, models, path)
    assert dm.has_models(spark, path)
    loaded = dm.load_models(spark, path)
    assert [loaded[d].kind() for d in ("lab", "physical", "demographic")] == ["logistic", "boosted", "logistic"]
    before = dm.score_with(feats, models).select("patient_id", "lab_risk", "physical_risk").collect()
    after = dm.score_with(feats, loaded).select("patient_id", "lab_risk", "physical_risk").collect()
    assert sorted(before) == sorted(after)


def _ensemble():
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(600, 4)), 1)
    x[:, 3] = x[:, 0] ** 2
    y = (rng.random(600) < 1 / (1 + np.exp(x[:, 1] ** 2 - 2 * x[:, 0]))).astype(int)
    return x, y, fit_trees(x, y, 1 - y, ("a", "b", "c", "d"), BoostedPreset(30, 0.1, 3))


def test_boosted_trees_rank_rows_and_count_cells_like_rows():
    x, y, model = _ensemble()
    assert counted_auc(model.margins(x)[0], y, 1 - y) > 0.85
    assert np.allclose(model.first(10).margins(x)[0], model.margins(x, (10, 30))[0])
    cells, place = np.unique(x, axis=0, return_inverse=True)
    counted = fit_trees(cells, np.bincount(place, y), np.bincount(place, 1 - y), model.names, BoostedPreset(30, 0.1, 3))
    assert np.allclose(counted.margins(x)[0], model.margins(x)[0])


def test_work_folder_is_used(spark):
    path = new_output_dir(spark, "probe")
    assert path.startswith(spark.sparkContext.getCheckpointDir())
    assert not os.path.exists(path.replace("file:", ""))
