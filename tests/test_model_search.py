"""The model search, the model store and what is built on the fitted models."""

from __future__ import annotations

import numpy as np
import pytest

from glyco.functions.features import DOMAIN_FEATURES
from glyco.operators.boosting import counted_cells
from glyco.operators.domain_models import DomainModel, score_with
from glyco.operators.tree_ensemble import BoostedPreset, fit_and_follow, fit_trees
from glyco.session import materialize


def _features(spark, n: int = 240):
    rng = np.random.default_rng(5)
    names = list(dict.fromkeys(f for d in DOMAIN_FEATURES.values() for f in d))
    x = np.round(rng.normal(size=(n, len(names))), 2)
    y = (rng.random(n) < 1 / (1 + np.exp(-x[:, 0] - x[:, 12]))).astype(int)
    rows = [(i, int(t), i % 5, *map(float, r)) for i, (t, r) in enumerate(zip(y, x))]
    schema = "patient_id long, outcome int, fold int, " + ", ".join(f"{c} double" for c in names)
    return materialize(spark.createDataFrame(rows, schema), spark, "test_features"), names, x, y


def test_cells_are_counted_once_for_all_folds(spark):
    rows = [(i % 5, int(i % 3 == 0), float(i % 4), float(i % 2)) for i in range(600)]
    df = spark.createDataFrame(rows, "fold int, y int, a double, b double")
    folds, x, positives, negatives = counted_cells(df, "y", {"d": {"a": 8, "b": 4}}, {"d": ["a", "b"]})["d"]
    assert folds.tolist() == [0, 1, 2, 3, 4]
    assert sorted(x[:, 0].tolist()) == [0, 1, 2, 3]
    for cell, p, n in zip(x, positives, negatives):
        for k in folds:
            own = [y for f, y, a, b in rows if f == k and (a, b) == tuple(cell)]
            assert (p[k], n[k]) == (sum(own), len(own) - sum(own))


def test_features_with_few_combinations_are_summed_together(monkeypatch):
    rng = np.random.default_rng(6)
    a = rng.integers(0, 61, 5000).astype(float)  # no two of the features split the rows alike
    x, y, summed, bincount = np.column_stack([a, a * 7 % 61, a * 11 % 61]), (rng.random(5000) < a / 61).astype(int), [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda rows, *rest: summed.append(len(rows)) or bincount(rows, *rest))
    fit_trees(x, y, 1 - y, tuple("abc"), BoostedPreset(10, 0.1, 2))
    assert summed.count(5000) == 10 * (2 * 2 + 3)  # two sums a level and three for the leaves, not two for each feature


def test_deep_levels_sum_only_the_smaller_half_of_each_node(monkeypatch):
    rng = np.random.default_rng(6)
    a = rng.integers(0, 61, 5000).astype(float)
    x, y, summed, bincount = np.column_stack([a, a * 7 % 61, a * 11 % 61]), (rng.random(5000) < a / 61).astype(int), [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda rows, *rest: summed.append(len(rows)) or bincount(rows, *rest))
    model = fit_trees(x, y, 1 - y, tuple("abc"), BoostedPreset(10, 0.1, 4))
    assert summed.count(5000) == 10 * (2 * 2 + 3)  # two levels and the leaves, not all four levels
    for tree, covers in enumerate(model.covers):
        assert np.array_equal(covers, bincount(model.leaf_of(tree, x), minlength=16))


def test_cells_without_rows_to_learn_from_only_follow():
    rng = np.random.default_rng(7)
    x = np.round(rng.normal(size=(600, 3)), 1)
    y, used = (x[:, 0] > x[:, 1]).astype(int), np.arange(600) % 4 > 0
    preset = BoostedPreset(20, 0.1, 3, 0.8)
    alone = fit_trees(x[used], y[used], 1 - y[used], tuple("abc"), preset)
    model, followed = fit_and_follow(x, y * used, (1 - y) * used, tuple("abc"), preset, (5, 20))
    assert all(map(np.allclose, alone.parts(), model.parts()))
    assert np.allclose(followed, alone.margins(x, (5, 20)))


def test_log_odds_are_the_sums_of_the_leaves_reached():
    rng = np.random.default_rng(8)
    x = np.round(rng.normal(size=(500, 3)), 1)
    y = (x[:, 0] > x[:, 1]).astype(int)
    odd = np.vstack([x, [np.nan, 0, np.inf], [-np.inf, np.nan, 1]])
    for depth in (1, 2, 4):
        model = fit_trees(x, y, 1 - y, tuple("abc"), BoostedPreset(15, 0.1, depth))
        reached = sum(model.leaves[t][model.leaf_of(t, odd)] for t in range(15))
        assert np.allclose(model.margins(odd)[0], model.base + reached)


def test_a_new_session_can_score_with_boosted_models(spark):
    x, session = np.arange(40.0)[:, None], spark.newSession()
    session.conf.unset("glyco.library.shipped")
    fitted = fit_trees(x, (x[:, 0] > 20).astype(int), (x[:, 0] <= 20).astype(int), ("age",), BoostedPreset(5, 0.1, 1))
    scored = score_with(session.createDataFrame([(5.0,), (35.0,)], "age double"), {"lab": DomainModel("lab", ["age"], boosted=fitted)})
    assert session.conf.get("glyco.library.shipped") == "true"  # workers can import what the models need
    low, high = (r["lab_risk"] for r in scored.orderBy("age").collect())
    assert low < 0.5 < high
