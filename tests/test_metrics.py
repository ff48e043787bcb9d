"""Ranking and metric operators against brute-force computations on small
tables with tied scores, single-class groups and scores on the cut points."""

from __future__ import annotations

import itertools
import random

import pytest

from glyco.operators import metrics, ranking


def _brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y != 1]
    if not pos or not neg:
        return None
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _rows(seed=1, n=300):
    rng = random.Random(seed)
    return [(rng.choice(["a", "b"]), round(rng.random(), 2), int(rng.random() < 0.4)) for _ in range(n)]


def test_auc_matches_pair_count(spark):
    data = _rows()
    df = spark.createDataFrame(data, "g STRING, p DOUBLE, y INT").repartition(5)
    got = {r["g"]: r["auc"] for r in ranking.roc_auc(df, ["g"], "p", "y").collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(_brute_auc([(p, y) for gg, p, y in data if gg == g]), abs=1e-12)


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "p DOUBLE, y INT")
    assert ranking.roc_auc(df, [], "p", "y").first()["auc"] is None


def test_running_sum_is_exact_and_partition_independent(spark):
    rng = random.Random(3)
    vals = [(i, rng.random(), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(vals, "k INT, x DOUBLE, v INT")
    for parts in (1, 7):
        out = {r["k"]: r["cum_v"] for r in ranking.running_sum(df.repartition(parts), [], "x", ["v"],
                                                               buckets=16).collect()}
        order = sorted(vals, key=lambda t: t[1])
        total = 0
        for k, _, v in order:
            total += v
            assert out[k] == total


def test_threshold_cells_on_exact_cut_points(spark):
    ps = [0.2, 0.25, 0.3, 0.35, 0.5, 0.8, 0.19999, 0.0, 1.0]
    df = spark.createDataFrame([(p, i % 2) for i, p in enumerate(ps)], "p DOUBLE, y INT")
    got = {r["threshold"]: r for r in metrics.grid_counts(df, [], "p", "y", metrics.decimal_grid(20, 80, 5)).collect()}
    for t, r in got.items():
        assert r["tp"] + r["fp"] == sum(1 for p in ps if p >= t)


def test_calibration_bins_edges(spark):
    df = spark.createDataFrame([(0.0, 0), (0.3, 1), (0.31, 0), (1.0, 1)], "p DOUBLE, y INT")
    curve = {r["bin"]: r["n"] for r in metrics.calibration_curve(df, [], "p", "y").collect()}
    assert curve == {0: 1, 2: 1, 3: 1, 9: 1}
    ece = metrics.calibration_error(df, [], "p", "y").first()
    assert ece["n"] == 4   # p = 1 is in no bin but counts in N


def test_roc_curve_drops_collinear_points(spark):
    data = [(0.9, 1), (0.8, 1), (0.7, 1), (0.6, 0), (0.5, 0), (0.4, 1)]
    df = spark.createDataFrame(data, "p DOUBLE, y INT")
    pts = sorted((r["point"], r["fpr"], r["tpr"]) for r in ranking.roc_curve(df, [], "p", "y").collect())
    assert pts[0] == (0, 0.0, 0.0)
    coords = [(f, t) for _, f, t in pts]
    # The point of the highest score stays, though it lies between the start and the next one.
    assert coords == [(0.0, 0.0), (0.0, 0.25), (0.0, 0.75), (1.0, 0.75), (1.0, 1.0)]


def test_roc_curve_equals_a_scan_of_all_points(spark):
    rng = random.Random(12)
    data = [(g, round(rng.choice([0.5, 0.51, rng.random()]), rng.choice([2, 5])), rng.randint(0, 1))
            for g in ("a", "b", None) for _ in range(300)]
    df = spark.createDataFrame(data, "g STRING, p DOUBLE, y INT")
    got = sorted((str(r["g"]), r["point"], r["fpr"], r["tpr"]) for r in ranking.roc_curve(df, ["g"], "p", "y").collect())
    expected = []
    for g in ("a", "b", None):
        rows = [(p, y) for gg, p, y in data if gg == g]
        pts = [(sum(p >= t and not y for p, y in rows), sum(p >= t and y for p, y in rows))
               for t in sorted({p for p, _ in rows}, reverse=True)]
        kept = [pt for i, pt in enumerate(pts) if i in (0, len(pts) - 1) or any(
            pts[i - 1][k] + pts[i + 1][k] != 2 * pt[k] for k in (0, 1))]
        expected += [(str(g), i, f / pts[-1][0], t / pts[-1][1]) for i, (f, t) in enumerate([(0, 0), *kept])]
    assert got == sorted(expected)


def test_bucket_count_follows_shuffle_parallelism(spark):
    df = spark.range(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert ranking.default_buckets(df) == ranking.MIN_BUCKETS
        spark.conf.set("spark.sql.shuffle.partitions", "4000")
        assert ranking.default_buckets(df) == 4000 * ranking.BUCKETS_PER_PARTITION
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_running_sum_is_exact_for_a_narrow_score_band(spark):
    # Every score sits inside one default bucket, with repeated group keys.
    rng = random.Random(8)
    vals = [(i, rng.choice(["a", "b"]), 0.5 + i * 1e-9, rng.randint(0, 3)) for i in range(400)]
    df = spark.createDataFrame(vals, "k INT, g STRING, x DOUBLE, v INT")
    out = {r["k"]: r["cum_v"] for r in ranking.running_sum(df.repartition(5), ["g"], "x", ["v"]).collect()}
    totals: dict[str, int] = {}
    for k, g, _, v in sorted(vals, key=lambda t: t[2]):
        totals[g] = totals.get(g, 0) + v
        assert out[k] == totals[g]
