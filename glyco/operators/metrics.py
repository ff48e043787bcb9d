"""Classification, calibration and decision metrics over scored rows.

Every operator takes ``(df, by, score, label)`` so one job can evaluate
many models, folds or cohorts at once. Rows are reduced by one grouped
aggregation (with map-side partial aggregation) to per-group counts, or to
per-(group, threshold cell) counts for threshold grids; only those small
tables are windowed or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyco.functions.numeric import ratio_or_zero


def _y(label: str) -> Column:
    return F.col(label) == 1


def confusion_counts(df: DataFrame, by: list[str], score: str, label: str,
                     thresholds: list[float]) -> DataFrame:
    """tn, fp, fn, tp per group and threshold (positive when p >= t).

    One pass: every threshold's four counts are conditional counts of the
    same aggregation, then unpivoted.
    """
    p, y = F.col(score), _y(label)
    aggs = []
    for k, t in enumerate(thresholds):
        pred = p >= F.lit(float(t))
        aggs += [F.count_if(~pred & ~y).alias(f"tn{k}"), F.count_if(pred & ~y).alias(f"fp{k}"),
                 F.count_if(~pred & y).alias(f"fn{k}"), F.count_if(pred & y).alias(f"tp{k}")]
    wide = df.groupBy(*by).agg(*aggs)
    arr = F.array(*[F.struct(F.lit(float(t)).alias("threshold"),
                             *[F.col(f"{m}{k}").alias(m) for m in ("tn", "fp", "fn", "tp")])
                    for k, t in enumerate(thresholds)])
    return wide.select(*by, F.explode(arr).alias("c")).select(
        *by, "c.threshold", "c.tn", "c.fp", "c.fn", "c.tp")


def classification_metrics(df: DataFrame, by: list[str], score: str, label: str,
                           threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted."""
    c = confusion_counts(df, by, score, label, [threshold])
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))

    def prf(t_pos: Column, f_pos: Column, f_neg: Column) -> tuple[Column, Column, Column]:
        prec = ratio_or_zero(t_pos, t_pos + f_pos)
        rec = ratio_or_zero(t_pos, t_pos + f_neg)
        return prec, rec, ratio_or_zero(2 * prec * rec, prec + rec)

    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    acc = ratio_or_zero(tp + tn, n)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted", ratio_or_zero(p0 * s0 + p1 * s1, n), ratio_or_zero(r0 * s0 + r1 * s1, n),
            ratio_or_zero(f0 * s0 + f1 * s1, n), n))
    return c.select(*by, F.explode(rows).alias("m"), acc.alias("accuracy")).select(
        *by, "m.class", "m.precision", "m.recall", "m.f1", "m.support", "accuracy")


def brier_score(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    d = F.col(score) - F.col(label).cast("double")
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(d * d).alias("brier"))


def _count_edges(p: Column, edges: list[float], strict: bool) -> Column:
    total = F.lit(0)
    for e in edges:
        cond = (F.lit(e) < p) if strict else (F.lit(e) <= p)
        total = total + F.when(cond, 1).otherwise(0)
    return total


def calibration_curve(df: DataFrame, by: list[str], score: str, label: str, bins: int = 10) -> DataFrame:
    """Mean risk and observed rate per non-empty right-closed bin."""
    inner = [k / bins for k in range(1, bins)]
    b = _count_edges(F.col(score), inner, strict=True)
    return (df.withColumn("bin", b.cast("int")).groupBy(*by, "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_risk"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate")))


def calibration_error(df: DataFrame, by: list[str], score: str, label: str, bins: int = 10) -> DataFrame:
    """Expected calibration error over left-closed bins; p = 1 is in no bin
    but counts in N."""
    edges = [k / bins for k in range(0, bins + 1)]
    b = _count_edges(F.col(score), edges, strict=False) - 1
    per_bin = (df.withColumn("_bin", b).groupBy(*by, "_bin")
               .agg(F.count(F.lit(1)).alias("_n"), F.avg(score).alias("_p"),
                    F.avg(F.col(label).cast("double")).alias("_y")))
    w = Window.partitionBy(*by)
    return (per_bin.withColumn("n", F.sum("_n").over(w))
            .groupBy(*by).agg(
                F.first("n").alias("n"),
                F.sum(F.when((F.col("_bin") >= 0) & (F.col("_bin") < bins),
                             F.col("_n") / F.col("n") * F.abs(F.col("_p") - F.col("_y")))
                      .otherwise(0.0)).alias("ece")))


def grid_counts(df: DataFrame, by: list[str], score: str, label: str,
                thresholds: list[float]) -> DataFrame:
    """tp, fp, fn, tn per group and grid threshold (positive when p >= t).

    ``thresholds`` must be ascending and evenly spaced. Each row is placed
    in the cell of the largest threshold it reaches (one division plus an
    exact comparison against the grid values), cells are counted, and a
    window over the small (group, cell) table accumulates them.
    """
    n = len(thresholds)
    t0 = thresholds[0]
    step = (thresholds[-1] - t0) / (n - 1) if n > 1 else 1.0
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    p = F.col(score)
    cand = F.least(F.greatest(F.floor((p - F.lit(t0)) / F.lit(step)), F.lit(-1)), F.lit(n - 1)).cast("int")

    def t_at(k: Column) -> Column:
        return F.element_at(grid, k + 1)

    cell = (F.when((cand + 1 <= n - 1) & (p >= t_at(F.least(cand + 1, F.lit(n - 1)))), cand + 1)
            .when((cand >= 0) & (p < t_at(F.greatest(cand, F.lit(0)))), cand - 1)
            .otherwise(cand))
    y = _y(label)
    cells = (df.filter(p.isNotNull()).withColumn("k", cell).groupBy(*by, "k")
             .agg(F.count_if(y).alias("_pos"), F.count_if(~y).alias("_neg")))
    groups = cells.groupBy(*by).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    dense = groups.select(*by, "positives", "negatives",
                          F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
    filled = dense.join(cells, [*by, "k"], "left").fillna(0, ["_pos", "_neg"])
    down = Window.partitionBy(*by).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = filled.select(*by, "k", "positives", "negatives",
                        F.sum("_pos").over(down).alias("tp"), F.sum("_neg").over(down).alias("fp"))
    return out.select(*by, F.col("k").cast("int"), t_at(F.col("k")).alias("threshold"),
                      F.col("tp").cast("long"), F.col("fp").cast("long"),
                      (F.col("positives") - F.col("tp")).cast("long").alias("fn"),
                      (F.col("negatives") - F.col("fp")).cast("long").alias("tn"),
                      F.col("positives").cast("long"), F.col("negatives").cast("long"))


def decimal_grid(start_hundredths: int, stop_hundredths: int, step_hundredths: int) -> list[float]:
    """Thresholds as exact decimals, e.g. 0.20, 0.25, ... (k/100 as doubles)."""
    return [k / 100 for k in range(start_hundredths, stop_hundredths + 1, step_hundredths)]


def _rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    prec = ratio_or_zero(tp, tp + fp)
    rec = ratio_or_zero(tp, tp + fn)
    return {"recall": rec, "precision": prec, "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn)}


def threshold_sweep(df: DataFrame, by: list[str], score: str, label: str,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Positive-class recall, precision, F1 and accuracy per threshold."""
    thresholds = thresholds or decimal_grid(20, 80, 5)
    g = grid_counts(df, by, score, label, thresholds)
    r = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return g.select(*by, "threshold", *[v.alias(k) for k, v in r.items()])


def best_threshold(df: DataFrame, by: list[str], score: str, label: str,
                   thresholds: list[float] | None = None, fallback: float = 0.50) -> DataFrame:
    """The threshold with the highest F1 (lowest on ties); ``fallback`` when
    every F1 is 0."""
    thresholds = thresholds or decimal_grid(10, 90, 1)
    g = grid_counts(df, by, score, label, thresholds)
    f1 = _rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))["f1"]
    g = g.withColumn("f1", f1)
    best = g.groupBy(*by).agg(
        F.max_by(F.struct("threshold", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("b"),
        F.max("f1").alias("max_f1"))
    return best.select(*by, F.when(F.col("max_f1") > 0, F.col("b.threshold"))
                       .otherwise(F.lit(float(fallback))).alias("threshold"),
                       F.when(F.col("max_f1") > 0, F.col("b.f1")).otherwise(F.lit(0.0)).alias("f1"))


def decision_thresholds(count: int = 100, lo: float = 0.01, hi: float = 0.99) -> list[float]:
    return [lo + k * (hi - lo) / (count - 1) for k in range(count)]


def decision_curve(df: DataFrame, by: list[str], score: str, label: str,
                   thresholds: list[float] | None = None) -> DataFrame:
    """Net benefit of the model, treat-all and treat-none per threshold."""
    thresholds = thresholds or decision_thresholds()
    g = grid_counts(df, by, score, label, thresholds)
    t = F.col("threshold")
    n = (F.col("positives") + F.col("negatives")).cast("double")
    odds = F.when(t < 1, t / (1 - t)).otherwise(F.lit(0.0))
    prev = F.col("positives") / n
    nb = F.when(t < 1, F.col("tp") / n - F.col("fp") / n * odds).otherwise(F.lit(0.0))
    return g.select(*by, "k", "threshold", nb.alias("net_benefit"),
                    (prev - (1 - prev) * odds).alias("treat_all"), F.lit(0.0).alias("treat_none"))


AGE_GROUPS = [("0-30", 0, 30), ("30-45", 30, 45), ("45-60", 45, 60), ("60-100", 60, 100)]


def subgroup_fairness(df: DataFrame, by: list[str], score: str, label: str, age: str = "age",
                      threshold: float = 0.5) -> DataFrame:
    """Mean risk and accuracy per age group (lower bound open, upper closed)."""
    a = F.col(age)
    group = None
    for name, lo, hi in AGE_GROUPS:
        cond = (a > lo) & (a <= hi)
        group = F.when(cond, F.lit(name)) if group is None else group.when(cond, F.lit(name))
    correct = (F.col(score) >= threshold) == _y(label)
    return (df.withColumn("age_group", group).filter(F.col("age_group").isNotNull())
            .groupBy(*by, "age_group")
            .agg(F.count(F.lit(1)).alias("n"), F.round(F.avg(score), 3).alias("mean_risk"),
                 F.round(F.avg(F.when(correct, 1.0).otherwise(0.0)), 3).alias("accuracy")))


def risk_histogram(df: DataFrame, risk: str, second: str | None = None, bins: int = 20) -> DataFrame:
    """Counts in equal-width bins from the minimum to the maximum of
    ``risk`` (last bin closed; all-equal values in bin 1), with means.

    The bounds are two scalars of one aggregation; the bins are one more
    grouped count, joined to the full 1..bins grid so empty bins show 0.
    """
    spark = SparkSession.getActiveSession()
    stats = df.agg(F.min(risk).alias("lo"), F.max(risk).alias("hi"), F.avg(risk).alias("m1"),
                   *([F.avg(second).alias("m2")] if second else [])).first()
    lo, hi = stats["lo"], stats["hi"]
    m1 = stats["m1"]
    m2 = stats["m2"] if second else None
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        counts = grid.withColumn("n", F.lit(0).cast("long"))
        width = 0.0
        lo = 0.0
    else:
        width = (hi - lo) / bins
        r = F.col(risk)
        if width > 0:
            cand = F.floor((r - F.lit(lo)) / F.lit(width)) + 1
            cand = F.least(F.greatest(cand, F.lit(1)), F.lit(bins))
            b = (F.when((cand < bins) & (r >= F.lit(lo) + cand * F.lit(width)), cand + 1)
                 .when((cand > 1) & (r < F.lit(lo) + (cand - 1) * F.lit(width)), cand - 1)
                 .otherwise(cand))
        else:
            b = F.lit(1)
        counts = (df.filter(r.isNotNull()).withColumn("bin", b.cast("int"))
                  .groupBy("bin").agg(F.count(F.lit(1)).alias("n")))
        counts = grid.join(counts, "bin", "left").fillna(0, ["n"])
    return counts.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"), F.col("n").cast("long"),
        F.lit(m1).cast("double").alias("mean_final"), F.lit(m2).cast("double").alias("mean_fused"))
