"""Order statistics without a global sort: running totals, ROC and AUC.

A window partitioned only by cohort puts every distinct score of a cohort
in one task. Instead, rows are placed in range buckets of the score; bucket
totals (at most groups x buckets rows) give each bucket its offset, and the
running sum inside a bucket is a window partitioned by (group, bucket).
The result is exact and every task holds one bucket's rows.

The bucket count follows the session's shuffle parallelism (four buckets
per shuffle partition, at least 1,024), so a large cluster spreads even a
score distribution packed into a narrow band over many tasks, while the
bucket totals stay a small table (groups x buckets rows). A fixed 65,536
buckets measured up to 1.6 times slower on a single machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyco.session import materialize

MIN_BUCKETS = 1024
BUCKETS_PER_PARTITION = 4


def default_buckets(df: DataFrame) -> int:
    """Range buckets for a running sum over ``df`` in its session."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(MIN_BUCKETS, BUCKETS_PER_PARTITION * partitions)


def _bucket(x: Column, lo: float, hi: float, buckets: int) -> Column:
    """Monotone range bucket in [0, buckets-1]; values outside are clamped."""
    b = F.floor((x - F.lit(lo)) / F.lit(hi - lo) * buckets)
    return F.least(F.greatest(F.coalesce(b, F.lit(0)), F.lit(0)), F.lit(buckets - 1)).cast("int")


def running_sum(df: DataFrame, by: list[str], order: str, values: list[str], descending: bool = False,
                lo: float = 0.0, hi: float = 1.0, buckets: int | None = None,
                tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same group whose
    ``order`` value comes at or before this row's (inclusive).

    ``order`` values (with ``tiebreak`` columns, compared after it) must be
    distinct within a group (aggregate first).
    ``lo``/``hi`` give the expected value range for bucketing; values
    outside it stay correct but share the edge buckets.
    """
    b = "_bucket"
    buckets = buckets or default_buckets(df)
    df = df.withColumn(b, _bucket(F.col(order), lo, hi, buckets))
    totals = df.groupBy(*by, b).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    bucket_order = F.col(b).desc() if descending else F.col(b).asc()
    before = Window.partitionBy(*by).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, b, *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0))
                                      .alias(f"_off_{v}") for v in values])
    # Groups may have a NULL key, which an ordinary equality would drop.
    keyed = offsets.select(*[F.col(k).alias(f"_key_{k}") for k in [*by, b]], *[f"_off_{v}" for v in values])
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in [*by, b]])
    joined = df.join(keyed, same, "inner")
    keys = [order, *(tiebreak or [])]
    row_order = [F.col(k).desc() if descending else F.col(k).asc() for k in keys]
    within = Window.partitionBy(*by, b).orderBy(*row_order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(*[c for c in df.columns if c != b],
                         *[(F.col(f"_off_{v}") + F.sum(v).over(within)).alias(f"cum_{v}")
                           for v in values])


def score_label_counts(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Positive and negative counts per (group, distinct score)."""
    y = F.col(label)
    return (df.filter(F.col(score).isNotNull() & y.isNotNull())
            .groupBy(*by, score)
            .agg(F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")))


def roc_auc(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ranked
    correctly, ties counting half. NULL when a group has one class.

    Pairs are counted inside each range bucket of the score, then between
    buckets from their totals, so the scores are computed and read once.
    """
    counts = score_label_counts(df, by, score, label).withColumn("_b", _bucket(F.col(score), 0.0, 1.0, default_buckets(df)))
    within = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("neg").over(within), F.lit(0))
    totals = counts.select(*by, "_b", "pos", "neg", (F.col("pos") * (lower + F.col("neg") / 2.0)).alias("_pairs")) \
        .groupBy(*by, "_b").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "_pairs")])
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("neg").over(before), F.lit(0))
    agg = totals.select(*by, "pos", "neg", (F.col("_pairs") + F.col("pos").cast("double") * lower).alias("_u")) \
        .groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_u").alias("_u"))
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
                      .alias("auc"))


def long_scores(df: DataFrame, by: list[str], label: str, scores: dict[str, Column]) -> DataFrame:
    """Unpivot several score columns to (by..., score, value, label)."""
    arr = F.array(*[F.struct(F.lit(k).alias("score"), v.cast("double").alias("value"))
                    for k, v in scores.items()])
    return (df.select(*by, F.col(label).alias(label), F.explode(arr).alias("_s"))
            .select(*by, "_s.score", "_s.value", label))


def roc_points(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Distinct scores of each group with their counts ``pos`` and ``neg``, the
    cumulative ``tp`` and ``fp`` from the highest score down, the counts of the
    next lower score (NULL at the last) and the group's totals.

    The next score is the next row of the same range bucket; the last row of a
    bucket takes it from the table of bucket totals.
    """
    counts = score_label_counts(df, by, score, label)
    counts = counts.withColumn("_b", _bucket(F.col(score), 0.0, 1.0, default_buckets(df)))
    here = F.struct("pos", "neg")
    totals = counts.groupBy(*by, "_b").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"),
                                           F.max_by(here, score).alias("first"))
    down = Window.partitionBy(*by).orderBy(F.col("_b").desc())
    before, whole = down.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*by)
    edges = totals.select(
        *[F.col(k).alias(f"_key_{k}") for k in [*by, "_b"]],
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_off_{v}") for v in "pn"],
        F.lead("first").over(down).alias("_next"),
        F.sum("p").over(whole).alias("positives"), F.sum("n").over(whole).alias("negatives"))
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in [*by, "_b"]])
    rows = Window.partitionBy(*by, "_b").orderBy(F.col(score).desc())
    so_far = rows.rowsBetween(Window.unboundedPreceding, 0)
    return counts.join(edges, same).select(
        *by, F.col(score).alias("threshold"), "pos", "neg",
        (F.col("_off_p") + F.sum("pos").over(so_far)).alias("tp"),
        (F.col("_off_n") + F.sum("neg").over(so_far)).alias("fp"),
        F.coalesce(F.lead(here).over(rows), F.col("_next")).alias("next"), "positives", "negatives")


def roc_curve(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """ROC points per group, numbered from 0 in curve order.

    Each distinct score gives a point. The first and the last stay; one between
    them is dropped if it halves the way between its neighbours, which is when
    the score and the next lower one have equal counts. (0, 0) is then put in
    front. The points are written once and numbered from there, so the scores
    are read once, and no step needs all points of a group in one task.
    """
    if not by:
        return roc_curve(df.withColumn("_all", F.lit(0)), ["_all"], score, label).drop("_all")
    pts = roc_points(df, by, score, label)
    first = (F.col("tp") == F.col("pos")) & (F.col("fp") == F.col("neg"))
    kept = pts.where(first | F.col("next").isNull() | (F.col("next") != F.struct("pos", "neg")))
    kept = materialize(kept.withColumn("one", F.lit(1)).drop("next"), df.sparkSession, "roc_points")
    numbered = running_sum(kept, by, "threshold", ["one"], descending=True)
    start = kept.where(first).select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                                     F.lit(0).alias("fp"), F.lit(0).alias("tp"), "positives", "negatives")
    return numbered.select(*by, F.col("cum_one").cast("int").alias("point"), "threshold", "fp", "tp", "positives",
                           "negatives").union(start).select(
        *by, "point", "threshold",
        F.when(F.col("negatives") > 0, F.col("fp") / F.col("negatives")).alias("fpr"),
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).alias("tpr"))


def operating_point(curve: DataFrame, by: list[str], target: float = 0.80) -> DataFrame:
    """The first point in curve order with the smallest |tpr - target|."""
    key = F.struct(F.abs(F.col("tpr") - F.lit(target)).alias("d"), F.col("point").alias("p"))
    best = curve.groupBy(*by).agg(F.min_by(F.struct("point", "threshold", "fpr", "tpr"), key).alias("b"))
    return best.select(*by, "b.point", "b.threshold", "b.fpr", "b.tpr")
