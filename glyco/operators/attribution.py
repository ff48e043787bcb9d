"""Attributions of model scores to their inputs.

Linear models have exact Shapley values in closed form (weight times the
input's deviation from its mean), so attribution is a projection after one
aggregation of input means. Per-patient breakdowns are built with array
functions inside each row, so no step groups rows by patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyco.sources.model_table import LinearModel


def linear_attribution(df: DataFrame, model: LinearModel, key: str = "patient_id") -> DataFrame:
    """Exact Shapley values in log-odds for a linear model, per row and term.

    phi = w * (x - mean x) with the explained rows as background; base is
    the margin at the mean input. base + sum(phi) equals the row's margin.
    NULL inputs count as 0.
    """
    terms = [t for t, _ in model.weights]
    x = {t: F.coalesce(F.col(t).cast("double"), F.lit(0.0)) for t in terms}
    row = df.agg(*[F.avg(x[t]).alias(t) for t in terms]).first()
    means = {t: float(row[t]) if row is not None and row[t] is not None else 0.0 for t in terms}
    base = model.intercept + sum(w * means[t] for t, w in model.weights)
    items = F.array(*[F.struct(F.lit(t).alias("feature"), x[t].alias("value"),
                               (F.lit(w) * (x[t] - F.lit(means[t]))).alias("phi"))
                      for t, w in model.weights])
    return df.select(key, F.explode(items).alias("a")).select(
        key, "a.feature", "a.value", "a.phi", F.lit(base).alias("base"))


def attribution_summary(attr: DataFrame, selected: DataFrame, key: str = "patient_id") -> DataFrame:
    """Global ranking and per-patient ordered breakdowns.

    Global rows (key NULL): features by mean |phi| descending, ties by name.
    Breakdown rows: for each key in ``selected``, features by |phi|
    descending (ties by name) with the running total base + sum of phi.
    """
    glob = (attr.groupBy("feature").agg(F.avg(F.abs("phi")).alias("amount"))
            .withColumn("_r", F.struct(-F.col("amount"), F.col("feature"))))
    # The global table has one row per feature, so ranking it needs no
    # partitioning; it is collected as a few scalars.
    ranked = sorted(glob.collect(), key=lambda r: (-r["amount"], r["feature"]))
    spark = attr.sparkSession
    global_rows = spark.createDataFrame(
        [(None, i + 1, r["feature"], float(r["amount"]), None) for i, r in enumerate(ranked)],
        f"{key} BIGINT, rank INT, feature STRING, amount DOUBLE, running DOUBLE")
    per = (attr.join(selected.select(key), key, "left_semi")
           .groupBy(key).agg(F.first("base").alias("base"),
                             F.collect_list(F.struct(F.abs("phi").alias("mag"), "feature", "phi")).alias("items")))
    ordered = F.array_sort(F.transform("items", lambda s: F.struct(
        (-s["mag"]).alias("neg_mag"), s["feature"].alias("feature"), s["phi"].alias("phi"))))
    per = per.withColumn("items", ordered)
    steps = F.transform("items", lambda s, i: F.struct(
        (i + 1).alias("rank"), s["feature"].alias("feature"), s["phi"].alias("amount"),
        (F.col("base") + F.aggregate(F.slice("items", 1, i + 1), F.lit(0.0),
                                     lambda acc, y: acc + y["phi"])).alias("running")))
    breakdown = per.select(key, F.explode(steps).alias("s")).select(
        key, F.col("s.rank").cast("int").alias("rank"), "s.feature", "s.amount", "s.running")
    return global_rows.unionByName(breakdown)
