"""Cohort preparation: survey harmonisation, cohort loading, pooling, profile.

Table-wide statistics that decide a rewrite (the label's maximum, the
median glucose, the imputation medians) are computed by one aggregation
each and reach the driver as a handful of scalars; the rewrite itself is a
projection. Exact medians use Spark's ``median`` (a partial aggregation of
value counts), which suits low-precision clinical measurements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions.numeric import nan_to_null
from glyco.session import materialize

# Survey candidates per harmonised field, in priority order. The first
# candidate present in a table's schema is used for every row.
SURVEY_CANDIDATES: dict[str, tuple[str, tuple[str, ...]]] = {
    "age": ("demographics", ("RIDAGEYR",)),
    "gender": ("demographics", ("RIAGENDR",)),
    "bmi": ("examination", ("BMXBMI",)),
    "blood_pressure": ("examination", ("BPXSY1", "BPXSY2", "BPXSY3")),
    "glucose": ("labs", ("LBXGLU", "LBXSGL", "LBXGL", "LBXGLT", "ORXGL")),
    "hba1c": ("labs", ("LBXGH", "ORXGH", "LBDGH")),
    "insulin": ("labs", ("LBXIN", "LBDINSI")),
    "self_report": ("questionnaire", ("DIQ010",)),
}

# Accepted column aliases when loading a labelled cohort, in priority order.
COHORT_ALIASES: dict[str, tuple[str, ...]] = {
    "glucose": ("glucose", "LBXGLU", "LBXSGL", "LBXGLT"),
    "bmi": ("bmi", "BMXBMI"),
    "blood_pressure": ("blood_pressure", "BPXSY1"),
    "insulin": ("insulin", "LBXIN"),
    "skin_thickness": ("skin_thickness",),
    "age": ("age", "RIDAGEYR"),
    "pedigree": ("pedigree", "dpf"),
    "pregnancies": ("pregnancies",),
    "outcome": ("outcome", "diabetes", "Diabetes", "DIQ010"),
}

HBA1C_DIABETIC = 6.5
GLUCOSE_DIABETIC = 126.0
MMOL_MEDIAN_LIMIT = 30.0
MMOL_TO_MGDL = 18.0
ADULT_AGE = 18

COHORT_NUMERIC = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin",
                  "bmi", "pedigree", "age"]
SURVEY_NUMERIC = ["gender", "pregnancies", "glucose", "blood_pressure", "skin_thickness",
                  "insulin", "bmi", "pedigree", "age", "hba1c"]
PREDICTORS = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
              "pedigree", "age"]


def resolve_column(df: DataFrame, candidates: tuple[str, ...]) -> str | None:
    """The first candidate present in the schema (not a per-row coalesce)."""
    present = set(df.columns)
    for c in candidates:
        if c in present:
            return c
    return None


def _scalars(df: DataFrame, exprs: dict[str, Column]) -> dict[str, object]:
    """One global aggregation, returned as a dict of scalars."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict() if row is not None else {k: None for k in exprs}


def impute_medians(df: DataFrame, columns: list[str], default: float | None = None) -> DataFrame:
    """Fill NULLs with each column's exact median over ``df``.

    A column with no values keeps NULL, or takes ``default`` when given.
    """
    med = _scalars(df, {c: F.median(c) for c in columns})
    fills = {}
    for c in columns:
        m = med.get(c)
        if m is None:
            m = default
        if m is None:
            continue
        dtype = dict(df.dtypes)[c]
        value = F.lit(float(m)).cast(dtype)
        fills[c] = F.coalesce(F.col(c), value)
    return df.withColumns(fills) if fills else df


def survey_sides(demographics: DataFrame, examination: DataFrame, labs: DataFrame,
                 questionnaire: DataFrame) -> DataFrame:
    """Left-join the four extracts on SEQN, each pruned to resolved columns.

    A side with no resolved column is skipped. Keys are not deduplicated:
    a repeated SEQN multiplies rows, and SEQN values absent from the
    demographics drop.
    """
    tables = {"demographics": demographics, "examination": examination, "labs": labs,
              "questionnaire": questionnaire}
    picked: dict[str, list[Column]] = {k: [] for k in tables}
    for field, (table, candidates) in SURVEY_CANDIDATES.items():
        name = resolve_column(tables[table], candidates)
        if name is not None:
            picked[table].append(F.col(name).cast("double").alias(field))
    joined = demographics.select(F.col("SEQN").alias("seqn"), *picked["demographics"])
    for table in ("examination", "labs", "questionnaire"):
        if picked[table]:
            side = tables[table].select(F.col("SEQN").alias("seqn"), *picked[table])
            joined = joined.join(side, "seqn", "left")
    for field in SURVEY_CANDIDATES:
        if field not in joined.columns:
            joined = joined.withColumn(field, F.lit(None).cast("double"))
    return joined


def survey_label(self_report: Column, hba1c: Column, glucose: Column) -> Column:
    """First that applies: self-report yes/no, HbA1c, fasting glucose, else 0."""
    return (F.when(self_report == 1, 1).when(self_report == 2, 0)
            .when(hba1c.isNotNull(), F.when(hba1c >= HBA1C_DIABETIC, 1).otherwise(0))
            .when(glucose.isNotNull(), F.when(glucose >= GLUCOSE_DIABETIC, 1).otherwise(0))
            .otherwise(0)).cast("int")


def harmonize_survey(demographics: DataFrame, examination: DataFrame, labs: DataFrame,
                     questionnaire: DataFrame) -> DataFrame:
    """One clean labelled cohort from the four survey extracts.

    Order matters and is kept: label (on raw glucose), proxy, unit
    normalisation (on all joined rows), eligibility filter, then median
    imputation over the kept rows.

    The joined, labelled rows feed three passes (the unit check, the
    imputation medians and the output), so they are written once as a
    table under the work folder; each pass reads that table instead of
    redoing the three shuffle joins.
    """
    j = survey_sides(demographics, examination, labs, questionnaire)
    j = j.select(
        "seqn", "gender", F.lit(0.0).alias("pregnancies"), "glucose", "blood_pressure",
        F.lit(0.0).alias("skin_thickness"), "insulin", "bmi", F.col("hba1c").alias("pedigree"),
        "age", "hba1c", survey_label(F.col("self_report"), F.col("hba1c"), F.col("glucose")).alias("outcome"))
    j = materialize(j, j.sparkSession, "survey_labelled")
    j = normalize_glucose_units(j)
    kept = j.filter((F.col("bmi") > 0) & (F.col("age") >= ADULT_AGE)
                    & ((F.col("glucose") > 0) | (F.col("hba1c") > 0)))
    return impute_medians(kept, SURVEY_NUMERIC, default=0.0)


def normalize_glucose_units(df: DataFrame) -> DataFrame:
    """Multiply glucose by 18 when the table's median is below 30 (mmol/L)."""
    med = _scalars(df, {"g": F.median("glucose")})["g"]
    if med is not None and med < MMOL_MEDIAN_LIMIT:
        return df.withColumn("glucose", F.col("glucose") * MMOL_TO_MGDL)
    return df


def recode_label(df: DataFrame, label: str = "outcome") -> DataFrame:
    """When the label's maximum is 2 (a 1/2 code), 1 stays 1, all else 0."""
    mx = _scalars(df, {"m": F.max(label)})["m"]
    if mx is not None and float(mx) == 2.0:
        return df.withColumn(label, F.when(F.col(label) == 1, 1).otherwise(0).cast("int"))
    return df


def conform_cohort(raw: DataFrame) -> DataFrame:
    """Resolve aliases and coerce a raw labelled table to the cohort schema.

    Columns are found by alias (first present wins); an absent predictor
    becomes 0, text that is not a number (``nan`` included) becomes NULL, and the hba1c proxy
    column is carried when present.
    """
    cols = [F.col("patient_id").cast("long").alias("patient_id")] if "patient_id" in raw.columns \
        else [F.monotonically_increasing_id().alias("patient_id")]
    cols.append((F.col("cohort").cast("string") if "cohort" in raw.columns
                 else F.lit("internal")).alias("cohort"))
    for field, aliases in COHORT_ALIASES.items():
        name = resolve_column(raw, aliases)
        dtype = "int" if field in ("pregnancies", "age", "outcome") else "double"
        if name is None:
            cols.append(F.lit(0).cast(dtype).alias(field))
        elif dtype == "int":
            cols.append(F.col(name).cast("string").try_cast("double").try_cast("int").alias(field))
        else:
            cols.append(nan_to_null(F.col(name).cast("string").try_cast("double")).alias(field))
    hba1c = resolve_column(raw, ("hba1c", "LBXGH"))
    cols.append((nan_to_null(F.col(hba1c).cast("string").try_cast("double")) if hba1c
                 else F.lit(None).cast("double")).alias("hba1c"))
    return raw.select(*cols)


def prepare_training_cohort(cohort: DataFrame) -> DataFrame:
    """Load a labelled cohort for modelling.

    In order: HbA1c replaces pedigree where present (remaining NULL pedigree
    becomes 0); a 1/2 label is recoded; mmol/L glucose is converted; rows
    with bmi > 0, age >= 18 and glucose > 0 are kept; remaining NULLs take
    the column's median over the kept rows. Zeros are kept as they are.
    """
    df = cohort.select(
        "patient_id", "cohort", "pregnancies", "glucose", "blood_pressure", "skin_thickness",
        "insulin", "bmi",
        F.coalesce(F.col("hba1c"), F.col("pedigree"), F.lit(0.0)).alias("pedigree"),
        "age", "outcome")
    df = recode_label(df)
    df = normalize_glucose_units(df)
    kept = df.filter((F.col("bmi") > 0) & (F.col("age") >= ADULT_AGE) & (F.col("glucose") > 0))
    return impute_medians(kept, COHORT_NUMERIC)


def pool_cohorts(prepared: DataFrame, survey: DataFrame) -> DataFrame:
    """Internal prepared rows plus every harmonised survey row, tagged."""
    cols = ["pregnancies", "glucose", "blood_pressure", "skin_thickness", "insulin", "bmi",
            "pedigree", "age"]
    internal = prepared.filter(F.col("cohort") == "internal").select(
        F.lit("internal").alias("source"), "patient_id",
        *[F.col(c).cast("double").alias(c) for c in cols], F.col("outcome").cast("int"))
    external = survey.select(
        F.lit("survey").alias("source"), F.col("seqn").alias("patient_id"),
        *[F.col(c).cast("double").alias(c) for c in cols], F.col("outcome").cast("int"))
    return internal.unionByName(external)


def cohort_profile(cohort: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Size, prevalence and key statistics per group (default: cohort)."""
    by = by if by is not None else ["cohort"]
    y = F.col("outcome")
    return (cohort.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("positives"),
        F.count_if(y != 1).alias("negatives"),
        F.min("glucose").cast("double").alias("glucose_min"),
        F.max("glucose").cast("double").alias("glucose_max"),
        F.median("glucose").cast("double").alias("glucose_median"),
        F.median("pedigree").cast("double").alias("pedigree_median"),
        F.count_if(F.col("hba1c") > 0).alias("hba1c_positive"),
        F.count_if(F.col("insulin") > 0).alias("insulin_positive"))
        .withColumn("prevalence", F.col("positives") / F.col("rows"))
        .select(*by, "rows", "positives", "negatives", "prevalence", "glucose_min", "glucose_max",
                "glucose_median", "pedigree_median", "hba1c_positive", "insulin_positive"))
