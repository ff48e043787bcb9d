"""Shared inputs of the jobs: tables, models and parsed intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyco.operators import intake as intake_ops
from glyco.sources.model_table import LinearModel, load_linear_models
from glyco.sources.tables import read_table

FROZEN_VERSION = "frozen-v1"

# Parameters of the fixed logistic stacker used by the "stacked" fusion mode:
# intercept, then the lab, physical and demographic weights.
FIXED_STACKER = (-3.0, 2.5, 2.0, 1.5)


def frozen_models(spark: SparkSession, data_dir: str, version: str = FROZEN_VERSION) -> dict[str, LinearModel]:
    return load_linear_models(read_table(spark, data_dir, "model_coefficients"), version)


def parsed_intake(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Distinct submissions with lenient typed fields."""
    return intake_ops.parse_lenient(read_table(spark, data_dir, "intake_submissions"), keep)


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinic_cohort")
