"""Plausibility guardrails, record validation and reject routing.

All three operators are narrow projections over typed intake fields: no
shuffle, no Python, one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions import rules

FIELDS = ("gender", "glucose", "insulin", "bmi", "blood_pressure", "age", "pregnancies")


def _cols() -> dict[str, Column]:
    return {f: F.col(f) for f in FIELDS}


def guardrail_errors_col(c: dict[str, Column] | None = None) -> Column:
    return rules.fired_codes(rules.guardrail_rules(c or _cols()))


def validation_errors_col(c: dict[str, Column] | None = None) -> Column:
    return rules.fired_codes(rules.validation_error_rules(c or _cols()))


def validation_alerts_col(c: dict[str, Column] | None = None) -> Column:
    return rules.fired_codes(rules.validation_alert_rules(c or _cols()))


def guardrail_errors(parsed: DataFrame) -> DataFrame:
    """Every violated plausibility rule per record, in rule order."""
    errors = guardrail_errors_col()
    return parsed.select("submission_id", errors.alias("errors")).withColumn(
        "n_errors", F.size("errors").cast("int"))


def validate_records(parsed: DataFrame) -> DataFrame:
    """Blocking range errors and non-blocking alerts for every record."""
    return parsed.select("submission_id", validation_errors_col().alias("errors"),
                         validation_alerts_col().alias("alerts"))


def routing_columns(c: dict[str, Column] | None = None) -> dict[str, Column]:
    """status, stage and messages: guardrails first, then validation."""
    guard = guardrail_errors_col(c)
    errs = validation_errors_col(c)
    alerts = validation_alerts_col(c)
    status = F.when((F.size(guard) > 0) | (F.size(errs) > 0), F.lit("rejected")).otherwise("accepted")
    stage = (F.when(F.size(guard) > 0, F.lit("guardrail"))
             .when(F.size(errs) > 0, F.lit("validation")))
    messages = (F.when(F.size(guard) > 0, guard)
                .when(F.size(errs) > 0, errs).otherwise(alerts))
    return {"status": status, "stage": stage, "messages": messages, "alerts": alerts}


def route_rejects(parsed: DataFrame) -> DataFrame:
    """Scored or rejected, at which stage; rejected rows carry risk -1.0."""
    r = routing_columns()
    return (parsed.select("submission_id", r["status"].alias("status"), r["stage"].alias("stage"),
                          r["messages"].alias("messages"))
            .withColumn("risk", F.when(F.col("status") == "rejected", F.lit(-1.0))
                        .otherwise(F.lit(None).cast("double"))))
