"""Linear domain models stored as a coefficient table.

A table row is ``(model_version, domain, term, weight)``; ``term`` is
'intercept' or an input column. A domain's margin is the intercept plus the
sum of weight times column, and its score is the logistic of the margin.

Only model parameters reach the driver: the table is filtered to one
version and its size is checked before it is collected, so the scoring
expressions are compiled into the plan (no join, no Python worker).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.functions.numeric import sigmoid

DOMAINS = ("lab", "physical", "demographic")
MAX_TERMS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """One domain's logistic model: intercept and named input weights."""

    domain: str
    intercept: float
    weights: tuple[tuple[str, float], ...] = field(default_factory=tuple)

    def margin(self, inputs: dict[str, Column] | None = None) -> Column:
        """Margin over ``inputs`` (default: columns of the same name).

        A NULL input counts as 0.
        """
        inputs = inputs or {}
        expr = F.lit(float(self.intercept))
        for term, w in self.weights:
            x = inputs.get(term, F.col(term))
            expr = expr + F.lit(float(w)) * F.coalesce(x.cast("double"), F.lit(0.0))
        return expr

    def score(self, inputs: dict[str, Column] | None = None) -> Column:
        """Positive-class probability, clipped to [0, 1]."""
        p = sigmoid(self.margin(inputs))
        return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def load_linear_models(coefficients: DataFrame, version: str = "frozen-v1") -> dict[str, LinearModel]:
    """Collect one model version from a coefficient table.

    Repeated rows of the same (version, domain, term) are copies and count
    once. Fails when a domain is missing or the version is implausibly big.
    """
    rows = (coefficients.filter(F.col("model_version") == version)
            .select("domain", "term", "weight").dropDuplicates(["domain", "term"])
            .limit(MAX_TERMS + 1).collect())
    if len(rows) > MAX_TERMS:
        raise ValueError(f"model version {version!r} has more than {MAX_TERMS} terms")
    by_domain: dict[str, dict[str, float]] = {}
    for r in rows:
        by_domain.setdefault(r["domain"], {})[r["term"]] = float(r["weight"])
    models = {}
    for d in DOMAINS:
        terms = by_domain.get(d)
        if terms is None:
            raise ValueError(f"model version {version!r} has no {d!r} domain")
        intercept = terms.pop("intercept", 0.0)
        models[d] = LinearModel(d, intercept, tuple(sorted(terms.items())))
    return models
