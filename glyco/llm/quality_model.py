"""Quality classifier: a factorisation machine over hashed document features.

Features are the distinct words of a text, its structure (shares of symbols,
capitals, digits, repeated words and lines, word and line lengths) and its
size, each hashed to one index. The machine adds a weight per feature and one
per pair of features, the latter as inner products of short factors. The sum
over all pairs equals half the difference between the squared sum and the sum
of squares of the factors, so a document is scored in time linear in its
number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyco.llm.text import labelled, map_rows, sigmoid

#: Feature indices, factors per feature and labelled documents used for fitting.
INDICES, FACTORS, SAMPLE = 1 << 16, 8, 12_000
#: First indices, kept for the binned structure statistics.
STRUCTURE, BINS = 1024, 24

SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]\\^~=_@+/", np.uint8)


def structure(raw: bytes, found: list[bytes], distinct: int) -> list[float]:
    """Statistics of a text's form, each between 0 and 1."""
    of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size, n = max(1, len(raw)), max(1, len(found))
    lines = raw.split(b"\n")
    return [
        of[SYMBOLS].sum() / size, of[65:91].sum() / size, of[48:58].sum() / size, of[33:48].sum() / size,
        of[33] / n, of[124] / n, distinct / n, len(set(lines)) / len(lines), min(1.0, size / n / 32),
        min(1.0, n / len(lines) / 256), min(1.0, np.log2(n) / 20), min(1.0, np.log2(len(lines)) / 16),
        of[128:].sum() / size]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features; the structure alone if it has no words."""
    raw = (text or "").encode("utf-8", "replace")
    found = raw.lower().split()
    distinct = set(found)
    # Square roots spread small shares over more bins.
    binned = [i * BINS + int(np.sqrt(v) * (BINS - 1)) for i, v in enumerate(structure(raw, found, len(distinct)))]
    hashed = np.fromiter(map(crc32, distinct), np.int64, len(distinct)) % (INDICES - STRUCTURE) + STRUCTURE
    return (np.concatenate([np.array(binned, np.int64), hashed]),
            np.concatenate([np.ones(len(binned)), np.full(len(hashed), 1 / np.sqrt(max(1, len(hashed))))]))


@dataclass
class FactorisationMachine:
    """Weights of single features and factors whose products weigh pairs."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds per document, and the summed factors that gradients need."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = 0.5 * (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs, sums

    @classmethod
    def fit(cls, docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12,
            rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Fit by adaptive gradient steps over small batches."""
        rng = np.random.default_rng(seed)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self = cls(float(np.log(share / (1 - share))), np.zeros(INDICES), rng.normal(0, 0.02, (INDICES, FACTORS)))
        seen_w, seen_f, seen_b = np.full(INDICES, 1e-3), np.full((INDICES, FACTORS), 1e-3), 1e-3
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for lo in range(0, len(order), 128):
                batch = order[lo:lo + 128]
                index, value, starts = flat([docs[i] for i in batch])
                z, sums = self.margins(index, value, starts)
                error = (sigmoid(z) - labels[batch]) / len(batch)
                doc = np.repeat(np.arange(len(batch)), np.diff([*starts, len(index)]))
                used, at = np.unique(index, return_inverse=True)
                each = error[doc] * value
                step = np.bincount(at, each) + decay * self.weights[used]
                seen_w[used] += step ** 2
                self.weights[used] -= rate * step / np.sqrt(seen_w[used])
                pull = each[:, None] * (sums[doc] - self.factors[index] * value[:, None])
                step = np.stack([np.bincount(at, p) for p in pull.T], 1) + decay * self.factors[used]
                seen_f[used] += step ** 2
                self.factors[used] -= rate * step / np.sqrt(seen_f[used])
                seen_b += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen_b)
        self.weights, self.factors = self.weights.astype(np.float32), self.factors.astype(np.float32)
        return self


def flat(docs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature lists of several documents as one, with each document's start."""
    sizes = np.array([len(i) for i, _ in docs])
    return np.concatenate([i for i, _ in docs]), np.concatenate([v for _, v in docs]), np.cumsum(sizes) - sizes


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit on at most ``sample`` labelled documents (doc_id, quality 0/1).

    Only their features reach the driver. Without any labelled document, or
    with one class alone, the model scores by the share of good labels, 0.5
    where there are none.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "i": [i.astype(np.int32) for i, _ in found], "v": [v[-1] for _, v in found]})

    rows = map_rows(labelled(docs, labels, "quality", sample), extract,
                    "doc_id long, label int, i array<int>, v double").toPandas().sort_values("doc_id")
    if not len(rows):
        return FactorisationMachine(0.0, np.zeros(INDICES, np.float32), np.zeros((INDICES, FACTORS), np.float32))
    index = [np.asarray(i, np.int64) for i in rows["i"]]
    known = [(i, np.where(i < STRUCTURE, 1.0, v)) for i, v in zip(index, rows["v"], strict=True)]
    return FactorisationMachine.fit(known, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is good.

    Null and empty texts are scored by their structure; repeated rows are
    scored alike; an empty table gives no rows. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some = batch.iloc[lo:lo + 500]
                z, _ = shared.value.margins(*flat([features(t) for t in some["text"]]))
                yield pd.DataFrame({"doc_id": some["doc_id"], "score": sigmoid(z)})

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score,
                    "doc_id long, score double")
