"""Language of a text by sparse logistic regression on character n-grams.

Runs of one to three letters, hashed to a fixed number of indices, are
weighted by how few documents of the corpus have them. One weight per n-gram
and language is learned with the follow-the-regularised-leader rule, whose L1
part leaves most weights at zero; a temperature fitted on documents set aside
makes the scores usable as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyco.llm.text import map_rows

#: N-gram indices, and documents used for fitting the weights.
INDICES, SAMPLE = 1 << 13, 4000
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs.

    ASCII characters other than letters count as spaces.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").copy()
    codes[(codes < 97) | (codes > 122) & (codes < 128)] = 32
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:] + np.uint32(1)
    keys = [codes * np.uint32(0xC2B2AE35), pairs * np.uint32(0x27D4EB2F), triples * np.uint32(0x165667B1)]
    return np.bincount(np.concatenate(keys) >> np.uint32(19), minlength=INDICES)


@dataclass
class LanguageModel:
    """Languages, document rarity of the n-grams, weights and temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """TF-IDF vectors of unit length, one per row of counts."""
        found = np.log1p(counts, dtype=np.float32) * self.rarity
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        z = self.weigh(counts) @ self.weights / self.temperature
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def fit(self, counts: np.ndarray, labels: np.ndarray, epochs: int = 6, alpha: float = 2.0, beta: float = 1.0,
            l1: float = 2e-3, l2: float = 1e-3) -> None:
        """Follow the regularised leader over small batches; then fit the temperature.

        Every fifth document is set aside for the temperature.
        """
        aside = np.arange(len(labels)) % 5 == 4
        x, target = self.weigh(counts), np.eye(len(self.languages), dtype=np.float32)[labels]
        total, squares = np.zeros_like(self.weights), np.zeros_like(self.weights)
        learned = np.flatnonzero(~aside)
        for epoch in range(epochs):
            order = np.random.default_rng(epoch).permutation(learned)
            for lo in range(0, len(order), 64):
                some = order[lo:lo + 64]
                z = x[some] @ self.weights
                p = np.exp(z - z.max(1, keepdims=True))
                step = x[some].T @ (p / p.sum(1, keepdims=True) - target[some]) / len(some)
                grown = squares + step ** 2
                total += step - (np.sqrt(grown) - np.sqrt(squares)) / alpha * self.weights
                squares = grown
                self.weights = np.where(np.abs(total) <= l1, 0, (np.sign(total) * l1 - total)
                                        / ((beta + np.sqrt(squares)) / alpha + l2)).astype(np.float32)
        if aside.any():
            z = x[aside] @ self.weights

            def loss(t: float) -> float:
                s = z / t - (z / t).max(1, keepdims=True)
                return float((np.log(np.exp(s).sum(1)) - s[np.arange(len(s)), labels[aside]]).mean())

            self.temperature = min(np.geomspace(0.05, 5, 41), key=loss)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fit on the text and lang of ``docs``; rows lacking either are left out.

    Rarity is counted over all of them, the weights are fitted on ``sample``
    documents chosen by hash. None where no row can be learned from.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, docs_seen = np.zeros(INDICES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += gram_counts(text) > 0
            docs_seen += len(batch)
        yield pd.DataFrame({"i": np.arange(-1, INDICES), "n": [docs_seen, *seen]})

    n = map_rows(known.select("text"), presence, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")) \
        .toPandas().sort_values("i")["n"].to_numpy()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [gram_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "i": [np.flatnonzero(c).astype(np.int32) for c in found],
                                "n": [c[c > 0].astype(np.int32) for c in found]})

    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    rows = map_rows(known.join(F.broadcast(chosen), "doc_id"), extract,
                    "doc_id long, lang string, i array<int>, n array<int>").toPandas().sort_values("doc_id")
    if not len(rows):
        return None
    counts = np.zeros((len(rows), INDICES), np.float32)
    for row, i, c in zip(counts, rows["i"], rows["n"], strict=True):
        row[i] = c
    languages = sorted(rows["lang"].unique())
    model = LanguageModel(languages, np.log((1 + n[0]) / (1 + n[1:])).astype(np.float32) + 1,
                          np.zeros((INDICES, len(languages)), np.float32))
    model.fit(counts, np.searchsorted(languages, rows["lang"].to_numpy(str)))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row's whole text.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text under a null model. Repeated rows are judged alike; an empty
    table gives no rows. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some, model = batch.iloc[lo:lo + 500], shared.value
                lang, score = np.full(len(some), UNKNOWN, object), np.zeros(len(some))
                usable = np.flatnonzero([model is not None and has_letter(t) for t in some["text"]])
                if len(usable):
                    p = model.probabilities(np.stack([gram_counts(some["text"].iat[k]) for k in usable]))
                    lang[usable], score[usable] = np.array(model.languages, object)[p.argmax(1)], p.max(1)
                yield pd.DataFrame({"doc_id": some["doc_id"], "lang_pred": lang, "score": score})

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), judge,
                    "doc_id long, lang_pred string, score double")
