"""Toxicity of texts by a small convolutional network.

Words are looked up by hash: a word's embedding is the sum of those of the
word and of its beginnings of several lengths, so unseen endings of a known
stem count too. Filters over one, two and three neighbouring words run along the
whole text, and each one's strongest response feeds a logistic output. The
network is trained in numpy. Decision thresholds are calibrated per language
(recognised by its function words) and mapped to one common score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyco.llm.languages import COMMON_WORDS
from glyco.llm.text import labelled, map_rows, sigmoid, words

#: Labelled documents used for fitting; embedding size; filters per width.
SAMPLE, SIZE, FILTERS, WIDTHS = 8000, 8, 8, (1, 2, 3)
#: Bytes of the beginnings that a word shares its embedding with; keys per word.
STEMS = (4, 5, 6, 7, 8)
KEYS = 1 + len(STEMS)
#: Toxic texts that a language needs for a threshold of its own.
CALIBRATED = 5
#: Score that stands for each language's decision threshold.
DECISION = 0.7
PUNCTUATION = b".,;:!?\"'()*&$%#|"
LANGUAGES = sorted(COMMON_WORDS)
SPOKEN = {w.encode(): np.array([w in COMMON_WORDS[k] for k in LANGUAGES], np.float32)
          for own in COMMON_WORDS.values() for w in own}


def word_keys(word: bytes) -> list[int]:
    """Hashes of a word and of its stems."""
    word = word.strip(PUNCTUATION)
    return [crc32(word), *[crc32(b"%d" % n + word[:n]) for n in STEMS]]


def flatten(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' keys, their languages, the words' places, and each text's start.

    Place 0 is a gap; two gaps end every text, so no filter spans two texts.
    """
    order: dict[bytes, int] = {b"": 0}
    places, starts = [], []
    for text in texts:
        starts.append(len(places))
        places += [order.setdefault(w, len(order)) for w in words(text)]
        places += (0, 0)
    keys = np.array([word_keys(w) for w in order], np.int64)
    nothing = np.zeros(len(LANGUAGES), np.float32)
    spoken = np.array([SPOKEN.get(w, nothing) for w in order])
    return keys, spoken, np.array(places, np.int64), np.array(starts, np.int64)


def language_groups(spoken: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Index of each text's likeliest language; one past the last if it has no known word."""
    counts = np.add.reduceat(spoken[places], starts)
    return np.where(counts.max(1) > 0, counts.argmax(1), len(LANGUAGES))


@dataclass
class ToxicityNetwork:
    """Keys of known words and stems, their embeddings, filters and output weights."""

    keys: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray] = field(default_factory=list)
    output: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS * len(WIDTHS)))
    bias: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def rows(self, keys: np.ndarray) -> np.ndarray:
        """Embedding rows of keys; row 0, which stays zero, for unknown ones."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at + 1, 0)

    def responses(self, vectors: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """Each filter's response at every place, per width."""
        out = []
        for width, weights in zip(WIDTHS, self.filters, strict=True):
            found = (vectors @ weights[0])[places]
            for k in range(1, width):
                found[:-k] += (vectors @ weights[k])[places[k:]]
            out.append(found)
        return out

    def margins(self, vectors: np.ndarray, places: np.ndarray, starts: np.ndarray) -> np.ndarray:
        pooled = [np.maximum.reduceat(r, starts) for r in self.responses(vectors, places)]
        return np.maximum(np.concatenate(pooled, 1), 0) @ self.output + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability per text, with the language's threshold at ``DECISION``."""
        keys, spoken, places, starts = flatten(texts)
        vectors = self.embeddings[self.rows(keys)].sum(1)
        vectors[0] = 0
        z = self.margins(vectors, places, starts)
        shift = np.log(DECISION / (1 - DECISION))
        return sigmoid(z - self.thresholds[language_groups(spoken, places, starts)] + shift)

    def train(self, docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, rate: float = 0.02) -> None:
        """Gradient steps over batches of texts: rows of each distinct word, and the words' places.

        Only the place of each filter's strongest response gets a gradient.
        The first embedding entry starts as the log-odds of its word among
        toxic texts, which the first filter of each width reads.
        """
        rng = np.random.default_rng(11)
        self.filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS]
        for weights in self.filters:
            weights[:, 0, 0] = 1 / len(weights)
        self.output = np.full(FILTERS * len(WIDTHS), 0.1)
        self.output[::FILTERS] = 0.5
        self.bias = -2.0
        seen = {k: 1e-2 for k in ("e", "f0", "f1", "f2", "o", "b")}
        seen["e"] = np.full(len(self.embeddings), 1e-2)
        gap = np.zeros((2, KEYS), np.int64)
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for lo in range(0, len(order), 64):
                batch = order[lo:lo + 64]
                parts = [np.concatenate([docs[i][0][docs[i][1]], gap]) for i in batch]
                starts = np.cumsum([0, *map(len, parts)])
                rows = np.concatenate(parts)
                vectors, every = self.embeddings[rows].sum(1), np.arange(len(rows))
                best, tops = [], []
                for found in self.responses(vectors, every):
                    at = np.array([a + found[a:b].argmax(0) for a, b in zip(starts, starts[1:], strict=False)])
                    best.append(at)
                    tops.append(np.take_along_axis(found, at, 0))
                top = np.maximum(np.concatenate(tops, 1), 0)
                error = (sigmoid(top @ self.output + self.bias) - labels[batch]) / len(batch)
                back = error[:, None] * self.output * (top > 0)
                pulls, touched = [], []
                for k, (width, at) in enumerate(zip(WIDTHS, best, strict=True)):
                    own = back[:, k * FILTERS:(k + 1) * FILTERS]
                    step = np.zeros_like(self.filters[k])
                    for j in range(width):
                        place = np.minimum(at + j, len(rows) - 1)
                        step[j] = np.einsum("bf,bfd->df", own, vectors[place])
                        pull = own[:, :, None] * self.filters[k][j].T[None]
                        pulls.append(np.repeat(pull.reshape(-1, SIZE), KEYS, 0))
                        touched.append(rows[place].reshape(-1))
                    seen[f"f{k}"] += float((step ** 2).mean())
                    self.filters[k] = self.filters[k] - rate * step / np.sqrt(seen[f"f{k}"])
                used, at = np.unique(np.concatenate(touched), return_inverse=True)
                pull = np.concatenate(pulls)
                step = np.stack([np.bincount(at, p) for p in pull.T], 1)
                seen["e"][used] += (step ** 2).mean(1)
                self.embeddings[used] -= rate * step / np.sqrt(seen["e"][used])[:, None]
                self.embeddings[0] = 0
                step = top.T @ error
                seen["o"] += float((step ** 2).mean())
                self.output = self.output - rate * step / np.sqrt(seen["o"])
                seen["b"] += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen["b"])


def best_threshold(z: np.ndarray, labels: np.ndarray) -> float:
    """Middle of the widest gap between margins at which F1 is highest."""
    order = np.argsort(-z)
    z, hits = z[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(z) + 1) + labels.sum())
    below = np.append(z[1:], z[-1] - 2)
    top = np.flatnonzero((f1 >= f1.max() - 1e-12) & (z > below))
    k = top[np.argmax((z - below)[top])] if len(top) else int(f1.argmax())
    return float((z[k] + below[k]) / 2)


def text_counts(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the words of ``texts``, and in how many texts each occurs.

    Texts are counted some at a time, so that memory follows the distinct keys
    and not all keys of all texts.
    """
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for lo in range(0, len(texts), 500):
        found, times = np.unique(np.concatenate([np.unique(t[1:]) for t in texts[lo:lo + 500]]), return_counts=True)
        both, at = np.unique(np.concatenate([keys, found.astype(np.int64)]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(both)).astype(np.int64)
        keys = both
    return keys, counts


def fit_network(rows: pd.DataFrame) -> ToxicityNetwork:
    """Fit on texts given by label, language group, keys of distinct words and the words' places."""
    y, group = rows["label"].to_numpy(float), rows["group"].to_numpy()
    if len(set(y)) < 2:
        return ToxicityNetwork(np.zeros(1, np.int64), np.zeros((2, SIZE)), [np.zeros((w, SIZE, FILTERS)) for w in WIDTHS],
                               thresholds=np.full(len(LANGUAGES) + 1, 5.0))
    words_of = [np.frombuffer(k, np.uint32).reshape(-1, KEYS) for k in rows["keys"]]
    aside = np.arange(len(y)) % 3 == 2
    if len(set(y[~aside])) < 2 or len(set(y[aside])) < 2:
        aside[:] = False
    learned = np.flatnonzero(~aside)
    keys, all_ = text_counts([words_of[i] for i in learned])
    toxic, times = text_counts([words_of[i] for i in learned if y[i]])
    bad = np.zeros(len(keys))
    bad[np.searchsorted(keys, toxic)] = times
    often = all_ >= 3
    keys, bad, good = keys[often], bad[often], (all_ - bad)[often]
    odds = np.log((bad + 0.3) / (y[learned].sum() + 0.6)) - np.log((good + 0.3) / ((1 - y[learned]).sum() + 0.6))
    if not len(keys):
        keys, odds = np.zeros(1, np.int64), np.zeros(1)
    start = np.random.default_rng(3).normal(0, 0.05, (len(keys) + 1, SIZE))
    start[1:, 0], start[0] = odds * 1.5 / KEYS, 0
    network = ToxicityNetwork(keys, start)
    texts = [(network.rows(t).astype(np.int32), np.frombuffer(p, np.int32))
             for t, p in zip(words_of, rows["places"], strict=True)]
    network.train([texts[i] for i in learned], y[learned])

    def margin(found: np.ndarray, places: np.ndarray) -> float:
        vectors = network.embeddings[found].sum(1)
        vectors[0] = 0
        return network.margins(vectors, np.append(places, [0, 0]), np.zeros(1, np.int64))[0]

    z = np.array([margin(*t) for t in texts])
    judged = aside if aside.any() else ~aside
    network.thresholds[:] = best_threshold(z[judged], y[judged])
    for k in range(len(LANGUAGES)):
        own = judged & (group == k)
        if y[own].sum() >= CALIBRATED:
            network.thresholds[k] = best_threshold(z[own], y[own])
    network.embeddings = network.embeddings.astype(np.float32)
    network.filters = [f.astype(np.float32) for f in network.filters]
    return network


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityNetwork:
    """Fit on at most ``sample`` labelled documents (doc_id, toxic 0/1).

    Only hashes of each text's distinct words and their places reach the
    driver. Every third document is kept from training and used for the
    thresholds. A language with fewer than ``CALIBRATED`` toxic texts among
    them takes the threshold of all. Without both classes, every text
    scores alike and below ``DECISION``.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, label, text in zip(batch["doc_id"], batch["label"], batch["text"], strict=True):
                keys, spoken, places, starts = flatten([text])
                yield pd.DataFrame({
                    "doc_id": [doc_id], "label": [label], "group": language_groups(spoken, places, starts),
                    "keys": [keys.astype(np.uint32).tobytes()], "places": [places[:-2].astype(np.int32).tobytes()]})

    return fit_network(map_rows(labelled(docs, labels, "toxic", sample), extract,
                    "doc_id long, label int, group int, keys binary, places binary").toPandas().sort_values("doc_id"))


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """(doc_id, score) of every row: the probability that its whole text is toxic.

    A null or empty text has no response and scores low; repeated rows score
    alike; an empty table gives no rows. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 200):
                some = batch.iloc[lo:lo + 200]
                yield pd.DataFrame({"doc_id": some["doc_id"], "score": shared.value.score(some["text"].tolist())})

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), score,
                    "doc_id long, score double")
