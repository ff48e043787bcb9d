"""Find benchmark items inside training documents, edited copies included.

Each item is looked for by those of its word n-grams that are rare for it: an
n-gram that the corpus repeats far more often than the item's others says
nothing. At least half of an item's n-grams always remain, so an item copied
into a million documents is found in all of them. Where a document holds such
a seed, its words around it are aligned with the item by the Smith-Waterman
method, which bridges replaced, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyco.llm.text import gram_hashes, map_rows, word_hashes

#: Items that the executors hold at a time; a larger benchmark takes several passes.
BLOCK = 20_000
#: Alignment scores of an equal word, a replaced one and a gap.
MATCH, REPLACED, GAP = 2, -1, -1
FILTER_BITS = 20
PUNCTUATION = b".,;:!?\"'()[]*&$%#|"


def plain_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words without letter case and punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(None, PUNCTUATION).split())


@dataclass
class Seeds:
    """Word hashes of the items, and their n-grams with item and place."""

    ids: np.ndarray
    items: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, texts: list[str | None], n: int) -> Seeds:
        items = [plain_hashes(t) for t in texts]
        grams = [gram_hashes(i, min(n, len(i))) if len(i) else i for i in items]
        every = np.concatenate(grams)
        order = np.argsort(every, kind="stable")
        sizes = list(map(len, grams))
        place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(ids, items, every[order], np.repeat(np.arange(len(items)), sizes)[order], place[order])

    def lengths(self, n: int) -> list[int]:
        """n, and the lengths of items shorter than n words."""
        return sorted({min(n, len(i)) for i in self.items if len(i)})

    def sieve(self) -> np.ndarray:
        bits = np.zeros(1 << FILTER_BITS, bool)
        bits[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        return bits

    def hits(self, found: np.ndarray, lengths: list[int], sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a text where a known n-gram begins, and its first index in ``grams``."""
        at, which = [], []
        for n in lengths:
            grams = gram_hashes(found, n)
            likely = np.flatnonzero(sieve[grams >> np.uint64(64 - FILTER_BITS)])
            first = np.searchsorted(self.grams, grams[likely])
            sure = self.grams[np.minimum(first, len(self.grams) - 1)] == grams[likely]
            at.append(likely[sure])
            which.append(first[sure])
        return np.concatenate(at), np.concatenate(which)


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and the place in ``passage`` where it ends."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, REPLACED))
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def matches(found: np.ndarray, seeds: Seeds, rare: np.ndarray, lengths: list[int], sieve: np.ndarray,
            least: float) -> list[tuple[int, float, int]]:
    """(item, score, end) of the items that a text's words hold."""
    at, first = seeds.hits(found, lengths, sieve)
    last = np.searchsorted(seeds.grams, seeds.grams[first], "right")
    copies = last - first
    entry = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    at, keep = np.repeat(at, copies), rare[entry]
    item, shift = seeds.item[entry[keep]], (at - seeds.place[entry])[keep]
    best: dict[int, tuple[float, int]] = {}
    order = np.lexsort((shift, item))
    reach = None
    for k, s in zip(item[order].tolist(), shift[order].tolist(), strict=True):
        words_ = seeds.items[k]
        if reach is not None and reach[0] == k and s <= reach[1]:
            continue
        slack = len(words_) // 2 + 2
        reach = (k, s + slack // 2)
        begin = max(0, s - slack)
        passage = found[begin:s + len(words_) + slack]
        if np.isin(words_, passage).mean() < least:
            continue
        score, end = align(passage, words_)
        score /= MATCH * len(words_)
        if score >= least and score > best.get(k, (0, 0))[0]:
            best[k] = (score, begin + end)
    return [(k, s, e) for k, (s, e) in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, n: int = 3, least: float = 0.5) -> DataFrame:
    """Pairs of documents and benchmark items that share the item's words.

    Returns doc_id, item_id, score (1 for a full copy; ``least`` and more are
    reported) and word_end, the place in the document behind the last aligned
    word. Letter case and punctuation don't count. Null or empty texts and items match nothing; repeated rows are
    reported once per pair; with an empty table on either side the result is
    empty. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    blocks, found = max(1, -(-items.count() // BLOCK)), []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().toPandas()
        seeds = Seeds.of(own["item_id"].to_numpy(), own["text"].tolist(), n) if len(own) else None
        if seeds is not None and len(seeds.grams):
            found.append(_find_block(docs, seeds, n, least))
    if not found:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, word_end long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"), F.max_by("word_end", "score")
                                                  .alias("word_end"))


def _find_block(docs: DataFrame, seeds: Seeds, n: int, least: float) -> DataFrame:
    shared, lengths = docs.sparkSession.sparkContext.broadcast(seeds), seeds.lengths(n)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = shared.value
        sieve, seen = seeds.sieve(), np.zeros(len(seeds.grams), np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[np.unique(seeds.hits(plain_hashes(text), lengths, sieve)[1])] += 1
        yield pd.DataFrame({"gram": np.flatnonzero(seen), "n": seen[seen > 0]})

    counted = map_rows(docs.select("text"), count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(len(seeds.grams))
    often[counted["gram"]] = counted["n"]
    often = often[np.searchsorted(seeds.grams, seeds.grams)]
    usual = pd.Series(often).groupby(seeds.item).transform("median").to_numpy()
    rare = docs.sparkSession.sparkContext.broadcast(often <= 4 * usual + 4)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = shared.value
        sieve = seeds.sieve()
        for batch in batches:
            rows = [(doc_id, seeds.ids[k], score, end) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for k, score, end in matches(plain_hashes(text), seeds, rare.value, lengths, sieve, least)]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "word_end"])

    return map_rows(docs, search, "doc_id long, item_id long, score double, word_end long")
