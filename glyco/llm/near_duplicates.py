"""Near-duplicate documents by exact n-gram Jaccard similarity.

Every document is the set of its word shingles, written in one global order:
rare shingles by hash, the corpus' most frequent ones last. Two sets that
overlap enough must then share a shingle near their beginnings, and sets that
begin alike lie on one path of a prefix tree.

1. Documents with equal sets form one class, of which one goes on.
2. Classes that agree in several minimum hashes are compared with the first of them.
   This joins most copies of a text to one group in a linear number of steps.
3. Among shingles in the sets' beginnings, those that still occur in two
   groups give the remaining pairs. Links inside a group can't change it, so
   a text with a million edited copies adds nothing here.
4. Pairs are compared per probe set: the other sets form a prefix tree, whose
   shared paths are overlapped once and whose subtrees are left as soon as
   what remains of a set is too short to reach the similarity.

Steps 2 and 3 together find a path of links between any two documents that
have one; no shingle, partner or group is ever dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from glyco.llm.components import connected_components
from glyco.llm.text import gram_hashes, map_rows, mix, presence, present, word_hashes, words
from glyco.session import materialize

#: Frequent shingles that are placed last (16 bytes each on every worker).
#: The table only steers the order; results are the same without it.
ORDERED = 100_000
#: Documents of one batch in which a shingle counts as frequent.
FREQUENT = 2
#: Minimum hashes per document in step 2.
SKETCH = np.arange(1, 7, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
#: How many of them must agree; pairs that fall short are left to step 3.
AGREED = 3
#: Sets compared with one probe in one task.
PROBED = 500
#: First shingles by which a probe's partners are put in the tree's order.
PATH = 6


def shingles(text: str | None, n: int = 5) -> np.ndarray:
    """Distinct hashes of the text's n-word shingles, ascending.

    A text of fewer words is one shingle of all its words; a text without
    words has none.
    """
    hashes = word_hashes(words(text))
    return np.unique(gram_hashes(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def frequent_shingles(docs: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ranks of the most repeated shingles, at most ``ORDERED``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = np.concatenate([np.zeros(0, np.uint64), *(shingles(t, n) for t in batch["text"])])
            every.sort()
            found = np.unique(every[FREQUENT - 1:][every[FREQUENT - 1:] == every[:max(0, len(every) - FREQUENT + 1)]])
            times = np.searchsorted(every, found, "right") - np.searchsorted(every, found)
            yield pd.DataFrame({"shingle": found.view(np.int64), "times": times})

    counted = map_rows(docs.select("text"), count, "shingle long, times long").groupBy("shingle") \
        .agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(ORDERED).toPandas()
    hashes = counted["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], (len(hashes) - order).astype(np.int64)


def in_order(found: np.ndarray, hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """``found`` in the global order."""
    if not len(hashes):
        return found
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    often = hashes[at] == found
    return np.concatenate([found[~often], found[often][np.argsort(ranks[at[often]])]])


def ordered_sets(docs: DataFrame, n: int, percent: int, shared: Broadcast) -> DataFrame:
    """(doc_id, n, same, mins, head): each document's set and its beginning in the global order.

    ``head`` is the beginning in which any two linked sets share a shingle,
    ``same`` a digest of the whole set.
    """

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                some, rows = batch.iloc[lo:lo + 1000], []
                for text in some["text"]:
                    found = shingles(text, n)
                    head = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
                    rows.append((
                        len(found), xxh3_128_hexdigest(found.tobytes()),
                        [int(mix(found * m).min().view(np.int64)) for m in SKETCH] if len(found) else [],
                        (in_order(found, *shared.value)[:head] >> np.uint64(16)).view(np.int64)))
                out = pd.DataFrame(rows, columns=["n", "same", "mins", "head"])
                out.insert(0, "doc_id", some["doc_id"].to_numpy())
                yield out

    return map_rows(docs, build, "doc_id long, n long, same string, mins array<long>, head array<long>")


class PrefixTree:
    """Overlaps of one probe set with sets that arrive path by path.

    Only the path to the latest set is kept. ``misses[d]`` counts the first d
    shingles on it that the probe lacks, so a set that branches off at depth
    d goes on from there, and one whose branch already misses too many is
    left without looking at the rest of it.
    """

    STEP = 256

    def __init__(self, probe: np.ndarray, percent: int) -> None:
        self.probe, self.percent = np.sort(probe), percent
        self.path, self.misses = probe[:0], np.zeros(1, np.int64)

    def linked(self, found: np.ndarray) -> bool:
        known = min(len(self.misses) - 1, len(found))
        differs = self.path[:known] != found[:known]
        depth = int(differs.argmax()) if differs.any() else known
        total = len(found) + len(self.probe)
        # (100 + p) * overlap >= p * total is the similarity in whole numbers.
        needed = -(-self.percent * total // (100 + self.percent))
        spare = len(found) - needed
        if self.misses[depth] > spare or len(self.probe) < needed:
            return False
        self.path, misses = found, [self.misses[:depth + 1]]
        while depth < len(found) and misses[-1][-1] <= spare:
            step = found[depth:depth + self.STEP]
            at = np.minimum(np.searchsorted(self.probe, step), len(self.probe) - 1)
            misses.append(misses[-1][-1] + np.cumsum(self.probe[at] != step))
            depth += len(step)
        self.misses = np.concatenate(misses)
        return bool(self.misses[-1] <= spare)


def texts_of(docs: DataFrame, ids: DataFrame, n: int, shared: Broadcast) -> DataFrame:
    """(other, path, packed) of the documents named in ``ids``, and few others.

    A compressed text takes less than half the room of its shingles, so the
    comparing tasks get texts and build the sets again.
    """
    bits = docs.sparkSession.sparkContext.broadcast(presence(ids, F.col("other")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            kept = batch.filter(pa.array(present(bits.value, batch.column("doc_id").to_numpy())))
            texts = kept.column("text").to_pylist()
            paths = [in_order(shingles(t, n), *shared.value)[:PATH].view(np.int64) for t in texts]
            yield pa.record_batch({
                "other": kept.column("doc_id"), "path": pa.array(paths, pa.list_(pa.int64())),
                "packed": pa.array([pack(t.encode("utf-8", "replace")) for t in texts], pa.binary())})

    return map_rows(docs.where("doc_id is not null and text is not null"), choose,
                    "other long, path array<long>, packed binary", arrow=True)


def beginnings(every: DataFrame, shared: DataFrame) -> DataFrame:
    """(doc_id, n, at, shingle) of the sets' beginnings, for shingles that may be in ``shared``."""
    bits = every.sparkSession.sparkContext.broadcast(presence(shared, F.col("shingle")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head = batch.column("head")
            sizes, found = np.diff(head.offsets.to_numpy()), head.flatten().to_numpy()
            kept = np.flatnonzero(present(bits.value, found))
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(found)) - (np.cumsum(sizes) - sizes)[row]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").to_numpy()[row[kept]], "n": batch.column("n").to_numpy()[row[kept]],
                "at": at[kept], "shingle": found[kept]})

    return map_rows(every.where("n > 0 and doc_id is not null").select("doc_id", "n", "head"), choose,
                    "doc_id long, n long, at long, shingle long", arrow=True)


def linked_pairs(pairs: DataFrame, docs: DataFrame, n: int, percent: int, shared: Broadcast) -> DataFrame:
    """Those of the pairs (probe, other) whose sets are similar enough, as (a, b).

    A probe with many others is dealt out to several tasks; each holds the
    probe and one path of the tree.
    """
    parts = pairs.groupBy("probe").agg(F.ceil(F.count("*") / PROBED).alias("parts"))
    dealt = pairs.join(parts, "probe").select(
        "probe", F.pmod(F.xxhash64("other"), F.col("parts")).alias("part"), "other")
    probes = dealt.select("probe", "part").distinct().withColumn("other", F.col("probe"))
    wanted = materialize(probes.withColumn("kind", F.lit(0)).unionByName(dealt.withColumn("kind", F.lit(1))),
                         pairs.sparkSession, "comparisons")
    rows = wanted.join(texts_of(docs, wanted, n, shared), "other") \
        .repartition("probe", "part").sortWithinPartitions("probe", "part", "kind", "path")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, unpack = None, zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for probe, other, kind, packed in zip(*(batch[c] for c in ("probe", "other", "kind", "packed")), strict=True):
                ordered = in_order(shingles(unpack(packed).decode(), n), *shared.value)
                if kind == 0:
                    tree = PrefixTree(ordered, percent)
                elif len(tree.probe) and tree.linked(ordered):
                    found.append((probe, other))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return map_rows(rows.drop("path"), compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of ``percent`` or more.

    Returns doc_id, n_shingles (size of the set) and component_id, the
    smallest doc_id that links lead to. A document without words or without
    partner is its own group. Rows that share a doc_id count as one document
    that links wherever one of its texts does; rows without a doc_id link with
    nothing and keep a null group. An empty table gives no rows. Other columns
    of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = spark.sparkContext.broadcast(frequent_shingles(docs, n))
    every = materialize(ordered_sets(docs, n, percent, shared), spark, "shingle_sets")
    usable = every.where("n > 0 and doc_id is not null")
    classes = usable.groupBy("same").agg(F.min("doc_id").alias("first"))
    members = materialize(usable.select("doc_id", "same").join(classes, "same").select("doc_id", "first"), spark, "classes")
    firsts = members.where("doc_id = first").select("doc_id").distinct()

    sketched = usable.select("doc_id", "mins").join(firsts, "doc_id", "left_semi") \
        .select("doc_id", F.posexplode("mins").alias("j", "least"))
    probes = sketched.groupBy("j", "least").agg(F.min("doc_id").alias("probe"), F.max("doc_id").alias("last")) \
        .where("probe < last")
    alike = sketched.join(probes, ["j", "least"]).where("probe <> doc_id") \
        .groupBy("probe", F.col("doc_id").alias("other")).count().where(F.col("count") >= AGREED).drop("count")
    close = materialize(linked_pairs(alike, docs, n, percent, shared), spark, "links")

    groups = materialize(firsts.join(connected_components(close).withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .select("doc_id", F.coalesce("component", "doc_id").alias("g")), spark, "groups")
    mixed = materialize(usable.select("doc_id", "head").join(groups, "doc_id").select("g", F.explode("head").alias("shingle"))
                        .groupBy("shingle").agg(F.min("g").alias("low"), F.max("g").alias("high"))
                        .where("low < high").select("shingle"), spark, "shared")
    left = materialize(beginnings(every, mixed).join(mixed, "shingle").join(groups, "doc_id"), spark, "beginnings")
    right = left.select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("doc_id", "n", "g", "at")])
    reach = F.least(F.col("n") - F.col("at"), F.col("n_2") - F.col("at_2"))
    across = left.join(right, "shingle").where(F.col("g") < F.col("g_2")) \
        .where((100 + percent) * reach >= percent * (F.col("n") + F.col("n_2"))) \
        .select(F.col("doc_id").alias("probe"), F.col("doc_id_2").alias("other")).distinct()
    across = materialize(across, spark, "pairs")
    links = close.union(linked_pairs(across, docs, n, percent, shared)).union(members.where("doc_id <> first"))

    return every.select("doc_id", F.col("n").alias("n_shingles")).join(
        connected_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
