"""Removal of long passages that occur more than once in the corpus.

Every byte goes that is covered by a string of 200 bytes which also starts
somewhere else, in the same text or another one; overlapping ones count, and all
copies go. Texts are UTF-8 bytes, and no string crosses from one text to the next.

Sorting all suffixes would show these strings as neighbours with a long common
prefix, at several times the corpus in memory or on disk. Equal strings also
agree in everything inside them, so suffixes are told apart in steps that each
look only at what the step before left open:

1. Every start of a 200-byte string gets, as its *key*, the least hash of the
   50-byte strings inside. Neighbouring starts mostly share one, so a text
   becomes about one *stretch* of starts for every 80 bytes (:func:`stretches`).
2. Stretches meet by key. A key found once ends the search for its stretch; a
   stretch that reads exactly like another one repeats as a whole.
3. What is left, mostly the surroundings of edits in near copies, is compared
   start by start among the stretches with one key (:func:`repeated_starts`).

Common passages make common keys. Their stretches are compared in one task only
up to a fixed number; beyond it, each start becomes a row that is counted by its
own hash, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyco.llm.text import map_rows
from glyco.session import materialize

#: Length of a repeated string, and of the strings inside it that give the key.
LENGTH, INNER = 200, 50
#: Bytes hashed at a time; longer texts are cut into overlapping blocks.
BLOCK = 1 << 20
#: Stretches with one key that a task compares at most.
TOGETHER = 50_000

_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(50).integers(0, 2**64, 256, dtype=np.uint64)
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)


class Hashes:
    """64-bit hashes of any substring of up to BLOCK + LENGTH bytes."""

    up = down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray) -> None:
        if len(Hashes.up) <= len(data):
            size = max(len(data), BLOCK + LENGTH) + 1
            Hashes.up = np.cumprod(np.full(size, _BASE, np.uint64))
            Hashes.down = np.cumprod(np.full(size, pow(_BASE, -1, 2**64), np.uint64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * self.up[:len(data)], out=self.sums[1:])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(32)
        x *= _SCRAMBLE
        x ^= x >> np.uint64(29)
        return x

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def each(self, length: int) -> np.ndarray:
        """Hash of every substring of one length."""
        n = max(len(self.sums) - length, 0)
        return self._mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])


def _sliding(x: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """Least or largest value of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        x, step = pick(x[:-step], x[step:]), 2 * step
    return pick(x[:len(x) - (width - step)], x[width - step:]) if step < width else x


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, count, key, content, periodic) of the stretches of joined texts.

    ``ends`` says where each text ends. ``content`` is a hash of all bytes that the
    strings of the stretch cover; ``periodic`` marks stretches in which the key's
    string returns, so that one of its strings may repeat inside it.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    width = LENGTH - INNER + 1
    hashes = Hashes(data)
    inner = hashes.each(INNER)
    keys = _sliding(inner, width, np.minimum)
    # Places whose hash is the least of some string around them.
    padded = np.concatenate([np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)])
    least = np.flatnonzero(inner == _sliding(padded, width, np.maximum))
    again = (inner[least[1:]] == inner[least[:-1]]) & (np.diff(least) <= width)
    returns = np.concatenate([[0], np.cumsum(np.bincount(least[1:][again], minlength=len(inner)))])

    begins = np.concatenate([[0], ends[:-1]])
    holds = ends - begins >= LENGTH
    inside = np.zeros(len(data) + 1, np.int8)
    inside[begins[holds]] = 1
    inside[ends[holds] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:len(keys)], dtype=np.int8) > 0
    change = np.ones(len(keys) + 1, bool)
    change[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
    change[begins[holds]] = True
    change = np.flatnonzero(change)
    start, stop = change[:-1], change[1:]
    start, stop = start[inside[start]], stop[inside[start]]
    periodic = returns[stop + width - 1] - returns[start + 1] > 0
    return start, stop - start, keys[start], hashes.between(start, stop + LENGTH - 1), periodic


def repeated_starts(parts: list[bytes], group: np.ndarray) -> list[np.ndarray]:
    """For each part, its starts whose 200-byte string starts again in a part of the same group, or in itself."""
    sizes = np.array([len(p) for p in parts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(parts), np.uint8)
    count = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(parts)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    found = np.empty(len(owner), np.uint64)
    at, done = 0, 0
    while at < len(parts):  # hash some parts at a time
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK, "right")))
        first = ends[at - 1] if at else 0
        begin = (np.repeat(ends[at:to] - sizes[at:to] - first, count[at:to]) + place[done:done + count[at:to].sum()])
        found[done:done + len(begin)] = Hashes(data[first:ends[to - 1]]).each(LENGTH)[begin]
        at, done = to, done + len(begin)
    found += group[owner].astype(np.uint64) * np.uint64(_BASE)
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    twice = np.zeros(len(found), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return np.split(place[twice], np.searchsorted(owner[twice], np.arange(1, len(parts))))


def _ranges(starts: np.ndarray) -> list[tuple[int, int]]:
    """Ascending numbers as (first, count) of consecutive ones."""
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    return [(int(x[0]), len(x)) for x in np.split(starts, cuts) if len(x)]


TEXT = ("hash_a", "hash_b")  # two hashes stand for a text: copies have the same passages


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"hash_a": F.xxhash64(text), "hash_b": F.xxhash64(F.lit(1), text)})


def _all_stretches(docs: DataFrame) -> DataFrame:
    """(hash_a, hash_b, start, count, key, content, periodic) of every text."""
    names = [*TEXT, "start", "count", "key", "content", "periodic"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in (0, 1))
            texts = [t.encode("utf-8", "replace") for t in batch.column(2).to_pylist()]
            cut = [(i, x) for i, t in enumerate(texts) for x in range(0, max(len(t) - LENGTH + 1, 0), BLOCK)]
            while cut:
                some, size = [], 0
                while cut and (not some or size < BLOCK):
                    i, x = cut.pop()
                    some.append((i, x, texts[i][x:x + BLOCK + LENGTH - 1]))
                    size += len(some[-1][2])
                text, offset = (np.array([s[k] for s in some]) for k in (0, 1))
                ends = np.cumsum([len(s[2]) for s in some])
                start, *rest = stretches(np.frombuffer(b"".join(s[2] for s in some), np.uint8), ends)
                part = np.searchsorted(ends, start, "right")
                begins = np.concatenate([[0], ends[:-1]])
                columns = [a[text[part]], b[text[part]], start - begins[part] + offset[part], *rest]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)

    return map_rows(docs.select(*TEXT, F.coalesce("text", F.lit("")).alias("text")).where(f"octet_length(text) >= {LENGTH}"),
                    each, "hash_a long, hash_b long, start long, count long, key long, content long, periodic boolean",
                    arrow=True)


def _compared(parts: DataFrame) -> DataFrame:
    """(hash_a, hash_b, start, count) of repeated starts among parts with the same key, in one task a key."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def result(some: list[tuple]) -> pa.RecordBatch:
            found = []
            if some:
                group = np.unique([r[0] for r in some], return_inverse=True)[1]
                for (_, a, b, start, _), again in zip(some, repeated_starts([r[4] for r in some], group)):
                    found += [(a, b, start + x, n) for x, n in _ranges(again)]
            columns = zip(*found) if found else [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*TEXT, "start", "count"])

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if rows and row[0] != rows[-1][0] and len(rows) > 5_000:
                    yield result(rows)
                    rows = []
                rows.append(row)
        yield result(rows)

    return map_rows(parts.repartition("key").sortWithinPartitions("key").select("key", *TEXT, "start", "part"),
                    each, "hash_a long, hash_b long, start long, count long", arrow=True)


def _counted(parts: DataFrame) -> DataFrame:
    """The same as :func:`_compared`, with one row per start, for keys of any number of parts."""
    starts = parts.select(*TEXT, "start", "part", F.explode(F.sequence(F.lit(0), F.length("part") - LENGTH)).alias("i")) \
        .select(*TEXT, (F.col("start") + F.col("i")).alias("start"), F.expr(f"substring(part, i + 1, {LENGTH})").alias("s")) \
        .select(*TEXT, "start", F.xxhash64("s").alias("s"), F.xxhash64(F.lit(1), "s").alias("t"))
    twice = starts.groupBy("s", "t").count().where("count > 1").select("s", "t")
    return starts.join(twice, ["s", "t"]).select(*TEXT, "start", F.lit(1).cast("long").alias("count"))


def repeated_spans(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """(hash_a, hash_b, spans): the byte ranges to remove from each text that has some, as (start, end)."""
    by_key = Window.partitionBy("key")
    near = by_key.orderBy("content")
    same = [F.coalesce(f("content").over(near) == F.col("content"), F.lit(False)) for f in (F.lag, F.lead)]
    met = _all_stretches(docs).withColumns({"whole": same[0] | same[1], "copy": same[0], "members": F.count("*").over(by_key)}) \
        .where("members > 1 or periodic") \
        .withColumns({"open": F.max(~F.col("whole")).over(by_key), "distinct": F.sum((~F.col("copy")).cast("int")).over(by_key)})
    spark = docs.sparkSession
    met = materialize(met.select(*TEXT, "start", "count", "key", "whole", "distinct",
                                 (F.col("open") & ~F.col("copy")).alias("open")), spark, "shared_stretches")

    wanted = met.where("open").groupBy(*TEXT).agg(F.collect_set(F.struct("start", "count", "key", "distinct")).alias("wanted"))
    parts = docs.select(*TEXT, "text").join(wanted, list(TEXT)).select(*TEXT, F.explode(F.expr(f"""
        transform(wanted, w -> struct(w.start, w.key, w.distinct,
            substring(cast(text as binary), int(w.start + 1), int(w.count + {LENGTH - 1})) as part))""")).alias("p")) \
        .select(*TEXT, "p.*").dropDuplicates([*TEXT, "start"])
    parts = materialize(parts, spark, "open_stretches")
    found = _compared(parts.where(F.col("distinct") <= together)) \
        .union(_counted(parts.where(F.col("distinct") > together))) \
        .union(met.where("whole").select(*TEXT, "start", "count"))
    return found.groupBy(*TEXT).agg(F.collect_set(F.struct("start", (F.col("start") + F.col("count") + LENGTH - 1)
                                                           .alias("end"))).alias("spans"))


def without_repeated_passages(docs: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Documents with all repeated passages removed.

    Returns doc_id, ``n_bytes`` of the text, ``n_removed``, ``n_spans`` (removed
    runs of bytes) and ``kept``, the other bytes, joined. ``kept`` is binary: a
    passage may begin or end inside a character.

    One row per input row. Repeated rows repeat each other, so both lose all text
    from 200 bytes on. A null text is an empty one; texts under 200 bytes stay as
    they are; an empty table gives no rows; further columns are ignored.
    """
    docs = _identified(docs.select("doc_id", "text"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, kept, at, n = (text or "").encode("utf-8", "replace"), [], 0, 0
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > at or not n:
                        kept.append(data[at:span[0]])
                        n += 1
                    at = max(at, span[1])
                kept = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(repeated_spans(docs, together), list(TEXT), "left").select("doc_id", "text", "spans")
    return map_rows(joined, each, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary", arrow=True)
