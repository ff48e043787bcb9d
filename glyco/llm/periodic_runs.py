"""Periodic runs: stretches of words that repeat with one period.

A run of period q is a stretch of consecutive words in which words q apart are
equal, whose smallest period is q, which is at least four periods and six words
long, and which neither neighbour continues. Stuttering generators and looped
templates leave such runs; dropping all but the first period of each removes the
stutter and keeps what was said once.

**Finding them.** A run of period q holds a grid point i, a multiple of 3q,
whose word equals the one q further on. For all periods that makes n/3 + n/6 +
... pairs, the harmonic sum. How far such a pair of places agrees to the right
and to the left gives the run (:class:`CommonExtensions`).

Texts are rows, so runs never cross them. A worker takes a bounded batch of
texts at a time; the longest single text sets its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.llm.text import map_rows, word_hashes

#: Every distance modulo 13 is the difference of two of these.
PERIOD, COVER = 13, np.array([0, 1, 3, 9])
#: Least number of periods and of words in a run.
REPEATS, SHORTEST = 4, 6


def _shifts() -> np.ndarray:
    """[a, b]: least step that takes places a and b (modulo PERIOD) into the cover together."""
    inside = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    return np.array([[next(d for d in range(PERIOD) if inside[a + d] and inside[b + d])
                      for b in range(PERIOD)] for a in range(PERIOD)])


class CommonExtensions:
    """How many words agree from two places on, answered without scanning them.

    Only the suffixes at places of a difference cover are sorted (4 of 13). Any
    two places reach such suffixes together within 12 steps; from there on the
    least common prefix between the two in sorted order is the answer, read from
    a sparse table of range minima.
    """

    SHIFTS = _shifts()

    def __init__(self, words: np.ndarray) -> None:
        """``words``: numbers from 1, ending with one that occurs once."""
        blocks = len(words) // PERIOD + 2
        self.words = np.zeros((blocks + 2) * PERIOD, np.int64)
        self.words[:len(words)] = words
        places = (np.arange(blocks)[:, None] * PERIOD + COVER).ravel()
        self.slot = np.full(PERIOD, -1)
        self.slot[COVER] = np.arange(len(COVER))

        columns = [self.words[places + k] for k in range(PERIOD)]
        order = np.lexsort(columns[::-1])
        new = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
        levels = [self._ranks(order, new)]
        step = len(COVER)  # one block further on, in the numbering of the sampled places
        while levels[-1].max() < len(places) - 1 and step < len(places):
            first = levels[-1]
            then = np.zeros_like(first)
            then[:-step] = first[step:] + 1
            both = first * (len(places) + 1) + then
            order = np.argsort(both, kind="stable")
            levels.append(self._ranks(order, np.diff(both[order]) != 0))
            step *= 2
        self.rank = np.empty(len(places), np.int64)
        self.rank[order] = np.arange(len(places))

        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(left), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            fits = np.maximum(left, right) < len(places)
            same = np.zeros(len(left), bool)
            same[fits] = levels[k][left[fits]] == levels[k][right[fits]]
            jump = len(COVER) << k
            left[same] += jump
            right[same] += jump
            common[same] += PERIOD << k
        at = [np.minimum(x // len(COVER) * PERIOD + COVER[x % len(COVER)], len(self.words) - PERIOD)
              for x in (left, right)]
        common += self._compare(*at, np.full(len(left), PERIOD))
        self.minima = [common]
        while 2 << (len(self.minima) - 1) <= len(common):
            half, last = 1 << (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ranks(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(new)])
        return ranks

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, up to ``most`` (below or at PERIOD)."""
        found, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(PERIOD):
            going = going[(most[going] > k) & (self.words[a[going] + k] == self.words[b[going] + k])]
            found[going] += 1
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from each pair of different places on."""
        shift = self.SHIFTS[a % PERIOD, b % PERIOD]
        found = self._compare(a, b, shift)
        far = np.flatnonzero(found == shift)
        ranks = []
        for x in (a, b):
            place = x[far] + shift[far]
            ranks.append(self.rank[place // PERIOD * len(COVER) + self.slot[place % PERIOD]])
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[far[at]] += np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return found


def grid_pairs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) of grid points whose word returns one period later and,
    as in every run, also one period after that or before it."""
    places, periods = [], []
    for q in range(1, longest // REPEATS + 1):
        at = np.flatnonzero(words[:-q:3 * q] == words[q::3 * q]) * (3 * q)
        if len(at):
            after, before = np.minimum(at + 2 * q, len(words) - 1), np.maximum(at - q, 0)
            at = at[(words[after] == words[at]) | (words[before] == words[at]) & (at >= q)]
            places.append(at)
            periods.append(np.full(len(at), q))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run in texts given as word numbers,
    ordered by text, start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros(0, np.int64)
    if not sizes.sum():
        return none, none, none, none
    places, _ = grid_pairs(np.concatenate(texts), int(sizes.max()))
    # Most texts have no such pair; the rest are joined with a word of its own after each.
    some = np.unique(np.searchsorted(np.cumsum(sizes), places, "right"))
    if not len(some):
        return none, none, none, none
    sizes = sizes[some]
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    _, numbers = np.unique(np.concatenate([texts[i] for i in some]), return_inverse=True)
    words = np.empty(ends[-1] + 1, np.int64)
    inside = np.ones(len(words), bool)
    inside[ends] = False
    words[inside] = numbers + 1
    words[ends] = len(words) + 1 + np.arange(len(ends))
    i, q = grid_pairs(words, int(sizes.max()))
    if not len(i):
        return none, none, none, none
    ahead = CommonExtensions(words)(i, i + q)
    # The same backwards: place x is last - x there, and the word before i is one further on.
    turned = np.append(words[::-1], len(words) + len(ends) + 2)
    behind = CommonExtensions(turned)(len(words) - i, len(words) - i - q)
    start, length = i - behind, behind + ahead + q
    keep = length >= np.maximum(SHORTEST, REPEATS * q)
    found = np.unique(np.stack([start[keep], length[keep], q[keep]]), axis=1)
    # A multiple of the smallest period gives the same stretch again.
    first = np.ones(found.shape[1], bool)
    first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    start, length, q = found[:, first]
    text = np.searchsorted(ends, start)
    order = np.lexsort([q, start, text])
    text, start, length, q = text[order], start[order], length[order], q[order]
    return some[text], start - starts[text], length, q


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of each document, and its text with every run cut to one period.

    Returns doc_id, ``runs`` (array of start, length and period, in words, by
    start and then period) and ``collapsed``, the words that are left, joined by
    one space: a word goes if any run contains it after that run's first period.
    Words are told apart by 64-bit hashes, case included.

    One row per input row, repeated ids and rows included. A null, empty or
    blank text has no run and an empty ``collapsed``; an empty table gives no
    rows; other columns are ignored.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [(t or "").encode("utf-8", "replace").split() for t in batch.column(1).to_pylist()]
            text, start, length, period = find_runs([word_hashes(s).view(np.int64) for s in split])
            offsets = np.searchsorted(text, np.arange(len(split) + 1)).astype(np.int32)
            for k in np.unique(text):
                change = np.zeros(len(split[k]) + 1, np.int64)
                own = slice(offsets[k], offsets[k + 1])
                np.add.at(change, start[own] + period[own], 1)
                np.add.at(change, start[own] + length[own], -1)
                split[k] = [split[k][j] for j in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (start, length, period)]
            left = pa.array([b" ".join(s) for s in split], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists, left],
                                             ["doc_id", "start", "length", "period", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = map_rows(docs.select("doc_id", "text"), each,
                     f"doc_id {kind}, start array<bigint>, length array<bigint>, period array<bigint>, "
                     "collapsed string", arrow=True)
    return found.select("doc_id", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")


def strongest(runs: Column) -> Column:
    """The run with most periods; the first, then the shortest period, wins ties. Null without runs."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
        (-r["period"]).alias("period"), r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct(
        (-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))
