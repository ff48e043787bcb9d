"""Periodic runs, repeated passages and conversation repair against brute-force versions.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import heapq
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from glyco.llm.conversation_repair import ordered_turns, repair_conversations, repaired_turns, transcript_digests
from glyco.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs, strongest
from glyco.llm.repeated_passages import LENGTH, without_repeated_passages

TURNS = "conv_id long, turn long, role string, text string, cost string"


def runs_by_scanning(words: list) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run, by walking along each period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_equal_a_scan_of_every_period():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 5)):
            n, kinds = rng.choice([0, 1, 5, 6, 30, 100, 200]), rng.choice([1, 2, 3, 20])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n > 20 and rng.random() < 0.6:
                a = rng.randrange(n)
                p = 1 + (n - a) // rng.randint(3, 10)
                words = [words[i] if i < a else words[a + (i - a) % p] for i in range(n)]
            texts.append(np.array(words, np.int64))
        got = list(zip(*[x.tolist() for x in find_runs(texts)]))
        assert got == [(k, s, n, q) for k, t in enumerate(texts) for s, q, n in runs_by_scanning(list(t))]


def test_common_extensions_equal_a_scan():
    rng = np.random.default_rng(2)
    words = np.append(np.tile(rng.integers(1, 3, 70), 6), 9)
    a, b = np.triu_indices(len(words), 1)
    expected = []
    for i, j in zip(a, b):
        same = np.flatnonzero(words[i:i + len(words) - j] != words[j:])
        expected.append(same[0] if len(same) else len(words) - j)
    assert (CommonExtensions(words)(a, b) == expected).all()


def test_collapsed_texts_and_odd_rows(spark):
    rows = [(1, "so " * 7 + "it goes", 0), (2, None, 0), (3, " \n", 0), (4, "no run here", 0), (4, "a b " * 4, 0), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = periodic_runs(docs)
    got = sorted((r["doc_id"], r["collapsed"], [tuple(x) for x in r["runs"]]) for r in found.collect())
    assert got == [(1, "so it goes", [(0, 7, 1)]), (2, "", []), (3, "", []), (4, "a b", [(0, 8, 2)]),
                   (4, "no run here", []), (5, "", [])]
    best = {tuple(r["best"]) if r["best"] else None for r in found.select(strongest(found["runs"]).alias("best")).collect()}
    assert best == {None, (0, 7, 1), (0, 8, 2)}
    assert periodic_runs(docs.limit(0)).count() == 0


def without_repeats_by_counting(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        result.append((len(d), sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)),
                       bytes(c for c, g in zip(d, gone) if not g)))
    return result


@pytest.mark.parametrize("together", [50_000, 3])
def test_repeated_passages_equal_counting_every_string(spark, together):
    rng = random.Random(3)

    def noise(n: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöü ,.", k=n))

    passages = [noise(n) for n in (150, 199, 200, 201, 260, 400, 1000)]
    texts = [None, "", "a" * 150, "a" * 201, "a" * 1000, "ab" * 300, noise(70) * 8]
    for _ in range(60):
        text = ""
        for _ in range(rng.randint(0, 6)):
            part = rng.choice(passages) if rng.random() < 0.6 else noise(rng.randint(0, 500))
            if rng.random() < 0.5 and part:
                i = rng.randrange(len(part))
                part = part[:i] + rng.choice("xyz") + part[i + rng.randint(0, 2):]
            text += part
        texts.append(text)
    texts += texts[5:20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = sorted(tuple(r) for r in without_repeated_passages(docs.repartition(3), together).collect())
    assert [(*r[1:4], bytes(r[4])) for r in got] == without_repeats_by_counting(texts)
    assert without_repeated_passages(docs.limit(0)).count() == 0


def cheapest_repair(rows: list[tuple]) -> tuple[int, str, str]:
    """(cost, audit, transcript digest) by searching all lists of edits, cheapest first."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    roles = {"u": "user", "a": "assistant"}
    heap, done, seen, marked = [(0, "", 0, "", ())], set(), set(), []
    for _, role, text in rows:
        marked.append((role, text, not text.strip() or (role, text) in seen, 3 * (text.strip()[-1:] not in ".!?")))
        seen.add((role, text))
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, sha256("\n".join(out).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        for r in set(follow[last]) & set("ua"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, r, (*out, f"{roles[r]}:")))
        if i < len(rows):
            role, text, gone, cut = marked[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if not gone:
                if role[0] in follow[last]:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))
                for r in set(follow[last]) & set("ua"):
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", i + 1, r, (*out, f"{roles[r]}:{text}")))


def test_repairs_equal_a_search_of_all_edits_wherever_tasks_cut(spark):
    rng = random.Random(4)
    conversations = {c: sorted((rng.randrange(n + 2), rng.choice(["system", "user", "assistant", "tool"]),
                                rng.choice(["", " ", "Hi.", "No way!", "cut", "a b?", "x.", "y.", "z"]))
                               for _ in range(n)) for c, n in enumerate([1, 2, 3, 5, 8, 13, 60, 400] * 4)}
    turns = spark.createDataFrame([(c, *r, "") for c, rows in conversations.items() for r in rows], TURNS)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # so that long conversations span several tasks
    try:
        ordered = ordered_turns(turns)
        assert ordered.where("conv_id = 7").select("piece").distinct().count() > 1
        repairs = repair_conversations(ordered)
        digests = {r[0]: r[1] for r in transcript_digests(repaired_turns(ordered, repairs)).collect()}
    finally:
        spark.conf.unset(setting)
    nothing = sha256(b"").hexdigest()
    for r in repairs.collect():
        rows = conversations[r["conv_id"]]
        assert (r["cost"], r["audit"], digests.get(r["conv_id"], nothing)) == cheapest_repair(rows)
        numbers = {t for t, _, _ in rows}
        assert r["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        assert r["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))


def test_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, "user", "Hello.", ""), (1, 2, None, None, ""), (None, 1, "assistant", "Yes.", ""),
                                   (2, None, "system", "Be kind.", ""), (2, None, "system", "Be kind.", "")], TURNS)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"])
           for r in repair_conversations(ordered_turns(turns)).collect()}
    assert got == {1: (0, 1, 0, 7, "KDI"), None: (0, 0, 0, 3, "IK"), 2: (0, 0, 1, 8, "DD")}
    assert repair_conversations(ordered_turns(turns.limit(0))).count() == 0
