"""Quality rules by distribution divergence from the corpus' own languages.

A document is described by three histograms: its characters by class, its
words among the most common ones of several languages, and first against
repeated uses of its words inside stretches of 50 words, whose shares don't
change with the length of the text. Each is compared with the reference of every
language in the corpus by the Jensen-Shannon distance, and the nearest one
counts. References are measured over all documents. Short texts have uneven
histograms, so each comparison needs a minimum length.

Everything is an SQL expression over the text; no step moves text between
tasks or runs Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.llm.languages import COMMON_WORDS
from glyco.llm.text import where_computed

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: Patterns of the counted character classes; other characters are the last class.
CHARACTER_CLASSES = (r"\p{Lu}", r"[0-9]", r"[.,;:!?'\"()-]", r"[#*$%&|<>]")
VOCABULARY = sorted({w for own in COMMON_WORDS.values() for w in own})
#: Words in which repeats are looked for.
WINDOW = 8
#: Words of a stretch in which first and repeated uses are counted.
STRETCH = 50
#: Largest distance and least number of words of each comparison.
LIMITS = {"characters": (0.2, 50), "common": (0.24, 100), "repeats": (0.35, 50)}


def repeated_words(words: Column) -> Column:
    """Number of words inside 8-word windows that occur more than once."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def count(h: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW),
                            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
        return _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0)).otherwise(covered(g)))

    def covered(g: Column) -> Column:
        placed = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("g"), i.alias("i"))))
        return _let(placed, lambda p: _let(F.sort_array(F.transform(
            F.filter(p, lambda x, i: (F.get(p, i - 1)["g"] == x["g"]) | (F.get(p, i + 1)["g"] == x["g"])),
            lambda x: x["i"])), lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, x: total + x)))

    return F.when(F.size(words) >= WINDOW, _let(hashes, count)).otherwise(0).cast("long")


def first_uses(words: Column) -> Column:
    """Distinct words of each 50-word stretch; the last stretch ends with the text."""
    n = F.size(words)
    last = F.greatest(n - STRETCH, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.ceil(last / STRETCH).cast("int")), lambda i: F.size(
        F.array_distinct(F.slice(words, F.least(i * STRETCH, last) + 1, STRETCH))))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts and histograms of every row's whole text.

    Takes a frame whose only other column is ``d``, so that no name clashes.
    Each step's columns build on the one before; those not asked for later
    are never computed.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.withColumn("text", text).withColumns({
        "w": F.array_remove(F.split("text", SPACES), ""),
        "l": F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)),
        "common": F.filter(F.split(F.lower("text"), SPACES), lambda x: x.isin(VOCABULARY)),
        **{f"c{i}": F.regexp_count("text", F.lit(p)).cast("long") for i, p in enumerate(CHARACTER_CLASSES)}})
    docs = docs.withColumns({
        "n_words": F.size("w").cast("long"), "word_chars": F.length(F.array_join("w", "")).cast("long"),
        "n_dup_lines": (F.size("l") - F.size(F.array_distinct("l"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("w")), "first": first_uses(F.col("w")),
        "common": F.concat(F.lit(" "), F.array_join("common", "  "), F.lit(" "))})
    classes = [F.col(f"c{i}") for i in range(len(CHARACTER_CLASSES))]
    shares = F.transform(F.array(*[F.lit(f" {v} ") for v in VOCABULARY]), lambda v: (
        (F.octet_length("common") - F.octet_length(F.replace("common", v, F.lit("")))) / F.octet_length(v)))
    words, chars = F.col("n_words"), F.col("word_chars")
    first, placed = _total(F.col("first")), F.size("first") * F.least(words, F.lit(STRETCH))
    return docs.withColumns({
        "n_symbols": classes[-1], "characters": _histogram(F.array(*classes, chars - sum(classes)), chars),
        "common": _let(shares, lambda s: _histogram(F.concat(s, F.array(words - _total(s))), words)),
        "repeats": _histogram(F.array(first, placed - first), placed)})


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _histogram(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda c: F.greatest(c.cast("double"), F.lit(0.0)) / F.greatest(total, F.lit(1)))


def references(docs: DataFrame) -> dict[str, list[list[float]]]:
    """Per kind of histogram, the reference of every language in ``docs``.

    A reference holds the median share per bin over the language's documents
    that are long enough, so a minority of odd texts doesn't move it. Rows
    without a language count as one more group.
    """
    measured = measure(docs.select("text", F.col("lang").alias("d")))
    sizes = {"characters": len(CHARACTER_CLASSES) + 1, "common": len(VOCABULARY) + 1, "repeats": 2}
    bins = [F.expr(f"percentile_approx({kind}[{i}], 0.5, 1000)").alias(f"{kind}{i}")
            for kind, n in sizes.items() for i in range(n)]
    rows = measured.where(F.col("n_words") >= max(least for _, least in LIMITS.values())).groupBy("d").agg(*bins).collect()
    return {kind: [[row[f"{kind}{i}"] / (sum(row[f"{kind}{j}"] for j in range(n)) or 1) for i in range(n)] for row in rows]
            for kind, n in sizes.items()}


def distance(histogram: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference."""

    def part(p: Column, q: Column) -> Column:
        half = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / half)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)

    summed = _total(F.zip_with(histogram, F.array(*map(F.lit, reference)), part))
    return F.sqrt(F.greatest(summed / 2, F.lit(0.0)))


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass ``judge``, with the columns they came with."""
    return where_computed(_judged(docs, None), F.col("rules.kept")).select("d.*")


def judge(docs: DataFrame, known: dict[str, list[list[float]]] | None = None) -> DataFrame:
    """``docs`` with the column ``rules``: a struct of counts, distances and verdict.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words count what
    they say; base_failed marks fewer than 20 words or more than 30 % of them
    in repeated windows; kept is true for texts that pass this and lie near a
    reference in all three histograms. Null and empty texts have zero counts
    and fail. Repeated rows are judged alike; with no reference (an empty or
    very short corpus) only the base rules decide.
    """
    return _judged(docs, known).select("d.*", "rules")


def _judged(docs: DataFrame, known: dict[str, list[list[float]]] | None) -> DataFrame:
    known = known or references(docs)
    near = {}
    for kind, own in known.items():
        every = [distance(F.col(kind), reference) for reference in own]
        near[kind] = reduce(lambda a, b: F.least(a, b), every) if every else F.lit(0.0)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = [(F.col("n_words") >= least) & (near[kind] > most) for kind, (most, least) in LIMITS.items()]
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), "text")
    return measure(own).select("d", F.struct(
        *counts, failed.alias("base_failed"),
        (~(failed | reduce(lambda a, b: a | b, far))).alias("kept"),
        *[d.alias(f"{kind}_distance") for kind, d in near.items()]).alias("rules"))
