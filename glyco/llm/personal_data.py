"""Personal data and the words that give it away.

E-mail addresses, IP addresses, card and telephone numbers are found by
pattern and checked by their digits. Words near them can still reveal whom a
text is about. Over the whole corpus, the information that a word w carries
about an identifier e is measured by their co-occurrence,

    information(e; w) = log P(e, w) / (P(e) P(w)),

and where it reaches a given share of what the identifier itself reveals,
-log P(e), the word is removed along with it, at all its places in every text
that holds the identifier.

Everything is an SQL expression or a join of small tables; texts never cross
a shuffle except those with words to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyco.llm.text import where_computed
from glyco.session import materialize

#: Patterns by kind. Possessive repeats and the look-behind only save the
#: search from trying each place of a long run of letters or digits anew.
LOCAL, DOMAIN = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{DOMAIN}++(?:\.{DOMAIN}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": r"\+[0-9]"}
TERM = "term"
KINDS = (*PATTERNS, TERM)
#: Characters around an identifier in which words are found to disclose it.
REACH = 60
#: Letters with their marks, and a word between two other characters.
LETTER, OTHER = r"[\p{L}\p{M}]", r"[^\p{L}\p{M}]"
WORD = rf"(?<={OTHER}){LETTER}++(?={OTHER})"


def located(text: Column, pattern: str | Column) -> Column:
    """Matches of ``pattern`` in order: start, end (exclusive) and value.

    The pieces between matches have the lengths that the starts add up from.
    """
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    empty = F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found")

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), state["found"])
                        .otherwise(F.array_append(state["found"], found)).alias("found"))

    return F.aggregate(parts, F.struct(*empty), add, lambda state: state["found"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    n = F.length(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i, F.lit(1)).cast("int")
        twice = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((n - i) % 2 == 1, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The check of a match's digits; failing matches are dropped."""
    size = F.length(digits(value))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
        "card": F.when(size.between(14, 19), luhn(digits(value))).otherwise(False),
        "phone": size.between(10, 15),
    }[kind]


def identified(text: Column, order: int, kind: str) -> Column:
    """Valid matches of one kind: start, order of the kind, end and value."""
    hits = F.filter(located(text, PATTERNS[kind]), lambda m: valid(kind, m["value"]))
    needed = text.contains("@") if kind == "email" else text.rlike(NEEDED[kind])
    return F.when(needed, F.transform(hits, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))) \
        .otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>"))


def identifiers(text: Column) -> Column:
    """All identifiers of a text, by start and then by kind."""
    return F.sort_array(F.concat(*[identified(text, i, k) for i, k in enumerate(PATTERNS)]))


def nearby(text: Column, found: Column) -> Column:
    """Per identifier in ``found``: its digest ``e`` and the lower-case ``words`` around it.

    Words that the reach cuts in two are left out; spaces around the text let
    its first and last word count.
    """
    def near(padded: Column, e: Column) -> Column:
        start = F.greatest(e["start"] - REACH, F.lit(0))
        passage = F.substring(padded, start + 1, e["end"] + REACH - start + 2)
        words = F.transform(F.regexp_extract_all(passage, F.lit(WORD), F.lit(0)), F.lower)
        return F.struct(F.sha2(F.lower(e["value"]), 256).alias("e"), F.array_distinct(words).alias("words"))

    padded = F.array(F.concat(F.lit(" "), text, F.lit(" ")))
    return F.flatten(F.transform(padded, lambda t: F.transform(found, lambda e: near(t, e))))


def disclosing_words(docs: DataFrame, share: float = 0.8, support: int = 3) -> DataFrame:
    """(doc_id, digest, words): words to remove from texts with identifiers.

    ``docs`` has doc_id, text and their identifiers in ``found``. Identifiers,
    words and both together are counted in documents. A word needs ``share``
    of the identifier's information, and to stand near it in ``support``
    different texts, so copies of one text prove nothing.
    """
    spark = docs.sparkSession
    near = materialize(where_computed(docs, F.size("found") > 0).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"),
        F.explode(nearby(F.col("text"), F.col("found"))).alias("near"))
        .select("row", "doc_id", "digest", "near.*"), spark, "nearby")
    joint = materialize(near.select("row", "digest", "e", F.explode("words").alias("word")).groupBy("e", "word").agg(
        F.countDistinct("row").alias("both"), F.countDistinct("digest").alias("texts"))
        .where(F.col("texts") >= support), spark, "joint")
    total = docs.count()
    words = F.array_distinct(F.transform(F.array_distinct(F.split("text", OTHER + "+")), F.lower))
    seen = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("word_docs"))
    whole = near.groupBy("e").agg(F.countDistinct("row").alias("e_docs"))
    own = -F.log(F.col("e_docs") / F.lit(float(max(total, 1))))
    told = F.log(F.col("both") * float(max(total, 1)) / (F.col("e_docs") * F.col("word_docs")))
    disclosed = joint.join(seen, "word").join(whole, "e").where((own > 0) & (told >= share * own)) \
        .groupBy("e").agg(F.collect_set("word").alias("words"))
    return near.select("doc_id", "digest", "e").distinct().join(disclosed, "e").groupBy("doc_id", "digest").agg(
        F.array_distinct(F.flatten(F.collect_set("words"))).alias("words"))


def occurrences(text: Column, words: Column, found: Column) -> Column:
    """Spans of all places of lower-case ``words`` in ``text`` outside the spans ``found``."""
    written = F.filter(F.array_distinct(F.split(text, OTHER + "+")), lambda w: F.array_contains(words, F.lower(w)))

    def places(either: Column) -> Column:
        pattern = F.concat(F.lit(f"(?<!{LETTER})(?:"), either, F.lit(f")(?!{LETTER})"))
        outside = F.filter(located(text, pattern), lambda m: ~F.exists(
            found, lambda e: (e["start"] < m["end"]) & (m["start"] < e["end"])))
        return F.transform(outside, lambda m: F.struct(
            m["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind"), m["end"].alias("end"),
            F.lower(m["value"]).alias("value")))

    return F.flatten(F.transform(F.filter(F.array(F.array_join(written, "|")), lambda x: x != ""), places))


def find_personal_data(docs: DataFrame, share: float = 0.8, support: int = 3) -> DataFrame:
    """``docs`` with the column ``spans``: start, kind, end and value, by start.

    kind is the place in ``KINDS``; start and end count code points. Null and
    empty texts have no spans; repeated rows get the same ones; an empty table
    stays empty. Other columns pass through.
    """
    return _found(docs, share, support).select("d.*", "spans")


def _found(docs: DataFrame, share: float, support: int) -> DataFrame:
    """Each row as ``d``, with its text and spans beside it."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"),
                       F.col("doc_id"), text.alias("text")).withColumn("found", identifiers(F.col("text")))
    words = disclosing_words(held.select("doc_id", "text", "found"), share, support)
    words = materialize(words, docs.sparkSession, "disclosing")
    terms = occurrences(F.col("text"), F.col("words"), F.col("found"))
    spans = F.when(F.col("words").isNull(), F.col("found")).otherwise(F.sort_array(F.concat("found", terms)))
    return held.withColumn("digest", F.xxhash64("text")).join(words, ["doc_id", "digest"], "left") \
        .select("d", "text", spans.alias("spans"))


def without_personal_data(docs: DataFrame, share: float = 0.8, support: int = 3) -> DataFrame:
    """``docs`` with its personal data replaced by the kinds' names.

    All columns stay; where there is an ``n_chars``, it follows the new text.
    """
    found = _found(docs, share, support).withColumn("text", F.when(F.col("d.text").isNotNull(), redact(
        F.col("text"), F.col("spans"))))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[(new[c] if c in new else F.col(f"d.`{c}`")).alias(c) for c in docs.columns])


def described(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """kind:start:end of the spans of the given kinds, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter(spans, lambda s: F.get(names, s["kind"]).isin(*kinds))
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets.

    Of overlapping spans the first one names the whole stretch.
    """
    def join(found: Column, s: Column) -> Column:
        last = F.element_at(found, -1)
        wider = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], s["end"]).alias("end"))
        own = F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
        overlaps = (F.size(found) > 0) & (s["start"] < F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)))
        return F.when(overlaps, F.array_append(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), wider)) \
            .otherwise(F.array_append(found, own))

    merged = F.aggregate(spans, F.array().cast("array<struct<start:int,kind:int,end:int>>"), join)
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    end = F.coalesce(F.get(merged, F.size(merged) - 1)["end"], F.lit(0))
    parts = F.transform(merged, lambda s, i: F.concat(
        F.substring(text, F.coalesce(F.get(merged, i - 1)["end"], F.lit(0)) + 1,
                    s["start"] - F.coalesce(F.get(merged, i - 1)["end"], F.lit(0))), F.get(names, s["kind"])))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(parts, ""), F.substring(text, end + 1, F.length(text)))).otherwise(text)
