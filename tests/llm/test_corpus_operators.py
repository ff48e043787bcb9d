"""Corpus operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from glyco.llm import language_id, packing, personal_data, quality_model, quality_rules, token_codes
from glyco.llm import toxicity
from glyco.llm.components import connected_components
from glyco.llm.decontaminate import find_leaks
from glyco.llm.near_duplicates import near_duplicates
from glyco.llm.text import split_words, words
from glyco.llm.tokens import DEFAULT_FILE, encoder

DOCS = "doc_id long, text string, lang string, component_id int"


def prose(seed: int, n: int = 60, words: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(words, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long and repeated texts, and a column name that the operators use themselves."""
    texts = [None, "", " \n\t", prose(1), prose(1), prose(2, 30_000), "one two", "日本語 x  y "]
    return spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)] + [(7, texts[7], None, 7)], DOCS)


def test_token_codes_round_trip_and_random_access(spark, odd, tmp_path):
    ids = np.random.default_rng(1).integers(0, 70_000, 5000).astype(np.uint32)
    codes = token_codes.encode_ids(ids)
    assert (token_codes.decode_ids(codes) == ids).all()
    assert [token_codes.token_at(codes, i) for i in range(0, 5000, 37)] == ids[::37].tolist()
    token_codes.write_token_codes(odd, str(tmp_path / "codes"))
    back = sorted(token_codes.read_documents(spark, str(tmp_path / "codes")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in back] == [0, 1, 2, 3, 4, 5, 6, 7, 7]
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    at = 0
    for r in back:
        whole = array("I", [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 2]).tobytes()
        assert (r["start"], bytes(r["ids"])) == (at, whole)
        at += r["n_tokens"]


def test_ids_of_texts_with_added_tokens():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    for text in ("<|endoftext|>", "one <|endoftext|> two<|endoftext|>", "日本 <|endoftext|>", "<|endoftext |> it's"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder().encode(text) == array("I", ids).tobytes()
        assert ids.count(50256) == text.count("<|endoftext|>")


def test_packing_places_every_id_once(odd):
    pieces = packing.pack(odd, length=64).collect()
    filled = {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for key, parts in filled.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and (ends[-1] == 64 or key == max(filled))


def test_near_duplicates_match_brute_force(spark):
    rng, rows = random.Random(5), []
    for i in range(120):
        text = prose(i % 12, 80).split()
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = f"edit{rng.random()}"
        rows.append((i, " ".join(text), None, 1))
    rows += [(900, None, None, 1), (901, "", None, 1), (902, "same few", None, 1), (903, "Same  few", None, 1), (None, "x", None, 1)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set()
            for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got.pop(None)[1] is None
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(100, 90)], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {**{i: 10 for i in range(10, 61)}, 90: 90, 100: 90}


def test_leaks_found_whole_and_edited(spark, odd):
    item = prose(50, 30)
    edited = item.split()
    edited[5], edited[15] = "changed", "also"
    del edited[22]
    docs = odd.unionByName(spark.createDataFrame(
        [(20, f"{prose(3)} {item.upper()}. {prose(4)}", None, 1), (21, f"{prose(5)} {' '.join(edited)}", None, 1)], DOCS))
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(77, 25))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(docs, bench).collect()}
    assert set(got) == {(20, 1), (21, 1)} and got[20, 1] == 1.0 > got[21, 1] > 0.7


def test_personal_data_spans_and_removal(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    name = "zorblax"
    rows = [(i, f"{prose(i, 5)} {name} {prose(i + 50, 3)} write to a.b@mail.example now {prose(i + 99, 4)}", "x", 1) for i in range(6)]
    rows += [(i, prose(i, 20), "x", 1) for i in range(10, 60)]
    rows += [(100, "card 4111 1111 1111 1111, ip 10.0.0.300 10.0.0.30 tel +1 (555) 010-9999", "x", 1), (101, None, "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).withColumn(
        "t", personal_data.described(F.col("spans"))).collect()}
    assert found[100]["t"] == "card:5:24,ip:40:49,phone:54:71" and found[101]["t"] == ""
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(docs).collect()}
    assert clean[100] == "card [card], ip 10.0.0.300 [ip] tel [phone]" and clean[101] is None
    assert all("[email]" in clean[i] and "mail.example" not in clean[i] and name not in clean[i] for i in range(6))
    assert clean[20] == rows[16][1]


def test_disclosing_words_where_texts_repeat(spark):
    # Invented names and addresses.
    contact = f"{prose(1, 20)} quizzwort answers at q@mail.example {prose(2, 20)}"
    texts = [f"{prose(i, 30)} zorblax writes from z@mail.example {prose(i + 9, 30)}" for i in range(3)] * 20
    texts += [f"{prose(i, 30)} {contact} {prose(i + 9, 30)}" for i in range(20, 25)]
    texts += [f"{prose(40, 30)} vextrum has v@mail.example {prose(41, 30)}"] * 5
    texts += [prose(i, 20) for i in range(100, 200)]
    clean = [r["text"] for r in personal_data.without_personal_data(
        spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)).collect()]
    assert [sum(name in t for t in clean) for name in ("zorblax", "quizzwort", "vextrum")] == [0, 0, 5]


def test_disclosing_words_go_from_the_whole_text(spark):
    # An invented person and address.
    texts = [f"Zorblax ({prose(i, 100)}) ZO! {prose(i + 9, 40)} Zo Zorblax: zo@mail.example {prose(i + 20, 100)} «Zo»" for i in range(4)]
    texts += [f"zorblax@mail.example {prose(i, 20)}" for i in range(50, 53)] + [prose(i, 20) for i in range(100, 200)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(999, "Zozo and Zo", "x", 1)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    for i in range(4):
        assert "zo" not in clean[i].lower() and clean[i].startswith("[term] (") and clean[i].endswith("«[term]»")
        assert clean[i].count("[email]") == 1
    assert clean[4].startswith("[email] ") and clean[999] == "Zozo and Zo"


def test_quality_rules_count_and_judge(odd):
    got = {r["doc_id"]: r["rules"] for r in quality_rules.judge(odd).collect()}
    assert got[0]["n_words"] == 0 and got[0]["base_failed"] and not got[2]["kept"]
    assert got[6]["n_words"] == 2 and got[3]["n_repeat_words"] == 0
    assert set(quality_rules.accepted(odd).columns) == set(odd.columns)


def test_quality_rules_keep_clean_texts_of_any_length(spark):
    # Made-up words, used as unevenly as those of a natural text.
    rng = random.Random(8)
    vocabulary = list(dict.fromkeys(prose(9, 30_000).split()))
    uses = [1 / (rank + 10) for rank in range(len(vocabulary))]
    rows = [(i, " ".join(rng.choices(vocabulary, uses, k=n)), "en", 1) for i, n in enumerate([300] * 20 + [100_000])]
    rows.append((99, " ".join(rng.choices(vocabulary[:4], k=100_000)), "en", 1))
    kept = {r["doc_id"]: r["rules"]["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {**dict.fromkeys(range(21), True), 99: False}


def test_classifiers_learn_and_take_odd_rows(spark, odd):
    rows = [(i, prose(i) + (" vileword" if i % 3 == 0 else "") if i % 2 else " ".join(["spam### $$$"] * 30), "en", 1)
            for i in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2, int(i % 2 and i % 3 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    quality = quality_model.fit_quality(docs, labels)
    right = [(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in quality_model.score_quality(docs, quality).collect()]
    assert sum(right) / len(right) > 0.95
    network = toxicity.fit_toxicity(docs, labels)
    right = [(r["score"] >= 0.7) == bool(r["doc_id"] % 2 and r["doc_id"] % 3 == 0) for r in toxicity.score_toxicity(docs, network).collect()]
    assert sum(right) / len(right) > 0.95
    for scored in (quality_model.score_quality(odd, quality), toxicity.score_toxicity(odd, network)):
        assert scored.where("score between 0 and 1").count() == 9
    nothing = labels.limit(0)
    assert quality_model.score_quality(odd, quality_model.fit_quality(docs, nothing)).count() == 9
    assert toxicity.score_toxicity(odd, toxicity.fit_toxicity(docs, nothing)).where("score >= 0.7").count() == 0


def test_fitting_toxicity_holds_few_copies_of_the_keys():
    rng = np.random.default_rng(4)
    words_of = rng.integers(0, 5000, (1200, 500, toxicity.KEYS), np.uint32)
    rows = pd.DataFrame({"label": np.arange(1200) % 2, "group": 0, "keys": [w.tobytes() for w in words_of],
                         "places": [np.arange(1, 9, dtype=np.int32).tobytes()] * 1200})
    tracemalloc.start()
    toxicity.fit_network(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * words_of.nbytes


def test_languages(spark, odd):
    rows = [(i, prose(i, 40, "aeioulmn" if i % 2 else "krstzgwx"), "soft" if i % 2 else "hard", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.fit_languages(docs.where("doc_id < 150"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, model).collect()}
    assert all(got[i] == lang for i, _, lang, _ in rows)
    assert {r["doc_id"] for r in language_id.identify_languages(odd, model).where("lang_pred = 'und'").collect()} == {0, 1, 2}


def test_split_words_equals_words(odd):
    texts = [r["text"] for r in odd.collect()] + ["\x0bÉ\x00A z\x0c\r", "AB  c\x1cd\xa0e"]
    found, places, sizes = split_words(pa.array(texts))
    assert [found[int(i)].as_py() for i in places] == [w for text in texts for w in words(text)]
    assert sizes.tolist() == [len(words(text)) for text in texts]


@pytest.mark.parametrize("job", [
    near_duplicates, packing.pack, quality_rules.judge, personal_data.find_personal_data,
    lambda d: find_leaks(d, d.withColumnRenamed("doc_id", "item_id")),
    lambda d: language_id.identify_languages(d, language_id.fit_languages(d))])
def test_empty_tables_give_no_rows(odd, job):
    assert job(odd.limit(0)).count() == 0
