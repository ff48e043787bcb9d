"""Every stage of the corpus pipeline on rows made up for the tests, odd ids included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(100, 30)), (2, None)], "item_id long, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def kept(stage, spark, docs, folder):
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=repr)


def test_quality_rules_drop_short_and_looping_texts(spark, small_dir, folder):
    known = spark.read.parquet(f"{small_dir}/documents.parquet")
    bad = documents(spark, [(-1, "too short"), (-2, None), (-3, "the same few words again " * 40)])
    rows = known.unionByName(bad).unionByName(known.withColumn("doc_id", F.lit(None).cast("long")))
    found = kept(pipeline.keep_good_texts, spark, rows, folder)
    named = [t for i, t in found if i is not None]
    assert len(named) > known.count() / 2 and not {i for i, _ in found} & {-1, -2, -3}
    assert sorted(named) == sorted(t for i, t in found if i is None)  # rows without an id are judged alike


def test_one_row_of_each_group_stays(spark, folder):
    a, b, c = prose(1), prose(2), prose(3)
    near = a + " one more"
    docs = documents(spark, [(5, a), (5, a), (7, near), (9, b), (9, c), (None, c + " end"), (None, prose(4)), (3, None)])
    found = kept(pipeline.keep_one_of_each_group, spark, docs, folder)
    assert (5, a) in found and found.count((5, a)) == 1 and (7, near) not in found
    assert (9, b) in found and (None, prose(4)) in found and (3, None) in found
    assert ((9, c) in found) != ((None, c + " end") in found)
    assert len(found) == 5


def test_leaks_go_by_text_and_not_by_id(spark, folder):
    leak, clean = prose(1, 40) + " " + prose(100, 30) + " " + prose(2, 40), prose(3)
    docs = documents(spark, [(1, leak), (1, clean), (None, leak), (None, clean), (2, clean), (3, None)])
    assert kept(pipeline.drop_benchmark_leaks, spark, docs, folder) == [(1, clean), (2, clean), (3, None), (None, clean)]


def test_personal_data_goes_from_rows_without_an_id(spark, folder):
    # Names and addresses are made up.
    docs = documents(spark, [(i if i % 2 else None, f"{prose(i, 30)} Zedekia zed@mail.example {prose(i + 50, 30)}")
                             for i in range(8)] + [(99, prose(99)), (98, None)])
    found = kept(pipeline.remove_personal_data, spark, docs, folder)
    assert len(found) == 10 and (98, None) in found and (99, prose(99)) in found
    assert not any("zed@" in (t or "") or "Zedekia" in (t or "") for _, t in found)


def test_packing_and_empty_tables(spark, folder):
    docs = documents(spark, [(1, prose(1)), (2, None)])
    assert {r["doc_id"] for r in pipeline.pack_sequences(spark, docs, folder).collect()} == {1, 2}
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
