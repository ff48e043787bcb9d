"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept, and the
folder of tables. All but the last return documents with their columns; the
last returns the pieces of the training sequences. ``run`` writes every
stage's result to the shared work folder and goes on from there, so a lost
executor repeats part of one stage at most.

Stages tell rows apart by a key, not by doc_id alone (:func:`keyed`), so rows
without an id and different texts under one id are each judged by their own
text. An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.llm import packing, personal_data, quality_rules
from glyco.llm.decontaminate import find_leaks
from glyco.llm.near_duplicates import near_duplicates
from glyco.llm.text import read_table
from glyco.session import materialize


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for every row in doc_id; the id moves to ``own_id``.

    The key is the id where no other row has it, and otherwise a hash of id and
    text. Rows that repeat both are one document and appear once. Only ids are
    counted; the few rows concerned are then picked out and written.
    """
    spark = docs.sparkSession
    shared = materialize(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
                         .select(F.col("doc_id").alias("shared_id")), spark, "shared_ids")
    same = docs["doc_id"].eqNullSafe(shared["shared_id"])
    rest = docs.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"])
    rest = materialize(rest.withColumn("key", F.xxhash64("doc_id", "text")), spark, "shared_rows")
    single = docs.join(shared, same, "left_anti").withColumn("key", F.col("doc_id").cast("long"))
    return single.union(rest).withColumnsRenamed({"doc_id": "own_id", "key": "doc_id"})


def with_own_ids(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of :func:`keyed` with the columns they had before."""
    return rows.drop("doc_id").withColumnRenamed("own_id", "doc_id").select(columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null, empty and very short texts fail. Repeated rows are judged alike, each by its text.
    """
    return quality_rules.accepted(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by the smallest id.

    Repeated rows become one. Texts without words have no duplicates and stay.
    """
    rows = keyed(docs)
    others = near_duplicates(rows).where("doc_id <> component_id").select("doc_id").distinct()
    return with_own_ids(rows.join(others, "doc_id", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited.

    Null and empty texts hold none and stay.
    """
    rows = keyed(docs)
    leaks = find_leaks(rows, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return with_own_ids(rows.join(leaks, "doc_id", "left_anti"), docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and disclosing words inside the texts.

    Null texts stay null; every other column but ``n_chars`` stays as it is.
    """
    return with_own_ids(personal_data.without_personal_data(keyed(docs)), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into sequences of 1,024 token ids; null and empty ones give their end id alone."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), spark, name.replace(" ", "_"))
    return docs
