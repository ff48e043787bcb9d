"""Corpus jobs over a folder of tables.

Each job takes a session and a folder, applies one operator with production
settings to the whole ``documents`` table and returns one row per document,
match or piece. Bulky results (ids, spans, texts) are reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.llm import (
    decontaminate,
    language_id,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    token_codes,
    toxicity,
)
from glyco.llm.text import fold, read_table
from glyco.session import new_output_dir


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as addressable token codes, read it back and digest each document."""
    path = new_output_dir(spark, "token_codes")
    token_codes.write_token_codes(read_table(spark, folder, "documents"), path)
    return token_codes.read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 1,024 ids and digest each piece."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model fitted on four of five folds."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles agree to four fifths or more."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a network fitted on two of three folds."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language with a model fitted on three of four folds."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that documents hold, whole or edited."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model fitted on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    model, counts = language_model.fit_language_model(docs.where(fold(F.col("doc_id"), 7) != 2))
    scored = language_model.score_texts(docs, model, counts)
    return scored.select("doc_id", (fold(F.col("doc_id"), 7) == 2).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its counts and its distance from the corpus' languages."""
    return quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang")).select(
        "doc_id", *[f"rules.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept")])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate identifiers, and the words that disclose them, in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = tuple(personal_data.PATTERNS)
    found = found.withColumn("kinds", F.transform("spans", lambda s: s["kind"]))
    counts = [(F.size("kinds") - F.size(F.array_remove("kinds", i))).cast("long").alias(f"n_{k}")
              for i, k in enumerate(kinds)]
    return found.select("doc_id", *counts, F.sha2(personal_data.described(F.col("spans"), kinds), 256).alias("base_sha256"),
                        personal_data.described(F.col("spans")).alias("spans"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur more than once in the corpus and digest what is left of each document."""
    left = repeated_passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
