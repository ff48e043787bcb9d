"""Words, hashes and row streams shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space
characters; only A-Z are lower-cased. Both rules are exactly what the
``bytes`` methods do, whatever the language of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from glyco.session import ship_library


def words(text: str | None) -> list[bytes]:
    """Lower-cased words of ``text``; none for a null or blank text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct ``words`` of all texts as bytes, each word's place among them, and every text's number of words."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar(None, texts.type), texts))
    coded = found.flatten().dictionary_encode()
    return coded.dictionary.cast(pa.binary()), coded.indices.to_numpy(), pc.list_value_length(found).fill_null(0).to_numpy()


def word_hashes(found: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, in text order."""
    if len(hashes) < n:
        return hashes[:0]
    found = mix(hashes[:len(hashes) - n + 1])
    for k in range(1, n):
        found = mix(found + hashes[k:len(hashes) - n + 1 + k])
    return found


def fold(doc_id: Column, folds: int) -> Column:
    """Reproducible fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Text that a worker is handed at a time.
BATCH = 16 << 20


def map_rows(df: DataFrame, each: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
             schema: str, arrow: bool = False) -> DataFrame:
    """``mapInPandas`` (or ``mapInArrow``) in workers of bounded memory.

    Makes this package importable on the executors, limits the bytes per
    batch for the session, and has workers give memory back between tasks.
    """
    spark = df.sparkSession
    ship_library(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)

    def bounded(batches: Iterator) -> Iterator:
        yield from each(batches)
        pa.default_memory_pool().release_unused()

    return (df.mapInArrow if arrow else df.mapInPandas)(bounded, schema)


def labelled(docs: DataFrame, labels: DataFrame, column: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` documents with a 0/1 label.

    The documents are chosen by a hash of their id, so the choice is the same
    on every run and independent of file layout and content.
    """
    chosen = labels.select("doc_id", F.col(column).cast("int").alias("label")).where("label in (0, 1)") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on costly columns that the plan then computes only once.

    A plain filter is pushed below the columns it reads, which repeats their
    expressions inside it. It stays above a column that numbers the rows.
    """
    return df.withColumn("row_number_", F.monotonically_increasing_id()) \
        .where(condition & (F.col("row_number_") >= 0)).drop("row_number_")


#: Bits of the filters that keep rows without a partner out of shuffles (8 MB).
FILTER = 1 << 26


def presence(values: DataFrame, column: Column) -> np.ndarray:
    """Filter of fixed size that tells which whole numbers may be in a column.

    Joins go on checking exactly; the filter only spares them rows.
    """
    at = F.pmod(column, F.lit(FILTER))
    parts = values.select(at.alias("at")).groupBy(F.shiftright("at", 15).alias("k")).agg(
        F.bitmap_construct_agg(F.col("at") % 32768).alias("bits")).toPandas()
    bits = np.zeros((FILTER // 32768, 4096), np.uint8)
    for k, part in zip(parts["k"], parts["bits"], strict=True):
        bits[int(k)] = np.frombuffer(part, np.uint8)
    return bits.reshape(-1)


def present(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = values & (FILTER - 1)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
