"""Token ids in directly addressable codes.

Ids are split into 8-bit chunks, lowest first. Level 0 holds the low chunk of
every id; each further level holds the next chunk of those ids that need one.
A bitmap per level marks which ids continue, and a rank directory counts the
marks before every 512th bit, so the chunks of any single id are found by
counting, without decoding what lies around it. Small ids take 9 bits, most
others 17.

Files are Parquet tables with one row per segment of whole documents, in
ascending order of doc_id: part (file order), first (ids of the part before
it), the documents' ids and lengths, and the chunks, bitmaps and ranks of each
level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyco.llm.packing import partition_starts
from glyco.llm.text import map_rows
from glyco.llm.tokens import encoder

#: Bytes of bitmap between two entries of a rank directory.
BLOCK = 64
#: Ids after which a segment ends with the document at hand.
SEGMENT = 65_536

SEGMENTS = ("part int, first long, n_tokens long, doc_ids binary, null_ids int, doc_tokens binary, "
            "chunks array<binary>, continues array<binary>, ranks array<binary>")


def encode_ids(ids: np.ndarray) -> dict[str, list[bytes]]:
    """Chunk levels, continuation bitmaps and rank directories of ``ids``."""
    rest, out = ids.astype(np.uint32), {"chunks": [], "continues": [], "ranks": []}
    while True:
        out["chunks"].append((rest & 255).astype(np.uint8).tobytes())
        rest = rest >> 8
        more = rest > 0
        if not more.any():
            return out
        bits = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(np.bitwise_count(bits).astype(np.uint32), np.arange(0, len(bits), BLOCK))
        out["continues"].append(bits.tobytes())
        out["ranks"].append((np.cumsum(marks) - marks).astype("<u4").tobytes())
        rest = rest[more]


def token_at(codes: dict, position: int) -> int:
    """The id at ``position``, read through the rank directories alone."""
    value, at = 0, position
    for level, chunks in enumerate(codes["chunks"]):
        value |= chunks[at] << (8 * level)
        if level == len(codes["continues"]):
            break
        bits = codes["continues"][level]
        if not bits[at >> 3] >> (at & 7) & 1:
            break
        block = at // (8 * BLOCK)
        rank = int.from_bytes(codes["ranks"][level][4 * block:4 * block + 4], "little")
        before = int.from_bytes(bits[block * BLOCK:(at >> 3) + 1], "little")
        at = rank + (before & ((1 << (at - 8 * BLOCK * block)) - 1)).bit_count()
    return value


def decode_ids(codes: dict) -> np.ndarray:
    """All ids of a segment, from the last level down to the first."""
    higher = None
    for level in range(len(codes["chunks"]) - 1, -1, -1):
        ids = np.frombuffer(codes["chunks"][level], np.uint8).astype("<u4")
        if higher is not None:
            more = np.unpackbits(np.frombuffer(codes["continues"][level], np.uint8), count=len(ids),
                                 bitorder="little").view(bool)
            ids[more] |= higher << 8
        higher = ids
    return higher


def write_token_codes(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None) -> None:
    """Encode every document and write the codes to the new folder ``path``.

    Documents are range-partitioned by doc_id and sorted inside partitions,
    so the files follow each other in ascending order. A null or empty text
    is its ``end_id`` alone; repeated rows are written as often as they
    occur, null doc_ids first; an empty table gives no segments.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, first, ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pd.DataFrame:
            stream, keys = np.frombuffer(b"".join(ids), "<u4"), pd.Series(held)
            return pd.DataFrame([{
                "part": part, "first": first, "n_tokens": size, "null_ids": int(keys.isna().sum()),
                "doc_ids": keys.fillna(0).astype("<i8").to_numpy().tobytes(),
                "doc_tokens": np.array([len(x) // 4 for x in ids], "<i8").tobytes(), **encode_ids(stream)}])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(encoder(tokenizer).encode(text) + end)
                held.append(doc_id)
                size += len(ids[-1]) // 4
                if size >= SEGMENT:
                    yield close()
                    first, ids, held, size = first + size, [], [], 0
        if ids:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_rows(ordered, segments, SEGMENTS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files in ``path``: doc_id, start, n_tokens and ids.

    start counts the ids of all documents before; ids are little-endian
    unsigned 32-bit.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    starts = partition_starts(files.groupBy("part").agg(F.sum("n_tokens").alias("total")))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids, n = decode_ids(row).tobytes(), np.frombuffer(row["doc_tokens"], "<i8")
                keys, ends = pd.Series(np.frombuffer(row["doc_ids"], "<i8"), dtype="Int64"), np.cumsum(n)
                keys[:row["null_ids"]] = pd.NA
                yield pd.DataFrame({
                    "doc_id": keys, "start": row["first"] + ends - n, "n_tokens": n,
                    "ids": [ids[4 * (e - k):4 * e] for e, k in zip(ends.tolist(), n.tolist(), strict=True)]})

    placed = files.join(starts.withColumnRenamed("first", "before"), "part") \
        .withColumn("first", F.col("first") + F.col("before"))
    return map_rows(placed, decode, "doc_id long, start long, n_tokens long, ids binary")
