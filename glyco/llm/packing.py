"""Pack documents into training sequences of one length: concatenate and cut.

The first pass encodes every document and notes how many ids precede it in
its partition. Prefix sums over the partition totals turn these into global
offsets; the second pass cuts each document where the fixed windows of the
concatenated stream end. Only the last sequence of the corpus can be short,
so padding never exceeds one sequence. No text or id crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyco.llm.text import map_rows
from glyco.llm.tokens import encoder
from glyco.session import materialize, new_output_dir


def partition_starts(totals: DataFrame) -> DataFrame:
    """(part, first): ids in all earlier partitions, from (part, total).

    One row per partition of a table is summed in order, however many rows
    the partitions hold. The result is written, so that joins know its size
    and broadcast it while it is small: bulky rows then stay where they are.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    return materialize(starts, totals.sparkSession, "partition_starts")


def pack(docs: DataFrame, length: int = 1024, end_id: int = 0,
         tokenizer: str | None = None) -> DataFrame:
    """Cut the documents' token stream into sequences of ``length`` ids.

    Each document contributes its ids and then ``end_id``, so an empty or
    null text is one id long. Returns a row per piece: doc_id, start (ids of
    its document before it), length, doc_tokens, sequence_id, offset in the
    sequence, and ids (little-endian unsigned 32-bit). Repeated rows are
    packed as often as they occur; an empty table gives no pieces. Other
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some = batch.iloc[lo:lo + 500]
                ids = [encoder(tokenizer).encode(t) + end for t in some["text"]]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                yield pd.DataFrame({"part": part, "doc_id": some["doc_id"].to_numpy(),
                                    "at": before + np.cumsum(sizes) - sizes, "n": sizes, "ids": ids})
                before += int(sizes.sum())

    path = new_output_dir(spark, "encoded")
    encoded = map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), encode,
                       "part int, doc_id long, at long, n long, ids binary")
    encoded.write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    starts = partition_starts(encoded.groupBy("part").agg(F.sum("n").alias("total")))
    first = F.col("first") + F.col("at")
    placed = encoded.join(starts, "part").withColumn("g", first)
    windows = F.sequence(F.floor(F.col("g") / length), F.floor((F.col("g") + F.col("n") - 1) / length))

    def piece(s):
        start = F.greatest(s * length - F.col("g"), F.lit(0))
        size = F.least((s + 1) * length - F.col("g"), F.col("n")) - start
        return F.struct(start.alias("start"), size.alias("length"), F.col("n").alias("doc_tokens"),
                        s.alias("sequence_id"), (F.col("g") + start - s * length).alias("offset"),
                        F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    return placed.select("doc_id", F.inline(F.transform(windows, piece)))
