"""Incremental scoring of a growing intake table with Structured Streaming.

The intake table is append-only; new files are read as a stream with a
declared schema. Rows whose result cells are already filled were scored by
an earlier run and are skipped. ``dropDuplicates`` on the submission key
keeps each id in the fault-tolerant state store, so a repeat of an id (in
the same micro-batch, a later one, or after a restart) adds nothing. Each
micro-batch is assessed with the same column expressions as the batch job
and written by ``foreachBatch`` to three tables, one folder per batch id:

- ``results``     accepted assessments
- ``quarantine``  rejected rows with their stage and messages
- ``outbox``      notification records for accepted rows with an address

A replayed batch (after a failure between the write and the checkpoint
commit) overwrites its own folders, so the sinks are idempotent and the
whole pipeline is exactly-once. Late rows (an old ``submitted_at``) are
scored like any other: there is no watermark on submission time.

The dedup state holds one key per scored submission. For very large
streams, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so the state lives on
disk per partition rather than in executor memory.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from glyco.operators import assessment as assess_ops
from glyco.operators import intake as intake_ops
from glyco.operators import reports
from glyco.plans.common import frozen_models
from glyco.plans.intake_jobs import is_pending
from glyco.session import work_root
from glyco.sources.model_table import LinearModel
from glyco.sources.tables import INTAKE_SUBMISSIONS, table_path

RESULT_COLUMNS = ["submission_id", "status", "stage", "final_risk", "dominant", "band", "warnings"]


def _write_batch(out_root: str, models: dict[str, LinearModel]):
    def write(batch: DataFrame, batch_id: int) -> None:
        fields = intake_ops.lenient_fields()
        typed = batch.select("submission_id", *[fields[f].alias(f) for f in assess_ops.FIELDS])
        assessed = assess_ops.assess(typed, models, keep=list(assess_ops.FIELDS)).persist()
        try:
            folder = f"batch_id={batch_id}"
            accepted = assessed.filter(F.col("status") == "accepted")
            (accepted.select("submission_id", *assess_ops.ASSESSMENT_COLUMNS)
             .write.mode("overwrite").parquet(os.path.join(out_root, "results", folder)))
            (assessed.filter(F.col("status") == "rejected")
             .select("submission_id", "status", "stage", "messages", "final_risk")
             .write.mode("overwrite").parquet(os.path.join(out_root, "quarantine", folder)))
            (reports.notification_outbox(accepted)
             .write.mode("overwrite").parquet(os.path.join(out_root, "outbox", folder)))
        finally:
            assessed.unpersist()
    return write


def stream_path(source: str) -> str:
    """A file stream reads a folder or a glob; a single file becomes a glob
    that matches exactly that file."""
    head, tail = os.path.split(source.rstrip("/"))
    if tail.endswith(".parquet") and tail:
        return os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    return source


def start_incremental_scoring(spark: SparkSession, source: str, models: dict[str, LinearModel],
                              out_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source`` (a Parquet file or folder).

    With ``available_now`` the query processes what is present and stops;
    rerunning it with the same checkpoint resumes where it left off.
    """
    reader = spark.readStream.schema(INTAKE_SUBMISSIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(stream_path(source))
    pending = (stream.filter(is_pending())
               .select("submission_id", *intake_ops.RECORD_FIELDS)
               .dropDuplicates(["submission_id"]))
    writer = (pending.writeStream.foreachBatch(_write_batch(out_root, models))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


RESULT_SCHEMA = ("submission_id BIGINT, status STRING, stage STRING, final_risk DOUBLE, "
                 "dominant STRING, band STRING, warnings ARRAY<STRING>")


def read_results(spark: SparkSession, out_root: str) -> DataFrame:
    """Accepted and rejected rows written so far, in one result table."""
    out = spark.createDataFrame([], RESULT_SCHEMA)
    accepted_path = os.path.join(out_root, "results")
    rejected_path = os.path.join(out_root, "quarantine")
    if _exists(spark, accepted_path):
        out = out.unionByName(spark.read.parquet(accepted_path).select(*RESULT_COLUMNS))
    if _exists(spark, rejected_path):
        rej = spark.read.parquet(rejected_path)
        out = out.unionByName(rej.select(
            "submission_id", "status", "stage", "final_risk",
            F.lit(None).cast("string").alias("dominant"), F.lit(None).cast("string").alias("band"),
            F.array().cast("array<string>").alias("warnings")))
    return out


def incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the intake table to completion and return the
    scored rows (one per pending submission).

    Results and checkpoint have one place for each source, so a second run
    resumes: it adds nothing for files that were already scored.
    """
    source = table_path(data_dir, "intake_submissions")
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    out_root = os.path.join(root, "incremental_scoring", hashlib.sha256(source.encode()).hexdigest()[:16])
    query = start_incremental_scoring(
        spark, source, frozen_models(spark, data_dir),
        out_root, os.path.join(out_root, "_checkpoint"))
    query.awaitTermination()
    return read_results(spark, out_root)
