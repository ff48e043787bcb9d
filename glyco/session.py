"""Spark session helpers and the shared work folder.

Jobs that persist intermediate or final tables write them under the folder
the cluster names in ``spark.checkpoint.dir``. On a cluster that folder must
be shared storage, so it has to be configured; only a local-mode session
without one gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "glyco", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces small shuffles at run
    time; the session time zone is pinned to UTC because intake timestamps
    are UTC. The jobs build plans of several thousand column expressions;
    recording the Python call site of each one (the DataFrame debugging
    context) costs several extra gateway calls per expression, so it is
    switched off: building a scoring plan takes about a third less time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context). A local-mode session with neither gets a new private
    folder; any other session must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that written tables survive the loss of an executor")
    folder = tempfile.mkdtemp(prefix="glyco-work-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    root = work_root(spark)
    return os.path.join(root, "tables", name, uuid.uuid4().hex)


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the work root and read it back.

    This cuts the lineage at a durable table: a lost executor re-reads the
    written files instead of recomputing the whole plan.
    """
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


#: Shuffle files leave the disks once the write ends, not when the session happens to collect
#: its garbage; joins whose smaller side has only small partitions hash it and sort nothing.
_BULK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def materialize_bulk(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """``materialize`` for shuffles as large as the corpus; spares disk space and sorting."""
    before = {key: spark.conf.get(key, None) for key in _BULK_SETTINGS}
    for key, value in _BULK_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        return materialize(df, spark, name)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


_SHIPPED_FLAG = "glyco.library.shipped"


def _local_path(uri: str) -> str | None:
    """The local filesystem path of a ``file:`` or scheme-less location."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    return uri if "://" not in uri and ":" not in uri.split("/")[0] else None


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python in tasks (``mapInPandas``) need the package on the
    executors. A zip of it is written once per session under the work root
    (shared storage on a cluster) and registered with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import io
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = os.path.join(work_root(spark), "lib", uuid.uuid4().hex, "glyco.zip")
    local = _local_path(target)
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        with open(local, "wb") as fh:
            fh.write(buf.getvalue())
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(target)
        out = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath)
        out.write(bytearray(buf.getvalue()))
        out.close()
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_FLAG, "true")
