"""Writers for result tables.

Harmonised cohorts, scored rows and metric tables leave the engine as
Parquet (typed, nested columns kept) or as CSV with a header for tools that
read flat text. CSV has no nested types, so array, struct and map columns
are written as JSON text. Both writers are distributed: every task writes
its own part file, nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "csv")


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text; flat columns unchanged, order kept."""
    nested = (T.ArrayType, T.StructType, T.MapType)
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
        for f in df.schema.fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet or as CSV with a header.

    ``mode`` is Spark's save mode; the default refuses to overwrite an
    existing table. ``partition_by`` lays the table out in one folder per
    value of the named low-cardinality columns (e.g. cohort), so later
    reads filtered on them prune whole folders.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {FORMATS}")
    out = flatten_for_csv(df) if fmt == "csv" else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").option("escape", '"').csv(path)
    else:
        writer.parquet(path)
