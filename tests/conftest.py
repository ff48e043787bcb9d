"""Shared fixtures: one local Spark session and the folders of test tables.

The folder that holds the scale folders (sf0.001, sf0.01, sf0.1) and the
small ``odd`` copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from glyco.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("glyco-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="glyco-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root: str) -> str:
    return os.path.join(data_root, "odd")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def normalise(value, places: int = 9):
    """Comparable form of a cell: rounded floats, tuples for nested values."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v, places) for v in value.values())
    return value


def sorted_rows(rows, places: int = 9) -> list[tuple]:
    return sorted((tuple(normalise(v, places) for v in r) for r in rows), key=repr)
