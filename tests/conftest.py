"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("movies", "ratings", "movie_lines", "rating_feed")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="marquee-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the four project tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_frames(con: duckdb.DuckDBPyConnection, frames: dict) -> duckdb.DuckDBPyConnection:
    """Register Spark DataFrames (collected through pandas) as DuckDB views."""
    for name, df in frames.items():
        pdf = df.toPandas()
        con.register(f"{name}_pdf", pdf)
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_pdf")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(rows, ordered: bool = False) -> list:
    """Rows as comparable tuples; sorted unless ``ordered``."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)
