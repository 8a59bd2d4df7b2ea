"""Shared fixtures: one local Spark session, the test-data folders, and DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from tillcast.sources.schemas import RAW_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tillcast-test-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    return v


def _close(a, b, rel=1e-7, abs_tol=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_matches_sql(df, sql: str, tables_dir: str, columns=None, ordered: bool = False):
    """Compare a Spark result with reference SQL row by row (order-insensitive unless
    ``ordered``), doubles within a relative tolerance."""
    columns = columns or df.columns
    got = [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]
    rel = duck(tables_dir).execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    want = [tuple(row[i] for i in idx) for row in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), _norm(x) if x is not None else 0)
                              for x in r)
        got, want = sorted(got, key=key), sorted(want, key=key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
