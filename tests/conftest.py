"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest

from paylake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="paylake-test-")
    session = build_session(
        "paylake-tests", master="local[8]", shuffle_partitions=8,
        extra={"spark.driver.memory": "6g", "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.paylake.lake.dir": os.path.join(scratch, "lake")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def normalize_value(v):
    """Make Spark and DuckDB values comparable: exact numbers, UTC-naive times."""
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize_value(x)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normalize_value(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"create view {name[:-8]} as select * from read_parquet('{folder}/{name}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(normalize_value(x) for x in r) for r in res.fetchall()), key=repr)
