"""Shared fixtures: one local Spark session, the test-data folders, and a
helper that compares a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from matchmart.schemas import FEEDS, REGISTRATIONS


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchmart-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("matchmart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="matchmart-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the feeds and the register of players as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for feed in (*FEEDS, REGISTRATIONS):
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM '{folder}/{feed}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), round(v, 6) if isinstance(v, float) else v)
                 if not isinstance(v, (dt.date, dt.datetime)) else (v is None, "d", str(v))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Multiset equality of rows; floats compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(
                    x, y, rel_tol=rel, abs_tol=1e-9), f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def feed_rows(spark, feed: str, rows: list[dict]):
    """A feed DataFrame from hand-written rows; missing columns are null."""
    from matchmart.schemas import SCHEMAS
    schema = SCHEMAS[feed]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
