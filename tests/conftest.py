"""Shared fixtures: one local Spark session, data folders, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from hosiery.session import build_session

TABLES = ["sale_messages", "supplier_changes", "sock_changes", "order_messages"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hosiery-tests-")
    session = build_session(
        "local[*]", app_name="hosiery-tests", shuffle_partitions=8,
        extra={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        })
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="hosiery-run-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_value(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    try:
        from decimal import Decimal
        if isinstance(a, Decimal) or isinstance(b, Decimal):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    except ImportError:
        pass
    return a == b


def assert_same_rows(actual, expected, keys: list[int] | None = None):
    """Compares two row lists as multisets; numbers within a relative 1e-9."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if keys is None:
        keys = list(range(len(expected[0]))) if expected else []
    key = lambda r: _sort_key([r[i] for i in keys])
    a_sorted, e_sorted = sorted(actual, key=key), sorted(expected, key=key)
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            assert same_value(va, ve), f"{ra} != {re_}"
