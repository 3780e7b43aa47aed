"""Shared fixtures: one local session, the data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from reelkit.session import build_session

TABLES = ("movies", "enriched_movies", "provider_docs", "ratings", "chunk_stats",
          "score_requests", "search_requests")


def data_dir(name: str) -> str:
    """A folder of landed tables below TEST_DATA_DIR (sf0.001, sf0.01, odd, ...)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="reelkit-test-ckpt-")
    session = build_session("local[4]", "reelkit-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``root`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, sql: str, root: str, digits: int = 6, columns=None):
    """The Spark result equals the SQL result as a bag of rows (floats rounded)."""
    con = duck(root)
    rel = con.sql(sql)
    cols = columns or df.columns
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols], (rel.columns, cols)
    expected = sorted((_norm(tuple(r), digits) for r in rel.fetchall()), key=_key)
    got = sorted((_norm(r, digits) for r in rows_of_spark(df, cols)), key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert _close(g, e, digits), (g, e)


def _close(a, b, digits):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1.5 * 10 ** (-digits)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= 1.5 * 10 ** (-digits)
    return a == b
