"""Helpers to compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["raw_requests", "code_map", "field_specs", "api_pages"]


class Rows:
    """Column names and plain Python row tuples of a result."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def duckdb_rows(tables_dir: str, sql: str) -> Rows:
    rel = duckdb_connection(tables_dir).sql(sql)
    return Rows(rel.columns, rel.fetchall())


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rows):
    norm = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: tuple((x is None, type(x).__name__ if x is not None else "", str(x)) for x in r))


def _close(x, y, rel_tol):
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel_tol) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: Rows, rel_tol: float = 1e-9) -> None:
    """The Spark DataFrame holds exactly the expected rows (any order; floats close)."""
    actual = Rows(spark_df.columns, spark_df.collect())
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    a, e = _sorted(actual.rows), _sorted(expected.rows)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(actual.columns, ra, re_):
            assert _close(x, y, rel_tol), (col, ra, re_)
