"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

TABLES = ("lap_times", "car_telemetry", "timing_sessions", "circuits")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, root: str, sql: str, tol: float = 1e-6):
    """Assert the Spark DataFrame and the DuckDB query return the same rows and column names."""
    cols, expected = duck_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_sorted = sorted(actual, key=_key)
    e_sorted = sorted(expected, key=_key)
    for ra, re_ in zip(a_sorted, e_sorted):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, tol), (c, ra, re_)
