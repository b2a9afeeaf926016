"""Comparing a Spark result with the same query stated in SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from tenun.sources.schemas import SCHEMAS


def duck(folder: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        return value
    if hasattr(value, "asDict"):
        return tuple(sorted((k, _norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _same(a, b) -> bool:
    """Equal values; only binary floating point may differ in the last digits, decimals must not."""
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, label=""):
    assert len(spark_rows) == len(sql_rows), f"{label}: {len(spark_rows)} rows vs {len(sql_rows)}"
    left = sorted(spark_rows, key=_key)
    right = sorted(sql_rows, key=_key)
    for a, b in zip(left, right):
        assert _same(a, b), f"{label}: spark {a} != sql {b}"
