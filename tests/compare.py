"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df: DataFrame, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, places) for x in r) for r in df.collect()), key=_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    rows = sorted((tuple(_norm(x, places) for x in r) for r in rel.fetchall()), key=_key)
    return rel.columns, rows


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, places: int = 6) -> None:
    """Same column names in the same order and the same rows, in any order."""
    columns, expected = duck_rows(con, sql, places)
    assert df.columns == columns
    got = spark_rows(df, places)
    if got != expected:
        got_set, expected_set = set(got), set(expected)
        missing = [r for r in expected if r not in got_set][:5]
        extra = [r for r in got if r not in expected_set][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}: missing={missing} extra={extra}")
