"""Comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

RAW_TABLES = ("dim_category", "dim_product", "dim_store", "dim_date", "dim_member", "fct_order", "fct_order_line")


def duck(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_matches_sql(df, con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    got = rows_of(df)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
    return got
