"""Comparison of a Spark report with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("invoice_lines", "invoice_exports", "word_tags", "word_stems")


def duckdb_rows(data_dir: str, sql: str, given=None):
    con = duckdb.connect()
    for name, df in (given or {}).items():
        con.register(name, df.toArrow())
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, tuple):
        return [_norm(x) for x in v]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i]) if row[i] is not None else "") for i in idx)


def assert_same(df, data_dir: str, sql: str, key, given=None):
    """Rows of ``df`` equal the SQL's rows, matched by the key columns (all columns when empty).

    ``given`` holds further tables the SQL reads, such as fitted segments, by name.
    """
    cols, expected = duckdb_rows(data_dir, sql, given)
    got = [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    got.sort(key=lambda r: _sort_key(r, idx))
    expected.sort(key=lambda r: _sort_key(r, idx))
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n  got      {g}\n  expected {e}"
