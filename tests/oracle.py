"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized_rows(rows, digits):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Same columns, same multiset of rows (floats compared to ``digits`` places)."""
    con = duckdb_views(tables_dir)
    cur = con.execute(sql)
    exp_cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == exp_cols, (df.columns, exp_cols)
    actual = [tuple(r) for r in df.collect()]
    a = normalized_rows(actual, digits)
    e = normalized_rows(expected, digits)
    assert len(a) == len(e), (len(a), len(e))
    mismatches = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, digits)]
    assert not mismatches, mismatches[:5]


def _close(x, y, rel, digits):
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if abs(u - v) > max(10 ** -digits, rel * max(abs(u), abs(v))):
                return False
        elif isinstance(u, float) and isinstance(v, int) or isinstance(u, int) and isinstance(v, float):
            if abs(u - v) > 10 ** -digits:
                return False
        elif u != v:
            return False
    return True
