"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables.

Rows are compared as Python values (``collect`` and ``fetchall``), so NULL
and NaN stay distinct; floats are compared with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from loadlens.sources.tables import TABLES

EPOCH = dt.datetime(1970, 1, 1)


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows

    def __len__(self):
        return len(self.rows)


def duck(root: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def spark_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if not isinstance(v, (int, float))
                 else (2, v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        return False
    return a == b


def assert_same(got, expected: Result, rel: float = 1e-9, sort_key=None) -> None:
    """Same columns and the same multiset of rows."""
    if not isinstance(got, Result):
        got = spark_result(got)
    assert sorted(got.columns) == sorted(expected.columns), (got.columns, expected.columns)
    idx = [expected.columns.index(c) for c in got.columns]
    a = [tuple(_norm(v) for v in r) for r in got.rows]
    b = [tuple(_norm(r[i]) for i in idx) for r in expected.rows]
    # Sort on the exact columns first so float noise cannot reorder rows.
    exact = [i for i, c in enumerate(got.columns)
             if not any(isinstance(r[i], float) for r in a[:50] + b[:50])]
    key = sort_key or (lambda r: _key(tuple(r[i] for i in exact)) + _key(r))
    a.sort(key=key)
    b.sort(key=key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for n, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(got.columns, x, y):
            assert _close(u, v, rel), f"row {n} column {c}: {u!r} != {v!r}\n{x}\n{y}"
