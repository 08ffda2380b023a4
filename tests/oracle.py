"""Compare a Spark job with its DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("businesses", "reviewers", "tips", "checkins", "reviews", "air_quality", "tip_arrivals")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        elif not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    """A comparable, sortable form of one value."""
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (3, f)
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(norm(x) for x in v))
    return (6, str(v))


def _sort_key(row):
    """Exact parts first, then the floats at full precision.

    Engines differ only in the last bits of a float, far less than the gap
    between two genuinely different values, so both sides sort alike.
    """
    exact = []
    floats = []
    for kind, v in row:
        if kind == 3:
            floats.append(v)
            exact.append((kind, ""))
        elif kind == 5:
            exact.append((kind, repr(v)))
        else:
            exact.append((kind, v))
    return (tuple(exact), tuple(floats))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 3:
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == 5:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(got: list, want: list, context: str = "") -> None:
    g = sorted((tuple(norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(norm(v) for v in r) for r in want), key=_sort_key)
    assert len(g) == len(w), f"{context}: {len(g)} rows, expected {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{context}: row width {len(a)} != {len(b)}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{context}: row {i} differs:\n got  {a}\n want {b}"


def compare_job(spark, job, name: str, data_dir: str, sql: str) -> None:
    df = job(spark, data_dir)
    names, want = duckdb_rows(data_dir, sql)
    assert df.columns == names, f"{name}: columns {df.columns} != {names}"
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, want, name)
