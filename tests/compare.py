"""Row-set comparison of a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["page_lines", "user_ratings", "movie_catalog", "genre_codes", "face_files"]


def duck(source: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 6) if not math.isnan(v) else 0.0))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= abs_ + rel * max(abs(a), abs(b))
    return a == b


def assert_same_rows(df, source: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same number of rows and equal rows matched by ``key`` (floats within tolerance)."""
    cols, expected = duck(source, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    idx = [cols.index(k) for k in key]
    by_key = {tuple(r[i] for i in idx): r for r in expected}
    assert len(by_key) == len(expected), "key is not unique in the expected rows"
    for r in got:
        k = tuple(r[i] for i in idx)
        assert k in by_key, f"unexpected key {k}"
        assert _close(r, by_key[k], rel, abs_), f"row {k}: {r} != {by_key[k]}"
