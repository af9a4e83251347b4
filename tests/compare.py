"""Comparing a Spark DataFrame with the result of the same question asked in SQL, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df, base_dir: str, sql: str, max_diffs: int = 5) -> int:
    """Assert the DataFrame equals the SQL result as a multiset of rows, with the same column names."""
    cols, want = duck_rows(base_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    a, b = normalized(got), normalized(want)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:max_diffs]
        only_want = [r for r in b if r not in sa][:max_diffs]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}\nonly in spark: {only_got}\nonly in sql: {only_want}")
    return len(a)
