"""Compare a Spark result with a DuckDB result: same columns, same rows as a multiset."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ["viewing_log", "app_segments", "oui_lookup", "oui_registry", "contract_regions"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, v)
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, round(float(v), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(_norm(x) for x in v.values()))
    return (6, str(v))


def normalize(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, tol: float = 1e-6):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize(spark_df.collect())
    want = normalize(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        if g != w:
            for a, b in zip(g, w):
                if a != b:
                    if a[0] == b[0] == 2 and abs(a[1] - b[1]) <= tol * max(1.0, abs(b[1])):
                        continue
                    raise AssertionError(f"row differs:\n spark  {g}\n duckdb {w}")
